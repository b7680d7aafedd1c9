"""Running aggregates and row numbering over groups of any size, up to a whole table.

A window sorts each group in a single task. ``running_in_ranges`` instead range-partitions the rows,
applies the window within each partition and merges in the aggregates of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillworks.operators.frames import materialize


@dataclass(frozen=True)
class Earlier:
    """An aggregate over the rows strictly before the current one in its group; null for the first row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> Self:
        return cls(
            value, F.sum, lambda local, carry: coalesce(local + carry, local, carry)
        )

    @classmethod
    def count(cls) -> Self:
        return cls.sum(lit(1))

    @classmethod
    def max(cls, value: Column) -> Self:
        return cls(value, F.max, greatest)

    @classmethod
    def min(cls, value: Column) -> Self:
        return cls(value, F.min, least)


def running_in_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **measures: Earlier,
) -> DataFrame:
    """Add one running aggregate column per measure using a plain window. Use for groups known to be small."""
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: spec.aggregate(spec.value).over(window)
            for name, spec in measures.items()
        }
    )


def running_in_ranges(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **measures: Earlier,
) -> DataFrame:
    """Add one running aggregate column per measure, range-partitioning large groups across tasks.

    If ``group`` is empty, the whole table is one group. ``order`` must have no ties within a group.
    """
    keyed = rows.withColumn("_group", struct(*group) if group else lit(0))
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = materialize(
        keyed.repartitionByRange(*group, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = ["_group", "_range"]
    local_aggregates = running_in_window(partitioned, partition_keys, order, **measures)
    if len(partitioned.inputFiles()) <= 1:
        # All rows fit in a single partition, so there are no preceding partitions to merge.
        return local_aggregates.drop(*partition_keys)

    totals = partitioned.groupBy(*partition_keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in measures.items())
    )
    carry_measures = {
        f"_carried_{name}": replace(spec, value=col(name))
        for name, spec in measures.items()
    }
    preceding_totals = (
        running_in_window(
            totals,
            ["_group"],
            ["_range"],
            _earlier_ranges=Earlier.count(),
            **carry_measures,
        )
        .filter(col("_earlier_ranges") > 0)
        .select(*partition_keys, *carry_measures)
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    return (
        local_aggregates.join(broadcast(preceding_totals), partition_keys, "left")
        .withColumns(
            {
                name: spec.merge(col(name), col(f"_carried_{name}"))
                for name, spec in measures.items()
            }
        )
        .select(*rows.columns, *measures)
    )


def with_row_number(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group, or over the whole table, with one shuffle. ``order`` must have no ties.

    Rows are sorted and numbered within each range partition, then offset by the group's count in earlier partitions.
    """
    partitioned = rows.repartitionByRange(*group, *order).sortWithinPartitions(
        *group, *order
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    partitioned = materialize(
        partitioned.withColumns(
            {"_group": struct(*group) if group else lit(0), **position_cols}
        )
    )
    partition_keys = ["_group", "_range"]
    offsets = partitioned.groupBy(partition_keys).agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    offsets = running_in_window(
        offsets, ["_group"], ["_range"], _earlier=Earlier.sum(col("_rows"))
    )
    # Without group columns there is only one offset row per partition, which is small enough to broadcast.
    joined = partitioned.join(offsets if group else broadcast(offsets), partition_keys)
    row_number = zeroifnull("_earlier") + col("_position") - col("_first") + 1
    return joined.select(*rows.columns, row_number.alias(output_col))


def find_skewed_keys(
    rows: DataFrame, key_cols: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows, or None if there are none."""
    skewed_keys = (
        rows.groupBy(*key_cols)
        .count()
        .filter(col("count") > threshold)
        .select(*key_cols)
    )
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)
