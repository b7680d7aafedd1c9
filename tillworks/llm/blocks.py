"""Join helpers that hold at most a bounded block of either DataFrame in memory."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillworks.operators.frames import materialize, union_by_name
from tillworks.operators.joins import (
    join_dimension,
    prefiltered_semi_join,
    prefiltered_anti_join,
    semi_join,
    anti_join,
)

BROADCAST_ROWS = 1_000_000


def materialize_for_join(narrow_df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of a few small columns, adding a broadcast hint if its row count is low enough.

    Above ``BROADCAST_ROWS``, joins with it shuffle as usual.
    """
    materialized_df = materialize(narrow_df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def semi_join_ids(wide_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that match one of the given non-null ids.

    If ``ids`` is too large to broadcast, a prefilter limits the shuffle to roughly the matching rows.
    """
    materialized_ids = materialize(ids)
    if materialized_ids.count() <= BROADCAST_ROWS:
        return semi_join(wide_df, broadcast(materialized_ids))
    return prefiltered_semi_join(wide_df, materialized_ids)


def anti_join_ids(wide_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join_ids`` excludes, at the same shuffle cost."""
    materialized_ids = materialize(ids)
    if materialized_ids.count() <= BROADCAST_ROWS:
        return anti_join(wide_df, broadcast(materialized_ids))
    return prefiltered_anti_join(wide_df, materialized_ids)


def meet_in_blocks(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    block_fraction: Column,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run a block nested loop join, passing each left/right row pair with the same key to exactly one ``compare`` call.

    Both sides need an ``id`` column, and ``block_fraction`` is the fraction of a block that one row occupies. Each
    key's rows are hash-partitioned by id into as many blocks as they need, and each pair of blocks is cogrouped
    separately. This spreads a skewed key across many tasks, and only the output of ``compare`` is materialized as
    rows. A block may be empty.
    """
    sides = {"_left": left, "_right": right}
    fractions_df = union_by_name(
        df.select(*key, block_fraction.alias(side)) for side, df in sides.items()
    )
    block_counts = fractions_df.groupBy(*key).agg(
        *(ceil(F.sum(side)).alias(f"{side}_count") for side in sides)
    )
    block_counts = materialize_for_join(block_counts.dropna())

    def group_by_block_pair(side: str, other_side: str) -> GroupedData:
        return (
            join_dimension(sides[side], block_counts, key, "inner")
            .select(
                # Re-alias the columns to avoid ambiguous references in a self-join.
                *(col(name).alias(name) for name in sides[side].columns),
                pmod(xxhash64("id"), col(f"{side}_count")).alias(side),
                explode(sequence(lit(0), col(f"{other_side}_count") - 1)).alias(
                    other_side
                ),
            )
            .groupBy(*key, *sides)
        )

    return (
        group_by_block_pair("_left", "_right")
        .cogroup(group_by_block_pair("_right", "_left"))
        .applyInArrow(compare, schema)
    )
