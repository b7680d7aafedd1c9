"""Point-in-time (as-of) joins and SCD Type 2 validity periods for versioned data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, lag, lead, row_number, struct

from tillworks.operators.frames import materialize, union_by_name
from tillworks.operators.joins import join_dimension
from tillworks.operators.running import Earlier, find_skewed_keys, running_in_ranges


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key_cols: Sequence[str],
    *,
    fact_time: str,
    version_time: str,
    fact_id: str,
    short_history: int = 64,
) -> DataFrame:
    """Left join each fact to the latest version of its key at or before the fact's timestamp.

    Versions must be unique per key and timestamp; those with a null timestamp are ignored. Keys with at most
    ``short_history`` versions use an interval join, which compares each fact with every version. Longer
    histories are merged with their facts in time order, which takes linear work regardless of key skew.
    """
    versions = materialize(versions.filter(col(version_time).isNotNull()))
    skewed_keys = find_skewed_keys(versions, key_cols, short_history)
    if skewed_keys is None:
        return _as_of_by_interval(facts, versions, key_cols, fact_time, version_time)

    non_skewed = [
        join_dimension(df, skewed_keys, key_cols, "left_anti")
        for df in (facts, versions)
    ]
    skewed = [
        join_dimension(df, skewed_keys, key_cols, "left_semi")
        for df in (facts, versions)
    ]
    return _as_of_by_interval(
        *non_skewed, key_cols, fact_time, version_time
    ).unionByName(_as_of_by_merge(*skewed, key_cols, fact_time, version_time, fact_id))


def _as_of_by_interval(
    facts: DataFrame,
    versions: DataFrame,
    key_cols: Sequence[str],
    fact_time: str,
    version_time: str,
) -> DataFrame:
    intervals = versions.withColumn(
        "_until",
        lead(version_time).over(Window.partitionBy(*key_cols).orderBy(version_time)),
    )
    event_time = col(fact_time)
    valid_to = col("_until")
    in_interval = (event_time >= col(version_time)) & (
        valid_to.isNull() | (event_time < valid_to)
    )
    return join_dimension(facts, intervals, key_cols, condition=in_interval).drop(
        "_until"
    )


def _as_of_by_merge(
    facts: DataFrame,
    versions: DataFrame,
    key_cols: Sequence[str],
    fact_time: str,
    version_time: str,
    fact_id: str,
) -> DataFrame:
    payload = struct(version_time, *versions.drop(*key_cols, version_time).columns)
    changes = versions.select(
        *key_cols, col(version_time).alias(fact_time), payload.alias("_version")
    )
    is_fact = col("_version").isNull()
    timeline = running_in_ranges(
        union_by_name([facts, changes]),
        key_cols,
        [fact_time, is_fact, fact_id],
        _in_force=Earlier.max(col("_version")),
    )
    return timeline.filter(is_fact).select(*facts.columns, "_in_force.*")


def validity_periods(
    versions: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
    short_history: int = 10_000,
) -> DataFrame:
    """Collapse versions, unique per key and timestamp, into SCD Type 2 periods with unchanged tracked values.

    Adds ``version_no``, ``valid_from``, ``valid_to`` (exclusive) and ``is_current``. Keys with more
    than ``short_history`` versions are range-partitioned across tasks.
    """
    versions = versions.filter(col(time_col).isNotNull()).select(
        *key_cols,
        col(time_col).alias("valid_from"),
        struct(*tracked_cols).alias("_values"),
    )
    skewed_keys = find_skewed_keys(versions, key_cols, short_history)
    if skewed_keys is None:
        periods = _build_periods_by_window(versions, key_cols)
    else:
        versions = materialize(versions)
        non_skewed, skewed = (
            join_dimension(versions, skewed_keys, key_cols, how)
            for how in ("left_anti", "left_semi")
        )
        periods = union_by_name(
            [
                _build_periods_by_window(non_skewed, key_cols),
                _build_periods_by_range_partition(skewed, skewed_keys),
            ]
        )
    is_current = col("valid_to").isNull().alias("is_current")
    return periods.select(
        *key_cols,
        col("version_no").cast("int"),
        "_values.*",
        "valid_from",
        "valid_to",
        is_current,
    )


def _build_periods_by_window(versions: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*key_cols).orderBy("valid_from")
    with_previous = versions.withColumn("_previous", lag("_values").over(window))
    period_starts = with_previous.filter(
        ~col("_previous").eqNullSafe(col("_values"))
    ).drop("_previous")
    return period_starts.withColumns(
        {
            "version_no": row_number().over(window),
            "valid_to": lead("valid_from").over(window),
        }
    )


def _build_periods_by_range_partition(
    versions: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Build periods for skewed keys. Running aggregates only look back, so each change emits the period it ends.

    One sentinel row per key, which has a null timestamp and sorts last, emits the current period.
    """
    key_cols = skewed_keys.columns
    previous = Earlier.max(struct("valid_from", "_values"))
    with_previous = running_in_ranges(
        versions, key_cols, ["valid_from"], _previous=previous
    )
    period_starts = with_previous.filter(
        ~col("_previous._values").eqNullSafe(col("_values"))
    ).drop("_previous")
    period_ends = running_in_ranges(
        union_by_name([period_starts, skewed_keys]),
        key_cols,
        [asc_nulls_last("valid_from")],
        _closed=previous,
        version_no=Earlier.count(),
    )
    return period_ends.filter(col("version_no") > 0).select(
        *key_cols, "_closed.*", "version_no", col("valid_from").alias("valid_to")
    )
