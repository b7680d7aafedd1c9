"""Approximate aggregations using compact, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    trim,
    trunc,
)

from tillworks.plans import gold

# 2**15 HyperLogLog registers: at most 32 KiB per day, and a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000

# Tracking this many keys bounds the count error to 0.05% of the total record count.
_MAX_TRACKED_KEYS = 6000

# Number of intermediate tasks that merge the input sketches before the final single-task merge.
_MERGE_TASKS = 256


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return one row per day with the order count and a HyperLogLog sketch of the buyers."""
    return (
        gold.filter_dated_sales(orders)
        .groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", _HLL_LOG_REGISTERS).alias("buyers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches into order counts and estimated distinct buyers per day, week, month and overall."""
    period_starts = {
        "day": col("order_date"),
        "week": trunc("order_date", "week"),
        "month": trunc("order_date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        sketches.columns, list(period_starts), "grain", "start"
    )
    return (
        periods.groupBy("grain", "start")
        .agg(
            coalesce("start", F.min("order_date")).alias("period_start"),
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customer_estimate"),
        )
        .drop("start")
    )


def order_value_quantiles(
    order_facts: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate order value percentiles per customer region. Each result is an actual order total."""
    probabilities = [percentile / 100 for percentile in percentiles]
    region_quantiles = (
        gold.filter_sales(order_facts)
        .groupBy("customer_region")
        .agg(
            count("*").alias("order_count"),
            percentile_approx(
                col("order_total").cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("values"),
        )
    )
    percentile_values = explode(
        map_from_arrays(lit(list(percentiles)), "values")
    ).alias("percent", "order_value")
    return region_quantiles.select("*", percentile_values).select(
        "customer_region", "percent", "order_count", "order_value"
    )


def hot_keys(records: DataFrame, key_column: str, min_share: float) -> DataFrame:
    """Find trimmed keys that account for at least ``min_share`` of the keyed records, using a frequent-items sketch.

    Only sketches are shuffled, never keys. The threshold is 75% of ``min_share``, so that estimation
    error can neither exclude a hot key nor include one with less than half of ``min_share``.
    """
    if not 0.004 <= min_share <= 1:
        raise ValueError("The sketch resolves shares from 0.004 to 1")
    threshold = 0.75 * min_share
    keys = records.select(trim(key_column).alias("key")).filter(col("key") != "")
    partial_sketches = keys.groupBy(spark_partition_id() % _MERGE_TASKS).agg(
        count("*").alias("records"),
        expr(f"approx_top_k_accumulate(key, {_MAX_TRACKED_KEYS})").alias("sketch"),
    )
    top_keys = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS}), {int(2 / min_share)})"
    )
    # Spark cannot combine zero sketches, so group by a constant to return no rows when there are no keys.
    merged = partial_sketches.groupBy(lit(key_column).alias("key_column")).agg(
        F.sum("records").alias("total_records"), top_keys.alias("leaders")
    )
    estimates = merged.select(
        "key_column",
        inline("leaders").alias("key_value", "record_estimate"),
        "total_records",
    )
    return estimates.filter(col("record_estimate") >= col("total_records") * threshold)
