"""Data profiling for the raw feeds: column statistics, duplicate keys, batch health and drift."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    min_by,
    struct,
    trim,
    try_divide,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from tillworks.feeds import Feed
from tillworks.functions.text import default_if_blank, parse_flag
from tillworks.operators.frames import materialize, union_by_name
from tillworks.operators.joins import join_dimension
from tillworks.operators.quality import VALIDATION_ERROR_COLUMN
from tillworks.operators.running import Earlier, running_in_window
from tillworks.plans.silver import ORDERS, CleaningSpec

_BASELINE_BATCHES = 4

# Exclusive upper bounds of the buckets used to compare order totals across batches.
_ORDER_TOTAL_BANDS = (0, 50, 200, 1000)


def batch_totals(feed: Feed, records: DataFrame) -> DataFrame:
    """Compute per-batch control totals (records, nulls and text characters) to reconcile a copy with its source."""
    null_count = sum(col(name).isNull().cast("long") for name in feed.fields)
    char_count = sum(
        zeroifnull(length(name)).cast("long")
        for name, dtype in feed.fields.items()
        if dtype == "string"
    )
    return records.groupBy(lit(feed.name).alias("entity"), "batch_no").agg(
        F.count("*").alias("record_count"),
        F.sum(null_count).alias("null_values"),
        F.sum(char_count).alias("text_chars"),
    )


def column_profile(feed: Feed, records: DataFrame) -> DataFrame:
    """Profile each business column: null, exact distinct and top-value counts, plus blanks and max length for strings.

    Value frequencies for all columns are computed in a single scan. Values keep their native types, with one
    struct field per type, because casting to string would merge or split some of them.
    """
    dtypes = sorted(set(feed.fields.values()))
    value_structs = [
        struct(
            lit(position).alias("position"),
            *(
                (col(name) if field_dtype == dtype else lit(None).cast(dtype)).alias(
                    dtype
                )
                for dtype in dtypes
            ),
        )
        for position, (name, field_dtype) in enumerate(feed.fields.items())
    ]
    value_counts = (
        records.select(inline(array(*value_structs)))
        .groupBy("position", *dtypes)
        .count()
    )

    count = col("count")
    string_value = col("string")
    is_not_null = greatest(lit(False), *(col(dtype).isNotNull() for dtype in dtypes))
    metrics = {
        "row_count": F.sum(count),
        "null_count": F.sum(when(~is_not_null, count)),
        "distinct_count": count_if(is_not_null),
        "top_count": F.max(when(is_not_null, count)),
    }
    profile = value_counts.groupBy("position").agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.sum(when(trim(string_value) == "", count)).alias("blank_count"),
        F.max(length(string_value)).alias("max_length"),
    )
    # Left join from the schema so that every column is reported even when the feed is empty.
    schema = map_from_arrays(lit(list(feed.fields)), lit(list(feed.fields.values())))
    columns = records.sparkSession.tvf.posexplode(schema).toDF(
        "position", "column_name", "kind"
    )
    return columns.join(profile, "position", "left").select(
        lit(feed.name).alias("entity"),
        "column_name",
        *(zeroifnull(name).alias(name) for name in metrics),
        when(col("kind") == "string", zeroifnull("blank_count")).alias("blank_count"),
        "max_length",
    )


def duplicate_keys(feed: Feed, records: DataFrame) -> DataFrame:
    """Return a one-row summary of a feed's distinct keys, duplicate keys and keys with conflicting records."""
    keyed_records = records.withColumn(feed.key, trim(feed.key)).filter(
        col(feed.key) != ""
    )
    variants = keyed_records.groupBy(*feed.fields).count()
    key_counts = variants.groupBy(feed.key).agg(
        F.sum("count").alias("records"), F.count("*").alias("variants")
    )
    return key_counts.agg(
        lit(feed.name).alias("entity"),
        F.count("*").alias("key_count"),
        count_if(col("records") > 1).alias("duplicate_groups"),
        zeroifnull(F.sum(col("records") - 1)).alias("surplus_records"),
        count_if(col("variants") > 1).alias("conflicting_groups"),
        zeroifnull(F.max("records")).alias("largest_group"),
    )


def batch_health(
    feeds: Mapping[CleaningSpec, DataFrame], max_reject_rate: float, max_growth: float
) -> DataFrame:
    """Return one row per feed and batch with an alert status: 'missing', 'rejects', 'volume' or 'ok'.

    A batch is expected from every feed as soon as any feed has delivered it. The volume baseline is the
    mean record count of the feed's previous four batches.
    """
    counts = union_by_name(
        spec.judged(records)
        .groupBy("batch_no", lit(spec.feed.name).alias("entity"))
        .agg(
            struct(
                F.count("*").alias("records"),
                F.count(VALIDATION_ERROR_COLUMN).alias("rejects"),
            ).alias("counts")
        )
        for spec, records in feeds.items()
    )
    entity_counts = try_element_at("by_entity", col("entity"))
    expected_batches = (
        counts.groupBy("batch_no")
        .agg(
            map_from_entries(collect_list(struct("entity", "counts"))).alias(
                "by_entity"
            )
        )
        .withColumn("entity", explode(lit([spec.feed.name for spec in feeds])))
        .withColumn("record_count", zeroifnull(entity_counts.records))
        .withColumn("rejected_count", zeroifnull(entity_counts.rejects))
    )

    record_count = col("record_count")
    rejected_count = col("rejected_count")
    baseline_window = (
        Window.partitionBy("entity")
        .orderBy("batch_no")
        .rowsBetween(-_BASELINE_BATCHES, -1)
    )
    baseline_total = when(
        F.count("*").over(baseline_window) == _BASELINE_BATCHES,
        F.sum(record_count).over(baseline_window),
    )
    alert = (
        when(record_count == 0, "missing")
        .when(
            rejected_count > record_count * lit(Decimal(str(max_reject_rate))),
            "rejects",
        )
        .when(
            record_count * _BASELINE_BATCHES
            > baseline_total * lit(Decimal(str(max_growth))),
            "volume",
        )
        .otherwise("ok")
    )
    return expected_batches.select(
        "entity",
        "batch_no",
        record_count,
        rejected_count,
        try_divide(rejected_count, record_count).alias("reject_rate"),
        (baseline_total / _BASELINE_BATCHES).alias("usual_count"),
        alert.alias("alert"),
    )


def profile_flag_values(records: DataFrame, flag_column: str) -> DataFrame:
    """Return each distinct raw value of a flag column with its parsed boolean and row count."""
    value_counts = records.groupBy(col(flag_column).alias("raw_flag")).agg(
        F.count("*").alias("row_count")
    )
    return value_counts.select(
        "raw_flag", parse_flag(col("raw_flag")).alias(flag_column), "row_count"
    )


def order_mix_drift(raw_orders: DataFrame, max_distance: float) -> DataFrame:
    """Compute ``mix_drift`` for status, payment method and order total bucket over all orders, including invalid ones."""
    amount = col("order_total")
    buckets = [when(amount < bound, f"below {bound}") for bound in _ORDER_TOTAL_BANDS]
    attributes = {
        "status": col("status"),
        "payment_method": upper(trim("payment_method")),
        "order_total": coalesce(
            *buckets, when(amount.isNotNull(), f"from {_ORDER_TOTAL_BANDS[-1]}")
        ),
    }
    filled_attributes = {
        name: default_if_blank(value, "UNSTATED") for name, value in attributes.items()
    }
    return mix_drift(ORDERS.standardized(raw_orders), filled_attributes).withColumn(
        "drifted", col("distance") > max_distance
    )


def mix_drift(records: DataFrame, attributes: Mapping[str, Column]) -> DataFrame:
    """Measure the distribution drift of each string attribute between each batch and all earlier batches.

    ``distance`` is the total variation distance: the share of the batch's records that would have to change for
    the distributions to match. ``rising_value`` gained the most share. Both are null for the first batch.
    """
    values = records.select(
        "batch_no", *(value.alias(name) for name, value in attributes.items())
    )
    counts = materialize(
        values.unpivot("batch_no", None, "attribute", "value")
        .groupBy("attribute", "batch_no", "value")
        .count()
    )
    # These window partitions contain only one row per batch.
    batches = counts.groupBy("attribute", "batch_no").agg(
        F.sum("count").alias("record_count")
    )
    batches = running_in_window(
        batches,
        ["attribute"],
        ["batch_no"],
        records_before=Earlier.sum(batches.record_count),
    )
    counts = running_in_window(
        counts,
        ["attribute", "value"],
        ["batch_no"],
        count_before=Earlier.sum(col("count")),
    )

    # Compare shares over a common denominator to keep the sum exact.
    batch_size, baseline_size = (
        col(name).cast("decimal(18, 0)") for name in ("record_count", "records_before")
    )
    scaled_delta = (
        col("count") * baseline_size - zeroifnull("count_before") * batch_size
    )
    return (
        join_dimension(counts, batches, ["attribute", "batch_no"])
        .groupBy("batch_no", "attribute", "record_count")
        .agg(
            (
                F.sum(greatest(scaled_delta, lit(0))).cast("double")
                / F.max(batch_size * baseline_size).cast("double")
            ).alias("distance"),
            min_by(
                "value", when(scaled_delta > 0, struct(-scaled_delta, "value"))
            ).alias("rising_value"),
        )
    )
