"""Schema drift: reporting on rescued data and recovering values from it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    element_at,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    map_keys,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)

from tillworks.feeds import ORDERS, Feed
from tillworks.operators.frames import materialize, union_by_name
from tillworks.operators.joins import join_dimension
from tillworks.operators.quality import VALIDATION_ERROR_COLUMN
from tillworks.operators.rescue import fit, rescued_values
from tillworks.plans import silver

# Match an amount encoded as a string, with an optional leading dollar sign.
_QUOTED_AMOUNT = r"\A\$?(-?[0-9]+(?:\.[0-9]+)?)\z"


def field_report(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Report the count, share and first and last batch of affected lines per feed, field and problem."""
    counts = materialize(
        union_by_name(_count_findings(feed, df) for feed, df in bronze.items())
    )
    is_total = col("field_name").isNull()
    # Avoid a window per feed: a source that embeds IDs in field names produces as many findings as lines.
    totals = counts.filter(is_total).select(
        "entity", col("line_count").alias("all_lines")
    )
    findings = join_dimension(counts.filter(~is_total), totals, ["entity"])
    return findings.withColumn("line_share", col("line_count") / col("all_lines")).drop(
        "all_lines"
    )


def _count_findings(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Count lines per finding. Each line is also counted under a null field name, so one parse gives the total."""
    is_malformed = col("malformed")
    field_name = col("field_name")
    names = when(is_malformed, array(lit(""))).otherwise(
        array_distinct(map_keys(rescued_values()))
    )
    findings = bronze.select(
        "batch_no",
        is_malformed,
        explode_outer(array_append(names, lit(None).cast("string"))).alias(
            "field_name"
        ),
    )
    problem = (
        when(field_name.isNull(), None)
        .when(is_malformed, "malformed")
        .when(field_name.isin(*feed.fields), "wrong_type")
        .when(lower(field_name).isin(*feed.fields), "wrong_case")
        .otherwise("unknown_field")
    )
    return findings.groupBy(
        lit(feed.name).alias("entity"), field_name, problem.alias("problem")
    ).agg(
        count("*").alias("line_count"),
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
    )


def repair_orders(bronze: DataFrame) -> DataFrame:
    """For each order with rescued fields, fill null columns from them and validate the result.

    A quoted ``order_total`` such as "$12.50" takes precedence. Otherwise rescued fields are matched to columns
    case-insensitively, preferring the name that sorts first. Non-null values are never overwritten.
    """
    # Use explode to drop rows without rescued fields. A filter would make Spark re-evaluate any upstream parse.
    rescued = bronze.select(
        "*", explode(array_compact(array(rescued_values()))).alias("rescued")
    )
    quoted_total = regexp_extract(
        col("rescued")["order_total"].cast("string"), _QUOTED_AMOUNT, 1
    )
    priority_repairs = {"order_total": [quoted_total.try_cast("double")]}
    repaired_cols = [
        coalesce(
            name,
            *priority_repairs.get(name, []),
            _get_rescued_ignoring_case(name, sql_type)
        ).alias(name)
        for name, sql_type in ORDERS.fields.items()
    ]
    repaired_count = sum(
        (col(name).isNull() & col("repaired")[name].isNotNull()).cast("int")
        for name in ORDERS.fields
    )
    records = rescued.withColumn("repaired", struct(*repaired_cols)).select(
        "batch_no", "repaired", "repaired.*", repaired_count.alias("repaired_count")
    )
    return silver.ORDERS.judged(records).select(
        "batch_no", "repaired.*", "repaired_count", VALIDATION_ERROR_COLUMN
    )


def _get_rescued_ignoring_case(column: str, sql_type: str) -> Column:
    matching_names = sort_array(
        F.filter(map_keys("rescued"), lambda name: lower(name) == column)
    )
    values = transform(
        matching_names, lambda name: fit(element_at("rescued", name), sql_type)
    )
    return get(array_compact(values), 0)
