"""Silver-layer queries that standardize, validate, quarantine and deduplicate feeds read as streams."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillworks.functions.money import cast_decimals_to_double
from tillworks.jobs.expectations import enforce_expectations
from tillworks.jobs.medallion import Medallion
from tillworks.jobs.remediation import replay_quarantined_orders
from tillworks.operators.frames import union_by_name
from tillworks.operators.quality import VALIDATION_ERROR_COLUMN, Expectation
from tillworks.plans import silver
from tillworks.queries.common import Source, get_or_create_warehouse, silver_table
from tillworks.session import run_concurrently
from tillworks.sources.exports import Exports
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.layers import FeedTables
from tillworks.streaming.sinks import StreamTable


def standardize_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return every standardized product record with its silver validation error, if any.

    No rows are dropped, which makes this useful for debugging products that are missing downstream.
    """
    table = StreamTable(
        get_or_create_warehouse(spark, warehouse),
        "standardized_products",
        "silver",
        "All product records with their verdict.",
    )
    table.append_stream(
        silver.PRODUCTS.judged(Exports(spark, data_dir).stream_records(PRODUCTS))
    )
    return table.read().select("record_id", *PRODUCTS.fields, VALIDATION_ERROR_COLUMN)


def silver_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate customer versions, keeping the first record received for each.

    The key includes ``updated_at``: deduplicating by id alone would lose every later change of address.
    """
    table = silver_table(
        data_dir, silver.CUSTOMERS, get_or_create_warehouse(spark, warehouse)
    )
    return table.read().select("record_id", *CUSTOMERS.fields)


def silver_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep the first valid record for each product, and record validation rule and expectation metrics."""
    tables = FeedTables(get_or_create_warehouse(spark, warehouse), silver.PRODUCTS)
    bronze_stream = Exports(spark, data_dir).stream_records(PRODUCTS)
    run_concurrently(
        spark,
        [
            partial(tables.fill_silver, bronze_stream),
            partial(tables.fill_rule_counts, bronze_stream),
        ],
    )
    return tables.silver.read().select("record_id", *PRODUCTS.fields)


def silver_product_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate product versions, keeping the first record received for each.

    Unlike ``silver_products``, this retains price changes, so it supports point-in-time price lookups.
    """
    table = silver_table(
        data_dir, silver.PRODUCT_VERSIONS, get_or_create_warehouse(spark, warehouse)
    )
    return table.read().select("record_id", *PRODUCTS.fields)


def silver_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep the first valid record for each order, regardless of how late it arrives."""
    orders = silver_table(
        data_dir, silver.ORDERS, get_or_create_warehouse(spark, warehouse)
    ).read()
    id_columns = ("record_id", "batch_no", "order_id", "customer_id")
    return cast_decimals_to_double(
        orders.select(
            *id_columns,
            "order_timestamp",
            "order_date",
            "status",
            "payment_method",
            "order_total"
        )
    )


def silver_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep the first valid record for each order item, preserving the line total from the source."""
    items = silver_table(
        data_dir, silver.ORDER_ITEMS, get_or_create_warehouse(spark, warehouse)
    ).read()
    return cast_decimals_to_double(
        items.select("record_id", "batch_no", *ORDER_ITEMS.fields)
    )


def _load_quarantine(
    warehouse: Warehouse, spec: silver.CleaningSpec, data_dir: str
) -> DataFrame:
    tables = FeedTables(warehouse, spec)
    tables.fill_quarantine(Exports(warehouse.spark, data_dir).stream_records(spec.feed))
    return tables.quarantine.read().select(
        "record_id", *spec.feed.fields, VALIDATION_ERROR_COLUMN
    )


def quarantine_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine customer records with a missing id, including duplicates, for follow-up with the source."""
    return _load_quarantine(
        get_or_create_warehouse(spark, warehouse), silver.CUSTOMERS, data_dir
    )


def quarantine_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid product records, including duplicates, each with its first validation error."""
    return _load_quarantine(
        get_or_create_warehouse(spark, warehouse), silver.PRODUCTS, data_dir
    )


def quarantine_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid order records, each with its first validation error.

    Records stay quarantined after the source corrects them; ``quarantine_resolution`` reports which are resolved.
    """
    return cast_decimals_to_double(
        _load_quarantine(
            get_or_create_warehouse(spark, warehouse), silver.ORDERS, data_dir
        )
    )


def quarantine_replay(
    spark: SparkSession,
    source: Source,
    corrections: Sequence[str] = ("3:DELIVERED", "CANCELED:CANCELLED"),
) -> DataFrame:
    """Apply ``old:new`` status corrections to quarantined orders and release those that then pass validation.

    Returns one row per quarantined record with its outcome and, if released, the updated revenue for its order date.
    """
    medallion = Medallion(
        source if isinstance(source, Warehouse) else Warehouse.scratch(spark)
    )
    if not isinstance(source, Warehouse):
        medallion.refresh(Exports(spark, source).stream_records, only=[ORDERS])
    outcomes = replay_quarantined_orders(
        medallion, dict(correction.rsplit(":", 1) for correction in corrections)
    )
    daily_revenue = (
        medallion.gold["gold_daily_sales"]
        .read()
        .select("order_date", "revenue")
        .toDF("day", "day_revenue")
    )
    join_condition = col("order_date").eqNullSafe(col("day")) & (
        col("outcome") == "released"
    )
    return cast_decimals_to_double(
        outcomes.join(daily_revenue, join_condition, "left").drop("order_date", "day")
    )


def expect_or_drop_products(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    name: str = silver.VALID_PRODUCT.name,
    condition: str = silver.VALID_PRODUCT.condition,
) -> DataFrame:
    """Drop the standardized products that fail a named SQL condition, and record how many passed and failed."""
    products = silver.PRODUCTS.standardized(Exports(spark, data_dir).records(PRODUCTS))
    valid_df = enforce_expectations(
        get_or_create_warehouse(spark, warehouse),
        products,
        Expectation(name, condition),
    )
    return valid_df.select(
        "record_id", "product_id", "product_name", "unit_price", "active"
    )


def expectation_metrics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return pass, failure and first-failure counts per feed and rule, computed before any rows are dropped."""
    warehouse, exports = get_or_create_warehouse(spark, warehouse), Exports(
        spark, data_dir
    )
    feed_tables = [FeedTables(warehouse, spec) for spec in silver.CLEANING_SPECS]
    run_concurrently(
        spark,
        [
            partial(tables.fill_rule_counts, exports.stream_records(tables.feed))
            for tables in feed_tables
        ],
    )
    return union_by_name(tables.rule_totals() for tables in feed_tables)


def silver_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh all silver and quarantine tables and reconcile their row counts.

    Returns one row per feed, whose rejected, duplicate and retained row counts sum to its input row count.
    """
    medallion = Medallion(get_or_create_warehouse(spark, warehouse))
    medallion.refresh_silver(Exports(spark, data_dir).stream_records)
    return union_by_name(
        _reconcile_row_counts(tables) for tables in medallion.feeds.values()
    )


def _reconcile_row_counts(tables: FeedTables) -> DataFrame:
    validation_counts = (
        tables.rule_totals()
        .groupBy("entity")
        .agg(
            F.max(col("passed") + col("failed")).alias("input_rows"),
            F.sum("first_failed").alias("rejected_rows"),
        )
    )
    row_counts = validation_counts.withColumn(
        "kept_rows", tables.silver.read().agg(count("*")).scalar()
    )
    duplicate_count = col("input_rows") - col("rejected_rows") - col("kept_rows")
    return row_counts.select(
        *validation_counts.columns, duplicate_count.alias("repeated_rows"), "kept_rows"
    )
