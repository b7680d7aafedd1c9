"""Raw file landing, bronze ingestion and schema drift analysis."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillworks.feeds import FEEDS, ORDERS
from tillworks.jobs.medallion import land_feeds
from tillworks.jobs.validation import reconcile_landing
from tillworks.operators.frames import union_by_name
from tillworks.operators.rescue import RESCUE_COLUMNS, RESCUED_DATA_COLUMN
from tillworks.plans import drift, profiling, silver
from tillworks.queries.common import default_landing_zone, get_or_create_warehouse
from tillworks.session import run_concurrently
from tillworks.sources.exports import Exports
from tillworks.sources.replay import filter_load_range
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.layers import FeedTables

# New upstream fields, formatted as "<feed> <name> <type>".
NEW_FIELDS = (
    "customers loyalty_tier string",
    "products weight_grams int",
    "orders sales_channel string",
    "order_items gift_wrap boolean",
)


def land_source_batches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the exports as JSON Lines files and read them back to compute control totals.

    Returns one row per feed and batch with record, null and text character counts. Compare these with the
    source to verify that no data was lost.
    """
    landing = default_landing_zone(get_or_create_warehouse(spark, warehouse))
    land_feeds(landing, Exports(spark, data_dir).records)
    return union_by_name(
        profiling.batch_totals(feed, landing.read(feed)) for feed in FEEDS
    )


def _land_and_ingest(
    warehouse: Warehouse,
    cleaning: silver.CleaningSpec,
    data_dir: str,
    last_batch: int | None = None,
) -> DataFrame:
    tables = FeedTables(warehouse, cleaning)
    landing = default_landing_zone(warehouse, delivery_fields=False)
    lines_df = Exports(warehouse.spark, data_dir).lines_of(tables.feed)
    landing.land_lines(tables.feed, filter_load_range(lines_df, None, last_batch))
    tables.fill_bronze(landing.stream)
    return tables.bronze.read()


def _load_bronze_rows(
    warehouse: Warehouse, cleaning: silver.CleaningSpec, data_dir: str
) -> DataFrame:
    return _land_and_ingest(warehouse, cleaning, data_dir).select(
        "batch_no", *cleaning.feed.fields, *RESCUE_COLUMNS
    )


def bronze_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest landed customer JSON with the fixed schema, keeping every version and rescuing nonconforming data."""
    return _load_bronze_rows(
        get_or_create_warehouse(spark, warehouse), silver.CUSTOMERS, data_dir
    )


def bronze_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest landed product JSON with the fixed schema, preserving the raw values of the ``active`` flag."""
    return _load_bronze_rows(
        get_or_create_warehouse(spark, warehouse), silver.PRODUCTS, data_dir
    )


def bronze_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest landed order JSON with the fixed schema.

    Unknown fields, type mismatches and malformed lines are kept in the rescue columns.
    """
    return _load_bronze_rows(
        get_or_create_warehouse(spark, warehouse), silver.ORDERS, data_dir
    )


def bronze_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest landed order item JSON with the fixed schema.

    Unknown fields, type mismatches and malformed lines are kept in the rescue columns.
    """
    return _load_bronze_rows(
        get_or_create_warehouse(spark, warehouse), silver.ORDER_ITEMS, data_dir
    )


def landing_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land and ingest all feeds, then check per batch that bronze contains each JSON line exactly once."""
    warehouse = get_or_create_warehouse(spark, warehouse)
    ingest_tasks = {
        spec.feed: partial(_land_and_ingest, warehouse, spec, data_dir)
        for spec in silver.CLEANING_SPECS
    }
    results = zip(
        ingest_tasks, run_concurrently(spark, ingest_tasks.values()), strict=True
    )
    return union_by_name(
        reconcile_landing(default_landing_zone(warehouse), feed, df)
        for feed, df in results
    )


def bronze_schema_migration(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_batches: int = 44,
    fields: Sequence[str] = NEW_FIELDS,
) -> DataFrame:
    """Ingest the initial batches, promote one rescued field per feed to a typed column, then ingest the rest.

    Returns one row per feed, batch and new column value, with the total row count and the number of rows that
    still have rescued data.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    specs_by_feed = {spec.feed.name: spec for spec in silver.CLEANING_SPECS}

    def migrate(entity: str, name: str, sql_type: str) -> DataFrame:
        _land_and_ingest(warehouse, specs_by_feed[entity], data_dir, first_batches)
        FeedTables(warehouse, specs_by_feed[entity]).promote(name, sql_type)
        df = _land_and_ingest(warehouse, specs_by_feed[entity], data_dir)
        grouped = df.groupBy(
            lit(entity).alias("entity"),
            "batch_no",
            col(name).cast("string").alias("new_value"),
        )
        return grouped.agg(
            count("*").alias("row_count"),
            count(RESCUED_DATA_COLUMN).alias("rescued_rows"),
        )

    return union_by_name(
        run_concurrently(spark, [partial(migrate, *field.split()) for field in fields])
    )


def rescued_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift so that the source or the schema can be corrected.

    Returns one row per feed, field and issue (type mismatch, case mismatch, unknown field or malformed line),
    with the lines affected and the first and last batches in which it occurred.
    """
    exports = Exports(spark, data_dir)
    return drift.field_report({feed: exports.parsed_lines(feed) for feed in FEEDS})


def rescued_orders_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which orders can be repaired from their rescued data, without modifying bronze.

    Null columns are filled from string-encoded totals and fields with case-mismatched names. Each row reports
    the number of columns filled and which validation rule, if any, the repaired record still fails.
    """
    return drift.repair_orders(Exports(spark, data_dir).parsed_lines(ORDERS))
