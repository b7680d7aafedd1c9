"""Change processing: dimension upserts, history, point-in-time joins, restatements and backfills."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions.money import cast_decimals_to_double
from tillworks.jobs.backfill import MonthlyOrders, compare_months
from tillworks.jobs.incremental import IncrementalJob
from tillworks.jobs.medallion import Medallion
from tillworks.jobs.restatements import DailySalesLedger
from tillworks.jobs.upserts import (
    CurrentCustomers,
    CurrentOrders,
    CurrentProducts,
    CustomerHistory,
)
from tillworks.operators.diff import changes_between
from tillworks.operators.frames import materialize
from tillworks.operators.joins import narrowed_to
from tillworks.plans import point_in_time, silver
from tillworks.queries.common import (
    Source,
    run_silver_consumer,
    follower_home,
    get_or_create_warehouse,
    resolve_shop,
)
from tillworks.session import run_concurrently
from tillworks.sources.exports import Exports
from tillworks.sources.replay import DEFAULT_LOADS
from tillworks.storage.warehouse import Warehouse

_ITEM_FACT_INPUTS = (silver.ORDER_ITEMS, silver.ORDERS, silver.PRODUCTS)
_ITEM_FACT_TABLES = ("dim_product", "fact_order_items")


def _merged(
    kind: type[IncrementalJob],
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None,
    loads: int,
) -> DataFrame:
    """Run an incremental job and return its output.

    Streams from bronze if the source is a warehouse. Otherwise merges new export batches in ``loads`` increments.
    """
    job = kind(follower_home(spark, source, warehouse, *kind.feeds))
    if isinstance(source, Warehouse):
        job.follow(Medallion(source).bronze_stream)
    else:
        job.merge_new_batches(Exports(spark, source).records, loads)
    return job.read()


def _update_and_read_fact(
    table_names: Sequence[str],
    specs: Sequence[silver.CleaningSpec],
    source: Source,
    warehouse: Warehouse,
    loads: int,
) -> DataFrame:
    """Refresh a dimension and its fact table after each load of the shared silver tables, and return the fact table."""
    medallion = Medallion(source if isinstance(source, Warehouse) else warehouse)
    run_silver_consumer(
        lambda *_: medallion.refresh_gold(table_names), specs, source, warehouse, loads
    )
    return cast_decimals_to_double(medallion.gold[table_names[-1]].read())


def dim_customer_upsert(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Incrementally upsert the current customer dimension; late-arriving older versions never overwrite newer ones."""
    return _merged(CurrentCustomers, spark, source, warehouse, loads)


def dim_product_upsert(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Incrementally upsert the product feed into a table of each product's latest version.

    ``dim_product`` keeps each product's first record; this table has both the current and the original price.
    """
    return _merged(CurrentProducts, spark, source, warehouse, loads)


def order_status_upsert(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Incrementally upsert order events into a table of each order's latest state.

    Unlike silver, this table reflects later cancellations. An event that repeats an earlier status and total for
    the same order is treated as a replay, so it cannot overwrite newer state.
    """
    return cast_decimals_to_double(
        _merged(CurrentOrders, spark, source, warehouse, loads)
    )


def fact_orders_upsert(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Incrementally upsert ``fact_orders``, writing only new orders and those whose customer changed."""
    specs = (silver.ORDERS, silver.CUSTOMERS)
    return _update_and_read_fact(
        ("dim_customer", "fact_orders"),
        specs,
        source,
        get_or_create_warehouse(spark, warehouse),
        loads,
    )


def fact_order_items_upsert(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Incrementally upsert ``fact_order_items``, writing only new items and those whose order or product arrived."""
    return _update_and_read_fact(
        _ITEM_FACT_TABLES,
        _ITEM_FACT_INPUTS,
        source,
        get_or_create_warehouse(spark, warehouse),
        loads,
    )


def customer_history(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Incrementally merge the customer feed into an SCD Type 2 history table.

    Validity intervals use ``updated_at``, not arrival order, so a late-arriving version may split an existing one.
    """
    return _merged(CustomerHistory, spark, source, warehouse, loads)


def daily_sales_restatements(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Incrementally update daily sales and return each date's metrics after every batch that changed them."""
    return cast_decimals_to_double(
        _merged(DailySalesLedger, spark, source, warehouse, loads)
    )


def customer_metrics_changes(
    spark: SparkSession, source: Source, since_batch: int = 52
) -> DataFrame:
    """Return the customer KPI rows inserted or updated after ``since_batch``, for syncing downstream systems."""
    shop = resolve_shop(spark, source)
    before_df = shop.as_of(since_batch).customer_metrics()
    after_df = shop.customer_metrics()
    return cast_decimals_to_double(
        changes_between(before_df, after_df, ["customer_id"])
    )


def orders_with_customer_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each order with the customer's city and region as of the order time, plus their current region.

    Unlike ``fact_orders``, this does not apply a customer's current location to their historical orders.
    """
    shop = resolve_shop(spark, source)
    return point_in_time.orders_with_customer_as_of(shop.orders(), shop.customers())


def sale_price_against_list(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each sold item's discount from the list price in effect at the time of sale.

    Returns one row per item. The discount is negative for a sale above list price, and null if no price was in effect.
    """
    shop = resolve_shop(spark, source)
    versions_df = shop.accepted(silver.PRODUCT_VERSIONS)
    return cast_decimals_to_double(
        point_in_time.discounts_against_list(shop.items(), shop.orders(), versions_df)
    )


def order_partition_backfill(
    spark: SparkSession, source: Source, first_batches: int = 40
) -> DataFrame:
    """Write the initial order batches partitioned by month, backfill the rest and report changes per partition."""
    table = MonthlyOrders(Warehouse.scratch(spark))
    orders_df = materialize(resolve_shop(spark, source).orders())
    table.backfill(orders_df.filter(col("batch_no") <= first_batches))
    before_df = table.read()
    table.backfill(orders_df.filter(col("batch_no") > first_batches))
    return cast_decimals_to_double(compare_months(before_df, table.read()))


def fact_items_late_repair(
    spark: SparkSession, source: Source, first_batches: int = 26
) -> DataFrame:
    """Load item facts from the initial batches, merge the rest and return items whose order or product arrived late."""
    medallion = Medallion(Warehouse.scratch(spark))
    read_records = resolve_shop(spark, source).records

    def load_silver(spec: silver.CleaningSpec, batch_filter: Column) -> None:
        table = medallion.feeds[spec.feed].silver
        table.admit(
            spec.valid(read_records(spec.feed).filter(batch_filter)), table.next_load()
        )

    for batch_filter in (
        col("batch_no") <= first_batches,
        col("batch_no") > first_batches,
    ):
        run_concurrently(
            spark,
            [partial(load_silver, spec, batch_filter) for spec in _ITEM_FACT_INPUTS],
        )
        medallion.refresh_gold(_ITEM_FACT_TABLES)

    initial_df, merged_df = map(medallion.gold["fact_order_items"].changes.load, (0, 1))
    null_flags_df = initial_df.selectExpr(
        "order_item_id",
        "status IS NULL AS no_order",
        "product_name IS NULL AS no_product",
    )
    unmatched_df = null_flags_df.filter("no_order OR no_product")
    # Nearly all merged rows are new items, so filter them out before the shuffle.
    return (
        narrowed_to(merged_df, unmatched_df.select("order_item_id"))
        .join(unmatched_df, "order_item_id")
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "customer_id",
            "order_date",
            "status",
            "product_name",
            "category",
            (col("no_order") & col("status").isNotNull()).alias("order_found"),
            (col("no_product") & col("product_name").isNotNull()).alias(
                "product_found"
            ),
        )
    )
