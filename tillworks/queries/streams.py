"""Streaming jobs that process all available data. Exports are first streamed into silver, which the jobs consume."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillworks.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillworks.functions.money import cast_decimals_to_double
from tillworks.jobs.medallion import Medallion
from tillworks.operators.frames import union_by_name
from tillworks.plans import silver
from tillworks.queries.common import (
    Source,
    run_silver_consumer,
    follower_home,
    resolve_shop,
    silver_table,
)
from tillworks.session import run_concurrently
from tillworks.sources.replay import DEFAULT_LOADS, Replay, compute_load_boundaries
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.bounded_dedup import BoundedDeduplicator
from tillworks.streaming.customer_kpis import CustomerKpis
from tillworks.streaming.item_match import ItemOrderMatch
from tillworks.streaming.milestones import DEFAULT_MILESTONES, CustomerMilestones
from tillworks.streaming.order_totals import (
    HourlyRegionSales,
    OrderLateness,
    SlidingSales,
)
from tillworks.streaming.product_kpis import ProductKpis
from tillworks.streaming.sessions import OrderSessions

_LANDING_TIME = "unix_micros(landed_at)"


def stream_dedup_bounded(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    memory: str = "21 days",
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Deduplicate the order stream using bounded state.

    Each id is retained in state for at least ``memory`` of landing time, so a much later duplicate may be emitted.
    Returns one row per order, with counts of events received and emitted.
    """
    warehouse = follower_home(spark, source, warehouse, ORDERS)
    records = resolve_shop(spark, source).records(ORDERS)
    if isinstance(source, Warehouse):
        streams = [Medallion(source).bronze_stream(ORDERS)]
    else:
        replay = Replay(warehouse, "order_events", records, by=_LANDING_TIME)
        streams = (
            replay.stream_up_to(end)
            for end in compute_load_boundaries([records], loads, by=_LANDING_TIME)
        )
    deduplicator = BoundedDeduplicator(
        warehouse, "fresh_order_events", ["order_id"], memory
    )
    for stream in streams:
        deduplicator.follow(silver.ORDERS.valid(stream))

    received_df = silver.ORDERS.valid(records).select("order_id", "landed_at")
    combined_df = union_by_name(
        [
            received_df,
            deduplicator.table.read().select("order_id", lit(True).alias("passed")),
        ]
    )
    return combined_df.groupBy("order_id").agg(
        count("landed_at").alias("received"),
        F.min("landed_at").alias("first_landed_at"),
        count("passed").alias("emitted"),
    )


def stream_late_orders(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count orders per batch that arrived more than a week after their order date, before it, or with no date.

    This shows how long daily sales keep changing after they are first published.
    """
    warehouse = follower_home(spark, source, warehouse, ORDERS)
    lateness = OrderLateness(warehouse)
    lateness.follow(silver_table(source, silver.ORDERS, warehouse).stream())
    return cast_decimals_to_double(lateness.table.read())


def stream_hourly_region_sales(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the order count, revenue and largest order per UTC hour and customer region.

    Orders from unknown customers are grouped under 'Unassigned'.
    """
    warehouse = follower_home(spark, source, warehouse, ORDERS)
    hourly_sales = HourlyRegionSales(
        warehouse, resolve_shop(spark, source).dim_customer()
    )
    hourly_sales.follow(silver_table(source, silver.ORDERS, warehouse).stream())
    return cast_decimals_to_double(hourly_sales.table.read())


def stream_sliding_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    days: int = 7,
) -> DataFrame:
    """Maintain the order count, exact distinct buyer count and revenue over sliding windows of ``days`` days.

    Distinct buyer counts are not additive across days, so these windows need their own table.
    """
    warehouse = follower_home(spark, source, warehouse, ORDERS)
    sliding_sales = SlidingSales(warehouse, days)
    sliding_sales.follow(silver_table(source, silver.ORDERS, warehouse).stream())
    return cast_decimals_to_double(sliding_sales.table.read())


def stream_order_item_match(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join each item to its order if the two landed within 14 days of each other.

    Returns one row per item, including unmatched items, with the delay in seconds until its order arrived.
    """
    warehouse = follower_home(spark, source, warehouse, ORDER_ITEMS, ORDERS)
    load_actions = [
        partial(silver_table, source, spec, warehouse)
        for spec in (silver.ORDER_ITEMS, silver.ORDERS)
    ]
    matches = ItemOrderMatch(warehouse)
    matches.follow(*run_concurrently(spark, load_actions))
    return cast_decimals_to_double(matches.read())


def stream_order_sessions(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize each customer's orders, allowing a gap of at most 30 minutes between orders.

    Returns one row per session. A multi-order session is often a single checkout that was split or submitted twice.
    """
    warehouse = follower_home(spark, source, warehouse, ORDERS)
    sessions = OrderSessions(warehouse)
    sessions.follow(silver_table(source, silver.ORDERS, warehouse).stream())
    return cast_decimals_to_double(sessions.table.read())


def stream_customer_milestones(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    milestones: Sequence[int] = DEFAULT_MILESTONES,
) -> DataFrame:
    """Record the order with which each customer's cumulative spend first reaches each milestone.

    Events are written once and are immutable, so a loyalty program can act on them.
    """
    warehouse = follower_home(spark, source, warehouse, ORDERS)
    tracker = CustomerMilestones(warehouse, milestones)
    tracker.follow(silver_table(source, silver.ORDERS, warehouse).stream())
    return cast_decimals_to_double(tracker.events.read())


def stream_customer_metrics(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Keep ``gold_customer_metrics`` current without recomputing it, by updating the customers of each load.

    Orders that come before their customer wait, and are then counted as ``early_orders`` too.
    """
    warehouse = follower_home(spark, source, warehouse, CUSTOMERS, ORDERS)
    kpis = CustomerKpis(warehouse)
    run_silver_consumer(
        kpis.follow, (silver.CUSTOMERS, silver.ORDERS), source, warehouse, loads
    )
    return cast_decimals_to_double(kpis.read())


def stream_product_performance(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Maintain ``gold_product_performance`` incrementally, updating only the products affected by each load.

    Items are buffered until their order arrives, with no timeout. A late-arriving product record backfills its name.
    """
    warehouse = follower_home(spark, source, warehouse, ORDER_ITEMS, ORDERS, PRODUCTS)
    kpis = ProductKpis(warehouse)
    run_silver_consumer(
        kpis.follow,
        (silver.ORDER_ITEMS, silver.ORDERS, silver.PRODUCTS),
        source,
        warehouse,
        loads,
    )
    return cast_decimals_to_double(kpis.read())
