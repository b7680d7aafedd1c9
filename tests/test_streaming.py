"""Tests for streaming jobs across multiple loads, failures and restarts."""

from collections.abc import Callable
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from tests.comparison import assert_matches_sql, expected_frame
from tests.failures import inject_write_failure
from tests.records import at, make_feed_df, make_order, collect_sorted_rows
from tillworks.feeds import ORDERS
from tillworks.functions.money import cast_decimals_to_double
from tillworks.plans import silver
from tillworks.plans.shop import Shop
from tillworks.queries import sql, streams
from tillworks.session import run_concurrently
from tillworks.sources.exports import Exports
from tillworks.sources.replay import Replay, filter_load_range
from tillworks.storage.keyed import MergeTable
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.bounded_dedup import BoundedDeduplicator
from tillworks.streaming.customer_kpis import CustomerKpis
from tillworks.streaming.item_match import ItemOrderMatch
from tillworks.streaming.layers import FeedTables
from tillworks.streaming.milestones import CustomerMilestones
from tillworks.streaming.order_totals import (
    HourlyRegionSales,
    OrderLateness,
    SlidingSales,
)
from tillworks.streaming.product_kpis import ProductKpis
from tillworks.streaming.sessions import OrderSessions

# The last batch number of each feed in each of three loads. The feeds deliberately advance at different rates.
LOAD_END_BATCHES = {
    silver.CUSTOMERS: (0, 40, 900),
    silver.PRODUCTS: (-2, 0, 900),
    silver.ORDERS: (5, 26, 900),
    silver.ORDER_ITEMS: (1, 40, 900),
}


class StreamingJobHarness(NamedTuple):
    """A freshly restarted job: its run function, the table it writes last and its result reader."""

    follow: Callable[[], None]
    table: MergeTable
    read: Callable[[], DataFrame]


def make_streaming_harnesses(
    warehouse: Warehouse, dim_customer: DataFrame
) -> dict[str, StreamingJobHarness]:
    customers, products, orders, items = (
        FeedTables(warehouse, spec).silver for spec in LOAD_END_BATCHES
    )
    milestones = CustomerMilestones(warehouse, busy_batch=2)
    item_match = ItemOrderMatch(warehouse)
    customer_kpis = CustomerKpis(warehouse)
    product_kpis = ProductKpis(warehouse)

    def make_orders_harness(job) -> StreamingJobHarness:
        return StreamingJobHarness(
            lambda: job.follow(orders.stream()), job.table, job.table.read
        )

    def make_tables_harness(job, *tables) -> StreamingJobHarness:
        return StreamingJobHarness(partial(job.follow, *tables), job.table, job.read)

    return {
        "stream_late_orders": make_orders_harness(OrderLateness(warehouse)),
        "stream_hourly_region_sales": make_orders_harness(
            HourlyRegionSales(warehouse, dim_customer)
        ),
        "stream_sliding_sales": make_orders_harness(SlidingSales(warehouse)),
        "stream_order_sessions": make_orders_harness(OrderSessions(warehouse)),
        "stream_customer_milestones": make_orders_harness(milestones)._replace(
            read=milestones.events.read
        ),
        "stream_order_item_match": make_tables_harness(item_match, items, orders),
        "stream_customer_metrics": make_tables_harness(
            customer_kpis, customers, orders
        ),
        "stream_product_performance": make_tables_harness(
            product_kpis, items, orders, products
        ),
    }


@pytest.fixture(scope="module")
def survivors(spark, awkward_dir) -> dict[str, StreamingJobHarness]:
    """Run all jobs over three loads. In the second, each job fails once before its final write and once after it."""
    warehouse = Warehouse.scratch(spark)
    shop = Shop(Exports(spark, awkward_dir).records)

    def load_silver(spec: silver.CleaningSpec, end_batch: int) -> None:
        table = FeedTables(warehouse, spec).silver
        table.admit(
            spec.valid(
                filter_load_range(shop.records(spec.feed), table.last_load(), end_batch)
            ),
            end_batch,
        )

    def run_with_failures(name: str, failure_modes: list[bool | None]) -> None:
        for after_writing in failure_modes:
            harness = make_streaming_harnesses(warehouse, shop.dim_customer())[name]
            if after_writing is not None:
                inject_write_failure(harness.table.changes, after_writing)
            with (
                nullcontext()
                if after_writing is None
                else pytest.raises(Exception, match="power cut")
            ):
                harness.follow()

    jobs = make_streaming_harnesses(warehouse, shop.dim_customer())
    for step, failure_modes in enumerate([[None], [False, True], [None]]):
        run_concurrently(
            spark,
            [
                partial(load_silver, spec, end_batches[step])
                for spec, end_batches in LOAD_END_BATCHES.items()
            ],
        )
        run_concurrently(
            spark, [partial(run_with_failures, name, failure_modes) for name in jobs]
        )
    return jobs


@pytest.mark.parametrize(
    "name", [name for name in sql.query_names() if name.startswith("stream_")]
)
def test_failures_and_restarts_do_not_change_the_result(survivors, awkward_dir, name):
    assert_matches_sql(
        cast_decimals_to_double(survivors[name].read()),
        sql.statement(name),
        awkward_dir,
    )


def test_late_order_merges_two_stored_sessions(spark, warehouse):
    orders = FeedTables(warehouse, silver.ORDERS).silver
    sessions = OrderSessions(warehouse)
    for load_id, minutes in enumerate([[0, 60, 500], [30]]):
        records = [
            make_order(f"o{minute}", load_id, order_timestamp=at(minutes=minute))
            for minute in minutes
        ]
        orders.admit(silver.ORDERS.valid(make_feed_df(spark, ORDERS, records)), load_id)
        sessions.follow(orders.stream())

    session_rows = collect_sorted_rows(
        warehouse.read("order_sessions"), "session_start", "session_end", "order_count"
    )
    assert session_rows == [
        (at(minutes=0), at(minutes=60), 3),
        (at(minutes=500), at(minutes=500), 1),
    ]
    assert sessions.table.changes.load(1).count() == 2


def test_dedup_state_persists_across_restarts_then_expires(spark, warehouse):
    records = [
        *[make_order("hot", 1)] * 50,
        make_order("old", 1, landed_at=at(weeks=-4000)),
        make_order("hot", 4),
    ]
    records += [
        make_order("new", 20),
        make_order("hot", 21),
        make_order("forty days old", 22, landed_at=at(weeks=21, days=-40)),
    ]
    replay = Replay(warehouse, "events", make_feed_df(spark, ORDERS, records))
    for end_batch in (1, 4, 20, 21, 22):
        deduplicator = BoundedDeduplicator(warehouse, "passed", ["order_id"], "21 days")
        if end_batch == 21:
            failing_deduplicator = BoundedDeduplicator(
                warehouse, "passed", ["order_id"], "21 days"
            )
            inject_write_failure(failing_deduplicator.remembered, after_writing=False)
            with pytest.raises(Exception, match="power cut"):
                failing_deduplicator.follow(replay.stream_up_to(end_batch))
        deduplicator.follow(replay.stream_up_to(end_batch))

    expected = [
        (1, "hot"),
        (51, "old"),
        (53, "new"),
        (54, "hot"),
        (55, "forty days old"),
    ]
    assert (
        collect_sorted_rows(deduplicator.table.read(), "record_id", "order_id")
        == expected
    )
    state_df = deduplicator.remembered.load(deduplicator.remembered.last_load())
    assert collect_sorted_rows(state_df, "order_id") == [
        ("forty days old",),
        ("hot",),
        ("new",),
    ]


def test_stateful_job_is_unaffected_by_other_jobs_finishing_between_loads(
    spark, awkward_dir, warehouse
):
    replay = Replay(
        warehouse,
        "events",
        make_feed_df(
            spark, ORDERS, [make_order("o1"), make_order("o1", 2), make_order("o2", 2)]
        ),
    )
    deduplicator = BoundedDeduplicator(warehouse, "passed", ["order_id"], "21 days")
    other_jobs = [
        partial(job, spark, awkward_dir)
        for job in (streams.stream_dedup_bounded, streams.stream_late_orders)
    ]
    run_concurrently(
        spark, [*other_jobs, partial(deduplicator.follow, replay.stream_up_to(1))]
    )
    deduplicator.follow(replay.stream_up_to(2))
    assert collect_sorted_rows(deduplicator.table.read(), "order_id", "batch_no") == [
        ("o1", 1),
        ("o2", 2),
    ]


@pytest.mark.parametrize("loads", [1, 3, 12])
def test_bounded_dedup_keeps_first_records_and_drops_duplicates_within_window(
    spark, sample_dir, side_by_side, loads
):
    def run(loads: int) -> tuple[DataFrame, DataFrame]:
        warehouse = Warehouse.scratch(spark)
        result = streams.stream_dedup_bounded(spark, sample_dir, warehouse, loads=loads)
        return result, warehouse.read("fresh_order_events").select("record_id")

    result, stored = (df.toArrow().to_pandas() for df in side_by_side(run))
    result = result.set_index("order_id").sort_index()
    records = expected_frame("judged_orders", sample_dir).sort_values(
        ["landed_at", "batch_no", "record_id"]
    )
    records = records[records["_validation_error"].isna()]
    landing_times = records.groupby("order_id").landed_at
    is_outside_window = (
        records.landed_at - landing_times.transform("min")
    ).dt.days >= 21

    assert result.received.to_dict() == landing_times.size().to_dict()
    assert list(result.first_landed_at) == list(landing_times.min())
    assert result.emitted.between(
        1, 1 + is_outside_window.groupby(records.order_id).sum()
    ).all()
    first_record_ids = set(records.drop_duplicates("order_id").record_id)
    assert (
        first_record_ids
        <= set(stored.record_id)
        <= first_record_ids | set(records.record_id[is_outside_window])
    )
