"""Incremental merge jobs must produce the same result regardless of load boundaries, reruns or failures."""

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql
from tests.failures import InjectedFailure, inject_write_failure
from tests.records import (
    at,
    make_customer,
    make_feed_df,
    make_order,
    collect_sorted_rows,
)
from tillworks.feeds import CUSTOMERS, ORDERS, FeedReader
from tillworks.functions.money import cast_decimals_to_double
from tillworks.jobs.backfill import MonthlyOrders
from tillworks.jobs.restatements import DailySalesLedger
from tillworks.jobs.upserts import (
    CurrentCustomers,
    CurrentOrders,
    CurrentProducts,
    CustomerHistory,
)
from tillworks.plans import silver
from tillworks.queries import sql
from tillworks.sources.exports import Exports
from tillworks.sources.replay import Replay, compute_load_boundaries
from tillworks.storage.loads import EMPTY_LOAD_ID
from tillworks.storage.warehouse import Warehouse

JOBS = {
    "daily_sales_restatements": DailySalesLedger,
    "customer_history": CustomerHistory,
    "order_status_upsert": CurrentOrders,
    "dim_customer_upsert": CurrentCustomers,
    "dim_product_upsert": CurrentProducts,
}


@pytest.mark.parametrize("name", JOBS)
def test_failed_job_resumes_after_new_batches_arrive(
    spark, awkward_dir, side_by_side, name
):
    def make_reader(max_batch_no: int) -> FeedReader:
        return (
            lambda feed: Exports(spark, awkward_dir)
            .records(feed)
            .filter(col("batch_no") <= max_batch_no)
        )

    def run(name: str) -> None:
        warehouse = Warehouse.scratch(spark)
        JOBS[name](warehouse).merge_new_batches(make_reader(1))

        failing_job = JOBS[name](warehouse)
        rows_before = collect_sorted_rows(
            warehouse.read(failing_job.table.name), *failing_job.table.key
        )
        inject_write_failure(failing_job.table.changes, after_writing=False)
        with pytest.raises(InjectedFailure):
            failing_job.merge_new_batches(make_reader(27))
        assert (
            collect_sorted_rows(
                warehouse.read(failing_job.table.name), *failing_job.table.key
            )
            == rows_before
        )

        job = JOBS[name](warehouse)
        job.merge_new_batches(make_reader(900))
        job.merge_new_batches(make_reader(900))
        # A job without state tables wrote nothing before failing, so it has no partial load to resume.
        assert [part.last for part in job.table.changes.parts()] == (
            [1, 27, 900] if job.state else [1, 900]
        )
        # Replaying old records is a no-op, even under a new load ID.
        job.apply(*map(make_reader(27), job.feeds), load_id=901)
        result_df = (
            job.read()
            if name == "dim_product_upsert"
            else cast_decimals_to_double(job.read())
        )
        assert_matches_sql(result_df, sql.statement(name), awkward_dir)

    side_by_side(run)


def test_streaming_job_rejects_batch_merge(spark, awkward_dir, warehouse):
    exports = Exports(spark, awkward_dir)
    job = CurrentCustomers(warehouse)
    job.follow(exports.stream_records)
    assert_matches_sql(job.read(), sql.statement("dim_customer_upsert"), awkward_dir)
    with pytest.raises(ValueError, match="follows a stream"):
        job.merge_new_batches(exports.records)


def test_out_of_order_batch_raises_with_batch_number(spark, warehouse):
    orders_df = make_feed_df(
        spark,
        ORDERS,
        [make_order(f"o{batch_no}", batch_no) for batch_no in (1, 2, 3, 4)],
    )
    initial_df = orders_df.filter("batch_no IN (1, 3)")
    CurrentOrders(warehouse).merge_new_batches(lambda _: initial_df)
    Replay(warehouse, "orders", initial_df).stream_up_to(3)
    with pytest.raises(ValueError, match="gone past orders batch 2;"):
        CurrentOrders(warehouse).merge_new_batches(lambda _: orders_df)
    with pytest.raises(ValueError, match="gone past orders batch 2;"):
        Replay(warehouse, "orders", orders_df)


def test_load_boundaries_cover_new_batches_in_ascending_order(spark):
    orders_df = make_feed_df(
        spark, ORDERS, [make_order("o1", batch_no) for batch_no in range(1, 11)]
    )
    assert compute_load_boundaries([orders_df], 3) == [4, 7, 10]
    assert compute_load_boundaries([orders_df], 5, after=8) == [9, 10]
    assert compute_load_boundaries([orders_df], 3, after=10) == []
    assert compute_load_boundaries([orders_df.limit(0)], 3) == [EMPTY_LOAD_ID]


def test_late_arriving_version_splits_existing_validity_period(spark, warehouse):
    history = CustomerHistory(warehouse)
    history.apply(
        make_feed_df(
            spark,
            CUSTOMERS,
            [
                make_customer("c1"),
                make_customer("c1", updated_at=at(days=2)),
                make_customer("c2"),
            ],
        ),
        1,
    )
    history.apply(
        make_feed_df(
            spark,
            CUSTOMERS,
            [make_customer("c1", 2, city="Oakby", updated_at=at(days=1))],
        ),
        2,
    )
    assert collect_sorted_rows(
        history.table.changes.load(2), "customer_id", "version_no", "city", "valid_to"
    ) == [
        ("c1", 1, "Elmby", at(days=1)),
        ("c1", 2, "Oakby", at(days=2)),
        ("c1", 3, "Elmby", None),
    ]


def test_ledger_restates_only_affected_dates(spark, warehouse):
    ledger = DailySalesLedger(warehouse)
    ledger.apply(
        make_feed_df(
            spark, ORDERS, [make_order("o1"), make_order("o2", order_timestamp=None)]
        ),
        1,
    )
    ledger.apply(
        make_feed_df(
            spark,
            ORDERS,
            [make_order("o1", 2), make_order("o3", 2, order_timestamp=None)],
        ),
        2,
    )
    restated_df = ledger.table.changes.load(2)
    assert collect_sorted_rows(
        restated_df, "order_date", "order_count", "customer_count", "revenue"
    ) == [(None, 2, 1, 20)]


def test_backfill_adds_files_only_to_partitions_with_new_orders(spark, warehouse):
    table = MonthlyOrders(warehouse)
    initial_orders = [
        make_order("o1"),
        make_order("o2", order_timestamp=at(days=40)),
        make_order("o3", order_timestamp=None),
    ]
    late_df = silver.ORDERS.accepted(
        make_feed_df(
            spark, ORDERS, [make_order("o4", 2), make_order("o3", order_timestamp=None)]
        )
    )
    table.backfill(silver.ORDERS.accepted(make_feed_df(spark, ORDERS, initial_orders)))
    files_before = set(table.read().inputFiles())

    table.backfill(late_df)
    table.backfill(late_df)
    [new_file] = set(table.read().inputFiles()) ^ files_before
    assert "order_month=2025-01-01" in new_file
    assert collect_sorted_rows(warehouse.read(table.name), "order_id") == [
        ("o1",),
        ("o2",),
        ("o3",),
        ("o4",),
    ]
