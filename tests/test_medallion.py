"""End-to-end tests for the medallion refresh, using a synthetic dataset small enough to verify by hand."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from tests.failures import InjectedFailure, inject_write_failure
from tests.records import (
    at,
    make_customer,
    make_feed_df,
    make_order_item,
    make_order,
    make_product,
    collect_sorted_rows,
    write_exports,
)
from tillworks.feeds import ORDERS
from tillworks.jobs.medallion import Medallion, run_job
from tillworks.jobs.validation import REQUIRED_TABLES, ChecksFailed, validate
from tillworks.queries.changes import order_status_upsert
from tillworks.queries.silver import expect_or_drop_products, quarantine_replay
from tillworks.queries.streams import stream_order_sessions
from tillworks.sources.exports import Exports
from tillworks.sources.landing import LandingZone
from tillworks.storage.tables import SnapshotTable
from tillworks.storage.warehouse import Warehouse

FEED_RECORDS = {
    "customers": [
        make_customer("c1"),
        make_customer("c2", first_name="Bo", last_name=None),
        make_customer("c3", first_name="Cy"),
        make_customer(None),
        make_customer(
            " c2",
            2,
            first_name="Bo",
            last_name="Holm",
            region="South",
            updated_at=at(days=9),
        ),
        make_customer("c1", 2, region="outdated", updated_at=at(days=-9)),
    ],
    "products": [
        make_product("p1", product_name=" oak TRAY", active=True),
        make_product("p2", unit_price=-1.0),
        make_product("p2", 2, product_name="rake", category="garden", colour="green"),
        make_product("p1", 2, product_name="renamed", updated_at=at(days=9)),
    ],
    "orders": [
        make_order("o1", status="shipped", order_total=30.01),
        make_order("o2", customer_id="c3", status="CANCELLED"),
        make_order(
            "bad", customer_id=None, status="LOST", order_total=-5.0, note="by phone"
        ),
        make_order("o3", 2, customer_id="c2", order_timestamp=at(days=8)),
        make_order("o3", 2, customer_id="c2", order_timestamp=at(days=8)),
        make_order("late", 2, customer_id="c2"),
        make_order("o1", 2, status="CANCELLED"),
    ],
    "order_items": [
        make_order_item("i1", quantity=2, line_total=20.0),
        make_order_item("i2"),
        make_order_item("i3", order_id="o2"),
        make_order_item("i4", quantity=0),
        make_order_item("i5", 2, order_id="o3", product_id="p2"),
        make_order_item("i6", 2, order_id="never sent"),
    ],
}


def write_landing_files(landing_dir: Path, feed: str, records: list[dict]) -> None:
    """Write plain JSON Lines files to simulate an external source system."""
    (landing_dir / feed).mkdir(exist_ok=True)
    for record in map(dict, records):
        with open(
            landing_dir / feed / f"batch_{record.pop('batch_no'):03}.json", "a"
        ) as file:
            print(
                json.dumps(record, default=lambda timestamp: timestamp.isoformat()),
                file=file,
            )


def read_run_log(warehouse: Warehouse, table_name: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.read("refresh_run_log").filter(f"table_name = '{table_name}'"),
        "run_no",
        "status",
        *columns,
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Warehouse:
    landing_dir = tmp_path_factory.mktemp("landing")
    warehouse = Warehouse.scratch(spark)
    for feed, records in FEED_RECORDS.items():
        write_landing_files(landing_dir, feed, records)
    Medallion(warehouse).refresh(LandingZone(spark, str(landing_dir)).stream)
    return warehouse


def test_quarantined_row_keeps_first_error_rescued_data_and_ingestion_metadata(shop):
    [row] = shop.read("quarantine_orders").collect()
    assert (row["_validation_error"], row["_rescued_data"]) == (
        "missing_customer_id",
        '{"note":"by phone"}',
    )
    assert row["_source_file"].endswith("/orders/batch_001.json")
    assert row["_ingested_at"] <= row["_quarantined_at"]


def test_required_tables_have_metadata_and_pass_validation(spark, shop):
    for name in REQUIRED_TABLES:
        prefix = name.partition("_")[0]
        assert shop.properties(name)["quality"] == (
            "gold" if prefix in ("dim", "fact") else prefix
        )
        assert spark.catalog.getTable(shop.sql_name(name)).description
    validate(spark, shop.schema)


def test_validation_error_lists_all_failed_checks(spark, warehouse):
    SnapshotTable(warehouse, "silver_orders", "silver", "Faulty.").replace(
        make_feed_df(spark, ORDERS, [make_order(None)] * 2)
    )
    with pytest.raises(
        ChecksFailed,
        match=r"exists on dim_product .*unique_key on silver_orders \(observed 1\)",
    ):
        validate(spark, warehouse.schema)


def test_sql_expectation_drops_failing_rows_and_logs_counts(spark, warehouse, tmp_path):
    exports = write_exports(
        tmp_path,
        products=[
            make_product(f"p{price}", unit_price=price) for price in (5, 50, None)
        ],
    )
    valid_df = expect_or_drop_products(
        spark, exports, warehouse, name="cheap", condition="unit_price < 10"
    )
    assert collect_sorted_rows(valid_df, "product_id") == [("p5",)]
    assert collect_sorted_rows(
        warehouse.read("expectation_log"), "rule_name", "passed", "failed"
    ) == [("cheap", 1, 2)]


def test_full_refresh_drops_deleted_batch_and_incremental_runs_resume(
    spark, warehouse, tmp_path
):
    landing = LandingZone(spark, str(tmp_path))
    write_landing_files(
        tmp_path,
        "orders",
        [make_order("o1"), make_order("o2"), make_order(None), make_order("o1", 2)],
    )
    Medallion(warehouse).refresh(landing.stream, only=[ORDERS])

    landing.withdraw(ORDERS, 1)
    Medallion(warehouse).refresh(landing.stream, full_refresh=True, only=[ORDERS])
    assert collect_sorted_rows(
        warehouse.read("bronze_orders"), "order_id", "batch_no"
    ) == [("o1", 2)]
    assert warehouse.read("quarantine_orders").isEmpty()

    write_landing_files(tmp_path, "orders", [make_order("o1", 3), make_order("o2", 3)])
    Medallion(warehouse).refresh(landing.stream, only=[ORDERS])
    assert collect_sorted_rows(
        warehouse.read("silver_orders"), "order_id", "batch_no"
    ) == [("o1", 2), ("o2", 3)]


def test_downstream_consumers_reset_after_full_refresh(spark, warehouse, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    write_landing_files(tmp_path, "orders", [make_order("o1"), make_order("o2", 2)])
    for full_refresh, expected_count in [(False, 2), (True, 1)]:
        Medallion(warehouse).refresh(
            landing.stream, full_refresh, only=[ORDERS], skip_gold=True
        )
        stream_order_sessions(spark, warehouse, warehouse)
        order_status_upsert(spark, warehouse, warehouse)
        assert collect_sorted_rows(warehouse.read("order_sessions"), "order_count") == [
            (expected_count,)
        ]
        assert warehouse.read("current_orders").count() == expected_count
        landing.withdraw(ORDERS, 1)


def test_backlog_is_loaded_in_whole_batches_regardless_of_file_order(
    spark, warehouse, tmp_path
):
    for batch_no in (3, 1, 2):
        write_landing_files(
            tmp_path,
            "orders",
            [make_order("again", batch_no), make_order(f"o{batch_no}", batch_no)],
        )
    landing = LandingZone(spark, str(tmp_path), load_bytes=1)
    failing_pipeline = Medallion(warehouse)
    inject_write_failure(failing_pipeline.feeds[ORDERS].silver, after_writing=True)
    with pytest.raises(Exception, match="power cut"):
        failing_pipeline.refresh(landing.stream, only=[ORDERS])
    assert collect_sorted_rows(warehouse.read("silver_orders"), "order_id") == [
        ("again",),
        ("o1",),
    ]

    Medallion(warehouse).refresh(landing.stream, only=[ORDERS], skip_gold=True)
    silver_rows = collect_sorted_rows(
        warehouse.read("silver_orders"), "_load", "batch_no", "order_id"
    )
    assert silver_rows == [(0, 1, "again"), (0, 1, "o1"), (1, 2, "o2"), (2, 3, "o3")]


def test_next_run_backfills_promoted_column_after_failed_migration(
    spark, warehouse, tmp_path
):
    landing = LandingZone(spark, str(tmp_path))
    medallion = Medallion(warehouse)
    write_landing_files(
        tmp_path, "orders", [make_order("o1", till=4), make_order("o2", till="four")]
    )
    medallion.refresh(landing.stream, only=[ORDERS], skip_gold=True)
    ingestion_metadata = collect_sorted_rows(
        warehouse.read("bronze_orders"), "order_id", "_source_file", "_ingested_at"
    )
    medallion.feeds[ORDERS].bronze.replace_parts = Mock(side_effect=InjectedFailure)
    with pytest.raises(InjectedFailure):
        medallion.feeds[ORDERS].promote("till", "int")
    assert "till" not in warehouse.read("bronze_orders").columns

    write_landing_files(tmp_path, "orders", [make_order("o3", 2, till=5)])
    Medallion(warehouse).refresh(landing.stream, only=[ORDERS], skip_gold=True)
    tables = Medallion(warehouse).feeds[ORDERS]
    parts_before = tables.bronze.parts()
    tables.promote("till", "int")
    bronze_df = warehouse.read("bronze_orders")
    assert tables.bronze.parts() == parts_before and tables.silver.read().count() == 3
    assert collect_sorted_rows(bronze_df, "till", "_rescued_data") == [
        (None, '{"till":"four"}'),
        (4, None),
        (5, None),
    ]
    assert (
        collect_sorted_rows(bronze_df, "order_id", "_source_file", "_ingested_at")[:2]
        == ingestion_metadata
    )
    with pytest.raises(ValueError, match="already has"):
        tables.promote("Status", "int")


def test_landing_failure_prevents_refresh(spark, warehouse, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_job(
            Exports(spark, str(tmp_path / "absent")).records,
            LandingZone(spark, str(tmp_path)),
            warehouse,
        )
    assert Medallion(warehouse).stored_tables() == {}
