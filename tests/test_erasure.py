"""Test that erasure deletes customers from every table and file, retains their sales and prevents re-ingestion."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.failures import InjectedFailure
from tests.records import (
    at,
    make_customer,
    make_feed_df,
    make_order,
    collect_sorted_rows,
)
from tillworks.cli import main
from tillworks.feeds import CUSTOMERS, ORDERS
from tillworks.jobs.erasure import CustomerErasure
from tillworks.jobs.medallion import Medallion
from tillworks.operators.frames import create_local_df
from tillworks.queries.changes import customer_history, dim_customer_upsert
from tillworks.queries.common import default_landing_zone
from tillworks.session import run_concurrently
from tillworks.storage.keyed import FirstArrivalTable
from tillworks.storage.warehouse import Warehouse

TABLES = "bronze_customers silver_customers customer_history dim_customer fact_orders gold_customer_metrics".split()

# Synthetic customers. Only the records to erase have the surname Quill.
RETAINED_CUSTOMERS = [
    make_customer("c2"),
    make_customer("C1"),
    make_customer(None),
    make_customer("c2", 2, city="Ashby", updated_at=at(days=3)),
]
ERASED_CUSTOMERS = [
    make_customer("c1", last_name="Quill"),
    make_customer("c1", last_name="Quill"),
    make_customer(" c1 ", last_name="Quill", city="Ashby", updated_at=at(days=1)),
    make_customer("c1", last_name="Quill", city="Ashby", updated_at=at(days=2)),
    make_customer("c1 ", 2, last_name="Quill", updated_at=at(days=9)),
    make_customer("c9", 2, last_name="Quill"),
]
ORDER_RECORDS = [
    make_order("o1"),
    make_order("o2", customer_id="c2"),
    make_order("o3", 2, status="CANCELLED", order_total=0.01),
]


def run_pipeline(
    warehouse: Warehouse,
    customers: list[dict],
    last_batch: int,
    full_refresh: bool = False,
) -> None:
    landing_zone = default_landing_zone(warehouse)
    for feed, records in ((CUSTOMERS, customers), (ORDERS, ORDER_RECORDS)):
        landing_zone.land(
            feed,
            make_feed_df(warehouse.spark, feed, records).filter(
                f"batch_no <= {last_batch}"
            ),
        )
    Medallion(warehouse).refresh(
        landing_zone.stream, full_refresh, only=[CUSTOMERS, ORDERS]
    )
    customer_history(warehouse.spark, warehouse, warehouse)


def snapshot_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(
            warehouse.read(name).drop("_load", "_source_file", "_ingested_at")
        )
        for name in TABLES
    }


def list_data_files(folder: object) -> set[Path]:
    return set(Path(str(folder).removeprefix("file:")).rglob("*.parquet"))


def files_with_erased_records(folder: object) -> set[Path]:
    return {
        path
        for path in list_data_files(folder)
        if "Quill" in str(pq.ParquetFile(path).read().to_pydict())
    }


def test_retried_erasure_matches_warehouse_that_never_ingested_the_customers(
    spark, warehouse, monkeypatch
):
    def inject_failure(*_) -> None:
        raise InjectedFailure("power cut")

    baseline = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        [
            lambda: run_pipeline(warehouse, RETAINED_CUSTOMERS + ERASED_CUSTOMERS, 1),
            lambda: run_pipeline(baseline, RETAINED_CUSTOMERS, 2),
        ],
    )
    requests_df = create_local_df(
        spark, [("c1",), (" c1",), ("c9",), (None,), (" ",)], "customer_id string"
    )
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(FirstArrivalTable, "replace_parts", inject_failure)
        CustomerErasure(warehouse).erase(requests_df)

    CustomerErasure(warehouse).erase(requests_df)
    assert CustomerErasure(warehouse).purge() == [] and not files_with_erased_records(
        warehouse.root
    )
    files_before = list_data_files(warehouse.root)
    CustomerErasure(warehouse).erase(requests_df)
    assert list_data_files(warehouse.root) == files_before

    run_pipeline(warehouse, RETAINED_CUSTOMERS + ERASED_CUSTOMERS, 2)
    assert snapshot_tables(warehouse) == snapshot_tables(baseline)
    report = collect_sorted_rows(CustomerErasure(warehouse).report())
    assert report == [("c1", 4, 3, 2, 1, 2, Decimal("10.01")), ("c9", 0, 0, 0, 1, 0, 0)]
    with pytest.raises(ValueError, match="expired loads of bronze_customers"):
        dim_customer_upsert(spark, warehouse)

    run_pipeline(warehouse, RETAINED_CUSTOMERS + ERASED_CUSTOMERS, 2, full_refresh=True)
    assert snapshot_tables(warehouse) == snapshot_tables(
        baseline
    ) and not files_with_erased_records(warehouse.root)


def test_obsolete_files_from_earlier_run_are_listed_but_not_deleted(
    spark, warehouse, tmp_path, capsys
):
    run_pipeline(warehouse, RETAINED_CUSTOMERS + ERASED_CUSTOMERS, 1)
    files_before = list_data_files(warehouse.root)
    requests_path = str(tmp_path / "requests")
    create_local_df(spark, [("c1",)], "customer_id string").write.parquet(requests_path)

    assert (
        main(
            ["erase", "--requests", requests_path, "--schema", warehouse.schema], spark
        )
        == 0
    )
    listed_files = set().union(
        *map(files_with_erased_records, capsys.readouterr().out.splitlines())
    )
    assert "Quill" not in str(snapshot_tables(warehouse))
    assert collect_sorted_rows(
        dim_customer_upsert(spark, warehouse), "customer_id"
    ) == [("C1",), ("c2",)]
    assert (
        files_before <= list_data_files(warehouse.root)
        and listed_files
        and listed_files == files_with_erased_records(warehouse.root)
    )
