"""Tests for the landing zone and bronze ingestion."""

import gzip
import json
from pathlib import Path

import pytest

from tests.records import make_feed_df, make_order, collect_sorted_rows
from tillworks.feeds import FEEDS, ORDERS
from tillworks.jobs.validation import reconcile_landing
from tillworks.plans import silver
from tillworks.sources.exports import Exports
from tillworks.sources.landing import LandingZone
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.sinks import StreamTable


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path))


def make_bronze_table(warehouse: Warehouse) -> StreamTable:
    return StreamTable(warehouse, "bronze", "bronze", "Records as landed.")


def read_landed_files(landing_dir: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in landing_dir.glob("*/batch=*/*.json")}


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_landing_and_ingestion_preserve_all_values(
    spark, awkward_dir, landing, warehouse, feed
):
    source_df = Exports(spark, awkward_dir).records(feed)
    bronze = make_bronze_table(warehouse)
    landing.land(feed, source_df)
    bronze.append_stream(landing.stream(feed))

    # Compare by repr because NaN is not equal to itself.
    expected = list(map(repr, collect_sorted_rows(source_df)))
    assert list(map(repr, collect_sorted_rows(landing.read(feed)))) == expected
    assert (
        list(map(repr, collect_sorted_rows(bronze.read(), *source_df.columns)))
        == expected
    )
    assert (
        bronze.read()
        .filter(
            "_rescued_data IS NOT NULL OR _source_file IS NULL OR _ingested_at IS NULL"
        )
        .isEmpty()
    )


def test_landed_batch_is_not_overwritten(spark, landing, tmp_path):
    assert landing.land(ORDERS, make_feed_df(spark, ORDERS, [make_order("o1", 1)])) == [
        1
    ]
    files_before = read_landed_files(tmp_path)
    assert landing.land(
        ORDERS,
        make_feed_df(spark, ORDERS, [make_order("changed", 1), make_order("o2", 2)]),
    ) == [2]
    assert files_before.items() < read_landed_files(tmp_path).items()
    assert collect_sorted_rows(landing.read(ORDERS), "order_id") == [("o1",), ("o2",)]


def test_batch_number_is_parsed_from_external_file_name(landing, warehouse, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "batch_007.json").write_bytes(
        b'{"order_id": "o1"}\r\n\n{"order_id": "o2"}'
    )
    (tmp_path / "orders" / "extra.json").write_bytes(b'{"order_id": "o3"}\n')
    bronze = make_bronze_table(warehouse)
    bronze.append_stream(landing.stream(ORDERS))
    expected = [("o1", 7, False), ("o2", 7, False), ("o3", 0, False)]
    assert (
        collect_sorted_rows(bronze.read(), "order_id", "batch_no", "malformed")
        == expected
    )


def test_plain_json_lines_are_ordered_by_path_and_position_across_file_splits(
    landing, warehouse, tmp_path, settings
):
    def make_json_lines(status: str, order_numbers: range) -> str:
        records = (
            {
                "order_id": f"o{n}",
                "customer_id": "c",
                "status": status,
                "order_total": 1,
            }
            for n in order_numbers
        )
        return "".join(json.dumps(record) + "\n" for record in records)

    settings(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    orders_dir = tmp_path / "orders"
    bronze = make_bronze_table(warehouse)
    orders_dir.mkdir()
    (orders_dir / "batch_001_b.json").write_text(
        make_json_lines("CANCELLED", range(100))
    )
    (orders_dir / "batch_001_a.json").write_text(
        make_json_lines("SHIPPED", range(100))
        + make_json_lines("CANCELLED", range(99, -1, -1)) * 2
    )
    bronze.append_stream(landing.stream(ORDERS))
    (orders_dir / "batch_001.json").write_text(make_json_lines("CANCELLED", range(100)))
    bronze.append_stream(landing.stream(ORDERS))

    assert collect_sorted_rows(bronze.read(), "record_id") == [
        (i,) for i in range(1, 501)
    ]
    accepted = collect_sorted_rows(
        silver.ORDERS.accepted(bronze.read()), "record_id", "order_id", "status"
    )
    assert accepted == [(i + 1, f"o{i}", "SHIPPED") for i in range(100)]


def test_reconciliation_reports_pending_and_deleted_files(spark, landing, warehouse):
    bronze = make_bronze_table(warehouse)
    landing.land(
        ORDERS,
        make_feed_df(
            spark,
            ORDERS,
            [make_order("o1", 1), make_order("o2", 1), make_order("o3", 2)],
        ),
    )
    bronze.append_stream(landing.stream(ORDERS))
    landing.land(ORDERS, make_feed_df(spark, ORDERS, [make_order("o4", 3)]))
    landing.withdraw(ORDERS, 2)

    report_df = reconcile_landing(landing, ORDERS, bronze.read()).drop("entity")
    assert collect_sorted_rows(report_df) == [(1, 2, 2, 0), (2, 0, 1, 1), (3, 1, 0, 1)]


def test_compressed_batches_are_smaller_and_readable_alongside_uncompressed(
    spark, landing, warehouse, tmp_path
):
    gzip_landing = LandingZone(spark, str(tmp_path), compress=True)
    for batch_no, zone in enumerate([landing, gzip_landing], start=1):
        zone.land(
            ORDERS,
            make_feed_df(
                spark, ORDERS, [make_order(f"o{i} 🌿", batch_no) for i in range(500)]
            ),
        )
    [plain_file], [gzip_file] = (
        list(tmp_path.glob(f"orders/batch={i}/part-*")) for i in (1, 2)
    )
    assert 5 * gzip_file.stat().st_size < plain_file.stat().st_size
    assert len(gzip.decompress(gzip_file.read_bytes()).splitlines()) == 500

    bronze = make_bronze_table(warehouse)
    bronze.append_stream(gzip_landing.stream(ORDERS))
    expected = sorted((batch_no, f"o{i} 🌿") for batch_no in (1, 2) for i in range(500))
    for df in (bronze.read(), gzip_landing.read(ORDERS)):
        assert collect_sorted_rows(df, "batch_no", "order_id") == expected


@pytest.mark.parametrize(("lines", "files"), [(400, 1), (80_000, 4)])
def test_batch_is_compacted_only_when_partitions_are_small(
    spark, landing, tmp_path, lines, files
):
    landing.land_lines(
        ORDERS,
        spark.range(lines, numPartitions=4).selectExpr(
            "int(id < 0) batch_no", "'{}' line"
        ),
    )
    assert len(list(tmp_path.glob("orders/batch=0/part-*"))) == files
