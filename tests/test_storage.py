"""Tests for atomic, idempotent writes and table maintenance."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, lit, sha2

from tests.failures import InjectedFailure
from tests.records import collect_sorted_rows
from tillworks.jobs.maintenance import compact, count_data_files, find_obsolete_folders
from tillworks.operators.frames import create_local_df
from tillworks.storage import keyed
from tillworks.storage.folders import Folder
from tillworks.storage.keyed import FirstArrivalTable, MergeTable
from tillworks.storage.loads import LoadTable
from tillworks.storage.tables import SnapshotTable
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.sinks import StreamTable
from tillworks.streaming.triggers import run_available_now


def ids(df: DataFrame) -> list[int]:
    return [row[0] for row in collect_sorted_rows(df, "id")]


def make_partially_failing_df(spark) -> DataFrame:
    """Return a two-partition DataFrame for which one write task succeeds and the other fails."""
    return spark.range(0, 10, 1, 2).filter(
        assert_true(col("id") < 9, "power cut").isNull()
    )


@pytest.fixture
def loads(warehouse) -> LoadTable:
    return LoadTable(warehouse, "numbers", "silver", "Numbers.")


def test_append_is_idempotent_per_load_id(spark, warehouse, loads):
    loads.append(spark.range(2), 1)
    loads.append(spark.range(5, 7), 3)
    loads.append(spark.range(99), 3)
    assert ids(loads.read()) == ids(warehouse.read("numbers")) == [0, 1, 5, 6]
    assert (
        ids(loads.before(3)) == ids(loads.previous(3)) == ids(loads.load(1)) == [0, 1]
    )
    assert loads.before(1) is None
    with pytest.raises(ValueError, match="too late"):
        loads.append(spark.range(1), 2)


def test_failed_load_commits_no_rows(spark, warehouse, loads):
    loads.append(spark.range(1), 1)
    with pytest.raises(Exception, match="power cut"):
        loads.append(make_partially_failing_df(spark), 2)
    assert ids(loads.read()) == ids(warehouse.read("numbers")) == [0]
    loads.append(spark.range(1, 2), 2)
    assert ids(loads.read()) == [0, 1]


def test_retried_write_tasks_do_not_duplicate_rows(spark, warehouse, loads):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    loads.append(
        spark.range(0, 50_000, 1, 2).mapInArrow(fail_first_attempt, "id long"), 0
    )
    sink = StreamTable(warehouse, "copy", "gold", "A copy.")
    sink.append_stream(loads.stream().mapInArrow(fail_first_attempt, "id long"))
    assert (
        ids(warehouse.read("numbers"))
        == ids(warehouse.read("copy"))
        == list(range(50_000))
    )


def test_stream_rejects_existing_target_without_checkpoint(spark, loads):
    loads.append(spark.range(1), 0)
    with pytest.raises(ValueError, match="no checkpoint"):
        run_available_now([loads.stream()], loads, loads.append)


def test_snapshot_replace_is_atomic(spark, warehouse):
    table = SnapshotTable(warehouse, "numbers", "gold", "It's a \\ comment.")
    first_snapshot_df = table.replace(spark.range(2))
    with pytest.raises(Exception, match="power cut"):
        table.replace(make_partially_failing_df(spark))
    assert ids(warehouse.read("numbers")) == [0, 1]

    table.replace(spark.range(7, 8).withColumn("extra", lit("x")))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(7, "x")]
    assert ids(first_snapshot_df) == [0, 1]
    assert (
        spark.catalog.getTable(warehouse.sql_name("numbers")).description
        == table.comment
    )
    assert warehouse.properties("numbers")["quality"] == "gold"


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.sql_name("taken"))
    with pytest.raises(ValueError, match="managed table"):
        SnapshotTable(
            warehouse.within(warehouse.root / "other"), "taken", "gold", "Numbers."
        ).replace(spark.range(1))
    assert ids(warehouse.read("taken")) == [0, 1, 2]


def test_deduplication_keeps_first_record_per_key_across_loads(spark, warehouse):
    table = FirstArrivalTable(
        warehouse, "firsts", "silver", "Firsts.", key=["id"], nullable_key=True
    )
    schema = "id int, batch_no int, record_id long"
    table.admit(
        create_local_df(
            spark, [(1, 2, 10), (1, 1, 30), (1, 1, 20), (None, 1, 40)], schema
        ),
        0,
    )
    table.admit(create_local_df(spark, [(1, 3, 1), (None, 3, 2), (2, 3, 3)], schema), 1)
    assert collect_sorted_rows(table.read(), "id", "record_id") == [
        (None, 40),
        (1, 20),
        (2, 3),
    ]


def test_upserts_write_only_changed_keys_and_survive_changelog_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "_MOST_UNFOLDED_LOADS", 3)
    table = MergeTable(warehouse, "latest", "gold", "Latest.", key=["id"])
    steps = [
        (
            [(1, "a", False), (2, "b", False), (3, "c", False)],
            [(1, "a"), (2, "b"), (3, "c")],
        ),
        ([(1, None, False)], [(1, None), (2, "b"), (3, "c")]),
        ([(2, None, True), (3, None, True)], [(1, None)]),
        ([(3, "back", False)], [(1, None), (3, "back")]),
    ]
    for load_id, (changes, expected) in enumerate(steps):
        table.upsert(
            create_local_df(spark, changes, "id int, text string, _deleted boolean"),
            load_id,
        )
        assert collect_sorted_rows(table.changes.load(load_id)) == changes
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(warehouse.read("latest"))
            == expected
        )
    assert table.changes.read().count() == 2


def test_compaction_preserves_rows_without_replaying_them_to_streams(
    spark, warehouse, loads
):
    sink = StreamTable(warehouse, "copy", "gold", "A copy.")
    for load_id in range(3):
        loads.append(spark.range(4 * load_id, 4 * load_id + 4, 1, 2), load_id)
    sink.append_stream(loads.stream())
    assert count_data_files(loads) == 6

    compact(loads)
    assert count_data_files(loads) == 1
    loads.append(spark.range(99), 2)
    loads.append(spark.range(12, 14), 3)
    sink.append_stream(loads.stream())
    assert (
        ids(loads.read())
        == ids(warehouse.read("numbers"))
        == ids(sink.read())
        == list(range(14))
    )
    assert ids(loads.load(1)) == [4, 5, 6, 7]


def test_compaction_skips_large_files(spark, loads):
    loads.append(spark.range(0, 100_000, 1, 1), 0)
    loads.append(spark.range(0, 4, 1, 4), 1)
    compact(loads, target_file_bytes=100_000)
    assert [bool(part.compaction) for part in loads.parts()] == [False, True]
    assert count_data_files(loads) == 2


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, warehouse, loads, monkeypatch
):
    def fail_commit(*_) -> None:
        raise InjectedFailure

    loads.append(spark.range(0, 4, 1, 4), 0)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Folder, "commit_as", fail_commit)
        compact(loads)
    assert ids(loads.read()) == ids(warehouse.read("numbers")) == [0, 1, 2, 3]
    compact(loads)
    assert (count_data_files(loads), ids(loads.read())) == (1, [0, 1, 2, 3])


def test_only_superseded_folders_are_obsolete(spark, warehouse, loads):
    snapshot = SnapshotTable(warehouse, "snapshot", "gold", "Numbers.")
    for _ in range(2):
        snapshot.replace(spark.range(1))
    loads.append(spark.range(0, 4, 1, 4), 0)
    compact(loads)
    loads.append(spark.range(1), 1)
    obsolete = {
        str(folder).removeprefix(f"{warehouse.root}/")
        for folder in find_obsolete_folders(warehouse.root)
    }
    assert obsolete == {"numbers/loads/load=0", "snapshot/version=1"}


def test_warehouse_supports_special_characters_in_name_and_path(spark, tmp_path: Path):
    warehouse = Warehouse(spark, "spark_catalog.1st_shop", str(tmp_path / "Ida's shop"))
    table = LoadTable(warehouse, "numbers", "silver", "Numbers.")
    table.append(spark.range(0, 2, 1, 2), 0)
    assert ids(warehouse.read("numbers")) == [0, 1]
    compact(table)
    assert ids(warehouse.read("numbers")) == [0, 1]


def test_large_file_is_zstd_compressed_and_splittable(spark, warehouse):
    table = LoadTable(warehouse, "digests", "bronze", "Digests.")
    table.append(
        spark.range(500_000, numPartitions=1).select(
            sha2(col("id").cast("string"), 256).alias("hex")
        ),
        0,
    )
    [file_path] = table.read().inputFiles()
    metadata = pq.read_metadata(file_path)
    assert (
        metadata.num_row_groups > 1
        and metadata.row_group(0).column(0).compression == "ZSTD"
    )
