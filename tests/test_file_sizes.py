"""Test that a load with many input splits is written once, in files that need no compaction."""

import pytest
from pyspark.sql import SparkSession

from tests.records import collect_sorted_rows
from tillworks.jobs.maintenance import AUTO_COMPACT_MIN_FILES_SAVED, compact
from tillworks.storage.keyed import FirstArrivalTable
from tillworks.storage.tables import estimate_write_tasks
from tillworks.streaming.sinks import StreamTable

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(("layer", "kept"), [("bronze", 400_010), ("silver", 400_000)])
def test_load_with_many_splits_needs_no_compaction(
    spark, warehouse, settings, tmp_path, layer, kept
):
    source_dir = str(tmp_path / "records")
    min_files_saved = max(AUTO_COMPACT_MIN_FILES_SAVED, 2 * cores(spark))
    records_df = spark.range(0, 400_010, 1, min_files_saved + 8).selectExpr(
        "id % 400000 id", "1 batch_no", "id record_id"
    )
    records_df.write.parquet(source_dir)
    settings({MAX_PARTITION_BYTES_KEY: "1m", "spark.sql.files.openCostInBytes": "1m"})
    if layer == "bronze":
        table = StreamTable(warehouse, "records", layer, "Records.")
        table.append_stream(
            spark.readStream.schema(records_df.schema).parquet(source_dir)
        )
    else:
        table = FirstArrivalTable(warehouse, "records", layer, "Records.", key=["id"])
        table.admit(spark.read.parquet(source_dir), 0)
    compact(table, min_files_saved=min_files_saved)

    assert [part.compaction for part in table.parts()] == [0]
    assert collect_sorted_rows(
        table.read().selectExpr("count(*) kept", "max(record_id) last")
    ) == [(kept, kept - 1)]


@pytest.mark.parametrize(
    ("split", "tasks_per_core"), [("1m", 1), ("8m", 2), ("16777216b", 4), ("128MB", 32)]
)
def test_write_task_count_grows_once_files_reach_target_size(
    spark, settings, split, tasks_per_core
):
    settings({MAX_PARTITION_BYTES_KEY: split})
    assert estimate_write_tasks(
        spark.range(0, 10_000, 1, 32 * cores(spark))
    ) == tasks_per_core * cores(spark)
