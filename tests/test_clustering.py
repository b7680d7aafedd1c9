"""Tests for clustering tables by multiple columns."""

from pyspark.sql.functions import col, greatest, lit, size
from tests.records import collect_sorted_rows
from tillworks.jobs.clustering import cluster
from tillworks.queries import sql
from tillworks.session import unique_name
from tillworks.storage.loads import LoadTable


def test_splits_large_clusters_across_files_and_skewed_values_across_clusters(
    spark, warehouse
):
    table = LoadTable(warehouse, "points", "silver", "Points.")
    table.append(
        spark.range(4000).select("id", greatest(col("id") % 100, lit(80)).alias("hot")),
        0,
        "note",
    )
    rows_before = collect_sorted_rows(table.read())
    bounds_df = cluster(table, ["hot", "id"], clusters=5, file_bytes=table.size() // 6)

    assert collect_sorted_rows(
        bounds_df.select("cluster_no", "rows", size("files"))
    ) == [(cluster_no, 1000, 2) for cluster_no in range(4)]
    assert collect_sorted_rows(bounds_df, "min_hot", "max_hot") == [
        (80, 80),
        (80, 80),
        (80, 99),
        (80, 99),
    ]
    assert (
        collect_sorted_rows(warehouse.read("points"), "id", "hot") == rows_before
        and table.note() == "note"
    )


def test_computing_cluster_boundaries_does_not_copy_table(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillworks.operators.frames.scratch_path",
        lambda _, name: str(tmp_path / unique_name(name)),
    )
    table = LoadTable(warehouse, "points", "silver", "Points.")
    table.append(
        spark.range(18_000).selectExpr(
            "nullif(id % 101, 0) x", "id % 103 y", "sha2(string(id), 512) text"
        ),
        0,
    )

    assert (
        collect_sorted_rows(cluster(table, ["x", "y"], clusters=9), "rows")
        == [(2000,)] * 9
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < table.size() / 4
    )


def test_all_null_rows_are_distributed_evenly_across_clusters(spark, warehouse):
    table = LoadTable(warehouse, "points", "silver", "Points.")
    table.append(spark.range(400).selectExpr("int(NULL) x", "string(NULL) y"), 0)
    assert (
        collect_sorted_rows(cluster(table, ["x", "y"], clusters=4), "rows")
        == [(100,)] * 4
    )
