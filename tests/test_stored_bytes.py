"""Tests that stored files stay readable. Parquet v2 pages are smaller, but Spark cannot skip wide decimals in them."""

from tests.records import collect_sorted_rows
from tillworks.storage.loads import LoadTable


def test_filter_with_page_skipping_returns_correct_values(spark, warehouse):
    columns = (
        "id",
        "concat('RL-', nullif(id, id - id % 7)) name",
        "CAST(id / 4 AS decimal(28, 2)) total",
    )
    source_df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        *columns, "repeat(string(id), 30) text"
    )
    table = LoadTable(warehouse, "records", "bronze", "Records.")
    table.append(source_df, 0)

    text_filter = f"text IN ('{'54321' * 30}', '{'87654' * 30}')"
    for condition in (text_filter, "id BETWEEN 39990 AND 45000"):
        assert collect_sorted_rows(
            table.read().filter(condition)
        ) == collect_sorted_rows(source_df.filter(condition))
