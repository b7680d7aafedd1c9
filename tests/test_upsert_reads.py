"""Tests for read efficiency on a large table after a few upserts."""

from tests.comparison import get_query_plan
from tests.records import collect_sorted_rows
from tests.traffic import get_operator_metric, get_exchange_row_counts
from tillworks.jobs.gold_layer import get_changes_since
from tillworks.operators.frames import create_local_df
from tillworks.storage.keyed import MergeTable, RebuildableTable
from tillworks.storage.loads import LoadTable


def test_rows_unaffected_by_upserts_are_not_shuffled(spark, warehouse):
    table = MergeTable(
        warehouse, "notes", "gold", "Notes.", key=["id"], nullable_key=True
    )
    table.upsert(
        spark.range(20_000).selectExpr(
            "nullif(id, 0) id", "md5(string(id)) text", "id = 3 _deleted"
        ),
        0,
    )
    upserts = [
        [(None, "new", False), (1, "old", False), (2, "gone", True)],
        [(1, "new", False), (-1, "new", False)],
    ]
    for load_id, rows in enumerate(upserts, start=1):
        table.upsert(
            create_local_df(spark, rows, "id bigint, text string, _deleted boolean"),
            load_id,
        )

    assert collect_sorted_rows(table.read().filter("id IS NULL OR id < 4")) == [
        (None, "new"),
        (-1, "new"),
        (1, "new"),
    ]
    assert table.read().count() == 19_999
    assert max(get_exchange_row_counts(table.read())) <= 5


def test_read_after_large_upsert_deduplicates_only_updated_keys(spark, warehouse):
    table = RebuildableTable(warehouse, "notes", "gold", "Notes.", key=["id"])
    columns = ("nullif(id, 99999) id", "sha2(string(id), 512) text")
    table.replace(
        spark.range(100_000).selectExpr(*columns, "'old' age", "id = 3 _deleted")
    )
    table.upsert(
        spark.range(99_990, 200_000).selectExpr(
            *columns, "'new' age", "id = 99990 _deleted"
        ),
        1,
    )

    assert collect_sorted_rows(table.read().groupBy("age").count()) == [
        ("new", 100_009),
        ("old", 99_989),
    ]
    assert table.read().columns == ["id", "text", "age"]
    assert (
        max(get_operator_metric(table.read(), "WindowGroupLimit", "numOutputRows"))
        < 100
    )


def test_join_input_is_prefiltered_only_when_much_larger_than_new_loads(
    spark, warehouse
):
    table = LoadTable(warehouse, "notes", "silver", "Notes.")
    for load_id, id_range in enumerate([(0, 5000), (5000, 10_000)]):
        table.append(
            spark.range(*id_range).selectExpr("id", "md5(string(id)) text"), load_id
        )
    table.append(create_local_df(spark, [(-1, "late")], "id bigint, text string"), 2)

    assert "Broadcast" not in get_query_plan(
        get_changes_since(table, 0).around(spark.range(2)), "simple"
    )
    assert collect_sorted_rows(
        get_changes_since(table, 1).around(spark.range(2)), "id"
    ) == [(0,), (1,)]
