"""Tests for deduplicating a large load with few duplicates without a full shuffle."""

from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from tests.records import collect_sorted_rows
from tests.traffic import get_operator_metric, get_exchange_row_counts
from tillworks.operators.frames import materialize
from tillworks.storage.keyed import FirstArrivalTable


@pytest.mark.parametrize("key", [["id"], ["id", "updated_at"]])
def test_only_rows_with_duplicate_keys_are_shuffled(spark, warehouse, key):
    def make_batch_df(start: int, end: int, batch_no: int) -> DataFrame:
        columns = (
            "id",
            f"{batch_no} batch_no",
            "id record_id",
            "timestamp(NULL) updated_at",
        )
        return spark.range(start, end).selectExpr(*columns)

    table = FirstArrivalTable(
        warehouse, "firsts", "silver", "Firsts.", key=key, nullable_key=len(key) > 1
    )
    table.append = Mock(wraps=table.append)
    table.admit(make_batch_df(0, 10, 2).union(make_batch_df(0, 400_000, 1)), 0)
    table.admit(
        make_batch_df(799_990, 800_005, 4).union(make_batch_df(399_990, 800_000, 3)), 1
    )

    assert collect_sorted_rows(table.read().groupBy("batch_no").count()) == [
        (1, 400_000),
        (3, 400_000),
        (4, 5),
    ]
    assert all(
        max(get_exchange_row_counts(call.args[0])) < 100
        for call in table.append.call_args_list
    )


def test_duplicate_detection_shuffles_few_bytes_per_key_even_for_long_keys(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "tillworks.storage.keyed.materialize",
        materialize_spy := Mock(wraps=materialize),
    )
    df = spark.range(400_010).selectExpr(
        "lpad(id % 400000, 100, '0') name", "1 batch_no", "id record_id"
    )
    table = FirstArrivalTable(warehouse, "firsts", "silver", "Firsts.", key=["name"])
    table.admit(df, 0)

    assert collect_sorted_rows(
        table.read().selectExpr("count(*) kept", "max(record_id) last")
    ) == [(400_000, 399_999)]
    assert (
        max(
            get_operator_metric(
                materialize_spy.call_args.args[0], "Exchange", "dataSize"
            )
        )
        < 32 * 400_000
    )
