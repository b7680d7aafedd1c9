"""Tests for the size of a load's key filter and when it is built."""

from functools import partial
from unittest.mock import Mock

from tests.records import collect_sorted_rows
from tests.traffic import get_exchange_row_counts
from tillworks.jobs import run_log
from tillworks.operators.joins import narrowed_to
from tillworks.storage.keyed import MergeTable


def test_filter_stays_small_and_selective_with_millions_of_keys(spark):
    filtered_df = narrowed_to(spark.range(-10_000, 1000), spark.range(2_000_000))
    assert max(get_exchange_row_counts(filtered_df, "Broadcast")) <= 2**20
    ids = filtered_df.toArrow()["id"].to_pylist()
    assert set(range(1000)) <= set(ids) and len(ids) < 1100


def test_run_log_builds_filter_only_when_load_is_much_smaller_than_table(
    spark, warehouse, monkeypatch
):
    filter_spy = Mock(wraps=narrowed_to)
    monkeypatch.setattr(run_log, "narrowed_to", filter_spy)
    table = MergeTable(warehouse, "ids", "gold", "Ids.", key=["id"])
    call_counts = []
    for load_id, id_range in enumerate([(0, 100), (90, 200), (199, 202)]):
        with run_log.RunLog(warehouse) as log:
            log.step(table, [], partial(table.upsert, spark.range(*id_range), load_id))
        call_counts.append(filter_spy.call_count)
    assert call_counts == [0, 0, 1]
    assert collect_sorted_rows(
        run_log.run_log_table(warehouse).read(), "table_rows"
    ) == [(100,), (200,), (202,)]
