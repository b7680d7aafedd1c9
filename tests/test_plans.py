"""Tests for the physical plan properties that jobs need in order to scale to large datasets."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from tests.comparison import get_query_plan
from tests.records import collect_sorted_rows
from tillworks.operators.dedup import first_per_key
from tillworks.operators.frames import materialize
from tillworks.operators.joins import join_dimension
from tillworks.plans.shop import Shop
from tillworks.queries import reports
from tillworks.session import SHARED_FOLDER_SETTING, shared_folder
from tillworks.sources.exports import Exports
from tillworks.storage.buckets import BUCKETS_SETTING
from tillworks.storage.keyed import FirstArrivalTable, MergeTable
from tillworks.storage.loads import LoadTable
from tillworks.streaming.triggers import run_available_now

# Simulate large tables: disable automatic broadcasts and treat partitions of a few hundred KB as skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def shop(spark, sample_dir) -> Shop:
    return Shop(Exports(spark, sample_dir).records)


def make_skewed_facts(spark) -> DataFrame:
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(60_000).select(
        skewed_key.alias("key"), md5(col("id").cast("string")).alias("payload")
    )


def get_executed_join_plan(fact_df: DataFrame) -> str:
    """Run a window, two consecutive joins and an aggregation on the same key, and return the executed plan."""
    dim_df = first_per_key(
        fact_df.sparkSession.range(10_000).withColumn("key", col("id") % 5000),
        ["key"],
        ["id"],
    )
    joined_df = join_dimension(
        join_dimension(fact_df, dim_df, ["key"]),
        dim_df.withColumnRenamed("id", "other_id"),
        ["key"],
    )
    totals_df = joined_df.groupBy("key").agg(
        F.max("payload"), F.sum("id"), F.sum("other_id")
    )
    totals_df.collect()
    return get_query_plan(totals_df, "simple")


def test_daily_sales_prunes_columns_and_avoids_expand(shop, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(shop.daily_sales(), "simple")
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert "payment_method" not in read_schema and "landed_at" not in read_schema
    assert "Expand" not in plan


def test_partial_deduplication_runs_before_shuffle(shop):
    assert re.search(
        r"Exchange hashpartitioning\(order_item_id.*\n.*WindowGroupLimit.*Partial",
        get_query_plan(shop.items()),
    )


def test_gold_plans_avoid_forced_broadcasts_and_unscalable_operators(shop, settings):
    settings(LARGE_TABLE_CONF)
    for df in (
        shop.fact_orders(),
        shop.fact_order_items(),
        shop.customer_metrics(),
        shop.product_performance(),
    ):
        assert not re.search(
            "Broadcast|Cartesian|Python|SinglePartition", get_query_plan(df, "simple")
        )


def test_skew_join_optimization_applies_in_batch(spark, settings):
    settings(LARGE_TABLE_CONF)
    assert (
        get_executed_join_plan(make_skewed_facts(spark)).count(
            "SortMergeJoin(skew=true)"
        )
        == 2
    )


def test_skew_join_optimization_applies_in_streaming(spark, warehouse, settings):
    settings(LARGE_TABLE_CONF)
    source, target = (
        LoadTable(warehouse, name, "silver", "Facts.") for name in ("facts", "target")
    )
    plans = []

    def process_batch(batch_df: DataFrame, load_id: int) -> None:
        plans.append(get_executed_join_plan(batch_df))
        target.append(batch_df.limit(0), load_id)

    source.append(make_skewed_facts(spark), 0)
    run_available_now([source.stream()], target, process_batch)
    assert plans[0].count("SortMergeJoin(skew=true)") == 2


def uses_bucketed_scan(df: DataFrame) -> bool:
    """Return whether the plan has a bucketed scan, which Spark uses only when it avoids shuffling the table."""
    return "Bucketed: true" in get_query_plan(df, "formatted")


@pytest.mark.parametrize("buckets", ["", "4", "40"])
def test_deduplication_does_not_shuffle_bucketed_history(
    spark, warehouse, settings, buckets
):
    def open_table() -> FirstArrivalTable:
        return FirstArrivalTable(warehouse, "firsts", "silver", "Firsts.", key=["id"])

    def make_records(count: int, batch_no: int) -> DataFrame:
        return spark.range(count).withColumns(
            {"batch_no": lit(batch_no), "record_id": col("id")}
        )

    settings(LARGE_TABLE_CONF | {f"{BUCKETS_SETTING}.firsts": buckets})
    open_table().admit(make_records(30, 1), 1)
    # Changing the bucket setting must not affect how existing files are read.
    settings({f"{BUCKETS_SETTING}.firsts": "7"})
    table = open_table()
    table.append = Mock(wraps=table.append)
    table.admit(make_records(50, 2), 2)

    assert uses_bucketed_scan(table.append.call_args.args[0]) == bool(buckets)
    assert collect_sorted_rows(
        warehouse.read("firsts").groupBy("batch_no").count()
    ) == [(1, 30), (2, 20)]


@pytest.mark.parametrize("key", [["id"], ["id", "updated_at"]])
def test_deduplication_shuffles_only_matching_stored_keys_by_default(
    spark, warehouse, settings, key
):
    def make_records(start: int, end: int) -> DataFrame:
        return spark.range(start, end).selectExpr(
            "id", "1 batch_no", "id record_id", "timestamp(NULL) updated_at"
        )

    settings(LARGE_TABLE_CONF)
    table = FirstArrivalTable(
        warehouse, "firsts", "silver", "Firsts.", key=key, nullable_key=len(key) > 1
    )
    table.admit(make_records(0, 300_000), 1)
    table.append = Mock()
    table.admit(make_records(299_998, 300_003), 2)

    appended_df = table.append.call_args.args[0]
    assert sorted(row.id for row in appended_df.collect()) == [
        300_000,
        300_001,
        300_002,
    ]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", get_query_plan(appended_df, "formatted")
    )
    assert max(map(float, shuffle_row_counts)) <= 5


def test_table_is_bucketed_after_reaching_size_threshold(
    spark, warehouse, settings, monkeypatch
):
    def make_records(count: int) -> DataFrame:
        return spark.range(count).selectExpr("id", "1 batch_no", "id record_id")

    settings(LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "4"})
    table = FirstArrivalTable(warehouse, "firsts", "silver", "Firsts.", key=["id"])
    table.admit(make_records(30), 0, "how far")
    table.bucket_if_due()
    assert table.buckets is None
    monkeypatch.setattr("tillworks.storage.buckets.BUCKETED_FROM_BYTES", 1)
    table.bucket_if_due()
    assert (table.buckets, table.note()) == (4, "how far")

    for load_id, count in enumerate([0, 50], start=1):
        table = FirstArrivalTable(warehouse, "firsts", "silver", "Firsts.", key=["id"])
        table.append = Mock(wraps=table.append)
        table.admit(make_records(count), load_id)
    assert uses_bucketed_scan(table.append.call_args.args[0])
    assert collect_sorted_rows(warehouse.read("firsts"), "id") == [
        (i,) for i in range(50)
    ]


def test_bucketed_upserts_are_merged_and_read_without_shuffling_the_table(
    spark, warehouse, settings
):
    settings(LARGE_TABLE_CONF | {f"{BUCKETS_SETTING}.totals_changes": "4"})
    table = MergeTable(warehouse, "totals", "gold", "Totals.", key=["id"])
    for load_id in range(3):
        table.accumulate(
            spark.range(10 * load_id, 30).withColumn("hits", lit(1)),
            load_id,
            {"hits": F.sum},
        )
    table.fold()

    assert uses_bucketed_scan(table.with_stored(spark.range(5), 3))
    assert "Exchange" not in get_query_plan(table.read(), "simple")
    assert collect_sorted_rows(table.read()) == [(i, i // 10 + 1) for i in range(30)]


def test_top_products_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        reports.top_products(spark, sample_dir), "simple"
    )


@pytest.mark.parametrize(
    "report", [reports.daily_sales_sorted, reports.customers_by_lifetime_value]
)
def test_full_rankings_are_ordered_across_multiple_partitions(
    spark, sample_dir, settings, report
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = report(spark, sample_dir)
    ranks = [row[0] for row in ranked_df.collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    assert len(ranked_df.inputFiles()) > 1


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
