from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col, greatest, lit, when

from tests.comparison import get_query_plan
from tests.llm.corpus import column, documents
from tillworks.llm import batches, blocks, fragments
from tillworks.llm.sampling import bounded_sample


def test_udf_receives_bounded_batches_and_is_evaluated_once_when_filtered(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 1000)
    docs = documents(spark, ["a" * 100] * 100 + ["b" * 5000]).withColumn(
        "dotted.name", lit(1)
    )
    result_df = batches.with_computed_columns(
        docs, col("text"), "rows int", lambda texts: [[len(texts)] * len(texts)]
    )
    batch_sizes = column(result_df, "rows")
    assert len(batch_sizes) == 101 and max(batch_sizes) <= 10 and batch_sizes[-1] == 1
    assert result_df.columns == ["doc_id", "text", "dotted.name", "rows"]
    assert (
        get_query_plan(result_df.filter("rows > 1"), "simple").count("ArrowEvalPython")
        == 1
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_df = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    assert invalid_df.select(batches.sanitize_text("text")).first()[0] == "a�"


def test_full_fragment_cache_resets_without_changing_results(monkeypatch):
    cache_misses = []
    cache = fragments.FragmentCache(
        lambda uncached: cache_misses.extend(uncached)
        or [list(text.encode()) for text in uncached]
    )
    split_rule = fragments.SplitRule(
        lambda prev_byte, next_byte: prev_byte != next_byte == ord(" ")
    )
    split_result = split_rule.fragments(pa.array(["skipped", "a b b", "", "a  b"])[1:])
    ids, offsets = cache.ids(*split_result)
    assert (bytes(ids.tolist()), offsets.tolist()) == (b"a b ba  b", [0, 5, 5, 9])
    cache.ids(*split_result)
    assert cache_misses == ["a", " b", "  b"]
    monkeypatch.setattr(fragments, "_CACHE_BYTES", 1)
    assert (
        cache.ids(*split_result)[0].tolist() == ids.tolist() and len(cache_misses) == 6
    )


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn(
        "kind", when(col("id") < 7, "rare").when(col("id") > 9, "common")
    )
    sample = sorted(bounded_sample(df, 50, "id", per="kind").collect())
    assert Counter((row.kind, row.population) for row in sample) == {
        ("rare", 7): 7,
        ("common", 4990): 50,
    }
    assert (
        sorted(bounded_sample(df.repartition(3), 50, "id", per="kind").collect())
        == sample
    )


def test_broadcasts_only_tables_within_row_threshold(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(blocks, "BROADCAST_ROWS", 10)
    plans = [
        get_query_plan(
            spark.range(99).join(blocks.materialize_for_join(spark.range(n)), "id"),
            "simple",
        )
        for n in (10, 11)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_hot_key_is_split_into_blocks_covering_each_pair_once(spark):
    df = spark.range(600).withColumn("key", greatest(col("id") - 589, lit(0)))

    def count_block_rows(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table({"left": [left.num_rows], "right": [right.num_rows]})

    block_sizes = blocks.meet_in_blocks(
        df, df, ["key"], lit(0.01), count_block_rows, "left long, right long"
    ).collect()
    assert sum(left * right for left, right in block_sizes) == 590 * 590 + 10
    assert max(map(max, block_sizes)) < 150
