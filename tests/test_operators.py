"""Tests for the generic operators against brute-force results, using inputs that exercise skew handling."""

import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import col, desc, floor, lit, nullif, when

from tests.records import collect_sorted_rows
from tillworks.operators import joins
from tillworks.operators.components import connected_components
from tillworks.operators.dedup import first_per_key
from tillworks.operators.frames import create_local_df
from tillworks.operators.itemsets import frequent_itemsets
from tillworks.operators.joins import (
    prefiltered_semi_join,
    narrowed_to,
    prefiltered_anti_join,
    semi_join,
    anti_join,
)
from tillworks.operators.pairs import frequent_pairs
from tillworks.operators.quality import (
    Expectation,
    Rule,
    drop_invalid_rows,
    evaluate_checks,
    summarize_check_results,
)
from tillworks.operators.running import Earlier, with_row_number, running_in_ranges
from tillworks.operators.temporal import as_of_join, validity_periods


@pytest.fixture
def many_ranges(settings):
    """Disable AQE partition coalescing so that groups span multiple tasks."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def random_baskets() -> dict[int, list[int]]:
    rng = random.Random(3)
    sizes = [rng.randint(1, 4) for _ in range(120)] + [7, 8, 9, 12, 14]
    return {
        basket: sorted(rng.sample(range(14), size)) for basket, size in enumerate(sizes)
    }


def make_basket_items_df(spark, baskets: dict[int, list[int]]):
    return create_local_df(
        spark,
        [(key, item) for key, items in baskets.items() for item in items],
        "basket int, item int",
    )


def test_deduplication_keeps_first_row_per_key_including_null(spark):
    df = create_local_df(
        spark, [("a", 2), ("a", 1), (None, 4), (None, 3)], "key string, place int"
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["place"])) == [
        (None, 3),
        ("a", 1),
    ]


def test_null_join_keys_match_only_when_null_safe(spark):
    df = create_local_df(spark, [("a",), ("b",), (None,)], "key string")
    keys_df = create_local_df(spark, [("a",), ("a",), (None,)], "key string")
    assert collect_sorted_rows(semi_join(df, keys_df)) == [("a",)]
    assert collect_sorted_rows(semi_join(df, keys_df, null_safe=True)) == [
        (None,),
        ("a",),
    ]
    assert collect_sorted_rows(anti_join(df, keys_df, null_safe=True)) == [("b",)]


def test_null_condition_passes_rule_but_fails_expectation(spark):
    df = create_local_df(spark, [(None,), (-3,), (-2,), (1,), (2,)], "n int")
    checks = [
        Rule("negative", "n < 0"),
        Rule("odd", "n % 2 <> 0"),
        Expectation("small", "n < 5"),
    ]
    assert collect_sorted_rows(drop_invalid_rows(df, checks[:2])) == [(None,), (2,)]
    assert collect_sorted_rows(drop_invalid_rows(df, checks)) == [(2,)]
    expected = [("negative", 3, 2, 2), ("odd", 3, 2, 1), ("small", 4, 1, 0)]
    assert (
        collect_sorted_rows(
            summarize_check_results(evaluate_checks(df, checks), checks)
        )
        == expected
    )


@pytest.mark.parametrize("group", [[], ["key"]], ids=["whole table", "per key"])
def test_running_aggregates_accumulate_across_range_partitions(
    spark, many_ranges, group
):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["hot", "hot", "hot", None, f"k{n % 9}"]), rng.randint(-9, 9))
        for n in range(400)
    ]
    amount = col("amount")
    aggregates = {
        "sum": Earlier.sum(amount),
        "max": Earlier.max(amount),
        "count": Earlier.count(),
    }
    result_df = running_in_ranges(
        create_local_df(spark, rows, "n int, key string, amount int"),
        group,
        ["n"],
        **aggregates,
    )

    def compute_expected_row(n: int, key: str | None) -> tuple:
        preceding = [
            amount for _, row_key, amount in rows[:n] if row_key == key or not group
        ]
        return (
            (n, sum(preceding), max(preceding), len(preceding))
            if preceding
            else (n, None, None, None)
        )

    assert collect_sorted_rows(result_df, "n", *aggregates) == [
        compute_expected_row(n, key) for n, key, _ in rows
    ]


@pytest.mark.parametrize("short_history", [0, 3, 100])
def test_as_of_join_selects_latest_version_at_or_before_fact_time(
    spark, many_ranges, short_history
):
    rng = random.Random(2)
    times = {"hot": [*range(5, 60, 2), None], "calm": [10, 20], "undated": [None]}
    versions = [
        (key, time, None if time == 21 else f"{key}{time}")
        for key in times
        for time in times[key]
    ]
    facts = [
        (
            n,
            rng.choice([*times, "hot", "unknown", None]),
            rng.choice([*range(65), None]),
        )
        for n in range(400)
    ]
    joined_df = as_of_join(
        create_local_df(spark, facts, "id int, key string, at int"),
        create_local_df(spark, versions, "key string, since int, label string"),
        ["key"],
        fact_time="at",
        version_time="since",
        fact_id="id",
        short_history=short_history,
    )

    def get_version_as_of(key: str | None, fact_time: int | None) -> tuple:
        candidates = [
            (valid_from, label)
            for version_key, valid_from, label in versions
            if version_key == key and None not in (valid_from, fact_time)
        ]
        return max(
            (version for version in candidates if version[0] <= fact_time),
            default=(None, None),
        )

    assert collect_sorted_rows(joined_df, "id", "since", "label") == [
        (n, *get_version_as_of(key, fact_time)) for n, key, fact_time in facts
    ]


@pytest.mark.parametrize("short_history", [5, 1000])
def test_validity_periods_start_only_when_values_change(
    spark, many_ranges, short_history
):
    rng = random.Random(4)
    cities = {
        "hot": rng.choices(["a", "", None], k=200),
        "calm": [None, None, "a", None],
    }
    versions = [
        (key, time, city) for key in cities for time, city in enumerate(cities[key])
    ] + [("calm", None, "x")]
    df = create_local_df(spark, versions, "key string, time int, city string")

    expected = []
    for key in sorted(cities):
        period_starts = [
            next(run)
            for _, run in groupby(enumerate(cities[key]), lambda version: version[1])
        ]
        for version_no, ((start, city), (end, _)) in enumerate(
            pairwise([*period_starts, (None, None)]), start=1
        ):
            expected.append((key, version_no, city, start, end, end is None))
    assert (
        collect_sorted_rows(
            validity_periods(df, ["key"], "time", ["city"], short_history)
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(5).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((150, leaf) for leaf in range(100, 150)),
        (200, 200),
        (301, 300),
        (300, 301),
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in range(101, 151)),
        (301, 300),
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_local_df(spark, edges, "a int, b int"))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("min_baskets", "large_basket"), [(1, 5), (3, 2), (6, 5), (6, 100), (10, 1)]
)
def test_pair_counts_are_exact_for_any_large_basket_threshold(
    spark, side_by_side, min_baskets, large_basket
):
    baskets = random_baskets()
    actual = side_by_side(
        lambda **thresholds: collect_sorted_rows(
            frequent_pairs(make_basket_items_df(spark, baskets), **thresholds)
        )
    )
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(items, 2)
    )
    assert actual and actual == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_large_baskets_do_not_cause_pair_explosion(spark):
    # Self-joining the two large baskets would produce ten billion pairs.
    large_baskets_df = spark.range(200_000).select(
        (col("id") % 2).alias("basket"), floor(col("id") / 2).alias("item")
    )
    small_baskets_df = spark.range(100_000).select(
        (2 + floor(col("id") / 2)).alias("basket"), col("id").alias("item")
    )
    assert collect_sorted_rows(
        frequent_pairs(large_baskets_df.union(small_baskets_df), min_baskets=3)
        .groupBy("baskets")
        .count()
    ) == [(3, 50_000)]


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = random_baskets()
    counts = Counter(
        itemset
        for items in baskets.values()
        for size in range(2, 15)
        for itemset in combinations(items, size)
    )
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= 4
    )
    assert max(len(items) for items, _ in expected) >= 4
    assert (
        collect_sorted_rows(frequent_itemsets(make_basket_items_df(spark, baskets), 4))
        == expected
    )


def test_row_numbers_are_consecutive_per_group_across_range_partitions(
    spark, many_ranges
):
    df = spark.range(600).withColumn("group", when(col("id") % 7 > 0, col("id") % 2))
    numbered_rows = collect_sorted_rows(
        with_row_number(df, [desc("id")], "number", ["group"]), "group", "id", "number"
    )
    for _, group_rows in groupby(numbered_rows, lambda row: row[0]):
        row_numbers = [row_number for _, _, row_number in group_rows]
        assert row_numbers == list(range(len(row_numbers), 0, -1))


def test_saturated_key_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORD_BITS", 2)
    history_df = spark.range(2000).select(nullif("id", lit(0)).alias("key"))
    expected = [(None,), *((key,) for key in range(1, 2000, 20))]
    keys_df = create_local_df(spark, expected * 2, "key int")
    assert set(expected) < set(collect_sorted_rows(narrowed_to(history_df, keys_df)))
    assert collect_sorted_rows(prefiltered_semi_join(history_df, keys_df)) == expected
    assert collect_sorted_rows(prefiltered_anti_join(history_df, keys_df)) == [
        (key,) for key in range(1, 2000) if key % 20 != 1
    ]
