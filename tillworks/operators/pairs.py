"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Three optimizations prevent a very large basket from causing quadratic work in a single task:

* Items below the minimum support cannot be part of a frequent pair and are pruned first.
* A pair that occurs in n baskets must also occur outside the n - 1 largest baskets of either item (the prefix
  filter of Chaudhuri et al., 2006). Those baskets are therefore deferred: they generate no candidate pairs
  and are only probed for candidates from other baskets.
* A large basket that must still generate candidates is split into slices that different tasks process.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tillworks.operators.dedup import top_n_per_key
from tillworks.operators.frames import materialize
from tillworks.operators.joins import join_dimension, anti_join

# Bounds the number of probes per candidate pair. Deferring fewer baskets does not affect correctness.
_MAX_DEFERRED_BASKETS = 8


def frequent_pairs(
    members: DataFrame, min_baskets: int, large_basket_threshold: int = 500
) -> DataFrame:
    """Return each frequent pair (``item_a`` < ``item_b``) with its support count (``baskets``).

    ``members`` must hold distinct (``basket``, ``item``) rows. It is scanned several times and should be materialized.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    frequent_items = (
        members.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .select("item")
    )
    large_basket_sizes = (
        members.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > large_basket_threshold)
    )
    members = join_dimension(members, frequent_items, ["item"], "left_semi")

    if large_basket_sizes.isEmpty():
        pair_counts = _count(_generate_small_basket_pairs(members))
    else:
        large_basket_sizes = materialize(large_basket_sizes)
        small_baskets = join_dimension(
            members, large_basket_sizes, ["basket"], "left_anti"
        )
        large_baskets = materialize(
            join_dimension(members, large_basket_sizes, ["basket"], "inner")
        )
        deferred = top_n_per_key(
            large_baskets,
            ["item"],
            [desc("size"), "basket"],
            min(min_baskets - 1, _MAX_DEFERRED_BASKETS),
        )
        non_deferred = anti_join(large_baskets, deferred.select("basket", "item"))
        candidates = materialize(
            _count(
                _generate_small_basket_pairs(small_baskets).union(
                    _generate_large_basket_pairs(non_deferred, large_basket_threshold)
                )
            )
        )
        pair_counts = _count(
            candidates.union(
                _probe_deferred_baskets(candidates, deferred, large_baskets)
            )
        )
    return pair_counts.filter(col("baskets") >= min_baskets)


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets"))


def _generate_small_basket_pairs(members: DataFrame) -> DataFrame:
    baskets = members.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", posexplode("items").alias("position", "item_a"))
    later_items = F.slice("items", col("position") + 2, size("items"))
    return exploded.select(
        "item_a", explode(later_items).alias("item_b"), lit(1).alias("baskets")
    )


def _generate_large_basket_pairs(members: DataFrame, slice_size: int) -> DataFrame:
    num_slices = ceil(col("size") / slice_size)
    slice_id = pmod(xxhash64("item"), num_slices)
    all_slice_ids = explode(sequence(lit(0), num_slices - 1))
    left = members.select(
        "basket", slice_id.alias("slice"), col("item").alias("item_a")
    )
    right = members.select(
        "basket", all_slice_ids.alias("slice"), col("item").alias("item_b")
    )
    pairs = (
        left.hint("merge")
        .join(right, ["basket", "slice"])
        .filter(col("item_a") < col("item_b"))
    )
    return pairs.select("item_a", "item_b", lit(1).alias("baskets"))


def _probe_deferred_baskets(
    candidates: DataFrame, deferred: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return one row for each basket that contains a candidate pair but was deferred for either of its items."""
    deferred_by_item = deferred.groupBy("item").agg(collect_list("basket"))
    pairs = join_dimension(
        candidates, deferred_by_item.toDF("item_a", "aside_a"), ["item_a"], "inner"
    )
    pairs = join_dimension(
        pairs, deferred_by_item.toDF("item_b", "aside_b"), ["item_b"], "inner"
    )
    probes = pairs.select(
        "item_a", "item_b", explode(array_union("aside_a", "aside_b")).alias("basket")
    )
    for item_col in ("item_a", "item_b"):
        probes = join_dimension(
            probes,
            large_baskets.select("basket", col("item").alias(item_col)),
            ["basket", item_col],
            "left_semi",
        )
    return probes.select("item_a", "item_b", lit(1).alias("baskets"))
