"""Level-wise frequent itemset mining.

In each iteration, a row holds a frequent ``prefix``, its candidate extension items (``extend``) and the
number of baskets with that projection (tree projection, Agarwal et al., 2001). Arrays contain only frequent
items, of which there are at most (mean basket size / minimum support), however large any one basket
is. MLlib's FP-growth is not used because it overflows the stack on a basket of a few thousand items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillworks.operators.frames import materialize, union_by_name
from tillworks.operators.joins import join_dimension


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each frequent itemset of two or more sorted ``items`` with its support count (``baskets``).

    ``basket_items`` must hold distinct (``basket``, ``item``) rows. It is scanned twice and should be materialized.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .select("item")
    )
    baskets = join_dimension(
        basket_items, frequent_items, ["item"], "left_semi"
    ).groupBy("basket")
    projections = _merge_duplicate_projections(
        baskets.agg(sort_array(collect_list("item")).alias("extend")).select(
            F.slice("extend", 1, 0).alias("prefix"), "extend", lit(1).alias("baskets")
        )
    )
    itemsets_by_level = []
    while True:
        extended = _extend_prefixes(projections)
        frequent_extensions = materialize(
            extended.select("prefix", explode("extend").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )
        itemsets_by_level.append(
            frequent_extensions.select(
                array_append("prefix", col("item")).alias("items"), "baskets"
            )
        )

        # A larger itemset requires at least two frequent extensions of the same prefix.
        extensions_by_prefix = (
            frequent_extensions.groupBy("prefix")
            .agg(collect_list("item").alias("useful"))
            .filter(size("useful") > 1)
        )
        if extensions_by_prefix.isEmpty():
            return union_by_name(itemsets_by_level)
        pruned = join_dimension(extended, extensions_by_prefix, ["prefix"], "inner")
        projections = _merge_duplicate_projections(
            pruned.withColumn("extend", sort_array(array_intersect("useful", "extend")))
        )


def _merge_duplicate_projections(projections: DataFrame) -> DataFrame:
    grouped = projections.filter(size("extend") > 1).groupBy("prefix", "extend")
    return materialize(grouped.agg(F.sum("baskets").alias("baskets")))


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each candidate item except the last, keeping the subsequent items as candidates."""
    all_but_last = F.slice("extend", 1, size("extend") - 1)
    return projections.select(
        "*", posexplode(all_but_last).alias("position", "item")
    ).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("extend", col("position") + 2, size("extend")).alias("extend"),
        "baskets",
    )
