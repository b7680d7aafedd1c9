"""Market basket analysis. A basket is the set of distinct products in a non-cancelled order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from tillworks.operators.frames import materialize
from tillworks.operators.itemsets import frequent_itemsets
from tillworks.operators.joins import join_dimension
from tillworks.operators.pairs import frequent_pairs
from tillworks.plans import gold


def _build_baskets(items: DataFrame, orders: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized (basket, item) rows and the number of baskets."""
    order_products = gold.sold_items(
        items.select("order_id", "product_id").distinct(), orders
    )
    basket_items = materialize(order_products.toDF("basket", "item"))
    return basket_items, basket_items.select("basket").distinct().count()


def product_pairs(items: DataFrame, orders: DataFrame, min_orders: int) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with lift and confidence both ways."""
    basket_items, basket_count = _build_baskets(items, orders)
    item_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        pairs = join_dimension(
            pairs,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
        )
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    return pairs.withColumns(
        {
            "confidence_a_to_b": pair_count / count_a,
            "confidence_b_to_a": pair_count / count_b,
            "lift": pair_count * basket_count / (count_a * count_b),
        }
    ).drop("orders_a", "orders_b")


def product_sets(
    items: DataFrame, orders: DataFrame, min_orders: int, min_support: float
) -> DataFrame:
    """Find frequent itemsets of two or more products that meet both ``min_orders`` and ``min_support``."""
    basket_items, basket_count = _build_baskets(items, orders)
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * basket_count))
    return frequent_itemsets(basket_items, min_count).select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("basket_count"),
        (col("baskets") / basket_count).alias("support"),
    )
