"""Point-in-time joins of facts to the customer or product version effective at order time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from tillworks.operators.frames import union_by_name
from tillworks.operators.joins import join_dimension
from tillworks.operators.temporal import as_of_join
from tillworks.plans import gold

_MIN_EPOCH_MICROS = -(2**63)


def orders_with_customer_as_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich each silver order with the customer's city and region at order time, and their current region.

    The current region is added to the versions first, so orders need one join instead of two. Each customer
    also gets a placeholder version at the minimum timestamp, to match orders that no actual version covers.
    """
    current_regions = gold.dim_customer(customers).select(
        "customer_id", col("region").alias("region_now")
    )
    history = customers.select(
        "customer_id",
        unix_micros("updated_at").alias("since"),
        col("updated_at").alias("version_at"),
        col("city").alias("city_then"),
        col("region").alias("region_then"),
    )
    versions = union_by_name(
        [
            join_dimension(history, current_regions, ["customer_id"]),
            current_regions.withColumn("since", lit(_MIN_EPOCH_MICROS)),
        ]
    )
    order_micros = coalesce(unix_micros("order_timestamp"), lit(_MIN_EPOCH_MICROS))
    facts = orders.select(
        "order_id", "customer_id", "order_timestamp", order_micros.alias("placed")
    )
    joined = as_of_join(
        facts,
        versions,
        ["customer_id"],
        fact_time="placed",
        version_time="since",
        fact_id="order_id",
    )
    return joined.drop("placed", "since")


def discounts_against_list(
    items: DataFrame, orders: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Return each sold item with its list price at order time and its discount (negative if sold above list)."""
    sold_items = gold.sold_items(items, orders, "order_timestamp").select(
        "order_item_id",
        "product_id",
        "quantity",
        col("unit_price").alias("sale_unit_price"),
        "order_timestamp",
    )
    list_prices = product_versions.select(
        "product_id", "updated_at", col("unit_price").alias("list_unit_price")
    )
    priced_items = as_of_join(
        sold_items,
        list_prices,
        ["product_id"],
        fact_time="order_timestamp",
        version_time="updated_at",
        fact_id="order_item_id",
    )
    discount = col("quantity") * (col("list_unit_price") - col("sale_unit_price"))
    return priced_items.drop("order_timestamp", "updated_at").withColumn(
        "discount", discount
    )
