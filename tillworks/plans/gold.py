"""The gold layer: dimensions, facts and KPIs built from the silver tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    desc_nulls_last,
    zeroifnull,
)

from tillworks.feeds import ARRIVAL_ORDER
from tillworks.functions.money import mean_in_cents, total
from tillworks.operators.dedup import (
    first_per_key,
    find_duplicate_fingerprints,
    with_fingerprint,
)
from tillworks.operators.frames import union_by_name
from tillworks.operators.joins import join_dimension, narrowed_to

CUSTOMER_ATTRIBUTES = (
    "full_name",
    "email",
    "city",
    "state",
    "region",
    "created_at",
    "updated_at",
)
PRODUCT_ATTRIBUTES = ("product_name", "category", "unit_price", "active", "updated_at")


def is_sale() -> Column:
    """Check that a row is not cancelled. The result is null for an item without an order, so filters drop it."""
    return col("status") != "CANCELLED"


def filter_sales(df: DataFrame) -> DataFrame:
    """Return the orders or order items that are not cancelled."""
    return df.filter(is_sale())


def filter_dated_sales(df: DataFrame) -> DataFrame:
    """Return the sales with a non-null ``order_date``."""
    return filter_sales(df).filter(col("order_date").isNotNull())


def sold_items(items: DataFrame, orders: DataFrame, *order_cols: str) -> DataFrame:
    """Return the silver items of accepted, non-cancelled orders, with ``order_cols`` joined from the order."""
    return join_dimension(
        items,
        filter_sales(orders).select("order_id", *order_cols),
        ["order_id"],
        "inner",
    )


def with_full_name(customers: DataFrame) -> DataFrame:
    """Concatenate first and last name with a space. Null parts are skipped, so the result is never null."""
    return customers.withColumn("full_name", concat_ws(" ", "first_name", "last_name"))


def with_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product name and category, or nulls for an unknown product."""
    return join_dimension(
        df, products.select("product_id", "product_name", "category"), ["product_id"]
    )


def _get_latest_versions(versions: DataFrame, key_col: str) -> DataFrame:
    """Return the latest version per key by ``updated_at``, with nulls last and ties broken by earliest arrival."""
    return first_per_key(
        versions, [key_col], [desc_nulls_last("updated_at"), *ARRIVAL_ORDER]
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return each customer's latest version, regardless of arrival order. Nulls are not filled from older versions."""
    return with_full_name(_get_latest_versions(customers, "customer_id")).select(
        "customer_id", *CUSTOMER_ATTRIBUTES
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Return the latest silver record for each product, including inactive products."""
    return _get_latest_versions(products, "product_id").select(
        "product_id", *PRODUCT_ATTRIBUTES
    )


def fact_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return every order with its header total and the customer's current name and region (null if unmatched)."""
    customer_lookup = customers.select("customer_id", "full_name", "region").toDF(
        "customer_id", "customer_name", "customer_region"
    )
    return join_dimension(orders, customer_lookup, ["customer_id"]).select(
        "order_id",
        *customer_lookup.columns,
        "order_timestamp",
        "order_date",
        "status",
        "payment_method",
        "order_total",
    )


def fact_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return every item with its sale price and its order and product attributes (null if unmatched)."""
    headers = orders.select("order_id", "customer_id", "order_date", "status")
    # Join products last to avoid shuffling long product names with the items.
    return with_product(join_dimension(items, headers, ["order_id"]), products).select(
        "order_item_id",
        *headers.columns,
        "product_id",
        "product_name",
        "category",
        "quantity",
        col("unit_price").alias("sale_unit_price"),
        "line_total",
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Compute daily order count, customer count, revenue and average order value, excluding cancelled orders.

    Order IDs are unique here, so only customers need a distinct count, which avoids an Expand in the query plan.
    """
    daily_totals = (
        filter_sales(orders)
        .groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            total("order_total").alias("revenue"),
        )
    )
    return with_average_order_value(daily_totals)


def with_average_order_value(daily_totals: DataFrame) -> DataFrame:
    """Add ``average_order_value``: ``revenue`` divided by ``order_count``, rounded to the cent."""
    return daily_totals.withColumn(
        "average_order_value", mean_in_cents(col("revenue"), col("order_count"))
    )


def customer_metrics(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute order count, lifetime value and latest order date per customer, including those with no purchases."""
    return with_spending(customers, customer_spending(orders))


def customer_spending(orders: DataFrame) -> DataFrame:
    """Compute the ``customer_metrics`` aggregates for each customer ID with a sale, including unknown customers."""
    return (
        filter_sales(orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            total("order_total").alias("lifetime_value"),
            F.max("order_date").alias("most_recent_order_date"),
        )
    )


def with_spending(customers: DataFrame, spending: DataFrame) -> DataFrame:
    """Return each customer's name, region and spending, defaulting order count and lifetime value to zero."""
    metric_cols = (
        zeroifnull(name).alias(name) for name in ("order_count", "lifetime_value")
    )
    joined = customers.join(spending, "customer_id", "left")
    return joined.select(
        "customer_id", "full_name", "region", *metric_cols, "most_recent_order_date"
    )


def product_performance(item_facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units sold, distinct order count and revenue for each product with sales.

    Items are grouped by ID only and product names are joined afterwards, which keeps them out of both shuffles.
    """
    return enrich_product_totals(product_totals(item_facts), products)


def stored_product_performance(item_facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``product_performance`` for facts that are cheap to scan twice.

    A distinct count shuffles every (product, order) pair, and in a large catalogue nearly all of them twice. This
    counts items and subtracts duplicate pairs instead, so only the IDs of candidate duplicates are shuffled.
    """
    sales = filter_sales(item_facts)
    key_cols = ["product_id", "order_id"]
    pairs = with_fingerprint(
        sales.select(key_cols).filter(col("order_id").isNotNull()), key_cols
    )
    duplicates = (
        narrowed_to(pairs, find_duplicate_fingerprints(pairs))
        .groupBy(key_cols)
        .agg((count("*") - 1).alias("repeats"))
    )
    combined = union_by_name(
        [
            sales.select(*key_cols, "quantity", "line_total"),
            duplicates.drop("order_id").filter("repeats > 0"),
        ]
    )
    totals = combined.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        (count("order_id") - zeroifnull(F.sum("repeats"))).alias("order_count"),
        total("line_total").alias("revenue"),
    )
    return enrich_product_totals(totals, products)


def product_totals(item_facts: DataFrame) -> DataFrame:
    """Compute the ``product_performance`` aggregates by product ID."""
    return (
        filter_sales(item_facts)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            count_distinct("order_id").alias("order_count"),
            total("line_total").alias("revenue"),
        )
    )


def enrich_product_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product name and category to per-product totals, ahead of the metric columns."""
    return with_product(totals, products).select(
        "product_id", "product_name", "category", *totals.columns[1:]
    )
