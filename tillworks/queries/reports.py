"""Analytical reports derived directly from the raw feeds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.feeds import ORDER_ITEMS, ORDERS
from tillworks.functions.money import cast_decimals_to_double
from tillworks.plans import baskets, customers, products, sales, sketches
from tillworks.queries.common import Source, get_or_create_warehouse, resolve_shop
from tillworks.storage.tables import SnapshotTable
from tillworks.storage.warehouse import Warehouse


def daily_sales_sorted(spark: SparkSession, source: Source) -> DataFrame:
    """Sort daily sales by date descending, with both ascending and descending ranks."""
    return cast_decimals_to_double(
        sales.rank_days_by_date(resolve_shop(spark, source).daily_sales())
    )


def products_by_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all products with sales by revenue descending, breaking ties by id."""
    performance_df = (
        resolve_shop(spark, source).product_performance().drop("order_count")
    )
    return cast_decimals_to_double(
        sales.rank_by_amount(performance_df, "revenue", "product_id")
    )


def customers_by_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all customers by lifetime value descending, breaking ties by id."""
    metrics_df = (
        resolve_shop(spark, source)
        .customer_metrics()
        .drop("region", "most_recent_order_date")
    )
    return cast_decimals_to_double(
        sales.rank_by_amount(metrics_df, "lifetime_value", "customer_id")
    )


def top_products(spark: SparkSession, source: Source, count: int = 100) -> DataFrame:
    """Return the top ``count`` products by revenue."""
    return cast_decimals_to_double(
        sales.top_n_by_amount(
            resolve_shop(spark, source).product_performance(),
            "revenue",
            "product_id",
            count,
        )
    )


def top_customers(spark: SparkSession, source: Source, count: int = 100) -> DataFrame:
    """Return the top ``count`` customers by lifetime value."""
    metrics_df = resolve_shop(spark, source).customer_metrics()
    return cast_decimals_to_double(
        sales.top_n_by_amount(metrics_df, "lifetime_value", "customer_id", count)
    )


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each category's monthly revenue change into volume, price, new product and lost product effects."""
    shop = resolve_shop(spark, source)
    return cast_decimals_to_double(
        products.revenue_bridge(shop.sold_items(), shop.dim_product())
    )


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up units, orders and revenue by month, region and category, with subtotals and a grand total.

    ``level`` is the number of grouping columns used for a row, which distinguishes subtotal nulls from nulls in
    the data.
    """
    shop = resolve_shop(spark, source)
    return cast_decimals_to_double(
        sales.rollup(shop.items(), shop.fact_orders(), shop.dim_product())
    )


def top_products_per_category(
    spark: SparkSession, source: Source, places: int = 5
) -> DataFrame:
    """Return the top products by revenue for each category and month."""
    shop = resolve_shop(spark, source)
    return cast_decimals_to_double(
        products.monthly_best_sellers(shop.sold_items(), shop.dim_product(), places)
    )


def payment_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by month, payment method and status, to compare cancellations across payment methods."""
    return cast_decimals_to_double(
        sales.payment_status_mix(resolve_shop(spark, source).orders())
    )


def daily_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return a zero-filled daily revenue series for charting, with a month-to-date total and two weekly comparisons."""
    return cast_decimals_to_double(
        sales.daily_trend(resolve_shop(spark, source).daily_sales())
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the retention rate and spend of each monthly acquisition cohort in each subsequent month."""
    return cast_decimals_to_double(
        customers.cohort_retention(resolve_shop(spark, source).orders())
    )


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each buyer by recency, frequency and monetary value (RFM) quintile.

    5 is the best score. Quintiles are exact, and customers with equal values get equal scores.
    """
    return cast_decimals_to_double(
        customers.rfm_scores(resolve_shop(spark, source).customer_metrics())
    )


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that are transitively linked by shared emails and likely belong to the same person.

    Returns one row per account with its cluster's minimum id, size and total spend.
    """
    shop = resolve_shop(spark, source)
    return cast_decimals_to_double(
        customers.identity_clusters(shop.customers(), shop.customer_metrics())
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify products by cumulative revenue share: A for the first 80%, B for the next 15% and C for the rest."""
    return cast_decimals_to_double(
        products.abc_classes(resolve_shop(spark, source).product_performance())
    )


def unsold_active_products(
    spark: SparkSession,
    source: Source,
    report_date: date = date(2025, 12, 31),
    min_idle_days: int = 90,
) -> DataFrame:
    """Find active products with no sales for at least ``min_idle_days`` days, as candidates for delisting."""
    shop = resolve_shop(spark, source)
    return products.idle_products(
        shop.sold_items(), shop.dim_product(), report_date, min_idle_days
    )


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Count the orders containing each product pair, for cross-selling.

    Confidence is the fraction of one product's orders that also contain the other. A lift above 1 means that
    the products co-occur more often than expected if they were independent.
    """
    shop = resolve_shop(spark, source)
    return baskets.product_pairs(shop.items(), shop.orders(), min_orders)


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    min_orders: int = 10,
    min_support: float = 0.001,
) -> DataFrame:
    """Find frequent itemsets of two or more products, as candidates for bundling.

    An itemset must appear in at least ``min_orders`` orders and in at least a ``min_support`` fraction of all orders.
    """
    shop = resolve_shop(spark, source)
    return baskets.product_sets(shop.items(), shop.orders(), min_orders, min_support)


def approx_active_customers(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time distinct buyer counts, with about 1% error.

    A sketch of each day's buyers is stored, so longer periods do not require rescanning the orders.
    """
    table = SnapshotTable(
        get_or_create_warehouse(spark, warehouse),
        "daily_buyer_sketches",
        "gold",
        "Sketches of daily buyers.",
    )
    return sketches.active_customers(
        table.replace(
            sketches.daily_buyer_sketches(resolve_shop(spark, source).orders())
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate order value percentiles per region, without sorting the orders."""
    return sketches.order_value_quantiles(
        resolve_shop(spark, source).fact_orders(), percents
    )


def approx_hot_keys(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find product and customer ids that account for a large share of the raw records and cause join skew."""
    shop = resolve_shop(spark, source)
    return sketches.hot_keys(
        shop.records(ORDER_ITEMS), "product_id", min_share
    ).unionByName(sketches.hot_keys(shop.records(ORDERS), "customer_id", min_share))
