"""Product analytics: best sellers, ABC classification, idle products and the revenue bridge."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_diff,
    desc,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.dates import month_start
from tillworks.functions.money import mean_in_cents, total, sum_or_zero
from tillworks.operators.dedup import top_n_per_key
from tillworks.operators.frames import materialize
from tillworks.operators.running import Earlier, running_in_ranges
from tillworks.plans import gold

# Cumulative revenue thresholds. A product gets the first class whose threshold higher-ranked products have not reached.
ABC_PERCENTAGES = {"A": 80, "B": 95, "C": 100}


def _monthly_sales(item_facts: DataFrame) -> DataFrame:
    return (
        gold.filter_dated_sales(item_facts)
        .groupBy(month_start("order_date").alias("order_month"), "product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            sum_or_zero("line_total").alias("revenue"),
        )
    )


def monthly_best_sellers(
    item_facts: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the top N products by revenue for each month and category."""
    monthly_sales = gold.with_product(_monthly_sales(item_facts), products)
    top_products = top_n_per_key(
        monthly_sales,
        ["order_month", "category"],
        [desc("revenue"), "product_id"],
        top_n,
    )
    return top_products.select(
        "order_month",
        "category",
        "place",
        "product_id",
        "product_name",
        "units_sold",
        "revenue",
    )


def abc_classes(
    performance: DataFrame, percentages: Mapping[str, int] = ABC_PERCENTAGES
) -> DataFrame:
    """Classify products with positive revenue by cumulative revenue share, in descending revenue order."""
    revenue = col("revenue")
    product_revenue = performance.filter(revenue > 0).select("product_id", revenue)
    ranked = running_in_ranges(
        product_revenue, [], [revenue.desc(), "product_id"], ahead=Earlier.sum(revenue)
    )
    preceding_revenue = zeroifnull("ahead")
    total_revenue = col("whole")
    classes = (
        when(preceding_revenue * 100 < total_revenue * percentage, name)
        for name, percentage in percentages.items()
    )
    return ranked.withColumn("whole", ranked.agg(total(revenue)).scalar()).select(
        "product_id",
        revenue,
        (
            (preceding_revenue + revenue).cast("double") / total_revenue.cast("double")
        ).alias("cumulative_share"),
        coalesce(*classes).alias("abc_class"),
    )


def idle_products(
    item_facts: DataFrame, products: DataFrame, report_date: date, min_idle_days: int
) -> DataFrame:
    """Return active products that, as of ``report_date``, have never sold or last sold at least ``min_idle_days`` ago."""
    sold_items = gold.filter_sales(item_facts).filter(col("order_date") <= report_date)
    last_sales = sold_items.groupBy("product_id").agg(
        F.max("order_date").alias("last_sold_on")
    )
    idle_days = date_diff(lit(report_date), "last_sold_on")
    return (
        products.filter("active")
        .join(last_sales, "product_id", "left")
        .filter(idle_days.isNull() | (idle_days >= min_idle_days))
        .select(
            "product_id",
            "product_name",
            "category",
            "last_sold_on",
            idle_days.alias("idle_days"),
        )
    )


def revenue_bridge(item_facts: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four effects that sum to it exactly.

    Products that sold in only one of the two months are ``new_products`` or ``lost_products``. For the
    others, ``volume_effect`` is the change in units times the previous month's average price, and
    ``price_effect`` is the remainder.
    """
    monthly_sales = materialize(_monthly_sales(item_facts))
    first_month, last_month = monthly_sales.agg(
        F.min("order_month"), F.max("order_month")
    ).first()
    # Emit each product's monthly sales twice: for their own month, and as the baseline for the next month.
    month_offset = col("age")
    metrics = struct("units_sold", "revenue")
    comparison = (
        monthly_sales.withColumn("age", explode(lit([0, 1])))
        .groupBy(
            add_months("order_month", month_offset).alias("order_month"), "product_id"
        )
        .agg(
            F.max(when(month_offset == 0, metrics)).alias("now"),
            F.max(when(month_offset == 1, metrics)).alias("past"),
        )
        .filter((col("order_month") > first_month) & (col("order_month") <= last_month))
    )
    current, previous = col("now"), col("past")
    volume_effect = (current.units_sold - previous.units_sold) * mean_in_cents(
        previous.revenue, previous.units_sold
    )
    components = {
        "previous_revenue": previous.revenue,
        "volume_effect": volume_effect,
        "price_effect": current.revenue - previous.revenue - volume_effect,
        "new_products": when(previous.isNull(), current.revenue),
        "lost_products": when(current.isNull(), -previous.revenue),
        "revenue": current.revenue,
    }
    sums = (
        zeroifnull(F.sum(amount)).alias(name) for name, amount in components.items()
    )
    return (
        gold.with_product(comparison, products)
        .groupBy("order_month", "category")
        .agg(*sums)
    )
