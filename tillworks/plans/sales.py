"""Sales reports over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    desc_nulls_last,
    explode,
    grouping,
    lit,
    posexplode,
    row_number,
    sequence,
    trim,
    try_divide,
    unix_date,
    upper,
    when,
)

from tillworks.functions.dates import month_start
from tillworks.functions.money import total, sum_or_zero
from tillworks.functions.text import default_if_blank
from tillworks.operators.frames import materialize, union_by_name
from tillworks.operators.joins import join_dimension
from tillworks.operators.running import with_row_number
from tillworks.plans import gold
from tillworks.plans.silver import ORDER_STATUSES

_DAYS_PER_WEEK = 7
_ROLLUP_COLUMNS = ("order_month", "region", "category")


def rank_days_by_date(daily_sales: DataFrame) -> DataFrame:
    """Sort daily sales by date descending, nulls last, and add row numbers in both directions."""
    ranked = with_row_number(
        daily_sales, [desc_nulls_last("order_date")], "newest_first"
    )
    oldest_first = (ranked.agg(count("*")).scalar() + 1 - col("newest_first")).alias(
        "oldest_first"
    )
    return ranked.select("newest_first", oldest_first, *daily_sales.columns).sort(
        "newest_first"
    )


def rank_by_amount(df: DataFrame, amount_column: str, key_column: str) -> DataFrame:
    """Sort by amount descending, with nulls last and ties broken by key, and add the rank as ``place``."""
    return (
        with_row_number(df, [desc_nulls_last(amount_column), key_column], "place")
        .select("place", *df.columns)
        .sort("place")
    )


def top_n_by_amount(
    df: DataFrame, amount_column: str, key_column: str, top_n: int
) -> DataFrame:
    """Return the top N rows in ``rank_by_amount`` order. Each task keeps only its local top N, avoiding a global sort."""
    return df.sort(desc_nulls_last(amount_column), key_column).limit(top_n)


def rollup(items: DataFrame, order_facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units, orders and revenue by month, region and category (level 3), with subtotals down to level 0.

    An order has one month and one region. Pre-aggregating its items by category and flagging one row
    per order turns every distinct order count into a plain additive count.
    """
    sums = [
        F.sum("units_sold").alias("units_sold"),
        sum_or_zero("revenue").alias("revenue"),
    ]
    order_category_totals = (
        join_dimension(items, products.select("product_id", "category"), ["product_id"])
        .withColumnsRenamed({"quantity": "units_sold", "line_total": "revenue"})
        .groupBy("order_id", "category")
        .agg(*sums)
        # Even the largest order now has one row per category, so the window and the join share one shuffle.
        .withColumn(
            "stands_for_order",
            row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1,
        )
    )
    order_headers = gold.filter_sales(order_facts).select(
        "order_id",
        month_start("order_date").alias("order_month"),
        col("customer_region").alias("region"),
    )
    base_totals = (
        order_category_totals.join(order_headers, "order_id")
        .groupBy(*_ROLLUP_COLUMNS)
        .agg(
            *sums,
            count("*").alias("orders_in_category"),
            count_if("stands_for_order").alias("orders"),
        )
    )
    level = sum(1 - grouping(name) for name in _ROLLUP_COLUMNS)
    order_count = when(level == 3, F.sum("orders_in_category")).otherwise(
        F.sum("orders")
    )
    rollup_totals = base_totals.rollup(*_ROLLUP_COLUMNS).agg(
        level.alias("level"), order_count.alias("order_count"), *sums
    )
    return rollup_totals.select(
        "level", *_ROLLUP_COLUMNS, "units_sold", "order_count", "revenue"
    )


def payment_status_mix(orders: DataFrame) -> DataFrame:
    """Count orders by month and payment method, pivoted by status, with cancellation rate and revenue."""
    payment_method = default_if_blank(upper(trim("payment_method")), "UNSTATED")
    return orders.groupBy(
        month_start("order_date").alias("order_month"),
        payment_method.alias("payment_method"),
    ).agg(
        *(
            count_if(col("status") == status).alias(status.lower())
            for status in ORDER_STATUSES
        ),
        (count_if(~gold.is_sale()) / count("*")).alias("cancel_rate"),
        sum_or_zero(when(gold.is_sale(), col("order_total"))).alias("revenue"),
    )


def daily_trend(daily_sales: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with month-to-date total, 7-day moving average and week-over-week change.

    Each day's revenue is exploded onto the following seven days to avoid an unpartitioned window.
    """
    date = col("order_date")
    day_offset = col("age")
    revenue = col("revenue")
    daily_revenue = materialize(
        daily_sales.filter(date.isNotNull()).select(date, revenue)
    )
    date_spine = daily_revenue.agg(
        sequence(F.min(unix_date(date)), F.max(unix_date(date))).alias("days")
    ).select(posexplode("days").alias("day_no", "day"))
    lagged_revenue = daily_revenue.withColumn(
        "age", explode(lit(list(range(_DAYS_PER_WEEK + 1))))
    ).select((unix_date(date) + day_offset).alias("day"), day_offset, revenue)
    rolling_totals = (
        union_by_name([date_spine, lagged_revenue])
        .groupBy(date_from_unix_date("day").alias("order_date"))
        .agg(
            F.max("day_no").alias("day_no"),
            sum_or_zero(when(day_offset == 0, revenue)).alias("revenue"),
            sum_or_zero(when(day_offset < _DAYS_PER_WEEK, revenue)).alias(
                "week_revenue"
            ),
            total(when(day_offset == _DAYS_PER_WEEK, revenue)).alias("week_ago"),
        )
        .filter(col("day_no").isNotNull())
    )
    week_ago_revenue = col("week_ago")
    return rolling_totals.select(
        date,
        revenue,
        F.sum(revenue)
        .over(Window.partitionBy(month_start(date)).orderBy(date))
        .alias("month_to_date"),
        when(
            col("day_no") >= _DAYS_PER_WEEK - 1,
            col("week_revenue").cast("double") / _DAYS_PER_WEEK,
        ).alias("average_7_days"),
        try_divide(
            (revenue - week_ago_revenue).cast("double"), week_ago_revenue.cast("double")
        ).alias("week_change"),
    )
