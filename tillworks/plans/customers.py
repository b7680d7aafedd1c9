"""Customer analytics: cohort retention, RFM scoring and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from tillworks.functions.dates import month_start, calendar_months_between
from tillworks.functions.money import MONEY_TOTAL, total
from tillworks.functions.text import is_email
from tillworks.operators.components import connected_components
from tillworks.operators.frames import materialize
from tillworks.operators.joins import join_dimension
from tillworks.operators.running import Earlier, running_in_ranges
from tillworks.plans import gold

_RFM_SCORE_LEVELS = 5


def buyers(customer_metrics: DataFrame) -> DataFrame:
    """Return the recency, frequency and monetary measures of customers with at least one dated sale."""
    measures = customer_metrics.select(
        "customer_id", "most_recent_order_date", "order_count", "lifetime_value"
    )
    return measures.filter(col("most_recent_order_date").isNotNull())


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each cohort, defined by first purchase month."""
    # Aggregate to one row per customer and month so no window partition has more rows than there are months.
    customer_months = gold.filter_dated_sales(orders).groupBy(
        "customer_id", month_start("order_date").alias("month")
    )
    activity = (
        customer_months.agg(total("order_total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def rfm_scores(customer_metrics: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value by exact quintile. Ties share a score.

    Running counts over the distinct values give the minimum value for each score. Customers are then
    compared with these thresholds (at most 15), which avoids sorting or joining them.
    """
    customers = materialize(buyers(customer_metrics))
    measures = {
        "recency_score": unix_date("most_recent_order_date").cast(MONEY_TOTAL),
        "frequency_score": col("order_count").cast(MONEY_TOTAL),
        "monetary_score": col("lifetime_value").cast(MONEY_TOTAL),
    }
    values = customers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    running_counts = running_in_ranges(
        values.groupBy("measure", "value").count(),
        ["measure"],
        ["value"],
        lower=Earlier.sum(col("count")),
    )
    score = 1 + call_function(
        "div",
        _RFM_SCORE_LEVELS * zeroifnull("lower"),
        customers.agg(count("*")).scalar(),
    )
    thresholds = (
        running_counts.withColumn("score", score)
        .groupBy("measure", "score")
        .agg(F.min("value"))
        .collect()
    )

    scores = dict.fromkeys(measures, lit(1))
    for name, score, min_value in sorted(thresholds):
        scores[name] = when(measures[name] >= min_value, score).otherwise(scores[name])
    return customers.withColumns(scores)


def identity_clusters(customers: DataFrame, customer_metrics: DataFrame) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared email address in any of their versions."""
    emails = materialize(
        customers.filter(is_email(col("email")))
        .select("email", "customer_id")
        .distinct()
    )
    # Link each account to the minimum customer ID for its email, which connects them without generating all pairs.
    email_groups = emails.groupBy("email").agg(
        F.min("customer_id").alias("lowest"), count("*").alias("holders")
    )
    edges = join_dimension(
        emails, email_groups.filter(col("holders") > 1), ["email"], "inner"
    )
    roots = connected_components(edges.select("customer_id", "lowest")).toDF(
        "customer_id", "root"
    )

    members = materialize(
        customer_metrics.join(roots, "customer_id", "left").select(
            "customer_id",
            coalesce("root", "customer_id").alias("cluster_id"),
            "lifetime_value",
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), total("lifetime_value").alias("cluster_value")
    )
    return join_dimension(members.drop("lifetime_value"), clusters, ["cluster_id"])
