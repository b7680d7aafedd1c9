"""Queries that train a model on historical feed data and generate predictions in the same run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions.money import cast_decimals_to_double
from tillworks.models.categories import predict_categories
from tillworks.models.forecast import forecast_revenue
from tillworks.models.recommendations import recommend
from tillworks.models.repeat_purchase import predict_repeat_purchases
from tillworks.models.segments import segment_customers
from tillworks.queries.common import Source, resolve_shop


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM) for campaign targeting.

    Segment numbers are arbitrary labels.
    """
    return cast_decimals_to_double(
        segment_customers(resolve_shop(spark, source).customer_metrics(), segments)
    )


def repeat_purchase_model(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict each customer's probability of ordering within 90 days after the cutoff.

    The model uses only sales before the cutoff. ``bought_again`` holds the actual outcome, for evaluation.
    """
    return cast_decimals_to_double(
        predict_repeat_purchases(resolve_shop(spark, source).orders(), cutoff)
    )


def category_revenue_forecast(
    spark: SparkSession, source: Source, days_ahead: int = 28
) -> DataFrame:
    """Forecast each category's daily revenue beyond the last sale, using weekly seasonality and trend."""
    return forecast_revenue(resolve_shop(spark, source).fact_order_items(), days_ahead)


def product_recommendations(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 11, 1),
    places: int = 10,
) -> DataFrame:
    """Recommend products that each customer has not yet bought, using collaborative filtering.

    Only purchases before the cutoff are used, leaving later ones as a holdout set for evaluation.
    """
    return recommend(
        resolve_shop(spark, source).sold_items().filter(col("order_date") < cutoff),
        places,
    )


def product_category_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each product's category from its name, without using its own label.

    Predictions impute missing categories. Products whose prediction differs from their label should be reviewed.
    """
    return predict_categories(resolve_shop(spark, source).dim_product())
