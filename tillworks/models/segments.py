"""Customer segmentation using k-means on recency, order count and lifetime value."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p, unix_date

from tillworks.operators.frames import materialize
from tillworks.plans.customers import buyers


def segment_customers(
    customer_metrics: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each buyer to one of at most ``num_segments`` segments.

    Order count and lifetime value are log-transformed so that a few very large accounts do not
    dominate the clustering, and all three features are standardized.
    """
    customers = materialize(buyers(customer_metrics))
    latest_order_day = customers.agg(
        F.max(unix_date("most_recent_order_date"))
    ).first()[0]
    recency = lit(latest_order_day).cast("int") - unix_date("most_recent_order_date")
    customers = customers.select(
        "customer_id", recency.alias("recency_days"), "order_count", "lifetime_value"
    )
    if latest_order_day is None:
        return customers.withColumn("segment", lit(0))

    unscaled_features = array(
        col("recency_days").cast("double"),
        log1p("order_count"),
        log1p("lifetime_value"),
    )
    features = customers.withColumn("measures", array_to_vector(unscaled_features))
    features = (
        StandardScaler(inputCol="measures", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    # The default block solver fails when there are fewer customers than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        tol=1e-2,
        maxIter=50,
        solver="row",
        predictionCol="segment",
    ).fit(features)
    return model.transform(features).select(*customers.columns, "segment")
