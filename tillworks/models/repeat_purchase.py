"""Predict repeat purchase probability with logistic regression on recent order history."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from tillworks.functions.money import total
from tillworks.operators.frames import materialize
from tillworks.plans import gold

# Half-lives, in days, for exponentially decayed order counts. Unlike raw counts, decayed counts are
# comparable between the shorter history at the training date and the full history.
_HALF_LIVES = (20, 60, 180)


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """For each customer with a sale before the cutoff, predict the probability of another within the horizon.

    To avoid leakage, the model is trained as of one horizon before the cutoff, so its features and labels
    exclude sales on or after the cutoff. ``bought_again`` is the actual outcome, included for evaluation.
    """
    training_date = cutoff - timedelta(days=horizon_days)
    snapshots = materialize(
        _build_features_and_labels(
            gold.filter_dated_sales(orders), [training_date, cutoff], horizon_days
        )
    )
    label = col("bought_again").cast("int")
    examples = snapshots.withColumns(
        {"features": array_to_vector("signals"), "label": label}
    )
    training_set, scoring_set = (
        examples.filter(col("as_of") == day) for day in (training_date, cutoff)
    )

    num_positives, num_examples = training_set.agg(
        count_if("bought_again"), count("*")
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(
            regParam=1e-3, tol=1e-4, probabilityCol="chances"
        ).fit(training_set)
        scored = model.transform(scoring_set).withColumn(
            "probability", vector_to_array("chances")[1]
        )
    else:
        scored = scoring_set.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select(
        "customer_id",
        "prior_orders",
        "prior_value",
        "recency_days",
        "bought_again",
        "probability",
    )


def _build_features_and_labels(
    sales: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features per customer and as-of date, labelled by whether they bought within the horizon."""
    age_days = date_diff("as_of", "order_date")
    prior_age_days = when(age_days > 0, age_days)
    decayed_counts = [
        log1p(F.sum(F.pow(0.5, prior_age_days / half_life)))
        for half_life in _HALF_LIVES
    ]
    snapshots = (
        sales.withColumn("as_of", explode(lit(as_of_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            count(prior_age_days).alias("prior_orders"),
            total(when(age_days > 0, col("order_total"))).alias("prior_value"),
            F.min(prior_age_days).alias("recency_days"),
            bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
            array(*decayed_counts, log(F.min(prior_age_days))).alias("signals"),
        )
    )
    return snapshots.filter(col("prior_orders") > 0)
