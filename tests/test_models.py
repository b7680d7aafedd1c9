"""Tests for the models on holdout data, against brute-force fits, and with insufficient training data."""

import re
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparison import expected_frame, get_query_plan
from tests.records import at, make_feed_df, make_order, collect_sorted_rows
from tillworks.feeds import ORDERS
from tillworks.models.categories import predict_categories
from tillworks.models.forecast import forecast_revenue
from tillworks.models.recommendations import _update_responsibilities, recommend
from tillworks.models.repeat_purchase import predict_repeat_purchases
from tillworks.models.segments import segment_customers
from tillworks.plans import silver
from tillworks.queries import predictions

CUTOFF = date(2025, 10, 1)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
        for k in set(labels)
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_converge_and_outperform_monetary_quintiles(spark, sample_dir):
    result = predictions.customer_segments(spark, sample_dir).toPandas()
    scores = expected_frame("customer_rfm_scores", sample_dir)
    merged = result.merge(scores, on=["customer_id", "order_count", "lifetime_value"])
    assert len(merged) == len(result) == len(scores)
    latest_date = merged.most_recent_order_date.max()
    assert list(merged.recency_days) == [
        (latest_date - day).days for day in merged.most_recent_order_date
    ]

    features = np.column_stack(
        [
            merged.recency_days,
            np.log1p(merged.order_count),
            np.log1p(merged.lifetime_value),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = merged.segment.to_numpy()
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments).mean() >= 0.97
    assert within_cluster_sum_of_squares(
        features, segments
    ) < 0.7 * within_cluster_sum_of_squares(features, merged.monetary_score.to_numpy())


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_identical_customers_share_a_segment(spark, customers):
    rows = [(f"c{i}", CUTOFF, 2, 5.0) for i in range(customers)] + [
        ("never bought", None, 0, 0.0)
    ]
    schema = "customer_id string, most_recent_order_date date, order_count long, lifetime_value double"
    segments = collect_sorted_rows(
        segment_customers(spark.createDataFrame(rows, schema)),
        "recency_days",
        "segment",
    )
    assert segments == [(0, 0)] * customers


def test_repeat_purchase_model_outperforms_order_count_and_constant_baselines(
    spark, sample_dir
):
    result = (
        predictions.repeat_purchase_model(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    sales = expected_frame("sold_orders", sample_dir).dropna(subset="order_date")
    prior_sales = sales[sales.order_date < CUTOFF].groupby("customer_id")
    holdout_sales = sales[sales.order_date.between(CUTOFF, CUTOFF + timedelta(days=89))]
    assert result.prior_orders.to_dict() == prior_sales.size().to_dict()
    assert list(result.prior_value) == [
        float(value) for value in prior_sales.order_total.sum()
    ]
    assert list(result.recency_days) == [
        (CUTOFF - day).days for day in prior_sales.order_date.max()
    ]
    assert list(result.bought_again) == list(
        result.index.isin(holdout_sales.customer_id)
    )

    labels = result.bought_again
    assert result.probability.between(0, 1).all()
    assert roc_auc(result.probability, labels) > roc_auc(result.prior_orders, labels)
    assert ((result.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_sales_on_or_after_cutoff_do_not_leak_into_probabilities(spark):
    history = [
        make_order(
            f"o{n}", customer_id=f"c{n % 17}", order_timestamp=at(days=n * n % 270)
        )
        for n in range(40)
    ]
    future = [
        make_order(f"f{n}", customer_id=f"c{n}", order_timestamp=at(days=273 + n))
        for n in range(9)
    ]

    def predict_probabilities(records: list[dict]) -> dict[str, float]:
        scored_df = predict_repeat_purchases(
            silver.ORDERS.accepted(make_feed_df(spark, ORDERS, records)), CUTOFF
        )
        return dict(collect_sorted_rows(scored_df, "customer_id", "probability"))

    baseline = predict_probabilities(history)
    assert len(set(baseline.values())) > 1
    assert predict_probabilities(history + future) == pytest.approx(baseline)


def test_probability_defaults_to_half_with_insufficient_history(spark):
    orders_df = silver.ORDERS.accepted(
        make_feed_df(spark, ORDERS, [make_order("o1", order_timestamp=at(days=270))])
    )
    assert collect_sorted_rows(
        predict_repeat_purchases(orders_df, CUTOFF), "bought_again", "probability"
    ) == [(False, 0.5)]


def test_forecast_matches_least_squares_fit(spark, sample_dir):
    result = (
        predictions.category_revenue_forecast(spark, sample_dir)
        .toPandas()
        .fillna({"category": "(null)"})
    )
    items = (
        expected_frame("sold_items", sample_dir)
        .dropna(subset="order_date")
        .fillna({"category": "(null)"})
    )
    start_date = items.order_date.min()
    items["day"] = [(day - start_date).days for day in items.order_date]
    num_train_days = items.day.max() + 1
    days = np.arange(num_train_days + 28)
    design_matrix = np.column_stack([np.eye(7)[days % 7], days])

    assert set(result.category) == set(items.category)
    for category, sales in items.groupby("category"):
        revenue = np.bincount(
            sales.day, sales.line_total.astype(float).fillna(0), num_train_days
        )
        weights = np.linalg.lstsq(design_matrix[:num_train_days], revenue, rcond=None)[
            0
        ]
        forecast = result[result.category == category].sort_values("forecast_date")
        assert [(day - start_date).days for day in forecast.forecast_date] == list(
            days[num_train_days:]
        )
        assert list(forecast.forecast) == pytest.approx(
            design_matrix[num_train_days:] @ weights, rel=1e-9
        )
        assert list(forecast.daily_trend) == pytest.approx([weights[-1]] * 28, rel=1e-9)


@pytest.mark.parametrize(
    ("days", "expected"), [(0, []), (13, []), (14, [(28.0, 2.0), (30.0, 2.0)])]
)
def test_forecast_requires_two_weeks_of_history(spark, days, expected):
    rows = [
        (None, CUTOFF + timedelta(days=day), "SHIPPED", 2.0 * day)
        for day in range(days)
    ]
    items_df = spark.createDataFrame(
        rows, "category string, order_date date, status string, line_total double"
    )
    assert (
        collect_sorted_rows(
            forecast_revenue(items_df, days_ahead=2), "forecast", "daily_trend"
        )
        == expected
    )


def lift_over_popularity_baseline(
    result: pd.DataFrame, train: pd.DataFrame, holdout: pd.DataFrame
) -> float:
    """Validate the recommendations and return the ratio of their hits to those of a top-10 popularity baseline."""
    train_by_customer, holdout_by_customer = (
        purchases.groupby("customer_id").product_id.apply(set).to_dict()
        for purchases in (train, holdout)
    )
    buyer_counts = train.groupby("product_id").customer_id.nunique().to_dict()
    popular_products = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )

    assert set(result.customer_id) == set(train_by_customer)
    hits = baseline_hits = 0
    for customer_id, recs in result.sort_values("place").groupby("customer_id"):
        train_products, holdout_products = train_by_customer[
            customer_id
        ], holdout_by_customer.get(customer_id, set())
        baseline_recs = [
            product_id
            for product_id in popular_products[: len(train_products) + 10]
            if product_id not in train_products
        ][:10]
        assert list(recs.place) == list(range(1, len(baseline_recs) + 1))
        assert recs.product_id.is_unique and recs.score.is_monotonic_decreasing
        assert train_products.isdisjoint(recs.product_id)
        hits += len(holdout_products.intersection(recs.product_id))
        baseline_hits += len(holdout_products.intersection(baseline_recs))
    return hits / baseline_hits


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, sample_dir):
    result = predictions.product_recommendations(spark, sample_dir).toPandas()
    purchases = expected_frame("sold_items", sample_dir).dropna(subset="order_date")
    is_train = purchases.order_date < date(2025, 11, 1)
    assert (
        lift_over_popularity_baseline(result, purchases[is_train], purchases[~is_train])
        > 1.5
    )


def test_recommender_learns_weak_preferences_in_long_tail_catalog(spark):
    rng = np.random.default_rng(1)
    popularity = np.arange(1, 4001) ** -0.75

    def generate_purchases(count: int) -> pd.DataFrame:
        """Sample purchases, shifting about 40% to a nearby product in the customer's preference group (one of 16)."""
        customers = rng.integers(8000, size=count)
        products = rng.choice(4000, count, p=popularity / popularity.sum())
        preference_offsets = np.where(
            rng.random(count) < 0.4, customers % 16 - products % 16, 0
        )
        return pd.DataFrame(
            {"customer_id": customers, "product_id": products + preference_offsets}
        ).astype(str)

    train = generate_purchases(120_000)
    holdout = generate_purchases(30_000)
    result = (
        recommend(spark.createDataFrame(pa.Table.from_pandas(train)))
        .toArrow()
        .to_pandas()
    )
    assert lift_over_popularity_baseline(result, train, holdout) > 1.2


def test_training_iteration_shuffles_responsibilities_per_customer_not_per_purchase(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    purchases_df = spark.range(1000).selectExpr(
        "string(id % 50) customer_id", "string(id div 50) product_id"
    )
    responsibilities_df = spark.range(50).selectExpr(
        "string(id) customer_id", "id / 50 taste_0", "1 - id / 50 taste_1"
    )
    plan = get_query_plan(
        _update_responsibilities(
            purchases_df, responsibilities_df, {"taste_0": 0.5, "taste_1": 0.5}, 3
        ),
        "formatted",
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    responsibility_inputs = [
        columns for columns in shuffle_inputs if re.search(r"\btaste_0", columns)
    ]
    assert responsibility_inputs and not any(
        "product_id" in columns for columns in responsibility_inputs
    )
    assert not any(
        "customer_id" in columns and "sum#" in columns for columns in shuffle_inputs
    )


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(spark):
    all_products = [f"p{i}" for i in range(1200)]
    products_by_customer = {
        "has all": all_products,
        "lacks two": all_products[:-2],
        "has one": all_products[:1],
    }
    purchases = [
        (customer_id, product_id)
        for customer_id in products_by_customer
        for product_id in products_by_customer[customer_id]
    ]
    recs_df = recommend(
        spark.createDataFrame(purchases, "customer_id string, product_id string")
    )
    assert collect_sorted_rows(recs_df.groupBy("customer_id").count()) == [
        ("has one", 10),
        ("lacks two", 2),
    ]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([None, ""], [None, None]),
        (["Toys", None], [None, "Toys"]),
        (["Toys", "Garden"], ["Garden", "Toys"]),
        (["Toys", "Toys", "Garden", "Bath"], ["Bath", "Bath", "Toys", "Toys"]),
    ],
)
def test_category_prediction_does_not_leak_own_label(spark, labels, expected):
    rows = [(f"p{i}", f"Name{i} 🌿", label) for i, label in enumerate(labels)]
    result_df = predict_categories(
        spark.createDataFrame(
            rows, "product_id string, product_name string, category string"
        )
    )
    assert [
        predicted
        for _, predicted in collect_sorted_rows(
            result_df, "product_id", "predicted_category"
        )
    ] == expected
