"""Tests comparing sketch estimates with exact results, on inputs large enough to force approximation."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, floor, length, lit, when

from tests.comparison import expected_frame, run_sql
from tests.records import collect_sorted_rows
from tillworks.plans import sketches
from tillworks.queries import reports


def test_active_customer_estimates_are_close_to_exact_counts(spark, sample_dir):
    sales_pdf = expected_frame("sold_orders", sample_dir).dropna(subset="order_date")
    min_date = sales_pdf.order_date.min()
    truncate_by_grain = {
        "day": lambda day: day,
        "week": lambda day: day - timedelta(days=day.weekday()),
        "month": lambda day: day.replace(day=1),
        "all": lambda day: min_date,
    }
    expected = {
        (grain, period_start): (
            len(period_pdf),
            pytest.approx(period_pdf.customer_id.nunique(), rel=0.02, abs=1),
        )
        for grain, truncate_date in truncate_by_grain.items()
        for period_start, period_pdf in sales_pdf.groupby(
            sales_pdf.order_date.map(truncate_date)
        )
    }
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            reports.approx_active_customers(spark, sample_dir)
        )
    } == expected


def test_daily_sketches_have_bounded_size_and_count_returning_buyers_once(spark):
    orders_df = spark.range(600_000).select(
        date_from_unix_date((col("id") % 2).cast("int")).alias("order_date"),
        floor(col("id") / 2).cast("string").alias("customer_id"),
        lit("SHIPPED").alias("status"),
    )
    daily_sketches_df = sketches.daily_buyer_sketches(orders_df)
    assert daily_sketches_df.agg(F.max(length("buyers"))).first()[0] < 40_000
    total_row = (
        sketches.active_customers(daily_sketches_df).where("grain = 'all'").first()
    )
    assert total_row.customer_estimate == pytest.approx(300_000, rel=0.03)


def test_order_value_quantiles_are_within_rank_error_tolerance(spark):
    row_count = 200_000
    orders_df = spark.range(row_count).select(
        lit(None).cast("string").alias("customer_region"),
        (col("id") * 7919 % row_count + 1).alias("order_total"),
        lit("SHIPPED").alias("status"),
    )
    expected = [
        (
            None,
            pct,
            row_count,
            pytest.approx(row_count * pct / 100, abs=row_count / 1000),
        )
        for pct in (50, 99)
    ]
    assert (
        collect_sorted_rows(sketches.order_value_quantiles(orders_df, [50, 99]))
        == expected
    )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 333, "third")
        .when(bucket < 343, " edge ")
        .when(bucket < 347, "warm")
    )
    keys_df = spark.range(500_000).select(
        key.otherwise(col("id").cast("string")).alias("key")
    )
    estimates = dict(
        collect_sorted_rows(
            sketches.hot_keys(keys_df, "key", 0.01), "key_value", "record_estimate"
        )
    )
    assert estimates == pytest.approx({"third": 166_500, "edge": 5000}, abs=500)


def test_all_hot_keys_in_feeds_are_reported(spark, sample_dir):
    result_pdf = reports.approx_hot_keys(spark, sample_dir).toPandas()
    for column, table in {
        "product_id": "raw_order_items",
        "customer_id": "raw_orders",
    }.items():
        keys = (
            run_sql(
                f"SELECT trim({column}, ' ') AS key FROM {table} WHERE key <> ''",
                sample_dir,
            )
            .to_pandas()
            .key
        )
        shares = keys.value_counts(normalize=True)
        reported_pdf = result_pdf[result_pdf.key_column == column]
        assert set(reported_pdf.total_records) == {len(keys)}
        assert (
            set(shares[shares >= 0.01].index)
            <= set(reported_pdf.key_value)
            <= set(shares[shares >= 0.005].index)
        )
        assert list(reported_pdf.record_estimate / len(keys)) == pytest.approx(
            list(shares[reported_pdf.key_value]), abs=0.002
        )
