"""Enforce ad-hoc data quality expectations on a batch and log the results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from tillworks.operators.quality import (
    Expectation,
    drop_invalid_rows,
    evaluate_checks,
    summarize_check_results,
)
from tillworks.storage.loads import LoadTable
from tillworks.storage.warehouse import Warehouse


def enforce_expectations(
    warehouse: Warehouse, df: DataFrame, *expectations: Expectation
) -> DataFrame:
    """Return the rows that meet all expectations, and append pass/fail counts to ``expectation_log``."""
    log = LoadTable(
        warehouse,
        "expectation_log",
        "metrics",
        "Rows that passed and failed each enforced expectation.",
    )
    counts_df = summarize_check_results(
        evaluate_checks(df, expectations), expectations
    ).drop("first_failed")
    log.append(
        counts_df.withColumn("checked_at", current_timestamp()),
        (log.last_load() or 0) + 1,
    )
    return drop_invalid_rows(df, expectations)
