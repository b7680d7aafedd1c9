"""Data quality checks on the tables written by a refresh."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tillworks.feeds import Feed
from tillworks.operators.frames import create_local_df, union_by_name
from tillworks.plans.gold_views import VIEWS
from tillworks.plans.silver import CLEANING_SPECS
from tillworks.sources.landing import LandingZone, extract_batch_from_path
from tillworks.sources.provenance import SOURCE_FILE_COLUMN
from tillworks.storage.warehouse import qualified_name

REQUIRED_TABLES = (
    *(f"bronze_{spec.feed.name}" for spec in CLEANING_SPECS),
    *(spec.table for spec in CLEANING_SPECS),
    *(f"quarantine_{spec.feed.name}" for spec in CLEANING_SPECS if spec.keeps_rejects),
    *VIEWS,
)

_REPORT_SCHEMA = "check_name string, table_name string, observed bigint, passed boolean"


class ChecksFailed(Exception):
    """Raised when data quality checks fail. The message lists the failures."""


@dataclass(frozen=True)
class CountCheck:
    """Row count check that passes if ``observed``, the number of rows ``select`` returns, satisfies ``condition``."""

    name: str
    table: str
    condition: str
    select: Callable[[DataFrame], DataFrame] = lambda df: df


def _find_duplicate_order_ids(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").count().filter(col("count") > 1)


COUNT_CHECKS = (
    *(CountCheck("not_empty", spec.table, "observed > 0") for spec in CLEANING_SPECS),
    CountCheck("not_empty", "gold_daily_sales", "observed > 0"),
    CountCheck("has_rejects", "quarantine_orders", "observed >= 1"),
    CountCheck("has_rejects", "quarantine_customers", "observed >= 1"),
    CountCheck(
        "unique_key", "silver_orders", "observed = 0", _find_duplicate_order_ids
    ),
)


def check_outputs(
    spark: SparkSession,
    schema: str,
    required: Sequence[str] = REQUIRED_TABLES,
    checks: Sequence[CountCheck] = COUNT_CHECKS,
) -> DataFrame:
    """Return one result row per check and table in the catalog schema.

    A check on a missing table fails with a null ``observed`` value.
    """
    tables = {*required, *(check.table for check in checks)}
    existing_tables = {
        table
        for table in tables
        if spark.catalog.tableExists(qualified_name(schema, table))
    }
    local_results = [
        ("exists", table, int(table in existing_tables), table in existing_tables)
        for table in required
    ]
    local_results += [
        (check.name, check.table, None, False)
        for check in checks
        if check.table not in existing_tables
    ]
    count_dfs = [
        check.select(spark.table(qualified_name(schema, check.table)))
        .agg(lit(check.name), lit(check.table), count("*"))
        .toDF("check_name", "table_name", "observed")
        .withColumn("passed", expr(check.condition))
        for check in checks
        if check.table in existing_tables
    ]
    return union_by_name(
        [create_local_df(spark, local_results, _REPORT_SCHEMA), *count_dfs]
    )


def validate(spark: SparkSession, schema: str) -> None:
    """Run all checks and, if any fail, raise ``ChecksFailed`` listing every failure."""
    failed_checks = check_outputs(spark, schema).filter(~col("passed")).collect()
    if failed_checks:
        messages = (
            f"{row.check_name} on {row.table_name} (observed {row.observed})"
            for row in failed_checks
        )
        raise ChecksFailed(f"Checks failed in {schema}: {'; '.join(messages)}")


def reconcile_landing(
    landing: LandingZone, feed: Feed, bronze_df: DataFrame
) -> DataFrame:
    """Compare landed line counts with bronze row counts per batch, to verify that each file was ingested once.

    ``files_differing`` counts the files that are pending ingestion, or were modified or deleted after ingestion.
    """
    ingested_df = bronze_df.groupBy(SOURCE_FILE_COLUMN).agg(count("*").alias("rows"))
    files_df = (
        landing.line_counts(feed)
        .join(ingested_df, SOURCE_FILE_COLUMN, "full")
        .fillna(0)
    )
    batch_no = extract_batch_from_path(col(SOURCE_FILE_COLUMN), feed)
    return files_df.groupBy(
        lit(feed.name).alias("entity"), batch_no.alias("batch_no")
    ).agg(
        F.sum("lines").alias("lines_landed"),
        F.sum("rows").alias("rows_ingested"),
        count_if(col("lines") != col("rows")).alias("files_differing"),
    )
