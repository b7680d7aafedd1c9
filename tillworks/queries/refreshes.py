"""End-to-end refreshes from source to gold: the standard job, incremental runs, compaction and full refresh."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, zeroifnull

from tillworks.feeds import ORDERS
from tillworks.functions.money import cast_decimals_to_double
from tillworks.jobs.medallion import Medallion, run_job
from tillworks.jobs.run_log import run_log_table
from tillworks.jobs.validation import REQUIRED_TABLES, ChecksFailed, check_outputs
from tillworks.operators.frames import union_by_name
from tillworks.queries.common import (
    Source,
    default_landing_zone,
    get_or_create_warehouse,
    refresh_incrementally,
)
from tillworks.sources.exports import Exports
from tillworks.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def medallion_job_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the medallion job from exports to validated gold, and summarize its output tables.

    Returns one row per table with its quality tier and row count. Failed checks are reported in ``run_passed``
    instead of raising; schedulers should call ``run_job``, which does raise.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    try:
        run_job(
            Exports(spark, data_dir).records, default_landing_zone(warehouse), warehouse
        )
        passed = True
    except ChecksFailed as exc:
        logger.warning("%s", exc)
        passed = False
    return union_by_name(
        warehouse.read(name)
        .agg(
            lit(name),
            lit(warehouse.properties(name)["quality"]),
            F.count("*"),
            lit(passed),
        )
        .toDF("table_name", "quality", "row_count", "run_passed")
        for name in REQUIRED_TABLES
    )


def _resolve_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Return ``source`` if it is a warehouse; otherwise build all layers from the exports in a scratch warehouse."""
    if isinstance(source, Warehouse):
        return source
    warehouse = Warehouse.scratch(spark)
    Medallion(warehouse).refresh(Exports(spark, source).stream_records)
    return warehouse


def validate_outputs(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the warehouse after a refresh, returning one row per check and table.

    All tables must exist, core and quarantine tables must be non-empty, and order ids must be unique.
    ``validate`` runs the same checks as a quality gate.
    """
    return check_outputs(spark, _resolve_warehouse(spark, source).schema)


def refresh_run_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return the run log per refresh and table: rows read, written and dropped, timing, status and failures."""
    return (
        run_log_table(_resolve_warehouse(spark, source))
        .read()
        .drop("location", "last_load")
    )


def refresh_from_json_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the pipeline from raw JSON lines to the KPI tables, tolerating invalid input.

    A malformed line is parsed as an all-null record and rejected in silver. Returns the union of all three
    KPI tables, with each row's date, customer id or product id as ``subject``.
    """
    medallion = Medallion(get_or_create_warehouse(spark, warehouse))
    medallion.refresh(Exports(spark, data_dir).stream_parsed_lines)
    columns_by_table = {
        "gold_daily_sales": (
            coalesce(col("order_date").cast("string"), lit("undated")),
            "revenue",
        ),
        "gold_customer_metrics": ("customer_id", "lifetime_value"),
        "gold_product_performance": ("product_id", "revenue"),
    }
    kpi_dfs = (
        medallion.gold[name]
        .read()
        .select(lit(name), subject_col, "order_count", amount_col)
        for name, (subject_col, amount_col) in columns_by_table.items()
    )
    return cast_decimals_to_double(
        union_by_name(
            df.toDF("kpi_table", "subject", "order_count", "amount") for df in kpi_dfs
        )
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, first_batches: int = 26
) -> DataFrame:
    """Report each table's row count over three runs: the initial batches, the remaining batches and no new data.

    Each run resumes from persisted state only, so the last run must leave every table unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    list(refresh_incrementally(warehouse, data_dir, [first_batches]))
    Medallion(warehouse).refresh(default_landing_zone(warehouse).stream)

    log_df = (
        run_log_table(warehouse).read().filter(col("table_name").isin(*REQUIRED_TABLES))
    )
    prev_count = lag("table_rows", default=0).over(
        Window.partitionBy("table_name").orderBy("run_no")
    )
    count = col("table_rows")
    return log_df.select(
        "run_no",
        "table_name",
        count.alias("row_count"),
        (count - prev_count).alias("row_change"),
    )


def auto_compaction(
    spark: SparkSession,
    data_dir: str,
    run_ends: Sequence[int] = (18, 36),
    min_files_saved: int = 1,
) -> DataFrame:
    """Report how incremental refreshes compact bronze, silver and quarantine files without reprocessing rows.

    Returns one row per run and table with the rows read, the table's row count after the run, and its data file
    count before and after compaction.
    """
    warehouse = Warehouse.scratch(spark)
    list(
        refresh_incrementally(
            warehouse, data_dir, run_ends, min_files_saved=min_files_saved
        )
    )
    log_df = run_log_table(warehouse).read()
    log_df = log_df.filter(
        col("table_name").isin(*REQUIRED_TABLES) & (col("quality") != "gold")
    )
    row_count = col("table_rows").alias("row_count")
    return log_df.select(
        "run_no", "table_name", "rows_read", row_count, "files_before", "files_after"
    )


def full_refresh(
    spark: SparkSession, data_dir: str, withdrawn_batch: int = 31
) -> DataFrame:
    """Compare daily sales before and after removing a bad order batch, returning one row per date.

    The order tables are fully rebuilt without the batch. An order first accepted from that batch falls back to
    its next valid record, or is dropped if there is none.
    """
    warehouse = Warehouse.scratch(spark)
    landing = default_landing_zone(warehouse)
    medallion = Medallion(warehouse)

    def read_daily_sales(suffix: str) -> DataFrame:
        sales_df = (
            medallion.gold["gold_daily_sales"]
            .read()
            .select("order_date", "order_count", "revenue")
        )
        return sales_df.toDF("order_date", f"orders_{suffix}", f"revenue_{suffix}")

    landing.land(ORDERS, Exports(spark, data_dir).records(ORDERS))
    medallion.refresh(landing.stream, only=[ORDERS])
    before_df = read_daily_sales("before")
    landing.withdraw(ORDERS, withdrawn_batch)
    medallion.refresh(landing.stream, full_refresh=True, only=[ORDERS])

    combined_df = union_by_name([before_df, read_daily_sales("after")])
    agg_exprs = (
        zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns[1:]
    )
    return cast_decimals_to_double(combined_df.groupBy("order_date").agg(*agg_exprs))
