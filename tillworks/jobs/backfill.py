"""Backfill late-arriving silver orders into a table partitioned by order month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tillworks.functions.dates import month_start
from tillworks.functions.money import total
from tillworks.operators.frames import union_by_name
from tillworks.operators.joins import anti_join
from tillworks.storage.warehouse import Warehouse


class MonthlyOrders:
    """A plain Parquet table partitioned by order month. Orders without a date go in the null partition."""

    def __init__(self, warehouse: Warehouse, name: str = "orders_by_month"):
        self.warehouse = warehouse
        self.name = name
        self.folder = warehouse.root / name

    def backfill(self, orders_df: DataFrame) -> None:
        """Append the silver orders that are missing from the table.

        Only the affected month partitions are read, and existing files are never rewritten. The operation is
        idempotent: a rerun adds only the rows that an interrupted run failed to write.
        """
        month = col("order_month")
        new_df = orders_df.withColumn("order_month", month_start("order_date"))
        if self._has_partitions():
            months = [
                row.order_month for row in new_df.select(month).distinct().collect()
            ]
            existing_df = self._scan(new_df).filter(
                month.isin(months) | (month.isNull() & lit(None in months))
            )
            new_df = anti_join(new_df, existing_df.select("order_id"))
        # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
        new_df.hint("rebalance", "order_month").write.partitionBy(
            "order_month"
        ).parquet(str(self.folder), mode="append")
        self.warehouse.publish_table(
            self.name,
            self.folder,
            new_df.schema,
            "Silver orders by month.",
            {"quality": "silver"},
            "order_month",
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later backfills do not affect the returned DataFrame."""
        return self._scan(self.warehouse.read(self.name))

    def _has_partitions(self) -> bool:
        return any(name.startswith("order_month=") for name in self.folder.names())

    def _scan(self, template_df: DataFrame) -> DataFrame:
        return self.warehouse.spark.read.schema(template_df.schema).parquet(
            str(self.folder)
        )


def compare_months(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each month's row counts before and after a backfill, its new order total and the action taken."""
    combined_df = union_by_name(
        [
            before_df.select("order_month", lit(True).alias("old")),
            after_df.select("order_month", "order_total"),
        ]
    )
    monthly_df = combined_df.groupBy("order_month").agg(
        count("old").alias("rows_before"),
        count_if(col("old").isNull()).alias("rows_after"),
        total("order_total").alias("total_after"),
    )
    action = (
        when(col("rows_before") == 0, "created")
        .when(col("rows_before") == col("rows_after"), "untouched")
        .otherwise("backfilled")
    )
    return monthly_df.withColumn("action", action)
