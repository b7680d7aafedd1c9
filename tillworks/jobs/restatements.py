"""Incrementally aggregate daily sales, keeping a full history of restatements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillworks.feeds import ARRIVAL_ORDER, ORDERS
from tillworks.functions.money import MONEY_TOTAL, total
from tillworks.jobs.incremental import IncrementalJob
from tillworks.operators.dedup import first_per_key
from tillworks.operators.frames import cached, union_by_name
from tillworks.plans import gold, silver
from tillworks.storage.keyed import STORED_COLUMN, FirstArrivalTable, MergeTable
from tillworks.storage.loads import LoadTable
from tillworks.storage.warehouse import Warehouse


class DailySalesLedger(IncrementalJob):
    """Restates only the order dates affected by each load, retaining all previous versions of their metrics."""

    feeds = (ORDERS,)

    def __init__(self, warehouse: Warehouse):
        self.orders = FirstArrivalTable(
            warehouse,
            "ledger_orders",
            "silver",
            "Orders seen so far.",
            key=["order_id"],
        )
        self.buyers = FirstArrivalTable(
            warehouse,
            "ledger_buyers",
            "silver",
            "Customers counted so far for each date.",
            key=["order_date", "customer_id"],
            nullable_key=True,
        )
        self.statements = LoadTable(
            warehouse,
            "daily_sales_statements",
            "gold",
            "A date's figures after each batch.",
        )
        self.table = MergeTable(
            warehouse,
            "current_daily_sales",
            "gold",
            "A date's latest figures.",
            key=["order_date"],
            nullable_key=True,
        )
        self.state = (self.orders, self.buyers, self.statements)

    def apply(self, raw_df: DataFrame, load_id: int) -> None:
        """Insert new orders and buyers, append a statement per date and batch, then upsert the latest metrics."""
        buyer_columns = (*self.buyers.key, *ARRIVAL_ORDER)
        valid_df = silver.ORDERS.valid(raw_df)
        self.orders.admit(
            valid_df.select("order_id", "status", "order_total", *buyer_columns),
            load_id,
        )
        orders_df = gold.filter_sales(self.orders.load(load_id))
        self.buyers.admit(orders_df.select(*buyer_columns), load_id)
        deltas_df = (
            union_by_name([orders_df.drop("customer_id"), self.buyers.load(load_id)])
            .groupBy("order_date", "batch_no")
            .agg(
                count("order_id").alias("order_count"),
                count("customer_id").alias("customer_count"),
                total("order_total").alias("revenue"),
            )
        )
        with cached(deltas_df):
            self.statements.append(
                self._restate(self.table.with_stored(deltas_df, load_id)), load_id
            )
        latest_df = first_per_key(
            self.statements.load(load_id), ["order_date"], [desc("batch_no")]
        )
        self.table.upsert(latest_df.drop("new_orders"), load_id)

    def read(self) -> DataFrame:
        """Return all statements, with ``is_latest`` flagging the most recent one for each date."""
        latest_batch = F.max("batch_no").over(Window.partitionBy("order_date"))
        return self.statements.read().withColumn(
            "is_latest", col("batch_no") == latest_batch
        )

    @staticmethod
    def _restate(totals_and_deltas_df: DataFrame) -> DataFrame:
        """Compute running totals from stored totals and per-batch deltas. Expects one row per date and batch."""
        running_window = Window.partitionBy("order_date").orderBy(
            desc(STORED_COLUMN), "batch_no"
        )
        statements_df = totals_and_deltas_df.select(
            "order_date",
            "batch_no",
            col("order_count").alias("new_orders"),
            F.sum("order_count").over(running_window).alias("order_count"),
            F.sum("customer_count").over(running_window).alias("customer_count"),
            F.sum("revenue").over(running_window).cast(MONEY_TOTAL).alias("revenue"),
            STORED_COLUMN,
        )
        return gold.with_average_order_value(
            statements_df.filter(~col(STORED_COLUMN)).drop(STORED_COLUMN)
        )
