"""Customer KPIs, updated incrementally from silver customer and order streams that may arrive in either order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.money import total, sum_or_zero
from tillworks.operators.frames import cached, union_by_name
from tillworks.plans import gold
from tillworks.plans.gold_views import VIEWS
from tillworks.storage.keyed import MergeTable
from tillworks.storage.loads import LoadTable
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.triggers import run_available_now

_SALES_COLUMNS = ("batch_no", "order_count", "lifetime_value", "most_recent_order_date")


class CustomerKpis:
    """``gold_customer_metrics`` plus ``early_orders``, the orders that came in a batch before their customer.

    Sales of customers who have not arrived yet wait in a table of their own, which each load writes anew.
    """

    def __init__(self, warehouse: Warehouse):
        self.waiting = LoadTable(
            warehouse,
            "customer_kpis_waiting",
            "silver",
            "After each load, the sales of customers not yet known.",
        )
        self.table = MergeTable(
            warehouse,
            "customer_kpis",
            "gold",
            VIEWS["gold_customer_metrics"].comment,
            key=["customer_id"],
        )

    def follow(self, customers: LoadTable, orders: LoadTable) -> None:
        """Update the KPIs with the rows added to both silver tables since the last call."""
        customer_updates = gold.with_full_name(customers.stream()).select(
            "customer_id",
            "updated_at",
            "full_name",
            "region",
            col("batch_no").alias("first_batch"),
        )
        sales = gold.filter_sales(orders.stream()).select(
            "customer_id", "batch_no", "order_total", "order_date"
        )
        run_available_now([customer_updates, sales], self.table, self._add)

    def read(self) -> DataFrame:
        return self.table.read().drop("updated_at", "first_batch")

    def _add(self, customer_updates: DataFrame, sales: DataFrame, load_id: int) -> None:
        sales_by_batch = sales.groupBy("customer_id", "batch_no").agg(
            count("*").alias("order_count"),
            total("order_total").alias("lifetime_value"),
            F.max("order_date").alias("most_recent_order_date"),
        )
        buffered_sales = self.waiting.previous(load_id)
        if buffered_sales is not None:
            sales_by_batch = sales_by_batch.unionByName(buffered_sales)
        incoming_df = union_by_name(
            [customer_updates.withColumn("early_orders", lit(0)), sales_by_batch]
        )

        has_customer = col("first_batch").isNotNull()
        with cached(
            _aggregate_by_customer(self.table.with_stored(incoming_df, load_id))
        ) as customers:
            unmatched_sales = customers.filter(~has_customer).select(
                "customer_id", inline("batches")
            )
            self.waiting.append(unmatched_sales.hint("rebalance"), load_id)
            self.table.upsert(customers.filter(has_customer).drop("batches"), load_id)


def _aggregate_by_customer(df: DataFrame) -> DataFrame:
    """Aggregate stored KPIs, customer updates and per-batch sales by customer. Only sales rows have a ``batch_no``.

    Sales are pre-aggregated per batch, so the ``batches`` array stays small even for high-volume customers.
    """
    # Only stored rows and customer updates have a full_name; it is empty, not null, if both name parts are missing.
    version = when(
        col("full_name").isNotNull(), struct("updated_at", "full_name", "region")
    )
    customers = df.groupBy("customer_id").agg(
        F.max(version).alias("version"),
        zeroifnull(F.sum("order_count")).alias("order_count"),
        sum_or_zero("lifetime_value").alias("lifetime_value"),
        F.max("most_recent_order_date").alias("most_recent_order_date"),
        F.sum("early_orders").alias("early_orders"),
        F.min("first_batch").alias("first_batch"),
        collect_list(when(col("batch_no").isNotNull(), struct(*_SALES_COLUMNS))).alias(
            "batches"
        ),
    )
    early_batches = F.filter(
        "batches", lambda batch: batch.batch_no < col("first_batch")
    )
    early_orders = aggregate(
        early_batches, col("early_orders"), lambda acc, batch: acc + batch.order_count
    )
    return customers.withColumn("early_orders", early_orders).select(
        "customer_id", "version.*", *customers.columns[2:]
    )
