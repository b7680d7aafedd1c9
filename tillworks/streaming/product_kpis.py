"""Product KPIs, updated incrementally from silver item, order and product streams that may arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tillworks.functions.money import total
from tillworks.operators.frames import union_by_name
from tillworks.operators.joins import join_dimension, narrowed_to, anti_join
from tillworks.plans import gold
from tillworks.plans.gold_views import VIEWS
from tillworks.storage.keyed import MergeTable
from tillworks.storage.loads import LoadTable
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.triggers import run_available_now

# An order line aggregates all items for one product in one order.
_ORDER_LINE_KEY = ["order_id", "product_id"]


class ProductKpis:
    """``gold_product_performance`` plus ``last_batch``, the latest batch to deliver a counted item or its order.

    Each load stores its order lines with the order status. Lines without a status are pending and carry over to
    the next load. Matched lines are retained to track which orders have already been counted for each product.
    """

    def __init__(self, warehouse: Warehouse):
        self.lines = LoadTable(
            warehouse,
            "product_kpis_lines",
            "silver",
            "Items per order and product, settled or waiting.",
        )
        self.table = MergeTable(
            warehouse,
            "product_kpis",
            "gold",
            VIEWS["gold_product_performance"].comment,
            key=["product_id"],
        )

    def follow(self, items: LoadTable, orders: LoadTable, products: LoadTable) -> None:
        """Process rows added to the three silver tables since the last call."""

        def process_load(
            new_items: DataFrame,
            new_orders: DataFrame,
            new_products: DataFrame,
            load_id: int,
        ) -> None:
            self._settle(
                new_items, new_orders, _select_order_headers(orders.read()), load_id
            )
            # A late-arriving product does not change the totals, but including it in the merge backfills its name.
            increments = union_by_name([self._gains(load_id), new_products])
            self.table.merge(
                increments,
                load_id,
                _aggregate_by_product,
                lambda totals: _enrich_sold_products(totals, products.read()),
            )

        streams = [
            items.stream().select(
                *_ORDER_LINE_KEY, "quantity", "line_total", "batch_no"
            ),
            _select_order_headers(orders.stream()),
            products.stream().select("product_id"),
        ]
        run_available_now(streams, self.table, process_load)

    def read(self) -> DataFrame:
        return self.table.read()

    def _settle(
        self,
        items: DataFrame,
        new_orders: DataFrame,
        all_orders: DataFrame,
        load_id: int,
    ) -> None:
        """Append order lines with their status. New items can match any order; pending lines only a new order."""
        lines = items.groupBy(_ORDER_LINE_KEY).agg(
            F.sum("quantity").alias("units_sold"),
            total("line_total").alias("revenue"),
            F.max("batch_no").alias("batch_no"),
        )
        lines_with_status = join_dimension(
            lines, narrowed_to(all_orders, items.select("order_id")), ["order_id"]
        )
        previous_load = self.lines.previous(load_id)
        if previous_load is not None:
            pending_lines = previous_load.filter(col("status").isNull()).select(
                lines.columns
            )
            lines_with_status = lines_with_status.union(
                join_dimension(pending_lines, new_orders, ["order_id"])
            )
        self.lines.append(lines_with_status, load_id)

    def _gains(self, load_id: int) -> DataFrame:
        """Return the KPI increments from this load's sold lines, counting each order only once per product."""
        sold_lines = gold.filter_sales(self.lines.load(load_id))
        new_lines = sold_lines.select(_ORDER_LINE_KEY).distinct()
        stored_lines = self.lines.before(load_id)
        if stored_lines is not None:
            new_lines = anti_join(
                new_lines,
                narrowed_to(
                    gold.filter_sales(stored_lines).select(_ORDER_LINE_KEY),
                    sold_lines.select(_ORDER_LINE_KEY),
                ),
            )
        amounts = sold_lines.withColumn(
            "last_batch", greatest("batch_no", "order_batch")
        )
        return union_by_name([amounts, new_lines.withColumn("order_count", lit(1))])


def _select_order_headers(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "status", col("batch_no").alias("order_batch"))


def _aggregate_by_product(rows: DataFrame) -> DataFrame:
    return rows.groupBy("product_id").agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("order_count").alias("order_count"),
        total("revenue").alias("revenue"),
        F.max("last_batch").alias("last_batch"),
    )


def _enrich_sold_products(totals: DataFrame, products: DataFrame) -> DataFrame:
    return gold.enrich_product_totals(totals.filter(col("order_count") > 0), products)
