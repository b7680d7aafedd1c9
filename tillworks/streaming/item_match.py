"""Join the item and order streams, regardless of which side arrives first."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, timestamp_micros, unix_micros

from tillworks.functions.dates import to_microseconds
from tillworks.operators.joins import join_dimension
from tillworks.storage.keyed import MergeTable
from tillworks.storage.loads import LoadTable
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.triggers import run_available_now

_ITEM_COLUMNS = ("order_item_id", "order_id", "line_total", "landed_at")
_ORDER_COLUMNS = ("order_id", "customer_id", "status", "landed_at")


class ItemOrderMatch:
    """Joins each silver item to its order if their ``landed_at`` timestamps differ by at most ``join_window``.

    Spark's built-in stream-stream join would not emit unmatched items until later data advances the watermark,
    and would send all items for a skewed order to one task. This job writes every item immediately, matched or
    not. Stored unmatched items act as the join state and are updated if their order arrives within the window.
    """

    def __init__(
        self, warehouse: Warehouse, join_window: timedelta = timedelta(days=14)
    ):
        self.patience = to_microseconds(join_window)
        self.table = MergeTable(
            warehouse,
            "item_order_matches",
            "gold",
            "Items and the orders that came in time.",
            key=["order_item_id"],
        )

    def follow(self, items: LoadTable, orders: LoadTable) -> None:
        """Join the rows added to both silver tables since the last call."""
        streams = [
            items.stream().select(*_ITEM_COLUMNS),
            orders.stream().select(*_ORDER_COLUMNS),
        ]
        # The initial load is a full backfill. With no unmatched items yet, it is read once and needs no caching.
        run_available_now(
            streams,
            self.table,
            partial(self._add, orders),
            reads_once=not self.table.exists(),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("landed_at")

    def _add(
        self,
        orders: LoadTable,
        new_items: DataFrame,
        new_orders: DataFrame,
        load_id: int,
    ) -> None:
        existing_df = self.table.changes.before(load_id)
        if existing_df is None:
            joined_df = self._match(new_items, orders.read(), "left")
        else:
            recent_orders = orders.read().filter(self._lands_near(new_items))
            unmatched_items = existing_df.filter(
                ~col("matched") & self._lands_near(new_orders)
            )
            joined_df = self._match(new_items, recent_orders, "left").union(
                self._match(unmatched_items, new_orders, "inner")
            )
        self.table.upsert(joined_df, load_id)

    def _lands_near(self, batch_df: DataFrame) -> Column:
        """Build a ``landed_at`` range predicate so the scan can skip files outside the join window."""
        landed_micros = unix_micros("landed_at")
        bounds = batch_df.agg(
            F.min(landed_micros) - self.patience, F.max(landed_micros) + self.patience
        ).first()
        return col("landed_at").between(
            *(timestamp_micros(lit(bound).cast("long")) for bound in bounds)
        )

    def _match(self, items: DataFrame, orders: DataFrame, how: str) -> DataFrame:
        orders = orders.select(*_ORDER_COLUMNS).withColumnRenamed(
            "landed_at", "order_landed_at"
        )
        lag_micros = unix_micros("order_landed_at") - unix_micros("landed_at")
        return join_dimension(
            items.select(*_ITEM_COLUMNS),
            orders,
            ["order_id"],
            how,
            F.abs(lag_micros) <= self.patience,
        ).select(
            *_ITEM_COLUMNS,
            lag_micros.isNotNull().alias("matched"),
            "customer_id",
            "status",
            call_function("div", lag_micros, lit(1_000_000)).alias("wait_seconds"),
        )
