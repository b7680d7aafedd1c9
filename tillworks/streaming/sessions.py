"""Gap-based sessionization of each customer's orders into checkout sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, explode, lit, unix_micros, when

from tillworks.functions.dates import to_microseconds, time_bucket_index
from tillworks.functions.money import total
from tillworks.storage.keyed import DELETED_COLUMN, STORED_COLUMN, MergeTable
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.triggers import run_available_now


class OrderSessions:
    """Sessions that arbitrarily late orders can extend or merge, unlike with a watermarked ``session_window``."""

    def __init__(self, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)):
        self.gap = gap
        self.table = MergeTable(
            warehouse,
            "order_sessions",
            "gold",
            "Orders in quick succession.",
            key=["customer_id", "session_start"],
        )

    def follow(self, orders: DataFrame) -> None:
        """Process new rows in the silver orders stream since the last call."""
        timestamped_orders = orders.filter(col("order_timestamp").isNotNull())
        run_available_now(
            [
                timestamped_orders.select(
                    "customer_id", "order_timestamp", "order_total"
                )
            ],
            self.table,
            self._add,
        )

    def _add(self, orders: DataFrame, load_id: int) -> None:
        # A customer's orders in the same gap-sized time bucket always share a session. Pre-aggregating them
        # limits skew by leaving at most one row per customer and bucket.
        intervals = (
            orders.groupBy(
                "customer_id",
                time_bucket_index("order_timestamp", self.gap).alias("slot"),
            )
            .agg(
                F.min("order_timestamp").alias("session_start"),
                F.max("order_timestamp").alias("session_end"),
                count("*").alias("order_count"),
                total("order_total").alias("session_total"),
            )
            .drop("slot")
        )
        sessionized_df = self._chain(
            self.table.with_stored(intervals, load_id, on=["customer_id"])
        )
        self.table.upsert(_get_session_changes(sessionized_df), load_id)

    def _chain(self, intervals: DataFrame) -> DataFrame:
        """Label each new or stored interval with the start time of the session it now belongs to."""
        customer_window = Window.partitionBy("customer_id").orderBy(
            "session_start", STORED_COLUMN
        )
        max_previous_end = F.max("session_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = unix_micros("session_start") - unix_micros(
            max_previous_end
        ) <= to_microseconds(self.gap)
        with_starts = intervals.withColumn(
            "opening", when(~is_within_gap.eqNullSafe(True), col("session_start"))
        )
        return with_starts.withColumn(
            "chain_start", F.max("opening").over(customer_window)
        )


def _get_session_changes(sessionized_df: DataFrame) -> DataFrame:
    """Return upserts for sessions with new orders and tombstones for stored sessions whose start time changed."""
    start = col("session_start")
    is_superseded = col(STORED_COLUMN) & (start != col("chain_start"))
    with_tombstones = sessionized_df.withColumn(
        DELETED_COLUMN,
        explode(when(is_superseded, lit([False, True])).otherwise(lit([False]))),
    )
    start = (
        when(col(DELETED_COLUMN), start)
        .otherwise(col("chain_start"))
        .alias("session_start")
    )
    sessions = with_tombstones.groupBy("customer_id", start, DELETED_COLUMN).agg(
        F.max("session_end").alias("session_end"),
        F.sum("order_count").alias("order_count"),
        total("session_total").alias("session_total"),
        bool_and(STORED_COLUMN).alias(STORED_COLUMN),
    )
    return sessions.filter(col(DELETED_COLUMN) | ~col(STORED_COLUMN)).drop(
        STORED_COLUMN
    )
