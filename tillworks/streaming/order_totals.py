"""Aggregates over the silver orders stream. No watermark is used, so late-arriving orders are always counted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from tillworks.feeds import ARRIVAL_ORDER
from tillworks.functions.dates import utc_date, utc_hour
from tillworks.functions.money import total, sum_or_zero
from tillworks.functions.text import default_if_blank
from tillworks.operators.frames import union_by_name
from tillworks.operators.joins import join_dimension, prefiltered_semi_join
from tillworks.plans import gold
from tillworks.storage.keyed import FirstArrivalTable, MergeTable
from tillworks.storage.loads import LOAD_COLUMN
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.triggers import run_available_now


class OrderLateness:
    """Per-batch metrics on the delay between order date and landing date for accepted orders."""

    def __init__(self, warehouse: Warehouse, delivery_interval_days: int = 7):
        self.delivery_interval_days = delivery_interval_days
        self.table = MergeTable(
            warehouse,
            "order_lateness",
            "gold",
            "Delays of each batch's orders.",
            key=["batch_no"],
        )

    def follow(self, orders: DataFrame) -> None:
        """Process new rows in the silver orders stream since the last call."""
        run_available_now(
            [orders.select("batch_no", "landed_at", "order_date", "order_total")],
            self.table,
            self._add,
        )

    def _add(self, orders: DataFrame, load_id: int) -> None:
        delay_days = date_diff(utc_date("landed_at"), "order_date")
        is_late = delay_days > self.delivery_interval_days
        batch_metrics = orders.groupBy("batch_no").agg(
            count("*").alias("order_count"),
            count_if(is_late).alias("late_count"),
            sum_or_zero(when(is_late, col("order_total"))).alias("late_total"),
            count_if(delay_days < 0).alias("future_count"),
            count_if(delay_days.isNull()).alias("undated_count"),
            F.max(delay_days).alias("max_delay_days"),
        )
        measures = dict.fromkeys(batch_metrics.columns[1:], F.sum) | {
            "late_total": total,
            "max_delay_days": F.max,
        }
        self.table.accumulate(batch_metrics, load_id, measures)


class HourlyRegionSales:
    """Order count, revenue and largest order per UTC hour and customer region.

    Each order is attributed to the region in ``customers`` at processing time and is not restated if the customer
    moves. The join runs inside each micro-batch, where adaptive query execution (AQE) can split skewed customer keys.
    That would not work upstream of a streaming aggregation, since AQE is disabled for stateful queries.
    """

    def __init__(self, warehouse: Warehouse, customers: DataFrame):
        self.regions = customers.select("customer_id", "region")
        self.table = MergeTable(
            warehouse,
            "hourly_region_sales",
            "gold",
            "Sales per hour and region.",
            key=["hour_start", "region"],
        )

    def follow(self, orders: DataFrame) -> None:
        """Process new rows in the silver orders stream since the last call."""
        sales = gold.filter_dated_sales(orders).select(
            "customer_id", "order_timestamp", "order_total"
        )
        run_available_now([sales], self.table, self._add)

    def _add(self, sales: DataFrame, load_id: int) -> None:
        increments = join_dimension(sales, self.regions, ["customer_id"]).select(
            utc_hour("order_timestamp").alias("hour_start"),
            default_if_blank("region", "Unassigned").alias("region"),
            lit(1).alias("order_count"),
            col("order_total").alias("revenue"),
            col("order_total").alias("largest_order"),
        )
        self.table.accumulate(
            increments,
            load_id,
            {"order_count": F.sum, "revenue": total, "largest_order": F.max},
        )


class SlidingSales:
    """Order count, exact distinct buyer count and revenue over sliding windows of ``days`` days.

    State is one row per customer and day rather than per customer and window. Orders are pre-aggregated
    by day before being exploded into their windows.
    """

    def __init__(self, warehouse: Warehouse, days: int = 7):
        self.days = days
        self.buyer_days = FirstArrivalTable(
            warehouse,
            f"sales_{days}_days_buyers",
            "silver",
            "The days on which each customer bought.",
            key=["customer_id", "order_date"],
        )
        self.table = MergeTable(
            warehouse,
            f"sales_{days}_days",
            "gold",
            f"Sales per {days}-day period.",
            key=["first_day", "last_day"],
        )

    def follow(self, orders: DataFrame) -> None:
        """Process new rows in the silver orders stream since the last call."""
        sales = gold.filter_dated_sales(orders).select(
            *self.buyer_days.key, *ARRIVAL_ORDER, "order_total"
        )
        run_available_now([sales], self.table, self._add)

    def _add(self, sales: DataFrame, load_id: int) -> None:
        day = unix_date("order_date")
        daily_totals = sales.groupBy(
            *_window_start_bounds(day - self.days + 1, day)
        ).agg(count("*").alias("order_count"), total("order_total").alias("revenue"))
        increments = union_by_name([daily_totals, self._new_buyers(sales, load_id)])
        start = col("start")
        windowed_df = increments.withColumn(
            "start", explode(sequence("first_start", "last_start"))
        ).withColumns(
            {
                "first_day": date_from_unix_date(start),
                "last_day": date_from_unix_date(start + self.days - 1),
            }
        )
        self.table.accumulate(
            windowed_df,
            load_id,
            {"order_count": F.sum, "customer_count": F.sum, "revenue": total},
        )

    def _new_buyers(self, sales: DataFrame, load_id: int) -> DataFrame:
        """Count new distinct buyers for each range of window start dates.

        A new purchase date adds the customer to every window containing that date, unless the window also
        contains an earlier purchase date for that customer or a later one that was already counted.
        """
        self.buyer_days.admit(sales.drop("order_total"), load_id)
        purchase_days = self.buyer_days.load(load_id).withColumn(
            LOAD_COLUMN, lit(load_id)
        )
        stored_days = self.buyer_days.before(load_id)
        if stored_days is not None:
            purchase_days = union_by_name(
                [
                    purchase_days,
                    prefiltered_semi_join(
                        stored_days, purchase_days.select("customer_id")
                    ),
                ]
            )

        day = unix_date("order_date")
        is_new = col(LOAD_COLUMN) == load_id
        # Skew is bounded: each customer's window partition has at most one row per date.
        customer_window = Window.partitionBy("customer_id").orderBy("order_date")
        next_counted_day = F.min(when(~is_new, day)).over(
            customer_window.rowsBetween(1, self.days)
        )
        start_bounds = _window_start_bounds(
            greatest(day - self.days, lag(day).over(customer_window)) + 1,
            least(day, next_counted_day - self.days),
        )
        start_ranges = purchase_days.select(LOAD_COLUMN, *start_bounds).filter(
            is_new & (col("first_start") <= col("last_start"))
        )
        return start_ranges.groupBy("first_start", "last_start").agg(
            count("*").alias("customer_count")
        )


def _window_start_bounds(first_start: Column, last_start: Column) -> list[Column]:
    return [first_start.alias("first_start"), last_start.alias("last_start")]
