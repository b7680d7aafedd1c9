"""Events for customers whose lifetime value reaches a milestone."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, size, zeroifnull

from tillworks.feeds import ARRIVAL_ORDER
from tillworks.functions.money import MONEY_TOTAL, total
from tillworks.operators.frames import cached
from tillworks.operators.joins import join_dimension
from tillworks.operators.running import Earlier, running_in_ranges, running_in_window
from tillworks.plans import gold
from tillworks.storage.keyed import STORED_COLUMN, MergeTable
from tillworks.storage.loads import LoadTable
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.triggers import run_available_now

DEFAULT_MILESTONES = (500, 2000, 10_000)

_CUSTOMER_BATCH_KEY = ["customer_id", "batch_no"]


class CustomerMilestones:
    """Tracks each customer's running sales total in arrival order and writes one event per milestone reached.

    Totals per customer and batch identify the batches that reach a milestone, so only those orders are sorted.
    To handle skew, that work is split across tasks if a customer has more than ``busy_batch`` orders in one batch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        milestones: Collection[int] = DEFAULT_MILESTONES,
        busy_batch: int = 10_000,
    ):
        if not milestones or min(milestones) <= 0:
            raise ValueError("Milestones must be one or more positive amounts")
        self.milestones = sorted(set(milestones))
        self.busy_batch = busy_batch
        self.events = LoadTable(
            warehouse,
            "customer_milestones",
            "gold",
            "The order that reached each milestone.",
        )
        self.table = MergeTable(
            warehouse,
            "customer_running_totals",
            "gold",
            "Orders and spending so far.",
            key=["customer_id"],
        )

    def follow(self, orders: DataFrame) -> None:
        """Process new silver orders since the last call. The stream must deliver them in batch order."""
        sales = gold.filter_sales(orders).select(
            "customer_id", "order_id", "order_total", *ARRIVAL_ORDER
        )
        run_available_now([sales], self.table, self._add)

    def _add(self, sales: DataFrame, load_id: int) -> None:
        batch_totals = sales.groupBy(_CUSTOMER_BATCH_KEY).agg(
            count("*").alias("order_count"),
            total("order_total").alias("lifetime_value"),
        )
        with cached(batch_totals):
            milestone_batches = self._decisive_batches(
                self.table.with_stored(batch_totals, load_id)
            )
            has_no_skew = batch_totals.filter(
                col("order_count") > self.busy_batch
            ).isEmpty()
            running_agg_fn = running_in_window if has_no_skew else running_in_ranges
            self.events.append(
                self._events(
                    join_dimension(
                        sales, milestone_batches, _CUSTOMER_BATCH_KEY, "inner"
                    ),
                    running_agg_fn,
                ),
                load_id,
            )
            self.table.accumulate(
                batch_totals, load_id, {"order_count": F.sum, "lifetime_value": total}
            )

    def _decisive_batches(self, stored_and_batch_totals: DataFrame) -> DataFrame:
        """Return the batches in which a customer reaches a milestone, with the customer's totals before each batch."""
        running_totals = running_in_window(
            stored_and_batch_totals,
            ["customer_id"],
            [desc(STORED_COLUMN), "batch_no"],
            orders_before=Earlier.sum(col("order_count")),
            value_before=Earlier.sum(col("lifetime_value")),
        )
        reached_milestones = self._reached(
            zeroifnull("value_before"), col("lifetime_value")
        )
        milestone_batches = running_totals.filter(
            ~col(STORED_COLUMN) & (size(reached_milestones) > 0)
        )
        return milestone_batches.select(
            *_CUSTOMER_BATCH_KEY, "orders_before", "value_before"
        )

    def _events(
        self, sales: DataFrame, running_agg_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        amount = col("order_total")
        running_totals = running_agg_fn(
            sales,
            _CUSTOMER_BATCH_KEY,
            ["record_id"],
            batch_orders=Earlier.count(),
            batch_value=Earlier.sum(amount),
        )
        value_before = zeroifnull("value_before") + zeroifnull("batch_value")
        return running_totals.select(
            "customer_id",
            explode(self._reached(value_before, amount)).alias("milestone"),
            "order_id",
            "batch_no",
            (zeroifnull("orders_before") + zeroifnull("batch_orders") + 1).alias(
                "order_count"
            ),
            (value_before + amount).cast(MONEY_TOTAL).alias("lifetime_value"),
        )

    def _reached(self, value_before: Column, amount: Column) -> Column:
        return F.filter(
            lit(self.milestones),
            lambda milestone: (value_before < milestone)
            & (milestone <= value_before + amount),
        )
