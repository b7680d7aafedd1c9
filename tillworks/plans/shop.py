"""Access to the silver and gold tables used by reports."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.feeds import FeedReader
from tillworks.plans import gold, silver
from tillworks.plans.silver import CleaningSpec


class Shop:
    """Reads a table from storage if available, and otherwise derives it lazily from the raw feeds.

    In both cases, a report scans only the feeds and columns that it needs.
    """

    def __init__(
        self,
        feed_reader: FeedReader,
        table_readers: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        self.records = feed_reader
        self._stored = table_readers or {}

    def as_of(self, batch_no: int) -> "Shop":
        """Return a snapshot derived from the batches up to and including ``batch_no``."""
        return Shop(lambda feed: self.records(feed).filter(col("batch_no") <= batch_no))

    def accepted(self, spec: CleaningSpec) -> DataFrame:
        """Return the silver table for ``spec``."""
        return self._table(spec.table, lambda: spec.accepted(self.records(spec.feed)))

    def rejected(self, spec: CleaningSpec) -> DataFrame:
        """Return a feed's invalid records, each with its first failed rule."""
        return self._table(
            f"quarantine_{spec.feed.name}",
            lambda: spec.rejected(self.records(spec.feed)),
        )

    def customers(self) -> DataFrame:
        return self.accepted(silver.CUSTOMERS)

    def orders(self) -> DataFrame:
        return self.accepted(silver.ORDERS)

    def items(self) -> DataFrame:
        return self.accepted(silver.ORDER_ITEMS)

    def dim_customer(self) -> DataFrame:
        return self._table(
            "dim_customer", lambda: gold.dim_customer(self._valid(silver.CUSTOMERS))
        )

    def dim_product(self) -> DataFrame:
        return self._table(
            "dim_product", lambda: gold.dim_product(self.accepted(silver.PRODUCTS))
        )

    def fact_orders(self) -> DataFrame:
        return self._table(
            "fact_orders", lambda: gold.fact_orders(self.orders(), self.dim_customer())
        )

    def fact_order_items(self) -> DataFrame:
        return self._table(
            "fact_order_items",
            lambda: gold.fact_order_items(
                self.items(), self.orders(), self.dim_product()
            ),
        )

    def sold_items(self) -> DataFrame:
        """Return the sold rows of ``fact_order_items``. When derived, they omit product attributes to avoid a join."""
        if "fact_order_items" in self._stored:
            return gold.filter_sales(self.fact_order_items())
        return gold.sold_items(
            self.items(), self.orders(), "customer_id", "order_date", "status"
        )

    def daily_sales(self) -> DataFrame:
        return self._table("gold_daily_sales", lambda: gold.daily_sales(self.orders()))

    def customer_metrics(self) -> DataFrame:
        return self._table(
            "gold_customer_metrics",
            lambda: gold.customer_metrics(self.orders(), self.dim_customer()),
        )

    def product_performance(self) -> DataFrame:
        return self._table(
            "gold_product_performance",
            lambda: gold.product_performance(self.sold_items(), self.dim_product()),
        )

    def _valid(self, spec: CleaningSpec) -> DataFrame:
        """Return valid records without deduplicating. Dimensions break ties as silver does, so they can skip that shuffle."""
        return spec.valid(self.records(spec.feed))

    def _table(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        return self._stored.get(name, derive)()
