"""Upsert jobs that capture the updates that silver's first-arrival deduplication would drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, max_by, struct

from tillworks.feeds import ARRIVAL_ORDER, CUSTOMERS, ORDERS, PRODUCTS
from tillworks.jobs.incremental import IncrementalJob
from tillworks.operators.joins import join_dimension, narrowed_to
from tillworks.operators.temporal import validity_periods
from tillworks.plans import gold, silver
from tillworks.storage.keyed import FirstArrivalTable, MergeTable
from tillworks.storage.warehouse import Warehouse


def _latest_values(*columns: str) -> Column:
    """Select ``columns`` from the row with the latest ``updated_at``. Nulls rank lowest; first arrival wins ties."""
    precedence = struct("updated_at", *(bitwise_not(name) for name in ARRIVAL_ORDER))
    return max_by(struct(*columns, "record_id", "batch_no"), precedence).alias("newest")


class CurrentCustomers(IncrementalJob):
    """Maintains the latest version of each customer. Late-arriving older versions do not overwrite newer ones."""

    feeds = (CUSTOMERS,)

    def __init__(self, warehouse: Warehouse):
        self.table = MergeTable(
            warehouse,
            "current_customers",
            "gold",
            "The latest version of each customer.",
            key=["customer_id"],
        )

    def apply(self, raw_df: DataFrame, load_id: int) -> None:
        versions_df = gold.with_full_name(silver.CUSTOMERS.valid(raw_df)).withColumn(
            "first_batch", col("batch_no")
        )
        self.table.merge(versions_df, load_id, self._combine)

    @staticmethod
    def _combine(versions_df: DataFrame) -> DataFrame:
        customers_df = versions_df.groupBy("customer_id").agg(
            _latest_values(*gold.CUSTOMER_ATTRIBUTES),
            F.min("first_batch").alias("first_batch"),
        )
        return customers_df.select("customer_id", "newest.*", "first_batch")


class CurrentProducts(IncrementalJob):
    """Maintains the latest version of each product along with its first-seen unit price."""

    feeds = (PRODUCTS,)

    def __init__(self, warehouse: Warehouse):
        self.table = MergeTable(
            warehouse,
            "current_products",
            "gold",
            "The latest version of each product.",
            key=["product_id"],
        )

    def apply(self, raw_df: DataFrame, load_id: int) -> None:
        versions_df = silver.PRODUCTS.valid(raw_df).withColumn(
            "first_arrival", struct(*ARRIVAL_ORDER, "unit_price")
        )
        self.table.merge(versions_df, load_id, self._combine)

    def read(self) -> DataFrame:
        first_price = col("first_arrival.unit_price").alias("first_unit_price")
        return self.table.read().select(
            "product_id", *gold.PRODUCT_ATTRIBUTES, first_price
        )

    @staticmethod
    def _combine(versions_df: DataFrame) -> DataFrame:
        products_df = versions_df.groupBy("product_id").agg(
            _latest_values(*gold.PRODUCT_ATTRIBUTES),
            F.min("first_arrival").alias("first_arrival"),
        )
        return products_df.select("product_id", "newest.*", "first_arrival")


class CurrentOrders(IncrementalJob):
    """Maintains each order's latest status and total. Events that repeat an earlier state are ignored as replays."""

    feeds = (ORDERS,)

    def __init__(self, warehouse: Warehouse):
        self.states = FirstArrivalTable(
            warehouse,
            "order_states",
            "silver",
            "Each status and total that an order has had.",
            key=["order_id", "status", "order_total"],
        )
        self.table = MergeTable(
            warehouse,
            "current_orders",
            "gold",
            "The first and latest state of each order.",
            key=["order_id"],
        )
        self.state = (self.states,)

    def apply(self, raw_df: DataFrame, load_id: int) -> None:
        """Insert previously unseen states, then update each order's first state, last state and state count."""
        self.states.admit(
            silver.ORDERS.valid(raw_df).select(*self.states.key, *ARRIVAL_ORDER),
            load_id,
        )
        new_states_df = self.states.load(load_id)
        state = struct(*ARRIVAL_ORDER, "status", "order_total")
        updates_df = new_states_df.withColumns(
            {"first_state": state, "last_state": state, "state_count": lit(1)}
        )
        self.table.accumulate(
            updates_df,
            load_id,
            {"first_state": F.min, "last_state": F.max, "state_count": F.sum},
        )

    def read(self) -> DataFrame:
        latest_columns = (
            col("last_state")[name].alias(name)
            for name in ("status", "order_total", "record_id")
        )
        first_status = col("first_state.status").alias("first_status")
        return self.table.read().select(
            "order_id", *latest_columns, first_status, "state_count"
        )


class CustomerHistory(IncrementalJob):
    """Maintains an SCD Type 2 history with one row per validity period of a customer's tracked attributes."""

    feeds = (CUSTOMERS,)
    tracked = ("first_name", "last_name", "email", "city", "state", "region")

    def __init__(self, warehouse: Warehouse):
        # Retain unchanged versions too: a late-arriving earlier version can turn one into a real change.
        self.versions = FirstArrivalTable(
            warehouse,
            "customer_versions",
            "silver",
            silver.CUSTOMERS.comment,
            key=silver.CUSTOMERS.key,
        )
        self.table = MergeTable(
            warehouse,
            "customer_history",
            "gold",
            "Customer details by period.",
            key=["customer_id", "version_no"],
        )
        self.state = (self.versions,)

    def apply(self, raw_df: DataFrame, load_id: int) -> None:
        """Recompute validity periods for this load's customers. Period counts never shrink, so an upsert suffices."""
        timestamped_df = silver.CUSTOMERS.valid(raw_df).filter(
            col("updated_at").isNotNull()
        )
        self.versions.admit(
            timestamped_df.select(*self.versions.key, *self.tracked, *ARRIVAL_ORDER),
            load_id,
        )
        keys_df = self.versions.load(load_id).select("customer_id").distinct()
        versions_df = join_dimension(
            narrowed_to(self.versions.read(), keys_df),
            keys_df,
            ["customer_id"],
            "left_semi",
        )
        self.table.upsert(
            validity_periods(versions_df, ["customer_id"], "updated_at", self.tracked),
            load_id,
        )
