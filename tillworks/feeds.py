"""The four source feeds and their fixed schemas."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Ingestion metadata columns, separate from a record's business columns.
DELIVERY_FIELDS = {"record_id": "bigint", "batch_no": "int", "landed_at": "timestamp"}

# Record ids increase within a batch but not across batches, so arrival order needs both columns.
ARRIVAL_ORDER = ("batch_no", "record_id")


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in fields.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed: its name, its natural key and the SQL types of its business columns."""

    name: str
    key: str
    fields: Mapping[str, str]

    @property
    def record_fields(self) -> dict[str, str]:
        """The full record schema: ingestion metadata followed by business columns."""
        return {**DELIVERY_FIELDS, **self.fields}


# Returns a feed's records as a batch or streaming DataFrame.
FeedReader = Callable[[Feed], DataFrame]

CUSTOMERS = Feed(
    name="customers",
    key="customer_id",
    fields={
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "city": "string",
        "state": "string",
        "region": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
)

PRODUCTS = Feed(
    name="products",
    key="product_id",
    fields={
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "subcategory": "string",
        "unit_price": "double",
        "active": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
)

ORDERS = Feed(
    name="orders",
    key="order_id",
    fields={
        "order_id": "string",
        "customer_id": "string",
        "order_timestamp": "timestamp",
        "status": "string",
        "payment_method": "string",
        "order_total": "double",
    },
)

ORDER_ITEMS = Feed(
    name="order_items",
    key="order_item_id",
    fields={
        "order_item_id": "string",
        "order_id": "string",
        "product_id": "string",
        "quantity": "int",
        "unit_price": "double",
        "line_total": "double",
    },
)

FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
