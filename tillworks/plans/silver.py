"""The silver layer: standardization, validation and deduplication of each feed.

All transformations except ``accepted`` are stateless, so they support both streaming and batch DataFrames.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, trim, upper

from tillworks import feeds
from tillworks.feeds import ARRIVAL_ORDER, Feed
from tillworks.functions.dates import utc_date
from tillworks.functions.money import to_money
from tillworks.functions.text import capitalize_words, parse_flag
from tillworks.operators.dedup import first_per_key
from tillworks.operators.quality import (
    VALIDATION_ERROR_COLUMN,
    Expectation,
    Rule,
    drop_invalid_rows,
    first_failed_rule,
)
from tillworks.operators.rescue import RESCUE_COLUMNS

# Valid order statuses.
ORDER_STATUSES = ("PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED")

VALID_PRODUCT = Expectation(
    "valid_product", "product_id <> '' AND product_name <> '' AND unit_price >= 0"
)


@dataclass(frozen=True, eq=False)
class CleaningSpec:
    """Defines how a feed is cleaned into a silver table.

    Validation runs before deduplication, so an invalid record is never kept in place of a valid one.
    """

    table: str
    comment: str
    feed: Feed
    standard_columns: Callable[[], dict[str, Column]]
    rules: tuple[Rule, ...]
    expectations: tuple[Expectation, ...] = ()
    keeps_versions: bool = False
    keeps_rejects: bool = True

    @property
    def key(self) -> list[str]:
        """The deduplication key: the record ID, plus ``updated_at`` for versioned tables."""
        return [self.feed.key, "updated_at"] if self.keeps_versions else [self.feed.key]

    @property
    def checks(self) -> tuple[Rule | Expectation, ...]:
        return self.rules + self.expectations

    def standardized(self, records: DataFrame) -> DataFrame:
        """Standardize the business columns of every record."""
        return records.withColumns(self.standard_columns())

    def judged(self, records: DataFrame) -> DataFrame:
        """Standardize every record and add its first failed rule as ``_validation_error``."""
        return self.standardized(records).withColumn(
            VALIDATION_ERROR_COLUMN, first_failed_rule(self.rules)
        )

    def rejected(self, records: DataFrame) -> DataFrame:
        """Return the records that fail a rule, including duplicates."""
        return self.judged(records).filter(col(VALIDATION_ERROR_COLUMN).isNotNull())

    def valid(self, records: DataFrame) -> DataFrame:
        """Return the records that pass every rule and expectation, including duplicates."""
        return drop_invalid_rows(self.standardized(records), self.checks).drop(
            *RESCUE_COLUMNS
        )

    def accepted(self, records: DataFrame) -> DataFrame:
        """Build the silver rows from a feed's full history, keeping the first valid record per key."""
        return first_per_key(self.valid(records), self.key, ARRIVAL_ORDER)


def _trim_columns(*names: str) -> dict[str, Column]:
    return {name: trim(name) for name in names}


def _customer_columns() -> dict[str, Column]:
    return {
        **_trim_columns("customer_id", "first_name", "last_name", "city", "region"),
        "email": lower(trim("email")),
        "state": upper(trim("state")),
    }


def _product_columns() -> dict[str, Column]:
    return {
        **_trim_columns("product_id"),
        **{
            name: capitalize_words(trim(name))
            for name in ("product_name", "category", "subcategory")
        },
        "unit_price": to_money("unit_price"),
        "active": parse_flag(col("active")),
    }


def _order_columns() -> dict[str, Column]:
    return {
        **_trim_columns("order_id", "customer_id"),
        "status": upper(trim("status")),
        "order_total": to_money("order_total"),
        "order_date": utc_date("order_timestamp"),
    }


def _item_columns() -> dict[str, Column]:
    return {
        **_trim_columns("order_item_id", "order_id", "product_id"),
        "unit_price": to_money("unit_price"),
        "line_total": to_money("line_total"),
    }


def _any_null_or_empty_sql(*names: str) -> str:
    return " OR ".join(f"coalesce({name}, '') = ''" for name in names)


CUSTOMERS = CleaningSpec(
    table="silver_customers",
    comment="Every valid version of each customer, once.",
    feed=feeds.CUSTOMERS,
    standard_columns=_customer_columns,
    rules=(Rule("missing_customer_id", _any_null_or_empty_sql("customer_id")),),
    keeps_versions=True,
)

PRODUCTS = CleaningSpec(
    table="silver_products",
    comment="The first valid record of each product.",
    feed=feeds.PRODUCTS,
    standard_columns=_product_columns,
    rules=(
        Rule("missing_product_id", _any_null_or_empty_sql("product_id")),
        Rule("missing_product_name", _any_null_or_empty_sql("product_name")),
        Rule("missing_or_invalid_unit_price", "unit_price IS NULL"),
        Rule("negative_unit_price", "unit_price < 0"),
        Rule("invalid_active_value", "active IS NULL"),
    ),
    expectations=(VALID_PRODUCT,),
)

PRODUCT_VERSIONS = replace(
    PRODUCTS,
    table="silver_product_versions",
    comment="Every valid version of each product, once.",
    keeps_versions=True,
)

ORDERS = CleaningSpec(
    table="silver_orders",
    comment="The first valid record of each order, however late it came.",
    feed=feeds.ORDERS,
    standard_columns=_order_columns,
    rules=(
        Rule("missing_order_id", _any_null_or_empty_sql("order_id")),
        Rule("missing_customer_id", _any_null_or_empty_sql("customer_id")),
        Rule("invalid_status", f"(status IN {ORDER_STATUSES}) IS NOT TRUE"),
        Rule("missing_order_total", "order_total IS NULL"),
        Rule("negative_order_total", "order_total < 0"),
    ),
)

ORDER_ITEMS = CleaningSpec(
    table="silver_order_items",
    comment="The first valid record of each order item.",
    feed=feeds.ORDER_ITEMS,
    standard_columns=_item_columns,
    rules=(
        Rule(
            "missing_key",
            _any_null_or_empty_sql("order_item_id", "order_id", "product_id"),
        ),
        Rule("invalid_quantity", "(quantity > 0) IS NOT TRUE"),
        Rule("invalid_unit_price", "(unit_price >= 0) IS NOT TRUE"),
    ),
    keeps_rejects=False,
)

CLEANING_SPECS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
