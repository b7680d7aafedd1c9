"""Gold table definitions: inputs, full build function and incremental update function."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillworks.plans import gold, gold_updates


@dataclass(frozen=True)
class GoldView:
    """A gold table. ``build`` takes the full ``inputs``; ``update`` takes their changes. Files are sorted by ``sort_by``."""

    table: str
    comment: str
    key: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    update: Callable[..., DataFrame]
    sort_by: tuple[str, ...] = ()


DIMENSIONS = (
    GoldView(
        "dim_customer",
        "The latest version of each customer.",
        "customer_id",
        ("silver_customers",),
        gold.dim_customer,
        gold_updates.dim_customer,
    ),
    GoldView(
        "dim_product",
        "The latest silver record of each product.",
        "product_id",
        ("silver_products",),
        gold.dim_product,
        gold_updates.dim_product,
    ),
)
FACTS = (
    GoldView(
        "fact_orders",
        "Every order, with its customer's current name and region.",
        "order_id",
        ("silver_orders", "dim_customer"),
        gold.fact_orders,
        gold_updates.fact_orders,
        sort_by=("order_date",),
    ),
    GoldView(
        "fact_order_items",
        "Every order item, with its product and its order's customer, date and status.",
        "order_item_id",
        ("silver_order_items", "silver_orders", "dim_product"),
        gold.fact_order_items,
        gold_updates.fact_order_items,
        sort_by=("order_date",),
    ),
)
KPIS = (
    GoldView(
        "gold_daily_sales",
        "Orders, buyers and revenue per day.",
        "order_date",
        ("silver_orders",),
        gold.daily_sales,
        gold_updates.daily_sales,
    ),
    GoldView(
        "gold_customer_metrics",
        "Orders, lifetime value and latest order date per customer.",
        "customer_id",
        ("silver_orders", "dim_customer"),
        gold.customer_metrics,
        gold_updates.customer_metrics,
    ),
    GoldView(
        "gold_product_performance",
        "Units, orders and revenue per product.",
        "product_id",
        ("fact_order_items", "dim_product"),
        gold.stored_product_performance,
        gold_updates.product_performance,
    ),
)

# Each stage reads only silver and earlier stages.
STAGES = (DIMENSIONS, FACTS, KPIS)
VIEWS = {view.table: view for stage in STAGES for view in stage}
