"""Incremental updates that compute the rows to upsert into each gold table from new silver rows.

Each function takes a lookup for the target table's stored rows and the changes to its inputs. For the affected
keys, the result matches a full rebuild with ``gold``. Silver is append-only, so keys are never deleted.
Historical data is filtered to the affected keys on read: it is scanned, but not shuffled or rewritten.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit

from tillworks.functions.money import total
from tillworks.operators.dedup import first_per_key
from tillworks.operators.frames import materialize, union_by_name
from tillworks.operators.joins import narrowed_to, semi_join, anti_join
from tillworks.plans import gold

# Takes a DataFrame of keys and returns the matching rows of a table.
Fetch = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class InputChange:
    """An input's upserted rows, with lookups by immutable columns into its state ``before`` and ``after`` the change.

    ``around`` returns a superset of ``after``. Use it when a join follows anyway, to avoid a shuffle on both sides.
    """

    new: DataFrame
    before: Fetch
    after: Fetch
    around: Fetch


def dim_customer(stored: Fetch, customers: InputChange) -> DataFrame:
    """Return each customer's latest version if newer than the stored one. Silver has no ``updated_at`` ties per customer."""
    candidates = gold.dim_customer(customers.new).withColumn("is_new", lit(True))
    combined = union_by_name([candidates, stored(customers.new.select("customer_id"))])
    return (
        first_per_key(combined, ["customer_id"], [desc_nulls_last("updated_at")])
        .filter("is_new")
        .drop("is_new")
    )


def dim_product(_: Fetch, products: InputChange) -> DataFrame:
    """Return the new products. Silver has one row per product, so every new row is an insert."""
    return gold.dim_product(products.new)


def fact_orders(_: Fetch, orders: InputChange, customers: InputChange) -> DataFrame:
    """Return new orders, plus existing orders whose customer arrived late or changed name or region."""
    customer_columns = ["customer_id", "full_name", "region"]
    previous_customers = customers.before(customers.new.select("customer_id")).select(
        customer_columns
    )
    changed_ids = materialize(
        anti_join(customers.new, previous_customers, null_safe=True).select(
            "customer_id"
        )
    )
    order_columns = [
        "order_id",
        "customer_id",
        "order_timestamp",
        "order_date",
        "status",
        "payment_method",
        "order_total",
    ]
    affected_orders = orders.new.select(order_columns).union(
        materialize(orders.before(changed_ids).select(order_columns))
    )
    return gold.fact_orders(
        affected_orders, customers.around(affected_orders.select("customer_id"))
    )


def fact_order_items(
    _: Fetch, items: InputChange, orders: InputChange, products: InputChange
) -> DataFrame:
    """Return new items, plus existing items whose order or product arrived late."""
    item_columns = [
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
    ]
    newly_matched = items.before(orders.new.select("order_id")).union(
        items.before(products.new.select("product_id"))
    )
    affected_items = items.new.select(item_columns).union(
        materialize(newly_matched.select(item_columns).distinct())
    )
    related_orders = orders.around(affected_items.select("order_id"))
    return gold.fact_order_items(
        affected_items,
        related_orders,
        products.around(affected_items.select("product_id")),
    )


def daily_sales(stored: Fetch, orders: InputChange) -> DataFrame:
    """Return updated totals for dates with new sales. Each customer is counted only once per date."""
    sales = gold.filter_sales(orders.new)
    customer_dates = sales.select("order_date", "customer_id")
    existing_customer_dates = (
        gold.filter_sales(orders.before(customer_dates))
        .select(customer_dates.columns)
        .distinct()
    )
    new_customer_dates = anti_join(
        customer_dates.distinct(), existing_customer_dates, null_safe=True
    )
    deltas = [
        sales.select(
            "order_date",
            lit(1).alias("order_count"),
            col("order_total").alias("revenue"),
        ),
        new_customer_dates.select("order_date", lit(1).alias("customer_count")),
    ]
    by_date = union_by_name(
        [stored(customer_dates.select("order_date")), *deltas]
    ).groupBy("order_date")
    counts = (F.sum(name).alias(name) for name in ("order_count", "customer_count"))
    return gold.with_average_order_value(
        by_date.agg(*counts, total("revenue").alias("revenue"))
    )


def customer_metrics(
    stored: Fetch, orders: InputChange, customers: InputChange
) -> DataFrame:
    """Return metrics for customers with new sales or changes, backfilling the orders of late-arriving customers."""
    changed_ids = customers.new.select("customer_id")
    affected_ids = changed_ids.union(
        gold.filter_sales(orders.new).select("customer_id")
    )
    existing = materialize(stored(affected_ids))
    backfill_orders = orders.before(
        anti_join(changed_ids, existing.select("customer_id"))
    )
    spending = (
        union_by_name(
            [existing, gold.customer_spending(orders.new.unionByName(backfill_orders))]
        )
        .groupBy("customer_id")
        .agg(
            F.sum("order_count").alias("order_count"),
            total("lifetime_value").alias("lifetime_value"),
            F.max("most_recent_order_date").alias("most_recent_order_date"),
        )
    )
    return anti_join(
        gold.with_spending(customers.after(affected_ids), spending),
        existing,
        null_safe=True,
    )


def product_performance(
    stored: Fetch, item_facts: InputChange, products: InputChange
) -> DataFrame:
    """Return updated totals for products with new sales or a late-arriving dimension row.

    A line is all items of one product in one order. Each product's delta is the current totals of its affected
    lines minus their previous totals, which also holds for the distinct order count.
    """
    item_columns = [
        "order_item_id",
        "order_id",
        "product_id",
        "status",
        "quantity",
        "line_total",
    ]
    line_keys = gold.filter_sales(item_facts.new).select("order_id", "product_id")
    # Few affected orders have existing items, so shuffle only their lines to find the affected ones.
    candidates = materialize(
        item_facts.before(line_keys.select("order_id")).select(item_columns)
    )
    previous_items = materialize(
        semi_join(
            candidates,
            narrowed_to(line_keys, candidates.select(line_keys.columns)).distinct(),
        )
    )
    replaced_ids = narrowed_to(
        item_facts.new.select("order_item_id"), previous_items.select("order_item_id")
    )
    current_items = item_facts.new.select(item_columns).union(
        anti_join(previous_items, replaced_ids)
    )
    previous_totals = gold.product_totals(previous_items)
    current_totals = gold.product_totals(current_items)
    retractions = previous_totals.withColumns(
        {name: -col(name) for name in previous_totals.columns[1:]}
    )
    existing = stored(
        line_keys.select("product_id").union(products.new.select("product_id"))
    )
    counts = (F.sum(name).alias(name) for name in ("units_sold", "order_count"))
    totals = (
        union_by_name([existing, current_totals, retractions])
        .groupBy("product_id")
        .agg(*counts, total("revenue").alias("revenue"))
    )
    totals = materialize(totals)
    return gold.enrich_product_totals(
        totals, products.after(totals.select("product_id"))
    )
