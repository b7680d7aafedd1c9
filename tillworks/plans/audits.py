"""Data audits: total reconciliation, referential integrity and quarantine resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from tillworks.feeds import ARRIVAL_ORDER
from tillworks.functions.money import (
    PRECISE_PRICE,
    line_total,
    to_money,
    total,
    sum_or_zero,
)
from tillworks.functions.text import is_blank
from tillworks.operators.frames import union_by_name
from tillworks.operators.joins import join_dimension, anti_join
from tillworks.operators.quality import VALIDATION_ERROR_COLUMN, Rule, first_failed_rule
from tillworks.plans import silver
from tillworks.plans.shop import Shop

_RELATION_KEYS = {
    "order_customer": "customer_id",
    "item_order": "order_id",
    "item_product": "product_id",
}

_LINE_RULES = (
    Rule("invalid_quantity", "(quantity > 0) IS NOT TRUE"),
    Rule("invalid_unit_price", "(unit_price >= 0) IS NOT TRUE"),
    Rule("missing_line_total", "stated_total IS NULL"),
    Rule("mismatch", "expected_total <> stated_total"),
)

_HEADER_RULES = (
    Rule("no_items", "item_count = 0"),
    Rule("incomplete", "priced_items < item_count"),
    Rule("header_higher", "difference > 0"),
    Rule("header_lower", "difference < 0"),
)


def check_line_totals(raw_items: DataFrame) -> DataFrame:
    """Validate each raw item's stated total against its quantity times its unit price (to six decimal places)."""
    items = raw_items.withColumn("unit_price", to_money("unit_price", PRECISE_PRICE))
    totals = {
        "expected_total": line_total(items.quantity, items.unit_price),
        "stated_total": to_money("line_total"),
    }
    verdict = coalesce(first_failed_rule(_LINE_RULES), lit("ok"))
    return items.withColumns(totals).select(
        "record_id", *totals, verdict.alias("verdict")
    )


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compare each silver order's header total with the sum of its silver items, to the cent."""
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        count("line_total").alias("priced_items"),
        total("line_total").alias("items_total"),
    )
    compared = orders.join(item_totals, "order_id", "left").withColumns(
        {
            "item_count": zeroifnull("item_count"),
            "difference": col("order_total") - col("items_total"),
        }
    )
    verdict = coalesce(first_failed_rule(_HEADER_RULES), lit("match")).alias("verdict")
    return compared.select(
        "order_id", "order_total", "item_count", "items_total", "difference", verdict
    )


def orphan_references(shop: Shop) -> DataFrame:
    """Find orphaned customer, order and product foreign keys in silver, with the affected row counts and amounts.

    ``quarantined`` is true if a rejected record has the missing key. References and rejected keys for all three
    relations share one aggregation, so the items are scanned once. Accepted keys are excluded from it: a task
    receives millions of them and would keep a full aggregation buffer for each.
    """
    orders, items = shop.orders(), shop.items()
    references = [
        _keys(
            orders.withColumnRenamed("order_total", "amount"),
            ["order_customer"],
            "amount",
            "batch_no",
        ),
        _keys(
            items.withColumnRenamed("line_total", "amount"),
            ["item_order", "item_product"],
            "amount",
            "batch_no",
        ),
    ]
    accepted = {
        "order_customer": shop.dim_customer(),
        "item_order": orders,
        "item_product": shop.dim_product(),
    }
    rejected = {
        "item_order": shop.rejected(silver.ORDERS),
        "item_product": shop.rejected(silver.PRODUCTS),
    }
    rejected_keys = [
        _keys(df, [relation]).withColumn("rejected", lit(True))
        for relation, df in rejected.items()
    ]
    referenced_keys = (
        union_by_name(references + rejected_keys)
        .groupBy("relation", "key")
        .agg(
            count("batch_no").alias("row_count"),
            sum_or_zero("amount").alias("amount"),
            F.min("batch_no").alias("first_batch"),
            (count("rejected") > 0).alias("quarantined"),
        )
        .filter(col("row_count") > 0)
    )
    accepted_keys = union_by_name(
        _keys(df, [relation]) for relation, df in accepted.items()
    )
    return anti_join(referenced_keys, accepted_keys).withColumnRenamed(
        "key", "missing_key"
    )


def _keys(df: DataFrame, relations: Sequence[str], *extra_cols: str) -> DataFrame:
    """Unpivot the key columns into one (``relation``, ``key``) row per input row and relation."""
    return df.unpivot(
        list(extra_cols),
        [col(_RELATION_KEYS[name]).alias(name) for name in relations],
        "relation",
        "key",
    )


def resolve_quarantine(rejected: DataFrame, orders: DataFrame) -> DataFrame:
    """Classify each rejected order record by whether a valid record for the order arrived earlier, later or never."""
    accepted = orders.select("order_id", struct(*ARRIVAL_ORDER).alias("accepted"))
    is_corrected = col("accepted") > struct(*ARRIVAL_ORDER)
    resolution = (
        when(is_blank("order_id"), "unidentifiable")
        .when(col("accepted").isNull(), "open")
        .when(is_corrected, "corrected")
        .otherwise("already_accepted")
    )
    return join_dimension(rejected, accepted, ["order_id"]).select(
        "record_id",
        "order_id",
        VALIDATION_ERROR_COLUMN,
        col("accepted.record_id").alias("accepted_record_id"),
        resolution.alias("resolution"),
        when(is_corrected, col("accepted.batch_no") - col("batch_no")).alias(
            "batches_waited"
        ),
    )
