"""Data quality audits, feed profiling and sensitive data protection."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillworks.feeds import FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillworks.functions.money import cast_decimals_to_double
from tillworks.jobs.secret_scan import DEFAULT_ALLOWLIST, Allowlist, find_secrets
from tillworks.operators.frames import union_by_name
from tillworks.plans import audits, profiling, sensitive, silver
from tillworks.queries.common import Source, get_or_create_warehouse, resolve_shop
from tillworks.sources.exports import Exports
from tillworks.storage.tables import SnapshotTable
from tillworks.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Spark redacts the values of config keys that contain "secret".
MASKING_SECRET_SETTING = "spark.tillworks.masking.secret"
_DEMO_SECRET = "public value for trial runs"


def line_total_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each order item's reported line total equals quantity times price.

    Gold uses the reported totals as is, so they are validated here. Returns one row per raw record with the
    reported total, the computed total and the check result.
    """
    return cast_decimals_to_double(
        audits.check_line_totals(resolve_shop(spark, source).records(ORDER_ITEMS))
    )


def audit_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate keys and conflicting duplicates in each feed.

    Identical duplicates are harmless. ``conflicting_groups`` counts the keys whose records differ, where
    arrival order determines which record appears in silver.
    """
    shop = resolve_shop(spark, source)
    return union_by_name(
        profiling.duplicate_keys(feed, shop.records(feed)) for feed in FEEDS
    )


def audit_orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign keys in orders and order items, with the amount affected by each.

    These rows have null attributes in the fact tables. ``quarantined`` distinguishes a rejected parent record
    from one that was never received.
    """
    return cast_decimals_to_double(
        audits.orphan_references(resolve_shop(spark, source))
    )


def order_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each order's total with the sum of its items, returning one row per order.

    Fees, coupons and missing items cause mismatches. These explain why daily sales (from order headers) differ
    from product revenue (from order items).
    """
    shop = resolve_shop(spark, source)
    return cast_decimals_to_double(
        audits.reconcile_order_totals(shop.orders(), shop.items())
    )


def quarantine_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each quarantined order record for triage as resolved, unresolved or missing an id.

    A record is resolved if a valid record for the same order arrived before or after it.
    """
    shop = resolve_shop(spark, source)
    return audits.resolve_quarantine(shop.rejected(silver.ORDERS), shop.orders())


def feed_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each raw feed column to help define validation rules and detect hot keys.

    Returns one row per feed and column with exact counts of nulls, blanks, distinct values and the most
    frequent value.
    """
    shop = resolve_shop(spark, source)
    return union_by_name(
        profiling.column_profile(feed, shop.records(feed)) for feed in FEEDS
    )


def batch_health_monitor(
    spark: SparkSession,
    source: Source,
    max_reject_rate: float = 0.15,
    max_growth: float = 1.5,
) -> DataFrame:
    """Flag missing batches, high reject rates and volume spikes.

    Returns one row per feed and batch. The volume baseline is the mean size of the feed's previous four batches.
    """
    shop = resolve_shop(spark, source)
    records_by_spec = {spec: shop.records(spec.feed) for spec in silver.CLEANING_SPECS}
    return profiling.batch_health(records_by_spec, max_reject_rate, max_growth)


def order_mix_drift(
    spark: SparkSession, source: Source, max_distance: float = 0.15
) -> DataFrame:
    """Flag order batches whose status, payment method or order size distribution drifts from all prior batches."""
    return profiling.order_mix_drift(
        resolve_shop(spark, source).records(ORDERS), max_distance
    )


def normalize_flag(spark: SparkSession, source: Source) -> DataFrame:
    """List each raw value of the product ``active`` flag with its parsed value, to detect unrecognized ones."""
    return profiling.profile_flag_values(
        resolve_shop(spark, source).records(PRODUCTS), "active"
    )


def sensitive_pattern_scan(
    spark: SparkSession, data_dir: str, allowlist: Allowlist = DEFAULT_ALLOWLIST
) -> DataFrame:
    """Report landed lines and documents containing credentials or live resource ids, omitting the matched text."""
    return find_secrets(Exports(spark, data_dir), allowlist)


def masked_customers(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write the customer dimension with names and cities removed and emails pseudonymized.

    ``secret`` falls back to ``spark.tillworks.masking.secret``. A secret is required except in trial runs,
    where no target warehouse is given.
    """
    secret = secret or spark.conf.get(MASKING_SECRET_SETTING, None)
    if not secret:
        if warehouse is not None:
            raise ValueError(f"Pass a secret or set {MASKING_SECRET_SETTING}")
        logger.warning(
            "%s is not set; the tokens of this trial run can be guessed",
            MASKING_SECRET_SETTING,
        )
        secret = _DEMO_SECRET
    table = SnapshotTable(
        get_or_create_warehouse(spark, warehouse),
        "masked_customers",
        "gold",
        "Customers under pseudonyms.",
    )
    return table.replace(
        sensitive.mask_customers(resolve_shop(spark, source).dim_customer(), secret)
    )
