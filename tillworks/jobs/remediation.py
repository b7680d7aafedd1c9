"""Reprocess quarantined orders after correcting their invalid statuses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tillworks.feeds import ARRIVAL_ORDER, ORDERS
from tillworks.jobs.medallion import Medallion
from tillworks.operators.joins import join_dimension, narrowed_to
from tillworks.operators.quality import VALIDATION_ERROR_COLUMN, first_failed_rule
from tillworks.storage.tables import SnapshotTable


def replay_quarantined_orders(
    medallion: Medallion, corrections: Mapping[str, str]
) -> DataFrame:
    """Append quarantined orders that pass validation after status correction to silver, then refresh gold.

    The quarantine table is not modified. Writes and returns ``quarantine_orders_outcomes``, with an ``outcome`` for
    each quarantined row: 'still_invalid', 'superseded' (by another record for the same order) or 'released'. Outcomes
    are derived from silver, so rerunning or resuming a replay is idempotent. A full refresh reverts the release.
    """
    tables = medallion.feeds[ORDERS]
    silver = tables.silver
    if silver.checkpoint.exists():
        raise ValueError(
            f"A stream numbers the loads of {silver.name}; only a refreshed warehouse can take a release"
        )
    corrected_df = tables.quarantine.read().replace(dict(corrections), subset="status")
    checked_df = corrected_df.withColumn(
        VALIDATION_ERROR_COLUMN, first_failed_rule(tables.cleaning.rules)
    )
    valid_df = checked_df.filter(col(VALIDATION_ERROR_COLUMN).isNull())
    silver.admit(
        valid_df.select(silver.read().columns), silver.next_load(), silver.note()
    )
    medallion.refresh_gold()

    arrival = struct(*ARRIVAL_ORDER)
    accepted_df = narrowed_to(silver.read(), valid_df.select("order_id")).select(
        "order_id", arrival.alias("accepted")
    )
    outcome = (
        when(col(VALIDATION_ERROR_COLUMN).isNotNull(), "still_invalid")
        .when(col("accepted") == arrival, "released")
        .otherwise("superseded")
    )
    outcomes = join_dimension(checked_df, accepted_df, ["order_id"]).select(
        "record_id",
        "order_id",
        "order_date",
        "status",
        VALIDATION_ERROR_COLUMN,
        outcome.alias("outcome"),
    )
    comment = "What the last replay did with each quarantined order record."
    return SnapshotTable(
        medallion.warehouse, "quarantine_orders_outcomes", "quarantine", comment
    ).replace(outcomes)
