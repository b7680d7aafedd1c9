"""Append-only tables for a single feed: bronze, silver, quarantine and rule counts."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, lit, trim

from tillworks.feeds import Feed
from tillworks.operators.quality import evaluate_checks, summarize_check_results
from tillworks.operators.rescue import FIELD_TYPES, RESCUE_COLUMNS, promote_rescued
from tillworks.plans.silver import CleaningSpec
from tillworks.storage.erased import ErasedKeys
from tillworks.storage.keyed import FirstArrivalTable
from tillworks.storage.loads import LoadTable
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.sinks import StagedStream, StreamTable
from tillworks.streaming.triggers import run_available_now, process_new_loads

# Factory that returns the raw record stream for a given feed.
FeedStreams = Callable[[Feed], DataFrame | StagedStream]


@dataclass(frozen=True)
class Flow:
    """A target table, a row-level transform for raw records, and a function that writes each transformed load."""

    table: LoadTable
    per_row: Callable[[DataFrame], DataFrame]
    store: Callable[..., None]

    def follow_stream(self, records: DataFrame) -> None:
        run_available_now([self.per_row(records)], self.table, self.store)


class FeedTables:
    """The tables of a feed. Each tracks its own progress and resumes exactly where it stopped.

    Data, progress and deduplication state share one generation directory. ``start_over`` creates a new, empty
    generation, resetting them together; the catalog points to each old table until it is rebuilt. Erased keys are
    stored outside that directory so that no generation re-ingests their records.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        cleaning_spec: CleaningSpec,
        start_over: bool = False,
    ):
        self.cleaning = cleaning_spec
        self.feed = cleaning_spec.feed
        name = self.feed.name
        feed_dir = warehouse.root / "feeds" / name
        self._promotions = feed_dir / "promoted"
        self.generation = max(feed_dir.numbers("generation"), default=1) + start_over
        storage = warehouse.within(feed_dir / f"generation={self.generation}")
        if start_over:
            storage.root.create()

        self.bronze = StreamTable(
            storage, f"bronze_{name}", "bronze", f"The {name} feed as delivered."
        )
        self.silver = FirstArrivalTable(
            storage,
            cleaning_spec.table,
            "silver",
            cleaning_spec.comment,
            key=cleaning_spec.key,
            nullable_key=cleaning_spec.keeps_versions,
        )
        self.quarantine = LoadTable(
            storage,
            f"quarantine_{name}",
            "quarantine",
            f"Rejected {name}, with the reason.",
        )
        self.rule_counts = LoadTable(
            storage,
            f"rule_counts_{name}",
            "metrics",
            f"Outcomes of the rules for {name}.",
        )
        self.erased = ErasedKeys(warehouse, self.feed)
        self.blocked = LoadTable(
            storage,
            f"blocked_{name}",
            "metrics",
            f"Counts of erased {name} that were sent again.",
        )
        self._to_silver = Flow(self.silver, cleaning_spec.valid, self.silver.admit)
        self._to_quarantine = Flow(
            self.quarantine, self._rejects, self.quarantine.append
        )
        self._to_rule_counts = Flow(
            self.rule_counts, self._outcomes, self._store_rule_counts
        )

    @property
    def flows(self) -> list[Flow]:
        """The flows downstream of bronze."""
        return [self._to_silver, self._to_rule_counts] + [
            self._to_quarantine
        ] * self.cleaning.keeps_rejects

    def fill_bronze(self, stream_factory: FeedStreams) -> None:
        """Append new feed records to bronze, with promoted fields as columns and erased keys filtered out."""
        self._backfill_promoted_fields()
        records = stream_factory(
            replace(self.feed, fields={**self.feed.fields, **self.promoted_fields()})
        )
        self.bronze.append_stream(records, self._block_erased)

    def fill_from_bronze(self, flow: Flow) -> None:
        """Run a flow on the bronze rows it has not processed yet. Promoted fields are not passed downstream."""
        promoted_fields = self.promoted_fields()

        def write_load(records: DataFrame, load_id: int, progress: Any) -> None:
            flow.store(flow.per_row(records.drop(*promoted_fields)), load_id, progress)

        process_new_loads(self.bronze, flow.table, write_load)

    def fill_silver(self, records: DataFrame) -> None:
        """Append a stream's valid records to silver, keeping only the first record for each key."""
        self._to_silver.follow_stream(records)

    def fill_quarantine(self, records: DataFrame) -> None:
        """Quarantine a stream's invalid records with a rejection reason and timestamp."""
        self._to_quarantine.follow_stream(records)

    def fill_rule_counts(self, records: DataFrame) -> None:
        """Append per-rule pass and fail counts for a stream, computed before any records are dropped."""
        self._to_rule_counts.follow_stream(records)

    def rule_totals(self) -> DataFrame:
        """Return each rule's pass, failure and first-failure counts across all loads."""
        sum_exprs = (
            F.sum(name).alias(name) for name in ("passed", "failed", "first_failed")
        )
        return (
            self.rule_counts.read()
            .groupBy(lit(self.feed.name).alias("entity"), "rule_name")
            .agg(*sum_exprs)
        )

    def promote(self, name: str, sql_type: str) -> None:
        """Promote a new source field to a typed bronze column for both existing and future rows.

        The promotion is recorded before the backfill and survives full refreshes. If the backfill is interrupted,
        the previous table stays in use until a retry or the next ingestion completes it.
        """
        existing_fields = {
            **self.feed.record_fields,
            **dict.fromkeys(RESCUE_COLUMNS),
            **self.promoted_fields(),
        }
        if (
            sql_type not in FIELD_TYPES
            or not name.isidentifier()
            or name.startswith("_")
        ):
            raise ValueError(
                f"A promoted field needs a plain name and one of the types {', '.join(FIELD_TYPES)}"
            )
        if (
            name.lower() in map(str.lower, existing_fields)
            and self.promoted_fields().get(name) != sql_type
        ):
            raise ValueError(f"{self.bronze.name} already has a column {name}")
        (self._promotions / f"{name}={sql_type}").create()
        self._backfill_promoted_fields()

    def promoted_fields(self) -> dict[str, str]:
        return dict(entry.split("=") for entry in self._promotions.names())

    def _backfill_promoted_fields(self) -> None:
        if not (promoted_fields := self.promoted_fields()) or not self.bronze.exists():
            return
        bronze_df = self.bronze.after(None)
        if missing := {
            name: sql_type
            for name, sql_type in promoted_fields.items()
            if name not in bronze_df.columns
        }:
            self.bronze.replace_parts(
                self.bronze.parts(), promote_rescued(bronze_df, missing)
            )

    def _block_erased(self, records: DataFrame, load_id: int) -> DataFrame:
        if self.erased.exists():
            blocked_by_key = self.erased.records_of(records).groupBy(
                trim(self.feed.key).alias(self.feed.key)
            )
            self.blocked.append(
                blocked_by_key.agg(count("*").alias("blocked_records")), load_id
            )
        return self.erased.other_records(records)

    def _rejects(self, records: DataFrame) -> DataFrame:
        # Rejected records are rare, so rebalance to avoid writing one small file per input task.
        return (
            self.cleaning.rejected(records)
            .hint("rebalance")
            .withColumn("_quarantined_at", current_timestamp())
        )

    def _outcomes(self, records: DataFrame) -> DataFrame:
        return evaluate_checks(
            self.cleaning.standardized(records), self.cleaning.checks
        )

    def _store_rule_counts(
        self, check_results: DataFrame, load_id: int, progress: Any = None
    ) -> None:
        self.rule_counts.append(
            summarize_check_results(check_results, self.cleaning.checks),
            load_id,
            progress,
        )
