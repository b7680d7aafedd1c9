"""A monitoring table with one row per refresh run and processed table."""

import time
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from tillworks.operators.frames import create_local_df
from tillworks.operators.joins import narrowed_to, should_prefilter
from tillworks.storage.keyed import FirstArrivalTable, MergeTable, loads_of
from tillworks.storage.loads import LOAD_COLUMN, LoadTable
from tillworks.storage.warehouse import Warehouse

_SCHEMA = """
    run_no int, table_name string, quality string, location string, started_at timestamp, seconds double,
    status string, error string, rows_read bigint, rows_written bigint, rows_dropped bigint,
    source_rows bigint, table_rows bigint, last_load bigint, state_keys bigint, checkpoint_bytes bigint,
    files_before bigint, files_after bigint"""


class _RunMetrics(NamedTuple):
    rows_read: int | None = None
    rows_written: int | None = None
    rows_dropped: int | None = None
    source_rows: int | None = None
    table_rows: int | None = None
    last_load: int | None = None
    state_keys: int | None = None
    checkpoint_bytes: int | None = None


def run_log_table(warehouse: Warehouse) -> LoadTable:
    """Return the warehouse's run log table, which holds one load per run."""
    return LoadTable(
        warehouse, "refresh_run_log", "metrics", "What each refresh did to each table."
    )


class RunLog:
    """Context manager that times each step of a run and writes the log on exit, even if a step failed.

    Row metrics are counted from the loads written since a table was last logged. Unlike Spark task metrics, they
    remain accurate when tasks or whole loads are retried. ``rows_dropped`` counts the invalid and duplicate rows
    excluded from a silver table, and ``state_keys`` counts the keys in its deduplication state.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = run_log_table(warehouse)
        self.run_no = (self._table.last_load() or 0) + 1
        self._entries: dict[str, tuple] = {}
        self._files: Mapping[str, tuple[int, int]] = {}
        self._known = self._last_counts() if self._table.exists() else {}

    def __enter__(self) -> "RunLog":
        return self

    def __exit__(self, *exc_info: object) -> None:
        rows = [
            (*entry, *self._files.get(name, (None, None)))
            for name, entry in self._entries.items()
        ]
        # A run logs only one row per table, so write a single file.
        self._table.append(
            create_local_df(self._table.spark, rows, _SCHEMA).coalesce(1), self.run_no
        )

    def step(
        self,
        table: LoadTable | MergeTable,
        sources: Sequence[LoadTable | MergeTable],
        action: Callable | None,
    ) -> None:
        """Run and log the action that loads ``table`` from ``sources``. Pass None if the table is up to date."""
        started_at = datetime.now(UTC)
        timer_start = time.monotonic()
        status = "failed"
        error = None
        metrics = _RunMetrics()
        try:
            if action:
                action()
            status, metrics = "succeeded" if action else "up_to_date", self._measure(
                table, sources
            )
        except Exception as exc:
            # Log only the exception type, since the message may contain row data.
            error = type(exc).__name__
            raise
        finally:
            metadata = (
                self.run_no,
                table.name,
                table.properties["quality"],
                str(loads_of(table).folder),
            )
            self._entries[table.name] = (
                *metadata,
                started_at,
                time.monotonic() - timer_start,
                status,
                error,
                *metrics,
            )

    def add_file_counts(self, file_counts: Mapping[str, tuple[int, int]]) -> None:
        """Record each table's data file counts before and after the run's compaction."""
        self._files = file_counts

    def _measure(
        self, table: LoadTable | MergeTable, sources: Sequence[LoadTable | MergeTable]
    ) -> _RunMetrics:
        load_table = loads_of(table)
        location = str(load_table.folder)
        last_load = load_table.last_load()
        prev_source_rows, prev_table_rows, last_logged_load = self._known.get(
            location, (0, 0, None)
        )
        rows_written = rows_inserted = (
            0
            if last_load == last_logged_load
            else load_table.after(last_logged_load).count()
        )
        if (
            rows_written
            and last_logged_load is not None
            and isinstance(table, MergeTable)
        ):
            new_df = load_table.after(last_logged_load).select(*table.key, LOAD_COLUMN)
            existing_df = load_table.before(last_logged_load + 1).select(new_df.columns)
            if should_prefilter(prev_table_rows, rows_written):
                existing_df = narrowed_to(existing_df, new_df.select(table.key))
            first_loads_df = (
                new_df.union(existing_df)
                .groupBy(table.key)
                .agg(F.min(LOAD_COLUMN).alias(LOAD_COLUMN))
            )
            rows_inserted = first_loads_df.filter(
                col(LOAD_COLUMN) > last_logged_load
            ).count()
        table_rows = prev_table_rows + rows_inserted
        source_rows = sum(map(self._row_count, sources)) if sources else table_rows
        self._known[location] = (source_rows, table_rows, last_load)

        rows_read = source_rows - prev_source_rows
        has_dedup_state = isinstance(table, FirstArrivalTable)
        return _RunMetrics(
            rows_read=rows_read,
            rows_written=rows_written,
            rows_dropped=rows_read - rows_written if has_dedup_state else 0,
            source_rows=source_rows,
            table_rows=table_rows,
            last_load=last_load,
            state_keys=table_rows if has_dedup_state else 0,
            checkpoint_bytes=table.checkpoint.size(),
        )

    def _row_count(self, table: LoadTable | MergeTable) -> int:
        load_table = loads_of(table)
        _, cached_count, last_logged_load = self._known.get(
            str(load_table.folder), (0, 0, None)
        )
        return (
            cached_count
            if last_logged_load == load_table.last_load()
            else table.read().count()
        )

    def _last_counts(self) -> dict[str, tuple[int, int, int]]:
        """Return the source row count, table row count and last load ID from each table's last successful step."""
        successful_df = self._table.read().filter(col("status") != "failed")
        latest_counts = max_by(
            struct("source_rows", "table_rows", "last_load"), "run_no"
        )
        return dict(successful_df.groupBy("location").agg(latest_counts).collect())
