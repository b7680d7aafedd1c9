"""Split a feed's history into ordered loads to backfill an incremental job in bounded steps.

A load is a range of ``batch_no``, or of another integer that increases over time. Its id is the
upper bound of that range, so a table's last load id serves as its high-water mark.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, expr, lit

from tillworks.operators.frames import union_by_name
from tillworks.sources.provenance import with_provenance
from tillworks.storage.loads import EMPTY_LOAD_ID, LoadTable
from tillworks.storage.tables import version_folder
from tillworks.storage.warehouse import Warehouse

DEFAULT_LOADS = 3


def compute_load_boundaries(
    feeds: Iterable[DataFrame],
    num_loads: int,
    after: int | None = None,
    by: str = "batch_no",
) -> list[int]:
    """Return the upper bounds of up to ``num_loads`` equal-width ranges of the SQL expression ``by`` above ``after``.

    A first run over empty feeds gets a single empty load so that its tables are created.
    """
    if num_loads < 1:
        raise ValueError("There must be at least one load")
    positions = union_by_name(
        records.filter(_is_after(after, by)).select(expr(by).alias("position"))
        for records in feeds
    )
    low, high = positions.agg(F.min("position"), F.max("position")).first()
    if low is None:
        return [EMPTY_LOAD_ID] if after is None else []
    return sorted(
        {low + (high - low) * step // num_loads for step in range(1, num_loads + 1)}
    )


def filter_load_range(
    records: DataFrame, after: int | None, end: int | None = None, by: str = "batch_no"
) -> DataFrame:
    """Return the records where ``after < by <= end``. A bound of None is ignored."""
    new_records = records.filter(_is_after(after, by))
    return new_records if end is None else new_records.filter(expr(by) <= end)


def assert_no_late_batches(
    table: LoadTable,
    feeds: Mapping[str, DataFrame],
    high_water_mark: int | None,
    by: str = "batch_no",
) -> None:
    """Raise if a new batch has records at or below the table's high-water mark, since they would be skipped.

    The current batches are saved in a manifest alongside the table for the next call, one entry per feed and batch.
    """
    combined_df = union_by_name(
        records.select(
            lit(name).alias("feed"),
            "batch_no",
            _is_after(high_water_mark, by).alias("is_ahead"),
        )
        for name, records in feeds.items()
    )
    batches = (
        combined_df.groupBy("feed", "batch_no").agg(bool_and("is_ahead")).collect()
    )
    pending_by_batch = {
        f"{feed} batch {batch_no}": is_pending
        for feed, batch_no, is_pending in sorted(batches)
    }
    manifest_folder = table.folder / "batches"
    known_batches = set(version_folder(manifest_folder).note() or ())
    if late_batches := [
        batch
        for batch, is_pending in pending_by_batch.items()
        if not is_pending and batch not in known_batches
    ]:
        raise ValueError(
            f"{table.name} has gone past {', '.join(late_batches)}; rebuild it, or let it follow a warehouse"
        )
    if pending_by_batch.keys() != known_batches:
        staging_folder = manifest_folder.new_draft()
        staging_folder.write_note(list(pending_by_batch))
        staging_folder.commit_as(version_folder(manifest_folder, ahead=1))


def _is_after(after: int | None, by: str) -> Column:
    return lit(True) if after is None else expr(by) > after


class Replay:
    """Replays historical records as a stream, one load at a time, since export files are not in delivery order."""

    def __init__(
        self, warehouse: Warehouse, name: str, records: DataFrame, by: str = "batch_no"
    ):
        self.records = records
        self.by = by
        self._delivered = LoadTable(
            warehouse,
            f"replayed_{name}",
            "bronze",
            "History in the order of its delivery.",
        )
        assert_no_late_batches(
            self._delivered, {name: records}, self._delivered.last_load(), by
        )

    def stream_up_to(self, end: int) -> DataFrame:
        """Append any pending records up to ``end`` and return a stream of all records replayed so far."""
        last_load_id = self._delivered.last_load()
        if last_load_id is None or last_load_id < end:
            self._delivered.append(
                filter_load_range(self.records, last_load_id, end, self.by), end
            )
        return with_provenance(self._delivered.stream())
