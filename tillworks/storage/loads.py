"""Append-only tables written in numbered loads.

Each load is written to a staging directory and committed atomically by a rename. Load IDs that are
already committed are skipped. This makes writes idempotent and safe to retry after a failure,
which ``foreachBatch`` requires for exactly-once semantics.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillworks.storage.folders import Folder
from tillworks.storage.tables import Table
from tillworks.storage.warehouse import quote_name

LOAD_COLUMN = "_load"

# Sentinel load ID used to initialize an empty table. It is lower than any batch or micro-batch ID.
EMPTY_LOAD_ID = -(2**62)


class Part(NamedTuple):
    """A subdirectory containing loads ``first`` to ``last``: either one original load or a compacted range.

    Compaction IDs start at 1 for each table.
    """

    first: int
    last: int
    compaction: int = 0

    @property
    def path(self) -> str:
        if self.compaction:
            return f"compacted/{self.first}_{self.last}_{self.compaction}"
        return f"loads/load={self.first}"

    def holds(self, load_id: int) -> bool:
        return self.first <= load_id <= self.last


def list_stored_parts(table_dir: Folder) -> list[Part]:
    """List all parts in a table's directory, including superseded ones."""
    compacted_parts = [
        Part(*map(int, name.split("_"))) for name in (table_dir / "compacted").names()
    ]
    return compacted_parts + [
        Part(load_id, load_id) for load_id in (table_dir / "loads").numbers("load")
    ]


def list_active_parts(table_dir: Folder) -> list[Part]:
    """List a table's active parts in load order. A compacted part supersedes all parts within its range."""
    active_parts: list[Part] = []
    for part in sorted(
        list_stored_parts(table_dir),
        key=lambda part: (part.first, -part.last, -part.compaction),
    ):
        if not active_parts or part.first > active_parts[-1].last:
            active_parts.append(part)
    return active_parts


class LoadTable(Table):
    """An append-only table that records each row's load ID in ``_load``."""

    buckets: int | None = None

    def holds(self, load_id: int) -> bool:
        """Check whether the load is committed. IDs must ascend, so a missing ID below the latest raises an error."""
        parts = self.parts()
        if any(part.holds(load_id) for part in parts):
            return True
        if parts and load_id < parts[-1].last:
            raise ValueError(
                f"{self.name} already holds load {parts[-1].last}, so load {load_id} comes too late"
            )
        return False

    def append(self, df: DataFrame, load_id: int, metadata: Any = None) -> None:
        """Append a load unless it is already committed. ``metadata`` is committed atomically with the data."""
        self.store(df, load_id, metadata)
        self.publish()

    def store(self, df: DataFrame, load_id: int, metadata: Any = None) -> None:
        """Write a load like ``append``, but without updating the catalog."""
        if not self.holds(load_id):
            self._commit(
                df.withColumn(LOAD_COLUMN, lit(load_id).cast("long")),
                Part(load_id, load_id),
                metadata,
            )

    def note(self) -> Any:
        """Return the metadata committed with the latest load, such as the writer's source offset."""
        parts = self.parts()
        return (self.folder / parts[-1].path).note() if parts else None

    def load(self, load_id: int) -> DataFrame:
        """Read the rows of a single load."""
        parts = [part for part in self.parts() if part.holds(load_id)]
        return (
            self.read_parts(parts).filter(col(LOAD_COLUMN) == load_id).drop(LOAD_COLUMN)
        )

    def before(self, load_id: int) -> DataFrame | None:
        """Read all loads before ``load_id``, including the ``_load`` column. Return None if there are none.

        Jobs use this to read their state, so a retried load sees the same state as its first attempt.
        """
        parts = [part for part in self.parts() if part.first < load_id]
        return (
            self.read_parts(parts).filter(col(LOAD_COLUMN) < load_id) if parts else None
        )

    def after(self, load_id: int | None) -> DataFrame:
        """Read all loads after ``load_id``, or every load if it is None, including the ``_load`` column."""
        parts = self.parts()
        if load_id is None:
            return self.read_parts(parts)
        later_parts = [part for part in parts if part.last > load_id]
        return (
            self.read_parts(later_parts).filter(col(LOAD_COLUMN) > load_id)
            if later_parts
            else self.read_parts(parts).limit(0)
        )

    def previous(self, load_id: int) -> DataFrame | None:
        """Read the load immediately before ``load_id``. Return None if there is no earlier load."""
        earlier_ids = [
            min(part.last, load_id - 1) for part in self.parts() if part.first < load_id
        ]
        return self.load(earlier_ids[-1]) if earlier_ids else None

    def last_load(self) -> int | None:
        """Return the highest committed load ID, or None if there are no loads."""
        return max((part.last for part in self.parts()), default=None)

    def next_load(self) -> int:
        """Return the next load ID for a table whose load IDs start at 0."""
        return max([-1, *(part.last for part in self.parts())]) + 1

    def exists(self) -> bool:
        return self.last_load() is not None

    def read(self) -> DataFrame:
        return self.read_parts(self.parts()).drop(LOAD_COLUMN)

    def stream(self) -> DataFrame:
        """Stream complete loads from their original files, so compaction does not cause rows to be replayed."""
        reader = self.spark.readStream.schema(self.read().schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(str(self.folder / "loads"))

    def has_expired_loads(self) -> bool:
        """Check whether any loads exist only in compacted form, in which case a new stream would miss them."""
        original_load_ids = set((self.folder / "loads").numbers("load"))
        return any(
            not {part.first, part.last} <= original_load_ids for part in self.parts()
        )

    def publish(self) -> None:
        parts = self.parts()
        if not any(part.compaction for part in parts):
            self._publish_files(self.folder / "loads")
            return
        source = quote_name("parquet", self._pattern(parts))
        self.warehouse.publish_view(
            self.name, f"SELECT * FROM {source}", self.comment, self.properties
        )

    def parts(self) -> list[Part]:
        """List the table's active parts in load order."""
        return list_active_parts(self.folder)

    def size(self) -> int:
        """Return the total size of the active parts in bytes."""
        return sum((self.folder / part.path).size() for part in self.parts())

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts, including the ``_load`` column."""
        if not parts:
            raise LookupError(f"{self.name} has no such load in {self.folder}")
        return self._scan(*(self.folder / part.path for part in parts))

    def replace_parts(self, parts: Sequence[Part], df: DataFrame) -> None:
        """Replace consecutive parts with ``df``, which must include ``_load``. The old files are not deleted."""
        compaction_id = (
            max(part.compaction for part in list_stored_parts(self.folder)) + 1
        )
        self._commit(
            df,
            Part(parts[0].first, parts[-1].last, compaction_id),
            (self.folder / parts[-1].path).note(),
        )
        self.publish()

    def _commit(self, df: DataFrame, part: Part, metadata: Any) -> None:
        staging_dir = self._write_draft(df)
        staging_dir.write_note(metadata)
        staging_dir.commit_as(self.folder / part.path)
        self.warehouse.note_own_write(self.folder / part.path)

    def _pattern(self, parts: Sequence[Part]) -> str:
        """Build a glob pattern matching the directories of the given parts."""
        return f"{self.folder}/{{{','.join(part.path for part in parts)}}}"
