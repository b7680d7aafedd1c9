"""Tables with one row per key, keeping either the first record received or the latest upsert.

Loads never rewrite or shuffle the existing table: stored rows are filtered by the incoming keys during the scan.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from tillworks.feeds import ARRIVAL_ORDER
from tillworks.operators.dedup import (
    FINGERPRINT_COLUMN,
    first_per_key,
    find_duplicate_fingerprints,
    with_fingerprint,
)
from tillworks.operators.frames import cached, materialize, union_by_name
from tillworks.operators.joins import (
    narrowed_to,
    should_prefilter,
    prefiltered_anti_join,
    split_by_prefilter,
    semi_join,
    anti_join,
)
from tillworks.storage.buckets import BucketableTable
from tillworks.storage.folders import Folder
from tillworks.storage.loads import LOAD_COLUMN, LoadTable, Part
from tillworks.storage.tables import Table, version_folder, estimate_write_tasks
from tillworks.storage.warehouse import Warehouse, quote_name

DELETED_COLUMN = "_deleted"
STORED_COLUMN = "_stored"

# Compact the change log when it exceeds this many loads, to bound the row versions read per key.
_MOST_UNFOLDED_LOADS = 30

# Upserts count as small while the initial load is at least this many times their combined size.
_SMALL_UPSERT_RATIO = 8

# At or above this row count, an extra pass over a load's keys is cheaper than sorting and shuffling all its rows.
_LARGE_LOAD_ROWS = 400_000

# The equivalent threshold for a change log, in bytes.
_LARGE_LOG_BYTES = 8 << 20

Transform = Callable[[DataFrame], DataFrame]


class FirstArrivalTable(BucketableTable):
    """An append-only table that deduplicates across all loads, keeping the first record for each key.

    Streaming ``dropDuplicates`` would keep an arbitrary record within a micro-batch and hold every key in
    executor state. This table picks the record by arrival order and uses its own key columns as the state.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        quality: str,
        comment: str,
        *,
        key: Sequence[str],
        nullable_key: bool = False,
    ):
        super().__init__(warehouse, name, quality, comment, key=key)
        self.nullable_key = nullable_key

    def admit(self, df: DataFrame, load_id: int, note: Any = None) -> None:
        """Append the first record for each key that is not already in the table."""
        keys, existing_df = df.select(self.key), self.before(load_id)
        stored_keys = None if existing_df is None else existing_df.select(self.key)
        seen_keys = None if stored_keys is None else narrowed_to(stored_keys, keys)
        incoming_count = keys.count()
        if self.buckets or incoming_count < _LARGE_LOAD_ROWS:
            self.append(self._first_unseen(df, seen_keys), load_id, note)
            return
        if stored_keys is not None and not should_prefilter(
            stored_keys.count(), incoming_count
        ):
            seen_keys = stored_keys
        # Most keys are unique. Identify them from the key columns alone and write their rows without a shuffle.
        keys = keys if seen_keys is None else keys.union(seen_keys)
        typed_key = [col(field.name).cast(field.dataType) for field in keys.schema]
        duplicate_hashes = materialize(
            find_duplicate_fingerprints(with_fingerprint(keys, typed_key))
        )
        hashed_df = with_fingerprint(df, typed_key)
        # Duplicate candidates need small partitions for sorting, so coalesce only the unique rows.
        candidates_df = narrowed_to(hashed_df, duplicate_hashes)
        _, unique_df = split_by_prefilter(
            hashed_df.coalesce(estimate_write_tasks(df)), duplicate_hashes
        )
        seen_keys = (
            None
            if stored_keys is None
            else narrowed_to(
                with_fingerprint(stored_keys, typed_key), duplicate_hashes
            ).drop(FINGERPRINT_COLUMN)
        )
        self.append(
            unique_df.unionByName(self._first_unseen(candidates_df, seen_keys)).drop(
                FINGERPRINT_COLUMN
            ),
            load_id,
            note,
        )

    def _first_unseen(self, df: DataFrame, seen_keys: DataFrame | None) -> DataFrame:
        deduped_df = first_per_key(df, self.key, ARRIVAL_ORDER)
        return (
            deduped_df
            if seen_keys is None
            else anti_join(self.aligned(deduped_df), seen_keys, self.nullable_key)
        )


class MergeTable(Table):
    """A merge-on-read table: upserts go to the ``<name>_changes`` log, and a view exposes the latest row per key."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        quality: str,
        comment: str,
        *,
        key: Sequence[str],
        nullable_key: bool = False,
    ):
        """Set ``nullable_key`` for null-safe key matching. It is off by default because it requires a shuffle."""
        super().__init__(warehouse, name, quality, comment)
        self.key = list(key)
        self.nullable_key = nullable_key
        self.changes = BucketableTable(
            warehouse, f"{name}_changes", quality, f"Row images behind {name}.", key=key
        )

    @property
    def checkpoint(self) -> Folder:
        return self.changes.checkpoint

    def upsert(self, rows: DataFrame, load_id: int, note: Any = None) -> None:
        """Insert or replace rows, which must be unique per key. Rows with ``_deleted`` set to true delete their key."""
        self.changes.append(rows, load_id, note)
        self._publish_latest()
        if len(self.changes.parts()) > _MOST_UNFOLDED_LOADS:
            self.fold()

    def merge(
        self,
        rows: DataFrame,
        load_id: int,
        combine: Transform,
        finalize: Transform = lambda rows: rows,
    ) -> None:
        """Apply ``combine`` to the incoming rows and stored rows with matching keys, then ``finalize`` and upsert.

        ``combine`` must be associative and reduce its input to one row per key with the same columns.
        """
        incoming_df = combine(rows)
        if not self.exists() or self.changes.holds(load_id):
            self.upsert(finalize(incoming_df), load_id)
            return
        with cached(incoming_df):
            self.upsert(
                finalize(combine(self.with_stored(incoming_df, load_id))), load_id
            )

    def accumulate(
        self,
        rows: DataFrame,
        load_id: int,
        measures: Mapping[str, Callable[[str], Column]],
    ) -> None:
        """Merge rows into the stored aggregates for their keys, using each measure's aggregate function."""
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
        self.merge(rows, load_id, lambda df: df.groupBy(self.key).agg(*agg_exprs))

    def with_stored(
        self, rows: DataFrame, load_id: int, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Union ``rows`` with the latest rows for the same keys from earlier loads, flagged by ``_stored``.

        Pass ``on`` to match on a subset of the key columns.
        """
        dfs = [rows.withColumn(STORED_COLUMN, lit(False))]
        existing_df = self.changes.before(load_id)
        if existing_df is not None:
            keys = (
                rows.select(*on).distinct()
                if on
                else self.changes.aligned(rows.select(self.key).distinct())
            )
            matched_df = semi_join(
                narrowed_to(existing_df, rows.select(keys.columns)),
                keys,
                self.nullable_key,
            )
            dfs.append(self.latest(matched_df).withColumn(STORED_COLUMN, lit(True)))
        return union_by_name(dfs).drop(LOAD_COLUMN, DELETED_COLUMN)

    def fold(self) -> None:
        """Compact the log by dropping superseded row versions. Skip the last load, which a restarted job may replay."""
        compactable_parts = self.changes.parts()[:-1]
        if len(compactable_parts) > 1:
            self.changes.replace_parts(
                compactable_parts,
                self.latest(self.changes.read_parts(compactable_parts)),
            )

    def exists(self) -> bool:
        return self.changes.exists()

    def read(self) -> DataFrame:
        parts = self.changes.parts()
        if not parts or parts[0].first == parts[-1].last:
            return _drop_tombstones(self.changes.read()).drop(DELETED_COLUMN)
        if not self._has_few_upserts(parts):
            return self._latest_in(parts).drop(LOAD_COLUMN, DELETED_COLUMN)
        # Keys are unique within a load, so base rows with no later changes need no shuffle.
        base_df = self.changes.read_parts(parts[:1])
        updates_df = self.changes.read_parts(parts[1:])
        unchanged_df = prefiltered_anti_join(
            _drop_tombstones(base_df), updates_df.select(self.key)
        )
        return unchanged_df.unionByName(self.latest(updates_df)).drop(
            LOAD_COLUMN, DELETED_COLUMN
        )

    def publish(self) -> None:
        self.changes.publish()
        self._publish_latest()

    def latest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest version of each key in the given change log rows, excluding deleted keys."""
        return _drop_tombstones(
            first_per_key(changes_df, self.key, [desc(LOAD_COLUMN)])
        )

    def _latest_in(self, parts: Sequence[Part]) -> DataFrame:
        return self.latest(self.changes.read_parts(parts))

    def _has_few_upserts(self, parts: Sequence[Part]) -> bool:
        """Check whether the initial load is nearly all of the log. False for bucketed logs, which need no shuffle."""
        if self.changes.buckets or parts[0].first != parts[0].last:
            return False
        base_size, *upsert_sizes = (
            (self.changes.folder / part.path).size() for part in parts
        )
        return base_size >= _SMALL_UPSERT_RATIO * sum(upsert_sizes)

    def _publish_latest(self) -> None:
        columns = self.changes.read().columns
        query = f"""
            SELECT {", ".join(quote_name(name) for name in columns if name != DELETED_COLUMN)}
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(map(quote_name, self.key))} ORDER BY {LOAD_COLUMN} DESC) AS _place
                FROM {self.warehouse.sql_name(self.changes.name)})
            WHERE _place = 1 {f"AND NOT {DELETED_COLUMN}" if DELETED_COLUMN in columns else ""}"""
        self.warehouse.publish_view(self.name, query, self.comment, self.properties)


class RebuildableTable(MergeTable):
    """A table that supports upserts and full overwrites. Each overwrite starts a new version with its own log."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        quality: str,
        comment: str,
        *,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        super().__init__(warehouse, name, quality, comment, key=key)
        self._sort_by = sort_by
        self.changes = self._changes_in(version_folder(self.folder))

    def replace(self, rows: DataFrame, note: Any = None) -> DataFrame:
        """Write rows as the next version and read them back. Readers see the previous version until the commit."""
        changes = self._changes_in(self.folder.new_draft())
        target_dir = version_folder(self.folder, ahead=1)
        changes.store(rows, 0, note)
        changes.folder.commit_as(target_dir)
        changes.folder, self.changes = target_dir, changes
        self.warehouse.note_own_write(target_dir / changes.parts()[0].path)
        self.publish()
        return self.read()

    def publish(self) -> None:
        if self.changes.last_load() > 0:
            super().publish()
            return
        # A version with no upserts needs no view, so register its files directly as a table.
        data_dir = self.changes.folder / self.changes.parts()[0].path
        self.warehouse.publish_table(
            self.name, data_dir, self.read().schema, self.comment, self.properties
        )

    def _latest_in(self, parts: Sequence[Part]) -> DataFrame:
        if self.changes.buckets or self.changes.size() < _LARGE_LOG_BYTES:
            return super()._latest_in(parts)
        # Large tables grow mostly by inserts, and keys with a single version can skip the deduplication shuffle.
        changes_df = with_fingerprint(self.changes.read_parts(parts), self.key)
        candidates_df, unique_df = split_by_prefilter(
            changes_df, find_duplicate_fingerprints(changes_df)
        )
        return (
            _drop_tombstones(unique_df)
            .unionByName(self.latest(candidates_df))
            .drop(FINGERPRINT_COLUMN)
        )

    def _changes_in(self, folder: Folder) -> BucketableTable:
        table_args = self.changes.name, self.properties["quality"], self.changes.comment
        changes = BucketableTable(
            self.warehouse, *table_args, key=self.key, sort_by=self._sort_by
        )
        changes.folder = folder
        return changes


def loads_of(table: LoadTable | MergeTable) -> LoadTable:
    """Return the underlying ``LoadTable``: the change log of a ``MergeTable``, or the table itself."""
    return table.changes if isinstance(table, MergeTable) else table


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(DELETED_COLUMN)) if DELETED_COLUMN in df.columns else df
