"""Incrementally refresh a gold table from its inputs.

Each write records the last processed load ID of every input as a high-water mark, and the next write processes the
loads after it. Data and high-water marks are committed in one atomic rename, so an interrupted run can resume without
double counting.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillworks.operators.joins import narrowed_to, semi_join
from tillworks.plans.gold_updates import InputChange
from tillworks.plans.gold_views import VIEWS
from tillworks.storage.keyed import MergeTable, RebuildableTable, loads_of
from tillworks.storage.loads import LOAD_COLUMN, LoadTable
from tillworks.storage.warehouse import Warehouse

# Up to this ratio of total bytes to new bytes, joining the full input is cheaper than building a prefilter.
_WHOLE_JOIN_RATIO = 5


def gold_table(warehouse: Warehouse, name: str) -> RebuildableTable:
    """Return the table that materializes the named gold view."""
    view = VIEWS[name]
    return RebuildableTable(
        warehouse, name, "gold", view.comment, key=[view.key], sort_by=view.sort_by
    )


class GoldStep:
    """A refresh step for one gold table, based on the state of its inputs when the step is created."""

    def __init__(self, name: str, tables: Mapping[str, LoadTable | RebuildableTable]):
        self.view = VIEWS[name]
        self.table = tables[name]
        self.sources = [tables[source] for source in self.view.inputs]
        # Key high-water marks by folder, because a rebuilt input moves to a new folder with its own load IDs.
        self._present = {
            str(log.folder): log.last_load() for log in map(loads_of, self.sources)
        }
        self._seen = self.table.changes.note() or {}

    @property
    def has_inputs(self) -> bool:
        return None not in self._present.values()

    @property
    def is_current(self) -> bool:
        return self._seen == self._present

    def rebuild(self) -> None:
        """Recompute the table from its full inputs and overwrite it."""
        self.table.replace(
            self.view.build(*(source.read() for source in self.sources)), self._present
        )

    def update(self) -> None:
        """Upsert the rows affected by new input loads, or rebuild if any input's changes are unavailable."""
        changes = [
            get_changes_since(source, self._seen.get(str(loads_of(source).folder)))
            for source in self.sources
        ]
        if any(change is None for change in changes):
            self.rebuild()
            return
        lookup_existing = get_changes_since(
            self.table, self.table.changes.last_load()
        ).after
        self.table.upsert(
            self.view.update(lookup_existing, *changes),
            self.table.changes.next_load(),
            self._present,
        )


def get_changes_since(
    source: LoadTable | MergeTable, load_id: int | None
) -> InputChange | None:
    """Return the changes after ``load_id``, or None if it is unset or the change log was compacted past it."""
    log = loads_of(source)
    is_merge_table = isinstance(source, MergeTable)
    if load_id is None or (is_merge_table and log.parts()[0].last > load_id):
        return None

    def get_latest_rows(versions_df: DataFrame) -> DataFrame:
        return (source.latest(versions_df) if is_merge_table else versions_df).drop(
            LOAD_COLUMN
        )

    def lookup_by_keys(versions_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return get_latest_rows(
            semi_join(
                narrowed_to(versions_df, keys_df), keys_df.distinct(), null_safe=True
            )
        )

    def prefilter_by_keys(keys_df: DataFrame) -> DataFrame:
        new_bytes = sum(
            (log.folder / part.path).size()
            for part in log.parts()
            if part.first > load_id
        )
        log_df = log.after(None)
        return get_latest_rows(
            log_df
            if log.size() <= _WHOLE_JOIN_RATIO * new_bytes
            else narrowed_to(log_df, keys_df)
        )

    return InputChange(
        new=(
            log.load(load_id + 1)
            if log.last_load() == load_id + 1
            else get_latest_rows(log.after(load_id))
        ),
        before=lambda keys_df: lookup_by_keys(log.before(load_id + 1), keys_df),
        after=lambda keys_df: lookup_by_keys(log.after(None), keys_df),
        around=prefilter_by_keys,
    )
