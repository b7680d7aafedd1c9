"""Base class for jobs that incrementally merge whole batches of raw records into tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillworks.feeds import Feed, FeedReader
from tillworks.sources.replay import (
    compute_load_boundaries,
    filter_load_range,
    assert_no_late_batches,
)
from tillworks.storage.keyed import MergeTable
from tillworks.storage.loads import LoadTable
from tillworks.streaming.triggers import run_available_now


class IncrementalJob(ABC):
    """Incrementally updates ``table`` from ``feeds``. The result is independent of load boundaries.

    Use either ``merge_new_batches`` or ``follow`` for a job's tables, not both, as they assign load IDs differently.
    """

    feeds: Sequence[Feed]
    table: MergeTable
    state: Sequence[LoadTable] = ()

    @abstractmethod
    def apply(self, *raw_dfs: DataFrame, load_id: int) -> None:
        """Merge one load of raw records from each feed. Must be idempotent for a given load."""

    def follow(self, read_stream: FeedReader) -> None:
        """Merge the raw records that have arrived on the streams since the last call."""
        run_available_now(
            [read_stream(feed) for feed in self.feeds], self.table, self.apply
        )

    def merge_new_batches(self, read_feed: FeedReader, max_loads: int = 1) -> None:
        """Merge the batches after the last merged batch, in at most ``max_loads`` loads.

        The source must deliver whole batches in ascending order; a late batch raises an error that identifies it.
        ``apply`` writes ``table`` last, so a load found only in the ``state`` tables was interrupted.
        That load is resumed first, with its original batch range.
        """
        if self.table.checkpoint.exists():
            raise ValueError(
                f"{self.table.name} follows a stream, so its loads are not numbered by batch"
            )
        dfs = [read_feed(feed) for feed in self.feeds]
        last_committed = self.table.changes.last_load()
        last_started = max(
            (table.last_load() for table in self.state if table.exists()),
            default=last_committed,
        )
        assert_no_late_batches(
            self.table.changes,
            dict(zip((feed.name for feed in self.feeds), dfs)),
            last_started,
        )
        interrupted_loads = [] if last_started == last_committed else [last_started]
        for end_batch in interrupted_loads + compute_load_boundaries(
            dfs, max_loads, after=last_started
        ):
            self.apply(
                *(filter_load_range(df, last_committed, end_batch) for df in dfs),
                load_id=end_batch,
            )
            last_committed = end_batch
        self.table.attach()

    def read(self) -> DataFrame:
        """Return the job's result across all processed loads."""
        return self.table.read()
