"""Append-only table sinks for streaming queries."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillworks.storage.loads import LoadTable
from tillworks.storage.tables import estimate_write_tasks
from tillworks.streaming.triggers import run_available_now


class StagedStream(NamedTuple):
    """A stream with a final transform that needs a whole micro-batch, such as row numbering.

    ``finish`` receives the micro-batch and the previously stored rows (None if there are none).
    """

    rows: DataFrame
    finish: Callable[[DataFrame, DataFrame | None], DataFrame] = lambda df, _: df


class StreamTable(LoadTable):
    """Stores each micro-batch as one load, so rows are written exactly once and the files can be compacted."""

    def append_stream(
        self,
        stream: DataFrame | StagedStream,
        filter_fn: Callable[[DataFrame, int], DataFrame] = lambda df, _: df,
    ) -> None:
        """Append the stream's new rows since the last call, then stop.

        ``filter_fn`` receives the finalized micro-batch and its load ID, and returns the rows to write.
        """
        stream_df, finalize = (
            stream if isinstance(stream, StagedStream) else StagedStream(stream)
        )

        def write_load(batch_df: DataFrame, load_id: int) -> None:
            finalized_df = finalize(batch_df, self.before(load_id)).coalesce(
                estimate_write_tasks(batch_df)
            )
            self.append(filter_fn(finalized_df, load_id), load_id)

        run_available_now([stream_df], self, write_load)
