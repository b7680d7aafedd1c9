"""Triggers that process all available data from streams or a stored table, one load at a time."""

import threading
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillworks.operators.frames import cached, create_local_df, union_by_name
from tillworks.sources.replay import compute_load_boundaries, filter_load_range
from tillworks.storage.loads import EMPTY_LOAD_ID, LOAD_COLUMN, LoadTable
from tillworks.storage.tables import Table

# The first foreachBatch call in a process starts the Py4J callback server, and that setup is not thread-safe.
_SETUP_LOCK = threading.Lock()


def run_available_now(
    streams: Sequence[DataFrame],
    target: Table,
    process_load: Callable[..., object],
    output_mode: str = "append",
    reads_once: bool = False,
) -> None:
    """Call ``process_load`` with each stream's new rows and a ``load_id`` until all available data is processed.

    After a failure, Spark replays the incomplete load with the same rows and ID. If the streams have never
    produced data, an empty load creates the target. Multi-stream loads are cached unless ``reads_once``
    indicates that ``process_load`` reads its input only once.
    """
    if len(streams) == 1:
        combined = streams[0]
    else:
        # Union the streams into one query so that they share a checkpoint.
        combined = union_by_name(
            stream.withColumn("_stream", lit(i)) for i, stream in enumerate(streams)
        )

    def process_micro_batch(batch_df: DataFrame, load_id: int) -> None:
        if len(streams) == 1:
            process_load(batch_df, load_id=load_id)
            return
        # Without caching, every action on one stream's rows would re-read all the streams.
        with nullcontext() if reads_once else cached(batch_df):
            inputs = (
                batch_df.filter(col("_stream") == i).select(stream.columns)
                for i, stream in enumerate(streams)
            )
            process_load(*inputs, load_id=load_id)

    with _SETUP_LOCK:
        writer = combined.writeStream.outputMode(output_mode).foreachBatch(
            process_micro_batch
        )
    target.run_stream(writer)

    if not target.exists():
        process_load(
            *(
                create_local_df(target.spark, [], stream.schema.toDDL())
                for stream in streams
            ),
            load_id=EMPTY_LOAD_ID,
        )
    target.attach()


def process_new_loads(
    source: LoadTable,
    target: LoadTable,
    write_load: Callable[[DataFrame, int, dict], object],
) -> None:
    """Call ``write_load(records, load_id, progress)`` for the ``source`` loads that ``target`` has not processed.

    ``progress`` records the position in the source and is stored with the rows, so no checkpoint is needed. A backlog
    of N loads is split into up to N chunks of whole batches, processed in ascending batch order. Completed chunks
    are not reprocessed after a failure.
    """
    if target.checkpoint.exists():
        raise ValueError(
            f"{target.name} follows a stream, so it cannot also follow {source.name}"
        )
    progress = target.note() or {"taken": None}
    while (last_processed_id := progress["taken"]) != source.last_load():
        end_load_id = progress.get("goal", source.last_load())
        records = (
            source.after(last_processed_id)
            .filter(col(LOAD_COLUMN) <= end_load_id)
            .drop(LOAD_COLUMN)
        )
        num_chunks = end_load_id - (
            -1 if last_processed_id in (None, EMPTY_LOAD_ID) else last_processed_id
        )
        for end_batch in (
            compute_load_boundaries([records], num_chunks, progress.get("batch"))[:-1]
            if num_chunks > 1
            else []
        ):
            chunk = filter_load_range(records, progress.get("batch"), end_batch)
            write_load(
                chunk,
                target.next_load(),
                progress := {
                    "taken": last_processed_id,
                    "goal": end_load_id,
                    "batch": end_batch,
                },
            )
        final_chunk = filter_load_range(records, progress.get("batch"))
        write_load(final_chunk, target.next_load(), progress := {"taken": end_load_id})
    target.attach()
