"""Table maintenance: compact small files and find obsolete warehouse folders."""

import math
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import SparkSession

from tillworks.session import scratch_folder
from tillworks.storage.folders import Folder
from tillworks.storage.loads import LoadTable, list_active_parts, list_stored_parts
from tillworks.storage.tables import TARGET_FILE_BYTES

# Auto-compact only when it saves at least this many files, to avoid rewriting the same rows on every refresh.
AUTO_COMPACT_MIN_FILES_SAVED = 32

_TABLE_CONTENTS = {"_pending", "checkpoint", "compacted", "loads"}


def count_data_files(table: LoadTable) -> int:
    """Return the number of data files read by a full table scan."""
    return sum(
        (table.folder / part.path).parquet_file_count() for part in table.parts()
    )


def compact(
    table: LoadTable,
    target_file_bytes: int = TARGET_FILE_BYTES,
    min_files_saved: int = 1,
) -> None:
    """Compact consecutive loads with small files into files near the target size, without a shuffle.

    Skips loads whose average file size is at least half the target, and groups where compaction would save fewer
    than ``min_files_saved`` files (per bucket, for bucketed tables). New files are committed in one atomic
    rename, so an interruption never loses or duplicates rows.
    """
    if target_file_bytes < 1 or min_files_saved < 1:
        raise ValueError("The target file size and the files to save must be positive")
    parts = table.parts()
    num_buckets = table.buckets or 1
    file_counts = {
        part: (table.folder / part.path).parquet_file_count() for part in parts
    }
    if sum(file_counts.values()) <= min_files_saved:
        return
    sizes = {part: (table.folder / part.path).size() for part in parts}
    for is_small, group in groupby(
        parts,
        lambda part: 2 * sizes[part] < max(file_counts[part], 1) * target_file_bytes,
    ):
        candidates = list(group)
        files_needed = max(
            math.ceil(sum(sizes[part] for part in candidates) / target_file_bytes),
            num_buckets,
        )
        if (
            is_small
            and sum(file_counts[part] for part in candidates) - files_needed
            >= min_files_saved * num_buckets
        ):
            table.replace_parts(
                candidates, table.read_parts(candidates).coalesce(files_needed)
            )


def list_scratch_folders(spark: SparkSession) -> list[Folder]:
    """List intermediate results and scratch warehouses in the shared folder. Each is needed only by its own job."""
    root = Folder.at(spark, scratch_folder(spark))
    return [root / name for name in root.names()]


def find_obsolete_folders(folder: Folder) -> Iterator[Folder]:
    """Recursively yield abandoned staging folders, superseded versions and generations, and compacted loads.

    Deleting them is left to the storage retention policy, and is safe once no job is running and
    every stream has caught up. A stream added later cannot replay expired loads.
    """
    yield from folder.drafts()
    for part in sorted(set(list_stored_parts(folder)) - set(list_active_parts(folder))):
        yield folder / part.path
    for label in ("version", "generation"):
        *superseded, current = [
            folder / f"{label}={number}" for number in folder.numbers(label)
        ] or [None]
        yield from superseded
        if current:
            yield from find_obsolete_folders(current)
    for name in folder.names():
        if not ({"=", "."} & set(name) or name in _TABLE_CONTENTS):
            yield from find_obsolete_folders(folder / name)
