"""List and read the raw files in any folder, including hidden files.

Spark's built-in readers skip names that start with a dot or an underscore, but such files often hold config and
credentials. Tasks therefore open files through Arrow, on a local disk, HDFS, S3 or GCS.
"""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, try_validate_utf8

from tillworks.operators.frames import create_local_df
from tillworks.storage.folders import Folder

PASSAGE_BYTES = 8 << 20


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, with their relative ``file_path``, ``size``, and the ``root`` and ``name`` to open."""
    root = Folder.at(spark, folder).uri()
    file_system, path = fs.FileSystem.from_uri(root)
    entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
    files = [
        (info.path.removeprefix(path).lstrip("/"), info.size, root, info.path)
        for info in entries
        if info.is_file
    ]
    return create_local_df(
        spark, files, "file_path string, size long, root string, name string"
    )


def read_text_chunks(files: DataFrame, overlap_lines: int) -> DataFrame:
    """Read files as line-aligned chunks with ``file_path`` and ``text`` columns; ``text`` is null for invalid UTF-8.

    Chunks overlap by ``overlap_lines`` non-blank lines, so any span up to that length is fully contained in a chunk.
    """
    chunk_bytes = PASSAGE_BYTES

    def read_chunk(file: io.BufferedReader, start: int) -> bytes:
        if start:
            file.seek(start - 1)
            if not file.readline(chunk_bytes).endswith(b"\n"):
                return b""
        parts = [file.read(start + chunk_bytes - file.tell()), file.readline()]
        remaining_lines = overlap_lines
        while remaining_lines and (line := file.readline()):
            parts.append(line)
            remaining_lines -= not line.isspace()
        return b"".join(parts)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            file_system, _ = fs.FileSystem.from_uri(split["root"])
            with io.BufferedReader(file_system.open_input_file(split["name"])) as file:
                yield pa.record_batch(
                    {
                        "file_path": [split["file_path"]],
                        "content": [read_chunk(file, split["start"])],
                    }
                )

    offsets = files.withColumn(
        "start", explode(sequence(lit(0), "size", lit(chunk_bytes)))
    )
    # These rows are tiny but expensive to process, so Spark must not coalesce their partitions.
    splits = offsets.repartition(
        int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "name",
        "start",
    )
    chunks = splits.mapInArrow(read_partition, "file_path string, content binary")
    return chunks.select(
        "file_path", try_validate_utf8(col("content").cast("string")).alias("text")
    )
