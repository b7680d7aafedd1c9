"""The ``warc`` data source. Tasks open files through Arrow, so paths may be local, HDFS, S3 or GCS."""

import heapq
import io
import math
import operator
import os
import threading
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from gzip import BadGzipFile
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    Filter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.warc.records import (
    WarcRecord,
    build_gzip_member,
    read_records,
    serialize_record,
    sha1_base32,
)

# Columns that map to a single WARC header. Predicates on them are evaluated before a record's block is read.
COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
COLUMN_TYPES = dict.fromkeys(COLUMN_TO_HEADER, "string") | {
    "date": "timestamp",
    "content_length": "long",
    "headers": "map<string, string>",
    "file": "string",
    "http_head": "string",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_sha1": "string",
}

_BLOCK_COLUMN_EXTRACTORS: dict[str, Callable[[str | None, bytes], object]] = {
    "http_head": lambda http_head, _: http_head,
    "payload": lambda _, payload: payload,
    "payload_bytes": lambda _, payload: len(payload),
    "payload_sha1": lambda _, payload: sha1_base32(payload),
}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed: value in allowed
    or (None if None in allowed else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20
# Spark allows re-registering a data source, but registration is not thread-safe.
_REGISTRATION_LOCK = threading.Lock()


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    **options,
) -> DataFrame:
    """Read a WARC file, or all ``.warc`` and ``.warc.gz`` files under a directory, as one row per record.

    Blocks are decoded only for records that pass the filters on header columns, and only if ``columns`` includes
    ``http_head``, ``payload``, ``payload_bytes`` or ``payload_sha1``. Missing or unparseable headers are null, a
    directory without archives returns no rows, and a corrupt file raises an error naming the file. The
    ``partition_bytes`` option sets the target partition size. Spark keeps one set of pushed-down filters per call,
    so a query that scans the same archives twice must call this function twice.
    """
    register(spark)
    schema = ", ".join(
        f"{name} {COLUMN_TYPES[name]}"
        for name in dict.fromkeys([*columns, "content_length"])
    )
    options = {"min_partitions": spark.sparkContext.defaultParallelism} | options
    records = (
        spark.read.format(WarcDataSource.name())
        .schema(schema)
        .options(**options)
        .load(path)
    )
    # Push down an always-true filter, because Spark reuses the previous query's filters for a query that has none.
    return records.where(records["content_length"] >= 0).select(*columns)


def write_warc(records: DataFrame, folder: str, **options) -> None:
    """Append rows to a directory as ``.warc.gz`` files. Accepts any of the columns that ``read_warc`` returns.

    ``headers`` holds additional headers, null values are omitted, and a null payload is written as empty. Files become
    visible only after all tasks succeed. Supported options are ``file_bytes`` and ``compression_level``.
    """
    register(records.sparkSession)
    records.write.format(WarcDataSource.name()).options(**options).mode("append").save(
        folder
    )


def register(spark: SparkSession) -> None:
    """Register the data source so that ``format("warc")`` is available in the session."""
    # Spark looks up Python data sources in the calling thread's active session, and a new thread has none.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    with _REGISTRATION_LOCK:
        spark.dataSource.register(WarcDataSource)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partition_bytes", 128 << 20))
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes,
            int(self.options.get("min_partitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only ever added to a folder; use the mode 'append'"
            )
        file_bytes = int(self.options.get("file_bytes", 10**9))
        return WarcWriter(
            self.options["path"],
            file_bytes,
            int(self.options.get("compression_level", 3)),
        )


@dataclass
class _WarcFilePartition(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(
        self,
        location: str,
        schema: StructType,
        partition_bytes: int,
        min_partitions: int,
    ):
        self._location = location
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        self._filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[_WarcFilePartition]:
        """Greedily assign whole files, largest first, to the smallest partition.

        Files are not split: a payload may itself look like a record, so finding record boundaries requires an index.
        """
        files = sorted(
            _list_archives(self._location), key=lambda file: (-file.size, file.path)
        )
        target_partitions = max(
            math.ceil(sum(file.size for file in files) / self._partition_bytes),
            self._min_partitions,
        )
        heap = [
            (0, index, _WarcFilePartition([]))
            for index in range(max(min(target_partitions, len(files)), 1))
        ]
        for file in files:
            size, index, partition = heap[0]
            partition.paths.append(file.path)
            heapq.heapreplace(heap, (size + file.size, index, partition))
        return [partition for _, _, partition in heap]

    def read(self, partition: _WarcFilePartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for path in partition.paths:
            for row, block_bytes in self._rows_of(path):
                rows.append(row)
                batch_bytes += block_bytes
                if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows_of(self, path: str) -> Iterator[tuple[dict, int]]:
        file_system, _ = _resolve_filesystem(self._location)
        with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as file:
            try:
                for record in read_records(file):
                    if all(
                        _evaluate_filter(record, predicate)
                        for predicate in self._filters
                    ):
                        row = {
                            name: path if name == "file" else _value(record, name)
                            for name in self._schema.names
                        }
                        yield row, _value(record, "content_length")
            except (ValueError, EOFError, BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is not a sound WARC file: {error}") from error


@dataclass
class _WarcCommitMessage(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes separate hidden files per task attempt, then renames those of the committed attempts to publish them."""

    def __init__(self, location: str, file_bytes: int, compression_level: int):
        self._location = location
        self._file_bytes = file_bytes
        self._compression_level = compression_level

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, output_dir = _resolve_filesystem(self._location)
        file_system.create_dir(output_dir)
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, batch.num_rows, 256)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        gzip_members = (
            build_gzip_member(_serialize_row(row), self._compression_level)
            for row in rows
        )
        file_names = []
        for first_member in gzip_members:
            file_names.append(f"{uuid.uuid4().hex}.warc.gz")
            with file_system.open_output_stream(
                f"{output_dir}/_{file_names[-1]}", None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(gzip_members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, output_dir = _resolve_filesystem(self._location)
        file_system.create_dir(output_dir)
        for name in (name for message in messages for name in message.names):
            file_system.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        location if urlsplit(location).scheme else os.path.abspath(location)
    )


def _list_archives(location: str) -> list[fs.FileInfo]:
    file_system, root = _resolve_filesystem(location)
    if (root_info := file_system.get_file_info(root)).is_file:
        return [root_info]
    return [
        file
        for file in file_system.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and not any(
            name.startswith(("_", "."))
            for name in file.path.removeprefix(root).split("/")
        )
    ]


def _value(record: WarcRecord, column: str) -> object:
    if column in _BLOCK_COLUMN_EXTRACTORS:
        return _BLOCK_COLUMN_EXTRACTORS[column](*record.content)
    if column == "headers":
        return record.headers
    header_value = record.headers.get(COLUMN_TO_HEADER[column].lower())
    if column == "date":
        return _parse_date(header_value or "")
    return int(header_value) if column == "content_length" else header_value


def _parse_date(text: str) -> datetime | None:
    try:
        date = datetime.fromisoformat(text)
    except ValueError:
        return None
    return date if date.tzinfo else date.replace(tzinfo=UTC)


def _is_header_filter(predicate: Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    is_supported = type(predicate) in (
        *_COMPARISONS,
        datasource.IsNull,
        datasource.IsNotNull,
    )
    return is_supported and ".".join(predicate.attribute) in COLUMN_TO_HEADER


def _evaluate_filter(record: WarcRecord, predicate: Filter) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null is unknown (``None``)."""
    if isinstance(predicate, datasource.Not):
        result = _evaluate_filter(record, predicate.child)
        return None if result is None else not result
    value = _value(record, predicate.attribute[0])
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _serialize_row(row: dict) -> bytes:
    if row.get("date"):
        row["date"] = row["date"].astimezone(UTC).isoformat().replace("+00:00", "Z")
    column_headers = {
        COLUMN_TO_HEADER[column]: row[column]
        for column in COLUMN_TO_HEADER
        if column in row
    }
    reserved = {"content-length", *map(str.lower, column_headers)}
    headers = column_headers | {
        name: value
        for name, value in row.get("headers") or ()
        if name.lower() not in reserved
    }
    http_head = (
        b""
        if row.get("http_head") is None
        else row["http_head"].encode("latin-1") + b"\r\n\r\n"
    )
    non_null_headers = {
        name: value for name, value in headers.items() if value is not None
    }
    return serialize_record(non_null_headers, http_head + (row.get("payload") or b""))
