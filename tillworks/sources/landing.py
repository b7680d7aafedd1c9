"""The landing zone: immutable JSON Lines files under ``<feed>/batch=<number>/``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    substring_index,
    zeroifnull,
)

from tillworks.feeds import Feed, to_ddl
from tillworks.operators.rescue import RESCUE_COLUMNS, has_content, parse_lines
from tillworks.operators.running import Earlier, running_in_window
from tillworks.session import configure_task_sizes
from tillworks.sources.provenance import (
    INGESTED_AT_COLUMN,
    SOURCE_FILE_COLUMN,
    with_provenance,
)
from tillworks.storage.folders import Folder
from tillworks.streaming.sinks import StagedStream

_BATCH = "batch"
_WITHDRAWN = "_withdrawn"
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Gzip files are not splittable, so cap each file at the number of lines one task should read.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 500_000,
}

# Batches are written without a shuffle if the output files would average at least this many lines.
_MIN_LINES_PER_FILE = 10_000

# By default a file stream ignores files over a week older than the newest one. Ingest files regardless of age.
UNLIMITED_FILE_AGE = "36500d"


class LandingZone:
    """Reads and writes the landing zone. External systems may also add files named ``<feed>/batch_<number>*``.

    With ``delivery_fields``, a line may supply its own ``record_id``, ``batch_no`` and ``landed_at`` and
    encode doubles as NaN or Infinity, as ``land`` does. Otherwise, those values are rescued like any other
    unexpected content. Missing delivery fields are derived from the file: the batch number from its path, the
    landing time from its modification time, and the record id by numbering lines in ingestion order
    (within a load, by path and then by position in the file).

    A backlog larger than ``load_bytes`` is ingested in multiple loads, oldest files first. With ``compress``,
    new files are written with gzip. Reads support any mix of compressed and uncompressed files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        delivery_fields: bool = True,
        load_bytes: int = 1 << 40,
        compress: bool = False,
    ):
        self.spark = spark
        self.root = Folder.at(spark, location)
        self.delivery_fields = delivery_fields
        self.load_bytes = load_bytes
        self.compress = compress

    def land(self, feed: Feed, records: DataFrame) -> list[int]:
        """Write complete batches of records as JSON Lines and return the newly written batch numbers."""
        return self._land(
            feed,
            records.select(*feed.record_fields, col("batch_no").alias(_BATCH)),
            lambda writer, path: writer.options(**_JSON_OPTIONS).json(
                path, ignoreNullFields=False
            ),
        )

    def land_lines(self, feed: Feed, lines: DataFrame) -> list[int]:
        """Write complete batches of text verbatim from the ``batch_no`` and ``line`` columns."""
        return self._land(
            feed,
            lines.select("line", col("batch_no").alias(_BATCH)),
            DataFrameWriter.text,
        )

    def withdraw(self, feed: Feed, batch_no: int) -> None:
        """Exclude a bad batch from future reads. Its files are retained, and a full refresh removes its rows."""
        (self._folder(feed) / _WITHDRAWN / f"{_BATCH}={batch_no}").create()

    def read(self, feed: Feed) -> DataFrame:
        """Read the records written by ``land`` using the feed's fixed schema."""
        reader = self.spark.read.schema(to_ddl(feed.record_fields)).options(
            timeZone="UTC", recursiveFileLookup=True
        )
        return self._not_withdrawn(feed, reader.json(str(self._folder(feed))))

    def line_counts(self, feed: Feed) -> DataFrame:
        """Count the records in each landed file without parsing them. Files with no records are omitted."""
        raw_lines = self.spark.read.text(
            str(self._folder(feed)), lineSep="\n", recursiveFileLookup=True
        )
        lines = with_provenance(self._not_withdrawn(feed, raw_lines)).filter(
            has_content(col("value"))
        )
        return lines.groupBy(SOURCE_FILE_COLUMN).agg(count("*").alias("lines"))

    def stream(self, feed: Feed) -> StagedStream:
        """Stream landed lines as bronze records with typed fields, rescued data and provenance columns."""
        configure_task_sizes(self.spark, self._folder(feed).size())
        reader = self.spark.readStream.options(
            maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=self.load_bytes
        )
        raw_lines = reader.text(
            str(self._folder(feed)), lineSep="\n", recursiveFileLookup=True
        )
        file_metadata = {
            "_split": col("_metadata.file_block_start"),
            "_modified": col("_metadata.file_modification_time"),
        }
        lines = (
            with_provenance(self._not_withdrawn(feed, raw_lines))
            .withColumns(file_metadata)
            .withColumnRenamed("value", "line")
        )
        return StagedStream(
            lines.filter(has_content(col("line"))), partial(self._records, feed)
        )

    def _records(
        self, feed: Feed, lines: DataFrame, ingested_df: DataFrame | None
    ) -> DataFrame:
        lines = _with_line_numbers(lines)
        delivery_columns = {
            "record_id": col("_number")
            + (0 if ingested_df is None else ingested_df.count()),
            "batch_no": extract_batch_from_path(col(SOURCE_FILE_COLUMN), feed),
            "landed_at": col("_modified"),
        }
        if self.delivery_fields:
            records = parse_lines(lines, feed.record_fields, allow_non_finite=True)
            delivery_columns = {
                name: coalesce(name, fallback)
                for name, fallback in delivery_columns.items()
            }
        else:
            records = parse_lines(lines, feed.fields)
        return records.withColumns(delivery_columns).select(
            *feed.record_fields, *RESCUE_COLUMNS, SOURCE_FILE_COLUMN, INGESTED_AT_COLUMN
        )

    def _folder(self, feed: Feed) -> Folder:
        return (self.root / feed.name).create()

    def _land(
        self, feed: Feed, df: DataFrame, write: Callable[[DataFrameWriter, str], None]
    ) -> list[int]:
        """Write new batches to a staging folder, then commit them one at a time in ascending order."""
        folder = self._folder(feed)
        staging_folder = folder.new_draft()
        new_df = df.filter(~col(_BATCH).isin(folder.numbers(_BATCH)))
        if _would_create_small_files(new_df):
            # Rebalancing coalesces a small batch into one file and splits a large one across many tasks.
            new_df = new_df.hint("rebalance", _BATCH)
        write(
            new_df.write.options(
                **(_GZIP_OPTIONS if self.compress else {})
            ).partitionBy(_BATCH),
            str(staging_folder),
        )
        batch_numbers = staging_folder.numbers(_BATCH)
        for batch_no in batch_numbers:
            (staging_folder / f"{_BATCH}={batch_no}").commit_as(
                folder / f"{_BATCH}={batch_no}"
            )
        return batch_numbers

    def _not_withdrawn(self, feed: Feed, df: DataFrame) -> DataFrame:
        withdrawn_batches = (self._folder(feed) / _WITHDRAWN).numbers(_BATCH)
        batch_no = extract_batch_from_path(col("_metadata.file_path"), feed)
        return df.filter(~batch_no.isin(withdrawn_batches)) if withdrawn_batches else df


def _would_create_small_files(df: DataFrame) -> bool:
    """Return whether writing one file per task and batch would produce undersized files on average."""
    rows_per_file = df.select(_BATCH).groupBy(spark_partition_id(), _BATCH).count()
    return rows_per_file.agg(zeroifnull(avg("count"))).first()[0] < _MIN_LINES_PER_FILE


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Number a load's lines from 1, ordered by path and position in the file, without shuffling them.

    A task reads each split sequentially, so only the splits need sorting. The broadcast holds just one row
    per split, and Spark already lists every split to plan the load.
    """
    split_keys = [SOURCE_FILE_COLUMN, "_split"]
    lines = lines.withColumn("_read", monotonically_increasing_id())
    splits = lines.groupBy(split_keys).agg(
        F.min("_read").alias("_first_read"), count("*").alias("_lines")
    )
    splits = running_in_window(
        splits, [], split_keys, _earlier=Earlier.sum(col("_lines"))
    )
    line_number = zeroifnull("_earlier") + col("_read") - col("_first_read") + 1
    return lines.join(broadcast(splits), split_keys).withColumn("_number", line_number)


def extract_batch_from_path(path: Column, feed: Feed) -> Column:
    """Extract the batch number from a landed file's path, defaulting to 0."""
    relative_path = substring_index(path, f"/{feed.name}/", -1)
    return zeroifnull(
        regexp_extract(relative_path, rf"^{_BATCH}[=_](-?\d+)", 1).try_cast("int")
    )
