"""The base class for stored tables, and snapshot tables that are fully overwritten on each write."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillworks.session import get_split_bytes
from tillworks.storage.folders import Folder
from tillworks.storage.warehouse import Warehouse

# A row group cannot be split across tasks, so small row groups let even compacted files be read in parallel.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 << 20}

TARGET_FILE_BYTES = 128 * 1024 * 1024


class Table(ABC):
    """A table stored in its own directory. The files are the source of truth; the catalog only exposes them."""

    def __init__(self, warehouse: Warehouse, name: str, quality: str, comment: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.comment = comment
        self.properties = {
            "quality": quality,
            "layer": "silver" if quality == "quarantine" else quality,
        }
        self.folder = warehouse.root / name
        self._columns: StructType | None = None

    @property
    def checkpoint(self) -> Folder:
        """The checkpoint directory of the stream writing this table, stored with the data to keep them in sync."""
        return self.folder / "checkpoint"

    @abstractmethod
    def exists(self) -> bool:
        """Check whether any write has been committed, even an empty one."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""

    @abstractmethod
    def publish(self) -> None:
        """Register the stored data in the catalog under the table's name."""

    def run_stream(self, writer: DataStreamWriter) -> None:
        """Run the streaming query that writes this table until all available data is processed."""
        if self.exists() and not self.checkpoint.exists():
            # A new stream restarts load IDs at 0, so its loads would be skipped as already committed.
            raise ValueError(
                f"{self.name} has rows but no checkpoint in {self.checkpoint}; rebuild the table"
            )
        if (expired := self.warehouse.expired_sources) and not self.checkpoint.exists():
            raise ValueError(
                f"{self.name} would miss the expired loads of {', '.join(expired)}; run a full refresh"
            )
        writer.option("checkpointLocation", str(self.checkpoint)).trigger(
            availableNow=True
        ).start().awaitTermination()

    def attach(self) -> None:
        """Register the table if it is missing from the catalog, as happens in each new session without a metastore."""
        if not self.warehouse.has(self.name):
            self.publish()

    def _scan(self, *paths: Folder) -> DataFrame:
        reader = (
            self.spark.read.schema(self._columns) if self._columns else self.spark.read
        )
        df = reader.parquet(*map(str, paths))
        self._columns = df.schema
        return df

    def _write(self, df: DataFrame, path: Folder) -> None:
        df.write.options(**PARQUET_OPTIONS).parquet(str(path))

    def _write_draft(self, df: DataFrame) -> Folder:
        staging_dir = self.folder.new_draft()
        self._write(df, staging_dir)
        self._columns = df.schema
        return staging_dir

    def _publish_files(self, location: Folder) -> None:
        if self._columns is None:
            self.read()
        self.warehouse.publish_table(
            self.name, location, self._columns, self.comment, self.properties
        )


class SnapshotTable(Table):
    """A table that is fully overwritten on each write. Readers see the previous version until the commit."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and read it back."""
        self._write_draft(df).commit_as(version_folder(self.folder, ahead=1))
        self.publish()
        return self.read()

    def exists(self) -> bool:
        return version_folder(self.folder).exists()

    def read(self) -> DataFrame:
        return self._scan(version_folder(self.folder))

    def publish(self) -> None:
        self._publish_files(version_folder(self.folder))


def estimate_write_tasks(source_df: DataFrame) -> int:
    """Estimate the number of write tasks for a file scan: one per target-size file, and at least one per core.

    One task per input split would produce files so small that the next compaction would rewrite the whole load.
    """
    spark = source_df.sparkSession
    num_files = math.ceil(
        source_df.rdd.getNumPartitions() * get_split_bytes(spark) / TARGET_FILE_BYTES
    )
    return max(num_files, spark.sparkContext.defaultParallelism)


def version_folder(table_dir: Folder, ahead: int = 0) -> Folder:
    """Return the directory of a table's current version, optionally offset by ``ahead`` versions."""
    return table_dir / f"version={max(table_dir.numbers('version'), default=0) + ahead}"
