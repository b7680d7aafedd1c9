"""Bucketing for tables that serve key lookups on every load and are too large to shuffle each time."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from tillworks.storage.folders import Folder
from tillworks.storage.loads import LoadTable, Part
from tillworks.storage.tables import PARQUET_OPTIONS
from tillworks.storage.warehouse import Warehouse, quote_name, quote_sql_string

BUCKETS_SETTING = "spark.tillworks.buckets"

# Size threshold for bucketing a table. Below it, the overhead of one file per bucket and load outweighs the benefit.
BUCKETED_FROM_BYTES = 8 << 30


class BucketableTable(LoadTable):
    """A load table that is bucketed by key once it is large, or when ``spark.tillworks.buckets.<name>`` is set.

    The bucket count is then persisted with the files, since reading with a different count would give wrong results.
    Each file is sorted by ``sort_by``, which needs no shuffle and lets filters on those columns skip most pages.
    """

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
        super().__init__(warehouse, name, quality, comment)
        self.key = list(key)
        self.sort_by = list(sort_by)

    @cached_property
    def buckets(self) -> int | None:
        """The number of buckets, or None if the table is not bucketed."""
        configured_buckets = self._buckets_asked_for()
        if (
            configured_buckets
            and not self.exists()
            and not self.folder.numbers("buckets")
        ):
            (self.folder / f"buckets={configured_buckets}").create()
        return max(self.folder.numbers("buckets"), default=None)

    def bucket_if_due(self) -> None:
        """Rewrite the table into buckets if its size or config requires it, by default one per shuffle partition."""
        configured_buckets = self._buckets_asked_for()
        if self.buckets or not (
            configured_buckets or self.size() >= BUCKETED_FROM_BYTES
        ):
            return
        df = self.after(None)
        self.buckets = configured_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        try:
            # Bucketed files are also readable as plain Parquet, so a failure between these two steps is safe.
            self.replace_parts(self.parts(), df)
            (self.folder / f"buckets={self.buckets}").create()
        finally:
            del self.buckets

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets, if any, so a join on the key does not shuffle the table."""
        return df.repartition(self.buckets, *self.key) if self.buckets else df

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        if not self.buckets:
            return super().read_parts(parts)
        # An empty load has no files to infer the schema from.
        schema_ddl = (
            (self._columns or super().read_parts(self.parts()).schema)
            .toNullable()
            .toDDL()
        )
        with self.warehouse.passing_table() as temp_table:
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({schema_ddl}) USING parquet "
                f"CLUSTERED BY ({', '.join(map(quote_name, self.key))}) INTO {self.buckets} BUCKETS "
                f"LOCATION {quote_sql_string(self._pattern(parts))}"
            )
            return self.spark.table(temp_table)

    def _buckets_asked_for(self) -> int:
        return int(self.spark.conf.get(f"{BUCKETS_SETTING}.{self.name}", None) or 0)

    def _write(self, df: DataFrame, folder: Folder) -> None:
        if not self.buckets:
            super()._write(
                df.sortWithinPartitions(self.sort_by) if self.sort_by else df, folder
            )
            return
        writer = (
            self.aligned(df)
            .write.options(**PARQUET_OPTIONS)
            .bucketBy(self.buckets, *self.key)
        )
        with self.warehouse.passing_table() as temp_table:
            (writer.sortBy(self.sort_by) if self.sort_by else writer).saveAsTable(
                temp_table, "parquet", path=str(folder)
            )
