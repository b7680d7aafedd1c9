"""Readers for a folder of Parquet exports from the source systems, with one file or subfolder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.feeds import DELIVERY_FIELDS, Feed, to_ddl
from tillworks.operators.rescue import parse_lines
from tillworks.session import configure_task_sizes
from tillworks.sources.landing import UNLIMITED_FILE_AGE
from tillworks.sources.provenance import with_provenance
from tillworks.storage.folders import Folder

_LINE_FIELDS = {**DELIVERY_FIELDS, "entity": "string", "line": "string"}


@dataclass(frozen=True)
class Exports:
    """``raw_<feed>`` holds a feed's typed records; ``landing_lines`` holds all feeds as unparsed JSON lines."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        """Read an exported table, inferring the schema from its files."""
        return self.spark.read.parquet(self._path(name))

    def records(self, feed: Feed) -> DataFrame:
        """Read a feed's raw records, which are typed but not cleaned."""
        return self.spark.read.schema(to_ddl(feed.record_fields)).parquet(
            self._sized_path(f"raw_{feed.name}")
        )

    def lines(self) -> DataFrame:
        """Read the JSON lines of all feeds, with the feed name in ``entity``."""
        return self.spark.read.schema(to_ddl(_LINE_FIELDS)).parquet(
            self._sized_path("landing_lines")
        )

    def lines_of(self, feed: Feed) -> DataFrame:
        return _filter_by_feed(self.lines(), feed)

    def parsed_lines(self, feed: Feed) -> DataFrame:
        """Parse a feed's JSON lines into records with rescued data."""
        return parse_lines(self.lines_of(feed), feed.fields)

    def stream_records(self, feed: Feed) -> DataFrame:
        """Stream a feed's records with provenance columns, and with ``_rescued_data`` if the export has any."""
        return self._stream(
            f"raw_{feed.name}",
            to_ddl({**feed.record_fields, "_rescued_data": "string"}),
        )

    def stream_parsed_lines(self, feed: Feed) -> DataFrame:
        """Stream a feed's JSON lines as parsed records with provenance columns and rescued data."""
        return parse_lines(
            _filter_by_feed(self._stream("landing_lines", to_ddl(_LINE_FIELDS)), feed),
            feed.fields,
        )

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def _sized_path(self, name: str) -> str:
        """Tune the session's task sizing for a table's size and return the table's path."""
        configure_task_sizes(self.spark, Folder.at(self.spark, self._path(name)).size())
        return self._path(name)

    def _stream(self, name: str, schema: str) -> DataFrame:
        path = self._sized_path(name)
        if not Folder.at(self.spark, path).exists():
            # A file stream accepts a folder or a glob but not a single file. Since a glob can silently
            # match nothing, use a batch read to check that the file exists first.
            self.spark.read.schema(schema).parquet(path)
            path = f"{self.location}/{{{name}.parquet}}"
        return with_provenance(
            self.spark.readStream.schema(schema)
            .options(maxFileAge=UNLIMITED_FILE_AGE)
            .parquet(path)
        )


def _filter_by_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    return lines.filter(col("entity") == feed.name).drop("entity")
