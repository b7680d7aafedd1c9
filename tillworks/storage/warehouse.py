"""A catalog schema and the storage location of its tables."""

import copy
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.feeds import to_ddl
from tillworks.session import scratch_path, unique_name
from tillworks.storage.folders import Folder

_RECURSIVE_LOOKUP_CLAUSE = "OPTIONS (recursiveFileLookup true)"


def quote_name(*parts: str) -> str:
    """Build a backtick-quoted, multi-part SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def qualified_name(schema: str, table: str) -> str:
    """Return the qualified SQL name of a table. ``schema`` may take the form ``catalog.schema``."""
    return quote_name(*schema.split("."), table)


def quote_sql_string(value: object) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_metadata_clauses(comment: str, properties: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{quote_sql_string(key)} = {quote_sql_string(value)}"
        for key, value in properties.items()
    )
    return f"COMMENT {quote_sql_string(comment)} TBLPROPERTIES ({pairs})"


class Warehouse:
    """A job's target schema, created if it does not exist. ``location`` defaults to the schema's location.

    Tables are registered as external, so catalog changes never affect their data files.
    """

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        self.spark = spark
        self.schema = schema
        name = quote_name(*schema.split("."))
        location_clause = (
            f"LOCATION {quote_sql_string(Folder.at(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} {location_clause}")
        self.root = Folder.at(
            spark, location or spark.catalog.getDatabase(name).locationUri
        )
        # Upstream tables that can no longer be streamed from the beginning.
        self.expired_sources: list[str] = []
        self._own_writes: dict[str, Folder] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, unique_name("tillworks"), scratch_path(spark, "warehouse"))

    def within(self, root_dir: Folder) -> "Warehouse":
        """Return a copy rooted at ``root_dir``. Tables written there replace same-named tables in the shared schema."""
        warehouse = copy.copy(self)
        warehouse.root = root_dir
        return warehouse

    def note_own_write(self, data_dir: Folder) -> None:
        """Track an immutable data directory that this run has just created."""
        self._own_writes[f"{data_dir}/"] = data_dir

    def discard_own_writes(self, obsolete_dirs: Iterable[Folder]) -> None:
        """Delete data written through this instance at or under ``obsolete_dirs``, leaving all other files intact."""
        prefixes = tuple(f"{folder}/" for folder in obsolete_dirs)
        for path in [path for path in self._own_writes if path.startswith(prefixes)]:
            self._own_writes.pop(path).delete()

    def sql_name(self, table: str) -> str:
        return qualified_name(self.schema, table)

    def has(self, table: str) -> bool:
        """Check whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name(table))

    def read(self, table: str) -> DataFrame:
        """Read a table through the catalog, as an analyst would query it."""
        return self.spark.table(self.sql_name(table))

    def properties(self, table: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name(table)}").collect()
        )

    @contextmanager
    def passing_table(self) -> Iterator[str]:
        """Yield a unique name for an external table that is dropped on exit. Bucketing requires a catalog table."""
        name = self.sql_name(unique_name("passing"))
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def publish_table(
        self,
        table: str,
        location: Folder,
        table_schema: StructType,
        comment: str,
        properties: Mapping[str, str],
        partition_column: str | None = None,
    ) -> None:
        """Register the Parquet files under ``location`` as an external table, switching atomically when possible."""
        name = self.sql_name(table)
        object_type = self._replaceable_kind(table)
        column_types = {
            field.name: field.dataType.simpleString() for field in table_schema
        }
        if object_type == "TABLE" and self.read(table).dtypes == list(
            column_types.items()
        ):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {quote_sql_string(location)}"
            )
        else:
            if object_type:
                self.spark.sql(f"DROP {object_type} {name}")
            layout_clause = (
                f"PARTITIONED BY ({partition_column})"
                if partition_column
                else _RECURSIVE_LOOKUP_CLAUSE
            )
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(column_types)}) USING parquet {layout_clause} "
                f"LOCATION {quote_sql_string(location)} {_build_metadata_clauses(comment, properties)}"
            )
        if partition_column:
            self.spark.catalog.recoverPartitions(name)

    def publish_view(
        self, table: str, query: str, comment: str, properties: Mapping[str, str]
    ) -> None:
        """Create or replace a view, for tables that cannot be read directly from a single directory."""
        name = self.sql_name(table)
        if self._replaceable_kind(table) == "TABLE":
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} {_build_metadata_clauses(comment, properties)} AS {query}"
        )

    def _replaceable_kind(self, table: str) -> str | None:
        """What the name stands for now. Dropping a managed table would delete its files, so one is refused."""
        if not self.has(table):
            return None
        object_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
            self.spark.catalog.getTable(self.sql_name(table)).tableType
        )
        if object_type is None:
            raise ValueError(
                f"{self.sql_name(table)} is a managed table and will not be replaced"
            )
        return object_type
