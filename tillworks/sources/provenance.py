"""Provenance columns that track each record's source file and ingestion time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

SOURCE_FILE_COLUMN = "_source_file"
INGESTED_AT_COLUMN = "_ingested_at"


def with_provenance(df: DataFrame) -> DataFrame:
    """Add source file and ingestion timestamp columns to a DataFrame read directly from files."""
    return df.withColumns(
        {
            SOURCE_FILE_COLUMN: col("_metadata.file_path"),
            INGESTED_AT_COLUMN: current_timestamp(),
        }
    )
