"""Suppression list of a feed's erased keys, which must never be stored again."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from tillworks.feeds import Feed
from tillworks.operators.joins import join_dimension, split_by_prefilter
from tillworks.storage.loads import LoadTable
from tillworks.storage.warehouse import Warehouse

_TRIMMED_KEY_COLUMN = "_trimmed_key"


class ErasedKeys(LoadTable):
    """One row per erased key. Record keys are trimmed before matching, as in silver; null keys never match."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        super().__init__(
            warehouse,
            f"erased_{feed.name}",
            "metrics",
            f"The {feed.name} that were erased on request.",
        )
        self.key = feed.key

    def records_of(self, records: DataFrame) -> DataFrame:
        """Return the records whose key has been erased."""
        return self._filter(records, "left_semi")

    def other_records(self, records: DataFrame) -> DataFrame:
        """Return the records whose key has not been erased. Supports batch and streaming DataFrames."""
        return self._filter(records, "left_anti") if self.exists() else records

    def split(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a large table into erased and retained records, prefiltering so few retained records are shuffled."""
        candidate_df, unmatched_df = (
            df.drop(_TRIMMED_KEY_COLUMN)
            for df in split_by_prefilter(self._with_trimmed_key(records), self._keys())
        )
        return self.records_of(candidate_df), unmatched_df.union(
            self.other_records(candidate_df)
        )

    def _filter(self, records: DataFrame, how: str) -> DataFrame:
        return join_dimension(
            self._with_trimmed_key(records), self._keys(), [_TRIMMED_KEY_COLUMN], how
        ).drop(_TRIMMED_KEY_COLUMN)

    def _keys(self) -> DataFrame:
        return self.read().select(col(self.key).alias(_TRIMMED_KEY_COLUMN))

    def _with_trimmed_key(self, records: DataFrame) -> DataFrame:
        return records.withColumn(_TRIMMED_KEY_COLUMN, trim(self.key))
