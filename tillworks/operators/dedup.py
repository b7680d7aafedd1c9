"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

FINGERPRINT_COLUMN = "_fingerprint"

# With a billion distinct keys, about 0.1% have a fingerprint collision.
_FINGERPRINT_BITS = 40


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, numbered from 1. Null keys form their own group.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``limit`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(place, row_number).filter(col(place) <= limit)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. ``order_by`` should break all ties so that task retries are deterministic."""
    return top_n_per_key(df, key, order_by, 1, place="_place").drop("_place")


def with_fingerprint(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Add a hash of the key. Hashes can collide, so it can rule out duplicates but not confirm them."""
    return df.withColumn(
        FINGERPRINT_COLUMN, shiftrightunsigned(xxhash64(*key), 64 - _FINGERPRINT_BITS)
    )


def find_duplicate_fingerprints(df: DataFrame) -> DataFrame:
    """Return the fingerprints that occur in more than one row.

    Spark sizes partitions by compressed bytes, and IDs can be highly compressible. Hashes are incompressible and
    fixed-width, so counting them takes the same memory per task regardless of the key format.
    """
    return (
        df.groupBy(FINGERPRINT_COLUMN)
        .count()
        .filter(col("count") > 1)
        .select(FINGERPRINT_COLUMN)
    )
