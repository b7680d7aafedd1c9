"""Joins that tolerate key skew and avoid shuffling large history tables."""

import zlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# A Bloom filter has at most 2 ** 20 64-bit words, because every load broadcasts several through the driver. With four
# bits per key, the false positive rate is about 0.3% for three million keys and about 10% for twelve million.
_FILTER_WORD_BITS = 20
# False positives cost far more when rows contain long text, so those filters are four times as large.
_FINE_FILTER_DOUBLINGS = 2
_BITS_PER_KEY = 4
# Shuffling and broadcasting one filter word costs about as much as shuffling this many short keys.
_KEY_ROWS_PER_FILTER_WORD = 4


def _build_join_key_aliases(key: Sequence[str]) -> dict[str, str]:
    return {name: f"_other_{name}" for name in key}


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with few rows per key.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if no other operator reuses either shuffle: an adjacent window, aggregation
    or join on the same key silently disables the optimization. Also joining on a hash of the key, seeded by
    the dimension's column names, gives the join a partitioning that no adjacent operator shares.
    """
    key_aliases = _build_join_key_aliases(key)
    seed = lit(zlib.crc32(",".join(dimension.columns).encode()))
    join_conditions = [
        xxhash64(seed, *key_aliases) == xxhash64(seed, *key_aliases.values())
    ]
    join_conditions += [col(name) == col(alias) for name, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return facts.join(
        dimension.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str, null_safe: bool
) -> DataFrame:
    key_aliases = _build_join_key_aliases(keys.columns)
    join_conditions = [
        col(name).eqNullSafe(col(alias)) if null_safe else col(name) == col(alias)
        for name, alias in key_aliases.items()
    ]
    return rows.join(keys.withColumnsRenamed(key_aliases), join_conditions, how)


def semi_join(rows: DataFrame, keys: DataFrame, null_safe: bool = False) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns. Neither side should be skewed."""
    return _filter_by_keys(rows, keys, "left_semi", null_safe)


def anti_join(rows: DataFrame, keys: DataFrame, null_safe: bool = False) -> DataFrame:
    """Return the rows with no match in ``keys``. Neither side should be skewed."""
    return _filter_by_keys(rows, keys, "left_anti", null_safe)


def narrowed_to(rows: DataFrame, keys: DataFrame, doublings: int = 0) -> DataFrame:
    """Return all rows that match ``keys`` (null-safe), plus a few false positives, without shuffling ``rows``.

    Builds a Bloom filter from the keys, whose broadcast size is bounded by its word count regardless of the key count.
    ``doublings`` is the number of times to double that word count, which lowers the false positive rate.
    """
    return _filter_by_bitmap(rows, keys, "left_semi", doublings)


def should_prefilter(rows: int, keys: int) -> bool:
    """Return whether ``narrowed_to`` is worth its cost, one shuffled word per key, for this many key-only rows."""
    return rows > _KEY_ROWS_PER_FILTER_WORD * keys


def split_by_prefilter(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass ``narrowed_to`` and the rest. Rows with the same key stay together."""
    return narrowed_to(rows, keys), _filter_by_bitmap(rows, keys, "left_anti")


def _filter_by_bitmap(
    rows: DataFrame, keys: DataFrame, how: str, doublings: int = 0
) -> DataFrame:
    key_hash = xxhash64(
        *(col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    )
    word_index = shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS - doublings)
    bit_offsets = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in bit_offsets
        ),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = [
        word_index == col("_filter._word"),
        col("_filter._bits").bitwiseAND(mask) == mask,
    ]
    return rows.join(broadcast(bloom_filter.alias("_filter")), might_contain, how)


def prefiltered_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform an exact, null-safe semi join. A Bloom filter drops most non-matching rows before the shuffle."""
    return semi_join(
        narrowed_to(rows, keys, _FINE_FILTER_DOUBLINGS), keys.distinct(), null_safe=True
    )


def prefiltered_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the exact complement of ``prefiltered_semi_join``. Scans ``rows`` twice to avoid shuffling most of it."""
    false_positives = anti_join(
        narrowed_to(rows, keys, _FINE_FILTER_DOUBLINGS), keys.distinct(), null_safe=True
    )
    return _filter_by_bitmap(rows, keys, "left_anti", _FINE_FILTER_DOUBLINGS).union(
        false_positives
    )
