"""Approximate maximum inner product search using multi-probe 2-stable LSH.

Each hash table's buckets are partitioned into cells of bounded size, and the number of cells grows with the corpus.
A corpus row is assigned to one cell per table, and a query is replicated only to cells containing a bucket it probes.
Within each cell, rows in the probed buckets are scored exactly, then the top results are merged across tables.

The number of probes is tuned on the data. An exhaustive search over a bounded sample of queries provides the ground
truth, and the tables use as many probes as needed to reach the target recall on that sample.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    forall,
    lit,
    size,
    xxhash64,
)

from tillworks.llm.batches import lengths_to_offsets
from tillworks.llm.blocks import meet_in_blocks
from tillworks.llm.sampling import bounded_sample
from tillworks.llm.stable_hashing import HashTables, estimate_num_hashes
from tillworks.operators.dedup import top_n_per_key
from tillworks.operators.frames import materialize
from tillworks.operators.joins import anti_join

# Vector components per side that a task holds in memory at once: 32 MB in double precision.
BLOCK_COMPONENTS = 1 << 22

_ROWS_PER_BUCKET = 16
_MAX_PROBES = 2048
_QUERIES_PER_STEP = 512
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    count: int = 20,
    recall: float = 0.95,
    tables: int = 4,
    tuning_queries: int = 200,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``neighbour_id`` and ``score`` for the top ``count`` matches found per query.

    Scores are exact double-precision inner products, with ties broken by the smaller id. A row with the query's own
    id is excluded. Every row is indexed; ``tuning_queries`` only limits the sample used to measure ``recall``.
    A query whose probes find fewer than ``count`` rows falls back to exhaustive search.

    Rows are skipped if their integer id is null, or their vector is null, empty, all zeros or has a null or
    non-finite component. Shorter vectors are zero-padded, duplicate rows count once, and other columns are
    ignored. The result is empty if there are no queries or no candidates.
    """
    rows = materialize(
        _drop_excess_duplicates(
            _select_valid_vectors(corpus, id_column, vector_column), count + 1
        )
    )
    queries = materialize(_select_valid_vectors(queries, id_column, vector_column))
    num_rows = rows.count()
    dimension = rows.union(queries).agg(F.max(size("vector"))).first()[0] or 1
    exhaustive_tables = HashTables(dimension)

    sample = materialize(
        bounded_sample(queries, tuning_queries, "id").drop("population")
    )
    ground_truth = _search(rows, sample, exhaustive_tables, count).join(
        broadcast(sample.toDF("query_id", "query")), "query_id"
    )
    true_pairs = (
        rows.join(broadcast(ground_truth), "id")
        .dropDuplicates(["query_id", "id"])
        .toArrow()
    )
    tuned_tables = _tune_hash_tables(
        HashTables(dimension, tables, estimate_num_hashes(num_rows, _ROWS_PER_BUCKET)),
        true_pairs,
        recall,
    )

    # Cells average half a block, so only those with a skewed bucket need to be split.
    matches = materialize(
        _search(
            rows,
            queries,
            tuned_tables,
            count,
            math.ceil(2 * num_rows * dimension / BLOCK_COMPONENTS) or 1,
        )
    )
    complete_query_ids = matches.filter(col("rank") == count).select(
        col("query_id").alias("id")
    )
    fallback_queries = materialize(anti_join(queries, complete_query_ids))
    if not fallback_queries.isEmpty():
        matches = anti_join(
            matches, fallback_queries.select(col("id").alias("query_id"))
        )
        matches = matches.unionByName(
            _search(rows, fallback_queries, exhaustive_tables, count)
        )
    return matches.select("query_id", "rank", col("id").alias("neighbour_id"), "score")


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return (
        rows.select(col(id_column).cast("long"), vector_column)
        .toDF("id", "vector")
        .filter(is_valid)
    )


def _drop_excess_duplicates(rows: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per vector. Ties are broken by id, so the rest cannot be in any result."""
    rank = dense_rank().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("id")
    )
    return (
        rows.withColumn("place", rank).filter(col("place") <= max_copies).drop("place")
    )


def _tune_hash_tables(
    initial_tables: HashTables, true_pairs: pa.Table, recall: float
) -> HashTables:
    """Return the tables with the smallest buckets that can reach ``recall``, falling back to exhaustive search."""
    exhaustive_tables = HashTables(initial_tables.dimension)
    if not true_pairs.num_rows:
        return exhaustive_tables
    _, first_indices, query_indices = np.unique(
        true_pairs["query_id"], return_index=True, return_inverse=True
    )
    queries = _to_matrix(
        true_pairs["query"].take(first_indices), initial_tables.dimension
    )
    neighbours = _to_matrix(true_pairs["vector"], initial_tables.dimension)
    for num_hashes in range(initial_tables.hashes, 0, -1):
        trial = replace(initial_tables, hashes=num_hashes, probes=_MAX_PROBES)
        hits = False
        for table in range(trial.tables):
            hits |= (
                trial.probed_buckets(table, queries)[query_indices]
                == trial.buckets(table, neighbours)[:, None]
            )
        recall_by_probes = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recall_by_probes[-1] >= recall:
            return replace(trial, probes=int(np.argmax(recall_by_probes >= recall)) + 1)
    return exhaustive_tables


def _search(
    rows: DataFrame, queries: DataFrame, lsh: HashTables, count: int, num_cells: int = 1
) -> DataFrame:
    """Return ``query_id``, ``id``, ``score`` and ``rank`` for the top rows in each query's probed buckets."""
    matches = meet_in_blocks(
        _replicate_to_cells(queries, lsh, num_cells),
        _replicate_to_cells(rows, replace(lsh, probes=1), num_cells),
        ["table", "cell"],
        lit(lsh.dimension / BLOCK_COMPONENTS),
        lambda query_block, corpus_block: _top_k_in_block(
            query_block, corpus_block, lsh, count
        ),
        "query_id long, id long, score double",
    )
    merged = matches.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return top_n_per_key(merged, ["query_id"], [desc("score"), "id"], count, "rank")


def _replicate_to_cells(
    vectors: DataFrame, lsh: HashTables, num_cells: int
) -> DataFrame:
    """Replicate each vector once per ``table`` and ``cell`` in which it probes a bucket."""

    def replicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        step = _QUERIES_PER_STEP * _MAX_PROBES // lsh.probes
        for sub_batch in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, batch.num_rows, step)
        ):
            matrix = _to_matrix(sub_batch["vector"], lsh.dimension)
            for table in range(lsh.tables):
                cell_ids = np.sort(
                    lsh.probed_buckets(table, matrix) % num_cells, axis=1
                )
                is_new_cell = np.diff(cell_ids, axis=1, prepend=-1) > 0
                replicas = sub_batch.take(np.nonzero(is_new_cell)[0])
                replicas = replicas.append_column(
                    "table", pa.repeat(table, replicas.num_rows)
                )
                yield replicas.append_column("cell", pa.array(cell_ids[is_new_cell]))

    return vectors.mapInArrow(
        replicate_batches, f"{vectors.schema.toDDL()}, table long, cell long"
    )


def _top_k_in_block(
    queries: pa.Table, rows: pa.Table, lsh: HashTables, count: int
) -> pa.Table:
    if not queries.num_rows or not rows.num_rows:
        return _MATCH_SCHEMA.empty_table()
    table = rows["table"][0].as_py()
    ids, first_indices = np.unique(rows["id"], return_index=True)
    vectors = _to_matrix(rows["vector"].take(first_indices), lsh.dimension)
    buckets = lsh.buckets(table, vectors)
    bucket_order = np.argsort(buckets)
    ids = ids[bucket_order]
    vectors = vectors[bucket_order]
    buckets = buckets[bucket_order]

    matches = []
    for batch in queries.to_batches(_QUERIES_PER_STEP):
        query_matrix = _to_matrix(batch["vector"], lsh.dimension)
        probes = np.sort(lsh.probed_buckets(table, query_matrix), axis=1)
        starts = np.searchsorted(buckets, probes, "left")
        ends = np.searchsorted(buckets, probes, "right")
        for i, query_id in enumerate(batch["id"].to_pylist()):
            candidates = _concat_ranges(starts[i], ends[i])
            candidates = candidates[ids[candidates] != query_id]
            # Unlike a BLAS product, einsum sums in the same order for every row, so equal vectors tie exactly.
            scores = np.einsum(
                "ij,j->i", vectors.take(candidates, axis=0), query_matrix[i]
            )
            top_indices = _top_k_indices(scores, ids[candidates], count)
            matches.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[candidates[top_indices]],
                    scores[top_indices],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches, strict=True)],
        schema=_MATCH_SCHEMA,
    )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    cutoff = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
    candidates = np.flatnonzero(scores >= cutoff)
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:count]]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors)
    )
    return matrix
