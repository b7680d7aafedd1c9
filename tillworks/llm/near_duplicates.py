"""Near-duplicate document detection using MinHash LSH with tensored banding and exact verification.

Documents that share a bucket in any hash table are candidates, but candidate pairs are never enumerated: one skewed
bucket may hold a third of the corpus. Each step below runs in linear time and passes on only unresolved candidates.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Pick each bucket's pivot: the member with the most frequent half keys. A pivot's *candidate group* is the union
   of its buckets, so every candidate pair shares a group.
3. Verify each document against the pivot it collides with most often. This connects clusters of near duplicates.
4. In groups that still span multiple components, prune documents with too few shingles in other components. This
   removes documents that only share a passage.
5. Compare the remaining documents exactly, in blocks, emitting only enough edges to connect their components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillworks.llm.batches import make_text_kernel, sanitize_text, with_computed_columns
from tillworks.llm.blocks import (
    meet_in_blocks,
    materialize_for_join,
    semi_join_ids,
    anti_join_ids,
)
from tillworks.llm.shingles import (
    Similarity,
    TensoredBands,
    pairwise_intersection_sizes,
)
from tillworks.operators.components import connected_components
from tillworks.operators.dedup import first_per_key
from tillworks.operators.frames import materialize
from tillworks.operators.joins import join_dimension, semi_join

# Limits on how much of each side of a candidate group a task holds in memory at once.
BLOCK_SHINGLES = 1 << 19
BLOCK_DOCUMENTS = 1024

_EDGE_SCHEMA = pa.schema({"id": pa.int64(), "other": pa.int64()})


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents are connected if the Jaccard
    similarity of their full shingle sets is at least ``threshold``. There are no false positives, and a pair
    exactly at the threshold is missed with probability at most ``miss_rate``.

    Null texts and texts without words have no shingles and no edges. Long texts are not truncated. A row with a null
    id is kept and has no component. Rows with the same id are treated as one document and share its result. Other
    columns are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and miss_rate > 0 and shingle_words >= 1):
        raise ValueError(
            "threshold must lie in (0, 1], and miss_rate and shingle_words must be positive"
        )
    similarity = Similarity(shingle_words, Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(col(id_column).cast("long"), sanitize_text(text_column)).toDF(
        "id", "text"
    )
    sketches = materialize(
        _compute_minhash_sketches(
            texts, similarity, TensoredBands.reaching(threshold, miss_rate)
        )
    )
    is_eligible = col("id").isNotNull() & (col("n_shingles") > 0)
    representatives = materialize(
        first_per_key(sketches.filter(is_eligible), ["digest"], ["id"])
    )

    candidates = materialize(
        _build_candidate_groups(_assign_lsh_buckets(representatives))
    )
    shingle_sets = materialize(
        _compute_shingle_sets(_filter_to_candidates(texts, candidates), similarity)
    )
    roots = connected_components(
        _find_pivot_edges(candidates, shingle_sets, similarity)
    )
    if (
        edges := _find_remaining_edges(candidates, shingle_sets, roots, similarity)
    ) is not None:
        roots = connected_components(roots.union(edges))

    components = _with_components(representatives.select("id", "digest"), roots).drop(
        "id"
    )
    component = when(is_eligible, col("component")).otherwise(col("id"))
    return join_dimension(sketches.drop("half_keys"), components, ["digest"]).select(
        col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    groups = near_duplicate_groups(
        docs, shingle_words, threshold, text_column=text_column, id_column=id_column
    )
    groups = materialize(groups)
    deduplicated = anti_join_ids(docs, groups.filter(~col("kept")).select(id_column))
    has_duplicate_ids = (
        not groups.filter("kept")
        .groupBy(id_column)
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    )
    return (
        deduplicated.dropDuplicates([id_column, text_column])
        if has_duplicate_ids
        else deduplicated
    )


def _compute_minhash_sketches(
    texts: DataFrame, similarity: Similarity, bands: TensoredBands
) -> DataFrame:
    def compute_sketch(text: str) -> tuple[int, bytes, np.ndarray]:
        shingles = similarity.shingles(text)
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            bands.half_keys(shingles),
        )

    schema = "n_shingles long, digest binary, half_keys array<long>"
    return with_computed_columns(
        texts, col("text"), schema, make_text_kernel(compute_sketch)
    ).drop("text")


def _compute_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    kernel = make_text_kernel(lambda text: [similarity.shingles(text)])
    return with_computed_columns(
        texts, col("text"), "shingles array<long>", kernel
    ).drop("text")


def _filter_to_candidates(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    return semi_join_ids(rows, candidates.select("id").distinct())


def _assign_lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return each document's ``bucket`` in tables where it may collide, and its total half-key frequency (``typical``).

    A table key can collide only if both of its halves are shared, so most documents produce no rows.
    """
    half_keys = sketches.select("id", explode("half_keys").alias("half"))
    shared_half_keys = half_keys.groupBy("half").count().filter(col("count") > 1)
    documents = (
        join_dimension(
            half_keys, materialize_for_join(shared_half_keys), ["half"], "inner"
        )
        .groupBy("id")
        .agg(
            sort_array(collect_set("half")).alias("halves"),
            F.sum("count").alias("typical"),
        )
    )
    remaining_half_keys = F.slice("halves", col("place") + 2, size("halves"))
    return (
        materialize(documents.filter(size("halves") > 1))
        .select("*", posexplode("halves").alias("place", "first"))
        .select("id", "typical", "first", explode(remaining_half_keys).alias("second"))
        .select("id", "typical", xxhash64("first", "second").alias("bucket"))
    )


def _build_candidate_groups(bucket_entries: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every ``id`` in its buckets, including itself, and count collisions in ``meetings``."""
    pivots = bucket_entries.groupBy("bucket").agg(
        max_by("id", struct("typical", "id")).alias("pivot"), count("*")
    )
    pivots = (
        pivots.toDF("bucket", "pivot", "members")
        .filter(col("members") > 1)
        .drop("members")
    )
    return (
        _shuffle_join(bucket_entries, pivots, "bucket")
        .groupBy("pivot", "id")
        .agg(count("*").alias("meetings"))
    )


def _shuffle_join(exploded: DataFrame, aggregated: DataFrame, key: str) -> DataFrame:
    """Join with a sort-merge hint, as Spark estimates the exploded side by its input size and might broadcast it."""
    return join_dimension(exploded, aggregated.hint("merge"), [key], "inner")


def _find_pivot_edges(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    non_pivots = candidates.filter(col("id") != col("pivot"))
    best_pivots = materialize_for_join(
        first_per_key(non_pivots, ["id"], [desc("meetings"), "pivot"]).drop("meetings")
    )
    pairs = join_dimension(
        shingle_sets.join(best_pivots, "id"),
        shingle_sets.toDF("pivot", "pivot_shingles"),
        ["pivot"],
        "inner",
    )
    overlap = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    return pairs.filter(
        similarity.holds(overlap, size("shingles"), size("pivot_shingles"))
    ).select("id", "pivot")


def _with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_dimension(rows, roots.toDF("id", "component"), ["id"])
    return joined.withColumn("component", coalesce("component", "id"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of candidate groups that span multiple components, with each group's ``largest`` component."""
    component_sizes = members.groupBy("pivot", "component").count()
    largest = max_by("component", struct("count", "component")).alias("largest")
    unresolved = (
        component_sizes.groupBy("pivot")
        .agg(largest, count("*").alias("parts"))
        .filter(col("parts") > 1)
    )
    return materialize(
        join_dimension(
            members.select("pivot", "id", "component"),
            unresolved.drop("parts"),
            ["pivot"],
            "inner",
        )
    )


def _find_remaining_edges(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    roots: DataFrame,
    similarity: Similarity,
) -> DataFrame | None:
    """Return enough edges to merge components with similar members in a group, or None if all groups are resolved."""
    members = _find_unresolved_members(_with_components(candidates, roots))
    member_sets = shingle_sets.join(
        materialize_for_join(members.select("id", "component").distinct()), "id"
    )
    members = _find_unresolved_members(
        semi_join(members, _find_cross_component_candidates(member_sets, similarity))
    )
    if members.isEmpty():
        return None
    members = materialize(
        members.join(_filter_to_candidates(shingle_sets, members), "id")
    )
    return meet_in_blocks(
        members.filter(col("component") != col("largest")),
        members,
        ["pivot"],
        greatest(size("shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS)),
        lambda left, right: _find_spanning_edges(left, right, similarity),
        "id long, other long",
    )


def _find_cross_component_candidates(
    shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ids whose similarity upper bound, from all shingles shared with other components, meets the threshold."""
    exploded = shingle_sets.select(
        "id",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_by_doc = _shuffle_join(
        exploded, shingle_flags.filter("is_shared").select("shingle"), "shingle"
    ).groupBy("id", "size")
    return (
        shared_by_doc.count()
        .filter(similarity.holds(col("count"), col("size"), col("count")))
        .select("id")
    )


def _find_spanning_edges(
    left: pa.Table, right: pa.Table, similarity: Similarity
) -> pa.Table:
    """Return an edge from each document in two blocks to the first left document in its connected component."""
    if not left.num_rows or not right.num_rows:
        return _EDGE_SCHEMA.empty_table()
    left_sizes, right_sizes = (
        pc.list_value_length(side["shingles"]).to_numpy() for side in (left, right)
    )
    is_similar = similarity.holds(
        pairwise_intersection_sizes(left["shingles"], right["shingles"]),
        left_sizes[:, None],
        right_sizes,
    )
    no_label = left.num_rows
    labels = np.arange(left.num_rows)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        right_labels = np.where(is_similar, labels[:, None], no_label).min(axis=0)
        prev_labels = labels
        propagated = np.minimum(
            labels, np.where(is_similar, right_labels, no_label).min(axis=1)
        )
        labels = propagated[propagated]
    ids = np.concatenate([left["id"], right["id"]])
    labels = np.concatenate([labels, right_labels])
    return pa.table(
        [ids[labels < no_label], ids[labels[labels < no_label]]], schema=_EDGE_SCHEMA
    )
