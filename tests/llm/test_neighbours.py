from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import read_sample_table
from tillworks.llm import neighbours
from tillworks.llm.neighbours import nearest_neighbours
from tillworks.llm.queries import embedding_neighbours
from tillworks.llm.stable_hashing import (
    HashTables,
    expected_border_distances,
    perturbation_sets,
)
from tillworks.operators.frames import create_local_df


def compute_recall(
    neighbours_df, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k against the true nearest neighbours, asserting that all scores are exact and correctly ranked."""
    results = (
        neighbours_df.toDF("query_id", "rank", "id", "score")
        .toPandas()
        .sort_values("rank")
    )
    hits = 0
    for query_id in query_ids:
        top_k = results[results.query_id == query_id]
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert top_k["rank"].tolist() == list(range(1, k + 1))
        assert top_k.score.tolist() == pytest.approx(scores[top_k.id], rel=1e-12)
        assert top_k.equals(top_k.sort_values(["score", "id"], ascending=[False, True]))
        hits += len(set(top_k.id) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (len(query_ids) * k)


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = np.array(
        read_sample_table(sample_dir, "embeddings")["embedding"].to_pylist()
    )
    assert (
        compute_recall(
            embedding_neighbours(spark, sample_dir),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


def test_recall_generalizes_beyond_tuning_sample_with_many_cells_mixed_norms_and_hot_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 16 * 600)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[:500], vectors[500:1000] = vectors[0], vectors[0] + rng.normal(
        scale=1e-3, size=(500, 16)
    )
    corpus_df = create_local_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    neighbours_df = nearest_neighbours(
        corpus_df, corpus_df.where("vec_id % 5 = 0"), count=10, tuning_queries=100
    )
    assert compute_recall(neighbours_df, vectors, range(0, 3000, 5), 10) >= 0.9


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 1.0]),
        (4, [2.0, 0.0]),
        (3, [2.0]),
        (3, [2.0]),
        (2, [-1e-300, 0.0]),
        (None, [9.0, 9.0]),
    ]
    corpus_df = create_local_df(
        spark,
        rows + list(enumerate(invalid_vectors, 10)),
        "vec_id long, embedding array<double>",
    )
    neighbours_df = nearest_neighbours(
        corpus_df, corpus_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1e-300),
    ]


def test_perturbation_sets_are_complete_unique_and_sorted_by_expected_distance():
    perturbations = perturbation_sets(4, 1000)
    distances = np.array(expected_border_distances(4))
    expected = {
        subset
        for size in range(5)
        for subset in combinations(range(8), size)
        if all(7 - b not in subset for b in subset)
    }
    assert len(perturbations) == 3**4 and set(map(tuple, perturbations)) == expected
    assert (
        np.diff([distances[subset].sum() for subset in perturbations]) > -1e-12
    ).all()


def test_probe_hit_rate_is_higher_for_near_vectors_and_early_probes():
    rng = np.random.default_rng(3)
    hash_tables = HashTables(dimension=32, hashes=12, probes=40)
    queries, noise = rng.normal(size=(2, 2000, 32))
    probed_buckets = hash_tables.probed_buckets(0, queries)
    near_hits, far_hits = (
        probed_buckets == hash_tables.buckets(0, vectors)[:, None]
        for vectors in (queries + 0.3 * noise, noise)
    )
    assert (
        near_hits.sum() > 8 * far_hits.sum()
        and near_hits[:, :10].sum() > 4 * near_hits[:, 10:].sum()
    )
