import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import get_query_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text
from tillworks.llm import blocks, near_duplicates
from tillworks.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillworks.llm.shingles import HASHES_PER_HALF, Similarity, TensoredBands
from tillworks.operators.frames import create_local_df


def brute_force_duplicate_groups(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    component_ids = list(range(len(texts)))
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= threshold_pct * len(
            left_set | right_set
        ):
            min_root, max_root = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = [
                min_root if root == max_root else root for root in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(component_ids)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_brute_force_on_borderline_clusters_chains_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 40)
    numbered_words = [f"w{i}" for i in range(22)]
    long_text_words = generate_text(400, 3).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *["Two Words", "two\twords", "É é", "é é"],
        *(" ".join(numbered_words[:size]) for size in (22, 19, 16)),
        *(
            apply_random_edits(generate_text(120, 1), 1 + seed % 4, seed)
            for seed in range(150)
        ),
        *(apply_random_edits(generate_text(100, 9), 2, seed) for seed in range(100)),
        *(
            f"{generate_text(100, 2)} {generate_text(4 + seed % 40, 100 + seed)}"
            for seed in range(100)
        ),
        *(" ".join(long_text_words[start : start + 100]) for start in range(0, 300, 7)),
    ]
    random.Random(0).shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(spark, texts), shingle_words=3, threshold=0.85
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts, 3, 85)


def test_large_duplicate_groups_and_shared_passage_skip_block_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates,
        "meet_in_blocks",
        lambda *_: pytest.fail("blocks were compared"),
    )
    edited_texts = [
        apply_random_edits(generate_text(300, 1), 1, seed) for seed in range(700)
    ]
    shared_passage_texts = [
        f"{generate_text(100, 2)} {generate_text(50, 10 + seed)}" for seed in range(700)
    ]
    groups_df = near_duplicate_groups(
        documents(
            spark, [generate_text(50, 3)] * 700 + edited_texts + shared_passage_texts
        )
    )
    assert column(groups_df, "component_id") == [0] * 700 + [700] * 700 + list(
        range(1400, 2100)
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(200, 1)
    rows = [
        (2, text, "b"),
        (2, text, "b"),
        (5, apply_random_edits(text, 1, 1), "c"),
        (7, None, "d"),
        (8, None, "e"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_local_df(
            spark, [*rows, (None, text, "f")], "doc_id long, text string, kept string"
        )
    )
    assert sorted(row.kept for row in deduplicated_df.collect()) == ["b", "d", "e", "f"]


def test_shuffles_only_duplicates_when_ids_exceed_broadcast_threshold(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(blocks, "BROADCAST_ROWS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [generate_text(150, seed) for seed in range(300)]
    docs = documents(
        spark, [*texts, texts[0], apply_random_edits(texts[1], 1, 1), None]
    )
    deduplicated_df = drop_near_duplicates(docs.withColumn("_word", docs.doc_id))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [*range(300), 302]
    assert (
        max(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage.*rowCount=([^)]+)",
                    get_query_plan(deduplicated_df, "formatted"),
                ),
            )
        )
        == 2
    )


def test_half_band_collisions_match_miss_rate_model():
    bands = TensoredBands.reaching(0.8, 1e-6)
    similarity = Similarity(1, Fraction(4, 5))
    assert bands.miss_rate(0.8) <= 1e-6 < TensoredBands(bands.halves - 1).miss_rate(0.8)
    collision_counts = []
    for trial in range(2000):
        words = [f"{trial}_{i}" for i in range(100)]
        left_keys, right_keys = (
            bands.half_keys(similarity.shingles(" ".join(part)))
            for part in (words[:90], words[10:])
        )
        collision_counts.append((left_keys == right_keys).sum())
    collision_prob = 0.8**HASHES_PER_HALF
    assert np.mean(collision_counts) == pytest.approx(
        bands.halves * collision_prob, rel=0.02
    )
    assert np.var(collision_counts) == pytest.approx(
        bands.halves * collision_prob * (1 - collision_prob), rel=0.15
    )
