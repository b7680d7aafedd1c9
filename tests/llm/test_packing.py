import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_contains, col, octet_length, substring
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_table,
    generate_fuzz_texts,
)
from tillworks.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tillworks.llm.packing_plan import (
    fit_patterns,
    non_negative_least_squares,
    plan_layouts,
)
from tillworks.llm.queries import (
    PACKING_TOKENIZER,
    sequence_packing,
    get_tokenizer_path,
)

LENGTH_DISTRIBUTIONS = {
    "web": lambda rng, size: np.minimum(rng.lognormal(6.4, 1.1, size) + 1, 4096),
    "short": lambda rng, size: rng.integers(1, 300, size),
    "middling": lambda rng, size: rng.integers(700, 2200, size),
    "one_hot_length": lambda rng, size: np.where(
        rng.random(size) < 0.34, 1234, rng.integers(1, 2000, size)
    ),
}


def reference_chunks(
    texts: list[str | None], tokenizer_path: str, capacity: int
) -> list[tuple]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (
            doc_id,
            chunk_index,
            start,
            len(ids[start : start + capacity]),
            ids[start : start + capacity].tobytes(),
        )
        for doc_id, ids in enumerate(
            np.array([*encoding.ids, 1], "<u4") for encoding in encodings
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity))
    ]


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    """Assert that every sequence fits within ``capacity`` without gaps or overlaps, and return the sequence count."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_of_edge_case_texts_match_reference_tokenizer(spark, name):
    latin_texts = [
        f"a{chr(code)}b {chr(code) * 2}'s"
        for code in range(0xD800)
        if chr(code).lower() < "\u0260"
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(3000),
        *latin_texts,
        "a " * 15,
        "a " * 16,
    ]
    tokenizer_path = get_tokenizer_path(name)
    assert sorted(
        tokenize_and_chunk(documents(spark, texts), tokenizer_path, 16, 1).collect()
    ) == reference_chunks(texts, tokenizer_path, 16)


def test_sample_documents_are_packed_losslessly_and_near_optimally(spark, sample_dir):
    rows = sorted(sequence_packing(spark, sample_dir).collect())
    texts = read_sample_table(sample_dir, "documents")["text"].to_pylist()
    expected = reference_chunks(texts, get_tokenizer_path(PACKING_TOKENIZER), 4096)
    assert [row[:5] for row in rows] == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    ]
    assert (
        validate_and_count_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


@pytest.mark.parametrize("size", [2000, 2_000_000])
@pytest.mark.parametrize("kind", LENGTH_DISTRIBUTIONS)
def test_plans_assign_each_chunk_once_and_approach_lower_bound(kind, size):
    lengths = LENGTH_DISTRIBUTIONS[kind](np.random.default_rng(1), size).astype(int)
    histogram = Counter(lengths.tolist())
    assigned_counts = Counter()
    layouts = plan_layouts(histogram, 4096)
    for remaining_capacity, repeats, runs in layouts:
        assert (
            0
            <= remaining_capacity
            == 4096 - sum(length * num_chunks for length, num_chunks in runs)
        )
        for length, num_chunks in runs:
            assigned_counts[length] += num_chunks * repeats
    assert assigned_counts == histogram and len(layouts) <= 3 * 4096
    num_sequences = sum(layout.repeats for layout in layouts)
    assert num_sequences <= sum(
        layout.repeats for layout in plan_layouts(histogram, 4096, depth=1)
    )
    # A small corpus has too few chunks that exactly fill the space left by the most frequent length.
    max_overhead_ratio = 1.02 if (kind, size) == ("one_hot_length", 2000) else 1.01
    assert num_sequences <= max_overhead_ratio * lengths.sum() / 4096 + 1


def test_pattern_packing_is_optimal_where_best_fit_wastes_capacity():
    histogram = {33: 600, 18: 600, 17: 600, 14: 1200}
    pattern_counts = {
        pattern: round(count)
        for pattern, count in fit_patterns(histogram, 64, 4).items()
        if round(count)
    }
    assert pattern_counts == {(33, 17, 14): 600, (18, 18, 14, 14): 300}
    assert sum(layout.repeats for layout in plan_layouts(histogram, 64)) == 900


@pytest.mark.parametrize("shape", [(30, 8), (8, 30)])
def test_non_negative_least_squares_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(4)
    matrix = rng.random(shape)
    target = rng.normal(1, 2, shape[0])
    solution = non_negative_least_squares(matrix, target)
    gradient = matrix.T @ (matrix @ solution - target)
    assert (
        (solution >= 0).all()
        and (gradient > -1e-9).all()
        and np.abs(gradient * solution).max() < 1e-9
    )


def test_packs_duplicate_rows_with_skewed_lengths_across_range_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chunks_df = spark.range(900).selectExpr(
        "id % 9 AS doc_id", "0 AS piece", "if(id % 3 = 0, 4, 3) AS length", "7 offset"
    )
    rows = pack_chunks(chunks_df, 10).collect()
    assert len(rows) == 900 and validate_and_count_sequences(rows, 10) == 300
    with pytest.raises(ValueError, match="300 pieces"):
        pack_chunks(chunks_df, 3)


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    packed_df = pack_chunks(
        tokenize_and_chunk(
            documents(spark, EDGE_CASE_TEXTS),
            get_tokenizer_path(PACKING_TOKENIZER),
            32,
            1,
        ),
        32,
    )
    sequences_df = assemble_sequences(packed_df).withColumnRenamed("ids", "all_ids")
    ids_match = substring(
        "all_ids", (4 * col("offset") + 1).cast("int"), octet_length("ids")
    ) == col("ids")
    metadata_matches = array_contains("doc_ids", col("doc_id")) & array_contains(
        "offsets", col("offset")
    )
    assert (
        packed_df.join(sequences_df, "sequence_id")
        .filter(ids_match & metadata_matches)
        .count()
        == packed_df.count()
    )


def test_plans_are_valid_for_any_capacity_and_depth():
    rng = np.random.default_rng(6)
    for capacity in [1, 2, 3, 63, 64, 65, *rng.integers(4, 700, 40).tolist()]:
        histogram = Counter(
            rng.integers(1, capacity + 1, rng.integers(0, 300)).tolist()
        )
        layouts = plan_layouts(histogram, capacity, depth=int(rng.integers(1, 6)))
        sequences = [
            Counter(dict(runs)) for _, repeats, runs in layouts for _ in range(repeats)
        ]
        assert sum(sequences, Counter()) == histogram
        assert all(0 < sum(sequence.elements()) <= capacity for sequence in sequences)
