"""Test every query on edge-case and empty tables, and against its reference SQL where available."""

import pytest

from tests.comparison import describe_first_mismatch
from tests.llm.corpus import read_sample_table
from tillworks.llm import queries, sql

EXPECTED_COLUMNS = {
    "token_counts": "doc_id n_bytes n_tokens over_limit",
    "rule_verdicts": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "embedding_neighbours": "query_id rank vec_id score",
    "document_languages": "doc_id held_out lang_pred score",
    "quality_scores": "doc_id held_out score predicted",
    "duplicate_groups": "doc_id n_shingles component_id kept",
    "bpe_round_trip": "doc_id n_tokens ids_sha256 decoded_sha256",
    "warc_round_trip": "page_id payload_bytes payload_digest record_type refers_to",
    "sequence_packing": "doc_id piece start length ids_crc32 sequence_id offset",
    "secret_spans": "doc_id n_assign n_access n_hex base_sha256 spans",
}
NULLABLE_COLUMNS = {"doc_id", "page_id", "held_out", "component_id", "refers_to"}
REFERENCE_SQL = {
    "rule_verdicts": sql.RULE_VERDICTS,
    "duplicate_groups": sql.DUPLICATE_GROUPS,
    "warc_round_trip": sql.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_query_covers_all_rows_of_edge_case_and_empty_tables(
    spark, side_by_side, odd_corpus, empty_corpus, name, is_empty
):
    corpus_dirs = {False: odd_corpus, True: empty_corpus}
    result = side_by_side(
        lambda name, is_empty: getattr(queries, name)(
            spark, corpus_dirs[is_empty]
        ).toArrow()
    )
    assert result.column_names == EXPECTED_COLUMNS[name].split()
    assert not any(
        result[col_name].null_count
        for col_name in set(result.column_names) - NULLABLE_COLUMNS
    )

    input_ids = read_sample_table(corpus_dirs[is_empty], "documents")[
        "doc_id"
    ].to_pylist()
    result_ids = result[0].sort().to_pylist()
    if name == "embedding_neighbours":
        assert set(result_ids) == {0, 20} & set(input_ids)
    elif name == "sequence_packing":
        assert set(result_ids) == set(input_ids)
    else:
        assert result_ids == input_ids


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, side_by_side, sample_dir, name):
    result = side_by_side(
        lambda name: getattr(queries, name)(spark, sample_dir).toArrow()
    )
    assert not describe_first_mismatch(result, REFERENCE_SQL[name], sample_dir)
