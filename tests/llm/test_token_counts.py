import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparison import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_table,
    generate_fuzz_texts,
)
from tillworks.llm.queries import COUNTING_MODEL, token_counts, get_tokenizer_path
from tillworks.llm.token_counts import WholeTokenCounter, count_tokens


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(COUNTING_MODEL))


def test_edge_case_token_counts_match_sentencepiece(spark, library):
    texts = ["the cat sat on zzyzxq", *EDGE_CASE_TEXTS, *generate_fuzz_texts(3000)]
    counts_df = count_tokens(
        documents(spark, texts), get_tokenizer_path(COUNTING_MODEL)
    )
    rows = sorted(counts_df.collect())
    assert [row.n_tokens for row in rows] == [
        len(library.encode(text or "")) for text in texts
    ]
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert rows[0].n_whole_tokens == 4
    assert "Exchange" not in get_query_plan(counts_df, "simple")


def test_sample_document_token_counts_match_sentencepiece(spark, sample_dir, library):
    expected_counts = [
        len(ids)
        for ids in library.encode(
            read_sample_table(sample_dir, "documents")["text"].to_pylist()
        )
    ]
    rows = sorted(token_counts(spark, sample_dir).collect())
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (count, count > 4096) for count in expected_counts
    ]


def test_every_fast_path_word_encodes_as_single_token(library):
    words = [
        token[1:]
        for token in WholeTokenCounter(library).whole_tokens.to_pylist()
        if token != " "
    ]
    assert len(words) > 10_000 and {len(ids) for ids in library.encode(words)} == {1}


def test_rejects_models_that_violate_fast_path_assumptions():
    class LowercasingProcessor(SentencePieceProcessor):
        def normalize(self, text):
            return super().normalize(text).lower()

    class MultiWordTokenProcessor(SentencePieceProcessor):
        def id_to_piece(self, token_id):
            return "of▁the" if token_id == 999 else super().id_to_piece(token_id)

    for processor_cls, expected_error in [
        (LowercasingProcessor, "unchanged"),
        (MultiWordTokenProcessor, "span words"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            WholeTokenCounter(
                processor_cls(model_file=get_tokenizer_path(COUNTING_MODEL))
            )
