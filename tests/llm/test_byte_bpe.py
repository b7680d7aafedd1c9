import base64
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    read_sample_table,
    generate_fuzz_texts,
)
from tillworks.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_ids,
    encode_texts,
    to_bytes,
    bytes_to_unicode,
)
from tillworks.llm.queries import BYTE_RANKS, bpe_round_trip, get_tokenizer_path
from tillworks.operators.frames import create_local_df


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe.from_ranks(get_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(get_tokenizer_path(BYTE_RANKS)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_byte_to_unicode_mapping_is_reversible_and_printable():
    encoded = bytes_to_unicode(bytes(range(256)))
    assert (
        to_bytes(encoded) == bytes(range(256))
        and encoded.isprintable()
        and " " not in encoded
    )


def test_edge_case_texts_match_reference_ids_and_offsets_and_round_trip(
    spark, vocabulary, library
):
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(3000)]
    rows = sorted(
        decode_ids(
            encode_texts(documents(spark, texts), vocabulary), vocabulary
        ).collect()
    )
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        assert row.ids == library.encode_ordinary(text)
        assert (
            list(zip(row.token_starts, row.token_ends))
            == vocabulary.tokenizer.encode(text).offsets
        )
        assert (row.decoded_text, row.decoded_bytes) == (text, text.encode())


def test_tokenization_matches_tiktoken_across_unicode_planes(
    spark, vocabulary, library
):
    code_points = [*range(0x3100), *range(0xE000, 0x33000, 7)]
    texts = [
        " ".join(f"a{chr(code)}'s {chr(code)}  1" for code in code_points[start::50])
        for start in range(50)
    ]
    encoded_df = encode_texts(documents(spark, texts), vocabulary, offsets=False)
    assert column(encoded_df, "ids") == library.encode_ordinary_batch(texts)


def test_partial_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, vocabulary, library
):
    token_ids = library.encode_ordinary("a\U0001f9ec")
    assert len(token_ids) > 2
    id_lists = [
        token_ids[:-1],
        token_ids[-1:],
        None,
        [],
        [token_ids[0], None, -1, 10**6],
    ]
    rows = sorted(
        decode_ids(
            create_local_df(spark, enumerate(id_lists), "doc_id int, ids array<int>"),
            vocabulary,
        ).collect()
    )
    assert [row.decoded_text for row in rows] == ["a�", "�", "", "", "a���"]
    assert (rows[0].decoded_bytes + rows[1].decoded_bytes).decode() == "a\U0001f9ec"


def test_sample_document_digests_match_tiktoken(spark, sample_dir, library):
    texts = read_sample_table(sample_dir, "documents")["text"].to_pylist()
    expected = [
        (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in zip(texts, library.encode_ordinary_batch(texts), strict=True)
    ]
    assert [
        row[1:] for row in sorted(bpe_round_trip(spark, sample_dir).collect())
    ] == expected
