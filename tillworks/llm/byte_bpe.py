"""Byte-level BPE: encode texts to token ids with character offsets, and decode ids back to exact bytes."""

import base64
import codecs
from collections.abc import Iterator
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tillworks.llm.batches import (
    lengths_to_offsets,
    sanitize_text,
    with_computed_columns,
)
from tillworks.llm.fragments import (
    SplitRule,
    FragmentCache,
    get_bytes_and_offsets,
    is_ascii_word_end,
    from_bytes,
    is_latin_word,
)

# Standard byte-level pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Printable Latin-1 bytes map to themselves; the rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHAR = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(_BYTE_TO_CHAR)}

# The possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_FINAL_BYTES = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def bytes_to_unicode(token: bytes) -> str:
    """Map bytes to the printable characters used by byte-level vocabularies."""
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def to_bytes(token: str) -> bytes:
    """Convert a token to its raw bytes. This is the inverse of ``bytes_to_unicode``."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


class ByteBpe:
    """A byte-level BPE vocabulary with no special tokens, so all input is encoded as plain text."""

    def __init__(self, model: models.BPE):
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        # The extra trailing entry is the fallback for all out-of-vocabulary ids.
        self.token_bytes = pa.array(
            [
                id_to_bytes.get(token_id, _REPLACEMENT_CHAR_BYTES)
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

    @classmethod
    def from_ranks(cls, path: str) -> Self:
        """Load a rank file from the machine that submits the job. Each line holds a base64 token and its rank.

        Any two adjacent tokens whose concatenation is a token can merge, lowest rank first. A pre-token that is
        already in the vocabulary is not split.
        """
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {
            bytes_to_unicode(base64.b64decode(token)): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        return cls(models.BPE(ranks, merges, ignore_merges=True))


def encode_texts(
    docs: DataFrame,
    vocabulary: ByteBpe,
    text_column: str = "text",
    offsets: bool = True,
) -> DataFrame:
    """Add token ``ids`` and, if ``offsets`` is set, their code point spans in ``token_starts`` and ``token_ends``.

    If a character is split across tokens, each of them spans the whole character. Null and empty texts produce empty
    lists, and long texts are not truncated. Duplicate rows are preserved and existing output columns are overwritten.
    Does not shuffle.
    """
    tokenizer = vocabulary.tokenizer
    token_sizes = pc.binary_length(vocabulary.token_bytes).to_numpy()
    split_rule = SplitRule(_is_pretoken_boundary)
    cache = FragmentCache(lambda fragments: _encode_fragments(tokenizer, fragments))

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, list_offsets = cache.ids(*split_rule.fragments(texts))
        spans = (
            _character_spans(texts, token_sizes[ids], list_offsets) if offsets else ()
        )
        return [
            pa.ListArray.from_arrays(list_offsets, values) for values in (ids, *spans)
        ]

    schema = "ids array<int>" + (
        ", token_starts array<int>, token_ends array<int>" if offsets else ""
    )
    return with_computed_columns(docs, sanitize_text(text_column), schema, encode)


def decode_ids(
    df: DataFrame, vocabulary: ByteBpe, ids_column: str = "ids"
) -> DataFrame:
    """Decode token ids, adding the exact bytes as ``decoded_bytes`` and their text as ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. If the ids start
    or end mid-character, the bytes keep the partial character and the text has U+FFFD. A null list is treated as
    empty, and a null or unknown id decodes to U+FFFD. Existing output columns are overwritten.
    """
    token_bytes = vocabulary.token_bytes
    unknown_id = len(token_bytes) - 1

    def decode(id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, token_offsets = get_bytes_and_offsets(
            token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        return [
            from_bytes(
                data,
                token_offsets[
                    lengths_to_offsets(id_lists.value_lengths().fill_null(0))
                ],
                pa.binary(),
            )
        ]

    decoded_df = with_computed_columns(
        df, col(ids_column), "decoded_bytes binary", decode
    )
    return decoded_df.withColumn("decoded_text", sanitize_text("decoded_bytes"))


def _is_pretoken_boundary(before: int, after: int) -> bool:
    """Return whether ``SPLIT_PATTERN`` is guaranteed to split between two bytes.

    A word match ends at its last letter, and a match only extends into a space from other whitespace.
    """
    return is_ascii_word_end(before, after) or (
        after == ord(" ") and before not in _WHITESPACE_FINAL_BYTES
    )


def _encode_fragments(
    tokenizer: Tokenizer, fragments: list[str]
) -> Iterator[list[int]]:
    """Yield each fragment's token ids. A Latin-script word is a single pre-token, so it skips pre-tokenization."""
    tokenize_word = tokenizer.model.tokenize
    for fragment in fragments:
        if is_latin_word(fragment.removeprefix(" ")):
            yield [
                token.id for token in tokenize_word(bytes_to_unicode(fragment.encode()))
            ]
        else:
            yield tokenizer.encode(fragment, add_special_tokens=False).ids


def _character_spans(
    texts: pa.Array, token_sizes: np.ndarray, list_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each token's start and end character offsets from the token sizes in bytes.

    This relies on tokens covering the bytes of their text with no gaps or overlaps.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    cumulative_chars = np.zeros(len(data) + 1, np.int32)
    np.cumsum(data & 0xC0 != 0x80, out=cumulative_chars[1:])
    text_char_starts = np.repeat(
        cumulative_chars[text_offsets[:-1]], np.diff(list_offsets)
    )
    token_offsets = lengths_to_offsets(token_sizes)
    return (
        cumulative_chars[token_offsets[:-1] + 1] - 1 - text_char_starts,
        cumulative_chars[token_offsets[1:]] - text_char_starts,
    )
