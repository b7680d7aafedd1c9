"""Exact SentencePiece token counts that skip BPE merges for words known to be a single token.

Two properties are verified once, from the vocabulary alone. First, no token spans a word and the following space,
so a text's count is the sum over its pre-tokens (a run of spaces plus the next word). Second, certain vocabulary
entries encode in isolation to exactly their own token. Tasks count those with a vectorized set lookup and run
merges only on the remaining pre-tokens, once per distinct value.
"""

from collections.abc import Iterable
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillworks.llm.batches import sanitize_text, with_computed_columns
from tillworks.llm.fragments import SplitRule, FragmentCache, segment_sums

# SentencePiece's whitespace marker. It is also treated as a space when it appears in input text.
_SPACE_MARK = "▁"
# Input a normalizer would change: uppercase, repeated spaces, control characters, a ligature and a combining accent.
_NORMALIZER_PROBE = " A  \t\n\N{LATIN SMALL LIGATURE FI} e\N{COMBINING ACUTE ACCENT} "
# SentencePiece prepends a space to its input, so pre-tokens are encoded after this prefix rather than on their own.
_ANCHOR = "a"


class WholeTokenCounter:
    """A SentencePiece token counter with a fast path for pre-tokens verified to encode as a single token."""

    def __init__(self, processor: SentencePieceProcessor):
        self._processor = processor
        pieces = [
            processor.id_to_piece(i).replace(_SPACE_MARK, " ")
            for i in range(processor.vocab_size())
        ]
        if (
            processor.normalize(_NORMALIZER_PROBE).replace(_SPACE_MARK, " ")
            != " " + _NORMALIZER_PROBE
        ):
            raise ValueError(
                "The model must put a space before a text and otherwise leave it unchanged"
            )
        if cross_word_pieces := [piece for piece in pieces if " " in piece.lstrip(" ")]:
            raise ValueError(
                f"The model has tokens that span words, such as {cross_word_pieces[0]!r}"
            )
        words = {
            token_id: piece
            for token_id, piece in enumerate(pieces)
            if piece.startswith(" ")
        }
        encodings = self._merge(words.values())
        self.whole_tokens = pa.array(
            [
                words[token_id]
                for token_id, ids in zip(words, encodings)
                if ids == [token_id]
            ]
        )
        self._cuts = SplitRule(
            lambda prev_byte, next_byte: prev_byte != next_byte == ord(" ")
        )
        self._merged = FragmentCache(self._merge)

    @classmethod
    def load(cls, model_path: str) -> Self:
        return cls(SentencePieceProcessor(model_file=model_path))

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's byte length, token count, and number of tokens counted without merging."""
        byte_lengths = pc.binary_length(texts)
        prefixed_texts = pc.utf8_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        pre_tokens, offsets = self._cuts.fragments(
            pc.if_else(pc.greater(byte_lengths, 0), prefixed_texts, texts)
        )
        is_single_token = pc.is_in(pre_tokens, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(pre_tokens), np.int64)
        counts[~is_single_token] = self._merged.token_counts(
            pre_tokens.filter(~is_single_token)
        )
        return (
            byte_lengths,
            segment_sums(counts, offsets),
            segment_sums(is_single_token, offsets),
        )

    def _merge(self, pre_tokens: Iterable[str]) -> list[list[int]]:
        anchor_ids, *encodings = self._processor.encode(
            [_ANCHOR + text for text in ("", *pre_tokens)], num_threads=1
        )
        return [ids[len(anchor_ids) :] for ids in encodings]


def count_tokens(
    df: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` (the tokens counted without merging).

    Counts match SentencePiece, excluding BOS and EOS tokens. Null and empty texts count as 0, long texts are counted
    in full, duplicate rows are preserved, and existing columns with these names are replaced. No shuffle is needed.
    The model is loaded on the driver; ``ValueError`` is raised if the fast path cannot be verified for it.
    """
    schema = "n_bytes long, n_tokens long, n_whole_tokens long"
    return with_computed_columns(
        df, sanitize_text(text_column), schema, WholeTokenCounter.load(model_path)
    )
