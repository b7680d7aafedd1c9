"""Encode whole documents to token ids using any ``tokenizers`` tokenizer file."""

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworks.llm.batches import lengths_to_offsets
from tillworks.llm.byte_bpe import bytes_to_unicode
from tillworks.llm.fragments import (
    TOKEN_ID_DTYPE,
    SplitRule,
    FragmentCache,
    is_ascii_word_end,
    is_latin_word,
)

# Maps a batch of texts to a flat array of token ids and each text's offsets into it.
BatchEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Preprocessing used by tokenizers with end-of-word suffixes: lowercase the text and drop whitespace.
_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_WORD_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def load_encoder(tokenizer_path: str) -> BatchEncoder:
    """Load an encoder that returns the same ids as ``tokenizers``, with no added special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    is_word_tokenizer = all(
        config[step] == expected for step, expected in _WORD_TOKENIZER_CONFIG.items()
    )
    if is_word_tokenizer and not any(
        token["normalized"] or token["single_word"] for token in config["added_tokens"]
    ):
        return _CachedWordEncoder(tokenizer)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    return encode


class _CachedWordEncoder:
    """Caching encoder for tokenizers that process words independently, so a task encodes each distinct word once.

    The ``tokenizers`` library spends most of its time tracking offsets through normalizers. Latin-script words only
    need lowercasing, so they are passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        added_token_bytes = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ).encode()

        def is_word_boundary(before: int, after: int) -> bool:
            return (
                is_ascii_word_end(before, after) or bytes([after]).isspace()
            ) and after not in added_token_bytes

        self._cuts = SplitRule(is_word_boundary)
        self._cache = FragmentCache(self._encode_fragments)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        fragments, text_offsets = self._cuts.fragments(texts)
        words = pc.ascii_ltrim_whitespace(fragments)
        return self._cache.ids(
            pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words),
            text_offsets,
        )

    def _encode_fragments(self, fragments: list[str]) -> Iterator[list[int]]:
        tokenize_word = self._tokenizer.model.tokenize
        for fragment in fragments:
            if is_latin_word(word := fragment.lower()):
                yield [
                    token.id for token in tokenize_word(bytes_to_unicode(word.encode()))
                ]
            else:
                yield self._tokenizer.encode(fragment, add_special_tokens=False).ids
