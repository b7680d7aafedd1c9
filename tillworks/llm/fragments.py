"""Split batches of texts into word-sized fragments and tokenize each distinct fragment only once."""

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.batches import lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("i")

_CACHE_BYTES = 64 << 20
_BYTES_PER_CACHE_ENTRY = 130


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and each string's offsets into it."""
    binary = texts.cast(pa.binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Build a string or binary array from bytes and offsets. This is the inverse of ``get_bytes_and_offsets``."""
    return pa.Array.from_buffers(
        kind,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def is_ascii_word_end(before: int, after: int) -> bool:
    """Return whether ``before`` is an ASCII letter and ``after`` is an ASCII non-letter."""
    return bytes([before]).isalpha() and after < 128 and not bytes([after]).isalpha()


def is_latin_word(text: str) -> bool:
    """Return whether a text has only Latin letters, which are unchanged by NFC and stable across Unicode versions."""
    return text.isalpha() and (text.isascii() or max(text) <= "\u024f")


class SplitRule:
    """Splits texts between the byte pairs for which ``is_safe`` holds, i.e. where tokenization is unaffected."""

    def __init__(self, is_safe: Callable[[int, int], bool]):
        self._table = np.array(
            [is_safe(before, after) for before in range(256) for after in range(256)]
        )

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all fragments in order, and each text's offsets into it."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._table[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        return from_bytes(data, fragment_offsets, pa.string()), np.searchsorted(
            fragment_offsets, offsets
        )


class FragmentCache:
    """Per-task cache of token ids by fragment, cleared when it exceeds its size limit."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def packed_ids(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids as a binary value of packed ``TOKEN_ID_DTYPE`` integers."""
        if self._bytes > _CACHE_BYTES:
            self._known, self._bytes = {}, 0
        dict_array = fragments.dictionary_encode()
        distinct = dict_array.dictionary.to_pylist()
        cached_ids = list(map(self._known.get, distinct))
        misses = [
            fragment
            for fragment, ids in zip(distinct, cached_ids, strict=True)
            if ids is None
        ]
        encoded = [
            array(TOKEN_ID_DTYPE.char, ids).tobytes() for ids in self._encode(misses)
        ]
        self._known.update(zip(misses, encoded, strict=True))
        self._bytes += (
            _BYTES_PER_CACHE_ENTRY * len(misses)
            + sum(map(len, misses))
            + sum(map(len, encoded))
        )
        new_ids = iter(encoded)
        return pa.array(
            [next(new_ids) if ids is None else ids for ids in cached_ids], pa.binary()
        ).take(dict_array.indices)

    def token_counts(self, fragments: pa.Array) -> np.ndarray:
        return (
            pc.binary_length(self.packed_ids(fragments)).to_numpy()
            // TOKEN_ID_DTYPE.itemsize
        )

    def ids(
        self, fragments: pa.Array, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the token ids of all fragments, and each text's offsets into it."""
        data, offsets = get_bytes_and_offsets(self.packed_ids(fragments))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])
