"""Detect and redact credentials in text, in three stages of increasing cost.

A single Aho-Corasick pass finds the keywords of all secret kinds. Each kind's regex then runs only at its keyword
hits, anchored at that offset. Finally, embedded checksums are validated where present, which distinguishes real keys
from placeholders and other false positives.
"""

import heapq
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillworks.llm import checksums
from tillworks.llm.batches import make_text_kernel, sanitize_text, with_computed_columns
from tillworks.session import unique_name

# The prefilter lowercases ASCII letters and maps every hex digit to 0, so a long hex string can be matched as an
# ordinary keyword. This can produce false positives, but never false negatives.
_PREFILTER_TRANSLATION = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte for byte in range(256)
).lower()


@dataclass(frozen=True)
class SecretKind:
    """A detection rule. Every valid match of ``pattern`` must start with one of ``keywords`` (case-insensitive).

    ``is_valid`` validates the secret value: the named group ``secret`` if present, otherwise the whole match.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool] = bool


class Finding(NamedTuple):
    """The spans of a match and of the secret inside it, as end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int


# Provider-agnostic patterns: assignments, cloud access key ids and long hex strings.
BASE_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 8,
    ),
    SecretKind("access", ("AKIA",), "AKIA[A-Z0-9]+", lambda key: len(key) >= 16),
    SecretKind("hex", ("0" * 32,), "[0-9a-f]{32,}"),
)
# Published key formats that can be recognized by their prefix.
PROVIDER_KINDS = (
    SecretKind(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        "gh[pousr]_[A-Za-z0-9]{36}",
        checksums.ends_with_crc32,
    ),
    SecretKind("npm", ("npm_",), "npm_[A-Za-z0-9]{36}", checksums.ends_with_crc32),
    SecretKind(
        "age",
        ("AGE-SECRET-KEY-1",),
        "AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        checksums.is_bech32,
    ),
    SecretKind(
        "wallet",
        ("xprv", "yprv", "zprv"),
        "[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        checksums.is_base58check,
    ),
    SecretKind(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s]{32,}+-----END \1-----",
    ),
)
ALL_KINDS = BASE_KINDS + PROVIDER_KINDS


class SecretScanner:
    """Finds the leftmost non-overlapping matches of each kind, and keeps the valid ones."""

    def __init__(self, kinds: Sequence[SecretKind]):
        self._kinds = kinds
        self._patterns = [re.compile(kind.pattern, re.ASCII) for kind in kinds]
        self._keywords = ahocorasick.Automaton()
        for keyword in {
            _normalize_for_prefilter(keyword)
            for kind in kinds
            for keyword in kind.keywords
        }:
            kind_indices = [
                i
                for i, kind in enumerate(kinds)
                if keyword in map(_normalize_for_prefilter, kind.keywords)
            ]
            self._keywords.add_word(keyword, (len(keyword), kind_indices))
        self._keywords.make_automaton()
        self._longest_keyword = max(map(len, self._keywords), default=0)

    def findings(self, text: str) -> list[Finding]:
        """Return the secrets found in the text, sorted by start offset and then by kind order."""
        findings = []
        last_match_ends = [0] * len(self._kinds)
        for start, kind_index in self._hits(text):
            if start >= last_match_ends[kind_index] and (
                match := self._patterns[kind_index].match(text, start)
            ):
                last_match_ends[kind_index] = match.end()
                kind = self._kinds[kind_index]
                secret_group = match.re.groupindex.get("secret", 0)
                if kind.is_valid(match[secret_group]):
                    findings.append(
                        Finding(kind.name, *match.span(), *match.span(secret_group))
                    )
        return findings

    def redacted(self, text: str, placeholder: str) -> str | None:
        """Replace secrets with the placeholder, merging overlapping spans. Return None if there are no secrets."""
        clean_segments, position = [], 0
        for start, end in sorted(
            (finding.secret_start, finding.secret_end)
            for finding in self.findings(text)
        ):
            if start >= position:
                clean_segments.append(text[position:start])
            position = max(position, end)
        return (
            placeholder.join([*clean_segments, text[position:]])
            if clean_segments
            else None
        )

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and kind index of every keyword hit, in ascending order.

        Hits are streamed because a hex dump has one at every character. The automaton emits them by end offset,
        so each is buffered in a heap only until no later hit can start before it.
        """
        pending_hits: list[tuple[int, int]] = []
        for end_index, (length, kind_indices) in self._keywords.iter(
            _normalize_for_prefilter(text)
        ):
            for kind_index in kind_indices:
                heapq.heappush(pending_hits, (end_index - length + 1, kind_index))
            while pending_hits[0][0] <= end_index - self._longest_keyword:
                yield heapq.heappop(pending_hits)
        yield from sorted(pending_hits)


def find_secrets(
    df: DataFrame, kinds: Sequence[SecretKind] = ALL_KINDS, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``secrets``, an array of findings sorted by start offset and then by kind order.

    Findings of different kinds may overlap. Null, empty and clean texts get an empty array, long texts are scanned in
    full, and duplicate rows are preserved. No shuffle is needed, and the findings do not include the secret values.
    """
    scanner = SecretScanner(kinds)
    schema = "secrets array<struct<kind: string, start: int, end: int, secret_start: int, secret_end: int>>"
    return with_computed_columns(
        df,
        sanitize_text(text_column),
        schema,
        make_text_kernel(lambda text: [scanner.findings(text)]),
    )


def redact_secrets(
    df: DataFrame,
    kinds: Sequence[SecretKind] = ALL_KINDS,
    text_column: str = "text",
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Redact secrets in the text column (only the value, for assignments). Clean and null texts are unchanged."""
    scanner = SecretScanner(kinds)
    redacted_column = unique_name("_redacted")
    kernel = make_text_kernel(lambda text: [scanner.redacted(text, placeholder)])
    scanned_df = with_computed_columns(
        df, sanitize_text(text_column), f"{redacted_column} string", kernel
    )
    return scanned_df.withColumn(
        text_column, coalesce(redacted_column, text_column)
    ).drop(redacted_column)


def _normalize_for_prefilter(text: str) -> str:
    """Normalize text for keyword matching, emitting one character per code point to preserve offsets."""
    return (
        text.encode("ascii", "replace")
        .translate(_PREFILTER_TRANSLATION)
        .decode("ascii")
    )
