"""Tests for secret scanning. All credentials are fake or are the published examples of their formats."""

import random
import re
import tracemalloc
import zlib
from hashlib import sha256

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, read_sample_table
from tillworks.llm import checksums
from tillworks.llm.queries import secret_spans
from tillworks.llm.secret_scan import (
    ALL_KINDS,
    BASE_KINDS,
    SecretKind,
    SecretScanner,
    find_secrets,
    redact_secrets,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** place % len(alphabet)]
        for place in reversed(range(width))
    )


def make_fake_keys() -> dict[str, str]:
    body = "MadeUp" * 5
    wallet_bytes = bytes.fromhex("0488ade4") + bytes(73) + b"\1"
    body_with_checksum = body + encode_base_n(
        zlib.crc32(body.encode()), checksums.BASE62, 6
    )
    return {
        "github": f"ghp_{body_with_checksum}",
        "npm": f"npm_{body_with_checksum}",
        "wallet": encode_base_n(
            int.from_bytes(
                wallet_bytes + sha256(sha256(wallet_bytes).digest()).digest()[:4]
            ),
            checksums.BASE58,
            111,
        ),
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }


def test_prefiltered_scan_matches_plain_regex_search():
    rng = random.Random(3)
    scanner = SecretScanner(BASE_KINDS)
    fragments = [
        *"=: \"'\né🙂",
        "token",
        "SECRET",
        "Api_Key",
        "apikey",
        "passwd",
        "password",
        "AKIA",
        "akia",
        "ſecret",
    ]
    fragments += ["toKen", "0123456789abcdef", "ABCDEF123456", "xyz"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(20_000)
    ]
    texts += [
        "token=secret: abcdefghij",
        "token=1234567",
        "token=12345678",
        "f" * 31,
        "f" * 32,
        "f" * 100_000,
    ]
    for text in texts:
        assert [
            finding[:3] for finding in scanner.findings(text)
        ] == reference_secret_spans(text)


def test_nested_keyword_does_not_hide_leftmost_match():
    scanner = SecretScanner(
        [SecretKind("pin", ("my_pin_is", "pin"), r"(?:my_)?pin\w+")]
    )
    assert [finding[:3] for finding in scanner.findings("my_pin_is7 pin8")] == [
        ("pin", 0, 10),
        ("pin", 11, 15),
    ]


def test_hex_dump_scan_has_bounded_peak_memory():
    text = "0123456789abcdef" * 10_000
    scanner = SecretScanner(ALL_KINDS)
    tracemalloc.start()
    try:
        findings, (_, peak_bytes) = (
            scanner.findings(text),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert [finding[:3] for finding in findings] == [
        ("hex", 0, len(text))
    ] and peak_bytes < 8 * len(text)


@pytest.mark.parametrize("kind", make_fake_keys())
def test_key_is_reported_only_with_valid_checksum(kind):
    key = make_fake_keys()[kind]
    scanner = SecretScanner(ALL_KINDS)
    assert [finding[:3] for finding in scanner.findings(f"é🙂 {key}.")] == [
        (kind, 3, 3 + len(key))
    ]
    assert not scanner.findings(key[:20] + ("X" if key[20] != "X" else "Z") + key[21:])


def test_redaction_masks_secrets_and_preserves_other_text(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\n"
        + "MadeUp+/" * 8
        + "\n-----END RSA PRIVATE KEY-----"
    )
    texts = [
        f'ü token = "{"ab12" * 10}" and AKIA{"X" * 16}',
        f"{pem_block}!",
        "a" * 32,
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact_secrets(documents(spark, texts))
    expected = [
        'ü token = "[REDACTED]" and [REDACTED]',
        "[REDACTED]!",
        "[REDACTED]",
        *EDGE_CASE_TEXTS,
    ]
    assert column(redacted_df, "text") == expected
    assert not any(column(find_secrets(redacted_df), "secrets"))


def test_sample_document_spans_match_reference_implementation(spark, sample_dir):
    rows = sorted(secret_spans(spark, sample_dir).collect())
    assert any(row.spans for row in rows)
    for row, text in zip(
        rows,
        read_sample_table(sample_dir, "documents")["text"].to_pylist(),
        strict=True,
    ):
        spans = reference_secret_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert row[1:] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
