"""Tests for scanning files on disk for secrets. All credentials are fake."""

import pytest

from tests.records import collect_sorted_rows
from tillworks.jobs.secret_scan import find_secrets_in_files
from tillworks.sources import files

TOKEN = b"dapi" + b"a1" * 10
FILE_CONTENTS = {
    "_notes/.env": b"x" * 50 + b"\nAZURE_CLIENT_SECRET" + b"\n" * 40 + b"=\n \n\nvalue",
    "orders/long line.json": "é".encode() * 100
    + b" "
    + TOKEN
    + b"\n"
    + b"clean\n" * 20,
    "orders/part of a word.json": b"x" * 16 + TOKEN + b" " + TOKEN + b"_",
    "link&sig=abc": b"",
    "binary&sig=abc": TOKEN + b"\nfine" * 20 + b"\xff",
    "first half": b"token =",
    "second half": b'"0123456789abcdef"',
    "SECURITY.md": TOKEN,
    "docs/SECURITY.md": TOKEN,
}


@pytest.mark.parametrize("passage_bytes", [1, 16, 1 << 20])
def test_scans_all_paths_and_contents_regardless_of_chunk_size(
    spark, tmp_path, monkeypatch, passage_bytes
):
    monkeypatch.setattr(files, "PASSAGE_BYTES", passage_bytes)
    folder = tmp_path / "100% own&sig=place"
    for path, content in FILE_CONTENTS.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)

    assert collect_sorted_rows(
        find_secrets_in_files(files.list_files(spark, str(folder)))
    ) == [
        ("_notes/.env", "client_secret", False, True),
        ("binary&sig=abc", "storage_signature", True, False),
        ("docs/SECURITY.md", "access_token", False, True),
        ("link&sig=abc", "storage_signature", True, False),
        ("orders/long line.json", "access_token", False, True),
    ]
