"""Tests for reading and writing WARC files. All pages and archives are synthetic; some are deliberately corrupted."""

import gzip
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col
from pyspark.sql.datasource import (
    EqualTo,
    GreaterThan,
    In,
    IsNull,
    Not,
    StringStartsWith,
)
from pyspark.sql.types import StructType

from tests.comparison import get_query_plan
from tillworks.llm.warc.pages import archive_pages, archived_pages
from tillworks.llm.warc.records import (
    build_gzip_member,
    read_records,
    serialize_record,
    sha1_base32,
)
from tillworks.llm.warc.source import WarcReader, read_warc, write_warc
from tillworks.operators.frames import create_local_df

RECORDS = [
    serialize_record(
        {"WARC-Type": "warcinfo", "WARC-Date": "never"}, b"software: test"
    ),
    serialize_record(
        {
            "WARC-Type": "request",
            "WARC-Target-URI": "http://a.example/",
            "WARC-Date": "2025-01-01",
        },
        b"GET",
    ),
    serialize_record(
        {
            "warc-type": "response",
            "WARC-Target-URI": "https://b.example/",
            "WARC-Date": "2025-06-01T12:00:00Z",
            "Content-Type": "application/http; msgtype=response",
        },
        b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\nWARC/1.1\r\n",
    ),
]
ARCHIVE_VARIANTS = {
    "plain": b"".join(RECORDS),
    "one_member": gzip.compress(b"".join(RECORDS)),
    "members": b"".join(map(gzip.compress, RECORDS)),
    "sized_members": b"".join(build_gzip_member(record, 3) for record in RECORDS),
}


def read_column(folder, name: str, *filters) -> list:
    reader = WarcReader(str(folder), StructType().add(name, "string"), 1 << 20, 1)
    assert not reader.pushFilters(list(filters))
    return [
        row[name]
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("form", ARCHIVE_VARIANTS)
def test_all_archive_variants_yield_same_records(form):
    records = read_records(io.BytesIO(ARCHIVE_VARIANTS[form]))
    contents = [
        record.content for record in records if record.headers["warc-type"] != "request"
    ]
    assert contents == [
        (None, b"software: test"),
        ("HTTP/1.1 200 OK", b"body\r\n\r\nWARC/1.1\r\n"),
    ]


def test_sized_members_are_valid_gzip():
    assert (
        gzip.decompress(ARCHIVE_VARIANTS["sized_members"]) == ARCHIVE_VARIANTS["plain"]
    )


@pytest.mark.parametrize("form", ARCHIVE_VARIANTS)
def test_truncated_file_raises_error_with_file_name(tmp_path, form):
    (tmp_path / "cut.warc").write_bytes(ARCHIVE_VARIANTS[form][:-10])
    with pytest.raises(ValueError, match="cut.warc"):
        read_column(tmp_path, "record_type")


@pytest.mark.parametrize(
    ("test", "types"),
    [
        (EqualTo(("record_type",), "request"), ["request"]),
        (Not(StringStartsWith(("target_uri",), "https")), ["request"]),
        (Not(In(("record_type",), ("request", None))), []),
        (IsNull(("date",)), ["warcinfo"]),
        (GreaterThan(("content_length",), 3), ["warcinfo", "response"]),
    ],
)
def test_header_filters_follow_sql_semantics(tmp_path, test, types):
    (tmp_path / "a.warc").write_bytes(ARCHIVE_VARIANTS["plain"])
    assert read_column(tmp_path, "record_type", test) == types


def test_pruned_or_filtered_payload_is_not_decompressed(tmp_path):
    corrupt_member = bytearray(
        build_gzip_member(
            serialize_record(
                {"WARC-Type": "resource"}, random.Random(1).randbytes(500_000)
            ),
            1,
        )
    )
    corrupt_member[-100] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + ARCHIVE_VARIANTS["sized_members"]
    )
    assert len(read_column(tmp_path, "record_type")) == 4
    assert read_column(
        tmp_path, "payload_sha1", EqualTo(("record_type",), "request")
    ) == [sha1_base32(b"GET")]
    with pytest.raises(ValueError, match="CRC"):
        read_column(tmp_path, "payload_sha1")


def test_visible_archives_are_partitioned_evenly_and_payload_filters_are_not_pushed_down(
    tmp_path,
):
    for name, size in {
        "a.warc": 60,
        "b.warc.gz": 30,
        "c.warc": 30,
        "_draft.warc.gz": 99,
        "notes.txt": 99,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        str(tmp_path), StructType(), partition_bytes=60, min_partitions=1
    )
    file_names = sorted(
        [path.rpartition("/")[2] for path in partition.paths]
        for partition in reader.partitions()
    )
    assert file_names == [["a.warc"], ["b.warc.gz", "c.warc"]]
    assert reader.pushFilters([IsNull(("payload",)), IsNull(("date",))]) == [
        IsNull(("payload",))
    ]


def test_spark_pushes_down_filters_and_records_round_trip(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(ARCHIVE_VARIANTS["members"])
    predicate = (col("record_type") != "warcinfo") & (
        col("date") >= datetime(2025, 6, 1, 12, tzinfo=UTC)
    )
    records_df = read_warc(spark, str(tmp_path / "a.warc.gz"))
    filtered_df = records_df.filter(predicate).drop("file")
    assert "Filter (" not in get_query_plan(filtered_df, "simple")
    write_warc(filtered_df, str(tmp_path / "copy"))
    (copied_row,) = read_warc(spark, str(tmp_path / "copy")).drop("file").collect()
    assert [
        copied_row
    ] == filtered_df.collect() and copied_row.target_uri == "https://b.example/"
    assert records_df.count() == 3


def test_failed_task_attempt_leaves_no_visible_records(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This executor is lost")

    ids_df = spark.range(30_000, numPartitions=1).mapInArrow(fail_once, "id long")
    write_warc(
        ids_df.select(col("id").cast("string").alias("record_id")),
        str(tmp_path),
        file_bytes=10**6,
    )
    assert sorted(map(int, read_column(tmp_path, "record_id"))) == list(range(30_000))
    assert len(set(read_column(tmp_path, "file"))) > 1


def test_duplicate_payloads_meeting_min_size_become_revisits_of_lowest_page_id(
    spark, tmp_path
):
    bodies = {
        5: "café",
        2: "café",
        9: "café",
        3: "tiny",
        4: "tiny",
        6: None,
        7: "WARC/1.1\r\n\r\n",
    }
    rows = [
        (page_id, "http://a.example/\r\nWARC-Type: x", html)
        for page_id, html in bodies.items()
    ]
    archive_pages(
        create_local_df(spark, rows, "page_id int, url string, html string"),
        str(tmp_path),
        min_revisit_bytes=5,
    )

    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(bodies.items())
    }
    assert sorted(archived_pages(spark, str(tmp_path)).collect()) == [
        (
            page_id,
            len(payload),
            sha1_base32(payload),
            *(("revisit", 2) if page_id in (5, 9) else ("response", None)),
        )
        for page_id, payload in payloads.items()
    ]
    assert set(read_column(tmp_path, "payload_digest")) == {
        f"sha1:{sha1_base32(payload)}" for payload in payloads.values()
    }
    assert (
        read_column(tmp_path, "payload_sha1", EqualTo(("record_type",), "revisit"))
        == [sha1_base32(b"")] * 2
    )
