"""Write web pages to a WARC archive with payload deduplication, and list the archived pages."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    substring,
    translate,
    try_element_at,
    unhex,
    when,
)

from tillworks.llm.batches import sanitize_text
from tillworks.llm.blocks import materialize_for_join
from tillworks.llm.warc.source import read_warc, write_warc
from tillworks.operators.frames import materialize
from tillworks.operators.joins import join_dimension

PAGE_ID_HEADER = "WARC-Page-ID"
# The standard WARC profile for a revisit record whose payload is identical to that of an earlier response.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    df: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options
) -> None:
    """Write one WARC record per row of ``page_id`` (an integer), ``url`` and ``html``. Other columns are ignored.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record, and the others become revisit records that reference it and keep only their HTTP headers. Null
    html is written as an empty payload and a null url as ``about:blank``. Pages with a null id are always responses,
    and duplicate rows each get a record.

    Duplicates are detected from digests alone, so even a heavily duplicated payload is never shuffled into one task.
    """
    df = df.select(
        col("page_id").cast("long"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, since SHA-1 collisions can be crafted.
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    digests_df = df.filter(octet_length("payload") >= min_revisit_bytes).select(
        "page_id", "content"
    )
    digests_df = materialize(digests_df.dropna())
    originals_df = digests_df.groupBy("content").agg(F.min("page_id").alias("original"))
    revisits_df = join_dimension(digests_df, originals_df, ["content"], "inner").filter(
        col("page_id") != col("original")
    )
    joined_df = join_dimension(
        df, materialize_for_join(revisits_df.distinct()), ["page_id", "content"]
    )

    is_revisit = col("original").isNotNull()
    profile = when(is_revisit, REVISIT_PROFILE)
    records_df = joined_df.withColumn("sha1", sha1("payload")).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _generate_record_id(col("page_id"), col("content")).alias("record_id"),
        lit(captured_at or datetime.now(UTC).replace(microsecond=0)).alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        when(is_revisit, _generate_record_id(col("original"), col("content"))).alias(
            "refers_to"
        ),
        concat(lit("sha1:"), _hex_to_base32(col("sha1"))).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(
            lit(PAGE_ID_HEADER),
            col("page_id").cast("string"),
            lit("WARC-Profile"),
            profile,
        ).alias("headers"),
        concat(lit(_HTTP_HEAD), octet_length("payload")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records_df, archive_dir, **options)


def archived_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per archived page.

    Sizes and base32 SHA-1 digests are computed from the payloads on read. A revisit takes them from the response it
    references, along with that response's page id; all three are null if the response is not in ``archive_dir``.
    """
    page_id = (
        try_element_at("headers", lit(PAGE_ID_HEADER.lower()))
        .try_cast("long")
        .alias("page_id")
    )

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        records_df = read_warc(spark, archive_dir, ["record_type", "headers", *columns])
        return records_df.filter(col("record_type") == record_type).select(
            page_id, "record_type", *columns
        )

    responses_df = materialize(
        read_by_type("response", "record_id", "payload_bytes", "payload_sha1")
    )
    originals_df = (
        responses_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits_df = read_by_type("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    pages_df = responses_df.unionByName(
        join_dimension(revisits_df, originals_df, ["record_id"]),
        allowMissingColumns=True,
    )
    digest = col("payload_sha1").alias("payload_digest")
    return pages_df.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def _generate_record_id(page_id: Column, content_hash: Column) -> Column:
    """Generate a deterministic name-based UUID, so that task retries and revisit records derive the same id."""
    hex_digest = md5(concat_ws(":", page_id, F.hex(content_hash)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, ten digits at a time."""
    groups = [
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
