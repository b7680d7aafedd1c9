"""Scan exported text or a folder's files for credentials, and either report the findings or fail on them."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    bool_and,
    col,
    collect_set,
    explode,
    flatten,
    when,
)

from tillworks.jobs.validation import ChecksFailed
from tillworks.operators.frames import materialize
from tillworks.plans.sensitive import SENSITIVE_PATTERNS, scan_text
from tillworks.sources.exports import Exports
from tillworks.sources.files import list_files, read_text_chunks

Allowlist = Collection[tuple[str, int]]

# Batches known to contain only harmless examples, as (feed, batch number) pairs.
DEFAULT_ALLOWLIST: Allowlist = (("products", 1),)

# Files that intentionally contain example credentials, as exact paths relative to the scanned folder.
EXAMPLE_FILES = (".env.example", "SECURITY.md", "docs/deployment.md")

# An assignment has a name, an operator and a value, so a match spans at most two additional non-blank lines.
_LOOKAHEAD_LINES = 2
_MAX_REPORTED_FINDINGS = 100


def find_secrets(
    exports: Exports, allowlist: Allowlist = DEFAULT_ALLOWLIST
) -> DataFrame:
    """Return findings from all documents and landed lines, skipping lines in allowlisted batches."""
    lines_df = exports.lines()
    for entity, batch_no in allowlist:
        lines_df = lines_df.filter(
            (col("entity") != entity) | (col("batch_no") != batch_no)
        )
    return scan_text(lines_df, "landing_lines", "record_id", "line").unionByName(
        scan_text(exports.table("documents"), "documents", "doc_id", "text")
    )


def assert_no_secrets(findings_df: DataFrame) -> None:
    """Raise ``ChecksFailed`` with the number of findings per table and label, if there are any."""
    counts = sorted(findings_df.groupBy("source_table", "label").count().collect())
    if counts:
        summary = "; ".join(
            f"{count} x {label} in {table}" for table, label, count in counts
        )
        raise ChecksFailed(f"Sensitive text found: {summary}")


def find_secrets_in_files(
    files_df: DataFrame, allowlist: Collection[str] = EXAMPLE_FILES
) -> DataFrame:
    """Scan the files listed by ``list_files`` and return one row per matching ``file_path`` and ``label``.

    ``in_path`` and ``in_text`` flag where the pattern matched. Large files are read in chunks across multiple tasks.
    For non-UTF-8 files, only the path is scanned.
    """

    def match_labels(col_name: str) -> Column:
        matches = (
            when(pattern.occurs_in(col(col_name)), pattern.label)
            for pattern in SENSITIVE_PATTERNS
        )
        return array_compact(array(*matches))

    chunks_df = read_text_chunks(
        files_df.filter(~col("file_path").isin(list(allowlist))), _LOOKAHEAD_LINES
    )
    text_labels = when(
        bool_and(col("text").isNotNull()), flatten(collect_set(match_labels("text")))
    )
    scanned_df = chunks_df.groupBy("file_path").agg(
        text_labels.otherwise(array()).alias("in_text")
    )
    scanned_df = scanned_df.withColumn("in_path", match_labels("file_path"))
    findings_df = scanned_df.withColumn(
        "label", explode(array_union("in_path", "in_text"))
    )
    match_flags = (
        array_contains(col_name, col("label")).alias(col_name)
        for col_name in ("in_path", "in_text")
    )
    return findings_df.select("file_path", "label", *match_flags)


def assert_no_secrets_in_folder(
    spark: SparkSession, folder: str, allowlist: Collection[str] = EXAMPLE_FILES
) -> None:
    """Scan a folder recursively and raise ``ChecksFailed`` on any finding. The error lists paths, never contents."""
    findings_df = materialize(
        find_secrets_in_files(list_files(spark, folder), allowlist)
    )
    if count := findings_df.count():
        reported_findings = findings_df.sort("file_path", "label").take(
            _MAX_REPORTED_FINDINGS
        )
        summary = "; ".join(
            f"{finding.label} in {finding.file_path}" for finding in reported_findings
        )
        raise ChecksFailed(
            f"Sensitive text found ({len(reported_findings)} of {count} findings): {summary}"
        )
