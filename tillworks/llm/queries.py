"""Queries that run each operator with production settings on ``documents``, ``labels``, ``embeddings`` and ``pages``.

Large outputs such as token ids and spans are reported as digests; call the operators directly for the full values.
Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from tillworks.llm import quality_rules
from tillworks.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from tillworks.llm.compression_classifier import score_texts, train_classifier
from tillworks.llm.language_id import identify_languages, train_language_model
from tillworks.llm.near_duplicates import near_duplicate_groups
from tillworks.llm.neighbours import nearest_neighbours
from tillworks.llm.packing import tokenize_and_chunk, pack_chunks
from tillworks.llm.secret_scan import BASE_KINDS, find_secrets
from tillworks.llm.token_counts import count_tokens
from tillworks.llm.warc.pages import archive_pages, archived_pages
from tillworks.session import scratch_path

CONTEXT_TOKENS = 4096
END_TOKEN = 1
MIN_QUALITY_SCORE = 0.3

COUNTING_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    if not (base_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in the environment variable TOKENIZER_DIR"
        )
    return os.path.join(base_dir, name)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(COUNTING_MODEL, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules.

    The base rules are evaluated from the counts, so the style rule cascade runs only for documents that pass them.
    """
    evaluated_df = quality_rules.apply_rules(
        read_table(spark, data_dir, "documents"), quality_rules.STYLE_RULES
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = quality_rules.is_too_short(n_words) | quality_rules.is_repetitive(
        n_repeat_words, n_words
    )
    return quality_rules.add_text_metrics(evaluated_df).select(
        "doc_id",
        n_words,
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        n_repeat_words,
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, excluding self-matches."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % 20 == 0), count=20
    )
    return neighbours_df.withColumnRenamed("neighbour_id", "vec_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = train_language_model(docs_df.filter(~col("held_out")))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of the labels for evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    classifier = train_classifier(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_texts(docs_df, classifier).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    vocabulary = ByteBpe.from_ranks(get_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary, offsets=False
    )
    return decode_ids(encoded_df.select("doc_id", "ids"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch directory, deduplicating payloads, and read the records back."""
    archive_dir = scratch_path(spark, "archive")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return archived_pages(spark, archive_dir)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequence and offset of each document chunk, with a checksum of its token ids."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks_df = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        CONTEXT_TOKENS,
        END_TOKEN,
    )
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and the spans of all kinds."""

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*names))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    base_kind_names = [kind.name for kind in BASE_KINDS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in base_kind_names
        ),
        sha2(format_spans(filter_by_kind(*base_kind_names)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
