"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing ``documents`` and ``labels``, and
processes the full output of the previous stage. Every stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, char_length, col, inline, struct, when

from tillworks.llm.compression_classifier import score_texts, train_classifier
from tillworks.llm.language_id import identify_languages, train_language_model
from tillworks.llm.near_duplicates import drop_near_duplicates
from tillworks.llm.packing import tokenize_and_chunk, pack_chunks
from tillworks.llm.queries import (
    CONTEXT_TOKENS,
    END_TOKEN,
    MIN_QUALITY_SCORE,
    PACKING_TOKENIZER,
    read_table,
    get_tokenizer_path,
)
from tillworks.llm.secret_scan import redact_secrets
from tillworks.operators.frames import materialize

# For reference, a text scores 0.25 when both the family and the language predictions are 50/50.
MIN_LANGUAGE_SCORE = 0.4


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a compression classifier trained on their labels. Keep all if there are no labels."""
    classifier = train_classifier(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_texts(_pack_row_struct(docs), classifier)
        .filter(col("score") >= MIN_QUALITY_SCORE)
        .select("document.*")
    )


def drop_unidentified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on ``lang`` and drop low-confidence documents. Keep all if it learns no languages."""
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return (
        identify_languages(_pack_row_struct(docs), model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select("document.*")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. Documents without secrets are unchanged."""
    document, text = col("document"), col("text")
    redacted = document.withField("text", text).withField(
        "n_chars", char_length(text).cast("long")
    )
    result = when(text != document["text"], redacted).otherwise(document)
    return redact_secrets(_pack_row_struct(docs)).select(inline(array(result)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents, returning one row per chunk with its token IDs, sequence ID and offset."""
    chunks_df = tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER), CONTEXT_TOKENS, END_TOKEN
    )
    return pack_chunks(chunks_df, CONTEXT_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("language_id", drop_unidentified_languages),
    ("minhash_near_dedup", drop_duplicates),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so columns added by an operator cannot overwrite the originals."""
    return docs.select(struct("*").alias("document"), "text")
