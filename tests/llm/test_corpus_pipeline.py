import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import read_sample_table
from tillworks.llm.queries import read_table
from tillworks.llm.secret_scan import ALL_KINDS, SecretScanner
from tillworks.operators.frames import materialize


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    texts_by_stage = [dict(docs.select("doc_id", "text").collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, sample_dir))
        assert docs.schema == input_df.schema
        texts_by_stage.append(dict(docs.select("doc_id", "text").collect()))
    raw, quality_filtered, language_filtered, deduplicated, redacted = texts_by_stage

    labels = read_sample_table(sample_dir, "labels").to_pandas()
    retention_rate = (
        labels.doc_id.isin(list(quality_filtered)).groupby(labels.quality).mean()
    )
    assert retention_rate[1] >= 0.98 and retention_rate[0] <= 0.3
    assert len(language_filtered) >= 0.99 * len(quality_filtered)
    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        < len(set(language_filtered.values()))
    )

    scanner = SecretScanner(ALL_KINDS)
    ids_with_secrets = {
        doc_id for doc_id, text in deduplicated.items() if scanner.findings(text)
    }
    assert ids_with_secrets and ids_with_secrets == {
        doc_id for doc_id in deduplicated if redacted[doc_id] != raw[doc_id]
    }
    assert (
        not any(map(scanner.findings, redacted.values()))
        and docs.where("n_chars != length(text)").isEmpty()
    )
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, sample_dir).collect()
    } == set(redacted)


def test_drops_texts_with_unidentified_language(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    no_language_df = spark.createDataFrame(
        pa.table({"doc_id": [-1, -2, -3], "text": [None, "", "12 34 !"]})
    )
    combined_df = docs.unionByName(no_language_df, allowMissingColumns=True)
    assert (
        corpus_pipeline.drop_unidentified_languages(spark, combined_df, sample_dir)
        .where("doc_id < 0")
        .isEmpty()
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, side_by_side, odd_corpus, empty_corpus, is_empty
):
    chunks_df = side_by_side(
        lambda is_empty: corpus_pipeline.run(
            spark, empty_corpus if is_empty else odd_corpus
        )
    )
    assert chunks_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert chunks_df.isEmpty() == is_empty
