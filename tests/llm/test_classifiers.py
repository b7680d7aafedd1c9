"""Tests for the language ID and quality classifiers, evaluated on held-out texts."""

import numpy as np
import pytest

from tests.llm.corpus import column, documents, generate_text
from tillworks.llm import language_id
from tillworks.llm.compression_classifier import score_texts, train_classifier
from tillworks.llm.language_id import identify_languages, train_language_model
from tillworks.llm.queries import document_languages, quality_scores, read_table
from tillworks.llm.svm import OneVersusOne, fit_svm
from tillworks.operators.frames import create_local_df

# Synthetic languages: two closely related ones and one with no known family.
SYLLABLES = {
    "da": "ska ren li ve ej øj",
    "nb": "ska ren li ve ei øy",
    "xx": "ши ро ка ту",
}


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = predictions_df.where("held_out").toPandas()
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert held_out.score.between(0, 1).all() and held_out.score.median() > 0.9


def test_distinguishes_related_languages_within_family(spark, monkeypatch):
    rows = [
        (seed, lang, generate_text(40, seed, SYLLABLES[lang]))
        for seed, lang in enumerate(list(SYLLABLES) * 30)
    ]
    rows += [(-1, None, "unlabelled"), (-2, "zz", "123"), (-3, "zz", None)]
    train_df = create_local_df(spark, rows, "doc_id long, lang string, text string")
    model = train_language_model(train_df, texts_per_language=20)
    families = {
        family: classifier.classes
        for family, classifier in model.languages_by_family.items()
    }
    assert families == {"Germanic": ("da", "nb"), "xx": ("xx",)}

    texts = [generate_text(10, 999, syllables) for syllables in SYLLABLES.values()] + [
        None,
        "",
        "12 🙂 .",
    ]
    predictions = sorted(identify_languages(documents(spark, texts), model).collect())
    assert [row.lang_pred for row in predictions] == [
        "da",
        "nb",
        "xx",
        "und",
        "und",
        "und",
    ]
    assert [row.score > 0.5 for row in predictions] == [True] * 3 + [False] * 3

    monkeypatch.setattr(language_id, "MAX_MACHINES", 1)
    with pytest.raises(ValueError, match="machines"):
        train_language_model(train_df)


@pytest.mark.parametrize("block_bytes", [1, 2, 3, 7, 100])
def test_ngram_vector_is_independent_of_block_size(monkeypatch, block_bytes):
    text = f" 1 {generate_text(200, 1, SYLLABLES['da'])}, Ши!  x"
    expected = language_id.ngram_vector(text)
    monkeypatch.setattr(language_id, "_BLOCK_BYTES", block_bytes)
    assert np.array_equal(language_id.ngram_vector(text), expected)


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 4))
    labels = np.where(features[:, 0] + rng.normal(size=60) > 0, 1, -1)
    weights = fit_svm(
        [(np.arange(4), vector) for vector in features],
        labels,
        4,
        cost=1,
        tolerance=1e-6,
    )
    gradient = (
        weights
        - 2 * (np.maximum(1 - labels * (features @ weights), 0) * labels) @ features
    )
    assert np.abs(gradient).max() < 1e-3


def test_one_versus_one_breaks_ties_by_class_order():
    assert OneVersusOne(("a", "b", "c"), np.zeros((3, 1))).decide(
        (np.array([0]), np.array([1.0]))
    ) == ("a", 0.5)


def test_held_out_quality_predictions_are_accurate_and_calibrated(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert (held_out.predicted == held_out.quality).mean() >= 0.93
    assert held_out.predicted[held_out.quality == 1].mean() >= 0.98
    assert (
        (held_out.score - held_out.quality) ** 2
    ).mean() < held_out.quality.var() / 2


def test_classifier_is_independent_of_partitioning(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classifier = train_classifier(docs, labels, texts_per_label=50)
    assert classifier == train_classifier(
        docs.repartition(5), labels.repartition(3), texts_per_label=50
    )
    assert len(classifier.curve) > 1 and (np.diff(classifier.curve, axis=0) > 0).all()


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.5), ([(0, 1), (1, 1), (2, None), (9, 0)], 0.75)]
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, share
):
    docs = documents(spark, [generate_text(50, 1), "", None])
    classifier = train_classifier(
        docs, create_local_df(spark, labels, "doc_id long, quality int")
    )
    assert column(score_texts(docs, classifier), "score") == pytest.approx([share] * 3)
