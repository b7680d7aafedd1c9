"""Compression-based text quality classifier.

One Zstandard dictionary is trained on texts labelled good and one on texts labelled bad. A text's raw score, or
evidence, is the difference between its two compressed sizes per byte of text. An isotonic calibration curve, fitted
on held-out labelled texts, maps the evidence to the probability of the good label.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from statistics import median
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    char_length,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from tillworks.llm.batches import make_text_kernel, sanitize_text, with_computed_columns
from tillworks.llm.sampling import bounded_sample
from tillworks.operators.dedup import first_per_key
from tillworks.operators.frames import materialize
from tillworks.operators.joins import semi_join

_COMPRESSION_LEVEL = 3
# Zstandard's default dictionary size.
_DICTIONARY_BYTES = 112_640
# Compress in blocks; otherwise matches against a text's own earlier content would outweigh either dictionary.
_BLOCK_BYTES = 512
# Smooth with this many pseudo-bytes of typical evidence, so a few unusual words don't dominate a short text's score.
_PRIOR_BYTES = 256
# One of this many folds is held out for calibration; the rest train the dictionaries.
_CALIBRATION_FOLDS = 3
_TILT = 1e-3

CalibrationCurve = tuple[tuple[float, float], ...]


@dataclass(frozen=True)
class CompressionClassifier:
    """Two size-bounded dictionaries and the (evidence, probability) points used to interpolate scores."""

    good_dictionary: bytes
    bad_dictionary: bytes
    curve: CalibrationCurve
    typical_evidence: float = 0.0

    def evidence(self, bytes_saved: int, size: int) -> float:
        return (bytes_saved + self.typical_evidence * _PRIOR_BYTES) / (
            size + _PRIOR_BYTES
        )


class _IsotonicBlock(NamedTuple):
    start: float
    end: float
    level: float
    weight: float


class _Scorer:
    """Scores texts, initializing its compressors lazily in each task."""

    def __init__(self, classifier: CompressionClassifier):
        self._classifier = classifier
        self._curve = np.array(classifier.curve).T

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        contents = self._classifier.good_dictionary, self._classifier.bad_dictionary
        dictionaries = map(zstandard.ZstdCompressionDict, contents)
        return [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL, dictionary, write_dict_id=False
            )
            for dictionary in dictionaries
        ]

    def __call__(self, text: str) -> tuple[int, float]:
        data = text.encode()
        blocks = [
            data[start : start + _BLOCK_BYTES]
            for start in range(0, len(data), _BLOCK_BYTES)
        ]
        good_size, bad_size = (
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in self._compressors
        )
        evidence = self._classifier.evidence(bad_size - good_size, len(data))
        return bad_size - good_size, float(np.interp(evidence, *self._curve))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    texts_per_label: int = 3000,
    passage_chars: int = 2048,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> CompressionClassifier:
    """Train a classifier on at most ``texts_per_label`` documents for each label, 1 (good) and 0 (bad).

    Dictionaries are trained on one passage of at most ``passage_chars`` per text, which bounds the data collected to
    the driver. Calibration uses full texts and the class proportions of all labelled documents. Other label values,
    null labels and labels with no matching document are ignored. With only one class, every text scores the smoothed
    prior of the good label; with no labels, every text scores 0.5.
    """
    texts_df = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    labelled_df = labels.select(
        col(id_column).alias("id"), col(label_column).try_cast("int").alias("label")
    )
    labelled_df = semi_join(
        labelled_df.filter(col("label").isin(0, 1)), texts_df.select("id")
    )
    sampled_labels_df = bounded_sample(labelled_df, texts_per_label, "id", per="label")
    sample_df = materialize(
        first_per_key(
            texts_df.join(broadcast(sampled_labels_df), "id"), ["id"], ["label", "text"]
        )
    )
    population_counts = dict(
        sample_df.select("label", "population").distinct().collect()
    )
    prior = (population_counts.get(1, 0) + 1) / (sum(population_counts.values()) + 2)

    # Split on the text hash so duplicate texts cannot leak between the training and calibration sets.
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    start = (
        pmod(F.hash("text"), greatest(char_length("text") - passage_chars + 1, lit(1)))
        + 1
    )
    passages = (
        sample_df.filter(~is_holdout)
        .select("label", substring("text", start, passage_chars))
        .distinct()
        .collect()
    )
    good_passages, bad_passages = (
        [passage for label, passage in passages if label == target] for target in (1, 0)
    )
    classifier = CompressionClassifier(
        _build_dictionary(good_passages),
        _build_dictionary(bad_passages),
        curve=((0.0, prior),),
    )

    holdout = score_texts(sample_df.filter(is_holdout), classifier)
    holdout = holdout.select("bytes_saved", octet_length("text"), "label").collect()
    if not (
        good_passages and bad_passages and len({row.label for row in holdout}) == 2
    ):
        return classifier
    classifier = replace(
        classifier,
        typical_evidence=median(
            bytes_saved / max(size, 1) for bytes_saved, size, _ in holdout
        ),
    )
    points = sorted(
        (classifier.evidence(bytes_saved, size), label)
        for bytes_saved, size, label in holdout
    )
    return replace(classifier, curve=_fit_isotonic_curve(points, population_counts))


def score_texts(
    docs: DataFrame, classifier: CompressionClassifier, text_column: str = "text"
) -> DataFrame:
    """Add ``bytes_saved`` by the good dictionary relative to the bad one, and ``score``, the good label's probability.

    Null and empty texts provide no evidence and get the score of a typical text. Long texts are not truncated.
    Duplicate rows are preserved and existing output columns are overwritten. Does not shuffle.
    """
    scorer = make_text_kernel(_Scorer(classifier))
    return with_computed_columns(
        docs, sanitize_text(text_column), "bytes_saved long, score double", scorer
    )


def _build_dictionary(passages: Sequence[str]) -> bytes:
    sorted_passages = sorted(passage.encode() for passage in passages)
    samples = [
        sorted_passages[i]
        for i in np.random.default_rng(0).permutation(len(sorted_passages))
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to a raw content dictionary.
        return b"\n".join(samples)[:_DICTIONARY_BYTES]


def _fit_isotonic_curve(
    points: Sequence[tuple[float, int]], population_counts: Mapping[int, int]
) -> CalibrationCurve:
    """Fit an isotonic regression of label on evidence. ``points`` must be sorted in ascending order.

    Each point is weighted by the inverse of its label's sampling rate. As in Platt scaling, labels are smoothed based
    on sample size, so no score is exactly 0 or 1. A small slope is added to flat segments to preserve the ranking.
    """
    sample_counts = Counter(label for _, label in points)
    smoothed_labels = {1: 1 - 1 / (sample_counts[1] + 2), 0: 1 / (sample_counts[0] + 2)}
    blocks: list[_IsotonicBlock] = []
    for evidence, label in points:
        block = _IsotonicBlock(
            evidence,
            evidence,
            smoothed_labels[label],
            population_counts[label] / sample_counts[label],
        )
        while blocks and (
            blocks[-1].level >= block.level - 1e-12 or blocks[-1].end == block.start
        ):
            previous = blocks.pop()
            weight = previous.weight + block.weight
            level = (
                previous.level * previous.weight + block.level * block.weight
            ) / weight
            block = _IsotonicBlock(previous.start, block.end, level, weight)
        blocks.append(block)
    knots = sorted(
        {
            (evidence, block.level)
            for block in blocks
            for evidence in (block.start, block.end)
        }
    )
    return tuple(
        (x, (1 - _TILT) * level + _TILT * i / len(knots))
        for i, (x, level) in enumerate(knots)
    )
