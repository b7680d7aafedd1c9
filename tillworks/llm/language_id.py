"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams of the full text. Each
family's SVMs are trained only on its own languages, so they learn the features that separate closely related
languages, and a text is evaluated against only one family's SVMs.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    char_length,
    col,
    explode,
    substring,
    xxhash64,
)

from tillworks.llm.batches import (
    make_text_kernel,
    release_freed_memory,
    sanitize_text,
    with_computed_columns,
)
from tillworks.llm.sampling import bounded_sample
from tillworks.llm.svm import OneVersusOne, SparseFeatures, fit_svm
from tillworks.operators.frames import materialize, create_local_df

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "uz"),
}

NUM_FEATURES = 1 << 16
# At 256 KB per SVM, this caps the model sent to the executors at 256 MB.
MAX_MACHINES = 1024

_MAX_NGRAM_LENGTH = 4
# N-grams use about 50x the memory of their text, so long texts are processed in blocks.
_BLOCK_BYTES = 1 << 15
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)
# Each training text is augmented with an excerpt of this length, so the SVMs learn to classify very short texts.
_EXCERPT_CHARS = 32


@dataclass(frozen=True)
class LanguageModel:
    families: OneVersusOne
    languages_by_family: Mapping[str, OneVersusOne]

    @property
    def languages(self) -> list[str]:
        return sorted(
            name
            for family in self.languages_by_family.values()
            for name in family.classes
        )

    def identify(self, text: str) -> tuple[str, str, float]:
        """Return the predicted family, the predicted language and the product of their probabilities."""
        if not self.languages_by_family or not any(map(str.isalpha, text)):
            return UNDETERMINED, UNDETERMINED, 0.0
        vector = ngram_vector(text)
        family, family_prob = self.families.decide(vector)
        language, language_prob = self.languages_by_family[family].decide(vector)
        return family, language, family_prob * language_prob


def ngram_vector(text: str) -> SparseFeatures:
    """Return the square roots of a text's relative hashed n-gram frequencies as a sparse vector.

    The square root gives the vector unit length and keeps frequent words from dominating.
    """
    data = _normalize_text_bytes(text)
    if len(data) <= _BLOCK_BYTES:
        indices, counts = np.unique(_block_features(data, 0), return_counts=True)
    else:
        blocks = (
            _block_features(data, start) for start in range(0, len(data), _BLOCK_BYTES)
        )
        totals = sum(
            np.bincount(features, minlength=NUM_FEATURES) for features in blocks
        )
        indices = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return indices.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


def train_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    texts_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> LanguageModel:
    """Train on at most ``texts_per_language`` texts per label, fitting each SVM as a separate group on the cluster.

    Rows with a null label or no letters are ignored. If no rows remain, the model has no languages.
    Raises ``ValueError`` if the labels need more than ``MAX_MACHINES`` SVMs; group them into families to avoid this.
    """
    labelled_df = docs.select(
        col(id_column), col(label_column).cast("string"), sanitize_text(text_column)
    )
    sample_df = bounded_sample(
        labelled_df.toDF("id", "language", "text"),
        texts_per_language,
        "id",
        per="language",
    )
    excerpt = substring("text", (char_length("text") / 2).cast("int"), _EXCERPT_CHARS)
    texts_df = sample_df.select(
        "language", explode(array("text", excerpt)).alias("text")
    )
    texts_df = (
        texts_df.filter(col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn("order", xxhash64("text"))
    )
    schema = "places array<int>, values array<float>"
    examples = materialize(
        with_computed_columns(
            texts_df, col("text"), schema, make_text_kernel(ngram_vector)
        ).drop("text")
    )

    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    members: dict[str, list[str]] = {}
    # n languages need at least n - 1 SVMs, so collecting this many is enough to detect that the limit is exceeded.
    for (language,) in sorted(
        examples.select("language").distinct().limit(MAX_MACHINES + 2).collect()
    ):
        members.setdefault(family_by_language.get(language, language), []).append(
            language
        )
    class_maps = [
        members,
        *({language: [language] for language in family} for family in members.values()),
    ]
    family_model, *language_models = _train_one_vs_one_models(examples, class_maps)
    return LanguageModel(family_model, dict(zip(members, language_models, strict=True)))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``family_pred``, ``lang_pred`` and a ``score`` between 0 and 1, based only on the text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Long texts are not truncated, and exact ties resolve to the earlier class name. Duplicate rows are preserved and
    existing output columns are overwritten. Does not shuffle.
    """
    schema = "family_pred string, lang_pred string, score double"
    return with_computed_columns(
        docs, sanitize_text(text_column), schema, make_text_kernel(model.identify)
    )


def _normalize_text_bytes(text: str) -> np.ndarray:
    """Return a text's lowercased words as bytes, with a single space before, between and after them."""
    data = np.frombuffer(
        b" %b " % text.lower().encode().translate(_LETTERS_ONLY), np.uint8
    )
    is_letter = data != ord(" ")
    return data[np.append(True, is_letter[1:] | is_letter[:-1])]


def _block_features(data: np.ndarray, start: int) -> np.ndarray:
    """Return the feature index of each n-gram that begins in the block at ``start``, even if it ends in the next."""
    block = data[start : start + _BLOCK_BYTES + _MAX_NGRAM_LENGTH - 1]
    hashes = np.zeros(len(block) + 1, np.uint32)
    features = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + block[offset:]) * np.uint32(0x9E3779B1)
        features.append(hashes[:_BLOCK_BYTES] // np.uint32(2**32 // NUM_FEATURES))
    return np.concatenate(features)


def _train_one_vs_one_models(
    examples: DataFrame, class_maps: Sequence[Mapping[str, Sequence[str]]]
) -> list[OneVersusOne]:
    """Train a one-vs-one model for each class-to-languages mapping in ``class_maps``, all in a single job."""
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    if len(class_pairs) > MAX_MACHINES:
        raise ValueError(
            f"These languages need more than {MAX_MACHINES} machines; group them into families"
        )
    assignments = [
        (svm_id, language, sign)
        for svm_id, pair in enumerate(class_pairs)
        for sign, class_languages in zip((1, -1), pair, strict=True)
        for language in class_languages
    ]
    assignments = create_local_df(
        examples.sparkSession, assignments, "machine int, language string, sign int"
    )
    examples_by_svm = examples.join(broadcast(assignments), "language").groupBy(
        "machine"
    )
    fitted = (
        examples_by_svm.applyInArrow(
            _fit_binary_svm, "machine int, weights array<float>"
        )
        .toArrow()
        .sort_by("machine")
    )
    weights = (
        fitted["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    end_offsets = np.cumsum(
        [len(class_map) * (len(class_map) - 1) // 2 for class_map in class_maps]
    )
    return [
        OneVersusOne(tuple(class_map), model_weights)
        for class_map, model_weights in zip(
            class_maps, np.split(weights, end_offsets[:-1])
        )
    ]


def _fit_binary_svm(examples: pa.Table) -> pa.Table:
    release_freed_memory()
    indices, values = (
        [entry.values.to_numpy() for entry in examples[name]]
        for name in ("places", "values")
    )
    signs = examples["sign"].to_numpy()
    order = np.lexsort((signs, examples["order"].to_numpy()))
    weights = fit_svm(
        [(indices[i], values[i]) for i in order], signs[order].tolist(), NUM_FEATURES
    )
    return pa.table({"machine": examples["machine"][:1], "weights": [weights]})
