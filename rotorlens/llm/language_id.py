"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-versus-one voting among linear SVMs over hashed byte n-grams. The Spanish-versus-French classifier
is trained on those two languages only, so its weights focus on the features that distinguish them.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    row_number,
    when,
    xxhash64,
)

from rotorlens.llm.documents import sanitized_text
from rotorlens.llm.linear_svm import OneVersusOne, SparseVector, fit_svm
from rotorlens.llm.tasks import prepare_workers

UNDETERMINED = "und"

# Families of closely related languages, by ISO 639-1 code. Any other label is treated as its own family.
FAMILIES = {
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
    "Romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Uralic": ("et", "fi", "hu"),
    "Turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Austronesian": ("id", "jv", "ms", "su", "tl"),
}

# Maximum number of distinct training texts per language, sampled by text hash.
TEXTS_PER_LANGUAGE = 1_000

# A text on the decision boundary in both stages scores 0.25, so require some evidence beyond that.
MIN_SCORE = 0.3

# Bounds the size of the model, which is collected and broadcast. Each classifier takes 64 KiB.
_MAX_CLASSIFIERS = 4_096

_HASH_BITS = 14
_BIAS_INDEX = 2**_HASH_BITS
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_BYTES_PER_CHUNK = 2**16
_SNIPPET_WORDS = 6
_NON_LETTERS = (string.punctuation + string.digits).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


def ngram_vector(text: str) -> SparseVector:
    """Return the square-rooted relative frequencies of the full text's hashed 1- to 4-byte n-grams, plus a bias term."""
    normalized = (
        b" "
        + b" ".join(text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())
        + b"   "
    )
    windows = np.ndarray(len(normalized) - 3, "<u4", normalized, strides=(1,))
    counts = 0
    for start in range(0, len(windows), _BYTES_PER_CHUNK):
        hashes = (
            windows[start : start + _BYTES_PER_CHUNK].copy() & _NGRAM_MASKS
        ) * 0x9E3779B1
        counts = counts + np.bincount(
            (hashes >> (32 - _HASH_BITS)).ravel(), minlength=_BIAS_INDEX + 1
        )
    counts[_BIAS_INDEX] = len(windows)
    indices = np.flatnonzero(counts > 0)
    frequencies = counts[indices] / (len(_NGRAM_MASKS) * len(windows))
    return indices.astype(np.int32), np.sqrt(frequencies, dtype=np.float32)


def has_letter(text: Column) -> Column:
    """Return whether the text contains at least one Unicode letter."""
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over language families, and one classifier per family over its languages."""

    families: OneVersusOne
    members: dict[str, OneVersusOne]

    def identify(self, text: str | None) -> tuple[str, float]:
        """Return the text's language and a score from 0 to 1, the product of the two stages' confidences."""
        if text is None or not self.members:
            return UNDETERMINED, 0.0
        vector = ngram_vector(text)
        family, family_confidence = self.families.vote(vector)
        language, confidence = self.members[family].vote(vector)
        return language, family_confidence * confidence

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column of `lang` and `score` for each row's untruncated `text`. No other column is read.

        Null texts and texts without letters get `und` and 0, as do all texts if the model has no languages.
        """
        prepare_workers(spark)
        model_bc = spark.sparkContext.broadcast(self)
        result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})

        @arrow_udf("lang string, score double")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(
                    [model_bc.value.identify(text.as_py()) for text in texts],
                    result_type,
                )

        return identify(when(has_letter(sanitized_text()), sanitized_text()))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose text contains a letter and has a language score of at least `min_score`.

    Rows are returned unchanged. If the model has no languages, every text that contains a letter is kept.
    """
    if not model.members:
        return docs.where(has_letter(sanitized_text()))
    prediction = model.prediction(docs.sparkSession)
    return docs.where(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def train_language_model(
    docs: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on `text` and `lang`. Each SVM is fitted in one task, on at most `texts_per_language` texts per class.

    Rows without a label or a letter are ignored and duplicates count once. Empty input gives a model with no languages.
    """
    labelled = docs.select(col("lang").cast("string"), sanitized_text()).withColumn(
        "draw", xxhash64("text")
    )
    labelled = labelled.where(col("lang").isNotNull() & has_letter(col("text")))
    text_counts = dict(
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(_MAX_CLASSIFIERS + 2)
    )
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family = defaultdict(list)
    for language in sorted(text_counts):
        languages_by_family[family_by_language.get(language, language)].append(language)

    class_groups = [
        languages_by_family,
        *(
            {language: [language] for language in languages}
            for languages in languages_by_family.values()
        ),
    ]
    classifier_counts = [
        len(classes) * (len(classes) - 1) // 2 for classes in class_groups
    ]
    if sum(classifier_counts) > _MAX_CLASSIFIERS:
        raise ValueError(
            f"these labels need over {_MAX_CLASSIFIERS} machines; group more of them into families"
        )
    class_pairs = [
        pair for classes in class_groups for pair in combinations(classes.values(), 2)
    ]
    weights = np.zeros((_BIAS_INDEX + 1, len(class_pairs)), np.float32)
    if class_pairs:
        fitted = _fit_pairwise_classifiers(
            _sample_per_language(labelled, text_counts, texts_per_language),
            class_pairs,
            texts_per_language,
        ).toArrow()
        for pair, pair_weights in zip(fitted["duel"].to_pylist(), fitted["weights"]):
            weights[:, pair] = pair_weights.values.to_numpy()
    classifiers = [
        OneVersusOne(tuple(classes), group_weights.copy())
        for classes, group_weights in zip(
            class_groups, np.split(weights, np.cumsum(classifier_counts), axis=1)
        )
    ]
    return LanguageModel(
        classifiers[0], dict(zip(languages_by_family, classifiers[1:]))
    )


def _sample_per_language(
    labelled: DataFrame, text_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` distinct texts per language, with a `rank`. Only about that many are shuffled."""
    fractions = pa.table(
        {
            "lang": list(text_counts),
            "share": [
                1.5 * sample_size / max(count, 1) for count in text_counts.values()
            ],
        }
    )
    fractions = labelled.sparkSession.createDataFrame(fractions)
    sampled = labelled.join(broadcast(fractions), "lang").where(
        col("draw") / 2.0**64 + 0.5 <= col("share")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return (
        sampled.distinct()
        .select("lang", "text", rank.alias("rank"))
        .where(col("rank") <= sample_size)
    )


def _fit_pairwise_classifiers(
    sample: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    texts_per_class: int,
) -> DataFrame:
    """Fit `weights` for each class pair, indexed by `duel`. A family's text quota is split evenly among its languages."""
    assignments = [
        {
            "duel": pair_index,
            "lang": language,
            "sign": sign,
            "quota": max(texts_per_class // len(languages), 1),
        }
        for pair_index, pair in enumerate(class_pairs)
        for languages, sign in zip(pair, (1, -1))
        for language in languages
    ]
    assignments = sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    examples = sample.join(broadcast(assignments), "lang").where(
        col("rank") <= col("quota")
    )
    prepare_workers(sample.sparkSession)
    return examples.groupBy("duel").applyInArrow(
        _fit_binary_classifier, "duel long, weights array<float>"
    )


def _fit_binary_classifier(examples: pa.Table) -> pa.Table:
    """Fit an SVM on the full texts plus a snippet from the middle of each, so that short texts also get wide margins."""
    examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
    vectors = []
    for text in examples["text"].to_pylist():
        snippet = text[len(text) // 2 :].split(maxsplit=_SNIPPET_WORDS + 1)[
            1 : _SNIPPET_WORDS + 1
        ]
        vectors += [ngram_vector(text), ngram_vector(" ".join(snippet) or text)]
    weights = fit_svm(vectors, np.repeat(examples["sign"], 2), _BIAS_INDEX + 1)
    return pa.table(
        {"duel": examples["duel"][:1], "weights": [weights.astype(np.float32)]}
    )
