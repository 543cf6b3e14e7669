"""Classify document quality with regularized quadratic discriminant analysis over text features.

Each class is modeled as a Gaussian. Its covariance is shrunk toward the pooled covariance and then toward a diagonal
matrix, following Friedman, "Regularized Discriminant Analysis" (1989). Spark aggregates the moments over all labeled
rows, so the model is only a few small matrices regardless of corpus size.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsnap.llm.batches import to_code_points, map_values
from ratingsnap.llm.documents import TEXT
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate
from ratingsnap.workspace import materialize_as_table

THRESHOLD = 0.3
POOLING = 0.1
SHRINKAGE = 0.1

# Hold out one in five ids from training for evaluation.
HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, true)"

FEATURE_NAMES = (
    "length",
    "word_length",
    "symbols",
    "capitals",
    "digits",
    "punctuation",
    "short_words",
    "repeated_words",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
)

_CHARACTER_CLASS_PATTERNS = {
    "plain": r"[\p{L}\p{M}\s]+",
    "capital": r"\p{Lu}+",
    "digit": r"\p{N}+",
    "punctuation": r"[\p{Terminal_Punctuation}\p{Quotation_Mark}\p{Pd}()]+",
}
_MIN_VARIANCE = 1e-4


def _build_character_class_lookup() -> np.ndarray:
    """Map each BMP code point to its 1-based index in ``_CHARACTER_CLASS_PATTERNS``, or 0 (symbol) if unmatched."""
    bmp_chars = "".join(map(chr, range(1 << 16)))
    lookup = np.zeros(1 << 16, np.uint8)
    for class_id, pattern in enumerate(_CHARACTER_CLASS_PATTERNS.values(), 1):
        for match in regex.finditer(pattern, bmp_chars):
            lookup[match.start() : match.end()] = class_id
    return lookup


_CHARACTER_CLASS_LOOKUP = _build_character_class_lookup()


def text_statistics(text: str) -> np.ndarray:
    """Compute the features in ``FEATURE_NAMES`` over the full text.

    Sizes are log-transformed and ratios are arcsine-square-root-transformed to make them more Gaussian.
    """
    char_classes = _CHARACTER_CLASS_LOOKUP.take(to_code_points(text), mode="clip")
    symbols, _, capitals, digits, punctuation = np.bincount(
        char_classes, minlength=1 + len(_CHARACTER_CLASS_PATTERNS)
    ).tolist()
    words, lines = text.split(), text.split("\n")
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    char_counts = [symbols, capitals, digits, punctuation]
    word_counts = [
        np.count_nonzero(word_lengths <= 3),
        len(words) - len(set(words)),
        sum(map(operator.eq, words, words[1:])),
        len(words[1:]) - len(set(zip(words, words[1:]))),
    ]
    duplicate_line_chars = sum(map(len, lines)) - sum(map(len, set(lines)))
    n_characters = len(text) + 1
    n_words = len(words) + 1
    ratios = [
        *(n / n_characters for n in char_counts),
        *(n / n_words for n in word_counts),
    ]
    sizes = [len(text), word_lengths.sum() / n_words]
    return np.concatenate(
        [
            np.log1p(sizes),
            np.arcsin(np.sqrt([*ratios, duplicate_line_chars / n_characters])),
        ]
    )


@dataclass(frozen=True)
class Moments:
    """The row count, mean and covariance of one class."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


class Gaussian:
    """A multivariate normal density that caches the inverse Cholesky factor of its covariance to whiten inputs."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray):
        cholesky_factor = np.linalg.cholesky(covariance)
        self._mean = mean
        self._whitening = np.linalg.inv(cholesky_factor)
        self._half_log_determinant = np.log(np.diag(cholesky_factor)).sum()

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density at each point, up to a constant shared by all classes."""
        whitened = np.einsum("ij,nj->ni", self._whitening, points - self._mean)
        return -0.5 * np.square(whitened).sum(axis=1) - self._half_log_determinant


class QualityModel:
    """Predicts the probability of label 1. Falls back to the smoothed prior if either class has no training rows."""

    def __init__(
        self,
        negative: Moments,
        positive: Moments,
        pooling: float = POOLING,
        shrinkage: float = SHRINKAGE,
    ):
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        self._prior_log_odds = np.log((positive.count + 1) / (negative.count + 1))
        self._classes: Sequence[Gaussian] = ()
        if negative.count and positive.count:
            positive_rate = positive.count / (negative.count + positive.count)
            pooled = (
                positive_rate * positive.covariance
                + (1 - positive_rate) * negative.covariance
            )
            variances = (
                np.diag(pooled)
                + positive_rate
                * (1 - positive_rate)
                * np.square(positive.mean - negative.mean)
                + _MIN_VARIANCE
            )
            blended = (
                (moments.mean, (1 - pooling) * moments.covariance + pooling * pooled)
                for moments in (negative, positive)
            )
            self._classes = [
                Gaussian(
                    mean, (1 - shrinkage) * covariance + shrinkage * np.diag(variances)
                )
                for mean, covariance in blended
            ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a feature matrix."""
        log_odds = np.full(len(features), self._prior_log_odds)
        for sign, gaussian in zip((-1, 1), self._classes):
            log_odds += sign * gaussian.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column) -> Column:
        """Score a column of feature vectors."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(
                    batch.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
                )
            )

        return F.arrow_udf(score_batch, "double")(features)


def fit(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Train on all ``(doc_id, statistics)`` rows that have a ``quality`` label and are not held out.

    Labels other than 0 and 1 are ignored, as are ids with conflicting labels.
    """
    train_labels = labels.select("doc_id", "quality").filter(
        f"quality IN (0, 1) AND NOT {HELD_OUT}"
    )
    doc_labels = aggregate(
        train_labels,
        ["doc_id"],
        "int(min(quality)) AS label",
        "min(quality) = max(quality) AS agreed",
    )
    examples = skew_join(features, doc_labels.filter("agreed"), ["doc_id"])

    n_features = len(FEATURE_NAMES)
    pairs = list(combinations_with_replacement(range(n_features), 2))
    means = ", ".join(f"avg(statistics[{i}])" for i in range(n_features))
    products = ", ".join(f"avg(statistics[{i}] * statistics[{j}])" for i, j in pairs)
    class_stats = aggregate(
        examples, ["label"], "count(*)", f"array({means})", f"array({products})"
    )
    class_moments = [
        Moments(0, np.zeros(n_features), np.zeros((n_features, n_features)))
    ] * 2
    for label, count, mean, mean_products in class_stats.collect():
        second_moment = np.zeros((n_features, n_features))
        second_moment[np.triu_indices(n_features)] = second_moment.T[
            np.triu_indices(n_features)
        ] = mean_products
        class_moments[label] = Moments(
            count, np.array(mean), second_moment - np.outer(mean, mean)
        )
    return QualityModel(*class_moments, pooling, shrinkage)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and its text features as ``statistics``."""
    return docs.select("doc_id", _features_column().alias("statistics"))


def score_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Fit a model and return each input row's ``doc_id``, ``held_out``, ``score`` in [0, 1] and ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``threshold``. A score depends only on the full text, so identical texts
    get identical scores. Null text is scored as empty text, and rows with a null id are held out. Other columns are
    ignored, and empty input produces empty output.
    """
    features = materialize_as_table(extract_features(docs))
    score = fit(features, labels).score(F.col("statistics"))
    scored = features.select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, as in :func:`score_documents`, preserving all columns."""
    return docs.filter(model.score(_features_column()) >= threshold)


def _features_column() -> Column:
    return map_values(F.expr(TEXT), text_statistics, "array<double>")
