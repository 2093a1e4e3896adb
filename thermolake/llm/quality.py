"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989).

Each document is represented by twelve character, word and repetition features, none of which
needs a vocabulary. Good and bad documents are each modelled as a Gaussian over these features, and
the score is the posterior probability of the good class.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.functions.columns import ColumnOrName
from thermolake.llm import arrays
from thermolake.llm.texts import TextBuffer, map_text_chunks

# Groups of ASCII characters. The fraction of a text that falls in each group is a feature.
CHARACTER_GROUPS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}

FEATURE_NAMES = (
    "length",
    "word_length",
    *CHARACTER_GROUPS,
    "repeated_words",
    "stutters",
    "repeated_phrases",
    "commonest_word",
)

# Smooth the ratios of short texts by treating each text as having this many extra ordinary words.
_PADDING_WORDS = 10
_BYTES_PER_WORD = 6

# Prevents a feature that is constant in the training data from dominating the score.
_MIN_VARIANCE = 1e-4

_HASH_BITS = 40


class Moments(NamedTuple):
    """Sample count, feature mean and feature covariance of one class."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Gaussian:
    """Weighted Gaussian density of one class. The Cholesky factor is inverted once, at fit time."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_peak: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, weight: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            math.log(weight) - np.log(np.diag(factor)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,kj->ik", features - self.mean, self.inverse_factor)
        return self.log_peak - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with one Gaussian per class, or None for a class with no examples."""

    good: Gaussian | None
    bad: Gaussian | None

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return a quality score from 0 (bad) to 1 (good). Null is scored as an empty text.

        A model trained without bad examples always returns 1, and one trained only on them 0.
        """
        return map_text_chunks(self._scores, text, "DOUBLE")

    def only_good(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, keeping all columns."""
        return documents.where(self.score() >= threshold)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        if self.good is None or self.bad is None:
            return np.full(len(texts), float(self.bad is None))
        features = extract_features(texts)
        bad_log_odds = self.bad.log_density(features) - self.good.log_density(features)
        return np.exp(-np.logaddexp(0, bad_log_odds))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.02,
) -> QualityModel:
    """Fit a model on all documents whose ``doc_id`` has a ``quality`` of 1 or 0 in ``labels``.

    Each class's covariance is shrunk by ``pooling`` towards the mean of the two, and then by
    ``shrinkage`` towards its own diagonal. Other label values, null labels and null ids are
    ignored. Labels are deduplicated, but duplicate documents count once per occurrence.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    return build_regularised_model(
        _compute_class_moments(documents, labels), pooling, shrinkage
    )


def build_regularised_model(
    class_moments: dict[int, Moments], pooling: float, shrinkage: float
) -> QualityModel:
    """Build a regularised model from the moments of labels 1 (good) and 0 (bad)."""
    pooled = sum(
        moments.covariance / len(class_moments) for moments in class_moments.values()
    )
    gaussians = {}
    for label, (count, mean, covariance) in class_moments.items():
        blended = (1 - pooling) * covariance + pooling * pooled
        variances = np.diag(shrinkage * np.diag(blended) + _MIN_VARIANCE)
        gaussians[label] = Gaussian.of(
            mean, (1 - shrinkage) * blended + variances, count
        )
    return QualityModel(gaussians.get(1), gaussians.get(0))


def extract_features(strings: pa.Array) -> np.ndarray:
    """Return one feature vector per text, in :data:`FEATURE_NAMES` order.

    To make them roughly normal, lengths are log-transformed and ratios get an arcsine square root.
    """
    texts = TextBuffer.of(strings)
    words = TextBuffer.lower_case(strings).words()
    padded_words = words.counts + _PADDING_WORDS
    padded_bytes = np.diff(texts.offsets) + _PADDING_WORDS * _BYTES_PER_WORD
    word_bytes = arrays.sums(words.sizes, words.offsets) + _PADDING_WORDS * (
        _BYTES_PER_WORD - 1
    )
    ratios = np.hstack(
        [
            _count_character_groups(texts) / padded_bytes[:, None],
            _count_repetitions(words.hashes(), words.offsets) / padded_words[:, None],
        ]
    )
    log_lengths = np.log([padded_words, word_bytes / padded_words]).T
    return np.hstack([log_lengths, np.arcsin(np.sqrt(ratios))])


def _count_character_groups(texts: TextBuffer) -> np.ndarray:
    byte_to_group = bytearray(256)
    for group, characters in enumerate(CHARACTER_GROUPS.values(), 1):
        for code in characters.encode():
            byte_to_group[code] = group
    groups = np.frombuffer(texts.data.tobytes().translate(byte_to_group), np.uint8)
    positions = (
        np.flatnonzero(groups == group + 1) for group in range(len(CHARACTER_GROUPS))
    )
    return np.column_stack(
        [np.diff(np.searchsorted(pos, texts.offsets)) for pos in positions]
    )


def _count_repetitions(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count, per text, repeats of any word, the previous word, trigrams and the commonest word."""
    text_ids = arrays.offsets_to_segment_ids(offsets)
    num_texts = len(offsets) - 1

    def count_repeats(
        values: np.ndarray, row_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        truncated_hashes = (values >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        keys, counts = arrays.count_values(row_ids << _HASH_BITS | truncated_hashes)
        return counts - 1, np.searchsorted(keys, np.arange(num_texts + 1) << _HASH_BITS)

    is_consecutive_repeat = (hashes[1:] == hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    trigrams = (
        hashes[:-2] * arrays.GOLDEN_GAMMA + hashes[1:-1]
    ) * arrays.GOLDEN_GAMMA + hashes[2:]
    in_same_text = text_ids[:-2] == text_ids[2:]
    word_repeats = count_repeats(hashes, text_ids)
    return np.column_stack(
        [
            arrays.sums(*word_repeats),
            np.bincount(text_ids[1:][is_consecutive_repeat], minlength=num_texts),
            arrays.sums(
                *count_repeats(trigrams[in_same_text], text_ids[2:][in_same_text])
            ),
            arrays.reduce_segments(np.maximum, *word_repeats),
        ]
    )


def _compute_class_moments(
    documents: DataFrame, labels: DataFrame
) -> dict[int, Moments]:
    """Aggregate moments per label. Features are extracted before the join, so no text is shuffled."""
    num_features = len(FEATURE_NAMES)

    def to_feature_lists(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(
            extract_features(texts).ravel(), num_features * np.arange(len(texts) + 1)
        )

    features = documents.select(
        "doc_id", map_text_chunks(to_feature_lists, "text", "ARRAY<DOUBLE>").alias("x")
    )
    valid_labels = (
        labels.select("doc_id", "quality").where("quality IN (0, 1)").distinct()
    )
    upper_indices = np.triu_indices(num_features)
    sums_sql = ", ".join(f"sum(x[{i}])" for i in range(num_features))
    products_sql = ", ".join(f"sum(x[{i}] * x[{j}])" for i, j in zip(*upper_indices))
    totals = features.join(valid_labels, "doc_id").groupBy("quality")
    totals = totals.agg(
        F.count("*"), F.expr(f"array({sums_sql})"), F.expr(f"array({products_sql})")
    )

    class_moments = {}
    for label, count, feature_sums, product_sums in totals.collect():
        mean = np.array(feature_sums) / count
        second_moment = np.zeros((num_features, num_features))
        second_moment[upper_indices] = second_moment.T[upper_indices] = (
            np.array(product_sums) / count
        )
        class_moments[int(label)] = Moments(
            count, mean, second_moment - np.outer(mean, mean)
        )
    return class_moments
