"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation provides toxic labels, but no verified clean ones. The unlabelled data is a mixture with
a known fraction of toxic documents, the class *prior*, so the risk on clean text is estimated as
the unlabelled loss minus the prior-weighted loss on toxic text. A negative estimate indicates
overfitting, so training then reverses the gradient (non-negative PU, Kiryo et al., 2017).

Features are densities of hashed words and word prefixes, so no word list or language is built in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Workspace
from thermolake.functions.columns import ColumnOrName
from thermolake.llm import arrays
from thermolake.llm.frames import semi_join_documents, text_hash, uniform
from thermolake.llm.texts import (
    TextBuffer,
    WordSpans,
    map_text_chunks,
    iter_text_chunks,
)

# Byte lengths of the word prefixes used as stem features, in addition to the whole word.
STEM_BYTES = (4, 5, 6, 7, 8)

# A feature is selected only if it is this many times as frequent in toxic documents as in others.
MIN_LIFT = 4.0

# Testing n features allows about n to this power false positives. Training can down-weight those,
# but it cannot recover an informative feature that a stricter test would drop.
SIGNIFICANCE_EXPONENT = 1 / 3

# A confirmed text should be detected even with its features scaled by this factor. Otherwise the
# decision boundary would sit just below the least toxic confirmed text and miss milder ones.
DILUTION = 0.5

_FEATURE_BITS = 40
_FILTER_BITS = 20

# Sentinel feature id for the totals across all features.
_ANY_FEATURE = -1


class FeatureMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The four limits bound how much data is read and held in memory.

    Training uniformly samples up to ``max_toxic`` confirmed and ``max_unlabelled`` unlabelled
    documents. It keeps the top ``max_features`` features, up to ``max_entries`` non-zero entries.
    """

    max_toxic: int = 10_000
    max_unlabelled: int = 50_000
    max_features: int = 20_000
    max_entries: int = 5_000_000
    steps: int = 300
    learning_rate: float = 0.2
    weight_decay: float = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over sorted feature hashes. Weights are >= 0, so no word offsets toxicity."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return a toxicity score from 0 to 1. Null and empty texts get the lowest score."""
        return map_text_chunks(self._scores, text, "DOUBLE")

    def without_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return documents.where(self.score() < threshold)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = _compute_feature_densities(texts, self.features)
        return _sigmoid(
            self.bias + np.bincount(rows, self.weights[columns] * values, len(texts))
        )


def fit_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on ``documents``, labelling the ``doc_id`` values in ``confirmed`` as toxic.

    ``prior`` is the fraction of all documents that are toxic, confirmed or not. Null and unmatched
    ids are ignored, and duplicate rows count once. The model scores every text 0 if there are no
    confirmed documents, if the prior is 0, or if no feature distinguishes the confirmed documents
    from the rest.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be a share between 0 and 1")
    empty_model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -math.inf)
    if not prior:
        return empty_model
    with Workspace(documents.sparkSession, "toxicity") as workspace:
        sample = _sample_training_texts(documents, confirmed, config, workspace)
        features = _select_features(sample, config, workspace)
        if not len(features):
            return empty_model
        examples = _collect_examples(sample, features)
    return ToxicityModel(
        features, *_minimise_risk(examples, len(features), prior, config)
    )


def _sample_training_texts(
    documents: DataFrame,
    confirmed: DataFrame,
    config: TrainingConfig,
    workspace: Workspace,
) -> DataFrame:
    """Sample toxic and unlabelled texts. A confirmed document is eligible for both samples."""
    doc_keys = workspace.store(documents.select("doc_id", text_hash()).distinct())
    join_key = F.xxhash64("doc_id", "text_hash").alias("lot")
    toxic_keys = doc_keys.join(confirmed.select("doc_id"), "doc_id", "left_semi")
    sampled = workspace.store(
        _sample_bottom_k(workspace.store(toxic_keys), config.max_toxic)
        .withColumn("is_toxic", F.lit(True))
        .union(
            _sample_bottom_k(doc_keys, config.max_unlabelled).withColumn(
                "is_toxic", F.lit(False)
            )
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            F.some("is_toxic").alias("is_toxic"),
            (~F.every("is_toxic")).alias("is_unlabelled"),
        )
    )
    texts = semi_join_documents(documents.select("doc_id", "text"), sampled).select(
        "*", text_hash()
    )
    labels = F.broadcast(sampled.select(join_key, "is_toxic", "is_unlabelled"))
    return workspace.store(
        texts.select(join_key, "text").distinct().join(labels, "lot")
    )


def _sample_bottom_k(df: DataFrame, k: int) -> DataFrame:
    """Sample the ``k`` lowest-hash rows of a materialized DataFrame, sorting only about 2 * k."""
    sample_key = uniform("doc_id", "text_hash")
    return df.where(sample_key * df.count() < 2 * k + 100).orderBy(sample_key).limit(k)


def _select_features(
    sample: DataFrame, config: TrainingConfig, workspace: Workspace
) -> np.ndarray:
    """Select the features overrepresented in confirmed documents, using a likelihood-ratio test.

    A feature's ``uses`` count the distinct words that have it in each text. A stem with many
    suffixes can therefore be significant in only a few texts, while repeating a word has no effect.
    """
    partial_counts = sample.select("text", "is_toxic").mapInArrow(
        _count_feature_uses, "feature BIGINT, holders BIGINT, uses BIGINT, toxic BIGINT"
    )
    totals = (F.sum(name).alias(name) for name in partial_counts.columns[1:])
    candidates = workspace.store(
        partial_counts.groupBy("feature").agg(*totals).where("toxic > 0")
    )
    toxic_uses, uses = F.col("toxic"), F.col("uses")
    base_rate_agg = F.max(F.when(F.col("feature") == _ANY_FEATURE, toxic_uses / uses))
    num_tests, base_rate = candidates.select(F.count("*"), base_rate_agg).first()
    if not num_tests:
        return np.zeros(0, np.int64)

    expected = uses * base_rate
    log_likelihood_ratio = _deviance(toxic_uses, expected) + _deviance(
        uses - toxic_uses, uses - expected
    )
    top_features = (
        candidates.where(
            toxic_uses * (1 - base_rate) > MIN_LIFT * (uses - toxic_uses) * base_rate
        )
        .where(log_likelihood_ratio > (1 - SIGNIFICANCE_EXPONENT) * math.log(num_tests))
        .orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(config.max_features)
        .toArrow()
    )
    within_limit = np.cumsum(top_features["holders"].to_numpy()) <= config.max_entries
    return np.sort(top_features["feature"].to_numpy()[within_limit])


def _deviance(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _count_feature_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per feature: document frequency, total uses and uses in toxic texts."""
    for batch in batches:
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
        for rows, texts in iter_text_chunks(batch["text"], 2**22):
            words = _deduplicate_words(TextBuffer.lower_case(texts).words())
            text_indices, features, uses = _count_features(words)
            order = np.argsort(features)
            starts = np.flatnonzero(arrays.is_run_start(features[order]))
            offsets = np.append(starts, len(order))
            toxic_uses = uses * is_toxic[rows][text_indices]
            counts = {
                "holders": np.diff(offsets),
                "uses": arrays.sums(uses[order], offsets),
                "toxic": arrays.sums(toxic_uses[order], offsets),
            }
            counts = {
                name: np.append(count, count.sum()) for name, count in counts.items()
            }
            feature_ids = np.append(features[order[starts]], _ANY_FEATURE)
            yield pa.record_batch({"feature": feature_ids, **counts})


def _deduplicate_words(words: WordSpans) -> WordSpans:
    """Deduplicate the words within each text."""
    keys = arrays.offsets_to_segment_ids(
        words.offsets
    ) << _FEATURE_BITS | _to_feature_ids(words.hashes())
    order = np.argsort(keys)
    is_first = arrays.is_run_start(keys[order])
    unique_indices = order[is_first]
    offsets = arrays.counts_to_offsets(is_first)[words.offsets]
    return WordSpans(
        words.texts, words.starts[unique_indices], words.sizes[unique_indices], offsets
    )


def _collect_examples(sample: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect the sample to the driver as sparse feature vectors, in a deterministic order."""

    def vectorize(texts: pa.Array) -> pa.Array:
        rows, columns, values = _compute_feature_densities(texts, features)
        offsets = arrays.counts_to_offsets(np.bincount(rows, minlength=len(texts)))
        return arrays.to_list_array(
            arrays.to_struct_array(column=columns, value=values), offsets
        )

    entries = map_text_chunks(
        vectorize, "text", "ARRAY<STRUCT<column: BIGINT, value: DOUBLE>>"
    )
    return sample.withColumn("entries", entries).drop("text").toArrow().sort_by("lot")


def _minimise_risk(
    examples: pa.Table, num_features: int, prior: float, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam, minimising the non-negative risk under sigmoid loss."""
    entries = examples["entries"].combine_chunks()
    rows = entries.value_parent_indices().to_numpy()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    is_toxic, is_unlabelled = (
        examples[name].to_numpy() for name in ("is_toxic", "is_unlabelled")
    )
    toxic_weights = prior * is_toxic / is_toxic.sum()
    clean_weights = is_unlabelled / is_unlabelled.sum() - toxic_weights

    parameters = np.append(
        np.zeros(num_features), math.log(prior / max(1 - prior, 1e-9))
    )
    weights = parameters[:-1]
    moment1 = np.zeros(num_features + 1)
    moment2 = np.zeros(num_features + 1)
    for step in range(1, config.steps + 1):
        dot_products = np.bincount(rows, weights[columns] * values, len(examples))
        scores, diluted_scores = (
            _sigmoid(scale * dot_products + parameters[-1]) for scale in (1, DILUTION)
        )
        clean_grad, toxic_grad = compute_risk_gradients(
            scores, diluted_scores, clean_weights, toxic_weights
        )
        gradient = np.bincount(
            columns, (clean_grad + DILUTION * toxic_grad)[rows] * values, num_features
        )
        bias_grad = clean_grad.sum() + toxic_grad.sum()
        gradient = np.append(gradient + config.weight_decay * weights, bias_grad)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        parameters -= config.learning_rate * (1 - step / config.steps) * direction
        np.maximum(weights, 0, out=weights)
    return weights.copy(), float(parameters[-1])


def compute_risk_gradients(
    scores: np.ndarray,
    diluted_scores: np.ndarray,
    clean_weights: np.ndarray,
    toxic_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the clean and toxic losses with respect to each example's margin.

    ``clean_weights`` and ``toxic_weights`` are the sample weights of the two losses. While the
    estimated clean loss is negative, its gradient is reversed and the toxic gradient is zero.
    """
    clean_grad = clean_weights * scores * (1 - scores)
    if (clean_weights * scores).sum() < 0:
        return -clean_grad, np.zeros_like(scores)
    return clean_grad, -toxic_weights * diluted_scores * (1 - diluted_scores)


def _count_features(
    words: WordSpans, prefilter: np.ndarray | None = None
) -> FeatureMatrix:
    """Count the occurrences of each word and stem feature per text.

    ``prefilter`` is a bitmap indexed by a feature's low bits, used to skip most unneeded features.
    """
    text_indices = arrays.offsets_to_segment_ids(words.offsets)
    keys = []
    feature_groups = [(text_indices, words.hashes())]
    for size in STEM_BYTES:
        longer_words = np.flatnonzero(words.sizes > size)
        stems = words.texts.packed(words.starts[longer_words], size)
        feature_groups.append((text_indices[longer_words], arrays.mix64(~stems)))
    for rows, hashes in feature_groups:
        features = _to_feature_ids(hashes)
        mask = (
            slice(None)
            if prefilter is None
            else prefilter[features & (len(prefilter) - 1)]
        )
        keys.append(rows[mask] << _FEATURE_BITS | features[mask])
    keys, counts = arrays.count_values(np.concatenate(keys))
    return FeatureMatrix(keys >> _FEATURE_BITS, keys & (2**_FEATURE_BITS - 1), counts)


def _to_feature_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)


def _compute_feature_densities(texts: pa.Array, features: np.ndarray) -> FeatureMatrix:
    """Compute feature densities per text, indexed by position in the sorted ``features`` array.

    A density is a count divided by ``sqrt(word_count / 100 + 1)``.
    """
    prefilter = np.zeros(2**_FILTER_BITS, bool)
    prefilter[features & (len(prefilter) - 1)] = True
    words = TextBuffer.lower_case(texts).words()
    count_matrix = _count_features(words, prefilter)
    columns = arrays.places_of(count_matrix.features, features)
    rows = count_matrix.rows[columns >= 0]
    counts = count_matrix.values[columns >= 0]
    densities = counts / np.sqrt(words.counts[rows] / 100 + 1)
    return FeatureMatrix(rows, columns[columns >= 0], densities)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
