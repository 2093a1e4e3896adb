"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. The filters are bit-sliced: each slot is a bitmask
of languages, and ANDing an n-gram's slots gives all languages that contain it. The predicted
language is the one with the most hits after correcting for its filter's false positive rate. Model
size is independent of the amount of training text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolake.folders import Workspace
from thermolake.llm import arrays
from thermolake.llm.texts import (
    TextBuffer,
    is_letter,
    map_text_chunks,
    iter_text_chunks,
)

UNDETERMINED = "und"

# N-grams are extracted from the UTF-8 bytes of lowercased words, padded with a space on each side.
NGRAM_BYTES = (3, 4, 5)

MAX_LANGUAGES = 512

# The n-grams of each distinct word are looked up once per text chunk.
_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier backed by bit-sliced Bloom filters.

    ``slices[slot]`` has one bit per entry in ``languages``, which is sorted by descending amount
    of training text.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    probes: int
    false_positive_rates: np.ndarray

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based on its full text.

        The score is the estimated fraction of the text's n-grams that belong to the language. Ties
        go to the language with more training text. The result is ``und`` with a score of 0 if the
        text is null or has no letters, or if the model has no languages.
        """
        prediction = map_text_chunks(
            self._guess, "text", "STRUCT<lang: STRING, score: DOUBLE>", _CHUNK_BYTES
        )
        has_letter = F.col("text").rlike(r"\p{L}").alias("has_letter")
        return documents.select(
            "doc_id", has_letter, prediction.alias("guess")
        ).selectExpr(
            "doc_id",
            f"if(has_letter, guess.lang, '{UNDETERMINED}') AS lang_pred",
            "if(has_letter, guess.score, 0D) AS score",
        )

    def _guess(self, texts: pa.Array) -> pa.Array:
        words = TextBuffer.lower_case(texts).words(is_letter)
        vocabulary, token_ids = words.dictionary()
        ngrams, word_indices = _extract_ngrams(vocabulary)
        slots = _hash_to_slots(ngrams, len(self.slices), self.probes)
        masks = np.bitwise_and.reduce(
            [self.slices.take(probe, axis=0) for probe in slots]
        )

        def count_per_document(indices: np.ndarray) -> np.ndarray:
            return arrays.sums(
                np.bincount(indices, minlength=len(vocabulary))[token_ids],
                words.offsets,
            )

        total = np.maximum(count_per_document(word_indices), 1)
        scores = np.zeros((len(self.languages) + 1, len(texts)))
        for lang_idx, fp_rate in enumerate(self.false_positive_rates):
            hits = count_per_document(
                word_indices[masks[:, lang_idx // 8] & (1 << lang_idx % 8) > 0]
            )
            scores[lang_idx] = np.clip(
                (hits / total - fp_rate) / max(1 - fp_rate, 1e-9), 0, 1
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        return arrays.to_struct_array(
            lang=labels.take(scores.argmax(axis=0)), score=scores.max(axis=0)
        )


def fit_languages(
    documents: DataFrame,
    slots: int = 2**20,
    probes: int = 3,
    min_frequency: float = 1e-6,
    min_ratio: float = 0.25,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_frequency`` and at least ``min_ratio`` times its highest relative frequency in any
    language. This keeps quotations and mislabelled documents from polluting the filters as the
    corpus grows.
    """
    labelled = documents.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    with Workspace(documents.sparkSession, "languages") as workspace:
        counts = workspace.store(
            labelled.mapInArrow(_count_ngrams, "lang STRING, ngram BIGINT, n BIGINT")
            .groupBy("lang", "ngram")
            .agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        totals = (
            totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        indexed = totals.append_column(
            "number", pa.array(range(len(totals)), pa.int32())
        )
        frequencies = counts.join(
            F.broadcast(documents.sparkSession.createDataFrame(indexed)), "lang"
        )
        frequencies = frequencies.select(
            "ngram", "number", (F.col("n") / F.col("total")).alias("share")
        )
        max_frequency = F.max("share").over(Window.partitionBy("ngram"))
        candidates = frequencies.withColumn(
            "least", F.greatest(max_frequency * min_ratio, F.lit(min_frequency))
        )
        slices = _build_bit_slices(
            candidates.where("share >= least"), len(totals), slots, probes
        )

    fill_ratios = [
        (slices[:, lang_idx // 8] >> lang_idx % 8 & 1).mean()
        for lang_idx in range(len(totals))
    ]
    languages = tuple(totals["lang"].to_pylist())
    return LanguageModel(languages, slices, probes, np.power(fill_ratios, probes))


def _build_bit_slices(
    lang_ngrams: DataFrame, num_languages: int, slots: int, probes: int
) -> np.ndarray:
    """Build the Bloom filters in Spark, collecting at most one row per slot per 64 languages."""

    def compute_slots(ngrams: pa.Array) -> pa.Array:
        slot_indices = (
            _hash_to_slots(ngrams.to_numpy(), slots, probes).T.ravel().astype(np.int32)
        )
        return arrays.to_list_array(slot_indices, probes * np.arange(len(ngrams) + 1))

    bits = lang_ngrams.select(
        F.explode(F.arrow_udf(compute_slots, "ARRAY<INT>")("ngram")).alias("slot"),
        F.shiftright("number", 6).alias("plane"),
        F.expr("shiftleft(1L, number % 64) AS bit"),
    )
    bitmasks = bits.groupBy("slot", "plane").agg(F.bit_or("bit")).toArrow()
    slot, plane, mask = (column.to_numpy() for column in bitmasks.columns)
    planes = np.zeros((slots, num_languages // 64 + 1), "<i8")
    planes[slot, plane] = mask
    return planes.view(np.uint8)[:, : -(-num_languages // 8)].copy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per language for each batch."""
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            totals = pa.table(
                {"ngram": pa.array([], pa.int64()), "n": pa.array([], pa.int64())}
            )
            for _, texts in iter_text_chunks(lang_texts, _CHUNK_BYTES):
                vocabulary, token_ids = (
                    TextBuffer.lower_case(texts).words(is_letter).dictionary()
                )
                ngrams, word_indices = _extract_ngrams(vocabulary)
                counts = pa.table(
                    {"ngram": ngrams, "n": np.bincount(token_ids)[word_indices]}
                )
                grouped = pa.concat_tables([totals, counts]).group_by(
                    "ngram", use_threads=False
                )
                totals = grouped.aggregate([("n", "sum")]).rename_columns(
                    ["ngram", "n"]
                )
            yield from totals.add_column(
                0, "lang", pa.repeat(language, len(totals))
            ).to_batches()


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams, packed into integers, and the index of each one's source word."""
    padded = TextBuffer.of(pc.binary_join_element_wise(" ", words, " ", ""))
    ngrams, word_indices = [], []
    for size in NGRAM_BYTES:
        counts = np.maximum(np.diff(padded.offsets) - size + 1, 0)
        ngrams.append(padded.packed(arrays.ranges(padded.offsets[:-1], counts), size))
        word_indices.append(np.repeat(np.arange(len(words)), counts))
    return np.concatenate(ngrams).view(np.int64), np.concatenate(word_indices)


def _hash_to_slots(ngrams: np.ndarray, slots: int, probes: int) -> np.ndarray:
    """Map n-grams to slot indices using double hashing, with one row per probe."""
    base_hash, stride = arrays.mix64(ngrams).view(np.uint32).reshape(-1, 2).T
    hashes = base_hash + np.arange(probes, dtype=np.uint32)[:, None] * stride
    return hashes.astype(np.int64) * slots >> 32
