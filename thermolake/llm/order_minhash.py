"""Near-duplicate detection with Order MinHash (Marçais et al., 2019) and banded alignment.

Each text is represented as a sequence of *k-mers*: runs of ``k`` consecutive words, lowercased and
stripped of punctuation. Two texts are similar if the edit distance between their sequences is at
most ``1 - threshold`` times the longer length. Unlike shingle set overlap, this distinguishes a
copy from a text that reorders the same passages or repeats one passage many times.

    cluster_duplicates(documents, OrderMinHash())
    deduplicate_documents(documents, OrderMinHash())
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from thermolake.llm import arrays
from thermolake.llm.alignment import is_within_edit_distance
from thermolake.llm.arrays import GOLDEN_GAMMA, mix64
from thermolake.llm.duplicates import TOLERANCE
from thermolake.llm.texts import (
    TextBuffer,
    to_string_array,
    map_text_chunks,
    iter_chunk_slices,
)

_HIGH_32_BITS = np.uint64(0xFFFFFFFF_00000000)
_UINT64_MAX = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OrderMinHash:
    """Assigns each text to ``sketches`` LSH buckets, each keyed by ``picks`` k-mers in text order.

    Every k-mer is labelled with its occurrence index, and each sketch selects the smallest ones
    under its own hash function. With the defaults, a pair at the threshold shares a bucket with
    probability above 0.999, and the false negative rate at similarity 0.9 is 1 in 10**8.

    A text with fewer than ``k`` words yields one k-mer, and a text with no words yields none.
    """

    k: int = 5
    threshold: float = 0.8
    picks: int = 3
    sketches: int = 24

    def __post_init__(self) -> None:
        if min(self.k, self.picks, self.sketches) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "k, picks and sketches must be positive, and threshold in (0, 1]"
            )

    def sketch(self, text: Column) -> Column:
        return map_text_chunks(
            self._sketch, text, "STRUCT<size: BIGINT, buckets: ARRAY<BIGINT>>"
        )

    def content(self, text: Column) -> Column:
        """Encode the text as a binary sequence of four-byte word hashes."""

        def pack_word_hashes(texts: pa.Array) -> pa.Array:
            word_hashes, offsets = _hash_words(texts)
            return to_string_array(word_hashes.view(np.uint8), 4 * offsets).view(
                pa.binary()
            )

        return map_text_chunks(pack_word_hashes, text, "BINARY")

    def elements(self, content: Column) -> Column:
        """Return k-mer occurrence hashes, whose overlap is an upper bound on alignment matches."""

        def hash_occurrences(contents: pa.Array) -> pa.Array:
            results = []
            for chunk in iter_chunk_slices(pc.binary_length(contents)):
                kmers, offsets = self._unpacked_kmers(contents[chunk])
                results.append(
                    arrays.to_list_array(
                        _hash_kmer_occurrences(kmers, offsets).view(np.int64), offsets
                    )
                )
            return pa.concat_arrays(results)

        return F.arrow_udf(hash_occurrences, "ARRAY<BIGINT>").asNondeterministic()(
            content
        )

    def are_similar(self, content: Column, other: Column) -> Column:
        def align_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
            is_similar = []
            for chunk in iter_chunk_slices(pc.binary_length(left)):
                unpacked = (self._unpacked_kmers(side[chunk]) for side in (left, right))
                sequences = (
                    np.split(kmers, offsets[1:-1]) for kmers, offsets in unpacked
                )
                is_similar += map(self._aligns, *sequences)
            return pa.array(is_similar, pa.bool_())

        return F.arrow_udf(align_pairs, "BOOLEAN").asNondeterministic()(content, other)

    def _aligns(self, left: np.ndarray, right: np.ndarray) -> bool:
        max_distance = int(
            max(len(left), len(right)) * (1 - self.threshold + TOLERANCE)
        )
        return is_within_edit_distance(left, right, max_distance)

    def _sketch(self, texts: pa.Array) -> pa.Array:
        kmers, offsets = self._kmers(*_hash_words(texts))
        occurrence_hashes = _hash_kmer_occurrences(kmers, offsets)
        kmer_counts = np.diff(offsets)
        text_starts = offsets[:-1][kmer_counts > 0]
        high_bits = occurrence_hashes & _HIGH_32_BITS
        positions = np.arange(len(kmers), dtype=np.uint64)
        salts = mix64(np.arange(self.sketches)) | np.uint64(1)

        # Pack the position into the low 32 bits of each rank, so the min also gives the argmin.
        # A sentinel position after the last k-mer is selected when a short text runs out.
        selected = np.empty((self.picks, len(text_starts), self.sketches), np.int64)
        ranks = np.full(len(kmers) + 1, _UINT64_MAX)
        for sketch_index, salt in enumerate(salts):
            np.multiply(high_bits, salt, out=ranks[:-1])
            ranks[:-1] |= positions
            for min_positions in selected:
                min_ranks = np.minimum.reduceat(ranks, text_starts)
                min_positions[:, sketch_index] = np.minimum(
                    min_ranks & ~_HIGH_32_BITS, len(kmers)
                )
                ranks[min_positions[:, sketch_index]] = _UINT64_MAX

        buckets = salts
        for selected_kmers in np.append(kmers, np.uint64(0))[np.sort(selected, axis=0)]:
            buckets = mix64(buckets ^ selected_kmers)
        bucket_offsets = arrays.counts_to_offsets((kmer_counts > 0) * self.sketches)
        buckets = arrays.to_list_array(buckets.ravel().view(np.int64), bucket_offsets)
        return arrays.to_struct_array(size=kmer_counts, buckets=buckets)

    def _unpacked_kmers(self, contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        packed = TextBuffer.of(contents)
        return self._kmers(packed.data.view(np.uint32), packed.offsets // 4)

    def _kmers(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened k-mer hashes and their per-text offsets."""
        word_counts = np.diff(offsets)
        kmer_counts = np.maximum(word_counts - self.k + 1, word_counts > 0)
        starts = arrays.counts_to_offsets(word_counts + self.k)
        padded = np.zeros(starts[-1] + self.k, np.uint64)
        padded[arrays.ranges(starts[:-1], word_counts)] = mix64(word_hashes)
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.k):
            hashes *= GOLDEN_GAMMA
            hashes += padded[shift : shift + len(hashes)]
        return mix64(
            hashes[arrays.ranges(starts[:-1], kmer_counts)]
        ), arrays.counts_to_offsets(kmer_counts)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TextBuffer.lower_case(texts).words()
    return words.hashes().astype(np.uint32), words.offsets


def _hash_kmer_occurrences(kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its zero-based occurrence index within its text."""
    keys = (
        kmers + arrays.offsets_to_segment_ids(offsets).astype(np.uint64) * GOLDEN_GAMMA
    )
    positions = np.arange(len(kmers))

    # A plain sort on the high 32 bits narrows the search to the few k-mers that may be duplicates.
    sorted_keys = np.sort(keys & _HIGH_32_BITS | positions.view(np.uint64))
    is_start = arrays.is_run_start(sorted_keys & _HIGH_32_BITS)
    candidates = (
        sorted_keys[~(is_start & np.roll(is_start, -1))] & ~_HIGH_32_BITS
    ).view(np.int64)
    candidates = candidates[np.argsort(keys[candidates], kind="stable")]

    indices = positions[: len(candidates)]
    occurrence_indices = indices - np.maximum.accumulate(
        indices * arrays.is_run_start(keys[candidates])
    )
    labelled_kmers = kmers.copy()
    labelled_kmers[candidates] += occurrence_indices.view(np.uint64)
    return mix64(labelled_kmers)
