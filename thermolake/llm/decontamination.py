"""Benchmark contamination detection in training documents using suffix arrays (Lee et al., 2022).

Each task builds suffix arrays over its own corpus shards and binary-searches them for every suffix
of every benchmark item. The corpus is never shuffled; the benchmark is sent to the tasks in blocks
of bounded size. Words are compared exactly, not by hash.

A word is a run of digits, ASCII letters and non-ASCII characters, with ASCII letters lowercased.
Null texts have no words, and positions are zero-based word offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.folders import materialize
from thermolake.llm import arrays
from thermolake.llm.frames import text_hash, anti_join_documents
from thermolake.llm.suffix_array import SENTINEL, SuffixArray
from thermolake.llm.texts import (
    TextBuffer,
    WordSpans,
    map_text_chunks,
    iter_chunk_slices,
    iter_text_chunks,
    sanitize_utf8,
)

SHARD_BYTES = 2**22
BLOCK_BYTES = 2**23

# Number of hash partitions for the benchmark. Partitions are packed into blocks by byte size.
_BENCHMARK_PARTS = 2**14


def find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words`` and benchmark ``matches`` for every row.

    A match is a maximal word sequence shared by the document and a benchmark item. It records the
    start position in the document (``word``), the ``length``, the ``item_id`` and the start
    position in the item (``item_word``). A match spans at least ``window`` words, or the entire
    item if that is shorter. Matches are sorted by position.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items are deduplicated, items without
    words never match, and items with a null id are matched normally.
    """
    first_search, additional_matches = _search_benchmark(
        documents, benchmark, window, block_bytes
    )
    result = _select_row_matches(documents, first_search)
    if additional_matches is not None:
        result = _merge_additional_matches(result, additional_matches)
    return result.withColumn("matches", F.sort_array("matches"))


def count_contaminated_words(matches: str = "matches") -> Column:
    """Count the words covered by at least one match. Matches must be sorted by position."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["word"] + match["length"])
        num_covered = acc["hit"] + end - F.greatest(acc["end"], match["word"])
        return F.struct(end.alias("end"), num_covered.alias("hit"))

    initial = F.expr("struct(0L AS end, 0L AS hit)")
    return F.aggregate(matches, initial, merge_match, lambda acc: acc["hit"])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all columns.

    If the benchmark fits in one block, this is a plain filter that scans the corpus once,
    regardless of how many rows are dropped.
    """
    first_search, additional_matches = _search_benchmark(
        documents, benchmark, window, block_bytes
    )
    if additional_matches is not None:
        documents = anti_join_documents(documents, additional_matches)
    return documents.where(F.size(first_search["matches"]) == 0)


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest corpus match for each suffix of each benchmark item.

    For each ``item_id`` and ``item_word``, return the ``length`` of the longest match starting at
    that position and the location of one occurrence (``doc_id`` and ``word``). Words that do not
    occur in any document are omitted.
    """
    rows = documents.select("doc_id", F.col("text").cast("string"))
    item_type = benchmark.schema["item_id"].dataType
    doc_type = rows.schema["doc_id"].dataType
    schema = (
        f"item_id {item_type.simpleString()}, item_word BIGINT, "
        f"length BIGINT, doc_id {doc_type.simpleString()}, word BIGINT"
    )
    matches = (
        rows.mapInArrow(block.longest_in, schema)
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    return (
        reduce(DataFrame.union, matches)
        .groupBy("item_id", "item_word")
        .agg(F.max(F.struct("length", "doc_id", "word")).alias("best"))
        .select("item_id", "item_word", "best.*")
    )


@dataclass(frozen=True)
class _TokenSequence:
    """Texts as one sequence of token ids. Each starts at its offset and ends with a sentinel."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: WordSpans, vocabulary: pa.Array) -> _TokenSequence:
        """Encode words as token ids. Out-of-vocabulary words cannot match, so become sentinels."""
        token_ids = (
            pc.index_in(words.strings(), vocabulary).fill_null(SENTINEL - 1).to_numpy()
            + 1
        )
        symbols = np.insert(token_ids, words.offsets[1:], SENTINEL)
        return cls(symbols, words.offsets + np.arange(len(words.offsets)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each sequence position to a text index and a word offset within that text."""
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return text_indices, positions - self.offsets[text_indices]


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of tokenized benchmark items that are matched in one pass over the corpus."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: _TokenSequence

    @classmethod
    def of(cls, items: pa.Table) -> _BenchmarkBlock:
        words = _tokenize(sanitize_utf8(items["text"].combine_chunks()))
        vocabulary = pc.unique(words.strings())
        return cls(
            items["item_id"].combine_chunks(),
            vocabulary,
            _TokenSequence.of(words, vocabulary),
        )

    def matches_in(self, window: int, texts: pa.Array) -> pa.Array:
        shard = _TokenSequence.of(_tokenize(texts), self.vocabulary)
        shard_pos, item_pos, lengths = self._maximal_matches(
            SuffixArray(shard.symbols), window
        )
        doc_indices, doc_offsets = shard.locate(shard_pos)
        item_indices, item_offsets = self.items.locate(item_pos)
        matches = arrays.to_struct_array(
            word=doc_offsets,
            length=lengths,
            item_id=self.item_ids.take(item_indices),
            item_word=item_offsets,
        )
        list_offsets = arrays.counts_to_offsets(
            np.bincount(doc_indices, minlength=len(texts))
        )
        matches_by_doc = arrays.to_list_array(
            matches.take(np.argsort(shard_pos)), list_offsets
        )
        return arrays.to_struct_array(n_words=shard.lengths, matches=matches_by_doc)

    def longest_in(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each shard's matches that exceed this task's longest so far for the same suffix."""
        max_lengths, shard_pos = np.zeros((2, len(self.items.symbols)), np.int64)
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"], SHARD_BYTES):
                shard = _TokenSequence.of(_tokenize(texts), self.vocabulary)
                index = SuffixArray(shard.symbols)
                prev_lengths = max_lengths.copy()
                for length, queries, low, _ in index.search(self.items.symbols):
                    max_lengths[queries] = np.maximum(prev_lengths[queries], length)
                    shard_pos[queries] = index.starts[low]
                improved = np.flatnonzero(max_lengths > prev_lengths)
                item_indices, item_offsets = self.items.locate(improved)
                doc_indices, doc_offsets = shard.locate(shard_pos[improved])
                columns = {
                    "item_id": self.item_ids.take(item_indices),
                    "item_word": item_offsets,
                    "length": max_lengths[improved],
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "word": doc_offsets,
                }
                yield pa.record_batch(columns)

    def _maximal_matches(
        self, index: SuffixArray, window: int
    ) -> tuple[np.ndarray, ...]:
        """Return each maximal match's start in the shard, start in the items, and length.

        Only window hits that start or end a match are kept. Starts and ends alternate along each
        diagonal (shard position minus item position), so sorting pairs them up.
        """
        patterns = self.items.symbols
        lengths = self.items.lengths
        window_sizes = np.repeat(np.minimum(lengths, window), lengths + 1)

        def find_boundaries(shard_pos: np.ndarray, item_pos: np.ndarray) -> np.ndarray:
            is_boundary = (index.symbols[shard_pos] != patterns[item_pos]) | (
                patterns[item_pos] == SENTINEL
            )
            return np.stack(
                [shard_pos[is_boundary], (shard_pos - item_pos)[is_boundary]]
            )

        left_bounds = [np.zeros((2, 0), np.int64)]
        right_bounds = [np.zeros((2, 0), np.int64)]
        for (length, queries, low, high), _ in zip(
            index.search(patterns), range(window)
        ):
            is_window = window_sizes[queries] == length
            queries, low, counts = (
                queries[is_window],
                low[is_window],
                (high - low)[is_window],
            )
            for chunk in iter_chunk_slices(pa.array(counts)):
                shard_pos = index.starts[arrays.ranges(low[chunk], counts[chunk])]
                item_pos = np.repeat(queries[chunk], counts[chunk])
                left_bounds.append(find_boundaries(shard_pos - 1, item_pos - 1))
                right_bounds.append(
                    find_boundaries(shard_pos + length, item_pos + length)
                )
        (left_pos, diagonals), (ends, _) = (
            bounds[:, np.lexsort(bounds)]
            for bounds in (np.hstack(left_bounds), np.hstack(right_bounds))
        )
        starts = left_pos + 1
        return starts, starts - diagonals, ends - starts


def _tokenize(texts: pa.Array) -> WordSpans:
    lowercased = TextBuffer.of(pc.ascii_lower(texts))
    return lowercased.words(lambda char: char.isalnum() or not char.isascii())


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield at least one block. Only single-partition blocks can exceed ``block_bytes``."""
    items = (
        benchmark.select("item_id", F.col("text").cast("string"))
        .where("text != ''")
        .distinct()
    )
    partition = F.pmod(F.xxhash64("item_id", "text"), F.lit(_BENCHMARK_PARTS)).alias(
        "part"
    )
    sizes = items.groupBy(partition).agg(F.sum(F.octet_length("text")).alias("bytes"))
    sizes = sizes.toArrow().sort_by("part")
    if not len(sizes):
        yield _BenchmarkBlock.of(items.limit(0).toArrow())
    for row_slice in iter_chunk_slices(sizes["bytes"], block_bytes):
        partition_ids = sizes["part"][row_slice].to_pylist()
        yield _BenchmarkBlock.of(
            items.where(
                partition.between(partition_ids[0], partition_ids[-1])
            ).toArrow()
        )


def _search_benchmark(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[Column, DataFrame | None]:
    """Return the first block's search column and the materialized matches of any other blocks."""
    if window < 1:
        raise ValueError("the window must hold at least one word")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    match_type = (
        f"STRUCT<word: BIGINT, length: BIGINT, item_id: {id_type}, item_word: BIGINT>"
    )
    result_type = f"STRUCT<n_words: BIGINT, matches: ARRAY<{match_type}>>"
    searches = (
        map_text_chunks(
            partial(block.matches_in, window), "text", result_type, SHARD_BYTES
        )
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    first_search = next(searches)
    additional_matches = [
        materialize(
            _select_row_matches(documents, search).where("size(matches) > 0"), "matches"
        )
        for search in searches
    ]
    return first_search, (
        reduce(DataFrame.union, additional_matches) if additional_matches else None
    )


def _select_row_matches(documents: DataFrame, search: Column) -> DataFrame:
    rows = documents.select("doc_id", text_hash(), search.alias("found"))
    return rows.select("doc_id", "text_hash", "found.*")


def _merge_additional_matches(
    result: DataFrame, additional_matches: DataFrame
) -> DataFrame:
    join_key = F.struct("doc_id", "text_hash").alias("row")
    aggregated = additional_matches.groupBy(join_key).agg(
        F.flatten(F.collect_set("matches")).alias("further")
    )
    joined = result.select(join_key, "n_words", "matches").join(
        aggregated, "row", "left"
    )
    matches = F.concat("matches", F.coalesce("further", F.array()))
    return joined.select("row.*", "n_words", matches.alias("matches"))
