"""Encode documents as SentencePiece token ids, and decode token ids back to text.

Words are segmented by the relational lattice in ``piece_lattice``. Joining every word occurrence
to its segmentation would shuffle several times the corpus size, heavily skewed to a few hot keys.
Instead, a bounded set of frequent words is segmented once and broadcast. Only the remaining words
are shuffled. They are partitioned by document and segmented within that partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake import settings
from thermolake.folders import Workspace
from thermolake.functions.columns import ColumnOrName
from thermolake.llm import arrays
from thermolake.llm.piece_lattice import ID_BITS, Lattice
from thermolake.llm.pieces import (
    MAX_WORD_BYTES,
    PieceModel,
    PreTokenizer,
    to_code_points,
    is_overlong,
)
from thermolake.llm.texts import (
    TextBuffer,
    to_string_array,
    map_text_chunks,
    iter_chunk_slices,
    iter_text_chunks,
    sanitize_utf8,
)

ENCODED_COLUMNS = "ids ARRAY<INT>, n_tokens BIGINT, round_trips BOOLEAN"


@dataclass(frozen=True)
class Decoder:
    """Decodes lists of token ids to text."""

    surfaces: pa.Array
    unknown_id: int
    strips_prefix: bool

    @classmethod
    def of(cls, model: PieceModel) -> Decoder:
        return cls(model.surfaces, model.unknown_id, model.pre_tokenizer.adds_prefix)

    def texts(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists)
        texts = pa.concat_arrays(
            [self._portion(id_lists[chunk]) for chunk in iter_chunk_slices(lengths)]
        )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def _portion(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        surfaces = TextBuffer.of(self.surfaces.take(ids))
        offsets = arrays.counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = sanitize_utf8(to_string_array(surfaces.data, surfaces.offsets[offsets]))
        if not self.strips_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.utf8_replace_slice(texts, 0, 1, ""), texts
        )


@dataclass(frozen=True)
class _PathEncoder:
    """Converts each word's lattice path to token ids."""

    pre_tokenizer: PreTokenizer
    byte_ids: np.ndarray
    characters: np.ndarray
    character_ids: np.ndarray
    piece_sizes: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> _PathEncoder:
        char_pieces = sorted(
            (ord(p.text), p.id) for p in model.pieces if len(p.text) == 1
        )
        code_points, ids = np.array(char_pieces, np.int32).reshape(-1, 2).T.copy()
        sizes = pc.binary_length(model.surfaces).to_numpy()
        return cls(model.pre_tokenizer, model.byte_ids, code_points, ids, sizes)

    def ids(self, words: pa.Array, paths: pa.Array) -> pa.Array:
        has_path = paths.is_valid().to_numpy(zero_copy_only=False)
        path_ids = self._along(
            TextBuffer.of(words.filter(has_path)), paths.filter(has_path)
        )
        fallback_ids = self.pre_tokenizer.encode_singly(words.filter(~has_path))
        return _interleave_by_mask(has_path, path_ids, fallback_ids)

    def _along(self, words: TextBuffer, paths: pa.Array) -> pa.Array:
        """Encode words, preferring path pieces, then character pieces, then byte fallback."""
        char_starts = np.flatnonzero(words.data & 0xC0 != 0x80)
        char_ids = arrays.lookup_sorted(
            self.characters, self.character_ids, to_code_points(words), -1
        )
        steps = paths.flatten().to_numpy()
        word_indices = paths.value_parent_indices().to_numpy()
        step_starts = words.offsets[word_indices] + (steps >> ID_BITS) % MAX_WORD_BYTES
        piece_ids = np.append(char_ids[char_ids >= 0], steps & (2**ID_BITS - 1))
        starts = np.append(char_starts[char_ids >= 0], step_starts)

        sizes = self.piece_sizes[piece_ids].astype(np.int64)
        ids = self.byte_ids[words.data].astype(np.int64)
        np.maximum.at(ids, starts, sizes << 32 | piece_ids)
        is_token_start = np.ones(len(ids), bool)
        is_token_start[arrays.ranges(starts + 1, sizes - 1)] = False
        return arrays.to_list_array(
            ids[is_token_start].astype(np.int32),
            arrays.counts_to_offsets(is_token_start)[words.offsets],
        )


@dataclass(frozen=True)
class _FrequentWordCache:
    """Broadcast lookup table of token ids, sorted by word hash. Uses about 24 bytes per word.

    Each worker holds one copy of a broadcast. Arrays captured in a closure would be held in both
    pickled and deserialised form, and deserialised again for every task.
    """

    hashes: Broadcast[np.ndarray]
    ids: Broadcast[pa.Array]

    def places_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's index, or -1 if absent. Lookups are sorted for CPU cache locality."""
        hashes = _hash_words(words)
        order = np.argsort(hashes)
        indices = np.empty(len(words), np.int64)
        indices[order] = arrays.places_of(hashes[order], self.hashes.value)
        return indices

    def ids_at(self, indices: np.ndarray) -> pa.Array:
        return self.ids.value.take(indices).cast(pa.list_(pa.int32()))


def encode(
    documents: DataFrame,
    model: PieceModel,
    frequent_words: int = 2**21,
    sampled_documents: int = 100_000,
) -> DataFrame:
    """Tokenize each document, returning its ``doc_id``, token ``ids`` and count ``n_tokens``.

    Null and empty texts yield no ids. ``round_trips`` is true if the ids decode to the input text,
    and false if the model's normalisation changes it. U+2581 always becomes a space.

    Up to ``frequent_words`` words are broadcast, chosen from a sample of about
    ``sampled_documents`` documents. Both parameters affect performance only.
    """
    docs_df = documents.select("doc_id", F.col("text").cast("string"))
    lattice = Lattice(docs_df.sparkSession, model)
    path_encoder = _PathEncoder.of(model)
    sample_df = docs_df.select("text").sample(
        min(1.0, sampled_documents / max(docs_df.count(), 1)), seed=0
    )
    word_cache = _build_frequent_word_cache(
        sample_df, lattice, path_encoder, frequent_words
    )

    docs_df = docs_df.withColumn("key", F.xxhash64("doc_id", "text"))
    segmented_df = (
        lattice.best_paths(
            _extract_rare_words(docs_df, model.pre_tokenizer, word_cache), ["key"]
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("word", "path")).alias("segmented"))
    )
    assemble = partial(_assemble_encodings, path_encoder, word_cache, Decoder.of(model))
    schema = (
        f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}, {ENCODED_COLUMNS}"
    )
    size = F.octet_length("text")
    compressed = map_text_chunks(_compress_texts, "text", "BINARY")
    compressed_df = docs_df.select(
        "key", "doc_id", size.alias("size"), compressed.alias("packed")
    )
    return (
        compressed_df.join(segmented_df, "key", "left")
        .drop("key")
        .mapInArrow(assemble, schema)
    )


def decode_ids(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control ids decode to an empty string, and null or out-of-vocabulary ids to the model's unknown
    piece. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = Decoder.of(model)

    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder.texts(id_lists)

    return F.arrow_udf(decode, "STRING")(ids)


def _build_frequent_word_cache(
    sample_df: DataFrame, lattice: Lattice, speller: _PathEncoder, max_words: int
) -> _FrequentWordCache:
    """Cache the sampled words above the lowest frequency cutoff that keeps at most ``max_words``."""
    spark = sample_df.sparkSession
    count_words = partial(_count_words, speller.pre_tokenizer)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_releasing_memory(batches):
            ids = speller.ids(batch["word"], batch["path"])
            yield pa.record_batch({"hash": _hash_words(batch["word"]), "ids": ids})

    with Workspace(spark, "words") as workspace:
        counts_df = sample_df.mapInArrow(count_words, "word STRING, n BIGINT")
        counts_df = workspace.store(
            counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        histogram = (
            counts_df.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        )
        cutoff = (
            histogram["n"]
            .to_numpy()[np.cumsum(histogram["count"]) > max_words]
            .max(initial=0)
        )
        words_df = counts_df.where(F.col("n") > int(cutoff)).select("word")
        paths_df = lattice.best_paths(
            words_df.repartition(settings.shuffle_partitions(spark), "word")
        )
        encoded = paths_df.mapInArrow(
            encode_words, "hash BIGINT, ids ARRAY<INT>"
        ).toArrow()

    compact_type = pa.list_(
        pa.from_numpy_dtype(np.min_scalar_type(len(speller.piece_sizes)))
    )
    hashes = encoded["hash"].to_numpy()
    order = np.argsort(hashes)
    ids = encoded["ids"].cast(compact_type).combine_chunks().take(order)
    broadcast = spark.sparkContext.broadcast
    return _FrequentWordCache(broadcast(hashes[order]), broadcast(ids))


def _count_words(
    pre_tokenizer: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_releasing_memory(batches):
        for _, texts in iter_text_chunks(batch["text"], 2**21):
            words, word_indices = pre_tokenizer.words(texts).dictionary()
            word_counts = pa.record_batch(
                {"word": words, "n": np.bincount(word_indices)}
            )
            yield word_counts.filter(~is_overlong(words))


def _extract_rare_words(
    docs_df: DataFrame, pre_tokenizer: PreTokenizer, frequent: _FrequentWordCache
) -> DataFrame:
    """Return the distinct (``key``, ``word``) pairs that the lattice still has to segment."""

    def find_rare_words(texts: pa.Array) -> pa.Array:
        words = pre_tokenizer.words(texts)
        distinct_words, word_indices = words.dictionary()
        is_rare = (frequent.places_of(distinct_words) < 0) & ~is_overlong(
            distinct_words
        )
        positions = np.flatnonzero(is_rare[word_indices])
        return arrays.to_list_array(
            distinct_words.take(word_indices[positions]),
            np.searchsorted(positions, words.offsets),
        )

    words_df = docs_df.select(
        "key", map_text_chunks(find_rare_words, "text", "ARRAY<STRING>").alias("words")
    )
    return (
        words_df.repartition("key")
        .select("key", F.explode("words").alias("word"))
        .distinct()
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    """Compress with zstd. Spark's shuffle codec lacks entropy coding, so prose is ~50% larger."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(map(compress, texts.view(pa.binary()).to_pylist()), pa.binary())


def _decompress_texts(compressed: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(map(decompress, compressed.to_pylist()), pa.binary()).view(
        pa.string()
    )


def _assemble_encodings(
    speller: _PathEncoder,
    frequent: _FrequentWordCache,
    decoder: Decoder,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's per-word token ids, and decode them to check the round trip."""
    for batch in _iter_releasing_memory(batches):
        for chunk in iter_chunk_slices(batch["size"]):
            texts = _decompress_texts(batch["packed"][chunk])
            words = speller.pre_tokenizer.words(texts)
            distinct_words, word_indices = words.dictionary()
            segmented = batch["segmented"][chunk].flatten().flatten()
            ids_per_word = _lookup_word_ids(
                distinct_words, segmented, speller, frequent
            ).take(word_indices)
            ids = arrays.to_list_array(
                ids_per_word.values, ids_per_word.offsets.to_numpy()[words.offsets]
            )
            columns = {
                "doc_id": batch["doc_id"][chunk],
                "ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "round_trips": pc.equal(decoder.texts(ids), texts),
            }
            yield pa.record_batch(columns)


def _iter_releasing_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Release unused Arrow memory before each batch, since the lattice query fills the JVM heap."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        yield batch


def _lookup_word_ids(
    words: pa.Array,
    segmented: Sequence[pa.Array],
    speller: _PathEncoder,
    frequent: _FrequentWordCache,
) -> pa.Array:
    cache_indices, (segmented_words, paths) = frequent.places_of(words), segmented
    rare_words = words.filter(cache_indices < 0)
    rare_ids = speller.ids(
        rare_words, paths.take(pc.index_in(rare_words, segmented_words))
    )
    return _interleave_by_mask(
        cache_indices >= 0, frequent.ids_at(cache_indices[cache_indices >= 0]), rare_ids
    )


def _interleave_by_mask(
    mask: np.ndarray, if_true: pa.Array, if_false: pa.Array
) -> pa.Array:
    """Take the next value from ``if_true`` where ``mask`` is set, otherwise from ``if_false``."""
    indices = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([if_true, if_false]).take(indices)


def _hash_words(words: pa.Array) -> np.ndarray:
    return TextBuffer.of(words).hashes().view(np.int64)
