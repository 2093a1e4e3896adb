"""Vectorised views of the texts and words in an Arrow batch, for use inside Spark tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from thermolake.functions.columns import ColumnOrName, as_column
from thermolake.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets, ranges, sums

# Texts are processed in chunks of about this size, so a task's arrays fit in the CPU cache
# regardless of Spark's batch size. A longer text gets its own chunk.
CHUNK_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)

CharacterPredicate = Callable[[str], bool]


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def is_letter_or_digit(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


@dataclass(frozen=True)
class TextBuffer:
    """The concatenated UTF-8 bytes of several texts, padded with eight trailing zero bytes."""

    padded: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBuffer:
        """Build a buffer from a string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(np.concatenate([data, np.zeros(8, np.uint8)]), offsets - offsets[0])

    @classmethod
    def lower_case(cls, strings: pa.Array) -> TextBuffer:
        return cls.of(pc.utf8_lower(strings))

    @property
    def data(self) -> np.ndarray:
        return self.padded[:-8]

    def packed(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a little-endian integer."""
        sliding_windows = np.ndarray(
            len(self.data) + 1, "<u8", self.padded, strides=(1,)
        )
        return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def where(self, predicate: CharacterPredicate) -> np.ndarray:
        """Return a mask of the bytes whose character satisfies ``predicate``.

        The predicate is called once per distinct character.
        """
        lookup_table = bytes(code > 127 or predicate(chr(code)) for code in range(256))
        mask = np.frombuffer(bytearray(self.data).translate(lookup_table), bool)
        starts = np.flatnonzero(self.data >= 0xC0)
        sizes = 2 + (self.data[starts] >= 0xE0) + (self.data[starts] >= 0xF0)
        characters = self.packed(starts, sizes)
        distinct = pc.unique(characters).to_pylist()
        rejected_codes = [
            code
            for code in distinct
            if not predicate(code.to_bytes(4, "little").decode()[0])
        ]
        is_rejected = np.isin(characters, np.array(rejected_codes, np.uint64))
        mask[ranges(starts[is_rejected], sizes[is_rejected])] = False
        return mask

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole text."""
        sizes = np.diff(self.offsets)
        text_spans = WordSpans(
            self, self.offsets[:-1], sizes, np.arange(len(self.offsets))
        )
        return text_spans.hashes() + sizes.view(np.uint64)

    def words(self, predicate: CharacterPredicate = is_letter_or_digit) -> WordSpans:
        """Split the texts into words: maximal runs of characters that satisfy ``predicate``."""
        in_word = self.where(predicate)
        is_boundary = np.ones(len(in_word) + 1, bool)
        np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return WordSpans(
            self, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans in ``texts``; ``offsets`` delimits the spans that belong to each text."""

    texts: TextBuffer
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte blocks."""
        hashes = mix64(self.texts.packed(self.starts, self.sizes))
        long_words = np.flatnonzero(self.sizes > 8)
        extra_blocks = (self.sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * ranges(1, extra_blocks)
        blocks = self.texts.packed(
            self.starts[word_indices] + block_offsets,
            self.sizes[word_indices] - block_offsets,
        )
        blocks = mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_words] += sums(
            blocks.view(np.int64), counts_to_offsets(extra_blocks)
        ).view(np.uint64)
        return hashes

    def strings(self) -> pa.StringArray:
        offsets = counts_to_offsets(self.sizes)
        data = self.texts.data
        if offsets[-1] < len(data):
            boundaries = np.stack(
                [self.starts, self.starts + self.sizes], axis=1
            ).ravel()
            words_and_gaps = to_string_array(data, np.append(boundaries, len(data)))
            return words_and_gaps.take(np.arange(0, len(boundaries), 2))
        return to_string_array(data, offsets)

    def dictionary(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = pc.dictionary_encode(self.strings())
        return encoded.dictionary, encoded.indices.to_numpy()


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        np.ascontiguousarray(data)
    )
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def sanitize_utf8(strings: pa.Array) -> pa.StringArray:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    strings = strings.cast(pa.string()).fill_null("")
    try:
        strings.validate(full=True)
    except pa.ArrowInvalid:
        raw = strings.view(pa.binary()).to_pylist()
        return pa.array([value.decode(errors="replace") for value in raw], pa.string())
    return strings


def iter_chunk_slices(
    sizes: pa.Array | np.ndarray, limit: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of total size at most ``limit``; a larger row gets its own."""
    offsets = counts_to_offsets(pc.fill_null(sizes, 0).to_numpy() + 1)
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    strings: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield the row slice and sanitized texts of each chunk in a batch."""
    for row_slice in iter_chunk_slices(pc.binary_length(strings), limit):
        yield row_slice, sanitize_utf8(strings[row_slice])


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array | np.ndarray],
    text: ColumnOrName,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF. It must return one value per text."""

    def process_batch(strings: pa.Array) -> pa.Array:
        results = (func(texts) for _, texts in iter_text_chunks(strings, chunk_bytes))
        return pa.concat_arrays([pa.array(result) for result in results])

    # Catalyst would duplicate a deterministic UDF into every filter that references its result.
    udf = F.arrow_udf(process_batch, return_type).asNondeterministic()
    return udf(as_column(text).cast("string"))
