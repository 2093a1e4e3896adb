"""Load SentencePiece models as lookup tables, and pre-tokenize text into words."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from thermolake.llm.texts import TextBuffer, WordSpans

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# The character that represents a space in SentencePiece vocabularies.
SPACE_MARK = "▁"

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Longer words, such as encoded data, are rare and have little overlap with other words. They are
# segmented individually by the SentencePiece library, which runs in time linear in word length.
MAX_WORD_BYTES = 128


class Merge(NamedTuple):
    """A BPE merge of a piece's character spans ``[start, middle)`` and ``[middle, end)``."""

    rank: int
    start: int
    middle: int
    end: int


class Piece(NamedTuple):
    """A vocabulary piece the encoder can emit, with the ordered BPE merges that build it."""

    id: int
    text: str
    score: float
    merges: tuple[Merge, ...]


@dataclass(frozen=True)
class PreTokenizer:
    """Normalises texts and splits them at boundaries that no piece can span.

    Segmenting the resulting *words* independently is equivalent to segmenting the whole text.
    """

    model_file: bytes
    model_file_for_words: bytes
    rewrites_text: bool
    adds_prefix: bool
    joins_bytes: np.ndarray

    def words(self, texts: pa.Array) -> WordSpans:
        buffer = TextBuffer.of(self._normalised(texts))
        data = buffer.data
        is_start = data & 0xC0 != 0x80
        is_start[1:] &= ~self.joins_bytes[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[buffer.offsets[buffer.offsets < len(data)]] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(data))
        return WordSpans(buffer, starts, sizes, np.searchsorted(starts, buffer.offsets))

    def encode_singly(self, words: pa.Array) -> pa.ListArray:
        """Encode the few words too large for a lattice or trie with the SentencePiece library."""
        ids = []
        if len(words):
            processor = SentencePieceProcessor(model_proto=self.model_file_for_words)
            ids = processor.encode(words.to_pylist(), num_threads=1)
        return pa.array(ids, pa.list_(pa.int32()))

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self.rewrites_text:
            processor = SentencePieceProcessor(model_proto=self.model_file)
            texts = pa.array(map(processor.normalize, texts.to_pylist()), pa.string())
        elif self.adds_prefix:
            prefix = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefix, texts, "")
        if SPACE_MARK.encode() in TextBuffer.of(texts).data.tobytes():
            return pc.replace_substring(texts, SPACE_MARK, " ")
        return texts


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model with byte fallback. ``surfaces`` holds the bytes of each id."""

    is_bpe: bool
    pieces: list[Piece]
    byte_ids: np.ndarray
    surfaces: pa.Array
    unknown_id: int
    pre_tokenizer: PreTokenizer

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> PieceModel:
        """Load the model at ``path``, or the default model in ``$TOKENIZER_DIR`` if omitted."""
        model_bytes = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        ).read_bytes()
        model = ModelProto.FromString(model_bytes)
        _check_supported(model)
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        surfaces = [_get_surface_bytes(entry, model) for entry in model.pieces]
        byte_ids = np.zeros(256, np.int32)
        pieces = []
        for piece_id, (entry, surface) in enumerate(zip(model.pieces, surfaces)):
            if entry.type == entry.BYTE:
                byte_ids[surface[0]] = piece_id
            elif entry.type == entry.NORMAL:
                pieces.append(Piece(piece_id, surface.decode(), entry.score, ()))
        return cls(
            is_bpe=is_bpe,
            pieces=list(_with_merges(pieces)) if is_bpe else pieces,
            byte_ids=byte_ids,
            surfaces=pa.array(surfaces, pa.binary()),
            unknown_id=model.trainer_spec.unk_id,
            pre_tokenizer=_build_pre_tokenizer(model_bytes, pieces),
        )

    @property
    def unknown_score(self) -> float:
        return min(piece.score for piece in self.pieces) - UNKNOWN_PENALTY


def is_overlong(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() > MAX_WORD_BYTES


def to_code_points(words: TextBuffer) -> np.ndarray:
    """Return the Unicode code points of all words as one flat array."""
    return np.frombuffer(words.data.tobytes().decode().encode("utf-32-le"), np.int32)


def _check_supported(model: ModelProto) -> None:
    spec = model.trainer_spec
    if spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if not spec.byte_fallback:
        raise ValueError(
            "the model needs byte fallback, or rare characters would be lost"
        )
    has_unsupported_pieces = any(
        entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
    )
    if has_unsupported_pieces or spec.treat_whitespace_as_suffix:
        raise ValueError(
            "user-defined pieces, unused pieces and trailing spaces are not supported"
        )


def _get_surface_bytes(entry: ModelProto.SentencePiece, model: ModelProto) -> bytes:
    if entry.type == entry.BYTE:
        return bytes([int(entry.piece[1:-1], 16)])
    if entry.type == entry.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    return (
        b""
        if entry.type == entry.CONTROL
        else entry.piece.replace(SPACE_MARK, " ").encode()
    )


def _with_merges(pieces: list[Piece]) -> Iterator[Piece]:
    """Yield each piece that BPE can build, with its merge sequence populated."""
    scores = sorted({piece.score for piece in pieces}, reverse=True)
    rank_by_score = {score: rank for rank, score in enumerate(scores)}
    rank_by_text = {piece.text: rank_by_score[piece.score] for piece in pieces}
    for piece in pieces:
        boundaries, merges = list(range(len(piece.text) + 1)), []
        while candidates := [
            (rank_by_text[merged_text], start, middle, end)
            for start, middle, end in zip(boundaries, boundaries[1:], boundaries[2:])
            if (merged_text := piece.text[start:end]) in rank_by_text
        ]:
            merges.append(Merge(*min(candidates)))
            boundaries.remove(merges[-1].middle)
        if len(boundaries) == 2:
            yield piece._replace(merges=tuple(merges))


def _build_pre_tokenizer(model_bytes: bytes, pieces: list[Piece]) -> PreTokenizer:
    is_joinable_pair = np.zeros(2**16, bool)
    for left, right in {pair for piece in pieces for pair in pairwise(piece.text)}:
        is_joinable_pair[left.encode()[-1] << 8 | right.encode()[0]] = True

    word_model = ModelProto.FromString(model_bytes)
    normalizer = word_model.normalizer_spec
    rewrites_text = (
        bool(normalizer.precompiled_charsmap) or normalizer.remove_extra_whitespaces
    )
    adds_prefix = normalizer.add_dummy_prefix
    normalizer.precompiled_charsmap = b""
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
    return PreTokenizer(
        model_bytes,
        word_model.SerializeToString(),
        rewrites_text,
        adds_prefix,
        is_joinable_pair,
    )
