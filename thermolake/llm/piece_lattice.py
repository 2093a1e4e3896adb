"""Optimal subword segmentation, implemented as a relational query.

Each word's substrings are joined to the piece table. The matches form the edges of the word's
lattice, and a single ``aggregate`` runs the Viterbi recurrence over them. A single character is
always a valid step, so it needs no edge: it fills gaps in a path without affecting the score.

* In a **unigram** model, an edge's weight is its piece's score minus the scores of its characters.
* In a **BPE** model, scores are merge ranks, and BPE greedily applies the best available merge.
  Each candidate merge in the word is therefore assigned one bit, with higher bits for better
  merges, and an edge sets the bits of the merges that build its piece.

In both cases the highest-scoring path matches the output of the model's own encoder.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.folders import materialize
from thermolake.llm.pieces import MAX_WORD_BYTES, Piece, PieceModel

# A path step packs the piece id into these low bits and the starting byte offset above them.
ID_BITS = 24

# A word's merge bitmask must fit in a positive BIGINT.
MAX_MERGES = 63

_MIN_PIECE_LENGTH = 2


class Lattice:
    """A model's piece table, materialized for joins. Its size scales with the vocabulary."""

    def __init__(self, spark: SparkSession, model: PieceModel) -> None:
        self._is_bpe = model.is_bpe
        self._table = materialize(
            spark.createDataFrame(_build_piece_table(model)).coalesce(1), "pieces"
        )

    def best_paths(
        self, words_df: DataFrame, key_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``key_cols``, ``word`` and the best ``path`` for each row.

        Rows must be distinct and words of bounded length. The path has one step per multi-character
        piece, including intermediate BPE merges. It is null if the word has more than
        ``MAX_MERGES`` candidate merges. No shuffle is needed if ``words_df`` is already partitioned
        by ``key_cols`` or by word.
        """
        steps = F.sort_array(F.collect_list("step"), asc=False).alias("steps")
        edge = F.struct(
            (F.col("start") + F.col("size")).alias("end"), "start", "step", "weight"
        )
        lattices_df = (
            self._edges(words_df.select(*key_cols, "word"))
            .select(*key_cols, "word", "step", edge.alias("edge"))
            .groupBy(*key_cols, "word")
            .agg(F.sort_array(F.collect_list("edge")).alias("edges"), steps)
        )
        path = _best_bpe_path() if self._is_bpe else _best_unigram_path()
        return lattices_df.select(*key_cols, "word", path.alias("path"))

    def _edges(self, words_df: DataFrame) -> DataFrame:
        """Return an edge per matching piece, plus a placeholder edge per unmatched byte pair.

        The three-byte prefix at each position determines which substring lengths to look up.
        """
        prefixes_df = self._table.where("sizes IS NOT NULL").selectExpr(
            "piece AS head", "sizes"
        )
        pieces_df = self._table.where("step IS NOT NULL").drop("sizes")
        starts_expr = "posexplode(array_repeat(0, greatest(length(bytes) - 1, 1))) AS (start, zero)"
        return (
            words_df.selectExpr("*", "binary(word) AS bytes")
            .selectExpr("*", starts_expr)
            .withColumn(
                "head", F.expr(f"substring(bytes, start + 1, {_MIN_PIECE_LENGTH + 1})")
            )
            .join(F.broadcast(prefixes_df), "head", "left")
            .withColumn(
                "size", F.explode(F.coalesce("sizes", F.lit([_MIN_PIECE_LENGTH])))
            )
            .where(f"size = {_MIN_PIECE_LENGTH} OR start + size <= length(bytes)")
            .withColumn("piece", F.expr("substring(bytes, start + 1, size)"))
            .join(F.broadcast(pieces_df), "piece", "left")
            .where(f"size = {_MIN_PIECE_LENGTH} OR step IS NOT NULL")
            .withColumn("step", _shift_step(F.col("step"), F.col("start")))
        )


def _viterbi(
    initial_score: Column, add_edge: Callable[[Column, Column], Column]
) -> Column:
    """Return the best score over ``edges``, which must be sorted by end and end at every position.

    The accumulator holds the best score up to each position. Inserting is cheaper than replacing,
    and is safe because the older scores it shifts right are also attainable at their new positions.
    """

    def relax(scores: Column, edge: Column) -> Column:
        end = edge["end"]
        candidate = add_edge(scores[edge["start"]], edge)
        return F.array_insert(
            scores, end + 1, F.greatest(scores[end - 1], scores[end], candidate)
        )

    nullable_scores = F.array(initial_score, initial_score, F.lit(None))
    return F.aggregate(
        "edges", nullable_scores, relax, lambda scores: F.array_max(scores)
    )


def _best_bpe_path() -> Column:
    def add_edge(score: Column, edge: Column) -> Column:
        def set_merge_bit(bitmask: Column, merge: Column) -> Column:
            position = F.array_position(
                "steps", _shift_step(merge, edge["start"])
            ).cast("int")
            return bitmask.bitwiseOR(
                F.call_function("shiftleft", F.expr("1L"), position - 1)
            )

        return F.aggregate(edge["weight"], score, set_merge_bit)

    def get_applied_merges(score: Column) -> Column:
        return F.filter("steps", lambda _, index: F.bit_get(score, index) == 1)

    best_path = F.transform(
        F.array(_viterbi(F.expr("0L"), add_edge)), get_applied_merges
    )[0]
    return F.when(F.size("steps") <= MAX_MERGES, best_path)


def _best_unigram_path() -> Column:
    def add_edge(score: Column, edge: Column) -> Column:
        gain = score["gain"] + edge["weight"]
        path = F.array_append(score["path"], edge["step"])
        return F.struct(gain.alias("gain"), path.alias("path"))

    initial_score = F.expr(
        "CAST(struct(0, array()) AS STRUCT<gain: DOUBLE, path: ARRAY<BIGINT>>)"
    )
    return _viterbi(initial_score, add_edge)["path"]


def _shift_step(step: Column, start: Column) -> Column:
    return step + F.shiftleft(start, ID_BITS)


def _build_piece_table(model: PieceModel) -> pa.Table:
    """Build a table of ``step`` and ``weight`` per ``piece``, and ``sizes`` per 3-byte prefix."""
    pieces_by_text = {piece.text: piece for piece in model.pieces}
    unknown_score = model.unknown_score

    def pack_merges(piece: Piece) -> list[int]:
        return [
            (rank * MAX_WORD_BYTES + len(piece.text[:start].encode())) << ID_BITS
            | pieces_by_text[piece.text[start:end]].id
            for rank, start, _, end in piece.merges
        ]

    def compute_gain(piece: Piece) -> float:
        char_pieces = (pieces_by_text.get(char) for char in piece.text)
        return piece.score - sum(
            char.score if char else unknown_score for char in char_pieces
        )

    rows = defaultdict(dict)
    for piece in (piece for piece in model.pieces if len(piece.text) > 1):
        piece_bytes, weight = piece.text.encode(), (
            pack_merges(piece) if model.is_bpe else compute_gain(piece)
        )
        rows[piece_bytes].update(
            step=weight[-1] if model.is_bpe else piece.id, weight=weight
        )
        rows[piece_bytes[: _MIN_PIECE_LENGTH + 1]].setdefault(
            "sizes", {_MIN_PIECE_LENGTH}
        ).add(len(piece_bytes))
    column_types = {
        "piece": pa.binary(),
        "step": pa.int64(),
        "weight": pa.list_(pa.int64()) if model.is_bpe else pa.float64(),
        "sizes": pa.list_(pa.int32()),
    }
    records = [{"piece": piece_bytes, **row} for piece_bytes, row in rows.items()]
    return pa.Table.from_pylist(records, pa.schema(column_types))
