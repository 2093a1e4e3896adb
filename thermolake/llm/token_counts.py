"""Count tokens without materializing them, by dynamic programming over a trie of distinct words.

The forward score of a prefix (the score of its best segmentation into pieces) does not depend on
what follows. Each task therefore inserts the distinct words of its texts into a trie and scores
each node once, regardless of how many words share that prefix or how often they occur. A word's
token count is stored at its terminal node. The trie is built and scored level by level, with one
array per level.

In a BPE model the scores are merge ranks, and a piece may only follow one that BPE would leave
unmerged next to it. This allows only one path, so the counts match the BPE encoder's as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from thermolake.functions.columns import ColumnOrName
from thermolake.llm import arrays
from thermolake.llm.pieces import Piece, PieceModel, to_code_points, is_overlong
from thermolake.llm.texts import TextBuffer, map_text_chunks

# Use large chunks: the more text a trie covers, the more words and prefixes are shared.
_CHUNK_BYTES = 2**23

_CHARACTER_BITS = 21
_NO_MERGE_RANK = 2**31 - 1


def token_count(text: ColumnOrName, model: PieceModel) -> Column:
    """Return the number of tokens the whole text encodes to, or 0 for null and empty texts."""
    pre_tokenizer = model.pre_tokenizer
    counter = TrieCounter.of(model)

    def count_tokens(texts: pa.Array) -> np.ndarray:
        words = pre_tokenizer.words(texts)
        distinct_words, indices = words.dictionary()
        is_long = is_overlong(distinct_words)
        counts = np.empty(len(distinct_words), np.int64)
        counts[~is_long] = counter.terminal_counts(distinct_words.filter(~is_long))
        counts[is_long] = pre_tokenizer.encode_singly(
            distinct_words.filter(is_long)
        ).value_lengths()
        return arrays.sums(counts[indices], words.offsets)

    return map_text_chunks(count_tokens, text, "BIGINT", _CHUNK_BYTES)


@dataclass(frozen=True)
class MergeRules:
    """Determines which adjacent pieces BPE leaves unmerged.

    Arrays indexed by piece id have an extra trailing entry for id -1.
    """

    ranks: np.ndarray
    left_halves: np.ndarray
    right_halves: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, pieces: list[Piece], vocab_size: int) -> MergeRules:
        ids = {piece.text: piece.id for piece in pieces}
        ranks, left_halves, right_halves = np.full((3, vocab_size + 1), -1)
        pair_ranks = {}
        for piece_id, text, _, merges in pieces:
            if not merges:
                continue
            ranks[piece_id], _, merge_point, _ = merges[-1]
            left_halves[piece_id] = ids.get(text[:merge_point], -1)
            right_halves[piece_id] = ids.get(text[merge_point:], -1)
            for split in range(1, len(text)):
                if text[:split] in ids and text[split:] in ids:
                    pair_ranks[_pack_pair(ids[text[:split]], ids[text[split:]])] = (
                        ranks[piece_id]
                    )
        return cls(ranks, left_halves, right_halves, *_to_sorted_arrays(pair_ranks))

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE builds both pieces of each pair without merging across the boundary.

        The merges of both pieces are undone in reverse order. At each step, the symbols on either
        side of the boundary must not form a piece with a better rank than the merge just undone.
        """
        distinct_pairs, indices = _factorise(_pack_pair(left, right))
        left = (distinct_pairs >> 32) - 1
        right = (distinct_pairs & 0xFFFFFFFF) - 1
        is_unmerged = np.ones(len(distinct_pairs), bool)
        pending = np.arange(len(distinct_pairs))
        rank_limit = np.full(len(distinct_pairs), _NO_MERGE_RANK)
        while len(pending):
            boundary_rank = arrays.lookup_sorted(
                self.pairs, self.pair_ranks, _pack_pair(left, right), _NO_MERGE_RANK
            )
            crosses_boundary = boundary_rank < rank_limit
            is_unmerged[pending[crosses_boundary]] = False
            left_rank = self.ranks[left]
            right_rank = self.ranks[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self.right_halves[left], left)
            right = np.where(undo_left, right, self.left_halves[right])
            active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            pending = pending[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_unmerged[indices]


@dataclass(frozen=True)
class TrieCounter:
    """Counts tokens per word, using an automaton to find the pieces that end at each trie node."""

    transitions: np.ndarray
    next_states: np.ndarray
    piece_of_state: np.ndarray
    scores: np.ndarray
    merge_rules: MergeRules | None

    @classmethod
    def of(cls, model: PieceModel) -> TrieCounter:
        vocab_size = len(model.surfaces)
        scores = np.full(vocab_size + 1, model.unknown_score)
        transitions, piece_of_state = {}, [-1]
        for piece in model.pieces:
            state = 0
            for character in piece.text:
                key = state << _CHARACTER_BITS | ord(character)
                state = transitions.setdefault(key, len(piece_of_state))
                if state == len(piece_of_state):
                    piece_of_state.append(-1)
            piece_of_state[state], scores[piece.id] = piece.id, piece.score
        rules = MergeRules.of(model.pieces, vocab_size) if model.is_bpe else None
        return cls(
            *_to_sorted_arrays(transitions),
            np.array([*piece_of_state, -1]),
            scores,
            rules,
        )

    def terminal_counts(self, words: pa.Array) -> np.ndarray:
        """Return each word's token count. Out-of-vocabulary characters take one token per byte."""
        characters = to_code_points(TextBuffer.of(words))
        lengths = pc.utf8_length(words).to_numpy()
        word_starts = arrays.counts_to_offsets(lengths)[:-1]
        forward_scores = np.zeros(len(characters) + 1)
        counts = np.zeros(len(forward_scores), np.int64)
        last_piece = np.full(len(forward_scores), -1)

        word_nodes = np.zeros(len(words), np.int64)
        active_words = np.arange(len(words))
        level_nodes = np.zeros(1, np.int64)
        partial_matches = []
        for depth in range(lengths.max(initial=0)):
            active_words = active_words[lengths[active_words] > depth]
            edges = (
                word_nodes[active_words] << _CHARACTER_BITS
                | characters[word_starts[active_words] + depth]
            )
            edges, edge_indices = _factorise(edges)
            parents = edges >> _CHARACTER_BITS
            edge_labels = edges & (2**_CHARACTER_BITS - 1)
            partial_matches = self._advanced(
                partial_matches, parents, parents - level_nodes[0], edge_labels
            )
            level_nodes = level_nodes[-1] + 1 + np.arange(len(edges))
            word_nodes[active_words] = level_nodes[edge_indices]

            forward_scores[level_nodes] = -np.inf
            for length, (states, origins) in reversed(
                list(enumerate(partial_matches, 1))
            ):
                pieces = self.piece_of_state[states]
                ends = np.flatnonzero((pieces >= 0) | (length == 1))
                ends = self._improving(
                    ends, level_nodes, origins, pieces, forward_scores, last_piece
                )
                nodes = level_nodes[ends]
                origins = origins[ends]
                pieces = pieces[ends]
                num_tokens = np.where(pieces >= 0, 1, _utf8_sizes(edge_labels[ends]))
                forward_scores[nodes] = forward_scores[origins] + self.scores[pieces]
                counts[nodes], last_piece[nodes] = counts[origins] + num_tokens, pieces
        return counts[word_nodes]

    def _advanced(
        self,
        matches: list,
        parents: np.ndarray,
        parent_indices: np.ndarray,
        edge_labels: np.ndarray,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Advance the partial matches by one character.

        For each match length, return the automaton state for each node's suffix of that length and
        the node preceding the suffix. The state is -1 if no piece starts with the suffix.
        """
        inherited = [
            (states[parent_indices], origins[parent_indices])
            for states, origins in matches
        ]
        next_matches = []
        for states, origins in [(np.zeros_like(parents), parents), *inherited]:
            active = np.flatnonzero(states >= 0)
            keys = states[active] << _CHARACTER_BITS | edge_labels[active]
            states[active] = arrays.lookup_sorted(
                self.transitions, self.next_states, keys, -1
            )
            next_matches.append((states, origins))
        while len(next_matches) > 1 and next_matches[-1][0].max() < 0:
            next_matches.pop()
        return next_matches

    def _improving(
        self,
        ends: np.ndarray,
        level_nodes: np.ndarray,
        origins: np.ndarray,
        pieces: np.ndarray,
        forward_scores: np.ndarray,
        last_piece: np.ndarray,
    ) -> np.ndarray:
        """Filter ``ends`` to the candidates whose piece is allowed and improves the forward score.

        ``ends`` holds indices into ``level_nodes``.
        """
        ends = ends[
            forward_scores[origins[ends]] + self.scores[pieces[ends]]
            > forward_scores[level_nodes[ends]]
        ]
        if self.merge_rules is None:
            return ends
        return ends[
            self.merge_rules.stay_apart(last_piece[origins[ends]], pieces[ends])
        ]


def _pack_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return (left + 1) << 32 | (right + 1)


def _factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _to_sorted_arrays(mapping: dict[int, int]) -> np.ndarray:
    return np.array(sorted(mapping.items()), np.int64).reshape(-1, 2).T.copy()


def _utf8_sizes(code_points: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
