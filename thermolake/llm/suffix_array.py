"""A suffix array over a sequence of integers, with vectorised multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from thermolake.llm.arrays import is_run_start

# End-of-text marker. It never matches any symbol, including itself, so matches cannot span texts.
SENTINEL = 0


class Matches(NamedTuple):
    """Matches of a given ``length``: patterns starting at ``queries`` occur at ``starts[low:high]``."""

    length: int
    queries: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over ``symbols``, which must end with :data:`SENTINEL`.

    ``starts`` holds the start positions of the suffixes in lexicographic order.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.starts = _sort_suffixes(symbols)[np.count_nonzero(symbols == SENTINEL) :]

    def search(self, patterns: np.ndarray) -> Iterator[Matches]:
        """For each prefix length from 1, yield the suffixes of ``patterns`` whose prefix occurs.

        Each additional symbol narrows a suffix's match range with two binary searches.
        """
        queries = np.flatnonzero(patterns != SENTINEL)
        low = np.zeros_like(queries)
        high = np.full_like(queries, len(self.starts))
        depth = 0
        while len(queries):
            targets = patterns[queries + depth]
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            found = (low < high) & (targets != SENTINEL)
            queries = queries[found]
            low = low[found]
            high = high[found]
            depth = depth + 1
            yield Matches(depth, queries, low, high)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at ``depth`` is >= its target."""
        result = low.copy()
        pending = np.flatnonzero(low < high)
        low = low[pending]
        high = high[pending]
        targets = targets[pending]
        while len(pending):
            middle = (low + high) >> 1
            is_below = self.symbols[self.starts[middle] + depth] < targets
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
            if not (active := low < high).all():
                result[pending] = low
                pending = pending[active]
                low = low[active]
                high = high[active]
                targets = targets[active]
        return result


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    tied = np.arange(len(symbols))
    keys = np.sort(symbols.astype(np.int64) << 32 | tied)
    order = keys & 0xFFFFFFFF
    first_symbols = keys >> 32
    is_group_start = is_run_start(first_symbols) | (first_symbols == SENTINEL)
    ranks = np.empty_like(order)
    starts = order
    prefix_length = 1
    while True:
        ranks[starts] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        if not len(tied):
            return order
        starts = order[tied]
        keys = ranks[starts] << 32 | ranks[starts + prefix_length]
        key_order = np.argsort(keys)
        order[tied] = starts = starts[key_order]
        is_group_start = is_run_start(keys[key_order])
        prefix_length = 2 * prefix_length
