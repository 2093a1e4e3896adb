"""Best-fit-decreasing bin packing, computed from a histogram of item sizes.

Items of the same size are interchangeable, and the best-fit bin for one remains the best fit for
the next until it is full. The histogram is therefore enough to pack any number of items.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]


class Bin(NamedTuple):
    room: int
    number: int


class BinAssignment(NamedTuple):
    """An assignment of ``count`` items of one ``size``, starting at index ``first``, to ``bin``."""

    size: int
    first: int
    count: int
    bin: int


def best_fit_decreasing(
    histogram: Histogram, capacity: int, max_bins: int | None = None
) -> Iterator[BinAssignment]:
    """Pack ``(size, count)`` pairs, which must be sorted by size in descending order.

    Each item goes to the bin with the least remaining capacity that fits it, with ties broken by
    lowest bin number. If no bin fits, a new one is opened, even if the item exceeds ``capacity``.
    Once ``max_bins`` are open, the least loaded bin is overfilled instead.
    """
    open_bins, num_bins = _BinTreap(), 0
    for size, count in histogram:
        num_placed = 0
        while num_placed < count:
            target_bin = open_bins.pop_tightest(size)
            if target_bin is None and num_bins == max_bins:
                target_bin = open_bins.pop_tightest(open_bins.most_room())
            elif target_bin is None:
                target_bin = Bin(capacity, num_bins)
                num_bins = num_bins + 1
            num_to_place = min(count - num_placed, max(target_bin.room // size, 1))
            open_bins.add(Bin(target_bin.room - num_to_place * size, target_bin.number))
            yield BinAssignment(size, num_placed, num_to_place, target_bin.number)
            num_placed += num_to_place


def compute_balanced_capacity(histogram: Histogram, num_bins: int) -> int:
    """Return the mean load per bin, rounded up, excluding oversized items and their dedicated bins."""
    total_size = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_bins <= total_size:
            break
        total_size = total_size - size * count
        num_bins = num_bins - count
    return max(-(-total_size // num_bins), 1)


@dataclass
class _TreapNode:
    bin: Bin
    priority: float
    left: _TreapNode | None = None
    right: _TreapNode | None = None


class _BinTreap:
    """The open bins, stored in a treap (a binary search tree balanced by random priorities)."""

    def __init__(self) -> None:
        self._root: _TreapNode | None = None
        self._random = Random(0)

    def add(self, new_bin: Bin) -> None:
        left, right = _split_treap(self._root, new_bin)
        self._root = _merge_treaps(
            _merge_treaps(left, _TreapNode(new_bin, self._random.random())), right
        )

    def pop_tightest(self, size: int) -> Bin | None:
        best_fit, node = None, self._root
        while node:
            best_fit, node = (
                (node.bin, node.left)
                if node.bin.room >= size
                else (best_fit, node.right)
            )
        if best_fit is not None:
            self._root = _remove_node(self._root, best_fit)
        return best_fit

    def most_room(self) -> int:
        node = self._root
        while node.right:
            node = node.right
        return node.bin.room


def _split_treap(
    node: _TreapNode | None, key: Bin
) -> tuple[_TreapNode | None, _TreapNode | None]:
    if node is None:
        return None, None
    if node.bin < key:
        node.right, right = _split_treap(node.right, key)
        return node, right
    left, node.left = _split_treap(node.left, key)
    return left, node


def _merge_treaps(
    left: _TreapNode | None, right: _TreapNode | None
) -> _TreapNode | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right


def _remove_node(node: _TreapNode, key: Bin) -> _TreapNode | None:
    if node.bin == key:
        return _merge_treaps(node.left, node.right)
    if key < node.bin:
        node.left = _remove_node(node.left, key)
    else:
        node.right = _remove_node(node.right, key)
    return node
