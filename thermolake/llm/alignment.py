"""Banded edit (Levenshtein) distance between two sequences."""

from __future__ import annotations

import numpy as np

# The number of columns processed before the band shifts down.
_STRIPE_WIDTH = 64

# Most near-duplicates align close to the diagonal, so start narrow and widen the band by this factor.
_FIRST_SLACK, _WIDENING = 64, 8


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between the sequences is at most ``max_distance``.

    Each diagonal an alignment uses beyond those required by the length difference costs two edits.
    The widest band therefore covers every alignment within ``max_distance``, so the result is exact.
    """
    max_slack = (max_distance - abs(len(left) - len(right))) // 2
    if max_slack < 0:
        return False
    left, right = _strip_common_affixes(left, right)
    slack = min(_FIRST_SLACK, max_slack)
    while banded_edit_distance(left, right, slack) > max_distance:
        if slack == max_slack:
            return False
        slack = min(slack * _WIDENING, max_slack)
    return True


def banded_edit_distance(left: np.ndarray, right: np.ndarray, slack: int) -> int:
    """Return an upper bound on the edit distance, at most the cost of the best in-band alignment.

    Uses the bit-parallel algorithm of Myers (1999). Each column of the DP matrix is stored as two
    bit vectors marking its positive and negative vertical deltas. Only rows inside the band are
    stored, so memory use is proportional to the band width.
    """
    columns, rows = sorted((left, right), key=len)
    lower_bandwidth = len(rows) - len(columns) + slack
    top = bottom = top_distance = vert_pos = vert_neg = 0
    for start in range(0, len(columns), _STRIPE_WIDTH):
        stripe = columns[start : start + _STRIPE_WIDTH]
        new_top = max(0, start - slack)
        new_bottom = min(len(rows), start + len(stripe) + lower_bandwidth)
        vert_pos |= ((1 << (new_bottom - bottom)) - 1) << (bottom - top)
        evicted_mask = (1 << (new_top - top)) - 1
        top_distance += (
            (vert_pos & evicted_mask).bit_count()
            - (vert_neg & evicted_mask).bit_count()
            + len(stripe)
        )
        vert_pos = vert_pos >> (new_top - top)
        vert_neg = vert_neg >> (new_top - top)
        top, bottom = new_top, new_bottom

        band_mask = (1 << (bottom - top)) - 1
        match_bits = np.packbits(
            stripe[:, None] == rows[top:bottom], axis=1, bitorder="little"
        )
        for column_bytes in match_bits.view(f"V{match_bits.shape[1]}").ravel().tolist():
            match_mask = int.from_bytes(column_bytes, "little")
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            )
            horiz_pos = ((vert_neg | (band_mask ^ (diag_zero | vert_pos))) << 1) | 1
            horiz_neg = (diag_zero & vert_pos) << 1
            vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & band_mask
            vert_neg = diag_zero & horiz_pos & band_mask
    return (
        top_distance + vert_pos.bit_count() - vert_neg.bit_count() + len(rows) - bottom
    )


def _strip_common_affixes(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(2):
        min_len = min(len(left), len(right))
        prefix_len = int(np.append(left[:min_len] != right[:min_len], True).argmax())
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    return left, right
