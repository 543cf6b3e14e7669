"""Exact bounded edit distance, using the bit-vector algorithm of Myers (1999) with the banding of Ukkonen (1985).

The dynamic programming (DP) table costs O(length * limit), so two cheap bounds are checked first. The length difference
is a lower bound. A greedy alignment is an upper bound, and resolves near-duplicates of any length in about linear time.
"""

import numpy as np

from ratingsnap.llm.batches import to_code_points

_BLOCK = 512
# Number of consecutive matching characters required to treat two texts as realigned.
_MIN_MATCH_CHARS = 16


def is_within_edit_distance(one: str, other: str, limit: int) -> bool:
    """Return whether the texts differ by at most ``limit`` character insertions, deletions and substitutions."""
    if abs(len(one) - len(other)) > limit:
        return False
    return (
        _greedy_edit_cost(one, other, limit) <= limit
        or _table_edits(one, other, limit) is not None
    )


def bounded_edit_distance(one: str, other: str, limit: int) -> int | None:
    """Return the Levenshtein distance between the texts, or None if it exceeds ``limit``."""
    return _table_edits(one, other, min(limit, _greedy_edit_cost(one, other, limit)))


def _greedy_edit_cost(one: str, other: str, limit: int) -> int:
    """Sum the cost of replacing the gaps between matching substrings, stopping once it exceeds ``limit``."""
    one_pos = other_pos = edits = 0
    while edits <= limit and (one_pos < len(one) or other_pos < len(other)):
        prefix_len = _common_prefix_length(one, one_pos, other, other_pos)
        one_pos = one_pos + prefix_len
        other_pos = other_pos + prefix_len
        one_gap, other_gap = _find_next_match(one, one_pos, other, other_pos)
        while (
            one_gap
            and other_gap
            and one[one_pos + one_gap - 1] == other[other_pos + other_gap - 1]
        ):
            one_gap, other_gap = one_gap - 1, other_gap - 1
        one_pos = one_pos + one_gap
        other_pos = other_pos + other_gap
        edits = edits + max(one_gap, other_gap)
    return edits


def _common_prefix_length(one: str, one_pos: int, other: str, other_pos: int) -> int:
    """Return the length of the common prefix of ``one[one_pos:]`` and ``other[other_pos:]``."""
    prefix_len = 0
    stride = _MIN_MATCH_CHARS
    max_len = min(len(one) - one_pos, len(other) - other_pos)
    while stride := min(stride, max_len - prefix_len):
        if one.startswith(
            other[other_pos + prefix_len : other_pos + prefix_len + stride],
            one_pos + prefix_len,
        ):
            prefix_len = prefix_len + stride
            stride = 2 * stride
        else:
            stride //= 2
    return prefix_len


def _find_next_match(
    one: str, one_pos: int, other: str, other_pos: int
) -> tuple[int, int]:
    """Return the offset from each position to a nearby common substring, or to the end of each text if none is found."""
    window = 2 * _MIN_MATCH_CHARS
    remaining = (len(one) - one_pos, len(other) - other_pos)
    while window < 2 * max(remaining):
        for offset in range(
            0, min(window, remaining[0] - _MIN_MATCH_CHARS + 1), window // 8
        ):
            match_pos = other.find(
                one[one_pos + offset : one_pos + offset + _MIN_MATCH_CHARS],
                other_pos,
                other_pos + window + _MIN_MATCH_CHARS,
            )
            if match_pos >= 0:
                return offset, match_pos - other_pos
        window *= 2
    return remaining


def _table_edits(one: str, other: str, limit: int) -> int | None:
    """Return the edit distance after trimming the common prefix and suffix, or None if it exceeds ``limit``.

    One DP column is stored for rows ``top`` to ``bottom``, as the ``score`` at the top plus bit vectors of its positive
    (``vp``) and negative (``vn``) vertical deltas. Any path outside this band would cost more than the limit.
    """
    prefix_len = _common_prefix_length(one, 0, other, 0)
    suffix_len = _common_prefix_length(
        one[prefix_len:][::-1], 0, other[prefix_len:][::-1], 0
    )
    shorter, longer = sorted(
        (text[prefix_len : len(text) - suffix_len] for text in (one, other)), key=len
    )
    edits = length_diff = len(longer) - len(shorter)
    if length_diff > limit:
        return None
    code_points = to_code_points(longer)
    slack = (limit - length_diff) // 2
    top = bottom = score = vp = vn = 0

    def score_at(row: int) -> int:
        mask = (1 << row - top) - 1
        return score + (vp & mask).bit_count() - (vn & mask).bit_count()

    for start in range(0, len(shorter), _BLOCK):
        block = shorter[start : start + _BLOCK]
        diagonal = start + len(block) + length_diff
        new_top = max(0, start - slack)
        new_bottom = min(len(longer), diagonal + slack)
        vp |= ((1 << new_bottom - bottom) - 1) << bottom - top
        score, vp, vn, top, bottom = (
            score_at(new_top),
            vp >> new_top - top,
            vn >> new_top - top,
            new_top,
            new_bottom,
        )
        window, band_mask = code_points[top:bottom], (1 << bottom - top) - 1
        match_masks = {char: _to_bitmask(window == ord(char)) for char in set(block)}
        for char in block:
            match_or_vn = match_masks[char] | vn
            diag_zero = (((match_or_vn & vp) + vp) ^ vp) | match_or_vn
            hp = (vn | ((diag_zero | vp) ^ band_mask)) << 1 | 1
            vp, vn = (
                (vp & diag_zero) << 1 | ((diag_zero | hp) ^ band_mask)
            ) & band_mask, hp & diag_zero & band_mask
        score += len(block)
        # Exiting early is safe: distances never decrease along a diagonal, and this one ends at the final distance.
        if (edits := score_at(diagonal)) > limit:
            return None
    return edits


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
