"""Bounded Levenshtein distance for texts that are too long for Spark's built-in function."""

from __future__ import annotations

import numpy as np

# After an edit, the greedy alignment resynchronizes once this many consecutive characters match.
ANCHOR_CHARS = 12
# Number of columns processed before the band of the dynamic programming (DP) matrix advances.
COLUMNS_PER_BLOCK = 96


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _find_first_mismatch(a: str, b: str, at: int, shift: int) -> int:
    """Return the first index ``i >= at`` where ``a[i] != b[i + shift]`` or either string ends."""
    step, end = 16, min(len(a), len(b) - shift)
    while step:
        if at + step <= end and b.startswith(a[at : at + step], at + shift):
            at, step = at + step, 2 * step
        else:
            step //= 2
    return at


def upper_bound(a: str, b: str, limit: int) -> int:
    """Return the edit count of a linear-time greedy alignment, stopping soon after `limit` edits."""
    a_pos = aligned_end = shift = cost = 0
    while a_pos < len(a) and cost + a_pos - aligned_end <= limit:
        gap = a_pos - aligned_end
        b_start = aligned_end + shift
        b_pos = b.find(
            a[a_pos : a_pos + ANCHOR_CHARS], b_start, b_start + 8 * (gap + ANCHOR_CHARS)
        )
        if b_pos < 0:
            a_pos += 1 + gap // 8
            continue
        while a_pos > aligned_end and b_pos > b_start and a[a_pos - 1] == b[b_pos - 1]:
            a_pos, b_pos = a_pos - 1, b_pos - 1
        cost = cost + max(a_pos - aligned_end, b_pos - b_start)
        shift = b_pos - a_pos
        a_pos = aligned_end = _find_first_mismatch(a, b, a_pos, shift)
    return cost + max(len(a) - aligned_end, len(b) - aligned_end - shift)


def distance(a: str, b: str, limit: int) -> int:
    """Return the edit distance, or ``limit + 1`` if it exceeds `limit`.

    Each column of the DP matrix is stored as two bit vectors, ``vp`` and ``vn``, that mark the rows
    with positive and negative vertical deltas (Myers, "A Fast Bit-Vector Algorithm for Approximate
    String Matching", 1999). Only the band of rows reachable by an alignment within the limit is
    kept, and the computation stops early once the score on the final diagonal exceeds the limit.
    """
    if len(a) < len(b):
        a, b = b, a
    length_diff = len(a) - len(b)
    prefix_len = _find_first_mismatch(a, b, 0, 0)
    rows = code_points(a)[prefix_len:]
    columns = code_points(b)[prefix_len:]
    slack = (limit - length_diff) // 2
    score = length_diff
    top = bottom = top_score = vp = vn = 0
    for start in range(0, len(columns), COLUMNS_PER_BLOCK):
        if score > limit:
            break
        block = columns[start : start + COLUMNS_PER_BLOCK]
        band_shift = max(start - slack, 0) - top
        top_score += _vertical_delta(vp, vn, band_shift)
        vp = (vp | -1 << bottom - top) >> band_shift
        vn = vn >> band_shift
        top = top + band_shift
        bottom = min(start + len(block) + length_diff + slack, len(rows))
        band_mask = (1 << bottom - top) - 1
        vp &= band_mask
        for match_mask in _build_match_masks(block, rows[top:bottom]):
            d0 = ((match_mask & vp) + vp ^ vp | match_mask | vn) & band_mask
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            vn = hp & d0
            vp = ((vp & d0) << 1 | band_mask ^ (d0 | hp)) & band_mask
        top_score += len(block)
        score = top_score + _vertical_delta(
            vp, vn, start + len(block) + length_diff - top
        )
    return min(score, limit + 1)


def _vertical_delta(vp: int, vn: int, rows: int) -> int:
    mask = (1 << rows) - 1
    return (vp & mask).bit_count() - (vn & mask).bit_count()


def _build_match_masks(block: np.ndarray, rows: np.ndarray) -> list[int]:
    """Return a bitmask of the matching rows for each character in the block."""
    characters = block.tolist()
    unique_chars = list(set(characters))
    packed = np.packbits(
        np.array(unique_chars, rows.dtype)[:, None] == rows, axis=1, bitorder="little"
    )
    masks = {
        char: int.from_bytes(bits, "little") for char, bits in zip(unique_chars, packed)
    }
    return [masks[char] for char in characters]


def edits(a: str, b: str, enough: int, limit: int) -> int:
    """Return the cheaper `upper_bound` if it is at most `enough`, else `distance` bounded by `limit`."""
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    estimate = upper_bound(a, b, enough)
    return estimate if estimate <= enough else distance(a, b, min(limit, estimate))
