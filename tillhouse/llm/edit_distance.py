"""Check whether the Levenshtein distance between two strings is within a threshold."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import code_points

_ANCHOR_LENGTH = 6
_ANCHOR_SEARCH_RANGE = 48
COLUMNS_AT_ONCE = 512
# Pairs with a higher threshold need too wide a band for the vectorised path and are aligned individually.
_MAX_EDITS_PER_LANE = 1000
_DIAGONALS_AT_ONCE, _LANE_STEPS = 1 << 17, 24


def _greedy_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the distance by greedily matching short anchors from ``left`` in ``right``."""
    cost = left_pos = right_pos = 0
    for start in range(0, len(left), _ANCHOR_LENGTH):
        anchor = left[start : start + _ANCHOR_LENGTH]
        skipped = start - left_pos
        match_pos = right.find(
            anchor, right_pos, right_pos + skipped + _ANCHOR_SEARCH_RANGE
        )
        if match_pos >= 0:
            cost += max(skipped, match_pos - right_pos)
            left_pos = start + len(anchor)
            right_pos = match_pos + len(anchor)
    return cost + max(len(left) - left_pos, len(right) - right_pos)


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _unpack_bits(bits: int, count: int) -> np.ndarray:
    packed = np.frombuffer(bits.to_bytes(count // 8 + 1, "little"), np.uint8)
    return np.unpackbits(packed, count=count, bitorder="little").view(np.int8)


def _advance_column(column: np.ndarray, left: str, right: str) -> np.ndarray:
    """Advance a distance matrix column across ``right``, storing its deltas in two bit vectors (Myers, 1999)."""
    codes = np.frombuffer(left.encode("utf-32-le"), np.uint32)
    deltas = np.diff(column)
    match_masks = {char: _pack_bits(codes == ord(char)) for char in set(right)}
    v_plus = _pack_bits(deltas > 0)
    v_minus = _pack_bits(deltas < 0)
    mask = (1 << len(left)) - 1
    for char in right:
        matches = match_masks[char] | v_minus
        diag_zero = (((matches & v_plus) + v_plus) ^ v_plus) | matches
        h_plus = (v_minus | (diag_zero | v_plus) ^ mask) << 1 | 1
        h_minus = (v_plus & diag_zero) << 1
        v_plus = (h_minus | (diag_zero | h_plus) ^ mask) & mask
        v_minus = h_plus & diag_zero & mask
    return np.cumsum(
        np.append(
            column[0] + len(right),
            _unpack_bits(v_plus, len(left)) - _unpack_bits(v_minus, len(left)),
        )
    )


def _within_band(left: str, right: str, max_edits: int) -> bool:
    """Compute only the matrix rows that can still finish within ``max_edits``, exiting early if none remain."""
    column, top = np.arange(len(left) + 1), 0
    for offset in range(0, len(right), COLUMNS_AT_ONCE):
        length_diffs = np.abs(
            len(left) - top - np.arange(len(column)) - (len(right) - offset)
        )
        if not len(active_rows := np.flatnonzero(column + length_diffs <= max_edits)):
            return False
        column = column[active_rows[0] : active_rows[-1] + 1]
        top = top + active_rows[0]
        rows = left[top : top + len(column) - 1 + COLUMNS_AT_ONCE]
        column = np.append(
            column, column[-1] + np.arange(1, len(rows) + 2 - len(column))
        )
        column = _advance_column(column, rows, right[offset : offset + COLUMNS_AT_ONCE])
    return top + len(column) > len(left) and column[-1] <= max_edits


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    if left[:_ANCHOR_LENGTH] != right[:_ANCHOR_LENGTH]:
        high = min(high, _ANCHOR_LENGTH)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which does not change the edit distance."""
    prefix_length = _common_prefix_length(left, right) if left[:1] == right[:1] else 0
    left = left[prefix_length:]
    right = right[prefix_length:]
    suffix_length = (
        _common_prefix_length(left[::-1], right[::-1]) if left[-1:] == right[-1:] else 0
    )
    return left[: len(left) - suffix_length], right[: len(right) - suffix_length]


def within_edits(left: str, right: str, max_edits: int) -> bool:
    """Check for Levenshtein distance at most ``max_edits``. A cheap upper bound resolves most near-duplicates."""
    return _greedy_upper_bound(left, right) <= max_edits or _within_band(
        left, right, max_edits
    )


def _padded_code_points(
    texts: list[str], padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts``, padded at both ends, plus each text's offset and length."""
    lengths = np.array([*map(len, texts)])
    return (
        code_points("".join([" " * padding, *texts, " " * padding])),
        padding + np.cumsum(lengths) - lengths,
        lengths,
    )


def _extract_windows(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return one column of ``length`` code points per offset in ``starts``, zero-padded past the end of its text."""
    windows = np.ndarray(
        (len(codes) - length + 1, length), codes.dtype, codes, strides=codes.strides * 2
    )
    in_bounds = np.arange(length, dtype=np.int16)[:, None] < np.minimum(
        ends - starts, length
    ).astype(np.int16)
    return windows[starts].T.copy() * in_bounds


def _within_band_vectorised(
    longer: list[str], shorter: list[str], max_edits: np.ndarray
) -> np.ndarray:
    """Run the banded edit distance check on many pairs at once (Ukkonen, 1985).

    Each pair occupies one lane: a column of ``even`` and ``odd`` holding the latest cost on each diagonal. The two
    arrays are updated alternately, as each depends only on the other. Costs never decrease along a diagonal, so a pair
    is dropped as soon as its target diagonal (the one through the final cell) determines the result. Characters
    before a text affect no cost, and zero padding after both texts affects none on the target diagonal.
    """
    max_threshold = int(max_edits.max())
    height = max_threshold // 2 + 2
    span = height + _LANE_STEPS
    (rows, row_starts, n_rows), (cols, col_starts, n_cols) = _padded_code_points(
        longer, 2 * span
    ), _padded_code_points(shorter, 2 * span)
    length_diffs = n_rows - n_cols
    is_within = np.zeros(len(max_edits), bool)
    shift = ((max_edits - length_diffs) // 2 + 1) // 2
    # The first and last diagonals are sentinels whose cost always exceeds the threshold.
    costs = np.abs(
        np.arange(-1, 2 * height + 1, dtype=np.int16)[:, None]
        - 2 * shift.astype(np.int16)
    )
    costs[[0, -1]] = max_threshold + 1
    costs = costs.astype(np.min_scalar_type(max_threshold + _LANE_STEPS + 2))
    bounds = [
        row_starts - shift,
        row_starts + n_rows,
        col_starts + shift - height + 1,
        col_starts + n_cols,
    ]
    lanes = np.stack(
        [
            np.arange(len(max_edits)),
            2 * shift + length_diffs + 1,
            n_cols + length_diffs // 2,
            *bounds,
        ]
    )
    offset = 0
    while lanes.size:
        (
            active,
            target_diagonals,
            total_steps,
            row_starts,
            row_ends,
            col_starts,
            col_ends,
        ) = lanes
        row_windows = _extract_windows(rows, row_starts + offset, row_ends, span)
        reversed_col_windows = _extract_windows(
            cols, col_starts + offset, col_ends, span
        )[::-1].copy()
        odd = np.minimum(costs[::2], costs[0])
        even = np.minimum(costs[1::2], costs[0])
        phases = (even[:-1], odd[:-1], odd[1:]), (odd[1:], even[:-1], even[1:])
        mismatch = np.empty((height, len(active)), bool)
        indel = np.empty_like(odd[1:])
        ones = np.ones_like(odd[1:])
        for step in range(_LANE_STEPS):
            col_codes = reversed_col_windows[_LANE_STEPS - step : span - step]
            for top, (current, prev_diagonal, next_diagonal) in enumerate(phases, step):
                current += np.not_equal(
                    row_windows[top : top + height], col_codes, out=mismatch
                ).view(np.uint8)
                np.minimum(prev_diagonal, next_diagonal, out=indel)
                indel += ones
                np.minimum(current, indel, out=current)
        costs[::2], costs[1::2], offset = odd, even, offset + _LANE_STEPS
        remaining_edits = (
            max_edits[active] - costs[target_diagonals, np.arange(len(active))]
        )
        is_within[active] = remaining_edits >= 0
        is_unresolved = (remaining_edits >= 0) & (
            remaining_edits < total_steps - offset
        )
        if not is_unresolved.all():
            lanes = lanes.compress(is_unresolved, axis=1)
            costs = costs.compress(is_unresolved, axis=1)
    return is_within


def batch_within_edits(
    left_texts: list[str], right_texts: list[str], max_edits: np.ndarray
) -> np.ndarray:
    """Evaluate ``within_edits`` for many pairs. Pairs with similar thresholds are batched, which is much faster."""
    pairs = [*map(_strip_common_affixes, left_texts, right_texts)]
    pairs = [pair if len(pair[0]) >= len(pair[1]) else pair[::-1] for pair in pairs]
    longer_lengths, shorter_lengths = (
        np.array([len(pair[side]) for pair in pairs], int) for side in (0, 1)
    )
    is_within = longer_lengths - shorter_lengths <= max_edits
    is_unresolved = is_within & (longer_lengths > max_edits)
    can_vectorise = max_edits <= _MAX_EDITS_PER_LANE
    pending = np.flatnonzero(is_unresolved & can_vectorise)
    pending = pending[np.argsort(-max_edits[pending])]
    while len(pending):
        batch, pending = np.split(
            pending, [_DIAGONALS_AT_ONCE // (max_edits[pending[0]] + _LANE_STEPS)]
        )
        sides = ([pairs[idx][side] for idx in batch.tolist()] for side in (0, 1))
        is_within[batch] = _within_band_vectorised(*sides, max_edits[batch])
    for idx in np.flatnonzero(is_unresolved & ~can_vectorise).tolist():
        is_within[idx] = within_edits(*pairs[idx], int(max_edits[idx]))
    return is_within
