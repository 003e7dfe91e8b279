"""Sliding-window hashes and minima, computed in O(log width) vectorised operations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# The two odd multipliers of the SplitMix64 generator.
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
HALF_WORD_BITS = np.uint64(32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * MULTIPLIERS[0]
    mixed ^= mixed >> HALF_WORD_BITS
    mixed *= MULTIPLIERS[1]
    return mixed


def window_hashes(values: np.ndarray, width: int, input_width: int = 1) -> np.ndarray:
    """Hash each window of ``width`` positions, given values that each cover ``input_width``."""
    return _reduce_windows(
        values, input_width, width, lambda left, right: mix64(left) + right
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` consecutive values."""
    return _reduce_windows(values, 1, width, np.minimum)


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first value in each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _reduce_windows(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
