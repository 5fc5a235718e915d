"""NumPy helpers for sliding windows over a single text."""

import numpy as np

# An odd multiplier with well-mixed bits, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 2**64)


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**64, of every window of `length` unsigned values."""
    n_windows = len(values) - length + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    prefixes = _prefix_sums(values)
    return (prefixes[length:] - prefixes[:n_windows]) * _powers(BASE, n_windows)


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a well-mixed hash of each half-open range of unsigned values. None may be empty."""
    prefixes = _prefix_sums(values)
    hashes = (prefixes[ends] - prefixes[starts]) * _powers(BASE, len(values) + 1)[
        starts + 1
    ]
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(BASE)


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of every window of `length` values."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        values = np.minimum(values[:-step], values[step:])
        current_length += step
    return values


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any of the half-open ranges."""
    start_counts, end_counts = (
        np.bincount(np.clip(x, 0, size), minlength=size + 1) for x in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def mask_to_ranges(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the maximal half-open ranges where the mask is true."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    prefixes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(INVERSE_BASE, len(values)), out=prefixes[1:])
    return prefixes


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
