"""Minimizers as shuffle keys that co-locate identical byte windows (Roberts et al., 2004).

A window's key is the minimum hash of its substrings of a shorter seed length. Identical windows have the same key,
and adjacent windows usually share one, so a whole run of windows can be shuffled as a single record.
"""

from typing import NamedTuple

import numpy as np

from paysieve.llm import arrays

# Process positions in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class MinimizerRuns(NamedTuple):
    """Ordered runs of consecutive windows with the same key. ``recurring`` flags runs in which the seed repeats."""

    keys: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    recurring: np.ndarray


def stretches(
    data: np.ndarray, offsets: np.ndarray, width: int, seed: int
) -> MinimizerRuns:
    """Group each string's ``width``-byte windows into minimizer runs of at most ``width`` windows."""
    n_windows = max(len(data) - width + 1, 0)
    seeds_per_window = width - seed + 1
    index_mask = np.uint64((1 << (_CHUNK_SIZE + seeds_per_window).bit_length()) - 1)
    keys = np.empty(n_windows, np.uint64)
    seed_positions = np.empty(n_windows, np.uint32)
    for pos in range(0, n_windows, _CHUNK_SIZE):
        hashes = _sliding_hashes(data[pos : pos + _CHUNK_SIZE + width - 1], seed)
        indexed_hashes = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        min_indices = (
            _sliding_reduce(indexed_hashes, 1, seeds_per_window, np.minimum)
            & index_mask
        ).view(np.int64)
        keys[pos : pos + _CHUNK_SIZE], seed_positions[pos : pos + _CHUNK_SIZE] = (
            hashes[min_indices],
            min_indices + pos,
        )

    has_window = np.diff(offsets) >= width
    valid_starts = offsets[:-1][has_window]
    valid_ends = offsets[1:][has_window] - width + 1
    is_boundary = np.append(arrays.run_start_mask(keys), True)
    is_boundary[valid_starts] = is_boundary[valid_ends] = True
    bounds = np.flatnonzero(is_boundary)
    in_string = np.searchsorted(valid_starts, bounds[:-1], "right") > np.searchsorted(
        valid_ends, bounds[:-1], "right"
    )
    run_starts = bounds[:-1][in_string]
    run_ends = bounds[1:][in_string]

    split_counts = -(-(run_ends - run_starts) // width)
    starts = np.repeat(run_starts, split_counts) + width * arrays.expand_ranges(
        0, split_counts
    )
    window_counts = np.minimum(np.repeat(run_ends, split_counts) - starts, width)
    has_repeated_seed = (
        seed_positions[starts] != seed_positions[starts + window_counts - 1]
    )
    return MinimizerRuns(
        arrays.mix64(keys[starts]).view(np.int64),
        starts,
        window_counts,
        has_repeated_seed,
    )


def _sliding_hashes(data: np.ndarray, length: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * arrays.ODD_MULTIPLIER
        mixed ^= mixed >> 29
        return np.add(mixed, right, out=mixed)

    span, values = (8, arrays.sliding_uint64(data)[:-7]) if length >= 8 else (1, data)
    return _sliding_reduce(
        arrays.mix64(values.astype(np.uint64)), span, length, combine_hashes
    )


def _sliding_reduce(values: np.ndarray, span: int, length: int, combine) -> np.ndarray:
    """Reduce sliding windows of ``length`` positions by repeated doubling. Each input value covers ``span`` of them."""
    while span < length:
        step = min(span, length - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
