"""Vectorised DC3 (difference cover modulo 3) suffix sorting (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from paysieve.llm import arrays


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. All ``symbols`` must be positive."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.append(symbols.astype(np.int64), [0, 0, 0])
    alphabet_size = int(text.max()) + 1

    # Rank the triples at positions 1 and 2 modulo 3. The mod-1 class ends in padding, which separates the two classes.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    pair_keys = text[sample] * alphabet_size + text[sample + 1]
    if alphabet_size**3 >= 2**63:
        pair_keys = _argsort_and_rank(pair_keys)[1]
    order, triple_ranks = _argsort_and_rank(
        pair_keys * alphabet_size + text[sample + 2]
    )

    # If any ranks are tied, recurse on the rank sequence to order the sample suffixes.
    if triple_ranks[order[-1]] < len(sample):
        order = suffix_array(triple_ranks)
    sample = sample[order]
    ranks, rank_count = np.zeros(size + 3, np.int64), len(sample) + 1
    ranks[sample] = np.arange(1, rank_count)

    def sort_key(positions: np.ndarray) -> np.ndarray:
        """Combine each suffix's first symbol with the rank of the next suffix, which must already be ranked."""
        return text[positions] * rank_count + ranks[positions + 1]

    mod0 = np.arange(0, size, 3)
    mod0 = mod0[np.argsort(sort_key(mod0))]

    # Merge by counting the sample suffixes that sort before each mod-0 suffix. Mod-1 and mod-0 compare by one symbol and
    # a rank. Advancing one symbol maps mod-0 to mod-1 and mod-2 to mod-0, so the mod-1 counts determine the mod-2 counts.
    sample = sample[sample < size]
    is_mod1 = sample % 3 == 1
    mod1, mod2 = sample[is_mod1], sample[~is_mod1]
    n_smaller_mod1 = np.searchsorted(sort_key(mod1), sort_key(mod0))
    ranks[size:], rank_count = 0, 2 * len(mod1) + 2
    ranks[mod1], ranks[mod0] = 2 * np.arange(1, len(mod1) + 1), 2 * n_smaller_mod1 + 1
    mod0_indices = (
        np.arange(len(mod0))
        + n_smaller_mod1
        + np.searchsorted(sort_key(mod2), sort_key(mod0))
    )

    merged = np.empty(size, np.int64)
    is_sample = np.ones(size, bool)
    merged[mod0_indices], is_sample[mod0_indices] = mod0, False
    merged[is_sample] = sample
    return merged


def _argsort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the one-based dense rank of each key."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(arrays.run_start_mask(keys[order]))
    return order, ranks


def unique_window_mask(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Flag the start of each ``width``-byte window that fits within one string and occurs once across all strings."""
    string_ids = arrays.offsets_to_segment_ids(offsets)
    mask = np.arange(len(data)) + width <= offsets[1:][string_ids]

    # Append a distinct terminator to each string, so the longest string bounds the recursion depth.
    symbols = np.insert(
        data.astype(np.int64) + 1, offsets[1:], 257 + np.arange(len(offsets) - 1)
    )
    positions = np.insert(np.where(mask, np.arange(len(data)), -1), offsets[1:], -1)[
        suffix_array(symbols)
    ]
    positions = positions[positions >= 0]

    # Suffixes that start with the same window are now adjacent.
    step, chunks = (8, arrays.sliding_uint64(data)) if width >= 8 else (1, data)
    left, right = positions[:-1], positions[1:]
    for offset in (width - step, *range(0, width - step, step)):
        is_match = chunks[left + offset] == chunks[right + offset]
        left, right = left[is_match], right[is_match]
    mask[left] = mask[right] = False
    return mask
