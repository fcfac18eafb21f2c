"""Vectorised NumPy helpers for the string and list arrays in an Arrow batch."""

import re

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a lookup table for :func:`translate_bytes` that maps bytes matching ``pattern`` to 1 and others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_WHITE_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ASCII_LOWER = bytes(range(256)).lower()


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def unpack_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the buffer of ``values``, split at ``offsets`` (in elements, not bytes)."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values, splitting runs at ``offsets``."""
    is_boundary = np.append(run_start_mask(mask), True)
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & mask),
        np.flatnonzero(is_boundary[1:] & mask) + 1,
    )


def split(
    texts: pa.Array, byte_class_table: bytes, lower: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into tokens, returning the flattened tokens and their per-text offsets.

    A token is a maximal run of bytes matched by ``byte_class_table`` (see :func:`build_byte_class_table`).
    """
    data, offsets = unpack_strings(texts)
    if lower:
        data = translate_bytes(data, ASCII_LOWER)
    token_mask = translate_bytes(data, byte_class_table).view(bool)
    starts, ends = find_true_runs(token_mask, offsets)
    return pack_strings(
        data[token_mask], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(earlier * ODD_MULTIPLIER + later)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each string. All strings must be non-empty."""
    data, offsets = unpack_strings(strings)
    windows = sliding_uint64(data)
    lengths = np.diff(offsets)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        return chain(remaining_bytes.view(np.uint64), windows[positions] << excess_bits)

    hashes = hash_chunks(offsets[:-1], lengths)
    long_string_ids = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_string_ids] - 1) // 8
    string_ids = np.repeat(long_string_ids, extra_chunk_counts)
    chunk_offsets = 8 * expand_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        string_ids,
        hash_chunks(
            offsets[string_ids] + chunk_offsets, lengths[string_ids] - chunk_offsets
        ),
    )
    return hashes
