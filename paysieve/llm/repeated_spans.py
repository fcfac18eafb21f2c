"""Exact substring deduplication of a corpus with a distributed suffix array (based on Lee et al., 2022).

Only suffixes that share their first ``min_bytes`` bytes, their *window*, need to be adjacent. The suffix array is
therefore sharded, with each suffix assigned to a shard by the minimizer key of its window:

1. Deduplicate the texts and split each one into runs of consecutive windows with the same key.
2. Discard runs whose key occurs once, since their windows must be unique. Extract the remaining runs as chunks.
3. Deduplicate the chunks. Re-split oversized key groups with longer seeds, up to the full window width, so that
   shard size is bounded without dropping any suffix.
4. Within each shard, sort the suffixes using a difference cover and compare adjacent prefixes.

Hashes are only used to partition suffixes, so collisions affect performance but not correctness.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays
from paysieve.llm.difference_cover import unique_window_mask
from paysieve.llm.frames import (
    Store,
    apply_arrow_udf,
    stored,
    text_digest,
    with_fields,
    with_lookup,
    workspace,
)
from paysieve.llm.minimizers import stretches

_SPANS_SCHEMA = "array<struct<start:int, end:int>>"
_CHUNKS_SCHEMA = "array<struct<key:long, start:int, piece:binary>>"
_SHARD_BYTES = 1 << 18


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Find the UTF-8 byte ranges of each ``text`` covered by a repeated substring of at least ``min_bytes`` bytes.

    Adds ``spans``, the maximal byte ranges ``[start, end)``, and ``kept_bytes``, the rest of the text. All occurrences
    count, including the first, overlapping ones and repeats within a text. Matches never cross document boundaries.

    Null is treated as empty text, and texts shorter than ``min_bytes`` have no spans. Any other text that appears
    in two rows is removed from both, regardless of their ids. Empty input returns an empty DataFrame.
    """

    def add_span_columns(df: DataFrame, match: Column) -> DataFrame:
        spans = F.coalesce(match["spans"], F.array().cast(_SPANS_SCHEMA))
        kept_bytes = apply_arrow_udf(
            partial(_remove_spans, whole_characters=False), "binary", "text", spans
        )
        return with_fields(
            df, kept_bytes, lambda value: {"spans": spans, "kept_bytes": value}
        )

    return with_lookup(
        docs,
        text_digest("text"),
        _spans_by_digest(docs, min_bytes, shard_bytes),
        add_span_columns,
    )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, expanding them to character boundaries.

    Rows left empty by the removal are dropped. Rows without spans are unchanged, even if their text is null or empty.
    """

    def strip_spans(df: DataFrame, match: Column) -> DataFrame:
        cleaned = apply_arrow_udf(
            partial(_remove_spans, whole_characters=True),
            "binary",
            "text",
            match["spans"],
        ).cast("string")
        df = with_fields(
            df, cleaned, lambda text: {"text": F.when(F.col("text").isNotNull(), text)}
        )
        return df.filter(match.isNull() | (F.col("text") != ""))

    return with_lookup(
        docs,
        text_digest("text"),
        _spans_by_digest(docs, min_bytes, shard_bytes),
        strip_spans,
    )


def _spans_by_digest(docs: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    seed, *longer_seeds = sorted({(width + 1) // 2, width - width // 8, width})
    with workspace(docs.sparkSession) as store:
        texts = store(_deduplicate_texts(docs, width), "texts")
        candidates = store(_find_candidate_runs(texts, width, seed, store), "suspects")
        chunks_col = apply_arrow_udf(
            partial(_extract_chunks, width=width), _CHUNKS_SCHEMA, "text", "stretches"
        )
        chunks = texts.join(candidates, "text_no").select(
            "text_no", "copies", F.inline(chunks_col)
        )
        chunks = _split_oversized_groups(
            chunks, width, longer_seeds, shard_bytes, store
        )
        unique_runs = store(
            _find_unique_window_runs(chunks, width, shard_bytes), "unique"
        )

        unique_by_text = unique_runs.groupBy("text_no").agg(
            F.collect_list(F.struct("start", "windows")).alias("unique")
        )
        spans_col = apply_arrow_udf(
            partial(_compute_repeated_spans, width=width),
            _SPANS_SCHEMA,
            "size",
            "stretches",
            "unique",
        )
        singletons = (
            texts.filter("copies = 1")
            .join(candidates, "text_no")
            .join(unique_by_text, "text_no", "left")
        )
        singletons = with_fields(
            singletons, spans_col, lambda spans: {"spans": spans}
        ).filter(F.size("spans") > 0)
        full_text_span = F.array(F.struct(F.lit(0), "size")).cast(_SPANS_SCHEMA)
        duplicates = texts.filter("copies > 1").select("digest", full_text_span)
        return stored(
            singletons.select("digest", "spans").union(duplicates), "repeated-spans"
        )


def _deduplicate_texts(docs: DataFrame, width: int) -> DataFrame:
    eligible_docs = docs.filter(F.octet_length("text") >= width).select(
        text_digest("text").alias("digest"), "text"
    )
    texts = eligible_docs.groupBy("digest").agg(
        F.count("*").alias("copies"), F.first("text").alias("text")
    )
    return texts.withColumns(
        {"text_no": F.monotonically_increasing_id(), "size": F.octet_length("text")}
    )


def _find_candidate_runs(
    texts: DataFrame, width: int, seed: int, store: Store
) -> DataFrame:
    """For each text, collect into ``stretches`` the window runs whose key occurs more than once in the corpus."""

    def split_into_runs(batch: pa.Array) -> pa.Array:
        data, offsets = arrays.unpack_strings(batch)
        runs = stretches(data, offsets, width, seed)
        window_counts = runs.windows.astype(np.int32)
        return _group_by_string(
            offsets,
            runs.starts,
            key=runs.keys,
            windows=window_counts,
            recurring=runs.recurring,
        )

    schema = "array<struct<start:int, key:long, windows:int, recurring:boolean>>"
    keyed_runs = store(
        texts.select(
            "text_no", F.inline(apply_arrow_udf(split_into_runs, schema, "text"))
        ),
        "stretches",
    )
    key_counts = keyed_runs.groupBy("key").agg(
        F.sum(F.col("recurring").cast("int") + 1).alias("seeds")
    )
    candidates = keyed_runs.join(
        store(key_counts.filter("seeds > 1").select("key"), "keys"), "key", "left_semi"
    )
    return candidates.groupBy("text_no").agg(
        F.collect_list(F.struct("key", "start", "windows")).alias("stretches")
    )


def _split_oversized_groups(
    pieces: DataFrame, width: int, seeds: list[int], limit: int, store: Store
) -> DataFrame:
    """Deduplicate chunks and re-split key groups over ``limit`` bytes. Chunks that occur once keep their position."""

    def deduplicate(df: DataFrame) -> DataFrame:
        position_aggs = (F.min(name).alias(name) for name in ("text_no", "start"))
        return store(
            df.groupBy("key", "piece").agg(
                F.sum("copies").alias("copies"), *position_aggs
            ),
            "pieces",
        )

    bounded_groups, pieces = [], deduplicate(pieces)
    for seed in seeds:
        key_sizes = pieces.groupBy("key").agg(F.sum(F.length("piece")).alias("size"))
        hot_keys = store(key_sizes.filter(F.col("size") > limit).select("key"), "hot")
        if hot_keys.isEmpty():
            break
        bounded_groups.append(pieces.join(hot_keys, "key", "left_anti"))
        subchunks = apply_arrow_udf(
            partial(_resplit_chunks, width=width, seed=seed),
            _CHUNKS_SCHEMA,
            "piece",
            "start",
        )
        pieces = deduplicate(
            pieces.join(hot_keys, "key", "left_semi").select(
                "text_no", "copies", F.inline(subchunks)
            )
        )
    return reduce(DataFrame.union, bounded_groups, pieces)


def _find_unique_window_runs(
    pieces: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return the runs of windows that occur exactly once, as (text_no, start, windows)."""

    def find_unique_runs(shard: pa.Table) -> pa.Table:
        keys = shard["key"].to_numpy()
        shard = shard.filter(np.isin(keys, keys[shard["copies"].to_numpy() == 1]))
        data, offsets = arrays.unpack_strings(shard["piece"])
        is_unique = unique_window_mask(data, offsets, width) & np.repeat(
            shard["copies"].to_numpy() == 1, np.diff(offsets)
        )
        starts, ends = arrays.find_true_runs(is_unique, offsets)
        chunk_idx = np.searchsorted(offsets, starts, "right") - 1
        starts_in_text = (
            shard["start"].to_numpy()[chunk_idx] + starts - offsets[chunk_idx]
        )
        return pa.table(
            {
                "text_no": shard["text_no"].take(chunk_idx),
                "start": starts_in_text,
                "windows": ends - starts,
            }
        )

    num_shards = (
        pieces.agg(F.sum(F.length("piece"))).first()[0] or 0
    ) // shard_bytes + 1
    by_shard = pieces.withColumn("shard", F.pmod("key", F.lit(num_shards))).groupBy(
        "shard"
    )
    return by_shard.applyInArrow(
        find_unique_runs, "text_no long, start long, windows long"
    )


def _group_by_string(
    offsets: np.ndarray, starts: np.ndarray, **fields: np.ndarray
) -> pa.Array:
    """Group sorted batch positions ``starts`` and ``fields`` into a struct list per string, with relative starts."""
    bounds = np.searchsorted(starts, offsets)
    relative_starts = (starts - offsets[arrays.offsets_to_segment_ids(bounds)]).astype(
        np.int32
    )
    return arrays.to_list_array(
        arrays.to_struct_array(start=relative_starts, **fields), bounds
    )


def _to_batch_positions(lists: pa.Array, offsets: np.ndarray, field: str) -> np.ndarray:
    """Convert the string-relative positions in ``field`` of each struct list to batch positions."""
    return (
        lists.flatten().field(field).to_numpy()
        + offsets[lists.value_parent_indices().to_numpy()]
    )


def _gather_chunks(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Gather chunks by row, avoiding a per-byte index because overlapping chunks can far exceed the batch size."""
    max_length = lengths.max(initial=1)
    rows = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(max_length, np.uint8)), max_length
    )[starts]
    return arrays.pack_strings(
        rows[np.arange(max_length) < lengths[:, None]],
        arrays.lengths_to_offsets(lengths),
    )


def _extract_chunks(texts: pa.Array, lists: pa.Array, width: int) -> pa.Array:
    data, offsets = arrays.unpack_strings(texts)
    keys, starts, window_counts = lists.flatten().flatten()
    chunks = _gather_chunks(
        data,
        _to_batch_positions(lists, offsets, "start"),
        window_counts.to_numpy() + width - 1,
    )
    counts = lists.value_lengths().to_numpy()
    return arrays.to_list_array(
        arrays.to_struct_array(key=keys, start=starts, piece=chunks),
        arrays.lengths_to_offsets(counts),
    )


def _resplit_chunks(
    pieces: pa.Array, places: pa.Array, width: int, seed: int
) -> pa.Array:
    data, offsets = arrays.unpack_strings(pieces)
    runs = stretches(data, offsets, width, seed)
    bounds = np.searchsorted(runs.starts, offsets)
    starts = (
        runs.starts
        + (places.to_numpy() - offsets[:-1])[arrays.offsets_to_segment_ids(bounds)]
    )
    subchunks = _gather_chunks(data, runs.starts, runs.windows + width - 1)
    return arrays.to_list_array(
        arrays.to_struct_array(
            key=runs.keys, start=starts.astype(np.int32), piece=subchunks
        ),
        bounds,
    )


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _compute_repeated_spans(
    sizes: pa.Array, suspects: pa.Array, unique: pa.Array, width: int
) -> pa.Array:
    """Return the byte spans covered by candidate windows that are not unique."""
    offsets = arrays.lengths_to_offsets(sizes.to_numpy())

    def to_window_mask(lists: pa.Array) -> np.ndarray:
        starts = _to_batch_positions(lists, offsets, "start")
        return _ranges_to_mask(
            starts, starts + lists.flatten().field("windows").to_numpy(), offsets[-1]
        )

    starts, ends = arrays.find_true_runs(
        to_window_mask(suspects) & ~to_window_mask(unique), offsets
    )
    starts, ends = arrays.find_true_runs(
        _ranges_to_mask(starts, ends + width - 1, offsets[-1]), offsets
    )
    text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    return _group_by_string(offsets, starts, end=(ends - text_starts).astype(np.int32))


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    data, offsets = arrays.unpack_strings(texts)
    starts = _to_batch_positions(spans, offsets, "start")
    ends = _to_batch_positions(spans, offsets, "end")
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    keep_mask = ~_ranges_to_mask(starts, ends, len(data))
    return arrays.pack_strings(
        data[keep_mask],
        arrays.lengths_to_offsets(arrays.range_sums(keep_mask, offsets)),
    )
