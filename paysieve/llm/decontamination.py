"""Detect benchmark contamination in a corpus with Wu-Manber multi-pattern search (Wu and Manber, 1994).

The search operates on words, and the patterns are all sliding word windows (n-grams) of the benchmark items. At each
position it hashes the two-word block that would end a match and looks up the skip distance in a shift table. If the
shift is zero, the hash selects a bucket of candidate windows, which are verified word by word.

The search tables are shipped to the executors, so a single-shard benchmark needs no shuffle. Larger benchmarks are
sharded by measured size, and each additional shard costs one more scan of the corpus.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays
from paysieve.llm.frames import (
    let,
    apply_arrow_udf,
    stored,
    text_digest,
    unique_column_name,
    with_fields,
    with_lookup,
)

# Word bytes after lowercasing A-Z: digits, a-z and all non-ASCII bytes.
_WORD_BYTES = arrays.build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_BLOCK_WORDS = 2
# The search is vectorised over many cursors per batch, each scanning a lane of this many words.
_LANE_WORDS = 96
_SHARD_BYTES = 8 << 20


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Flag the words in each ``text`` that match a window from a ``benchmark`` (item_id, text) item.

    An item shorter than ``window_words`` words is a single window. Adds ``n_words``, ``n_hit``, ``hit_spans`` (maximal
    zero-based ``[start, end)`` runs of flagged words) and ``item_ids`` (distinct, ascending).
    Each task holds search tables for at most ``shard_bytes`` of benchmark text plus one item.

    Null and empty texts in either table have no words, and an empty benchmark matches nothing. Texts are never
    truncated. Duplicate documents are preserved, while duplicate items count once. All items that share a matched
    window are listed. An item with a null ID still flags words but is omitted from ``item_ids``.
    """

    def build_fields(result: Column) -> dict[str, Column]:
        return {
            "n_words": result["n_words"],
            "n_hit": F.size(result["hit_words"]).cast("long"),
            "hit_spans": _positions_to_spans(result["hit_words"]),
            "item_ids": F.sort_array(result["item_ids"]),
        }

    return _searched(docs, benchmark, window_words, shard_bytes, build_fields)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_benchmark_overlap` finds no match."""
    hits_col = unique_column_name(docs, "_hits")
    flagged = _searched(
        docs,
        benchmark,
        window_words,
        shard_bytes,
        lambda result: {hits_col: F.size(result["hit_words"])},
    )
    return flagged.filter(F.col(hits_col) == 0).drop(hits_col)


def _searched(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
    build_fields,
) -> DataFrame:
    items = (
        benchmark.select("item_id", "text")
        .filter(F.octet_length("text") > 0)
        .distinct()
    )
    id_type = items.schema["item_id"].dataType.simpleString()

    def search_shard(shard: DataFrame) -> Column:
        searcher = _ShardSearcher(shard.toArrow(), window_words)
        return apply_arrow_udf(
            searcher.search,
            f"n_words long, hit_words array<long>, item_ids array<{id_type}>",
            "text",
        )

    def materialise_hits(shard: DataFrame) -> DataFrame:
        matched = with_fields(docs.select("text"), search_shard(shard)).filter(
            F.size("hit_words") > 0
        )
        return stored(
            matched.select(
                text_digest("text").alias("digest"), "hit_words", "item_ids"
            ).distinct(),
            "hits",
        )

    first_shard, *other_shards = _split_into_shards(items, shard_bytes)
    if not other_shards:
        return with_fields(docs, search_shard(first_shard), build_fields)

    array_cols = ("hit_words", "item_ids")
    hits = reduce(DataFrame.union, map(materialise_hits, other_shards))
    hits = stored(
        hits.groupBy("digest").agg(
            *(F.flatten(F.collect_list(name)).alias(name) for name in array_cols)
        ),
        "hits",
    )

    def merge_hits(result: Column, other_hits: Column) -> Column:
        for name in array_cols:
            result = result.withField(
                name,
                F.sort_array(
                    F.array_union(result[name], F.coalesce(other_hits[name], F.array()))
                ),
            )
        return result

    def add_merged_hits(df: DataFrame, other_hits: Column) -> DataFrame:
        return with_fields(
            df,
            let(
                search_shard(first_shard), lambda result: merge_hits(result, other_hits)
            ),
            build_fields,
        )

    return with_lookup(docs, text_digest("text"), hits, add_merged_hits)


def _split_into_shards(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the items, adding shards until each fits in ``shard_bytes``, excluding its longest item."""
    n_shards, text_bytes = 1, F.octet_length("text")
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(text_bytes) - F.max(text_bytes)).alias("size")
        )
        max_size = shard_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= shard_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        n_shards = n_shards * max_size // shard_bytes + 1


def _positions_to_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


class _WindowTables:
    """Wu-Manber tables for the distinct windows of one length, with an index from each window to its source items."""

    def __init__(
        self,
        words: pa.DictionaryArray,
        starts: np.ndarray,
        items: np.ndarray,
        length: int,
    ) -> None:
        self.length = length
        self.block = min(_BLOCK_WORDS, length)
        self.vocabulary = words.dictionary
        encoded_windows = np.lib.stride_tricks.sliding_window_view(
            words.indices.to_numpy(), length
        )[starts]
        self.windows, window_ids = np.unique(
            encoded_windows, axis=0, return_inverse=True
        )
        self.items = items[np.argsort(window_ids)]
        self.item_offsets = arrays.lengths_to_offsets(np.bincount(window_ids))

        word_hashes = arrays.hash_strings(self.vocabulary)

        def hash_blocks(offset: int) -> np.ndarray:
            return reduce(
                arrays.chain,
                word_hashes[self.windows[:, offset : offset + self.block].T],
            )

        last_offset = length - self.block
        self.shifts = np.full(
            16 * len(self.windows) + 1024, last_offset + 1, np.min_scalar_type(length)
        )
        for offset in range(last_offset + 1):
            self.shifts[hash_blocks(offset) % len(self.shifts)] = last_offset - offset
        keys = self._bucket_keys(hash_blocks(last_offset), hash_blocks(0))
        self.by_bucket = np.argsort(keys)
        self.bucket_keys = keys[self.by_bucket]

    @staticmethod
    def _bucket_keys(
        suffix_hashes: np.ndarray, prefix_hashes: np.ndarray
    ) -> np.ndarray:
        """Build composite keys that sort windows by suffix hash, then prefix hash."""
        return suffix_hashes << 32 | prefix_hashes >> 32

    def _blocks(self, words: pa.Array, positions: np.ndarray) -> np.ndarray:
        return reduce(
            arrays.chain,
            (arrays.hash_strings(words.take(positions + i)) for i in range(self.block)),
        )

    def _unshifted(self, words: pa.Array) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        limit = len(words) - self.length + 1
        cursors = np.arange(0, limit, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, limit)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._blocks(words, cursors + self.length - self.block)
                % len(self.shifts)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def occurrences(
        self, words: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (start positions, window IDs) arrays for matches that do not cross a text boundary."""
        starts = self._unshifted(words)
        starts = starts[
            starts + self.length <= offsets[np.searchsorted(offsets, starts, "right")]
        ]
        keys = self._bucket_keys(
            self._blocks(words, starts + self.length - self.block),
            self._blocks(words, starts),
        )
        entries, ends = (
            np.searchsorted(self.bucket_keys, keys, side) for side in ("left", "right")
        )
        while (is_pending := entries < ends).any():
            starts = starts[is_pending]
            entries = entries[is_pending]
            ends = ends[is_pending]
            positions = starts
            window_ids = self.by_bucket[entries]
            for i in range(self.length):
                is_match = np.asarray(
                    pc.equal(
                        words.take(positions + i),
                        self.vocabulary.take(self.windows[window_ids, i]),
                    )
                )
                positions = positions[is_match]
                window_ids = window_ids[is_match]
            yield positions, window_ids
            entries += 1

    def sources(self, text_ids: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Expand (text, window) matches into (text, source item) index pairs."""
        text_ids, window_ids = np.divmod(
            np.unique(text_ids * len(self.windows) + window_ids), len(self.windows)
        )
        counts = self.item_offsets[window_ids + 1] - self.item_offsets[window_ids]
        items = self.items[arrays.expand_ranges(self.item_offsets[window_ids], counts)]
        return np.column_stack([np.repeat(text_ids, counts), items])


class _ShardSearcher:
    """Searches for the items of one shard. Tables are built per window length, so short items don't limit long shifts."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.item_ids = encoded_ids.dictionary
        id_codes = encoded_ids.indices.fill_null(-1).to_numpy()
        words, offsets = arrays.split(items["text"], _WORD_BYTES, lower=True)
        words = words.dictionary_encode()
        word_counts = np.diff(offsets)
        window_lengths = np.minimum(word_counts, window_words)
        self.tables = []
        for length in np.unique(window_lengths[window_lengths > 0]).tolist():
            item_indices = np.flatnonzero(window_lengths == length)
            window_counts = word_counts[item_indices] - length + 1
            starts = arrays.expand_ranges(offsets[item_indices], window_counts)
            self.tables.append(
                _WindowTables(
                    words,
                    starts,
                    np.repeat(id_codes[item_indices], window_counts),
                    length,
                )
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = arrays.split(texts, _WORD_BYTES, lower=True)
        text_ids = arrays.offsets_to_segment_ids(offsets)
        hit_mask = np.zeros(len(words), bool)
        text_item_pairs = [np.zeros((0, 2), np.int64)]
        for tables in self.tables:
            for starts, window_ids in tables.occurrences(words, offsets):
                for i in range(tables.length):
                    hit_mask[starts + i] = True
                text_item_pairs.append(tables.sources(text_ids[starts], window_ids))
        text_item_pairs = np.concatenate(text_item_pairs)
        hit_texts, hit_items = np.unique(
            text_item_pairs[text_item_pairs[:, 1] >= 0], axis=0
        ).T
        hit_words = np.flatnonzero(hit_mask)
        return arrays.to_struct_array(
            n_words=np.diff(offsets),
            hit_words=arrays.to_list_array(
                hit_words - offsets[text_ids[hit_words]],
                np.searchsorted(hit_words, offsets),
            ),
            item_ids=arrays.to_list_array(
                self.item_ids.take(hit_items),
                np.searchsorted(hit_texts, np.arange(len(offsets))),
            ),
        )
