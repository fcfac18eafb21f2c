"""Distributed lookup of training-set n-gram counts for every token in a corpus.

The corpus is stored once as blocks of hashed tokens. For each order, a block's distinct n-grams and their local
counts are partitioned into shards by hash. Each shard sums the counts and returns the totals in request order.
A frequent word therefore adds only one entry per block to its shard, and no n-gram table is broadcast or collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays
from paysieve.llm.frames import text_digest
from paysieve.session import get_shuffle_partitions

# Block roles. Training documents are either RETAINED or DELETED (held out to tune the interpolation weights).
SCORED, RETAINED, DELETED = 0, 1, 2

_START, _END = np.uint64(1), np.uint64(2)
_BLOCK_BYTES = 6 << 20
_SHARD_TOKENS = 500_000
_BLOCK_SCHEMA = "role int, n_texts long, n_tokens long, digests array<binary>, sizes array<long>, words binary, tokens binary"
_COUNTS_SCHEMA = "small binary, large binary"


@dataclass(frozen=True)
class Block:
    """A batch of texts as 64-bit token hashes: each text's lower-cased words followed by an end token."""

    digests: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, index: int = 0) -> "Block":
        byte_planes = np.frombuffer(
            zstandard.decompress(rows["tokens"][index].as_py()), np.uint8
        )
        ids = byte_planes.reshape(4, -1).T.copy().view("<u4").ravel()
        vocab = np.frombuffer(rows["words"][index].as_py(), np.uint64)
        return cls(
            rows["digests"][index].values,
            vocab[ids],
            arrays.lengths_to_offsets(rows["sizes"][index].values),
        )

    def earlier(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token. Texts are left-padded with start tokens."""
        return (
            self.tokens
            if order == 1
            else arrays.chain(self.earlier(self.ngrams(order - 1), _START), self.tokens)
        )

    def counts(self, ngram_counts: pa.Table, order: int) -> np.ndarray:
        """Return the count of the n-gram ending at each token, given this block's rows from :func:`count_ngrams`."""
        order_counts = ngram_counts.filter(
            pc.equal(ngram_counts["order"], order)
        ).sort_by("shard")
        return _decode_counts(order_counts)[
            np.unique(self.ngrams(order), return_inverse=True)[1]
        ]


def build_token_blocks(docs: DataFrame, role: Column) -> DataFrame:
    """Tokenise ``text`` into blocks of one role each. Materialise the result to keep the ``block`` ids stable."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {}
        for batch in batches:
            for role_id in batch["role"].unique().to_pylist():
                buffers.setdefault(role_id, []).append(
                    batch.filter(pc.equal(batch["role"], role_id))
                )
                if sum(part.nbytes for part in buffers[role_id]) >= _BLOCK_BYTES:
                    yield _build_block_row(role_id, buffers.pop(role_id))
        yield from (
            _build_block_row(role_id, parts) for role_id, parts in buffers.items()
        )

    texts = docs.select(role.alias("role"), text_digest("text").alias("digest"), "text")
    return texts.mapInArrow(build_blocks, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _build_block_row(role: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    words, offsets = arrays.split(rows["text"], arrays.NOT_WHITE_SPACE, lower=True)
    tokens = pa.array(
        np.insert(arrays.hash_strings(words), offsets[1:], _END)
    ).dictionary_encode()
    # Give frequent words small ids so that the high bytes, stored as separate byte planes, compress well.
    by_frequency = np.argsort(-np.bincount(tokens.indices))
    ids = np.argsort(by_frequency).astype("<u4")[tokens.indices]
    row = {
        "role": pa.array([role], pa.int32()),
        "n_texts": [len(rows)],
        "n_tokens": [len(tokens)],
        "digests": arrays.to_list_array(rows["digest"], [0, len(rows)]),
        "sizes": arrays.to_list_array(np.diff(offsets) + 1, [0, len(rows)]),
        "words": [tokens.dictionary.to_numpy()[by_frequency].tobytes()],
        "tokens": [
            zstandard.compress(ids.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
        ],
    }
    return pa.record_batch(row)


def count_ngrams(blocks: DataFrame, order: int, total_tokens: int) -> DataFrame:
    """Return the training n-gram counts for each block and shard, to be read with :meth:`Block.counts`.

    ``total_tokens`` is the token count across all blocks. Held-out blocks also get ``for_tuning`` rows, counted on
    the retained blocks only. The ``types`` column sums to the number of distinct n-grams in the training set.
    """
    n_shards = max(
        total_tokens // _SHARD_TOKENS, get_shuffle_partitions(blocks.sparkSession)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                keys, counts = np.unique(
                    Block.read(batch, index).ngrams(order), return_counts=True
                )
                shard_ids = ((keys >> 32) * n_shards >> 32).view(np.int64)
                starts = np.flatnonzero(arrays.run_start_mask(shard_ids))
                bounds, row_indices = np.append(starts, len(keys)), np.full(
                    len(starts), index
                )
                metadata = {
                    name: batch[name].take(row_indices) for name in ("block", "role")
                }
                payload = {
                    "keys": arrays.pack_strings(keys, bounds),
                    **_encode_counts(counts, bounds),
                }
                yield pa.record_batch(
                    {"shard": shard_ids[starts], **metadata, **payload}
                )

    requests = blocks.mapInArrow(
        build_requests,
        f"shard long, block long, role int, keys binary, {_COUNTS_SCHEMA}",
    )
    schema = f"shard long, block long, for_tuning boolean, types long, {_COUNTS_SCHEMA}"
    return (
        requests.groupBy("shard")
        .applyInArrow(_count_shard_ngrams, schema)
        .withColumn("order", F.lit(order))
    )


def _count_shard_ngrams(questions: pa.Table) -> pa.Table:
    keys, offsets = arrays.unpack_strings(questions["keys"])
    sizes = np.diff(offsets) // 8
    roles = questions["role"].to_numpy()
    key_ids = np.unique(keys.view(np.uint64), return_inverse=True)[1]
    counts = _decode_counts(questions)

    def aggregate_counts(
        source_mask: np.ndarray, target_mask: np.ndarray, for_tuning: bool
    ) -> pa.Table:
        totals = np.bincount(key_ids, counts * np.repeat(source_mask, sizes)).astype(
            np.int64
        )
        n_distinct = np.zeros(target_mask.sum(), np.int64)
        n_distinct[:1] = 0 if for_tuning else np.count_nonzero(totals)
        metadata = {
            name: questions[name].filter(target_mask) for name in ("shard", "block")
        }
        payload = _encode_counts(
            totals[key_ids[np.repeat(target_mask, sizes)]],
            arrays.lengths_to_offsets(sizes[target_mask]),
        )
        return pa.table(
            {
                **metadata,
                "for_tuning": np.full(len(n_distinct), for_tuning),
                "types": n_distinct,
                **payload,
            }
        )

    scoring_counts = aggregate_counts(
        roles != SCORED, np.ones(len(roles), bool), for_tuning=False
    )
    return pa.concat_tables(
        [
            scoring_counts,
            aggregate_counts(roles == RETAINED, roles == DELETED, for_tuning=True),
        ]
    )


def _encode_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Encode counts as single bytes, since most fit. The sentinel 255 refers to the next value in ``large``."""
    overflow_indices = np.flatnonzero(counts >= 255)
    return {
        "small": arrays.pack_strings(np.minimum(counts, 255).astype(np.uint8), bounds),
        "large": arrays.pack_strings(
            counts[overflow_indices], np.searchsorted(overflow_indices, bounds)
        ),
    }


def _decode_counts(rows: pa.Table) -> np.ndarray:
    counts = arrays.unpack_strings(rows["small"])[0].astype(np.int64)
    counts[counts == 255] = arrays.unpack_strings(rows["large"])[0].view(np.int64)
    return counts
