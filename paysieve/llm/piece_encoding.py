"""SentencePiece encoding and decoding of a corpus.

Each distinct word of the corpus is segmented once. The encodings are then joined back to the documents as in a skew
join: a bounded number of the most frequent words is broadcast, and only occurrences of the remaining words are
shuffled. Texts are shuffled once, in compressed form.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays
from paysieve.llm.frames import (
    apply_arrow_udf,
    stored,
    text_digest,
    unique_column_name,
    with_fields,
    with_lookup,
    workspace,
)
from paysieve.llm.piece_lattice import segment_words
from paysieve.llm.piece_vocabulary import PieceVocabulary

_COMMON_WORD_BYTES = 32
# Sentinel that terminates the token ids of each rare word in a text.
_WORD_END = -1
# Encoding and decoding need about 60x the compressed text size in memory, so each batch is processed in slices.
_SLICE_BYTES = 1 << 18


@dataclass
class _Encoder:
    """Encoder state sent to every task: the vocabulary and the token ``ids`` of the common ``words``."""

    vocabulary: PieceVocabulary
    words: pa.Array
    ids: pa.Array

    @cached_property
    def _by_hash(self) -> tuple[pd.Index, np.ndarray]:
        hashes, word_indices = np.unique(
            arrays.hash_strings(self.words), return_index=True
        )
        return pd.Index(hashes), np.append(word_indices, -1)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the common words, or -1 if it is not found."""
        hash_index, word_indices = self._by_hash
        candidates = word_indices[hash_index.get_indexer(arrays.hash_strings(words))]
        is_match = pc.equal(
            self.words.take(pa.array(candidates, mask=candidates < 0)), words
        )
        return np.where(is_match.fill_null(False), candidates, -1)

    def rare_words(self, texts: pa.Array) -> pa.Array:
        words, offsets = self.vocabulary.words(texts)
        rare_indices = np.flatnonzero(self._entries(words) < 0)
        return arrays.to_list_array(
            words.take(rare_indices), np.searchsorted(rare_indices, offsets)
        )

    def token_ids(self, texts: pa.Array, rare_ids: np.ndarray) -> pa.Array:
        """Return the token ids of the texts, given the concatenated ids of their :meth:`rare_words`."""
        words, offsets = self.vocabulary.words(texts)
        word_indices = self._entries(words)
        ends = np.flatnonzero(rare_ids == _WORD_END)
        if len(ends) != np.count_nonzero(word_indices < 0):
            raise ValueError("the documents changed while they were being encoded")
        word_indices[word_indices < 0] = len(self.ids) + np.arange(len(ends))
        rare_encodings = arrays.to_list_array(
            rare_ids[rare_ids != _WORD_END], np.append(0, ends - np.arange(len(ends)))
        )
        encodings = pa.concat_arrays(
            [self.ids, rare_encodings.cast(self.ids.type)]
        ).take(word_indices)
        return pa.ListArray.from_arrays(
            encodings.offsets.take(offsets), encodings.values, mask=texts.is_null()
        )


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    verify: bool = False,
    common_words: int = 400_000,
) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text`` without BOS or EOS tokens, and ``n_tokens``.

    With ``verify``, the ids are decoded in the same pass, and ``round_trip`` flags whether the result equals the text.
    The ids match the SentencePiece library, except that a literal U+2581 uses byte fallback so that decoding preserves
    it. At most ``common_words`` words of up to 32 bytes are broadcast; this limit does not affect the result.
    Null text yields null ids and empty text an empty array. Score ties go to the path with the shortest last piece.
    Duplicate rows are each encoded, and empty input yields empty output.
    """
    with workspace(docs.sparkSession) as materialize:
        lexicon = materialize(
            segment_words(
                materialize(_count_words(docs, vocabulary), "words"), vocabulary
            ),
            "lexicon",
        )
        lexicon = lexicon.withColumn("word", F.col("word").cast("binary"))
        encoder = _Encoder(vocabulary, *_collect_frequent_words(lexicon, common_words))

        # Compute the digest before posexplode; in the same select, it would be recomputed for every word.
        rare_words = apply_arrow_udf(encoder.rare_words, "array<binary>", "text")
        keyed_df = with_fields(
            docs.select("text"),
            rare_words,
            lambda words: {"digest": text_digest("text"), "words": words},
        )
        exploded_df = keyed_df.select(
            "digest", F.posexplode("words").alias("place", "word")
        )
        by_digest = exploded_df.join(lexicon, "word").groupBy("digest")
        sorted_encodings = F.sort_array(
            F.collect_set(
                F.struct("place", F.array_append("ids", _WORD_END).alias("ids"))
            )
        )
        rare_ids_df = stored(
            by_digest.agg(F.flatten(sorted_encodings["ids"]).alias("ids")), "rare-words"
        )

    def encode_slice(compressed: pa.Array, rare_ids: pa.Array) -> pa.StructArray:
        texts = _map_binary_values(compressed, zstandard.ZstdDecompressor().decompress)
        token_ids = encoder.token_ids(texts, rare_ids.flatten().to_numpy())
        fields = {
            "text": texts.view(pa.string()),
            "token_ids": token_ids,
            "n_tokens": np.diff(token_ids.offsets),
        }
        if verify:
            fields["round_trip"] = pc.equal(
                vocabulary.spell(token_ids), texts
            ).fill_null(True)
        return arrays.to_struct_array(**fields)

    def encode_batch(compressed: pa.Array, rare_ids: pa.Array) -> pa.StructArray:
        starts = np.flatnonzero(
            arrays.run_start_mask(
                arrays.unpack_strings(compressed)[1][:-1] // _SLICE_BYTES
            )
        ).tolist()
        slices = (slice(*bounds) for bounds in pairwise([*starts, len(compressed)]))
        return pa.concat_arrays(
            [encode_slice(compressed[rows], rare_ids[rows]) for rows in slices]
        )

    def compress(texts: pa.Array) -> pa.Array:
        return _map_binary_values(texts, zstandard.ZstdCompressor(level=1).compress)

    def encode(df: DataFrame, lookup_row: Column) -> DataFrame:
        schema = "text string, token_ids array<int>, n_tokens long" + (
            ", round_trip boolean" if verify else ""
        )
        return with_fields(
            df, apply_arrow_udf(encode_batch, schema, "text", lookup_row["ids"])
        )

    join_key = unique_column_name(docs, "_digest")
    compressed_df = docs.withColumns(
        {
            join_key: text_digest("text"),
            "text": apply_arrow_udf(compress, "binary", "text"),
        }
    )
    return with_lookup(compressed_df, join_key, rare_ids_df, encode).drop(join_key)


def decode_pieces(encoded_df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` text column.

    A null array decodes to null. Null, control and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    decoded_bytes = apply_arrow_udf(vocabulary.spell, "binary", "token_ids")
    return with_fields(
        encoded_df,
        decoded_bytes,
        lambda text: {"decoded": F.make_valid_utf8(text.cast("string"))},
    )


def _count_words(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = vocabulary.words(batch["text"])[0].value_counts().flatten()
            yield pa.record_batch({"word": words.view(pa.string()), "count": counts})

    partial_counts_df = docs.select("text").mapInArrow(
        count_per_batch, "word string, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _collect_frequent_words(lexicon: DataFrame, limit: int) -> list[pa.Array]:
    """Collect (word, ids) for the top frequency bins totalling at most ``limit`` words. There are under 512 bins."""
    short_df = lexicon.where(F.length("word") <= _COMMON_WORD_BYTES)
    frequency_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(short_df.groupBy(frequency_bin).count().collect(), reverse=True)
    num_bins = np.searchsorted(
        np.cumsum([num_words for _, num_words in histogram]), limit, "right"
    )
    common_df = short_df.where(
        frequency_bin.isin([bin_id for bin_id, _ in histogram[:num_bins]])
    )
    return [
        column.combine_chunks()
        for column in common_df.select("word", "ids").toArrow().columns
    ]


def _map_binary_values(values: pa.Array, func) -> pa.Array:
    raw_values = values.cast(pa.binary()).to_pylist()
    return pa.array(
        [None if value is None else func(value) for value in raw_values], pa.binary()
    )
