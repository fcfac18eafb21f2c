"""MinHash signatures of word shingles, arranged as an LSH forest (Bawa, Condie and Ganesan, 2005).

A signature holds one path of MinHash labels per tree. Each tree is a prefix trie represented as a sorted list of
paths, so a node is a contiguous range. Two texts of similarity s share a prefix of length d with probability s ** d.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from paysieve.llm import arrays

LABEL_BYTES = 2
# Hash shingles in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class Forest:
    """MinHash LSH forest for finding near-duplicate candidates.

    ``recall`` is the minimum probability of finding a pair at the similarity ``threshold``. More similar pairs are
    found with higher probability.
    """

    threshold: float = 0.8
    recall: float = 0.9995
    shingle_words: int = 5
    trees: int = 24
    depth: int = 8

    def descent(self) -> Iterator[tuple[int, int]]:
        """Yield (tree, prefix length), shortening the full paths one tree at a time until the target recall is met."""
        miss_probs = np.ones(self.trees)
        for prefix_len in range(self.depth, 0, -1):
            for tree in range(self.trees):
                yield tree, prefix_len
                miss_probs[tree] = 1 - self.threshold**prefix_len
                if miss_probs.prod() <= 1 - self.recall:
                    return
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at similarity {self.threshold}"
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit shingle hashes and their per-text offsets.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words, offsets = arrays.split(texts, arrays.NOT_WHITE_SPACE, lower=True)
        word_counts = np.diff(offsets)
        padding = self.shingle_words - 1
        starts = offsets[:-1] + padding * np.arange(len(word_counts))
        padded = np.zeros(len(words) + padding * len(word_counts), np.uint64)
        padded[arrays.expand_ranges(starts, word_counts)] = arrays.hash_strings(words)
        hashes = padded
        for step in range(1, self.shingle_words):
            hashes = hashes[:-1] * arrays.ODD_MULTIPLIER + padded[step:]
        counts = np.where(word_counts > 0, np.maximum(word_counts - padding, 1), 0)
        return arrays.mix64(
            hashes[arrays.expand_ranges(starts, counts)]
        ), arrays.lengths_to_offsets(counts)

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's MinHash signature (its concatenated paths), which is empty if the text has no words."""
        hashes, offsets = self.shingles(texts)
        hashes = hashes.astype(np.uint32)
        has_words = np.diff(offsets) > 0
        width = self.trees * self.depth
        multipliers = (
            arrays.mix64(np.arange(1, width + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        starts = offsets[:-1][has_words]
        minhashes = np.full((width, len(starts)), np.iinfo(np.uint32).max, np.uint32)
        for pos in range(0, len(hashes), _CHUNK_SIZE):
            chunk = hashes[pos : pos + _CHUNK_SIZE]
            text_slice = slice(
                np.searchsorted(starts, pos, "right") - 1,
                np.searchsorted(starts, pos + len(chunk)),
            )
            bounds = np.maximum(starts[text_slice] - pos, 0)
            minima = [
                np.minimum.reduceat(chunk * multiplier, bounds)
                for multiplier in multipliers
            ]
            minhashes[:, text_slice] = np.minimum(minhashes[:, text_slice], minima)
        return arrays.pack_strings(
            minhashes.T.astype(np.uint16).ravel(),
            arrays.lengths_to_offsets(has_words * width),
        )

    def candidates(self, signatures: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the texts that share a trie node with a text in another group. Stops early once all do."""
        paths = (
            arrays.unpack_strings(signatures)[0]
            .view(np.uint16)
            .reshape(len(group_ids), self.trees, self.depth)
        )
        is_candidate = np.zeros(len(group_ids), bool)
        tries = {}
        for tree, prefix_len in self.descent():
            if tree not in tries:
                order = np.lexsort(paths[:, tree].T[::-1])
                label_matches = paths[order[1:], tree] == paths[order[:-1], tree]
                tries[tree] = order, np.logical_and.accumulate(
                    label_matches, axis=1
                ).sum(axis=1)
            order, common_len = tries[tree]
            node_ids = arrays.lengths_to_offsets(common_len < prefix_len)
            is_shared = np.zeros(len(group_ids), bool)
            is_shared[
                node_ids[1:][
                    (common_len >= prefix_len)
                    & (group_ids[order[1:]] != group_ids[order[:-1]])
                ]
            ] = True
            is_candidate[order] |= is_shared[node_ids]
            if is_candidate.all():
                break
        return is_candidate
