"""Text scoring with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_n(word | context) = w * count(context word) / count(context) + (1 - w) * P_(n-1)(word | shorter context)

P_0 is uniform over the training vocabulary plus one unknown word. The weight w depends on the order and on the
bucket of the context's count, and is 0 for an unseen context. A fraction of the training texts is held out from the
counts, and expectation-maximisation (EM) fits the weights that maximise their likelihood, one order at a time. The
final scores use the counts of all training texts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays
from paysieve.llm.fitting import hash_to_uniform
from paysieve.llm.frames import (
    null_as_empty,
    stored,
    text_digest,
    with_lookup,
    workspace,
)
from paysieve.llm.ngram_counts import (
    DELETED,
    RETAINED,
    SCORED,
    Block,
    count_ngrams,
    build_token_blocks,
)

_BASE_SMOOTHING = 0.1
# Context counts are bucketed on a log2 scale, with two buckets per doubling.
_BUCKETS = 128
# EM only needs each token's bucket and the ratio of the two interpolated estimates. Quantising the log2 ratio to
# steps of 1/16 bounds the histogram at 128 * 2048 cells, regardless of corpus size.
_RATIO_STEPS, _RATIO_CELLS = 16, 2048


@dataclass(frozen=True)
class _InterpolationModel:
    """Training corpus statistics and the per-bucket interpolation weights of each order fitted so far."""

    texts: int
    tokens: int
    vocabulary: int
    weights: list[np.ndarray]

    def estimates(
        self, block: Block, counts: list[np.ndarray], order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's maximum-likelihood estimate at ``order`` and its context bucket (0 if unseen)."""
        ctx_counts = (
            block.earlier(counts[order - 2], self.texts)
            if order > 1
            else np.full(len(counts[0]), self.tokens)
        )
        denominators = np.maximum(ctx_counts, 1)
        return counts[order - 1] / denominators, (2 * np.log2(denominators)).astype(
            np.int64
        ) + (ctx_counts > 0)

    def probabilities(self, block: Block, counts: list[np.ndarray]) -> np.ndarray:
        probs = np.full(len(block.tokens), 1 / (self.vocabulary + 1))
        for order, weights in enumerate(self.weights, 1):
            estimates, buckets = self.estimates(block, counts, order)
            probs += weights[buckets] * (estimates - probs)
        return probs

    def evidence(self, block: Block, ngram_counts: pa.Table) -> pa.Table:
        """Build the block's partial histogram for fitting the next order's weights."""
        counts = [
            block.counts(ngram_counts, order)
            for order in range(1, len(self.weights) + 2)
        ]
        estimates, buckets = self.estimates(block, counts, len(counts))
        ratio_steps = np.rint(
            _RATIO_STEPS
            * np.log2(estimates / self.probabilities(block, counts) + 1e-30)
        )
        ratio_bins = np.clip(
            ratio_steps + _RATIO_CELLS // 2, 0, _RATIO_CELLS - 1
        ).astype(np.int64)
        cells, token_counts = np.unique(
            buckets * _RATIO_CELLS + ratio_bins, return_counts=True
        )
        return pa.table({"cell": cells, "tokens": token_counts})

    def scores(self, block: Block, ngram_counts: pa.Table) -> pa.Table:
        counts = [
            block.counts(ngram_counts, order)
            for order in range(1, len(self.weights) + 1)
        ]
        unigram_probs = (counts[0] + _BASE_SMOOTHING) / (
            self.tokens + _BASE_SMOOTHING * (self.vocabulary + 1)
        )
        token_metrics = {
            "n_known": counts[0] > 0,
            "base_score": np.log10(unigram_probs),
            "score": np.log10(self.probabilities(block, counts)),
        }
        sums = {
            name: arrays.range_sums(values, block.offsets)
            for name, values in token_metrics.items()
        }
        return pa.table(
            {"digest": block.digests, "n_tokens": np.diff(block.offsets), **sums}
        )


def score_texts(
    docs: DataFrame, training: Column, order: int = 3, held_out_fraction: float = 0.1
) -> DataFrame:
    """Score each full ``text`` with a model trained on the rows where ``training`` is true.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. Adds ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities: ``base_score`` under an
    add-0.1 unigram model and ``score`` under the interpolated model. N-grams are identified by 64-bit hashes.

    Null is treated as empty text, which has only the end token. Duplicate rows are all counted, and identical texts
    are held out together. Without training rows, every token is unknown and scores 0. Empty input gives empty output.
    """
    is_held_out = hash_to_uniform(null_as_empty("text")) < held_out_fraction
    role = (
        F.when(training & is_held_out, DELETED)
        .when(training, RETAINED)
        .otherwise(SCORED)
    )
    with workspace(docs.sparkSession) as store:
        blocks = store(build_token_blocks(docs, role), "blocks")
        sizes = np.zeros((3, 2), np.int64)
        for role_id, n_texts, n_tokens in (
            blocks.groupBy("role").sum("n_texts", "n_tokens").collect()
        ):
            sizes[role_id] = n_texts, n_tokens
        counts = [
            store(count_ngrams(blocks, n, int(sizes[:, 1].sum())), "answers")
            for n in range(1, order + 1)
        ]
        vocab_size = counts[0].agg(F.sum("types")).first()[0] or 0

        weights, held_out_blocks = [], blocks.filter(F.col("role") == DELETED)
        for n in range(1, order + 1):
            partial_model = _InterpolationModel(
                *sizes[RETAINED].tolist(), vocab_size, weights
            )
            tuning_counts = reduce(DataFrame.union, counts[:n]).filter("for_tuning")
            cells = _apply_per_block(
                held_out_blocks,
                tuning_counts,
                partial_model.evidence,
                "cell long, tokens long",
            )
            histogram = cells.groupBy("cell").sum("tokens").toArrow()
            buckets, ratio_bins = np.divmod(histogram[0].to_numpy(), _RATIO_CELLS)
            ratios = np.exp2((ratio_bins - _RATIO_CELLS // 2) / _RATIO_STEPS)
            weights = [*weights, fit_weights(buckets, ratios, histogram[1].to_numpy())]

        model = _InterpolationModel(
            *(sizes[RETAINED] + sizes[DELETED]).tolist(), vocab_size, weights
        )
        schema = "digest binary, n_tokens long, n_known long, base_score double, score double"
        scores = _apply_per_block(
            blocks,
            reduce(DataFrame.union, counts).filter("NOT for_tuning"),
            model.scores,
            schema,
        )
        scores = stored(scores.dropDuplicates(["digest"]), "text-scores")

    def add_score_columns(df: DataFrame, lookup_row: Column) -> DataFrame:
        fields = {name: lookup_row[name] for name in scores.columns[1:]}
        return df.withColumns(
            {**fields, "train_tokens": F.lit(model.tokens).cast("long")}
        )

    return with_lookup(docs, text_digest("text"), scores, add_score_columns)


def fit_weights(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's interpolation weight with EM.

    ``token_counts`` is the number of held-out tokens for each bucket and ratio of higher- to lower-order estimate.
    A pseudocount of 0.5 per component keeps fitted weights strictly between 0 and 1. Empty buckets are interpolated
    from their neighbours, and bucket 0 (unseen contexts) gets weight 0.
    """
    totals = np.bincount(buckets, token_counts, _BUCKETS)
    weights = np.full(_BUCKETS, 0.5)
    for _ in range(500):
        weighted = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            token_counts * weighted / (weighted + 1 - weights[buckets]),
            _BUCKETS,
        )
        weights, prev_weights = (expected_counts + 0.5) / (totals + 1), weights
        if np.abs(weights - prev_weights).max() < 1e-6:
            break
    if len(observed := np.flatnonzero(totals[1:]) + 1):
        weights = np.interp(np.arange(_BUCKETS), observed, weights[observed])
    weights[0] = 0
    return weights


def _apply_per_block(
    blocks: DataFrame,
    counts: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
):
    cogrouped = blocks.groupBy("block").cogroup(counts.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block_rows, count_rows: func(Block.read(block_rows), count_rows), schema
    )
