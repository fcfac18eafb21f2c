"""Tests for distributed n-gram counting and interpolation against an in-memory reference model."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm.fitting import hash_to_uniform
from paysieve.llm.frames import null_as_empty
from paysieve.llm.lm_scoring import fit_weights, score_texts
from paysieve.llm.queries import text_likelihoods
from tests.helpers import collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    words,
)


def trigrams(row):
    tokens = ["<s>", "<s>", *(row["text"] or "").encode().lower().split(), "</s>"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramCounts:
    def __init__(self, rows):
        ngrams = [
            ngram[-order:]
            for row in rows
            for ngram in trigrams(row)
            for order in (1, 2, 3)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)

    def estimate(self, ngram):
        context_count = self.contexts[ngram[:-1]]
        return (
            (self.grams[ngram] / context_count, int(2 * math.log2(context_count)) + 1)
            if context_count
            else (0.0, 0)
        )

    def probability(self, ngram, weights, vocab_size):
        interpolated = 1 / (vocab_size + 1)
        for order, bucket_weights in enumerate(weights, 1):
            estimate, bucket = self.estimate(ngram[-order:])
            interpolated += bucket_weights[bucket] * (estimate - interpolated)
        return interpolated


def run_reference_em(train_counts, held_out_ngrams, vocab_size):
    """Fit interpolation weights with per-token EM, without aggregating into a histogram."""
    weights = []
    for order in (1, 2, 3):
        by_bucket, fitted = defaultdict(list), {}
        for ngram in held_out_ngrams:
            estimate, bucket = train_counts.estimate(ngram[-order:])
            by_bucket[bucket].append(
                (estimate, train_counts.probability(ngram, weights, vocab_size))
            )
        for bucket in sorted(by_bucket.keys() - {0}):
            (p_higher, p_lower), weight = np.array(by_bucket[bucket]).T, 0.5
            for _ in range(500):
                weight = (
                    (
                        weight * p_higher / (weight * p_higher + (1 - weight) * p_lower)
                    ).sum()
                    + 0.5
                ) / (len(p_lower) + 1)
            fitted[bucket] = weight
        weights.append(
            [0, *np.interp(range(1, 128), list(fitted), list(fitted.values()))]
        )
    return weights


def test_scores_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [*words(1, 60), "É", "é", "THE", "the", "w" * 70]
    phrases = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 4))) for _ in range(80)
    ]
    texts = [
        "\t".join(rng.choices(phrases, k=rng.randint(1, 12))) + f" rare{i}"
        for i in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[0]] * 20,
        "\n".join(rng.choices(phrases, k=9_000)),
    ]
    docs = documents(spark, texts, ids=[None, *range(len(texts) - 1)])
    flagged_df = docs.withColumns(
        {
            "trains": F.col("doc_id") % 4 != 1,
            "deleted": hash_to_uniform(null_as_empty("text")) < 0.1,
        }
    )
    rows = collect_records(score_texts(flagged_df, F.col("trains")))
    assert len(rows) == len(texts)
    assert_colliding_columns_preserved(rows)

    train_rows = [row for row in rows if row["trains"]]
    counts = ReferenceNgramCounts(train_rows)
    total_tokens = counts.contexts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts.grams)
    held_out_ngrams = [
        ngram for row in train_rows if row["deleted"] for ngram in trigrams(row)
    ]
    weights = run_reference_em(
        ReferenceNgramCounts(row for row in train_rows if not row["deleted"]),
        held_out_ngrams,
        vocab_size,
    )
    for row in rows:
        freqs = [counts.grams[ngram[-1:]] for ngram in trigrams(row)]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(freqs),
            np.count_nonzero(freqs),
            total_tokens,
        )
        base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (vocab_size + 1)))
            for count in freqs
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-12)
        score = sum(
            math.log10(counts.probability(ngram, weights, vocab_size))
            for ngram in trigrams(row)
        )
        assert row["score"] == pytest.approx(score, abs=0.005 * len(freqs))


def test_em_recovers_true_mixture_weight():
    """A 3:1 mixture of the two-word distributions (0.9, 0.1) and (0.5, 0.5) yields counts of 800 and 200 per 1000."""
    weights = fit_weights(
        np.array([5, 5, 0]), np.array([1.8, 0.2, 0.0]), np.array([800_000, 200_000, 9])
    )
    assert weights[0] == 0 and weights[1:] == pytest.approx(0.75, abs=1e-3)


def test_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, ["a b", None])
    assert values(score_texts(docs, F.lit(False), order=2), "score") == [0, 0]
    assert score_texts(docs.limit(0), F.lit(True), order=1).count() == 0


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small_data):
    totals = (
        text_likelihoods(spark, small_data)
        .filter("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert 0 > totals[0] > totals[1]
