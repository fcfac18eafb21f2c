"""Tests for the SQL quality rules and likelihood ratio against a pure Python reference implementation."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from paysieve.llm.quality_rules import apply_quality_rules, fit_log_ratios
from paysieve.llm.queries import rule_verdicts
from paysieve.sources.tables import read_table
from tests.helpers import collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
    words,
)

NUM_BUCKETS = 512


def count_surface_features(text):
    tokens = [word.decode() for word in text.encode().split()]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    lines = [line for line in text.split("\n") if line.encode().split()]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def get_ngram_buckets(text):
    unigrams = [
        zlib.crc32(token)
        for token in re.sub(rb"[!-/:-@\[-`{-~]+", rb" \g<0> ", text.encode()).split()
    ]
    return [
        ngram_hash % NUM_BUCKETS
        for ngram_hash in unigrams
        + [a * 1_000_003 + b for a, b in zip(unigrams, unigrams[1:])]
    ]


def test_counts_ratios_and_filter_flags_match_brute_force(spark):
    rng = random.Random(3)
    threshold_text = " ".join(words(1, 5) + words(2, 40) + words(1, 5))
    texts = [prose(seed, 80) for seed in range(20)] + [
        prose(seed, 80).replace(" ", " | ") for seed in range(20, 26)
    ]
    texts += [
        "".join(rng.choices(["a", "é<", " ", "\n", "\x0b", " "], k=rng.randint(0, 300)))
        for _ in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, threshold_text, threshold_text[3:], "la " * 3_000]
    texts += [prose(7, 30_000) + "\n" + prose(7, 600), texts[0]]
    docs = documents(spark, texts, ids=[*range(len(texts) - 1), None])
    trusted_df = docs.where("doc_id < 20 OR doc_id IS NULL")

    target, raw = (
        Counter(bucket for text in corpus for bucket in get_ngram_buckets(text or ""))
        for corpus in (texts[:20], texts)
    )
    expected = [
        math.log((target[n] + 10) / (raw[n] * target.total() / raw.total() + 10))
        for n in range(NUM_BUCKETS)
    ]
    ratios = fit_log_ratios(docs, trusted_df.union(trusted_df), NUM_BUCKETS)
    assert ratios == pytest.approx(expected)

    rows = collect_records(apply_quality_rules(docs, ratios))
    assert len(rows) == len(texts)
    assert_colliding_columns_preserved(rows)
    for row in rows:
        counts, buckets = count_surface_features(row["text"] or ""), get_ngram_buckets(
            row["text"] or ""
        )
        assert {name: row[name] for name in counts} == counts
        assert row["log_ratio"] == pytest.approx(
            sum(ratios[bucket] for bucket in buckets) / max(len(buckets), 1), abs=1e-4
        )
        assert row["kept"] == (not row["base_failed"] and row["log_ratio"] >= -0.1)


def test_handles_empty_inputs(spark):
    docs = documents(spark, [prose(1, 30)])
    assert (
        fit_log_ratios(docs, docs.limit(0), 4)
        == fit_log_ratios(docs.limit(0), docs, 4)
        == [0] * 4
    )
    assert apply_quality_rules(docs.limit(0), [0.0]).count() == 0


def test_query_separates_quality_classes_without_python_udfs_or_shuffles(
    spark, medium_data, capsys
):
    results_df = rule_verdicts(spark, medium_data)
    results_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    labelled_pdf = (
        results_df.where("NOT base_failed")
        .join(read_table(spark, medium_data, "labels"), "doc_id")
        .toPandas()
    )
    pass_rates = labelled_pdf.groupby("quality").kept.mean()
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.99
