"""Tests for suffix array construction against a naive sort, and for span removal against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.difference_cover import suffix_array
from paysieve.llm.queries import repeated_passages
from paysieve.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from paysieve.sources.tables import read_table
from tests.helpers import collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([1, 2, 3_000_000]), max_size=60))
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def brute_force_repeated_spans(texts, width):
    """Yield the repeated spans of each text and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + width]
        for data in encoded
        for start in range(len(data) - width + 1)
    )
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                repeat_mask[start : start + width] = b"\1" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", repeat_mask)
        ]
        yield spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(200, 1 << 18), (200, 2_000), (13, 600)]
)
def test_spans_match_brute_force(spark, width, shard_bytes):
    """With small shards, the boundaries of the shared passage produce hot keys that are split further."""
    rng, passage = random.Random(width), prose(1, 80)
    texts = [
        prose(seed, 9) + passage[rng.randint(0, 40) :] + prose(-seed, 9)
        for seed in range(100, 160)
    ]
    texts += [
        f"{delimiter}{prose(size, 99)[:size]}{delimiter}"
        for size in (width - 1, width, width + 1)
        for delimiter in "[]"
    ]
    texts += [
        "a" * width,
        "b" * (width + 1),
        "é" * 3_000,
        ("xyz" * width)[: width + 3],
        prose(2, 60) * 2,
    ]
    texts += ["".join(rng.choices("01", k=rng.randint(0, 300))) for _ in range(15)]
    texts += [
        passage[: width - 1],
        passage[width - 1 : 2 * width - 2],
        *[prose(3, 70)] * 2,
        prose(3, 70)[50:],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(4, 12_000) + passage + prose(5, 12_000) + prose(4, 300),
    ]
    docs = documents(
        spark, texts, ids=[None if i % 9 == 0 else i // 2 for i in range(len(texts))]
    )

    rows = collect_records(find_repeated_spans(docs, width, shard_bytes))
    assert len(rows) == len(texts)
    assert_colliding_columns_preserved(rows)
    expected = list(brute_force_repeated_spans([row["text"] for row in rows], width))
    assert [(row["spans"], row["kept_bytes"]) for row in rows] == expected


def test_removal_respects_utf8_boundaries_and_drops_only_newly_empty_rows(spark):
    """The repeated span ends mid-character on both sides: "é" and "©" share their last byte, "é" and "è" their first."""
    passage = prose(1, 60)
    docs = documents(
        spark, [f"1é{passage}é1", f"2©{passage}è2", passage, None, "", "clean"]
    )
    assert values(remove_repeated_spans(docs), "text", "doc_id") == [
        "11",
        "22",
        None,
        "",
        "clean",
    ]


def test_handles_empty_input(spark):
    assert find_repeated_spans(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_documents(spark, small_data):
    rows = collect_records(
        repeated_passages(spark, small_data).join(
            read_table(spark, small_data, "documents"), "doc_id"
        )
    )
    for row, (spans, remaining_bytes) in zip(
        rows,
        brute_force_repeated_spans([row["text"] for row in rows], 200),
        strict=True,
    ):
        size = len(row["text"].encode())
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (
            size,
            size - len(remaining_bytes),
            len(spans),
        )
        assert row["kept_sha256"] == hashlib.sha256(remaining_bytes).hexdigest()
