"""Tests that the multi-pattern search flags the same words as brute-force n-gram matching."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysieve.llm import arrays, decontamination
from paysieve.llm.decontamination import drop_contaminated, find_benchmark_overlap
from paysieve.llm.queries import benchmark_overlap
from tests.helpers import collect_records, table, values, write_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
)

ITEM_SCHEMA = "item_id bigint, text string"


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text, items):
    ngram_index = {}
    for item_id, item in items:
        size = min(len(split(item)), 10)
        for start in range(len(split(item)) - size + 1 if size else 0):
            ngram_index.setdefault(split(item)[start : start + size], set()).add(
                item_id
            )
    tokens = split(text)
    hit_positions = set()
    matched_ids = set()
    for size in {len(ngram) for ngram in ngram_index}:
        for start in range(len(tokens) - size + 1):
            if item_ids := ngram_index.get(tokens[start : start + size]):
                hit_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return len(tokens), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 400], ids=["one shard", "several shards"]
)
def test_overlap_matches_brute_force(spark, shard_bytes):
    rng = random.Random(1)

    def make_random_text(num_words):
        sampled_words = rng.choices(["a", "B", "é", "longer0than8"], k=num_words)
        return "".join(
            word + rng.choice([" ", ", ", "_", "\n"]) for word in sampled_words
        )

    items = [
        (item_id, make_random_text(rng.choice([3, 5, 9, 10, 11, 30])))
        for item_id in range(14)
    ]
    items += [
        items[0],
        (20, items[1][1]),
        (None, "X"),
        (21, None),
        (22, "?!"),
        (23, "É"),
    ]
    contaminated = [
        make_random_text(rng.randint(0, 60))
        + rng.choice(items[:14])[1][rng.randint(0, 9) :]
        for _ in range(60)
    ]
    texts = [
        *contaminated,
        contaminated[0],
        *EDGE_CASE_TEXTS,
        prose(2, 40_000) + " " + items[3][1],
    ]
    docs = documents(spark, texts, ids=[None, *range(len(texts) - 1)]).withColumn(
        "n_hit", F.lit("replaced")
    )

    rows = collect_records(
        find_benchmark_overlap(
            docs, table(spark, items, ITEM_SCHEMA), shard_bytes=shard_bytes
        )
    )
    assert len(rows) == len(texts)
    assert_colliding_columns_preserved(rows)
    for row in rows:
        hit_positions = [
            pos
            for span in row["hit_spans"]
            for pos in range(span["start"], span["end"])
        ]
        assert (
            row["n_words"],
            hit_positions,
            row["item_ids"],
        ) == brute_force_contamination(row["text"], items)
        assert row["n_hit"] == len(hit_positions)


def test_shift_table_skips_most_words_in_clean_text(monkeypatch):
    searcher = decontamination._ShardSearcher(
        pa.table({"item_id": [1], "text": [prose(1, 200)]}), 10
    )
    hash_counts = []
    hash_strings = arrays.hash_strings
    monkeypatch.setattr(
        arrays,
        "hash_strings",
        lambda strings: hash_counts.append(len(strings)) or hash_strings(strings),
    )
    searcher.search(pa.array([prose(2, 20_000)]))
    assert sum(hash_counts) < 0.3 * 20_000


def test_drops_only_contaminated_documents_without_matching_across_rows(spark):
    docs = table(
        spark,
        [(1, "one two"), (2, "three"), (3, "One, two; THREE!"), (4, None)],
        DOCUMENT_SCHEMA,
    ).coalesce(1)
    benchmark = table(spark, [(1, "one two three")], ITEM_SCHEMA)
    assert values(drop_contaminated(docs, benchmark), "doc_id") == [1, 2, 4]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert find_benchmark_overlap(docs.limit(0), benchmark).count() == 0


def test_query_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    write_table(tmp_path, "documents", [(1, "a b c"), (2, None)], DOCUMENT_SCHEMA)
    write_table(tmp_path, "benchmark", [(9, "a"), (10, "c")], ITEM_SCHEMA)
    assert sorted(benchmark_overlap(spark, str(tmp_path)).collect()) == [
        (1, 3, 2, 2, hashlib.sha256(b"10,9").hexdigest(), True),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), False),
    ]
