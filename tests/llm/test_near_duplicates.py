"""Tests for the similarity join against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm.lsh_forest import Forest
from paysieve.llm.near_duplicates import drop_near_duplicates, similarity_join
from paysieve.llm.queries import similar_documents
from paysieve.sources.tables import read_table
from tests.helpers import collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    words,
)


def brute_force_clusters(rows):
    """Return the near-duplicate count and cluster ID for each (doc_id, text) row."""
    token_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in token_lists
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ]
        for i, a in enumerate(shingle_sets)
    ]
    results = []
    for start, neighbours in enumerate(adjacency):
        visited, frontier = {start}, [start]
        while frontier:
            unvisited = set(adjacency[frontier.pop()]) - visited
            visited |= unvisited
            frontier += unvisited
        results.append(
            (
                len(neighbours),
                min({rows[node][0] for node in visited} - {None}, default=None),
            )
        )
    return results


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    base_words = words(1, 90)
    chain_words = words(2, 200)
    long_doc_words = words(3, 30_000)
    near_duplicates = [
        " ".join(f"edit{n}" if rng.random() < 0.015 else word for word in base_words)
        for n in range(70)
    ]
    chain = [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    threshold_texts = [" ".join(words(4, size)) for size in (20, 24, 30)]
    texts = [
        *near_duplicates,
        *chain,
        *threshold_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["Two words", "two\nWORDS", "two words more"]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[500:]),
        " ".join(long_doc_words[:15_000] + words(5, 15_000)),
    ]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[0],
        (None, chain[3]),
        (None, "only a null id"),
        (0, "another text under a used id"),
    ]


@pytest.mark.parametrize(
    "tile_texts", [512, 8], ids=["one tile a group", "hot groups in many tiles"]
)
def test_link_counts_and_clusters_match_brute_force(spark, corpus, tile_texts):
    ids, texts = zip(*corpus)
    rows = collect_records(
        similarity_join(documents(spark, texts, ids), tile_texts=tile_texts)
    )
    assert len(rows) == len(corpus)
    assert_colliding_columns_preserved(rows)
    actual = {
        (row["doc_id"], row["text"]): (row["n_links"], row["class_id"]) for row in rows
    }
    assert [actual[row] for row in corpus] == brute_force_clusters(corpus)


def test_deduplication_finds_same_clusters_with_fewer_comparisons(spark, corpus):
    unique_id_rows = corpus[:-4]
    deduped_df = drop_near_duplicates(
        documents(spark, [text for _, text in unique_id_rows]), tile_texts=2
    )
    assert values(deduped_df, "doc_id", "doc_id") == sorted(
        {cluster_id for _, cluster_id in brute_force_clusters(unique_id_rows)}
    )


def test_keeps_one_row_per_cluster(spark):
    text = " ".join(words(1, 50))
    docs = documents(
        spark,
        [text + " more", text, text, text + " else", "other", None, ""],
        [5, 3, 3, None, 3, 8, 9],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    rows = deduped_df.select("doc_id", "text").collect()
    assert len(rows) == 4 and set(rows) == {(3, text), (3, "other"), (8, None), (9, "")}


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.9995])
def test_prefix_shortening_reaches_target_recall_at_similarity_threshold(recall):
    forest = Forest(recall=recall)
    signatures = forest.signatures(
        pa.array(
            " ".join(words(seed, size)) for seed in range(300) for size in (84, 104)
        )
    )
    is_candidate = [
        forest.candidates(signatures[start : start + 2], np.arange(2)).all()
        for start in range(0, 600, 2)
    ]
    assert recall - 0.04 <= np.mean(is_candidate) <= recall + 0.12


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        list(Forest(threshold=0.1, trees=2).descent())


def test_handles_empty_input(spark):
    assert similarity_join(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_documents(spark, small_data):
    rows = collect_records(
        similar_documents(spark, small_data).join(
            read_table(spark, small_data, "documents"), "doc_id"
        )
    )
    expected = brute_force_clusters([(row["doc_id"], row["text"]) for row in rows])
    assert [(row["n_links"], row["class_id"]) for row in rows] == expected
