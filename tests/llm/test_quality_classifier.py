"""Tests for CRF forward-backward against brute-force enumeration, and for the line quality model on synthetic text."""

from itertools import product

import numpy as np
import pytest

from paysieve.llm.chain_crf import LinearChainCRF
from paysieve.llm.quality_classifier import (
    LineModelConfig,
    score_quality,
    train_line_model,
)
from paysieve.llm.queries import document_quality
from paysieve.sources.tables import read_table
from tests.helpers import collect_records, table, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed, count):
    return prose(seed, count).upper().replace(" ", "$$$ ")


def test_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 0, 1, 6, 6, 9, 9])
    features = rng.normal(size=(9, 3))
    labels = rng.integers(0, 2, 9)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))

    def compute_marginals_and_loss():
        marginals, loss = [], 0.0
        for start, end in zip(offsets, offsets[1:]):
            paths = np.array(list(product([0, 1], repeat=end - start)), int)
            scores = paths @ features[start:end] @ model.weights + model.transitions[
                paths[:, :-1], paths[:, 1:]
            ].sum(1)
            probabilities = np.exp(scores) / np.exp(scores).sum()
            marginals.extend(probabilities @ paths)
            loss -= np.log(
                probabilities[(paths == labels[start:end]).all(axis=1)].item()
            )
        return marginals, loss

    assert model.marginals(features, offsets) == pytest.approx(
        compute_marginals_and_loss()[0]
    )
    gradients = model.loss_gradients(features, offsets, labels)
    for parameters, gradient in zip([model.weights, model.transitions], gradients):
        loss_before = compute_marginals_and_loss()[1]
        step = 1e-7 * rng.normal(size=parameters.shape)
        parameters += step
        assert compute_marginals_and_loss()[1] - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.fixture(scope="module")
def model(spark):
    texts = [(junk if doc_id % 2 else prose)(doc_id, 60) for doc_id in range(80)]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(90)] + [
        (0, 1),
        (None, 1),
        (2, None),
        (4, 7),
    ]
    docs = documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS, texts[0]],
        ids=[*range(80 + len(EDGE_CASE_TEXTS)), 0],
    )
    return train_line_model(
        docs,
        table(spark, labels, LABEL_SCHEMA),
        LineModelConfig(sample_rows=60, sample_lines=4),
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    mixed_text = prose(200, 36_000) + "\n\n" + junk(201, 12_000)
    texts = [
        prose(100, 50),
        junk(101, 50),
        mixed_text,
        prose(100, 50),
        *EDGE_CASE_TEXTS,
    ]
    good, bad, mixed, duplicate, null, empty, *edge_cases = rows = collect_records(
        score_quality(documents(spark, texts), model), "doc_id"
    )
    assert duplicate["score"] == good["score"] > 0.9 and bad["score"] < 0.1
    assert (null["score"], empty["score"], empty["line_scores"]) == (0, 0, [])
    assert all(0 <= row["score"] <= 1 for row in edge_cases)
    assert min(mixed["line_scores"][:2_990]) > 0.5 > max(mixed["line_scores"][3_010:])
    lengths = [len(line) for line in mixed_text.split("\n") if line]
    assert mixed["score"] == pytest.approx(
        np.average(mixed["line_scores"], weights=lengths)
    )
    assert_colliding_columns_preserved(rows)


def test_handles_empty_inputs(spark, model):
    docs = documents(spark, ["Some text."])
    assert values(
        score_quality(docs, train_line_model(docs, table(spark, [], LABEL_SCHEMA))),
        "score",
    ) == [0.5]
    assert score_quality(docs.limit(0), model).count() == 0


def test_held_out_accuracy_per_class(spark, medium_data):
    predictions_df = document_quality(spark, medium_data).join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    held_out = predictions_df.where("held_out").toPandas()
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean() >= 0.9
    ).tolist() == [True, True]
