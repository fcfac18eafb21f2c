"""Tests for the byte-level language classifier: numerical correctness, held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm.language import (
    LanguageModel,
    NetworkConfig,
    identify_language,
    keep_identified,
    loss_gradients,
    train_language_model,
)
from paysieve.llm.queries import document_languages
from paysieve.sources.tables import read_table
from tests.helpers import collect_records, table, values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_colliding_columns_preserved,
    documents,
    prose,
)

ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ"}
FAST_NETWORK_CONFIG = NetworkConfig(steps=60, sample_rows=30)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, prose(seed, 60, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(40)
    ]
    edge_case_rows = [
        rows[0],
        (None, "abc", "latin"),
        (1, None, "none"),
        (2, "123", "digits"),
        (3, "abc", None),
    ]
    return table(spark, rows + edge_case_rows, f"{DOCUMENT_SCHEMA}, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, FAST_NETWORK_CONFIG)


def test_gradients_match_finite_differences_and_pooling_matches_convolution():
    rng = np.random.default_rng(0)
    net = LanguageModel(
        list("abc"),
        6,
        rng.normal(size=(4, 256, 5)),
        rng.normal(size=(5, 3)),
        rng.normal(size=3),
    )
    windows = rng.integers(0, 256, (7, 9)).astype(np.uint8)
    labels = rng.integers(0, 3, 7)

    def compute_pooled_features():
        return np.maximum(net.responses(windows).max(axis=1), 0)

    def compute_loss():
        return -np.log(
            net.softmax(compute_pooled_features())[np.arange(7), labels]
        ).mean()

    assert net.pooled(windows) == pytest.approx(compute_pooled_features(), rel=1e-5)
    for parameters, gradient in zip(
        [net.taps, net.weights, net.biases], loss_gradients(net, windows, labels)
    ):
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=parameters.shape)
        parameters += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_training_skips_invalid_rows_and_is_independent_of_partitioning(
    labelled, model
):
    assert model.languages == ["greek", "latin"]
    assert np.array_equal(
        train_language_model(labelled.repartition(5), FAST_NETWORK_CONFIG).taps,
        model.taps,
    )


def test_classifies_full_text_and_marks_text_without_letters_undetermined(spark, model):
    mostly_greek = prose(1, 2_000, ALPHABETS["latin"]) + prose(
        2, 60_000, ALPHABETS["greek"]
    )
    docs = documents(
        spark, [mostly_greek, "BAD CAFE", "BAD CAFE", None, "", "12 … 😀\n"]
    )
    rows = collect_records(
        identify_language(docs.withColumn("score", F.lit("replaced")), model), "doc_id"
    )
    assert [row["lang_pred"] for row in rows] == [
        "greek",
        "latin",
        "latin",
        "und",
        "und",
        "und",
    ]
    assert (
        0.9 < rows[0]["score"] < 1
        and rows[1]["score"] == rows[2]["score"]
        and rows[3]["score"] == 0
    )
    assert_colliding_columns_preserved(rows)
    identified_df = keep_identified(docs, model)
    assert identified_df.columns == docs.columns and values(
        identified_df, "doc_id", "doc_id"
    ) == [0, 1, 2]


def test_handles_empty_inputs(labelled, model):
    assert identify_language(labelled.limit(0), model).count() == 0
    assert set(
        values(
            identify_language(labelled, train_language_model(labelled.limit(0))),
            "lang_pred",
        )
    ) == {"und"}


def test_held_out_accuracy(spark, medium_data):
    predictions_df = document_languages(spark, medium_data).join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    held_out = predictions_df.where("held_out").toPandas()
    assert len(held_out) > 100 and (held_out.lang_pred == held_out.lang).mean() >= 0.98
