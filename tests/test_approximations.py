"""Tests that sketches, nearest-neighbour searches and oversampling stay within their error bounds."""

import numpy as np
import pytest
from paysieve.ml.scaling import approximate_quartiles
from paysieve.operators.entities import approximate_entity_users
from paysieve.plans import entities, models, training
from paysieve.plans.common_sql import FEEDBACK
from paysieve.plans.entities_sql import SHARED_ENTITIES
from paysieve.plans.models_sql import RANKING_METRICS
from paysieve.plans.training_sql import NEAREST_FRAUDS, SCALED_AMOUNTS
from paysieve.schemas import COMPONENTS
from paysieve.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_records, run_sql, table


def make_points_df(spark, vectors: np.ndarray):
    return table(
        spark, list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )


def compute_pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    distances = np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in vectors.T))
    np.fill_diagonal(distances, np.inf)
    return distances


def make_vectors(scenario: str) -> np.ndarray:
    rng = np.random.default_rng(7)
    if scenario == "ties and copies":
        return rng.permutation(
            np.vstack(
                [rng.integers(0, 8, (400, 3)), np.zeros((200, 3)), -np.zeros((3, 3))]
            )
        )
    if scenario == "tight clusters far apart":
        return rng.normal(size=(600, 4)) * 1e-3 + rng.choice(
            [0, 1, 1e8], (600, 1), p=[0.5, 0.3, 0.2]
        )
    if scenario == "heavy tails":
        return rng.standard_cauchy((600, 5))
    return rng.normal(size=(int(scenario), 28))


def test_approximate_minority_neighbours_are_accurate_and_deterministic(
    spark, awkward_data
):
    exact = run_sql(NEAREST_FRAUDS, awkward_data).to_pandas()
    approx_df = training.minority_neighbours_approx(spark, awkward_data)
    pairs = approx_df.toPandas()
    assert len(pairs) == len(exact)
    assert (
        pairs.pair_distance
        <= pairs.row_no.map(exact.groupby("row_no").pair_distance.max())
    ).mean() >= 0.9
    assert_same_rows(
        approx_df, training.minority_neighbours_approx(spark, awkward_data)
    )


def test_oversampling_interpolates_between_minority_neighbours(spark, medium_data):
    cards = (
        read_table(spark, medium_data, "card_dataset")
        .toPandas()
        .dropna(subset=COMPONENTS)
        .set_index("row_no")
    )
    fraud_count, non_fraud_count = (
        (cards.class_label == label).sum() for label in (1, 0)
    )
    exact = run_sql(NEAREST_FRAUDS, medium_data).to_pandas()
    synthetic_df = training.oversample_minority(spark, medium_data)
    samples = synthetic_df.toPandas()

    assert sorted(samples.sample_no) == list(
        range(1, non_fraud_count - fraud_count + 1)
    )
    assert set(zip(samples.base_row_no, samples.neighbour_row_no)) <= set(
        zip(exact.row_no, exact.neighbour_row_no)
    )
    base, neighbour = (
        cards.loc[samples[id_col], list(COMPONENTS)].to_numpy()
        for id_col in ("base_row_no", "neighbour_row_no")
    )
    assert np.stack(samples.components) == pytest.approx(
        base + samples.gap.to_numpy()[:, None] * (neighbour - base)
    )
    assert (
        samples.gap.between(0, 1, inclusive="left").all()
        and abs(samples.gap.mean() - 0.5) < 0.05
    )
    assert samples.base_row_no.nunique() == fraud_count
    assert_same_rows(synthetic_df, training.oversample_minority(spark, medium_data))


def test_oversampling_empty_input_returns_no_rows(spark, empty_data):
    assert training.oversample_minority(spark, empty_data).isEmpty()


def test_daily_ranking_metrics(spark, awkward_data):
    daily_metrics = collect_records(models.ranking_metrics_approx(spark, awkward_data))
    assert len(daily_metrics) > 5
    for metrics in daily_metrics:
        daily_subquery = f"(SELECT * FROM {FEEDBACK} WHERE CAST(scored_at AS DATE) = '{metrics.pop('score_date')}')"
        assert [pytest.approx(metrics)] == run_sql(
            RANKING_METRICS.replace("feedback_labels", daily_subquery), awkward_data
        ).to_pylist()


def test_approximate_user_counts_are_accurate_across_cardinalities(spark):
    sizes_df = table(
        spark, [(size,) for size in (1, 2, 3, 40, 900, 200_000)], "size bigint"
    )
    df = sizes_df.selectExpr(
        "string(size) AS device_id",
        "'' AS ip_address",
        "explode(sequence(1, size)) AS user_id",
    )
    estimates = collect_records(approximate_entity_users(df.union(df)))
    assert len(estimates) == 6
    for row in estimates:
        assert row["tx_count"] == 2 * int(row["entity_value"])
        assert row["approx_users"] == pytest.approx(int(row["entity_value"]), rel=0.03)


def test_approximate_user_counts_are_exact_at_low_cardinality(spark, awkward_data):
    shared_df = entities.shared_entities_approx(spark, awkward_data).where(
        "approx_users > 1"
    )
    expected_sql = f"SELECT entity_kind, entity_value, tx_count, user_count AS approx_users FROM ({SHARED_ENTITIES})"
    assert_same_rows(shared_df, run_sql(expected_sql, awkward_data))


def test_approximate_quartiles_stay_within_rank_error(spark):
    stats = approximate_quartiles(
        spark.range(400_000).selectExpr("double(id * 7919 % 400000) AS amount")
    ).first()
    assert list(stats) == pytest.approx(
        [400_000, 100_000, 200_000, 300_000, 200_000], abs=100
    )


def test_approximate_scaler_fits_on_finite_training_amounts(
    spark, awkward_data, empty_data
):
    amounts = (
        run_sql(
            f"SELECT raw_amount FROM ({SCALED_AMOUNTS}) WHERE is_train", awkward_data
        )
        .to_pandas()
        .raw_amount.dropna()
    )
    count, *quartiles, _ = training.robust_scale_approx(spark, awkward_data).first()
    assert count == len(amounts)
    for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
        assert (
            (amounts < estimate).sum() - 1
            <= quantile * count
            <= (amounts <= estimate).sum() + 1
        )
    assert training.robust_scale_approx(spark, empty_data).collect() == [
        (0, None, None, None, None)
    ]
