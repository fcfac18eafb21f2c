import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from paysieve.operators.ordered import MIN_BUCKET_ROWS_SETTING
from paysieve.plans import training
from paysieve.session import build_session, temporary_settings
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "paysieve-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def trained(spark, small_data, medium_data, tmp_path_factory):
    """Run full-size training queries in the background; yield a getter for a query's result and output directory."""
    input_dirs = {
        training.feedback_loop_cycle: small_data,
        training.serve_retrained_model_stream: medium_data,
        training.retrain_daily: medium_data,
        training.train_weighted_trees: medium_data,
        training.train_balanced_trees: medium_data,
        training.train_plain_trees: medium_data,
        training.train_component_model: medium_data,
        training.tune_model: medium_data,
    }
    output_dirs = {
        query: str(tmp_path_factory.mktemp(query.__name__)) for query in input_dirs
    }
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        query: pool.submit(query, spark.newSession(), data_dir, output_dirs[query])
        for query, data_dir in input_dirs.items()
    }
    yield lambda query: (futures[query].result(), output_dirs[query])
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def early_training(request):
    """Start training first so that it overlaps with the other tests, since boosting mostly waits on small jobs."""
    if any("trained" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("trained")


@pytest.fixture
def tiny_pieces(spark):
    """Split skewed keys into buckets even in tiny tables, as would happen at scale."""
    with temporary_settings(spark, {MIN_BUCKET_ROWS_SETTING: "4"}):
        yield


@pytest.fixture
def two_partitions(spark):
    """Use two shuffle partitions, since per-partition state commits dominate the cost of small batches."""
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
