"""I/O and setup helpers shared by the query modules."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.sealing import SealingKeys
from paysieve.ml.deployment import Deployment
from paysieve.ml.model import load_latest_model
from paysieve.operators.features import compute_user_profiles
from paysieve.operators.history import filter_valid_event_time
from paysieve.sources.folders import materialize, new_scratch_path
from paysieve.sources.outputs import Snapshot
from paysieve.sources.tables import read_optional_table, read_table
from paysieve.streaming.job import StreamJob
from paysieve.streaming.replay import Replay, run_replay

# Dummy keys used to sign and encrypt the sample messages. They provide no security; pass your own.
SAMPLE_KEYS = SealingKeys(signing=b"made-up-sign-key", encryption=b"made-up-data-key")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_scratch_path(spark, "output")


def publish(
    df: DataFrame, out_dir: str | None, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the table ``name`` in the output directory and read it back."""
    return Snapshot(
        df.sparkSession,
        f"{resolve_output_dir(df.sparkSession, out_dir)}/{name}",
        file_format,
    ).publish(df)


def load_timestamped_history(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load ``row_no``, ``event_time`` and ``columns`` for history rows with a valid timestamp, parsing it only once."""
    valid_history = filter_valid_event_time(
        read_table(spark, data_dir, "labelled_history")
    )
    return materialize(
        valid_history.select("row_no", "event_time", *columns), "history"
    )


def load_timestamped_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call :func:`load_timestamped_history` with all columns needed to build features."""
    return load_timestamped_history(
        spark, data_dir, "user_id", "terminal_id", "amount", "target_fraud"
    )


def load_stored_deployment(spark: SparkSession, data_dir: str) -> Deployment:
    """Load the latest stored model, if any, with user profiles computed from the full history."""
    profiles = materialize(
        compute_user_profiles(read_table(spark, data_dir, "labelled_history")),
        "profiles",
    )
    return Deployment(
        load_latest_model(read_optional_table(spark, data_dir, "tree_models")), profiles
    )


def run_stream_replay(
    log: DataFrame,
    start_job: Callable[..., StreamJob],
    out_dir: str | None,
    time_column: str | None = None,
    order: str = "seq",
) -> DataFrame:
    """Replay the full log through a streaming job and return its result. Reusing ``out_dir`` resumes the job."""
    output_path = resolve_output_dir(log.sparkSession, out_dir)
    return run_replay(
        start_job,
        [Replay(log, f"{output_path}/source", time_column, order)],
        output_path,
    )
