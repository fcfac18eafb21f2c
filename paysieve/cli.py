"""Run the fraud jobs from the command line or through spark-submit.

A table is a Parquet file or folder; labelled payments may also be a path that ends in .csv.
A message source or target is a folder or kafka://SERVERS/TOPIC.
"""

import argparse
import importlib
import inspect
import logging
import signal
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from threading import Event
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from paysieve import schemas
from paysieve.config import Config, load_config
from paysieve.functions.sealing import SealingKeys
from paysieve.jobs import evaluation, training, upload_audit
from paysieve.ml.deployment import Deployment, ModelStore
from paysieve.ml.model import Model, read_model_file, require_model
from paysieve.operators.audit import standard_rules
from paysieve.operators.features import compute_user_profiles
from paysieve.operators.messages import to_messages
from paysieve.operators.relational import MissingColumnsError, require_columns
from paysieve.plans.training import feedback_loop_cycle
from paysieve.session import build_session
from paysieve.sources import files, folders, topics
from paysieve.sources.outputs import BatchLog, Snapshot
from paysieve.sources.verdict_store import VerdictStore
from paysieve.streaming import alerts, ingest, monitoring, scoring, velocity
from paysieve.streaming.arrival_scoring import start_arrival_scoring
from paysieve.streaming.job import StreamJob, StreamSettings
from paysieve.streaming.scorer import Scorer

# A micro-batch takes at most so much from a folder, so that a backlog is worked off in steps.
_BATCH_BYTES = 1 << 30

# The stream jobs that need nothing but the payments.
_STREAM_MONITORS = {
    "drift": monitoring.start_drift_monitor,
    "redeliveries": ingest.start_redelivery_filter,
    "shared-entities": alerts.start_shared_entity_alerts,
    "travel": alerts.start_travel_alerts,
    "velocity": velocity.start_trailing_velocity,
    "windows": velocity.start_window_state,
}


def _parse_kafka_topic(location: str, config: Config) -> topics.KafkaTopic | None:
    url = urlsplit(location)
    return (
        topics.KafkaTopic(url.netloc, url.path.lstrip("/"), options=config.kafka)
        if url.scheme == "kafka"
        else None
    )


def _read_file_stream(
    spark: SparkSession, location: str, schema: str, required: Sequence[str]
) -> DataFrame:
    """A fixed schema reads absent columns as null, so the files that are there already are checked first."""
    stored = topics.get_stored_columns(spark, location)
    if missing := [
        name for name in required if stored is not None and name not in stored
    ]:
        raise MissingColumnsError(
            f"the files in {location} lack {', '.join(missing)}; they have {', '.join(stored)}"
        )
    return topics.read_folder(spark, location, schema, _BATCH_BYTES)


def _messages(
    spark: SparkSession, location: str, config: Config, value_column: str
) -> DataFrame:
    if topic := _parse_kafka_topic(location, config):
        return topics.read_topic(spark, topic, value_column)
    schema = f"seq bigint, msg_key string, {value_column} string, arrived_at timestamp"
    return _read_file_stream(
        spark, location, schema, ["seq", value_column, "arrived_at"]
    )


def _read_payment_stream(
    spark: SparkSession, location: str, config: Config
) -> DataFrame:
    """Plain JSON messages, or, in a folder, also typed deliveries. An empty folder may come to hold either."""
    stored = (
        ["payload"]
        if _parse_kafka_topic(location, config)
        else topics.get_stored_columns(spark, location)
    )
    if stored is not None and "payload" in stored:
        return topics.parse_deliveries(_messages(spark, location, config, "payload"))
    required = [
        "seq",
        "transaction_id",
        "user_id",
        "amount",
        "event_time",
        "arrived_at",
    ]
    rows = _read_file_stream(
        spark, location, f"{schemas.TRANSACTION_SCHEMA}, payload string", required
    )
    typed = rows.filter("payload IS NULL").drop("payload")
    return (
        typed
        if stored
        else typed.union(topics.parse_deliveries(rows.filter("payload IS NOT NULL")))
    )


def _read_labelled_data(
    spark: SparkSession, location: str, read_csv: Callable = files.read_history_csv
) -> DataFrame:
    if location.endswith(".csv"):
        return folders.materialize(read_csv(spark, location), "loaded")
    published = Snapshot(spark, location)
    return (
        spark.read.parquet(location)
        if published.version() is None
        else published.read()
    )


def _read_feedback(spark: SparkSession, location: str | None) -> DataFrame | None:
    is_there = location is not None and folders.exists(spark, location)
    return (
        spark.read.schema(schemas.FEEDBACK_SCHEMA).parquet(location)
        if is_there
        else None
    )


def _read_detections(spark: SparkSession, location: str | None) -> DataFrame | None:
    log = None if location is None else BatchLog(spark, location)
    return None if log is None or log.last_batch() is None else log.read()


def _load_encryption_keys(args: Namespace) -> SealingKeys | None:
    return (
        SealingKeys.from_fernet_key(Path(args.key_file).read_text().strip())
        if args.key_file
        else None
    )


def _build_stream_settings(args: Namespace, config: Config) -> StreamSettings:
    return StreamSettings(args.output, args.checkpoint, **config.stream)


def _load_model(spark: SparkSession, location: str) -> Model:
    if location.endswith(".json"):
        return read_model_file(spark, location)
    store = ModelStore(spark, location)
    return (
        require_model(spark.read.parquet(location))
        if store.is_empty()
        else store.load().model
    )


def _make_deployment_loader(
    spark: SparkSession, args: Namespace
) -> Callable[[], Deployment]:
    if args.history is None:
        if args.model is None:
            raise ValueError(
                "give --history, or as --model a model store that has its own user profiles"
            )
        return ModelStore(spark, args.model).load
    profiles = folders.materialize(
        compute_user_profiles(_read_labelled_data(spark, args.history)), "profiles"
    )
    deployment = Deployment(
        _load_model(spark, args.model) if args.model else None, profiles
    )
    return lambda: deployment


def audit(spark: SparkSession, args: Namespace, config: Config) -> DataFrame:
    """Audit CSV files, append the hits to the detections table, and report hits and refused files."""
    lines = files.read_upload_lines(spark, args.uploads)
    return upload_audit.audit_uploads(
        lines, args.detections, args.report, standard_rules(config.audit)
    )


def publish(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Export a table of payments as messages: sealed with the key, or plain JSON without one."""
    messages = to_messages(
        spark.read.parquet(args.payments), _load_encryption_keys(args)
    )
    if topic := _parse_kafka_topic(args.target, config):
        topics.write_topic(messages, topic)
    else:
        topics.write_folder(
            (
                messages
                if args.key_file
                else messages.withColumnRenamed("token", "payload")
            ),
            args.target,
        )


def gateway(spark: SparkSession, args: Namespace, config: Config) -> StreamJob:
    """Open sealed messages, keep the refused ones, store the payloads and announce each."""
    return ingest.start_gateway(
        _messages(spark, args.source, config, "token"),
        _build_stream_settings(args, config),
        _load_encryption_keys(args),
    )


def score(spark: SparkSession, args: Namespace, config: Config) -> StreamJob:
    """Score a stream: of payments, of sealed messages (--key-file) or of notices (--cache)."""
    if args.on_arrival and (args.key_file or args.cache or args.forget_ids):
        raise ValueError(
            "--on-arrival scores plain payments and remembers all their ids"
        )
    settings = _build_stream_settings(args, config)
    scorer = Scorer(
        _make_deployment_loader(spark, args),
        config.verdict,
        args.shadow,
        config.drift,
        forget_ids=args.forget_ids,
    )
    if args.key_file:
        sealed = _messages(spark, args.source, config, "token")
        return scoring.start_sealed_scoring(
            sealed, settings, scorer, _load_encryption_keys(args)
        )
    if args.cache:
        read_cache = partial(ingest.read_payloads, spark, args.cache)
        notices = _messages(spark, args.source, config, "notice")
        return scoring.start_notice_scoring(notices, settings, scorer, read_cache)
    start = (
        start_arrival_scoring if args.on_arrival else scoring.start_transaction_scoring
    )
    return start(_read_payment_stream(spark, args.source, config), settings, scorer)


def heuristics(spark: SparkSession, args: Namespace, config: Config) -> StreamJob:
    """Flag huge amounts and night bursts in a stream of JSON payloads, without a model."""
    return alerts.start_heuristic_alerts(
        _messages(spark, args.source, config, "payload"),
        _build_stream_settings(args, config),
    )


def watch(spark: SparkSession, args: Namespace, config: Config) -> StreamJob:
    """Run one monitoring or alerting job on a stream of payments."""
    options = {"policy": config.drift} if args.job == "drift" else {}
    return _STREAM_MONITORS[args.job](
        _read_payment_stream(spark, args.source, config),
        _build_stream_settings(args, config),
        **options,
    )


def assemble(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Store anonymised card data and the last week's feedback as one history under OUTPUT/history."""
    cards = _read_labelled_data(spark, args.cards, files.read_card_csv)
    training.assemble_history(cards, _read_feedback(spark, args.feedback), args.output)


def retrain(spark: SparkSession, args: Namespace, config: Config) -> DataFrame:
    """Train on a labelled history, or on what assemble has stored, and publish the model under OUTPUT/model."""
    history = _read_labelled_data(spark, args.history)
    detections = _read_detections(spark, args.detections)
    if "time_text" in history.columns:
        training.retrain(
            history,
            _read_feedback(spark, args.feedback),
            args.output,
            config.training,
            detections,
        )
    else:
        require_columns(
            history,
            ["origin", "event_time", *schemas.COMPONENTS],
            "a history without time_text",
        )
        if args.feedback:
            raise ValueError(
                "an assembled history has its feedback already; give --feedback to assemble"
            )
        training.retrain_assembled(history, detections, args.output, config.training)
    return BatchLog(spark, f"{args.output}/metrics").read()


def validate(spark: SparkSession, args: Namespace, config: Config) -> DataFrame:
    """Report a model's precision and recall per class on a table of features and target_fraud."""
    return evaluation.validate_model(
        _load_model(spark, args.model), spark.read.parquet(args.data)
    )


def loop(spark: SparkSession, args: Namespace, config: Config) -> DataFrame:
    """Score a stored log day by day, retraining each day with the daily job's settings and promoting winners."""
    return feedback_loop_cycle(spark, args.data, args.output, config.training)


def lookup(spark: SparkSession, args: Namespace, config: Config) -> DataFrame:
    """Fetch transactions' verdicts or users' totals from the store that scoring.lookup_verdicts has written."""
    store = VerdictStore(spark, args.store)
    return (
        store.transactions(args.transactions)
        if args.transactions
        else store.users(args.users)
    )


def query(spark: SparkSession, args: Namespace, config: Config) -> DataFrame:
    """Run a ready-made query, such as entities.fraud_rings, on a folder of the standard tables."""
    module, _, name = args.name.partition(".")
    run = getattr(importlib.import_module(f"paysieve.plans.{module}"), name)
    if ("out_dir" in inspect.signature(run).parameters) != (args.output is not None):
        raise ValueError(
            f"{args.name} {'stores nothing' if args.output else 'stores its outputs: give --output'}"
        )
    return run(spark, args.data, args.output) if args.output else run(spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("paysieve", description=__doc__)
    parser.add_argument("--config", help="a TOML file that overrides default settings")
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, required: Sequence[str], optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in [*required, *optional]:
            options.add_argument(f"--{name}", required=name in required)
        if "checkpoint" in required:
            options.add_argument(
                "--finish",
                action="store_true",
                help="the source is complete: flush all and end",
            )
        return options

    stream = ["source", "output", "checkpoint"]
    command(audit, ["uploads", "detections", "report"])
    command(publish, ["payments", "target"], ["key-file"])
    command(gateway, [*stream, "key-file"])
    switches = command(score, stream, ["model", "history", "key-file", "cache"])
    switches.add_argument(
        "--shadow",
        action="store_true",
        help="allow every payment, but record the signals",
    )
    switches.add_argument(
        "--forget-ids",
        action="store_true",
        help="remember an id only while it can be redelivered",
    )
    switches.add_argument(
        "--on-arrival",
        action="store_true",
        help="judge at once, from the payments read so far",
    )
    command(heuristics, stream)
    command(watch, stream).add_argument("job", choices=_STREAM_MONITORS)
    command(assemble, ["cards", "output"], ["feedback"])
    command(retrain, ["history", "output"], ["feedback", "detections"])
    command(validate, ["model", "data"])
    command(loop, ["data", "output"])
    ids = command(lookup, ["store"]).add_mutually_exclusive_group(required=True)
    ids.add_argument("--transactions", nargs="+")
    ids.add_argument("--users", nargs="+", type=int)
    command(query, ["data"], ["output"]).add_argument("name")
    return parser


def _stop_on_signal() -> Event:
    stop = Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    return stop


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    config = load_config(args.config)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)

    spark = build_session(f"paysieve {args.run.__name__}")
    with folders.scratch_scope(spark):
        outcome = args.run(spark, args, config)
        if isinstance(outcome, StreamJob):
            with outcome:
                if args.finish:
                    outcome.finish()
                else:
                    outcome.run_until(_stop_on_signal())
        elif outcome is not None:
            outcome.show(truncate=60)
