"""Tests for the CLI and its configuration file. The key used here is a dummy test key."""

import base64

import pytest
from pyspark.sql import functions as F

from paysieve import cli
from paysieve.config import Config, load_config
from paysieve.ml.boosting import TreeSettings
from paysieve.plans.common import SAMPLE_KEYS
from paysieve.plans.scoring_sql import WINDOW_VERDICTS
from paysieve.schemas import TRANSACTION_SCHEMA
from paysieve.sources.folders import scratch_scope
from paysieve.sources.tables import read_table, table_path
from tests.helpers import assert_same_rows, run_sql, values, write_table


def run(spark, config, command, **options):
    option_args = [
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    ]
    args = cli.build_parser().parse_args([*command.split(), *option_args])
    return args.run(spark, args, config)


def test_config_file_overrides_defaults_and_rejects_unknown_keys(tmp_path):
    path = tmp_path / "config.toml"
    path.write_text(
        "[audit]\nhigh_value = 100\n[training]\nweights = [1.0]\n[[training.members]]\ntree_count = 7\n"
    )
    config = load_config(str(path))
    assert (config.audit.high_value, config.audit.hourly_count) == (100, 5)
    assert config.training.members == (TreeSettings(tree_count=7),)

    path.write_text("[audit]\nhigh_valeu = 100\n")
    with pytest.raises(ValueError, match="high_valeu"):
        load_config(str(path))


def test_audit_command_flags_csv_transactions(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "transaction_id,user_id,amount,timestamp\nt1,u,950,03/03/2025 12:00:00\n"
    )
    hits_df = run(
        spark,
        Config(),
        "audit",
        uploads=tmp_path / "in",
        detections=tmp_path / "found",
        report=tmp_path,
    )
    assert values(hits_df, "fraud_reason") == ["Max limit avoidance (Structuring)"]


def test_validate_command_accepts_standalone_model_file(spark, small_data, tmp_path):
    (tmp_path / "trees.json").write_text(
        read_table(spark, small_data, "tree_models").first().model_json
    )
    labelled_df = read_table(spark, small_data, "feature_log").withColumn(
        "target_fraud", F.lit(0)
    )
    labelled_df.write.parquet(str(tmp_path / "cases"))
    report_df = run(
        spark,
        Config(),
        "validate",
        model=tmp_path / "trees.json",
        data=tmp_path / "cases",
    )
    assert values(report_df, "support", "report_row") == [
        labelled_df.count(),
        0,
        labelled_df.count(),
        labelled_df.count(),
    ]


def test_query_command_runs_builtin_query_by_name(spark, small_data):
    assert (
        run(
            spark, Config(), "query audits.audit_rule_backtest", data=small_data
        ).count()
        == 7
    )


def test_query_that_writes_data_requires_output_path(spark, small_data, tmp_path):
    with pytest.raises(ValueError, match="give --output"):
        run(spark, Config(), "query audits.append_detections", data=small_data)
    with scratch_scope(spark):
        row_count = run(
            spark,
            Config(),
            "query audits.append_detections",
            data=small_data,
            output=tmp_path,
        ).count()
    assert spark.read.parquet(str(tmp_path / "detections")).count() == row_count > 0


def test_gateway_to_scorer_pipeline_matches_reference_sql(
    spark, small_data, tmp_path, two_partitions
):
    config = Config(stream={"trigger_seconds": 0})
    key_file = tmp_path / "key"
    key_file.write_bytes(
        base64.urlsafe_b64encode(SAMPLE_KEYS.signing + SAMPLE_KEYS.encryption)
    )
    read_table(spark, small_data, "sealed_messages").write.parquet(
        str(tmp_path / "topic/earlier")
    )

    def make_paths(source, name):
        return {
            "source": tmp_path / source,
            "output": tmp_path / name,
            "checkpoint": tmp_path / f"{name}-checkpoint",
        }

    with run(
        spark, config, "gateway", key_file=key_file, **make_paths("topic", "gateway")
    ) as gateway:
        gateway.drain()
    inputs = {
        "model": table_path(small_data, "tree_models"),
        "history": table_path(small_data, "labelled_history"),
    }
    with run(
        spark,
        config,
        "score",
        cache=tmp_path / "gateway/payloads",
        **inputs,
        **make_paths("gateway/notices", "scorer"),
    ) as scorer:
        scorer.finish()

    tables = {
        "ready_notices": spark.read.parquet(str(tmp_path / "gateway/notices")),
        "cached_payloads": spark.read.parquet(str(tmp_path / "gateway/payloads")),
        **{
            name: read_table(spark, small_data, name)
            for name in ("labelled_history", "tree_models")
        },
    }
    for name, df in tables.items():
        df.write.parquet(table_path(tmp_path, name))
    columns = [
        "window_start",
        "user_id",
        "transaction_id",
        "fraud_score",
        "fraud_reason",
    ]
    expected = run_sql(WINDOW_VERDICTS, tmp_path).select(columns)
    assert expected.num_rows > 0
    assert_same_rows(scorer.result().select(*columns), expected)
