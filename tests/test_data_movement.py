"""Tests that full payment rows are shuffled only when necessary and are written compressed."""

import pyarrow.parquet as pq
import pytest
from paysieve.operators.entities import with_entity_risk
from paysieve.session import temporary_settings
from paysieve.sources.folders import materialize_lookup
from paysieve.sources.tables import read_table
from paysieve.streaming.replay import Replay


@pytest.fixture
def deliveries(spark, awkward_data):
    """Yield card transactions with automatic broadcast joins disabled to simulate a large table."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield read_table(spark, awkward_data, "card_transactions")


@pytest.mark.parametrize("known_by", [None, "seq"])
def test_entity_risk_join_does_not_shuffle_payments(deliveries, capsys, known_by):
    with_entity_risk(deliveries, known_by=known_by).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_large_lookup_table_is_not_broadcast_or_truncated(deliveries, capsys):
    joined_df = deliveries.join(
        materialize_lookup(deliveries.select("seq"), "all", most_rows=10),
        "seq",
        "left_semi",
    )
    joined_df.explain()
    assert (
        "Broadcast" not in capsys.readouterr().out
        and joined_df.count() == deliveries.count()
    )


def test_replay_stages_zstd_files_without_shuffle(spark, tmp_path):
    Replay(spark.range(0, 400, numPartitions=1).toDF("seq"), str(tmp_path), cuts=[200])
    files = [pq.ParquetFile(path) for path in tmp_path.glob("waiting/*/*.parquet")]
    assert sum(sorted(file.read()["seq"].to_pylist() for file in files), []) == list(
        range(400)
    )
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }
