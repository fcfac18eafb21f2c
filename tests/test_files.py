"""Tests for CSV and JSON file I/O, including per-file headers and lossless round trips."""

import json

from paysieve.jobs.upload_audit import audit_uploads
from paysieve.plans.ingest import json_records_export
from paysieve.session import temporary_settings
from paysieve.sources import files
from paysieve.sources.outputs import BatchLog, Snapshot
from paysieve.sources.tables import read_table
from tests.helpers import finite_or, collect_records, table, values


def test_history_csv_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "old + 100%.csv").write_text(
        'Amount,ROW_NO,Branch,Transaction_ID\r\n1.5,1,x," a,""b"""\r\noops,2,y,\r\n'
    )
    (tmp_path / "new[1].csv").write_text(
        "\ufeffrow_no,terminal_id,amount\n3,77,2.5\n4,,\n"
    )
    df = files.read_history_csv(spark, str(tmp_path)).select(
        "row_no", "transaction_id", "amount", "terminal_id"
    )
    assert sorted(df.collect()) == [
        (1, ' a,"b"', 1.5, files.LEGACY_TERMINAL_ID),
        (2, None, None, files.LEGACY_TERMINAL_ID),
        (3, None, 2.5, 77),
        (4, None, None, None),
    ]


def test_external_csv_columns_are_renamed_and_rows_numbered_in_file_order(
    spark, tmp_path
):
    (tmp_path / "history.csv").write_text(
        "transaction_id,timestamp\nb,2025-03-03 10:00:00\na,soon\n"
    )
    history_df = files.read_history_csv(spark, str(tmp_path / "history.csv"))
    assert values(history_df, "time_text", "row_no") == ["2025-03-03 10:00:00", "soon"]

    (tmp_path / "cards.csv").write_text(
        '"Time","V2","Class"\n' + "".join(f'{n},-1.5,"1"\n' for n in range(900))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        cards_df = files.read_card_csv(spark, str(tmp_path / "cards.csv")).orderBy(
            "row_no"
        )
        rows = cards_df.select(
            "elapsed_seconds", "v1", "v2", "amount", "class_label"
        ).collect()
    assert rows == [(n, None, -1.5, 0.0, 1) for n in range(900)]


def test_upload_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, tiny_pieces
):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 2000)]
    (tmp_path / "upload.csv").write_text("\n".join(lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = files.read_upload_lines(spark, str(tmp_path))
    assert sorted(lines_df.select("line_no", "line_text").collect()) == list(
        enumerate(lines)
    )


def test_upload_audit_appends_hits_and_reports_rejection_reasons(spark, tmp_path):
    rows = [
        (1, 0, "branch,timestamp,amount,user_id,transaction_id"),
        (1, 1, '"North, 2",2025-03-03 12:00:00,9000,,t1'),
        (1, 2, "South,soon,9000,u1,t2"),
        (2, 0, "user_id,Amount,timestamp"),
    ]
    lines_df = table(spark, rows, "upload_id bigint, line_no bigint, line_text string")
    for _ in range(2):
        audit_uploads(lines_df, str(tmp_path / "detections"), str(tmp_path))

    assert (
        values(BatchLog(spark, str(tmp_path / "detections")).read(), "extra_cells")
        == [[("branch", "North, 2")]] * 2
    )
    (hit,) = map(
        json.loads,
        values(Snapshot(spark, str(tmp_path / "hits"), "text").read(), "value"),
    )
    assert (hit["transaction_id"], hit["user_id"], hit["time_label"]) == (
        "t1",
        None,
        "2025-03-03 12:00:00",
    )
    assert values(
        Snapshot(spark, str(tmp_path / "refused"), "json").read(), "message"
    ) == [
        "Missing columns: transaction_id,amount. Required: transaction_id,user_id,amount,timestamp"
    ]


def test_json_records_round_trip_as_lines_and_arrays(spark, awkward_data, tmp_path):
    expected = []
    for row in collect_records(
        read_table(spark, awkward_data, "card_transactions").drop("arrived_at"), "seq"
    ):
        ts = row.pop("event_time")
        expected.append(
            {name: finite_or(value) for name, value in row.items()}
            | {"time_label": ts and f"{ts:%F %T}"}
        )

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        actual = collect_records(
            json_records_export(spark, awkward_data, str(tmp_path), file_bytes=60_000),
            "seq",
        )
    assert [json.loads(row.pop("json_record")) for row in actual] == expected
    assert actual == expected
    arrays = [
        json.loads(path.read_text()) for path in tmp_path.glob("**/arrays/part-*")
    ]
    _, *file_sizes = sorted(
        path.stat().st_size for path in tmp_path.glob("**/arrays/part-*")
    )
    assert file_sizes and all(60_000 <= size < 120_000 for size in file_sizes)
    assert (
        sorted(
            (record for array in arrays for record in array),
            key=lambda record: record["seq"],
        )
        == expected
    )
