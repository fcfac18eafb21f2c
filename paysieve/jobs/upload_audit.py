"""End-to-end upload audit: validate and parse uploads, apply the rules, and write the detections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paysieve.operators.audit import Rule, audit
from paysieve.operators.uploads import (
    to_detections,
    parse_uploads,
    get_rejected_uploads,
)
from paysieve.session import run_concurrently
from paysieve.sources.files import json_records
from paysieve.sources.folders import materialize
from paysieve.sources.outputs import BatchLog, Snapshot


def append_detections(
    lines_df: DataFrame, detections_log: BatchLog, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Audit each upload independently, append rule hits using the training schema, and return the appended rows."""
    parsed_df = materialize(parse_uploads(lines_df).drop("notes"), "uploads")
    hits_df = audit(parsed_df, rules, scope=["upload_id"], tiebreak="line_no")
    return detections_log.append(to_detections(hits_df, parsed_df))


def audit_uploads(
    lines_df: DataFrame,
    detections_path: str,
    report_path: str,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Append rule hits to the detections table and return them.

    Also writes two reports for the senders under ``report_path``: ``hits`` contains the rule hits as JSON
    records, and ``refused`` lists the rejected uploads with their missing columns.
    """
    spark = lines_df.sparkSession

    def report_hits() -> DataFrame:
        hits_df = append_detections(lines_df, BatchLog(spark, detections_path), rules)
        Snapshot(spark, f"{report_path}/hits", "text").publish(
            json_records(hits_df.drop("event_time"))
        )
        return hits_df

    def report_rejected_uploads() -> DataFrame:
        return Snapshot(spark, f"{report_path}/refused", "json").publish(
            get_rejected_uploads(lines_df)
        )

    return run_concurrently(spark, [report_hits, report_rejected_uploads])[0]
