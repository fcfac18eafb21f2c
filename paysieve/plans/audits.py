"""Rule-based audits of the payment table, the labelled history and uploaded files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs import upload_audit
from paysieve.operators import audit, uploads
from paysieve.operators.audit import Rule
from paysieve.operators.history import with_event_time
from paysieve.plans.common import resolve_output_dir
from paysieve.sources.folders import materialize
from paysieve.sources.outputs import BatchLog
from paysieve.sources.tables import read_table

_LINE_KEYS = ("upload_id", "line_no")
_PAYMENT_COLUMNS = ("transaction_id", "user_id", "amount")
_HIT_COLUMNS = (
    *_PAYMENT_COLUMNS,
    "event_time",
    "batch_velocity",
    "batch_sum",
    "fraud_reason",
)


def _read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def audit_transactions(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return the transactions that violate an audit rule, with the reasons."""
    payments = audit.normalise_payment_amounts(
        read_table(spark, data_dir, "card_transactions")
    )
    return audit.audit(payments, rules, columns=["seq", *_HIT_COLUMNS])


def hourly_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and total amount per user and clock hour."""
    payments = audit.normalise_payment_amounts(
        read_table(spark, data_dir, "card_transactions").dropna(subset="user_id")
    )
    return audit.aggregate_hourly_velocity(payments).drop("exact_sum")


def audit_rule_backtest(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Compute the precision, recall and error cost of each audit rule on the labelled history."""
    return audit.backtest(
        audit.normalise_payment_amounts(
            with_event_time(read_table(spark, data_dir, "labelled_history"))
        ),
        rules,
    )


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for the required columns and count its invalid lines."""
    return uploads.validate_uploads(_read_upload_lines(spark, data_dir))


def clean_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded lines into typed rows, with each user's average and rolling hourly spend within the upload."""
    parsed = uploads.parse_uploads(_read_upload_lines(spark, data_dir)).drop(
        "terminal_id", "extra_cells"
    )
    return uploads.with_upload_features(materialize(parsed, "uploads")).select(
        *_LINE_KEYS,
        *_PAYMENT_COLUMNS,
        "event_time",
        "notes",
        "is_high_risk_hr",
        "avg_amount",
        "avg_diff_ratio",
        "hourly_sum",
    )


def audit_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the uploaded lines that violate an audit rule, and write them as detections and a JSON report."""
    output_path = resolve_output_dir(spark, out_dir)
    hits = upload_audit.audit_uploads(
        _read_upload_lines(spark, data_dir),
        f"{output_path}/detections",
        f"{output_path}/report",
    )
    return hits.select(*_LINE_KEYS, *_HIT_COLUMNS)


def append_detections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the audit hits from all uploads to the detections table and return it in the training schema."""
    detections = BatchLog(spark, f"{resolve_output_dir(spark, out_dir)}/detections")
    upload_audit.append_detections(_read_upload_lines(spark, data_dir), detections)
    training_columns = [
        "terminal_id",
        "time_label",
        "tx_count_1h",
        "avg_diff_ratio",
        "is_high_risk_hr",
        "target_fraud",
    ]
    return detections.read().select(*_LINE_KEYS, *_PAYMENT_COLUMNS, *training_columns)
