"""Check that a backfill stores identical windows as one row and expands them on read."""

from paysieve.operators.windows import compute_sliding_velocity, unpack_windows
from paysieve.schemas import TRANSACTION_SCHEMA
from tests.helpers import at, table, values


def test_null_window_count_unpacks_to_single_window(spark):
    packed_df = table(
        spark, [(at(), None), (at(1), 2)], "window_start timestamp, window_count int"
    )
    assert values(unpack_windows(packed_df), "window_start", "window_start") == [
        at(),
        at(1),
        at(1, 1),
    ]
