"""Small synthetic corpora and edge-case tables that every operator must handle."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import table

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [None, "", " \t\n\r\n", "x", "\x00", "…!? 123", "É😀 ▁ ﬁ  梦"]
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "_value",
    "_row",
    "_key",
    "_digest",
    "_hits",
    "_accepted",
    "digest",
    "word",
    "count",
    "key",
    "host",
    "a.b",
)


def words(
    seed: int, count: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def prose(seed: int, count: int, letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Generate ``count`` random words in lines of twelve, each line ending in a full stop."""
    tokens = words(seed, count, letters)
    return "\n".join(
        " ".join(tokens[start : start + 12]) + "." for start in range(0, count, 12)
    )


def documents(spark, texts, ids=None) -> DataFrame:
    """Create a multi-partition DataFrame of documents with ``COLLIDING_COLUMNS``; ``ids`` default to sequential."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return with_colliding_columns(table(spark, rows, DOCUMENT_SCHEMA).repartition(3))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
