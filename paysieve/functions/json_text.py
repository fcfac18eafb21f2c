"""Strict JSON parsing and serialization.

By default, Spark accepts single quotes, NaN and trailing content after the closing brace.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.columns import ColumnLike, null_as_false
from paysieve.schemas import to_ddl_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: ColumnLike) -> Column:
    """Return true if the entire string is a single JSON object.

    The input is parsed as the first element of an array, followed by a sentinel. The parser reaches the sentinel
    only if the input is complete and has no trailing content. The sentinel contains the input's own digest, so
    a sender cannot forge it inside the input.
    """
    digest = F.sha1(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":"'), digest, F.lit('"}]'))
    sentinels = F.from_json(
        wrapped, "array<struct<seal:string>>", _STRICT_JSON_OPTIONS
    )["seal"]
    return null_as_false(
        F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
        & (F.slice(sentinels, 2, 2) == F.array(digest))
    )


def parse_json_object(text: ColumnLike, fields: Mapping[str, str]) -> Column:
    """Parse the given top-level fields into a struct, or return null if the input is not a JSON object.

    A field that is missing or has the wrong type becomes null without affecting the other fields.
    """
    return F.when(
        is_json_object(text),
        F.from_json(text, to_ddl_schema(fields), _STRICT_JSON_OPTIONS),
    )


def json_record(*fields: ColumnLike) -> Column:
    """Serialize the fields as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
