"""Parse CSV lines whose schema varies by row, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.columns import ColumnLike, column

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long cells.
_CELL_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_PLAIN_NUMBER = r"\A-?\d+(\.\d+)?\z"


def split_cells(line: ColumnLike) -> Column:
    """Split a CSV line into an array of cells, preserving their quotes."""
    line = column(line)
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_AND_COMMA), 1
    )
    return F.when(line.contains('"'), quoted_cells).otherwise(F.split(line, ","))


def cell_text(cell: Column) -> Column:
    """Unquote a cell without trimming whitespace. Empty cells become null."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.like('"%"'), unquoted)
        .otherwise(cell)
    )


def numeric_text_or_null(text: Column) -> Column:
    """Return the string if it consists of digits with an optional minus sign and fractional part, else null."""
    return F.when(text.rlike(_PLAIN_NUMBER), text)
