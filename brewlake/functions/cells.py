"""Parse raw log cells into strings, numbers and timestamps. Invalid values become null.

The functions take a column name and build one SQL expression. A table has dozens of such columns,
and one expression per column is much cheaper to send to the JVM than a tree of Column calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, expr, lit, when

from brewlake.categories import ColumnType

# The characters with the Unicode White_Space property.
WHITESPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

# Case-sensitive tokens that exporters write for missing values.
NULL_TOKENS = ("", "nan", "None", "NULL", "null")

# The broader, case-insensitive list that the warehouse applies to text columns.
WAREHOUSE_NULL_TOKENS = ("", "nan", "none", "null", "<na>")

_SPACE = r"\p{IsWhite_Space}*+"
_PLAIN_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_YEAR = r"((?!0000)[0-9]{4})"
_MONTH = r"(1[0-2]|0?[1-9])"
_DAY = r"([0-9]{1,2})"
_TIME_OF_DAY = r"([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"

# Supported formats in order of precedence, each as (regex, capture groups in ISO order).
# A value that matches the day-first pattern but is not a valid date has a first field of 0 or
# above 28, so it cannot be month-first either. Only the first matching pattern needs to be tried.
TIMESTAMP_FORMATS = {
    "iso": (f"{_YEAR}-{_MONTH}-{_DAY} {_TIME_OF_DAY}", "$1-$2-$3 $4"),
    "day_first": (f"{_DAY}/{_MONTH}/{_YEAR} {_TIME_OF_DAY}", "$3-$2-$1 $4"),
    "month_first": (f"{_MONTH}/{_DAY}/{_YEAR} {_TIME_OF_DAY}", "$3-$1-$2 $4"),
}
_PLAIN_TIMESTAMP = r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def trim(value: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(value, lit(WHITESPACE))


def text(cell: str, stray_quotes: bool = False) -> Column:
    """Trim the cell and convert null tokens to null."""
    value = trim(col(cell))
    if stray_quotes:
        value = trim(btrim(value, lit('"')))
    return when(~value.isin(*NULL_TOKENS), value)


def clean_warehouse_text(column: str) -> Column:
    """Convert ``WAREHOUSE_NULL_TOKENS`` in a silver text column to null."""
    value = col(column)
    return when(~value.rlike(rf"(?i)\A(?:{'|'.join(WAREHOUSE_NULL_TOKENS)})\z"), value)


def number(cell: str, stray_quotes: bool = False) -> Column:
    """Parse a finite ASCII decimal as a double."""
    # x - x + x turns -0 into 0 and an overflow into NaN. Spark evaluates the repeated x once, in a
    # separate method, which keeps a wide table's generated code small enough for the JIT compiler.
    value = _decimal_sql(cell, stray_quotes)
    return expr(f"nanvl({value} - {value} + {value}, NULL)")


def integer(cell: str, stray_quotes: bool = False) -> Column:
    """Parse a number and truncate it toward zero, returning null on 32-bit overflow."""
    value = _decimal_sql(cell, stray_quotes)
    return expr(
        f"IF({value} > {-(2**31) - 1}D AND {value} < {2**31}D, int({value}), NULL)"
    )


def identifier(cell: str, stray_quotes: bool = False) -> Column:
    """Parse a number and truncate it toward zero, returning null on 64-bit overflow."""
    value = _decimal_sql(cell, stray_quotes)
    return expr(
        f"IF({value} >= {-(2**63)}D AND {value} < {2**63}D, bigint({value}), NULL)"
    )


def time(cell: str, stray_quotes: bool = False) -> Column:
    """Parse a timestamp in one of ``TIMESTAMP_FORMATS``, returning null if it is invalid."""
    format_cases = " ".join(
        f"WHEN `{cell}` RLIKE {_cell_regex_sql(pattern, stray_quotes)} "
        f"THEN regexp_replace(`{cell}`, {_cell_regex_sql(pattern, stray_quotes)}, '{replacement}')"
        for pattern, replacement in TIMESTAMP_FORMATS.values()
    )
    fast_path = rf"WHEN `{cell}` RLIKE r'\A{_PLAIN_TIMESTAMP}\z' THEN `{cell}`"
    return expr(f"try_cast(CASE {fast_path} {format_cases} END AS timestamp_ntz)")


def detect_timestamp_format(cell: str, stray_quotes: bool = False) -> Column:
    """Return the name of the format that ``time`` would try, even if the date is invalid."""
    format_cases = " ".join(
        f"WHEN `{cell}` RLIKE {_cell_regex_sql(pattern, stray_quotes)} THEN '{name}'"
        for name, (pattern, _) in TIMESTAMP_FORMATS.items()
    )
    return expr(f"CASE {format_cases} END")


_PARSERS = {
    ColumnType.ID: identifier,
    ColumnType.INTEGER: integer,
    ColumnType.NUMBER: number,
    ColumnType.TIME: time,
    ColumnType.TEXT: text,
}


def read(cell: str, dtype: ColumnType, stray_quotes: bool = False) -> Column:
    """Parse a cell as the given column type."""
    return _PARSERS[dtype](cell, stray_quotes)


def _cell_regex_sql(pattern: str, stray_quotes: bool) -> str:
    """Build a SQL regex literal that matches ``pattern`` against a whole cell, ignoring padding."""
    padding = f'{_SPACE}"*+{_SPACE}' if stray_quotes else _SPACE
    return rf"r'\A{padding}{pattern}{padding}\z'"


def _decimal_sql(cell: str, stray_quotes: bool) -> str:
    # A plain cast would also accept "1d", "0x1p3" and "inf". The cheapest checks run first: about
    # half of all cells are zeros, and nearly all others are plain decimals.
    extract_sql = (
        rf"CASE WHEN `{cell}` RLIKE r'\A{_PLAIN_DECIMAL}\z' THEN `{cell}` "
        f"WHEN `{cell}` RLIKE {_cell_regex_sql(_DECIMAL, stray_quotes)} "
        f"THEN regexp_extract(`{cell}`, r'{_DECIMAL}', 0) END"
    )
    return f"coalesce(IF(`{cell}` = '0', 0D, NULL), double({extract_sql}))"
