"""Parsing of exported text: numbers and timestamps.

Values arrive as text (``.5000``, ``2019-04-30 00:00:00.000``).  A value that
does not have the expected shape becomes NULL instead of failing the job, so
every cast here is a pattern check followed by ``try_cast``.  As with the text
helpers, each parser has a SQL-text form and a Column form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import ident, strip_ws, strip_ws_sql

# Optional sign, digits with an optional fraction (or a bare fraction such as
# ".5000"), optional exponent.  Thousands separators, NaN and NA tokens fail.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A date, optionally followed by a space or 'T' and a time with optional fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def _re(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def parse_number_sql(expr: str, data_type: str = "double") -> str:
    text = strip_ws_sql(f"CAST({expr} AS STRING)")
    return f"CASE WHEN {text} RLIKE {_re(NUMBER_PATTERN)} THEN try_cast({text} AS {data_type}) END"


def parse_integer_sql(expr: str, data_type: str = "bigint") -> str:
    text = strip_ws_sql(f"CAST({expr} AS STRING)")
    return f"CASE WHEN {text} RLIKE {_re(INTEGER_PATTERN)} THEN try_cast({text} AS {data_type}) END"


def parse_timestamp_sql(expr: str) -> str:
    text = strip_ws_sql(f"CAST({expr} AS STRING)")
    return (f"CASE WHEN {text} RLIKE {_re(TIMESTAMP_PATTERN)} "
            f"THEN try_cast(replace({text}, 'T', ' ') AS timestamp_ntz) END")


def _text(col: Column) -> Column:
    return strip_ws(col.cast("string"))


def parse_number(col: Column | str, data_type: str = "double") -> Column:
    """Parse trimmed numeric text into ``data_type``; anything else is NULL.

    Decimal targets round half-up to their scale; values that do not fit the
    precision are NULL.
    """
    if isinstance(col, str):
        return F.expr(parse_number_sql(ident(col), data_type))
    text = _text(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def parse_integer(col: Column | str, data_type: str = "bigint") -> Column:
    """Parse trimmed integer text (digits with an optional sign)."""
    if isinstance(col, str):
        return F.expr(parse_integer_sql(ident(col), data_type))
    text = _text(col)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_timestamp(col: Column | str) -> Column:
    """Parse ``YYYY-MM-DD[( |T)HH:MM:SS[.fff]]`` into a zone-less timestamp.

    Impossible dates and other text are NULL.
    """
    if isinstance(col, str):
        return F.expr(parse_timestamp_sql(ident(col)))
    text = _text(col)
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def money(col: Column | str) -> Column:
    return parse_number(col, "decimal(18,4)")
