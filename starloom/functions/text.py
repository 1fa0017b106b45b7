"""Text expressions: Unicode trimming, title case by letter runs, NA tokens.

Each helper has a SQL-text form (``*_sql``) that composes into larger
expressions, and a Column form built from it with a single ``F.expr`` call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() understands it: Unicode White_Space plus
# the four ASCII information separators (0x1C-0x1F).
_WS = r"[\\p{IsWhite_Space}\\x{1C}-\\x{1F}]"
_EDGE_WS = f"^{_WS}+|{_WS}+$"

# Tokens that a tab-separated reader takes for a missing value, compared
# exactly (case-sensitive, untrimmed); the empty field is missing as well.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """A string literal for SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql(col: Column | str) -> str | None:
    return ident(col) if isinstance(col, str) else None


# The same white space as one SQL string literal of \\u escapes, for ``trim``.
_WS_CHARS = ("'" + "".join("\\u%04x" % c for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)) + "'")


def strip_ws_sql(expr: str) -> str:
    return f"trim(BOTH {_WS_CHARS} FROM {expr})"


def title_case_sql(expr: str) -> str:
    return (f"array_join(transform(regexp_extract_all({expr}, '(\\\\p{{L}}+|\\\\P{{L}}+)', 1), "
            "r -> CASE WHEN r RLIKE '^\\\\p{L}' THEN concat(upper(substr(r, 1, 1)), lower(substr(r, 2))) "
            "ELSE r END), '')")


def standard_color_sql(expr: str) -> str:
    cased = title_case_sql(strip_ws_sql(expr))
    return (f"CASE WHEN {expr} IS NULL THEN 'N/A' ELSE "
            f"(CASE WHEN {cased} IN ('', 'Na') THEN 'N/A' ELSE {cased} END) END")


def na_to_null_sql(expr: str) -> str:
    tokens = ", ".join(literal(t) for t in NA_TOKENS)
    return f"CASE WHEN {expr} IN ({tokens}) THEN NULL ELSE {expr} END"


def _apply(col: Column | str, to_sql, fallback) -> Column:
    name = _sql(col)
    if name is not None:
        return F.expr(to_sql(name))
    return fallback(col)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    ``trim`` only removes ASCII spaces; this also strips tabs, line breaks,
    no-break and ideographic spaces.
    """
    return _apply(col, strip_ws_sql,
                  lambda c: F.regexp_replace(c, _EDGE_WS.replace("\\\\", "\\"), ""))


def title_case_runs(col: Column | str) -> Column:
    """Capitalise the first letter of every run of letters, lower-case the rest.

    ``silver/black`` gives ``Silver/Black`` and ``o'neil x2y`` gives
    ``O'Neil X2Y``; ``initcap`` would only split on spaces.
    """
    def fallback(c):
        runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
        cased = F.transform(runs, lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))).otherwise(r))
        return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
    return _apply(col, title_case_sql, fallback)


def standard_color(col: Column | str) -> Column:
    """Trimmed, title-cased colour; missing, empty and ``Na`` become ``N/A``."""
    def fallback(c):
        cased = title_case_runs(strip_ws(c))
        return F.when(cased.isNull() | (cased == "") | (cased == "Na"), F.lit("N/A")).otherwise(cased)
    return _apply(col, standard_color_sql, fallback)


def na_to_null(col: Column | str) -> Column:
    """NULL for an empty field or one of the NA tokens, else the text as is."""
    return _apply(col, na_to_null_sql,
                  lambda c: F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c))
