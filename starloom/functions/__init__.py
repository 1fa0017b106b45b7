"""Column expressions shared by the operators."""

from starloom.functions.parse import money, parse_integer, parse_number, parse_timestamp
from starloom.functions.text import NA_TOKENS, na_to_null, standard_color, strip_ws, title_case_runs

__all__ = [
    "NA_TOKENS", "money", "na_to_null", "parse_integer", "parse_number",
    "parse_timestamp", "standard_color", "strip_ws", "title_case_runs",
]
