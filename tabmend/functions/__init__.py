"""Column expressions shared by every operator."""

from tabmend.functions.missing import (
    column,
    is_float,
    is_missing,
    is_text,
    missing_per_row,
    quote,
)
from tabmend.functions.text import (
    collapse_spaces,
    normalize_name,
    parse_decimal,
    strip_ws,
)

__all__ = [
    "column",
    "collapse_spaces",
    "is_float",
    "is_missing",
    "is_text",
    "missing_per_row",
    "normalize_name",
    "parse_decimal",
    "quote",
    "strip_ws",
]
