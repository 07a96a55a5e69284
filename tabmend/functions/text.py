"""Text helpers: white space, decimal parsing and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as printed in source tables: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_spaces(c: Column) -> Column:
    """Trim and collapse inner runs of white space to a single blank."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


# The same, allowing white space around the number and capturing the number.
_PADDED_DECIMAL = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"


def parse_decimal(c: Column) -> Column:
    """Text -> double when, trimmed, it is a plain decimal number; else NULL.

    NULL, "", "..", " n/a" and any other text yield NULL; no row ever fails.
    One anchored regex both validates and extracts the number.
    """
    number = F.regexp_extract(c, _PADDED_DECIMAL, 1)
    return F.when(number != F.lit(""), number.try_cast("double"))


def normalize_name(c: Column) -> Column:
    """Institution name key: trimmed, inner spaces collapsed, case-folded, leading "the " removed."""
    return F.regexp_replace(F.lower(F.upper(collapse_spaces(c))), r"^the ", "")
