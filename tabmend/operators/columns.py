"""Column-wise conversions that never fail a row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabmend.functions.missing import column, is_text
from tabmend.functions.text import parse_decimal


def cast_columns(df: DataFrame, cols: list[str], to: str = "double") -> DataFrame:
    """Convert ``cols`` to ``to`` in place, keeping column order.

    Text becomes a number only when, trimmed, it is a plain decimal number
    (``parse_decimal``); anything else becomes NULL. Other types use
    ``try_cast``. ANSI mode stays on and no row fails.
    """
    targets = set(cols)
    out = []
    for f in df.schema.fields:
        if f.name not in targets:
            out.append(column(f.name))
        elif is_text(f.dataType) and to in ("double", "float", "decimal"):
            out.append(parse_decimal(column(f.name)).cast(to).alias(f.name))
        else:
            out.append(column(f.name).try_cast(to).alias(f.name))
    return df.select(*out)
