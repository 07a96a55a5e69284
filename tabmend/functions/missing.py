"""Type-aware missing-value predicates.

Three meanings of "missing" are in use across cleaning jobs:

``null``           the cell is NULL.
``null_or_empty``  NULL, or exactly ``""`` in a text column (a space is a value).
``null_or_nan``    NULL, or NaN in a floating-point column.
``any``            NULL, ``""`` in text columns, or NaN in float columns.

The empty-text test is only applied to string columns and the NaN test only to
float columns, so the predicates never trigger ANSI cast errors on mixed tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

POLICIES = ("null", "null_or_empty", "null_or_nan", "any")


def quote(name: str) -> str:
    """Backtick-quote a column name so digits, dots and spaces stay a name."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """A column reference that is safe for any user-supplied name."""
    return F.col(quote(name))


def is_text(dtype: DataType) -> bool:
    return isinstance(dtype, StringType)


def is_float(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def _dtype(df: DataFrame, name: str) -> DataType:
    return df.schema[name].dataType


def is_missing(df: DataFrame, name: str, policy: str = "null") -> Column:
    """Boolean column: is the cell of ``name`` missing under ``policy``."""
    if policy not in POLICIES:
        raise ValueError(f"unknown missing policy {policy!r}; use one of {POLICIES}")
    c = column(name)
    dtype = _dtype(df, name)
    pred = c.isNull()
    if policy in ("null_or_empty", "any") and is_text(dtype):
        pred = pred | (c == F.lit(""))
    if policy in ("null_or_nan", "any") and is_float(dtype):
        pred = pred | F.isnan(c)
    return pred


def missing_per_row(df: DataFrame, cols: list[str] | None = None, policy: str = "null") -> Column:
    """Integer column: how many of ``cols`` are missing in each row."""
    cols = list(df.columns) if cols is None else list(cols)
    if not cols:
        return F.lit(0)
    flags = [is_missing(df, c, policy).cast("int") for c in cols]
    return reduce(lambda a, b: a + b, flags)


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def missing_sql(name: str, dtype: DataType, policy: str = "null") -> str:
    """The ``is_missing`` predicate as Spark SQL text, for building wide aggregates cheaply."""
    if policy not in POLICIES:
        raise ValueError(f"unknown missing policy {policy!r}; use one of {POLICIES}")
    c = quote(name)
    parts = [f"{c} IS NULL"]
    if policy in ("null_or_empty", "any") and is_text(dtype):
        parts.append(f"{c} = ''")
    if policy in ("null_or_nan", "any") and is_float(dtype):
        parts.append(f"isnan({c})")
    return "(" + " OR ".join(parts) + ")"
