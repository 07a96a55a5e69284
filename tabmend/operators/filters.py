"""Row filters driven by missing cells. All are lazy and push down to the scan."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmend.functions.missing import is_missing, missing_per_row


def rows_missing(df: DataFrame, col: str, policy: str = "null") -> DataFrame:
    """Rows whose ``col`` is missing."""
    return df.where(is_missing(df, col, policy))


def require(df: DataFrame, cols: list[str], policy: str = "null") -> DataFrame:
    """Rows where every column of ``cols`` is present."""
    if not cols:
        return df
    keep: Column = reduce(lambda a, b: a & b, [~is_missing(df, c, policy) for c in cols])
    return df.where(keep)


def complete_cases(df: DataFrame, cols: list[str] | None = None, policy: str = "null_or_nan") -> DataFrame:
    """Rows with no missing cell among ``cols`` (all columns by default)."""
    return require(df, list(df.columns) if cols is None else list(cols), policy)


def rows_with_n_missing(
    df: DataFrame, n: int = 1, cols: list[str] | None = None, policy: str = "null_or_nan"
) -> DataFrame:
    """Rows with exactly ``n`` missing cells among ``cols`` (all columns by default)."""
    return df.where(missing_per_row(df, cols, policy) == F.lit(n))


def missing_column_label(df: DataFrame, cols: list[str], policy: str = "null_or_nan") -> Column:
    """Name of the first missing column of ``cols`` in each row, or NULL when none is.

    Combined with a one-gap filter this routes every one-gap row to exactly one
    target column, so per-column slices are disjoint.
    """
    expr = None
    for c in cols:
        cond = is_missing(df, c, policy)
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr if expr is not None else F.lit(None).cast("string")


def label_missing_column(
    df: DataFrame,
    cols: list[str],
    label: str = "missing_column",
    policy: str = "null_or_nan",
    all_cols: list[str] | None = None,
) -> DataFrame:
    """Keep rows with exactly one missing cell (over ``all_cols``, default every column)
    when that cell is one of ``cols``, and add ``label`` naming it."""
    scope = list(df.columns) if all_cols is None else list(all_cols)
    one_gap = missing_per_row(df, scope, policy) == F.lit(1)
    in_cols = missing_per_row(df, cols, policy) == F.lit(1)
    return df.where(one_gap & in_cols).withColumn(label, missing_column_label(df, cols, policy))
