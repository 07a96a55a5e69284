"""Deduplication: exact repeats and latest version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmend.functions.missing import column


def exact_dedup(df: DataFrame) -> DataFrame:
    """Each distinct row once (NULL equals NULL). Repeats collapse map-side first."""
    return df.distinct()


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Uses ``max_by`` over the whole row, an aggregate with map-side partial
    combination, so a key that holds a large share of the rows never has to
    be gathered in one task. Rows tied on (keys, order_col) must be identical.
    """
    row = F.struct(*[column(c) for c in df.columns])
    best = df.groupBy(*[column(k) for k in keys]).agg(F.max_by(row, column(order_col)).alias("_row"))
    return best.select(*[F.col("_row").getField(c).alias(c) for c in df.columns])
