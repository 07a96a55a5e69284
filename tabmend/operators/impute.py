"""Imputers: constants, statistics and keyed lookups.

Statistics (means, modes) are computed by one aggregate and handed to the fill
as a scalar subquery, so the plan stays lazy, nothing is collected to the
Python driver and no join is needed. Per-group statistics are joined on the
group key; the adaptive planner broadcasts the small statistics side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabmend.functions.missing import column, is_missing


def _replace(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """Select all columns in order, replacing those named in ``new``."""
    return df.select(*[new[c].alias(c) if c in new else column(c) for c in df.columns])


def fill_constant(df: DataFrame, values: dict[str, object], policy: str = "null") -> DataFrame:
    """Replace missing cells of each column with the given constant.

    A value whose type does not fit its column is rejected rather than silently
    ignored.
    """
    new = {}
    for c, v in values.items():
        dtype = df.schema[c].dataType
        if isinstance(dtype, StringType) and not isinstance(v, str):
            raise TypeError(f"column {c!r} is text; fill value {v!r} is not")
        if isinstance(dtype, NumericType) and (isinstance(v, bool) or not isinstance(v, (int, float))):
            raise TypeError(f"column {c!r} is numeric; fill value {v!r} is not")
        new[c] = F.when(is_missing(df, c, policy), F.lit(v).cast(dtype)).otherwise(column(c))
    return _replace(df, new)


def impute_mean(df: DataFrame, cols: list[str], policy: str = "null_or_nan") -> DataFrame:
    """Fill missing cells of each numeric column with the mean of its present cells.

    Filled columns become double, so a fractional mean is never truncated. A
    column without any present value is left as it is.
    """
    means = df.agg(
        *[F.avg(F.when(~is_missing(df, c, policy), column(c).cast("double"))).alias(f"_m{i}") for i, c in enumerate(cols)]
    )
    m = means.select(F.struct(*[F.col(f"_m{i}") for i in range(len(cols))]).alias("m")).scalar()
    new = {}
    for i, c in enumerate(cols):
        mean = m.getField(f"_m{i}")
        new[c] = F.when(is_missing(df, c, policy) & mean.isNotNull(), mean).otherwise(column(c).cast("double"))
    return _replace(df, new)


def mode_choice(df: DataFrame, col: str, group_cols: list[str] | None = None) -> DataFrame:
    """Per group: the most frequent non-NULL value (ties to the smallest), its count
    and the size of the NULL group.

    Columns: groups..., ``mode_value``, ``mode_count``, ``null_count``.
    """
    gnames = list(group_cols or [])
    g = [column(x) for x in gnames]
    counts = df.groupBy(*g, column(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    aggs = [
        F.min_by(
            F.col("_v"),
            F.when(F.col("_v").isNotNull(), F.struct((-F.col("_c")).alias("k"), F.col("_v").alias("v"))),
        ).alias("mode_value"),
        F.max(F.when(F.col("_v").isNotNull(), F.col("_c"))).alias("mode_count"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_c"))), F.lit(0)).alias("null_count"),
    ]
    return counts.groupBy(*g).agg(*aggs) if g else counts.agg(*aggs)


def _fill_value(choice_value: Column, mode_count: Column, null_count: Column, fallback: str | None) -> Column:
    if fallback is None:
        return choice_value
    return F.when(null_count >= F.coalesce(mode_count, F.lit(0)), F.lit(fallback)).otherwise(choice_value)


def impute_mode(
    df: DataFrame,
    col: str,
    fallback: str | None = None,
    group_cols: list[str] | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Fill NULL cells of ``col`` with its most frequent value.

    Ties go to the smallest value. With ``fallback``, NULL is counted as a
    group of its own and, when it is at least as large as every value group,
    the fallback label is used instead. Without a fallback and with no value to
    use, the column is left unchanged. ``group_cols`` makes the choice per group
    (for example per year). Set ``few_groups`` when their number cannot grow with
    the table: the choices are then broadcast and no row of ``df`` is shuffled.
    """
    choice = mode_choice(df, col, group_cols)
    if not group_cols:
        s = choice.select(F.struct("mode_value", "mode_count", "null_count").alias("s")).scalar()
        fill = _fill_value(s.getField("mode_value"), s.getField("mode_count"), s.getField("null_count"), fallback)
        return _replace(df, {col: F.coalesce(column(col), fill)})
    fills = choice.select(
        *[column(g) for g in group_cols],
        _fill_value(F.col("mode_value"), F.col("mode_count"), F.col("null_count"), fallback).alias("_fill"),
    )
    fills = fills.withColumnsRenamed({g: f"_group_{i}" for i, g in enumerate(group_cols)})
    if few_groups:
        fills = F.broadcast(fills)
    same = [column(g).eqNullSafe(F.col(f"_group_{i}")) for i, g in enumerate(group_cols)]
    joined = df.join(fills, same, "left")
    return joined.select(
        *[F.coalesce(column(c), F.col("_fill")).alias(c) if c == col else column(c) for c in df.columns]
    )


def patch(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    value_col: str,
    lookup_value: str = "_patch",
    on_duplicate: str = "error",
) -> DataFrame:
    """Fill NULL cells of ``value_col`` from ``lookup`` (column ``lookup_value``).

    Present values always win and NULL keys never match. A lookup with several
    rows for one key would multiply the rows it matches:

    ``"error"``   check first (one aggregate) and raise if any key repeats;
    ``"trust"``   skip the check, for lookups built by an aggregate on ``keys``;
    ``"fanout"``  allow it, so each matching row appears once per lookup row.
    """
    if on_duplicate not in ("error", "trust", "fanout"):
        raise ValueError("on_duplicate must be 'error', 'trust' or 'fanout'")
    side = lookup.select(*[column(k) for k in keys], F.col(lookup_value))
    if on_duplicate == "error":
        repeated = side.where(F.col(keys[0]).isNotNull()).groupBy(*[column(k) for k in keys]).count().where(F.col("count") > 1)
        if not repeated.isEmpty():
            raise ValueError(f"lookup has repeated keys {keys}; aggregate it to one row per key first")
    # Only rows with a gap need the lookup; the others are not shuffled.
    joined = df.where(column(value_col).isNull()).join(side, on=keys, how="left")
    patched = joined.select(
        *[F.coalesce(column(c), F.col(lookup_value).cast(df.schema[c].dataType)).alias(c) if c == value_col else column(c) for c in df.columns]
    )
    return df.where(column(value_col).isNotNull()).unionByName(patched)
