"""Quantiles, IQR fences and box-plot statistics.

Three quantile definitions are offered because cleaning reports use all three:

* approximate: ``percentile_approx`` sketches (mergeable, bounded memory); the
  returned value is an observed value whose rank lies within ``rel_error * n``
  of ``q * n``.
* exact discrete: the smallest value ``v`` with at least ``q * n`` values
  ``<= v``. Computed from per-(group, value) counts and a running sum over
  sketch-cut slices of each group, so the map side pre-aggregates and no
  group is sorted in one task.
* exact interpolated: linear interpolation between order statistics at
  position ``q * (n - 1)``, which are found in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmend.functions.missing import column


def accuracy_for(rel_error: float) -> int:
    """``percentile_approx`` accuracy parameter for a relative rank error."""
    if not 0 < rel_error < 1:
        raise ValueError("rel_error must be in (0, 1); use exact quantiles for 0")
    return int(math.ceil(1.0 / rel_error))


def approx_quantiles(
    df: DataFrame,
    value: Column,
    probs: list[float],
    rel_error: float = 0.01,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Long table (groups..., q, value) of approximate quantiles of the non-NULL values."""
    groups = [column(g) for g in (group_cols or [])]
    v = value.alias("_v")
    src = df.select(*groups, v).where(F.col("_v").isNotNull())
    agg = F.percentile_approx(F.col("_v"), [float(p) for p in probs], accuracy_for(rel_error)).alias("_qs")
    one = src.groupBy(*groups).agg(agg) if groups else src.agg(agg)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_qs").alias("value"))
    out = one.where(F.col("_qs").isNotNull()).select(*[column(g) for g in (group_cols or [])], F.inline(pairs))
    return out


def exact_quantiles_disc(
    df: DataFrame,
    value: Column,
    probs: dict[str, float | Callable[[Column], Column]],
    group_cols: list[str] | None = None,
    n_name: str = "n",
    slices: int = 64,
    few_groups: bool = False,
) -> DataFrame:
    """Per group: ``n`` and, for each name -> q in ``probs``, the smallest value with
    at least ``q * n`` values at or below it. A function in place of ``q`` takes the
    column ``n`` and returns the number of values wanted.

    Set ``few_groups`` when the number of groups cannot grow with the table: the
    boundaries and offsets are then broadcast, and no join is keyed on the group. No task ever holds a whole group:

    1. equal values collapse to (group, value, count), combined map-side;
    2. a sketch of each group's distinct values gives up to ``slices - 1``
       boundaries, so a group with many distinct values is cut into slices of
       similar size (one small row of boundaries per group);
    3. each slice's total, summed over the slices before it, is that slice's
       offset (about ``slices`` rows per group);
    4. a running sum inside each (group, slice) plus the offset is the
       cumulative count, and the first value reaching ``q * n`` is kept.

    Everything is one query, so the per-value counts are computed once and
    reused by every branch.
    """
    gnames = list(group_cols or [])
    g = [column(x) for x in gnames]
    counts = (
        df.select(*[column(x).alias(x) for x in gnames], value.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*g, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    cuts = [i / slices for i in range(1, slices)]
    bounds = counts.groupBy(*g).agg(F.percentile_approx("_v", cuts, 10 * slices).alias("_b")) if g else counts.agg(
        F.percentile_approx("_v", cuts, 10 * slices).alias("_b")
    )
    bounds = bounds.select(*[column(x).alias(f"_o{i}") for i, x in enumerate(gnames)], "_b")

    def same_group(prefix: str) -> Column:
        cond = F.lit(True)
        for i, x in enumerate(gnames):
            # NULL is a group of its own, so group keys are matched null-safely.
            cond = cond & column(x).eqNullSafe(F.col(f"{prefix}{i}"))
        return cond

    def small(side: DataFrame) -> DataFrame:
        return F.broadcast(side) if few_groups or not g else side

    sliced = counts.join(small(bounds), same_group("_o"), "inner").select(
        *g, "_v", "_c", F.size(F.filter("_b", lambda b: b < F.col("_v"))).alias("_slice")
    )
    slice_totals = sliced.groupBy(*g, "_slice").agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*g).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        *[column(x).alias(f"_p{i}") for i, x in enumerate(gnames)],
        F.col("_slice").alias("_pslice"),
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*g)).alias("_n"),
    )
    local = Window.partitionBy(*g, "_slice").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = sliced.select(*g, "_slice", "_v", F.sum("_c").over(local).alias("_local"))
    joined = cum.join(small(offsets), same_group("_p") & (F.col("_slice") == F.col("_pslice")), "inner")
    joined = joined.withColumn("_cum", F.col("_off") + F.col("_local"))
    aggs = [F.max("_n").cast("bigint").alias(n_name)]
    for name, q in probs.items():
        wanted = q(F.col("_n")) if callable(q) else F.lit(float(q)) * F.col("_n")
        aggs.append(F.min(F.when(F.col("_cum") >= wanted, F.col("_v"))).alias(name))
    return joined.groupBy(*g).agg(*aggs) if g else joined.agg(*aggs)


def iqr_fences(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column, Column]:
    """(iqr, lower, upper) fences from two quartile columns."""
    iqr = q3 - q1
    return iqr, q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def interpolated_quantiles(df: DataFrame, values: dict[str, Column], probs: list[float]) -> DataFrame:
    """``column_name, n, q`` per named value: the exact quantiles ``probs`` as an array of doubles.

    A quantile that falls between two neighbouring values is interpolated linearly.
    Values without any non-NULL cell have no row.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), v.cast("double").alias("v")) for c, v in values.items()]))
    wanted = {}
    for i, p in enumerate(probs):
        wanted[f"_low{i}"] = lambda n, p=p: F.floor(F.lit(p) * (n - 1)) + 1
        wanted[f"_high{i}"] = lambda n, p=p: F.ceil(F.lit(p) * (n - 1)) + 1
    found = exact_quantiles_disc(df.select(cells), F.col("v"), wanted, ["column_name"], few_groups=True)

    def between(i: int, p: float) -> Column:
        place = F.lit(p) * (F.col("n") - 1)
        share = place - F.floor(place)
        return F.when(share == 0, F.col(f"_low{i}")).otherwise((1 - share) * F.col(f"_low{i}") + share * F.col(f"_high{i}"))

    return found.select("column_name", "n", F.array(*[between(i, p) for i, p in enumerate(probs)]).alias("q"))


def boxplot_stats(df: DataFrame, values: dict[str, Column], whis: float = 1.5) -> DataFrame:
    """Box-plot statistics per named value expression.

    Output per name: column_name, n, q1, median, q3 (interpolated), the whiskers
    (furthest observations inside the fences) and the outlier count. The quartiles
    come from value counts, so no task holds all values of a column; a last scan
    applies the fences, which it takes from them as a scalar subquery.
    """
    names = list(values)
    quartiles = interpolated_quantiles(df, values, [0.25, 0.5, 0.75])
    stats = quartiles.agg(
        *[F.max(F.when(F.col("column_name") == c, F.struct("n", "q"))).alias(f"_s{i}") for i, c in enumerate(names)]
    )
    first = stats.select(F.struct(*[F.col(f"_s{i}") for i in range(len(names))]).alias("s")).scalar()
    aggs = []
    info = []
    for i, c in enumerate(names):
        s = first.getField(f"_s{i}")
        q1, med, q3 = s.getField("q")[0], s.getField("q")[1], s.getField("q")[2]
        _, lo, hi = iqr_fences(q1, q3, whis)
        v = values[c]
        aggs += [
            F.min(F.when(v >= lo, v)).alias(f"_lw{i}"),
            F.max(F.when(v <= hi, v)).alias(f"_uw{i}"),
            F.count_if((v < lo) | (v > hi)).alias(f"_o{i}"),
        ]
        info.append((c, F.coalesce(s.getField("n"), F.lit(0)), q1, med, q3))
    second = df.agg(*aggs)
    structs = []
    for i, (c, n, q1, med, q3) in enumerate(info):
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                n.cast("bigint").alias("n"),
                q1.alias("q1"),
                med.alias("median"),
                q3.alias("q3"),
                F.col(f"_lw{i}").alias("lower_whisker"),
                F.col(f"_uw{i}").alias("upper_whisker"),
                F.when(n > 0, F.col(f"_o{i}").cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("outliers"),
            )
        )
    return second.select(F.inline(F.array(*structs)))


def iqr_bounds(df: DataFrame, cols: list[str], k: float = 1.5, rel_error: float = 0.01) -> DataFrame:
    """Per column: q1, q3 (sketch quartiles, or exact discrete when ``rel_error`` is 0),
    iqr and the fences ``q1 - k*iqr`` and ``q3 + k*iqr``. Rows are only reported, never removed."""
    if rel_error == 0:
        cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), column(c).cast("double").alias("v")) for c in cols]))
        long = df.select(cells)
        qs = exact_quantiles_disc(long, F.col("v"), {"q1": 0.25, "q3": 0.75}, ["column_name"], few_groups=True).drop("n")
    else:
        acc = accuracy_for(rel_error)
        one = df.agg(*[F.percentile_approx(column(c).cast("double"), [0.25, 0.75], acc).alias(f"_q{i}") for i, c in enumerate(cols)])
        qs = one.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"_q{i}")[0].alias("q1"), F.col(f"_q{i}")[1].alias("q3"))
                        for i, c in enumerate(cols)
                    ]
                )
            )
        )
    iqr, lower, upper = iqr_fences(F.col("q1"), F.col("q3"), k)
    return qs.select("column_name", "q1", "q3", iqr.alias("iqr"), lower.alias("lower"), upper.alias("upper"))


def quantiles(df: DataFrame, cols: list[str], probs: list[float], rel_error: float = 0.01) -> DataFrame:
    """Long table (column_name, q, value) of quantiles of several columns.

    With ``rel_error > 0`` the values come from sketches (one aggregate for all
    columns); with ``rel_error == 0`` they are exact discrete quantiles (the
    smallest value whose cumulative count reaches q*n).
    """
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), column(c).cast("double").alias("v")) for c in cols]))
    long = df.select(cells)
    if rel_error == 0:
        names = {f"_q{i}": float(p) for i, p in enumerate(probs)}
        wide = exact_quantiles_disc(long, F.col("v"), names, ["column_name"], few_groups=True)
        pairs = F.array(*[F.struct(F.lit(float(p)).alias("q"), F.col(f"_q{i}").alias("value")) for i, p in enumerate(probs)])
        return wide.select("column_name", F.inline(pairs))
    return approx_quantiles(long, F.col("v"), probs, rel_error, group_cols=["column_name"])
