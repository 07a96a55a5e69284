"""Equal-width histograms between each column's minimum and maximum.

Bin of a value ``v``: ``floor((v - lo) / w)`` with ``w = (hi - lo) / bins``,
capped at ``bins - 1`` so the maximum lands in the last bin. Empty bins are
reported with count 0. A constant column has a single bin 0 whose edges are
both the constant; a column without values has no rows.

Plan: the requested columns are unpivoted to (column_name, value) inside the
scan stage; one grouped aggregate gives each column's range (one row per
requested column, so broadcasting it is bounded by the column list, not by the
data); every value is binned against its column's range and counted per
(column, bin) with map-side partial aggregation; the small count table is
joined to the generated bin grid so empty bins appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _clean(v: Column) -> Column:
    v = v.cast("double")
    return F.when(~F.isnan(v), v)


def histogram(df: DataFrame, values: dict[str, Column], bins: int = 10) -> DataFrame:
    """Long table: column_name, bin, lower, upper, row_count.

    ``values`` maps an output column name to a numeric expression; NULL and NaN
    results are skipped.
    """
    if bins < 1:
        raise ValueError("bins must be >= 1")
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _clean(v).alias("v")) for c, v in values.items()]))
    long = df.select(cells).where(F.col("v").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    spread = F.col("hi") > F.col("lo")
    ranges = ranges.select(
        "column_name",
        "lo",
        "hi",
        F.when(spread, (F.col("hi") - F.col("lo")) / F.lit(float(bins))).otherwise(F.lit(0.0)).alias("w"),
    )
    bin_of = F.when(spread, F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(bins - 1))).otherwise(F.lit(0))
    counts = (
        long.join(F.broadcast(ranges), "column_name")
        .select("column_name", bin_of.cast("int").alias("bin"))
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    grid = ranges.select(
        "column_name",
        "lo",
        "w",
        F.explode(F.sequence(F.lit(0), F.when(spread, F.lit(bins - 1)).otherwise(F.lit(0)))).alias("bin"),
    )
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )
