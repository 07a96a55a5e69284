"""Jobs over the attainment panel: 27 year columns of decimal text per country and series.

Year cells are read as numbers with ``parse_decimal``: trimmed text that is a
plain decimal number; NULL, "", "..", " n/a" and any other text become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.functions.missing import column
from tabmend.functions.text import parse_decimal
from tabmend.operators.columns import cast_columns
from tabmend.operators.histogram import histogram
from tabmend.operators.profile import summary
from tabmend.operators.quantiles import boxplot_stats, exact_quantiles_disc, iqr_fences
from tabmend.plans.sqltext import parse_decimal as sql_decimal
from tabmend.plans.sqltext import q, union_all
from tabmend.sources.tables import ATTAINMENT_YEARS, SCHEMAS, read_table

TABLE = "attainment_panel"
COLUMNS = SCHEMAS[TABLE].fieldNames()
YEARS = list(ATTAINMENT_YEARS)
TEXT = ["country_name", "country_code", "series_name", "series_code"]
# Year columns of the box-plot report.
BOXPLOT_YEARS = ["y1985", "y1990", "y1995"]


def attainment(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def year_values(years: list[str] | None = None) -> dict[str, Column]:
    """Numeric reading of each year column, keyed by column name."""
    return {y: parse_decimal(column(y)) for y in (years or YEARS)}


def numeric_years(df: DataFrame, years: list[str] | None = None) -> tuple[DataFrame, dict[str, Column]]:
    """Project the year columns to numbers once, below any aggregate.

    Aggregates that take the same input expression several times (count,
    mean, deviation, extremes, quantiles) would otherwise evaluate the parsing
    regex once per aggregate function and cell.
    """
    years = list(years or YEARS)
    vals = year_values(years)
    projected = df.select(*[vals[y].alias(y) for y in years])
    return projected, {y: column(y) for y in years}


def years_to_double(df: DataFrame) -> DataFrame:
    """The text columns copied and every year column read as double."""
    return cast_columns(df, [y for y in YEARS if y in df.columns], "double")


def attainment_years_to_double(spark: SparkSession, folder: str) -> DataFrame:
    """The 27 text year columns as double; non-numeric text becomes NULL, no row fails."""
    return years_to_double(attainment(spark, folder))


ATTAINMENT_YEARS_TO_DOUBLE_SQL = (
    "SELECT "
    + ", ".join([q(c) for c in TEXT] + [f"{sql_decimal(q(y))} AS {q(y)}" for y in YEARS])
    + " FROM attainment_panel"
)


def long_values(df: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot to (keys..., column_name, value), numeric cells only, inside the scan stage."""
    cells = F.inline(F.array(*[F.struct(F.lit(y).alias("column_name"), v.alias("value")) for y, v in year_values().items()]))
    return df.select(*[column(k) for k in keys], cells).where(F.col("value").isNotNull())


def attainment_long_format(spark: SparkSession, folder: str) -> DataFrame:
    """One row per country, series and year holding a numeric value."""
    long = long_values(attainment(spark, folder), ["country_code", "series_code"])
    return long.select(
        "country_code", "series_code", F.substring("column_name", 2, 4).cast("int").alias("year"), "value"
    )


ATTAINMENT_LONG_FORMAT_SQL = union_all(
    [
        f"SELECT country_code, series_code, {int(y[1:])} AS year, {sql_decimal(q(y))} AS value "
        f"FROM attainment_panel WHERE {sql_decimal(q(y))} IS NOT NULL"
        for y in YEARS
    ]
)


def attainment_series_trend(spark: SparkSession, folder: str) -> DataFrame:
    """First and last observed year of each (country, series), their values and the change.

    Repeated rows are averaged per year first; both aggregations combine
    map-side, and the second one sees at most one row per year and pair.
    """
    long = attainment_long_format(spark, folder)
    per_year = long.groupBy("country_code", "series_code", "year").agg(F.avg("value").alias("value"))
    out = per_year.groupBy("country_code", "series_code").agg(
        F.min("year").alias("first_year"),
        F.min_by("value", "year").alias("first_value"),
        F.max("year").alias("last_year"),
        F.max_by("value", "year").alias("last_value"),
        F.count(F.lit(1)).cast("int").alias("years_observed"),
    )
    return out.select(
        "country_code",
        "series_code",
        "first_year",
        "first_value",
        "last_year",
        "last_value",
        (F.col("last_value") - F.col("first_value")).alias("change"),
        "years_observed",
    )


ATTAINMENT_SERIES_TREND_SQL = f"""
WITH long AS ({ATTAINMENT_LONG_FORMAT_SQL}),
     py AS (SELECT country_code, series_code, year, avg(value) AS value FROM long GROUP BY 1, 2, 3)
SELECT country_code, series_code, min(year)::INTEGER AS first_year, arg_min(value, year) AS first_value,
       max(year)::INTEGER AS last_year, arg_max(value, year) AS last_value,
       arg_max(value, year) - arg_min(value, year) AS change, count(*)::INTEGER AS years_observed
FROM py GROUP BY 1, 2
"""


def year_summary(df: DataFrame, rel_error: float = 0.01) -> DataFrame:
    """Per year column read as a number: n, mean, stddev, min, sketch quartiles, max.

    The years are parsed once in a projection; describe and the sketches are
    one aggregate each over all 27 columns.
    """
    numeric, _ = numeric_years(df)
    return summary(numeric, YEARS, rel_error=rel_error)


def attainment_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and approximate quartiles of each year column."""
    return year_summary(attainment(spark, folder))


def attainment_year_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty equal-width bins per year column, empty bins included."""
    return histogram(*numeric_years(attainment(spark, folder)), bins=20)


def attainment_boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated quartiles, whiskers and outlier counts of y1985, y1990 and y1995."""
    return boxplot_stats(*numeric_years(attainment(spark, folder), BOXPLOT_YEARS))


ATTAINMENT_BOXPLOT_STATS_SQL = union_all(
    [
        f"""SELECT '{y}' AS column_name, s.n, s.q1, s.median, s.q3,
       min(v) FILTER (WHERE v >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker,
       count(v) FILTER (WHERE v < s.q1 - 1.5 * (s.q3 - s.q1) OR v > s.q3 + 1.5 * (s.q3 - s.q1))::BIGINT AS outliers
FROM (SELECT {sql_decimal(q(y))} AS v FROM attainment_panel) t,
     (SELECT count(v)::BIGINT AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM (SELECT {sql_decimal(q(y))} AS v FROM attainment_panel)) s
GROUP BY s.n, s.q1, s.median, s.q3"""
        for y in BOXPLOT_YEARS
    ]
)


def attainment_outlier_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Year cells outside their column's 1.5 IQR fences (exact quartiles), e.g. entry errors.

    Fences are one row per year column, a table bounded by the schema's width,
    so broadcasting it is safe.
    """
    long = long_values(attainment(spark, folder), ["country_code", "series_code"])
    qs = exact_quantiles_disc(long, F.col("value"), {"q1": 0.25, "q3": 0.75}, group_cols=["column_name"], few_groups=True)
    _, lower, upper = iqr_fences(F.col("q1"), F.col("q3"))
    fences = qs.select("column_name", lower.alias("lower"), upper.alias("upper"))
    joined = long.join(F.broadcast(fences), "column_name")
    return joined.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).select(
        "country_code", "series_code", "column_name", "value", "lower", "upper"
    )


_LONG_CELLS_SQL = union_all(
    [
        f"SELECT country_code, series_code, '{y}' AS column_name, {sql_decimal(q(y))} AS value "
        f"FROM attainment_panel WHERE {sql_decimal(q(y))} IS NOT NULL"
        for y in YEARS
    ]
)
ATTAINMENT_OUTLIER_CELLS_SQL = f"""
WITH long AS ({_LONG_CELLS_SQL}),
     c AS (SELECT column_name, value, count(*) AS c FROM long GROUP BY 1, 2),
     r AS (SELECT column_name, value, sum(c) OVER (PARTITION BY column_name ORDER BY value ROWS UNBOUNDED PRECEDING) AS cum,
                  sum(c) OVER (PARTITION BY column_name) AS n FROM c),
     qs AS (SELECT column_name, min(value) FILTER (WHERE cum >= 0.25 * n) AS q1,
                   min(value) FILTER (WHERE cum >= 0.75 * n) AS q3 FROM r GROUP BY 1),
     f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM qs)
SELECT l.country_code, l.series_code, l.column_name, l.value, f.lower, f.upper
FROM long l JOIN f ON l.column_name = f.column_name
WHERE l.value < f.lower OR l.value > f.upper
"""


def _histograms_sql() -> str:
    parts = []
    for y in YEARS:
        body = f"""SELECT '{y}' AS column_name, g.bin::INTEGER AS bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
       coalesce(c.n, 0)::BIGINT AS row_count
FROM (SELECT lo, hi, CASE WHEN hi > lo THEN (hi - lo) / 20.0 ELSE 0.0 END AS w,
             unnest(range(0, CASE WHEN hi > lo THEN 20 ELSE 1 END)) AS bin
      FROM (SELECT min(v) AS lo, max(v) AS hi FROM (SELECT {sql_decimal(q(y))} AS v FROM attainment_panel) HAVING count(v) > 0)) g
LEFT JOIN (SELECT CASE WHEN r.hi > r.lo THEN least(floor((t.v - r.lo) / ((r.hi - r.lo) / 20.0)), 19) ELSE 0 END::INTEGER AS bin,
                  count(*) AS n
           FROM (SELECT {sql_decimal(q(y))} AS v FROM attainment_panel) t,
                (SELECT min(v) AS lo, max(v) AS hi FROM (SELECT {sql_decimal(q(y))} AS v FROM attainment_panel)) r
           WHERE t.v IS NOT NULL GROUP BY 1) c ON g.bin = c.bin"""
        parts.append(body)
    return union_all(parts)


ATTAINMENT_YEAR_HISTOGRAMS_SQL = _histograms_sql()
