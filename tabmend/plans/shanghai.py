"""Jobs over the Shanghai rankings: indicator scores per university and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.operators.dedup import exact_dedup
from tabmend.operators.filters import require, rows_missing
from tabmend.operators.impute import impute_mean
from tabmend.operators.models import fit_linear, impute_linear
from tabmend.operators.profile import row_count_audit
from tabmend.plans.sqltext import q, union_all
from tabmend.sources.tables import SCHEMAS, read_table

TABLE = "shanghai_rankings"
COLUMNS = SCHEMAS[TABLE].fieldNames()
# Indicator columns in table order.
INDICATORS = ["total_score", "alumni", "award", "hici", "ns", "pub", "pcp"]
# Features of the total_score regression.
SCORE_FEATURES = ["alumni", "award", "hici", "ns", "pub", "pcp"]
# A kept row needs both of these.
REQUIRED = ["award", "university_name"]

_ALL = ", ".join(q(c) for c in COLUMNS)


def shanghai(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def shanghai_rows_missing_name(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose university_name is NULL (an empty or blank name is a value)."""
    return rows_missing(shanghai(spark, folder), "university_name", policy="null")


SHANGHAI_ROWS_MISSING_NAME_SQL = f"SELECT {_ALL} FROM shanghai_rankings WHERE university_name IS NULL"


def shanghai_ns_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of ns over rows where it is neither NULL nor NaN."""
    df = shanghai(spark, folder)
    return df.agg(F.avg(F.when(~F.isnan("ns"), F.col("ns"))).alias("ns_mean"))


SHANGHAI_NS_MEAN_SQL = "SELECT avg(ns) FILTER (WHERE NOT isnan(ns)) AS ns_mean FROM shanghai_rankings"


def shanghai_indicator_mean_fill(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or NaN award and ns cells filled with their column's mean over all rows."""
    return impute_mean(shanghai(spark, folder), ["award", "ns"], policy="null_or_nan")


def _mean_fill_sql(source: str, cols: list[str]) -> str:
    means = ", ".join(f"avg({q(c)}) FILTER (WHERE NOT isnan({q(c)})) AS m_{c}" for c in cols)
    picks = ", ".join(
        f"CASE WHEN ({q(c)} IS NULL OR isnan({q(c)})) AND m.m_{c} IS NOT NULL THEN m.m_{c} ELSE {q(c)} END AS {q(c)}"
        if c in cols
        else q(c)
        for c in COLUMNS
    )
    return f"WITH src AS ({source}), m AS (SELECT {means} FROM src) SELECT {picks} FROM src, m"


SHANGHAI_INDICATOR_MEAN_FILL_SQL = _mean_fill_sql("SELECT * FROM shanghai_rankings", ["award", "ns"])


def shanghai_indicator_stats_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and indicator: count, mean, sample deviation, min and max of present values.

    The seven indicators are unpivoted inside the scan's stage and grouped once.
    """
    df = shanghai(spark, folder)
    long = df.select(
        "year",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("indicator"), F.when(~F.isnan(c), F.col(c)).alias("v"))
                    for c in INDICATORS
                ]
            )
        ),
    )
    return long.groupBy("year", "indicator").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )


SHANGHAI_INDICATOR_STATS_BY_YEAR_SQL = union_all(
    [
        f"SELECT year, '{c}' AS indicator, count({q(c)}) FILTER (WHERE NOT isnan({q(c)}))::BIGINT AS n, "
        f"avg({q(c)}) FILTER (WHERE NOT isnan({q(c)})) AS mean, "
        f"stddev_samp({q(c)}) FILTER (WHERE NOT isnan({q(c)})) AS stddev, "
        f"min({q(c)}) FILTER (WHERE NOT isnan({q(c)})) AS min, max({q(c)}) FILTER (WHERE NOT isnan({q(c)})) AS max "
        f"FROM shanghai_rankings GROUP BY year"
        for c in INDICATORS
    ]
)


def shanghai_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row once (NULL equals NULL, text compared exactly)."""
    return exact_dedup(shanghai(spark, folder))


SHANGHAI_EXACT_DEDUP_SQL = f"SELECT DISTINCT {_ALL} FROM shanghai_rankings"


def kept_rows(df: DataFrame) -> DataFrame:
    """Rows with an award value and a (possibly empty) university name."""
    return require(df, REQUIRED, policy="null")


def shanghai_filter_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after dropping rows that lack award or university name."""
    df = shanghai(spark, folder)
    return row_count_audit(df, kept_rows(df))


SHANGHAI_FILTER_ROW_AUDIT_SQL = """
SELECT count(*)::BIGINT AS rows_before,
       count(*) FILTER (WHERE award IS NOT NULL AND university_name IS NOT NULL)::BIGINT AS rows_after,
       (count(*) - count(*) FILTER (WHERE award IS NOT NULL AND university_name IS NOT NULL))::BIGINT AS rows_removed
FROM shanghai_rankings
"""


def award_mean_fill(df: DataFrame) -> DataFrame:
    """Keep rows with award and name, then fill NULL or NaN ns with the mean of the kept rows."""
    return impute_mean(kept_rows(df), ["ns"], policy="null_or_nan")


SHANGHAI_AWARD_MEAN_FILL_SQL = _mean_fill_sql(
    "SELECT * FROM shanghai_rankings WHERE award IS NOT NULL AND university_name IS NOT NULL", ["ns"]
)


def shanghai_total_score_linear_fill(spark: SparkSession, folder: str) -> DataFrame:
    """NULL total_score filled from a least-squares line on the six indicators."""
    df = shanghai(spark, folder)
    fit = fit_linear(df, "total_score", SCORE_FEATURES, policy="null_or_nan")
    return impute_linear(df, fit, policy="null_or_nan")
