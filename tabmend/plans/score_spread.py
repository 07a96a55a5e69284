"""The spread of overall scores in the three rankings, year by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.functions.text import parse_decimal
from tabmend.operators.quantiles import accuracy_for, iqr_fences
from tabmend.sources.tables import read_table

# Well below the rank error of 0.01 that the quartiles are allowed.
RANK_ERROR = 0.002


def ranking_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``source, year, score`` of every row of the three rankings whose overall score is a number."""
    frames = [
        read_table(spark, folder, table).select(F.lit(source).alias("source"), "year", score.alias("score"))
        for source, table, score in (
            ("cwur", "cwur_rankings", F.col("score")),
            ("times", "times_rankings", parse_decimal(F.col("total_score"))),
            ("shanghai", "shanghai_rankings", F.col("total_score")),
        )
    ]
    every = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return every.where(F.col("score").isNotNull() & ~F.isnan("score"))


def group_boxplots(values: DataFrame, groups: list[str], value: str, rank_error: float = RANK_ERROR) -> DataFrame:
    """Per group: n, q1, median and q3 from a sketch, and exact whiskers and outliers that follow from them.

    The sketches are merged from the tasks' own, so no task meets a whole group. A second
    scan holds the values against the fences; there must be few groups, as their fences
    are broadcast. ``value`` must not be NULL.
    """
    found = values.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy_for(rank_error)).alias("_q")
    )
    quartiles = [F.col("_q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    found = found.select(*[F.col(g).alias(f"_{g}") for g in groups], "n", *quartiles)
    same = F.lit(True)
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    _, lower, upper = iqr_fences(F.col("q1"), F.col("q3"))
    v = F.col(value)
    return (
        values.join(F.broadcast(found), same)
        .groupBy(*groups, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(v >= lower, v)).alias("lower_whisker"),
            F.max(F.when(v <= upper, v)).alias("upper_whisker"),
            F.count_if((v < lower) | (v > upper)).cast("bigint").alias("outliers"),
        )
    )


def ranking_score_boxplots(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of the overall scores per ranking and year."""
    return group_boxplots(ranking_scores(spark, folder), ["source", "year"], "score")
