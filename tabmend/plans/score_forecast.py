"""Forecast each institution's CWUR score for the coming year from its earlier scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmend.operators.models import fit_linear
from tabmend.plans.cwur import TABLE, cwur, latest_versions
from tabmend.plans.output import JobResult, finish_job, input_paths
from tabmend.session import delete_folder, run_folder

JOB = "cwur_score_forecast_job"
# What the forecast is learned from. The last two let it lean towards the mean of all
# institutions where a history is short.
HISTORY = ["previous_score", "mean_score", "one_by_years", "mean_by_years"]


def score_histories(df: DataFrame) -> DataFrame:
    """Per institution and year, its score and what its scores of earlier years were like.

    Only the latest version of a row counts, and only if it has a score. The newest year
    of the table and the year after it have a row for every institution, with a NULL score
    where there is none. Rows without an earlier score are left out. A window holds the
    few years of one institution.
    """
    scored = latest_versions(df.select("institution", "year", "score", "loaded_at")).where("score IS NOT NULL AND NOT isnan(score)")
    scored = scored.select("institution", "year", "score")
    newest = scored.agg(F.max("year")).scalar()
    asked = scored.select("institution").distinct().select("institution", F.explode(F.array(newest, newest + 1)).alias("year"))
    rows = scored.unionByName(asked.withColumn("score", F.lit(None).cast("double"))).groupBy("institution", "year").agg(F.max("score").alias("score"))
    earlier = Window.partitionBy("institution").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = F.count("score").over(earlier)
    found = rows.select(
        "*", F.last("score", ignorenulls=True).over(earlier).alias("previous_score"), F.avg("score").over(earlier).alias("mean_score"), years.alias("years")
    ).where("years > 0")
    return found.withColumns({"one_by_years": 1 / F.col("years"), "mean_by_years": F.col("mean_score") / F.col("years")})


def forecast(histories: DataFrame, year: int) -> DataFrame:
    """The rows of ``year`` with a ``forecast`` by the least-squares line through all rows of earlier years.

    While no earlier year has a history to learn from, the previous score is the forecast.
    """
    known, asked = histories.where((F.col("year") < year) & F.col("score").isNotNull()), histories.where(F.col("year") == year)
    if known.isEmpty():
        return asked.withColumn("forecast", F.col("previous_score"))
    return asked.withColumn("forecast", fit_linear(known, "score", HISTORY).prediction(asked))


def forecast_errors(rows: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of two simple guesses: the previous score and the mean of all earlier ones."""
    guesses = {"forecast": "forecast", "previous_score": "previous_score", "mean_score": "mean_of_earlier_scores"}
    return rows.where("score IS NOT NULL").agg(
        F.max("year").alias("year"), F.count(F.lit(1)).alias("n"), *[F.avg(F.abs(F.col(g) - F.col("score"))).alias(name) for g, name in guesses.items()]
    )


def run_cwur_score_forecast(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Write the forecasts for the newest year and the one after it as a CSV folder, and report how good the former were."""
    stored = run_folder(spark, "score-histories")
    score_histories(cwur(spark, folder)).write.parquet(stored)
    histories = spark.read.parquet(stored)
    coming = histories.agg(F.max("year")).first()[0]
    rows = histories.withColumn("forecast", F.col("previous_score"))
    if coming is not None:
        rows = forecast(histories, coming - 1).unionByName(forecast(histories, coming))
    columns = ["institution", "year", "previous_score", "forecast", "score"]
    result = finish_job(JOB, rows.select(*columns), {"errors": forecast_errors(rows)}, output, input_paths(folder, TABLE))
    delete_folder(spark, stored)
    return result


def cwur_score_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and true score of each institution for the newest year, and its forecast for the year after."""
    return run_cwur_score_forecast(spark, folder, f"{run_folder(spark, JOB)}/{JOB}").rows
