"""Rank the institutions of each CWUR year anew: revised scores arrive with the ranks of the first publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.operators.positions import with_position
from tabmend.plans.cwur import CWUR_REVISION_MERGE_SQL, TABLE, cwur, latest_versions
from tabmend.plans.output import JobResult, finish_job, input_paths
from tabmend.session import run_folder

JOB = "cwur_rank_correction_job"


def corrected_ranks(df: DataFrame) -> DataFrame:
    """The latest version of every institution and year with its place by score, in the world and in its country.

    Scores go from high to low, NaN last; ties keep the order of the stated world rank,
    then of the name. The ranking years and the countries in them are few, but any of
    them may hold a large share of the rows, so places come from sorted ranges rather
    than from a window over a year.
    """
    latest = latest_versions(df).select("institution", "year", "country", "score", "world_rank", "national_rank")
    order = [F.isnan("score"), F.col("score").desc_nulls_last(), F.col("world_rank"), F.col("institution")]
    world = with_position(latest, order, "corrected_world_rank", ["year"], few_groups=True)
    both = with_position(
        world, [F.col("corrected_world_rank")], "corrected_national_rank", ["year", "country"], few_groups=True
    )
    places = [F.col(c).cast("int").alias(c) for c in ("corrected_world_rank", "corrected_national_rank")]
    return both.select(*latest.columns, *places)


def run_cwur_rank_correction(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Write the corrected ranks as a CSV folder, and per year how many world ranks change."""
    rows = corrected_ranks(cwur(spark, folder))
    moved = F.count_if(~F.col("world_rank").eqNullSafe(F.col("corrected_world_rank")))
    reports = {"changed_world_ranks": rows.groupBy("year").agg(moved.alias("institutions"))}
    return finish_job(JOB, rows, reports, output, input_paths(folder, TABLE))


def cwur_rank_correction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each institution and year with stated ranks and ranks corrected by latest score, written as a CSV folder."""
    return run_cwur_rank_correction(spark, folder, f"{run_folder(spark, JOB)}/{JOB}").rows


CWUR_RANK_CORRECTION_SQL = f"""
WITH latest AS ({CWUR_REVISION_MERGE_SQL}),
     w AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY isnan(score), score DESC, world_rank, institution) AS p FROM latest)
SELECT institution, year, country, score, world_rank, national_rank, p::INTEGER AS corrected_world_rank,
       (row_number() OVER (PARTITION BY year, country ORDER BY p))::INTEGER AS corrected_national_rank
FROM w
"""
