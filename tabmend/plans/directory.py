"""A directory of universities with their countries, and suggestions for names that it doesn't know."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.functions.text import normalize_name
from tabmend.operators.near_text import near_texts
from tabmend.plans.output import JobResult, finish_job, input_paths
from tabmend.plans.panels import unknown_countries, with_country
from tabmend.plans.sqltext import normalize_name as sql_norm
from tabmend.plans.sqltext import strip_ws as sql_strip
from tabmend.session import run_folder
from tabmend.sources.tables import read_table

JOB = "university_directory_job"
LOOKUP = "school_country"
# Where each table keeps the names of universities.
NAMES = {
    LOOKUP: "school_name",
    "cwur_rankings": "institution",
    "times_rankings": "university_name",
    "shanghai_rankings": "university_name",
}
# Tables that state a university's country.
STATING = (LOOKUP, "cwur_rankings", "times_rankings")


def stated_countries(spark: SparkSession, folder: str) -> DataFrame:
    """``university, country, year, in_lookup``, each once: what the lookup and the rankings say about a university.

    ``university`` is the normalized name. ``country`` is NULL where none is stated, and
    ``year`` is NULL in the lookup.
    """
    frames = []
    for table, name in NAMES.items():
        df = read_table(spark, folder, table)
        year = F.lit(None).cast("int") if table == LOOKUP else F.col("year")
        country = F.col("country") if table in STATING else F.lit(None).cast("string")
        frames.append(
            df.select(normalize_name(F.col(name)).alias("university"), country.alias("text"), year.alias("year"), F.lit(table == LOOKUP).alias("in_lookup"))
        )
    rows = reduce(DataFrame.unionByName, frames).where("university <> ''").distinct()
    found = with_country(rows, read_table(spark, folder, "country_aliases"), "text")
    return found.select("university", F.col("_country").alias("country"), "year", "in_lookup").distinct()


def university_directory(stated: DataFrame) -> DataFrame:
    """One row per university: whether the lookup has it, its country, and the years in which it is ranked.

    The lookup's country counts first, then the one that the rankings state in the most
    years; of several the smallest.
    """
    by_country = stated.groupBy("university", "country").agg(
        F.bool_or("in_lookup").alias("in_lookup"),
        F.count_distinct("year").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    # The smallest of these wins: lookup first, then most years, then the name itself.
    order = F.struct(~F.col("in_lookup"), F.when(F.col("in_lookup"), F.lit(0)).otherwise(-F.col("years")), "country")
    return by_country.groupBy("university").agg(
        F.bool_or("in_lookup").alias("in_lookup"),
        F.min_by("country", F.when(F.col("country").isNotNull(), order)).alias("country"),
        F.count("country").alias("stated_countries"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def run_university_directory(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Write the directory as one CSV file; report unknown country spellings and universities with several countries."""
    rows = university_directory(stated_countries(spark, folder))
    reports = {
        "unknown_countries": unknown_countries(spark, folder, dict.fromkeys(STATING, "country")),
        "several_countries": rows.where("stated_countries > 1").select("university", "country", "stated_countries"),
    }
    return finish_job(JOB, rows, reports, output, input_paths(folder, *NAMES, "country_aliases"), single_file=True)


def university_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """The school lookup completed from the rankings: one row per university, written as one CSV file."""
    return run_university_directory(spark, folder, f"{run_folder(spark, JOB)}/{JOB}").rows


UNIVERSITY_DIRECTORY_SQL = f"""
WITH n AS (SELECT {sql_norm("school_name")} AS university, {sql_strip("country")} AS s, NULL::INTEGER AS year, true AS listed FROM school_country
           UNION ALL SELECT {sql_norm("institution")}, {sql_strip("country")}, year, false FROM cwur_rankings
           UNION ALL SELECT {sql_norm("university_name")}, {sql_strip("country")}, year, false FROM times_rankings
           UNION ALL SELECT {sql_norm("university_name")}, NULL, year, false FROM shanghai_rankings),
     a AS (SELECT DISTINCT spelling, country FROM country_aliases),
     c AS (SELECT n.university, a.country, bool_or(listed) AS listed, count(DISTINCT year) AS years
           FROM n JOIN a ON s = spelling GROUP BY ALL),
     f AS (SELECT university, first(country ORDER BY listed DESC, CASE WHEN listed THEN 0 ELSE years END DESC, country) AS country,
                  count(*)::BIGINT AS stated_countries FROM c GROUP BY ALL),
     u AS (SELECT university, bool_or(listed) AS in_lookup, min(year) AS first_year, max(year) AS last_year FROM n WHERE university <> '' GROUP BY ALL)
SELECT university, in_lookup, country, coalesce(stated_countries, 0) AS stated_countries, first_year, last_year FROM u LEFT JOIN f USING (university)
"""


def university_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For ranked universities that the school lookup lacks, the school whose name differs in at most two characters.

    Of several schools the nearest counts, then the first in order.
    """
    names = {t: read_table(spark, folder, t).select(F.col(c).alias("name"), normalize_name(F.col(c)).alias("text")) for t, c in NAMES.items()}
    schools = names.pop(LOOKUP).where("text <> ''").groupBy("text").agg(F.min("name").alias("school_name"))
    ranked = reduce(DataFrame.unionByName, names.values()).where("text <> ''").select("text").distinct()
    near = near_texts(ranked.join(schools, "text", "left_anti"), schools.select("text"))
    found = near.join(schools, near["other"] == schools["text"]).select(near["text"], "distance", "school_name")
    best = found.groupBy(F.col("text").alias("university")).agg(F.min(F.struct("distance", "school_name")).alias("best"))
    return best.select("university", F.col("best.school_name").alias("suggestion"), F.col("best.distance").alias("distance"))
