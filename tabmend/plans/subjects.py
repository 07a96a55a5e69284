"""Subjects of the Times rankings, told apart in comma-separated texts although some names hold commas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.functions.text import normalize_name, strip_ws
from tabmend.plans.sqltext import normalize_name as sql_norm
from tabmend.plans.sqltext import strip_ws as sql_strip
from tabmend.sources.tables import read_table


def _parts(text: Column) -> Column:
    """What stands between the commas of a text, trimmed."""
    return F.transform(F.split(text, ","), strip_ws)


def _joined_parts(text: Column, most: int) -> Column:
    """Every stretch of 1 to ``most`` neighbouring parts of a text, joined by commas, each once."""

    def of_length(parts: Column, n: int) -> Column:
        starts = F.slice(parts, F.lit(1), F.greatest(F.size(parts) - n + 1, F.lit(0)))
        return F.transform(starts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.lit(n)), ","))

    # The parts pass through an array of one element, so that the text is split once and not for every stretch.
    every = F.transform(F.array(_parts(text)), lambda parts: F.flatten(F.array(*[of_length(parts, n + 1) for n in range(most)])))
    return F.array_distinct(F.flatten(every))


def subject_counts(rows: DataFrame, subjects: DataFrame) -> DataFrame:
    """``year, subject, universities``: how many universities of ``rows`` offer each listed subject, by year.

    A row offers a subject if its whole name stands between commas or ends of
    ``subjects_offered``, white space beside them aside. All stretches of a text that are
    as long as a listed name can be are looked up by an equality join, so no row meets a
    subject that it doesn't offer. The names are looked up one by one: of two names of
    which one contains the other, a text may offer both.
    """
    names = subjects.select(strip_ws(F.col("subject")).alias("subject")).where("subject <> ''").distinct()
    names = names.select("subject", _parts(F.col("subject")).alias("parts"))
    most = names.agg(F.max(F.size("parts"))).first()[0] or 1
    names = names.select("subject", F.array_join("parts", ",").alias("key"))
    university = normalize_name(F.col("university_name"))
    texts = rows.select("year", university.alias("university"), "subjects_offered").where("university <> ''").distinct()
    offered = texts.select("year", "university", F.explode(_joined_parts(F.col("subjects_offered"), most)).alias("key"))
    found = offered.join(names, "key").select("year", "subject", "university").distinct()
    return found.groupBy("year", "subject").agg(F.count(F.lit(1)).alias("universities"))


def times_subject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Universities of the Times rankings that offer each subject, per year."""
    return subject_counts(read_table(spark, folder, "times_rankings"), read_table(spark, folder, "subject_names"))


def _delimited(expr: str) -> str:
    return f"',' || regexp_replace({sql_strip(expr)}, '\\s*,\\s*', ',', 'g') || ','"


TIMES_SUBJECT_COUNTS_SQL = f"""
WITH s AS (SELECT DISTINCT {sql_strip("subject")} AS subject FROM subject_names WHERE {sql_strip("subject")} <> ''),
     t AS (SELECT DISTINCT year, {sql_norm("university_name")} AS university, {_delimited("subjects_offered")} AS offered FROM times_rankings)
SELECT year, subject, count(DISTINCT university)::BIGINT AS universities
FROM t JOIN s ON contains(offered, {_delimited("subject")}) WHERE university <> '' GROUP BY ALL
"""
