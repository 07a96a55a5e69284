"""Panels that bring rankings and education statistics together, and studies of them.

Universities are matched by their normalized name, countries by a list of spellings.
Every table is reduced to one row per key before it meets another, so no join fans out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.functions.statistics import correlation
from tabmend.functions.text import normalize_name, parse_decimal, strip_ws
from tabmend.operators.positions import with_place
from tabmend.plans.attainment import YEARS as ATTAINMENT_COLUMNS
from tabmend.plans.crosstable import parse_rank
from tabmend.plans.cwur import CWUR_REVISION_MERGE_SQL, latest_versions
from tabmend.plans.output import JobResult, finish_job, input_paths
from tabmend.plans.sqltext import normalize_name as sql_norm
from tabmend.plans.sqltext import parse_decimal as sql_decimal
from tabmend.plans.sqltext import q, strip_ws as sql_strip, union_all
from tabmend.session import run_folder
from tabmend.sources.tables import EXPENDITURE_YEARS, read_table

RANKINGS = ("cwur", "times", "shanghai")
UNIVERSITY_JOB = "university_ranking_panel_job"
COUNTRY_JOB = "country_education_panel_job"
# Tertiary attainment of the population aged 25 and over, in percent.
TERTIARY_SERIES = "ATN.TER.25UP.ZS"
FACTORS = ("public_spending", "tertiary_share")
MEASURES = ("ranked_universities", "best_rank")
EDUCATION_COUNTRIES = {"expenditure_panel": "country", "attainment_panel": "country_name", "school_country": "country"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- universities


def ranked_names(spark: SparkSession, folder: str) -> DataFrame:
    """``source, university, year, rank`` of every row of the three rankings.

    ``university`` is the normalized name, NULL if there is none. A printed rank counts by
    its first number. Of the CWUR rankings only the latest version of a row counts.
    """
    cwur = latest_versions(read_table(spark, folder, "cwur_rankings"))
    tables = [("cwur", cwur, "institution")] + [
        (source, read_table(spark, folder, f"{source}_rankings"), "university_name") for source in ("times", "shanghai")
    ]
    frames = []
    for source, df, name in tables:
        rank = F.col("world_rank") if source == "cwur" else parse_rank(F.col("world_rank"))[0]
        norm = normalize_name(F.col(name))
        frames.append(
            df.select(F.lit(source).alias("source"), F.when(norm != "", norm).alias("university"), "year", rank.alias("rank"))
        )
    return _union(frames)


def ranking_panel(names: DataFrame) -> DataFrame:
    """One row per university and year with its smallest rank in each ranking, from ``ranked_names``."""
    ranks = [F.min(F.when(F.col("source") == s, F.col("rank"))).alias(f"{s}_rank") for s in RANKINGS]
    panel = names.where(F.col("university").isNotNull()).groupBy("university", "year").agg(*ranks)
    present = sum((F.col(f"{s}_rank").isNotNull().cast("int") for s in RANKINGS), F.lit(0))
    return panel.withColumn("rankings", present)


def run_university_ranking_panel(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Write the panel as a CSV folder, and per ranking how many rows lack a name or a readable rank."""
    names = ranked_names(spark, folder)
    unusable = names.groupBy("source").agg(
        F.count_if(F.col("university").isNull()).alias("without_name"), F.count_if(F.col("rank").isNull()).alias("without_rank")
    )
    inputs = input_paths(folder, *(f"{s}_rankings" for s in RANKINGS))
    return finish_job(UNIVERSITY_JOB, ranking_panel(names), {"unusable_rows": unusable}, output, inputs)


def university_ranking_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three rankings side by side: one row per university and year, written as a CSV folder."""
    return run_university_ranking_panel(spark, folder, f"{run_folder(spark, UNIVERSITY_JOB)}/{UNIVERSITY_JOB}").rows


def _rank_sql(table: str) -> str:
    low = f"TRY_CAST(regexp_extract({sql_strip('world_rank')}, '^=?([0-9]+)', 1) AS INTEGER)"
    readable = f"regexp_full_match({sql_strip('world_rank')}, '=?[0-9]+|[0-9]+-[0-9]+|[0-9]+\\+')"
    return f"SELECT '{table}' AS s, {sql_norm('university_name')} AS university, year, CASE WHEN {readable} THEN {low} END AS r FROM {table}_rankings"


UNIVERSITY_RANKING_PANEL_SQL = f"""
WITH latest AS ({CWUR_REVISION_MERGE_SQL}),
     n AS (SELECT 'cwur' AS s, {sql_norm("institution")} AS university, year, world_rank AS r FROM latest
           UNION ALL {_rank_sql("times")} UNION ALL {_rank_sql("shanghai")}),
     p AS (SELECT university, year, min(r) FILTER (WHERE s = 'cwur') AS cwur_rank, min(r) FILTER (WHERE s = 'times') AS times_rank,
                  min(r) FILTER (WHERE s = 'shanghai') AS shanghai_rank FROM n WHERE university <> '' GROUP BY ALL)
SELECT *, (cwur_rank IS NOT NULL)::INTEGER + (times_rank IS NOT NULL)::INTEGER + (shanghai_rank IS NOT NULL)::INTEGER AS rankings FROM p
"""



def university_consensus_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Universities that all three rankings list in a year, ordered by the sum of their places among each other.

    A place is 1 plus the number of these universities with a smaller rank. ``spread`` is
    the largest minus the smallest of the three places.
    """
    found = ranking_panel(ranked_names(spark, folder)).where("rankings = 3").drop("rankings")
    for source in RANKINGS:
        found = with_place(found, f"{source}_rank", f"{source}_place", ["year"], few_groups=True)
    places = [F.col(f"{source}_place") for source in RANKINGS]
    found = found.select("university", "year", *places, sum(places[1:], places[0]).alias("place_sum"))
    found = found.withColumn("spread", F.greatest(*places) - F.least(*places))
    return with_place(found, "place_sum", "consensus_rank", ["year"], few_groups=True)


UNIVERSITY_CONSENSUS_RANKING_SQL = f"""
WITH p AS ({UNIVERSITY_RANKING_PANEL_SQL}),
     c AS (SELECT university, year, {", ".join(f"(rank() OVER (PARTITION BY year ORDER BY {s}_rank))::INTEGER AS {s}_place" for s in RANKINGS)}
           FROM p WHERE rankings = 3),
     t AS (SELECT *, cwur_place + times_place + shanghai_place AS place_sum,
                  greatest(cwur_place, times_place, shanghai_place) - least(cwur_place, times_place, shanghai_place) AS spread FROM c)
SELECT *, (rank() OVER (PARTITION BY year ORDER BY place_sum))::INTEGER AS consensus_rank FROM t
"""

# ---------------------------------------------------------------- countries


def with_country(df: DataFrame, aliases: DataFrame, col: str) -> DataFrame:
    """``df`` with the country that its text in ``col`` means as ``_country``, NULL for spellings that ``aliases`` lacks."""
    known = aliases.groupBy(F.col("spelling").alias("_spelling")).agg(F.min("country").alias("_country"))
    return df.join(known, strip_ws(F.col(col)) == F.col("_spelling"), "left").drop("_spelling")


def _year_means(df: DataFrame, years: dict[int, Column], name: str) -> DataFrame:
    """Per country and year, the mean of the cells that hold a number."""
    cells = F.inline(F.array(*[F.struct(F.lit(y).alias("year"), v.alias("value")) for y, v in years.items()]))
    known = df.where(F.col("_country").isNotNull()).select(F.col("_country").alias("country"), cells)
    return known.where(F.col("value").isNotNull()).groupBy("country", "year").agg(F.avg("value").alias(name))


def _ranked_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and normalized name of the Shanghai rankings, its smallest rank and the school it names, if any.

    ``school`` holds name and country text; of schools with one normalized name the first in order decides.
    """
    shanghai = read_table(spark, folder, "shanghai_rankings").select(
        "year", normalize_name(F.col("university_name")).alias("university"), parse_rank(F.col("world_rank"))[0].alias("rank")
    )
    ranked = shanghai.where(F.col("university") != "").groupBy("university", "year").agg(F.min("rank").alias("rank"))
    schools = read_table(spark, folder, "school_country").groupBy(normalize_name(F.col("school_name")).alias("university"))
    return ranked.join(schools.agg(F.min(F.struct("school_name", "country")).alias("school")), "university", "left")


def country_panel(spark: SparkSession, folder: str) -> DataFrame:
    """One row per country and year with spending, attainment, ranked universities or their best rank.

    Cells that are NULL, NaN or, for the attainment share, outside 0 to 100 have no part in the means.
    """
    aliases = read_table(spark, folder, "country_aliases")
    spending = read_table(spark, folder, "expenditure_panel").where(
        (strip_ws(F.col("direct_expenditure_type")) == "Public") & (strip_ws(F.col("institute_type")) == "All Institutions")
    )
    spent = {int(y[1:]): F.when(~F.isnan(y), F.col(y)) for y in EXPENDITURE_YEARS}
    series = read_table(spark, folder, "attainment_panel").where(F.col("series_code") == TERTIARY_SERIES)
    shares = {int(y[1:]): parse_decimal(F.col(y)) for y in ATTAINMENT_COLUMNS}
    attained = _year_means(
        with_country(series, aliases, "country_name"), {y: F.when(v.between(0, 100), v) for y, v in shares.items()}, "tertiary_share"
    )
    placed = with_country(_ranked_schools(spark, folder), aliases, "school.country").where(F.col("_country").isNotNull())
    ranked = placed.groupBy(F.col("_country").alias("country"), "year").agg(
        F.count(F.lit(1)).alias("ranked_universities"), F.min("rank").alias("best_rank")
    )
    panel = _year_means(with_country(spending, aliases, "country"), spent, "public_spending").join(attained, ["country", "year"], "full")
    return panel.join(ranked, ["country", "year"], "full").select("country", "year", *FACTORS, *MEASURES)


def unknown_countries(spark: SparkSession, folder: str, tables: dict[str, str] = EDUCATION_COUNTRIES) -> DataFrame:
    """Country spellings that the list of spellings lacks, with their table and number of rows.

    ``tables`` names the column of each table that holds countries.
    """
    aliases = read_table(spark, folder, "country_aliases")
    counts = [
        read_table(spark, folder, t).groupBy(F.lit(t).alias("table_name"), F.col(c).alias("spelling")).agg(F.count(F.lit(1)).alias("row_count"))
        for t, c in tables.items()
    ]
    return with_country(_union(counts), aliases, "spelling").where("_country IS NULL").drop("_country")


def run_country_education_panel(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Write the panel as a CSV folder; report spellings left out and ranked universities that no school matches."""
    unmatched = _ranked_schools(spark, folder).where(F.col("school").isNull()).groupBy("university")
    reports = {
        "unknown_countries": unknown_countries(spark, folder),
        "unmatched_universities": unmatched.agg(F.count(F.lit(1)).alias("years")),
    }
    inputs = input_paths(folder, "expenditure_panel", "attainment_panel", "shanghai_rankings", "school_country", "country_aliases")
    return finish_job(COUNTRY_JOB, country_panel(spark, folder), reports, output, inputs)


def country_education_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spending, attainment and ranked universities per country and year, written as a CSV folder."""
    return run_country_education_panel(spark, folder, f"{run_folder(spark, COUNTRY_JOB)}/{COUNTRY_JOB}").rows


def _spending_cells() -> str:
    rows = f"FROM expenditure_panel WHERE {sql_strip('direct_expenditure_type')} = 'Public' AND {sql_strip('institute_type')} = 'All Institutions'"
    return union_all([f"SELECT {sql_strip('country')} AS s, {y[1:]} AS year, {y} AS v {rows} AND NOT isnan({y})" for y in EXPENDITURE_YEARS])


def _share_cells() -> str:
    rows = f"FROM attainment_panel WHERE series_code = '{TERTIARY_SERIES}'"
    return union_all(
        [
            f"SELECT {sql_strip('country_name')} AS s, {y[1:]} AS year, {sql_decimal(q(y))} AS v {rows} AND {sql_decimal(q(y))} BETWEEN 0 AND 100"
            for y in ATTAINMENT_COLUMNS
        ]
    )


COUNTRY_EDUCATION_PANEL_SQL = f"""
WITH a AS (SELECT DISTINCT spelling, country FROM country_aliases),
     sp AS (SELECT a.country, year, avg(v) AS public_spending FROM ({_spending_cells()}) c JOIN a ON s = spelling GROUP BY ALL),
     sh AS (SELECT a.country, year, avg(v) AS tertiary_share FROM ({_share_cells()}) c JOIN a ON s = spelling GROUP BY ALL),
     k AS (SELECT {sql_norm("school_name")} AS university, arg_min({sql_strip("country")}, school_name) AS s FROM school_country GROUP BY 1),
     r AS (SELECT a.country, n.year, count(DISTINCT n.university)::BIGINT AS ranked_universities, min(n.r) AS best_rank
           FROM ({_rank_sql("shanghai")}) n JOIN k USING (university) JOIN a ON k.s = a.spelling WHERE university <> '' GROUP BY ALL)
SELECT country, year, public_spending, tertiary_share, ranked_universities, best_rank
FROM sp FULL JOIN sh USING (country, year) FULL JOIN r USING (country, year)
"""


def education_ranking_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the Pearson correlation over countries between an education factor and a ranking measure.

    It is NULL for fewer than two countries, or when either value is the same in all of them.
    """
    pairs = [(f, m) for f in FACTORS for m in MEASURES]
    cells = F.inline(
        F.array(
            *[
                F.struct(F.lit(f).alias("factor"), F.lit(m).alias("measure"), F.col(f).alias("x"), F.col(m).cast("double").alias("y"))
                for f, m in pairs
            ]
        )
    )
    both = country_panel(spark, folder).select("year", cells).where("x IS NOT NULL AND y IS NOT NULL")
    found = correlation(F.col("x"), F.col("y"))
    return both.groupBy("year", "factor", "measure").agg(F.count(F.lit(1)).alias("countries"), found.alias("correlation"))


EDUCATION_RANKING_CORRELATION_SQL = f"""
WITH p AS ({COUNTRY_EDUCATION_PANEL_SQL}),
     c AS ({union_all([f"SELECT year, '{f}' AS factor, '{m}' AS measure, {f} AS x, {m}::DOUBLE AS y FROM p" for f in FACTORS for m in MEASURES])})
SELECT year, factor, measure, count(*)::BIGINT AS countries,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM c WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
"""


def education_spending_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Does a country's place in the rankings follow its own spending, and after how many years?

    Spending of one year is paired with a measure of the same or a later year of the same
    country. Both are taken relative to the country's means over its pairs, so countries
    are compared only with themselves. ``slope`` and ``correlation`` are NULL where a
    value never differs within a country. The panel has one row per country and year, so
    the pairs are few.
    """
    panel = country_panel(spark, folder)
    spent = panel.where("public_spending IS NOT NULL").select("country", F.col("year").alias("spent_in"), F.col("public_spending").alias("s"))
    cells = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("m")) for m in MEASURES]))
    measured = panel.select("country", "year", cells).where("m IS NOT NULL")
    pairs = spent.join(measured, "country").where("year >= spent_in").withColumn("lag", F.col("year") - F.col("spent_in"))
    own = pairs.groupBy("measure", "lag", "country").agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.min("s") < F.max("s")).alias("s_varies"),
        (F.min("m") < F.max("m")).alias("m_varies"),
        # Sums of products of the differences from the country's means.
        *[(F.covar_pop(a, b) * F.count(F.lit(1))).alias(a + b) for a, b in ("sm", "ss", "mm")],
    )
    sm, ss, mm = (F.sum(c) for c in ("sm", "ss", "mm"))
    s_varies, m_varies = F.bool_or("s_varies"), F.bool_or("m_varies")
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sm / F.sqrt(ss * mm)))
    return own.groupBy("measure", "lag").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("pairs").alias("pairs"),
        F.when(s_varies, sm / ss).alias("slope"),
        F.when(s_varies & m_varies, within).alias("correlation"),
    )


EDUCATION_SPENDING_EFFECT_SQL = f"""
WITH p AS ({COUNTRY_EDUCATION_PANEL_SQL}),
     m AS ({union_all([f"SELECT country, year, '{m}' AS measure, {m}::DOUBLE AS m FROM p WHERE {m} IS NOT NULL" for m in MEASURES])}),
     j AS (SELECT measure, m.year - p.year AS lag, country, public_spending AS s, m FROM p JOIN m USING (country)
           WHERE public_spending IS NOT NULL AND m.year >= p.year),
     d AS (SELECT *, s - avg(s) OVER w AS ds, m - avg(m) OVER w AS dm, min(s) OVER w < max(s) OVER w AS sv, min(m) OVER w < max(m) OVER w AS mv
           FROM j WINDOW w AS (PARTITION BY measure, lag, country))
SELECT measure, lag, count(DISTINCT country)::BIGINT AS countries, count(*)::BIGINT AS pairs,
       CASE WHEN bool_or(sv) THEN sum(ds * dm) / sum(ds * ds) END AS slope,
       CASE WHEN bool_or(sv) AND bool_or(mv) THEN sum(ds * dm) / sqrt(sum(ds * ds) * sum(dm * dm)) END AS correlation
FROM d GROUP BY ALL
"""
