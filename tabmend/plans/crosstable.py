"""Jobs that read several of the six tables together.

Institution names differ across rankings by case, spacing and a leading "The ";
``normalize_name`` gives the key used to match them. Lookups are always reduced
to one row per key by an aggregate before a left join, so joins never fan out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.functions.missing import is_text
from tabmend.functions.statistics import correlation
from tabmend.functions.text import normalize_name, strip_ws
from tabmend.operators.profile import describe, describe_text, missing_audit, numeric_columns, table_shape
from tabmend.plans.attainment import attainment, long_values
from tabmend.plans.sqltext import normalize_name as sql_norm
from tabmend.plans.sqltext import parse_decimal as sql_decimal
from tabmend.plans.sqltext import q, strip_ws as sql_strip, union_all
from tabmend.sources.tables import ATTAINMENT_YEARS, SCHEMAS, TABLES, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- shapes and audits


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of each of the six tables."""
    return _union([table_shape(read_table(spark, folder, t), t) for t in TABLES])


TABLE_SHAPES_SQL = union_all(
    [f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, {len(SCHEMAS[t])}::INTEGER AS column_count FROM {t}" for t in TABLES]
)


def missing_audit_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, empty-text and NaN cells of every column of the six tables in one report."""
    return _union([missing_audit(read_table(spark, folder, t), t) for t in TABLES])


def _audit_sql(t: str) -> str:
    parts = []
    for f in SCHEMAS[t].fields:
        c = q(f.name)
        kind = f.dataType.simpleString()
        empty = f"count(*) FILTER (WHERE {c} = '')" if kind == "string" else "0"
        nan = f"count(*) FILTER (WHERE isnan({c}))" if kind in ("double", "float") else "0"
        nulls = f"count(*) FILTER (WHERE {c} IS NULL)"
        parts.append(
            f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{kind}' AS data_type, count(*)::BIGINT AS rows, "
            f"{nulls}::BIGINT AS null_count, ({empty})::BIGINT AS empty_count, ({nan})::BIGINT AS nan_count, "
            f"CASE WHEN count(*) > 0 THEN ({nulls} + {empty} + {nan})::DOUBLE / count(*) END AS missing_share FROM {t}"
        )
    return union_all(parts)


MISSING_AUDIT_ALL_TABLES_SQL = union_all([_audit_sql(t) for t in TABLES])



def describe_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count and extremes of every text and number column of the six tables, mean and deviation of the numbers."""
    frames = []
    for table in TABLES:
        df = read_table(spark, folder, table)
        numbers, texts = numeric_columns(df), [f.name for f in df.schema.fields if is_text(f.dataType)]
        if numbers:
            found = describe(df, numbers, skip_nan=True).withColumnsRenamed({"min": "min_number", "max": "max_number"})
            frames.append(found.select(F.lit(table).alias("table_name"), "*"))
        if texts:
            found = describe_text(df, texts).withColumnsRenamed({"min": "min_text", "max": "max_text"})
            frames.append(found.select(F.lit(table).alias("table_name"), "*"))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return every.select("table_name", "column_name", "n", "mean", "stddev", "min_number", "max_number", "min_text", "max_text")


def _describe_sql(table: str, column: str, kind: str) -> str:
    c = q(column)
    if kind == "string":
        return (
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({c})::BIGINT AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, "
            f"NULL::DOUBLE AS min_number, NULL::DOUBLE AS max_number, min({c}) AS min_text, max({c}) AS max_text FROM {table}"
        )
    return (
        f"SELECT '{table}', '{column}', count(v)::BIGINT, avg(v), stddev_samp(v), min(v), max(v), NULL::VARCHAR, NULL::VARCHAR "
        f"FROM (SELECT {c}::DOUBLE AS v FROM {table}) WHERE NOT isnan(v)"
    )


DESCRIBE_ALL_TABLES_SQL = union_all(
    [
        _describe_sql(t, f.name, f.dataType.simpleString())
        for t in reversed(TABLES)  # a text column first, which names the columns
        for f in SCHEMAS[t].fields
        if f.dataType.simpleString() != "timestamp"
    ]
)

# ---------------------------------------------------------------- unions and rank text


def rankings_union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The three rankings stacked on their common columns, every row kept."""
    cw = read_table(spark, folder, "cwur_rankings").select(
        F.lit("cwur").alias("source"),
        F.col("institution").alias("university_name"),
        "country",
        "year",
        F.col("world_rank").cast("string").alias("world_rank"),
    )
    tm = read_table(spark, folder, "times_rankings").select(
        F.lit("times").alias("source"), "university_name", "country", "year", "world_rank"
    )
    sh = read_table(spark, folder, "shanghai_rankings").select(
        F.lit("shanghai").alias("source"), "university_name", F.lit(None).cast("string").alias("country"), "year", "world_rank"
    )
    return cw.unionByName(tm).unionByName(sh)


RANKINGS_UNION_BY_NAME_SQL = """
SELECT 'cwur' AS source, institution AS university_name, country, year, world_rank::VARCHAR AS world_rank FROM cwur_rankings
UNION ALL SELECT 'times', university_name, country, year, world_rank FROM times_rankings
UNION ALL SELECT 'shanghai', university_name, NULL::VARCHAR, year, world_rank FROM shanghai_rankings
"""


def parse_rank(c: Column) -> tuple[Column, Column, Column]:
    """(rank_low, rank_high, tied) of printed ranks "N", "=N", "A-B" and "N+"; else NULLs.

    Surrounding white space is ignored; each form is one anchored extract.
    """

    def grab(pattern: str, group: int) -> Column:
        found = F.regexp_extract(c, rf"^\s*{pattern}\s*$", group)
        return F.when(found != F.lit(""), found)

    single = grab(r"=?([0-9]+)", 1)
    band_low, band_high = grab(r"([0-9]+)-([0-9]+)", 1), grab(r"([0-9]+)-([0-9]+)", 2)
    open_end = grab(r"([0-9]+)\+", 1)
    low = F.coalesce(single, band_low, open_end).try_cast("int")
    high = F.coalesce(single, band_high).try_cast("int")
    tied = F.coalesce(c.rlike(r"^\s*=[0-9]+\s*$"), F.lit(False))
    return low, high, tied


def rank_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Printed world ranks of the Times and Shanghai tables as low/high numbers and a tie flag."""
    frames = []
    for source, table in (("times", "times_rankings"), ("shanghai", "shanghai_rankings")):
        frames.append(
            read_table(spark, folder, table).select(F.lit(source).alias("source"), "university_name", "year", "world_rank")
        )
    both = _union(frames)
    low, high, tied = parse_rank(F.col("world_rank"))
    return both.select("source", "university_name", "year", "world_rank", low.alias("rank_low"), high.alias("rank_high"), tied.alias("tied"))


_T = sql_strip("world_rank")
RANK_TEXT_PARSE_SQL = f"""
WITH r AS (SELECT 'times' AS source, university_name, year, world_rank FROM times_rankings
           UNION ALL SELECT 'shanghai', university_name, year, world_rank FROM shanghai_rankings)
SELECT source, university_name, year, world_rank,
  CASE WHEN regexp_full_match({_T}, '[0-9]+') THEN TRY_CAST({_T} AS INTEGER)
       WHEN regexp_full_match({_T}, '=[0-9]+') THEN TRY_CAST(substr({_T}, 2) AS INTEGER)
       WHEN regexp_full_match({_T}, '[0-9]+-[0-9]+') THEN TRY_CAST(regexp_extract({_T}, '^([0-9]+)-', 1) AS INTEGER)
       WHEN regexp_full_match({_T}, '[0-9]+\\+') THEN TRY_CAST(regexp_extract({_T}, '^([0-9]+)', 1) AS INTEGER) END AS rank_low,
  CASE WHEN regexp_full_match({_T}, '[0-9]+') THEN TRY_CAST({_T} AS INTEGER)
       WHEN regexp_full_match({_T}, '=[0-9]+') THEN TRY_CAST(substr({_T}, 2) AS INTEGER)
       WHEN regexp_full_match({_T}, '[0-9]+-[0-9]+') THEN TRY_CAST(regexp_extract({_T}, '-([0-9]+)$', 1) AS INTEGER) END AS rank_high,
  coalesce(regexp_full_match({_T}, '=[0-9]+'), false) AS tied
FROM r
"""

# ---------------------------------------------------------------- names and countries


def country_name_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every country spelling of the other tables, its row count and whether it matches a CWUR name."""
    cwur_names = read_table(spark, folder, "cwur_rankings").select(F.col("country").alias("_ref")).distinct()
    sources = [
        ("times", "times_rankings", "country"),
        ("school", "school_country", "country"),
        ("expenditure", "expenditure_panel", "country"),
        ("attainment", "attainment_panel", "country_name"),
    ]
    counts = _union(
        [
            read_table(spark, folder, t)
            .groupBy(F.col(c).alias("country"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(s).alias("source"), "country", "row_count")
            for s, t, c in sources
        ]
    )
    joined = counts.join(cwur_names, strip_ws(F.col("country")) == F.col("_ref"), "left")
    return joined.select("source", "country", "row_count", F.col("_ref").isNotNull().alias("matched"))


COUNTRY_NAME_RECONCILIATION_SQL = f"""
WITH ref AS (SELECT DISTINCT country AS r FROM cwur_rankings),
     c AS (SELECT 'times' AS source, country, count(*) AS n FROM times_rankings GROUP BY 2
           UNION ALL SELECT 'school', country, count(*) FROM school_country GROUP BY 2
           UNION ALL SELECT 'expenditure', country, count(*) FROM expenditure_panel GROUP BY 2
           UNION ALL SELECT 'attainment', country_name, count(*) FROM attainment_panel GROUP BY 2)
SELECT source, country, n::BIGINT AS row_count, {sql_strip("country")} IN (SELECT r FROM ref WHERE r IS NOT NULL) AND country IS NOT NULL AS matched
FROM c
"""


def _names(df: DataFrame, col: str, source: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).select(
        F.lit(source).alias("source"), "year", F.col(col).alias("raw"), normalize_name(F.col(col)).alias("norm")
    )


def ranking_overlap_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: normalized names ranked by both Times and Shanghai, or by only one of them.

    One scan per table: rows with a NULL name still carry their year (with a
    NULL key), so every year present in either table gets a row.
    """
    frames = []
    for source, table in (("times", "times_rankings"), ("shanghai", "shanghai_rankings")):
        df = read_table(spark, folder, table)
        frames.append(df.select(F.lit(source).alias("source"), "year", normalize_name(F.col("university_name")).alias("norm")))
    names = _union(frames)
    per_name = names.groupBy("year", "norm").agg(
        F.max((F.col("source") == "times").cast("int")).alias("_t"),
        F.max((F.col("source") == "shanghai").cast("int")).alias("_s"),
    )
    named = F.col("norm").isNotNull()
    return per_name.groupBy("year").agg(
        F.count_if(named & (F.col("_t") == 1) & (F.col("_s") == 1)).cast("bigint").alias("both"),
        F.count_if(named & (F.col("_t") == 1) & (F.col("_s") == 0)).cast("bigint").alias("times_only"),
        F.count_if(named & (F.col("_t") == 0) & (F.col("_s") == 1)).cast("bigint").alias("shanghai_only"),
    )


RANKING_OVERLAP_BY_YEAR_SQL = f"""
WITH n AS (SELECT 'times' AS source, year, {sql_norm("university_name")} AS norm FROM times_rankings WHERE university_name IS NOT NULL
           UNION ALL SELECT 'shanghai', year, {sql_norm("university_name")} FROM shanghai_rankings WHERE university_name IS NOT NULL),
     p AS (SELECT year, norm, max((source = 'times')::INTEGER) AS t, max((source = 'shanghai')::INTEGER) AS s FROM n GROUP BY 1, 2),
     y AS (SELECT year FROM times_rankings UNION SELECT year FROM shanghai_rankings),
     c AS (SELECT year, count(*) FILTER (WHERE t = 1 AND s = 1) AS both, count(*) FILTER (WHERE t = 1 AND s = 0) AS t_only,
                  count(*) FILTER (WHERE t = 0 AND s = 1) AS s_only FROM p GROUP BY year)
SELECT y.year, coalesce(c.both, 0)::BIGINT AS both, coalesce(c.t_only, 0)::BIGINT AS times_only,
       coalesce(c.s_only, 0)::BIGINT AS shanghai_only
FROM y LEFT JOIN c ON y.year IS NOT DISTINCT FROM c.year
"""


def university_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized names written in two or more raw spellings across Times and Shanghai."""
    tm = read_table(spark, folder, "times_rankings")
    sh = read_table(spark, folder, "shanghai_rankings")
    names = _names(tm, "university_name", "times").unionByName(_names(sh, "university_name", "shanghai"))
    per_spelling = names.groupBy("norm", "raw").agg(F.count(F.lit(1)).alias("_n"))
    out = per_spelling.groupBy(F.col("norm").alias("normalized_name")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("bigint").alias("row_count")
    )
    return out.where(F.col("spellings") >= 2)


UNIVERSITY_NAME_VARIANTS_SQL = f"""
WITH n AS (SELECT university_name AS raw FROM times_rankings WHERE university_name IS NOT NULL
           UNION ALL SELECT university_name FROM shanghai_rankings WHERE university_name IS NOT NULL)
SELECT {sql_norm("raw")} AS normalized_name, count(DISTINCT raw)::BIGINT AS spellings, count(*)::BIGINT AS row_count
FROM n GROUP BY 1 HAVING count(DISTINCT raw) >= 2
"""


def spending_vs_ranked_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's 2011 total tertiary spending beside its count of 2024 CWUR institutions."""
    ex = read_table(spark, folder, "expenditure_panel")
    total = ex.where((F.col("direct_expenditure_type") == "Total") & (strip_ws(F.col("institute_type")) == "All Institutions"))
    spend = total.groupBy(strip_ws(F.col("country")).alias("country")).agg(
        F.avg(F.when(~F.isnan("y2011"), F.col("y2011"))).alias("spend_2011")
    )
    cw = read_table(spark, folder, "cwur_rankings").where(F.col("year") == 2024)
    ranked = (
        cw.select(strip_ws(F.col("country")).alias("country"), "institution")
        .distinct()
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("institutions_2024"))
    )
    joined = spend.join(ranked, "country", "full")
    return joined.select("country", "spend_2011", F.coalesce("institutions_2024", F.lit(0)).cast("bigint").alias("institutions_2024"))


SPENDING_VS_RANKED_INSTITUTIONS_SQL = f"""
WITH s AS (SELECT {sql_strip("country")} AS country, avg(y2011) FILTER (WHERE NOT isnan(y2011)) AS spend_2011
           FROM expenditure_panel
           WHERE direct_expenditure_type = 'Total' AND {sql_strip("institute_type")} = 'All Institutions' GROUP BY 1),
     r AS (SELECT {sql_strip("country")} AS country, count(DISTINCT institution) AS n FROM cwur_rankings WHERE year = 2024 GROUP BY 1)
SELECT coalesce(s.country, r.country) AS country, s.spend_2011, coalesce(r.n, 0)::BIGINT AS institutions_2024
FROM s FULL OUTER JOIN r ON s.country = r.country
"""


def school_latest_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Each school with its most recent world rank in each ranking, matched by exact name."""
    schools = read_table(spark, folder, "school_country")
    cw = read_table(spark, folder, "cwur_rankings").where(F.col("institution").isNotNull())
    cw_best = cw.groupBy(F.col("institution").alias("school_name")).agg(
        F.max_by(F.struct("year", F.col("world_rank").cast("string").alias("rank")), F.struct("year", "loaded_at")).alias("_c")
    )

    def by_rank_text(table: str) -> DataFrame:
        df = read_table(spark, folder, table).where(F.col("university_name").isNotNull())
        order = F.struct((-F.col("year")).alias("y"), F.col("world_rank").alias("r"))
        return df.groupBy(F.col("university_name").alias("school_name")).agg(
            F.min_by(F.struct("year", F.col("world_rank").alias("rank")), order).alias("_b")
        )

    tm_best = by_rank_text("times_rankings").withColumnRenamed("_b", "_t")
    sh_best = by_rank_text("shanghai_rankings").withColumnRenamed("_b", "_s")
    joined = schools.join(cw_best, "school_name", "left").join(tm_best, "school_name", "left").join(sh_best, "school_name", "left")
    return joined.select(
        "school_name",
        "country",
        F.col("_c.year").alias("cwur_year"),
        F.col("_c.rank").alias("cwur_world_rank"),
        F.col("_t.year").alias("times_year"),
        F.col("_t.rank").alias("times_world_rank"),
        F.col("_s.year").alias("shanghai_year"),
        F.col("_s.rank").alias("shanghai_world_rank"),
    )


SCHOOL_LATEST_RANKS_SQL = """
WITH c AS (SELECT institution AS n, arg_max(year, (year, loaded_at)) AS y, arg_max(world_rank::VARCHAR, (year, loaded_at)) AS r
           FROM cwur_rankings WHERE institution IS NOT NULL GROUP BY 1),
     t AS (SELECT university_name AS n, arg_min(year, (-year, world_rank)) AS y, arg_min(world_rank, (-year, world_rank)) AS r
           FROM times_rankings WHERE university_name IS NOT NULL GROUP BY 1),
     s AS (SELECT university_name AS n, arg_min(year, (-year, world_rank)) AS y, arg_min(world_rank, (-year, world_rank)) AS r
           FROM shanghai_rankings WHERE university_name IS NOT NULL GROUP BY 1)
SELECT k.school_name, k.country, c.y AS cwur_year, c.r AS cwur_world_rank, t.y AS times_year, t.r AS times_world_rank,
       s.y AS shanghai_year, s.r AS shanghai_world_rank
FROM school_country k LEFT JOIN c ON k.school_name = c.n LEFT JOIN t ON k.school_name = t.n LEFT JOIN s ON k.school_name = s.n
"""


def times_school_country_check(spark: SparkSession, folder: str) -> DataFrame:
    """Times country against the school lookup's country for the same normalized name, counted per pair."""
    tm = read_table(spark, folder, "times_rankings")
    schools = read_table(spark, folder, "school_country")
    lookup = schools.groupBy(normalize_name(F.col("school_name")).alias("_norm")).agg(
        F.min_by("country", "school_name").alias("school_country")
    )
    rows = tm.select(F.col("country").alias("times_country"), normalize_name(F.col("university_name")).alias("_norm"))
    joined = rows.join(lookup, "_norm", "left")
    counts = joined.groupBy("times_country", "school_country").agg(F.count(F.lit(1)).alias("row_count"))
    same = F.coalesce(strip_ws(F.col("times_country")) == strip_ws(F.col("school_country")), F.lit(False))
    return counts.select("times_country", "school_country", "row_count", same.alias("same"))


TIMES_SCHOOL_COUNTRY_CHECK_SQL = f"""
WITH lk AS (SELECT {sql_norm("school_name")} AS norm, arg_min(country, school_name) AS school_country FROM school_country GROUP BY 1),
     j AS (SELECT t.country AS times_country, lk.school_country FROM times_rankings t
           LEFT JOIN lk ON {sql_norm("t.university_name")} = lk.norm)
SELECT times_country, school_country, count(*)::BIGINT AS row_count,
       coalesce({sql_strip("times_country")} = {sql_strip("school_country")}, false) AS same
FROM j GROUP BY 1, 2
"""


def _best_rank(df: DataFrame) -> DataFrame:
    """One row per (year, normalized name): the best (lowest) printed low rank."""
    low, _, _ = parse_rank(F.col("world_rank"))
    named = df.where(F.col("university_name").isNotNull()).select(
        "year", normalize_name(F.col("university_name")).alias("norm"), low.alias("rank")
    )
    return named.where(F.col("rank").isNotNull()).groupBy("year", "norm").agg(F.min("rank").alias("rank"))


def ranking_rank_agreement_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: universities ranked by both Times and Shanghai (normalized names) and the
    Pearson correlation of their best low ranks (NULL if either is the same for all).

    Each side is reduced to one row per (year, name) before the join, so the
    join cannot fan out.
    """
    tm = _best_rank(read_table(spark, folder, "times_rankings")).withColumnRenamed("rank", "times_rank")
    sh = _best_rank(read_table(spark, folder, "shanghai_rankings")).withColumnRenamed("rank", "shanghai_rank")
    both = tm.join(sh, ["year", "norm"])
    return both.groupBy("year").agg(
        F.count(F.lit(1)).alias("matched"),
        correlation(F.col("times_rank"), F.col("shanghai_rank")).alias("rank_correlation"),
    )


def _best_rank_sql(table: str) -> str:
    t = sql_strip("world_rank")
    low = (
        f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS INTEGER) "
        f"WHEN regexp_full_match({t}, '=[0-9]+') THEN TRY_CAST(substr({t}, 2) AS INTEGER) "
        f"WHEN regexp_full_match({t}, '[0-9]+-[0-9]+') THEN TRY_CAST(regexp_extract({t}, '^([0-9]+)-', 1) AS INTEGER) "
        f"WHEN regexp_full_match({t}, '[0-9]+\\+') THEN TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS INTEGER) END"
    )
    return (
        f"SELECT year, {sql_norm('university_name')} AS norm, min({low}) AS r FROM {table} "
        f"WHERE university_name IS NOT NULL AND ({low}) IS NOT NULL GROUP BY 1, 2"
    )


RANKING_RANK_AGREEMENT_BY_YEAR_SQL = f"""
WITH t AS ({_best_rank_sql("times_rankings")}), s AS ({_best_rank_sql("shanghai_rankings")})
SELECT t.year, count(*)::BIGINT AS matched,
       CASE WHEN min(t.r) < max(t.r) AND min(s.r) < max(s.r) THEN corr(t.r::DOUBLE, s.r::DOUBLE) END AS rank_correlation
FROM t JOIN s ON t.year = s.year AND t.norm = s.norm GROUP BY t.year
"""


def attainment_vs_ranked_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's latest value of every attainment series beside the number of its
    institutions in CWUR's most recent ranking year.

    Countries are matched by exact name after trimming. The attainment side is
    reduced to one row per (country, series) and the CWUR side to one row per
    country before the join, so it cannot fan out.
    """
    long = long_values(attainment(spark, folder), ["country_name", "series_code"]).select(
        strip_ws(F.col("country_name")).alias("country"),
        "series_code",
        F.substring("column_name", 2, 4).cast("int").alias("year"),
        "value",
    )
    per_year = long.groupBy("country", "series_code", "year").agg(F.avg("value").alias("value"))
    latest = per_year.groupBy("country", "series_code").agg(
        F.max("year").alias("last_year"), F.max_by("value", "year").alias("last_value")
    )
    cw = read_table(spark, folder, "cwur_rankings")
    newest = cw.agg(F.max("year")).scalar()
    ranked = (
        cw.where(F.col("year") == newest)
        .select(strip_ws(F.col("country")).alias("country"), "institution")
        .distinct()
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("ranked_institutions"))
    )
    joined = latest.join(ranked, "country", "left")
    return joined.select(
        "country",
        "series_code",
        "last_year",
        "last_value",
        F.coalesce("ranked_institutions", F.lit(0)).cast("bigint").alias("ranked_institutions"),
    )


def _attainment_cells_sql() -> str:
    return union_all(
        [
            f"SELECT {sql_strip('country_name')} AS country, series_code, {int(y[1:])} AS year, {sql_decimal(q(y))} AS value "
            f"FROM attainment_panel WHERE {sql_decimal(q(y))} IS NOT NULL"
            for y in ATTAINMENT_YEARS
        ]
    )


ATTAINMENT_VS_RANKED_INSTITUTIONS_SQL = f"""
WITH cells AS ({_attainment_cells_sql()}),
     py AS (SELECT country, series_code, year, avg(value) AS value FROM cells GROUP BY 1, 2, 3),
     l AS (SELECT country, series_code, max(year)::INTEGER AS last_year, arg_max(value, year) AS last_value FROM py GROUP BY 1, 2),
     r AS (SELECT {sql_strip("country")} AS country, count(DISTINCT institution) AS n FROM cwur_rankings
           WHERE year = (SELECT max(year) FROM cwur_rankings) GROUP BY 1)
SELECT l.country, l.series_code, l.last_year, l.last_value, coalesce(r.n, 0)::BIGINT AS ranked_institutions
FROM l LEFT JOIN r ON l.country = r.country
"""
