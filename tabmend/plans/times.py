"""Jobs over the Times rankings, a table whose values are kept as printed text.

``female_male_ratio`` is the main cleaning target: NULL is its most frequent
single value, and "" and "-" are values of their own (compared exactly).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.functions.missing import missing_per_row
from tabmend.functions.text import parse_decimal, strip_ws
from tabmend.operators.impute import fill_constant, impute_mode
from tabmend.operators.profile import missing_counts, mode, modes, top_values, value_counts
from tabmend.plans.sqltext import parse_decimal as sql_decimal
from tabmend.plans.sqltext import q, strip_ws as sql_strip, union_all
from tabmend.session import run_folder
from tabmend.sources.tables import SCHEMAS, read_table

TABLE = "times_rankings"
COLUMNS = SCHEMAS[TABLE].fieldNames()
TEXT_COLUMNS = [f.name for f in SCHEMAS[TABLE].fields if f.dataType.simpleString() == "string"]
RATIO = "female_male_ratio"
# Label written into text cells that have no value.
NOT_AVAILABLE = "Not Available"
# Text columns whose NULL cells receive the label.
LABELLED_COLUMNS = ["num_students", "international_students", "female_male_ratio", "subjects_offered"]

_ALL = ", ".join(q(c) for c in COLUMNS)


def times(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def times_blank_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells that are NULL, or exactly "" in text columns, per column."""
    return missing_counts(times(spark, folder), policy="null_or_empty", count_name="blank_count", with_type=False)


def _blank_sql(c: str) -> str:
    return f"({q(c)} IS NULL OR {q(c)} = '')" if c in TEXT_COLUMNS else f"({q(c)} IS NULL)"


TIMES_BLANK_COUNTS_SQL = union_all(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_blank_sql(c)})::BIGINT AS blank_count FROM times_rankings" for c in COLUMNS]
)


def times_row_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every row plus ``blank_cells``: how many of its cells are NULL or ""."""
    df = times(spark, folder)
    return df.withColumn("blank_cells", missing_per_row(df, None, "null_or_empty").cast("int"))


TIMES_ROW_MISSING_COUNTS_SQL = (
    f"SELECT {_ALL}, ("
    + " + ".join(f"{_blank_sql(c)}::INTEGER" for c in COLUMNS)
    + ")::INTEGER AS blank_cells FROM times_rankings"
)


def times_ratio_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """True frequency of each female_male_ratio value, NULL as its own group."""
    return value_counts(times(spark, folder), RATIO)


TIMES_RATIO_VALUE_COUNTS_SQL = "SELECT female_male_ratio, count(*)::BIGINT AS row_count FROM times_rankings GROUP BY 1"


def times_ratio_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Every female_male_ratio group tied for the highest frequency (NULL counts as a group)."""
    return modes(times(spark, folder), RATIO, count_nulls=True)


TIMES_RATIO_MODES_SQL = """
WITH c AS (SELECT female_male_ratio, count(*)::BIGINT AS row_count FROM times_rankings GROUP BY 1)
SELECT * FROM c WHERE row_count = (SELECT max(row_count) FROM c)
"""


def times_ratio_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent female_male_ratio groups, NULL included, ranked 1..20."""
    return top_values(times(spark, folder), RATIO, k=20)


TIMES_RATIO_TOP_VALUES_SQL = """
WITH c AS (SELECT female_male_ratio, count(*)::BIGINT AS row_count FROM times_rankings GROUP BY 1)
SELECT (row_number() OVER (ORDER BY row_count DESC, female_male_ratio ASC NULLS LAST))::INTEGER AS rank_no,
       female_male_ratio, row_count
FROM c ORDER BY row_count DESC, female_male_ratio ASC NULLS LAST LIMIT 20
"""


def times_ratio_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent non-NULL female_male_ratio (ties to the smallest) and its count."""
    return mode(times(spark, folder), RATIO)


TIMES_RATIO_MODE_SQL = """
SELECT female_male_ratio AS mode_value, count(*)::BIGINT AS row_count FROM times_rankings
WHERE female_male_ratio IS NOT NULL GROUP BY 1 ORDER BY row_count DESC, mode_value LIMIT 1
"""


def times_ratio_mode_fill(spark: SparkSession, folder: str) -> DataFrame:
    """NULL female_male_ratio filled with the most frequent non-NULL value."""
    return impute_mode(times(spark, folder), RATIO)


def _select_with(replacement: str) -> str:
    return ", ".join(replacement if c == RATIO else q(c) for c in COLUMNS)


TIMES_RATIO_MODE_FILL_SQL = f"""
WITH m AS (SELECT female_male_ratio AS v FROM times_rankings WHERE female_male_ratio IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT {_select_with("coalesce(female_male_ratio, (SELECT v FROM m)) AS female_male_ratio")} FROM times_rankings
"""


def times_ratio_fallback_fill(df: DataFrame) -> DataFrame:
    """NULL female_male_ratio filled with the mode, or the label when NULL is the top group."""
    return impute_mode(df, RATIO, fallback=NOT_AVAILABLE)


TIMES_RATIO_FALLBACK_FILL_SQL = f"""
WITH c AS (SELECT female_male_ratio AS v, count(*) AS n FROM times_rankings GROUP BY 1),
     d AS (SELECT coalesce(max(n) FILTER (WHERE v IS NULL), 0) AS nulls,
                  coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS top,
                  arg_min(v, (-n, v)) FILTER (WHERE v IS NOT NULL) AS best FROM c)
SELECT {_select_with("coalesce(female_male_ratio, CASE WHEN d.nulls >= d.top THEN 'Not Available' ELSE d.best END) AS female_male_ratio")}
FROM times_rankings, d
"""


def times_fill_constant(spark: SparkSession, folder: str) -> DataFrame:
    """NULL cells of the four descriptive text columns become "Not Available"."""
    return fill_constant(times(spark, folder), {c: NOT_AVAILABLE for c in LABELLED_COLUMNS})


TIMES_FILL_CONSTANT_SQL = (
    "SELECT "
    + ", ".join(f"coalesce({q(c)}, 'Not Available') AS {q(c)}" if c in LABELLED_COLUMNS else q(c) for c in COLUMNS)
    + " FROM times_rankings"
)


def times_ratio_fill_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """NULL female_male_ratio filled per year with that year's mode, or the label when NULL dominates it."""
    return impute_mode(times(spark, folder), RATIO, fallback=NOT_AVAILABLE, group_cols=["year"], few_groups=True)


TIMES_RATIO_FILL_BY_YEAR_SQL = f"""
WITH c AS (SELECT year, female_male_ratio AS v, count(*) AS n FROM times_rankings GROUP BY 1, 2),
     d AS (SELECT year, coalesce(max(n) FILTER (WHERE v IS NULL), 0) AS nulls,
                  coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS top,
                  arg_min(v, (-n, v)) FILTER (WHERE v IS NOT NULL) AS best FROM c GROUP BY year)
SELECT {", ".join("coalesce(t.female_male_ratio, CASE WHEN d.nulls >= d.top THEN 'Not Available' ELSE d.best END) AS female_male_ratio" if c == RATIO else "t." + q(c) for c in COLUMNS)}
FROM times_rankings t LEFT JOIN d ON t.year IS NOT DISTINCT FROM d.year
"""

# ---------------------------------------------------------------- parsing printed values

_NUMBER = r"[0-9]+(\.[0-9]+)?"


def _capture(c: Column, pattern: str, group: int) -> Column:
    """Regex group when the text, ignoring surrounding white space, matches ``pattern``; else NULL.

    One anchored extract both validates and captures (the captured groups are
    never empty on a match).
    """
    found = F.regexp_extract(c, rf"^\s*(?:{pattern})\s*$", group)
    return F.when(found != F.lit(""), found)


def count_with_commas(c: Column) -> Column:
    """"20,152" -> 20152; other forms -> NULL."""
    digits = _capture(c, r"([0-9]+(?:,[0-9]{3})*)", 1)
    return F.regexp_replace(digits, ",", "").try_cast("bigint")


def percent_value(c: Column) -> Column:
    """"25%" -> 25.0; other forms -> NULL."""
    return _capture(c, rf"({_NUMBER})\s*%", 1).try_cast("double")


def ratio_share(c: Column) -> Column:
    """"F : M" (spaces optional) -> F / (F + M); other forms, or F + M = 0, -> NULL."""
    pattern = rf"({_NUMBER})\s*:\s*({_NUMBER})"
    f = _capture(c, pattern, 1).try_cast("double")
    m = _capture(c, pattern, 3).try_cast("double")
    return F.try_divide(f, f + m)


def times_text_fields_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Printed counts, percents, ratios and scores of each row as typed values."""
    df = times(spark, folder)
    return df.select(
        "university_name",
        "year",
        count_with_commas(F.col("num_students")).alias("num_students"),
        percent_value(F.col("international_students")).alias("international_students"),
        ratio_share(F.col(RATIO)).alias("female_share"),
        parse_decimal(F.col("international")).alias("international"),
        parse_decimal(F.col("income")).alias("income"),
        parse_decimal(F.col("total_score")).alias("total_score"),
    )


def _sql_capture(expr: str, pattern: str, group: int) -> str:
    t = sql_strip(expr)
    return f"(CASE WHEN regexp_full_match({t}, '{pattern}') THEN regexp_extract({t}, '^(?:{pattern})$', {group}) END)"


_N = "[0-9]+(\\.[0-9]+)?"
TIMES_TEXT_FIELDS_PARSE_SQL = f"""
SELECT university_name, year,
  TRY_CAST(replace({_sql_capture("num_students", "([0-9]+(?:,[0-9]{3})*)", 1)}, ',', '') AS BIGINT) AS num_students,
  TRY_CAST({_sql_capture("international_students", f"({_N})\\s*%", 1)} AS DOUBLE) AS international_students,
  (CASE WHEN TRY_CAST({_sql_capture("female_male_ratio", f"({_N})\\s*:\\s*({_N})", 1)} AS DOUBLE)
           + TRY_CAST({_sql_capture("female_male_ratio", f"({_N})\\s*:\\s*({_N})", 3)} AS DOUBLE) <> 0
        THEN TRY_CAST({_sql_capture("female_male_ratio", f"({_N})\\s*:\\s*({_N})", 1)} AS DOUBLE)
           / (TRY_CAST({_sql_capture("female_male_ratio", f"({_N})\\s*:\\s*({_N})", 1)} AS DOUBLE)
              + TRY_CAST({_sql_capture("female_male_ratio", f"({_N})\\s*:\\s*({_N})", 3)} AS DOUBLE)) END) AS female_share,
  {sql_decimal("international")} AS international,
  {sql_decimal("income")} AS income,
  {sql_decimal("total_score")} AS total_score
FROM times_rankings
"""

# ---------------------------------------------------------------- validation

# Printed world-rank forms: "12", "=12", "201-225", "1001+".
RANK_FORMAT = r"^([0-9]+|=[0-9]+|[0-9]+-[0-9]+|[0-9]+\+)\z"
# Validation rules, checked in this order; a row is tagged with the first it breaks.
RULES = ("name_blank", "rank_format", "score_range", "year_missing")


def first_failed_rule(df: DataFrame) -> Column:
    """Name of the first validation rule a row breaks, or NULL when it passes all."""
    name_blank = F.coalesce(strip_ws(F.col("university_name")), F.lit("")) == F.lit("")
    bad_rank = ~F.coalesce(F.col("world_rank").rlike(RANK_FORMAT), F.lit(False))
    out_of_range = F.lit(False)
    for c in ("teaching", "research", "citations"):
        out_of_range = out_of_range | F.coalesce((F.col(c) < 0) | (F.col(c) > 100), F.lit(False))
    return (
        F.when(name_blank, F.lit(RULES[0]))
        .when(bad_rank, F.lit(RULES[1]))
        .when(out_of_range, F.lit(RULES[2]))
        .when(F.col("year").isNull(), F.lit(RULES[3]))
    )


def run_validation(df: DataFrame, output: str) -> DataFrame:
    """Write valid rows to ``output/clean``, broken rows with their rule to
    ``output/quarantine`` and the count per rule to ``output/rule_counts``;
    return the rows tagged with their rule."""
    clean, quarantine, counts = split_valid_rows(df)
    clean.write.mode("overwrite").parquet(f"{output}/clean")
    quarantine.write.mode("overwrite").parquet(f"{output}/quarantine")
    counts.write.mode("overwrite").parquet(f"{output}/rule_counts")
    return df.withColumn("rule", first_failed_rule(df))


def times_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every row tagged with the first format rule it breaks (NULL when valid); valid and
    quarantined rows are also written as separate tables."""
    return run_validation(times(spark, folder), run_folder(spark, "times_validation"))


TIMES_ROW_VALIDATION_SQL = f"""
SELECT {_ALL},
  CASE WHEN coalesce({sql_strip("university_name")}, '') = '' THEN 'name_blank'
       WHEN NOT coalesce(regexp_full_match(world_rank, '([0-9]+|=[0-9]+|[0-9]+-[0-9]+|[0-9]+\\+)'), false) THEN 'rank_format'
       WHEN coalesce(teaching < 0 OR teaching > 100, false) OR coalesce(research < 0 OR research > 100, false)
            OR coalesce(citations < 0 OR citations > 100, false) THEN 'score_range'
       WHEN year IS NULL THEN 'year_missing' END AS rule
FROM times_rankings
"""


def split_valid_rows(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their rule, row count per rule)."""
    tagged = df.withColumn("rule", first_failed_rule(df))
    clean = tagged.where(F.col("rule").isNull()).drop("rule")
    quarantine = tagged.where(F.col("rule").isNotNull())
    counts = tagged.groupBy("rule").agg(F.count(F.lit(1)).alias("row_count"))
    return clean, quarantine, counts
