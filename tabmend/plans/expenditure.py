"""Jobs over the expenditure panel: spending shares stored wide, one column per year.

A cell is missing when it is NULL or, in a year column, NaN. Country and the two
type columns do not identify a row (a country occurs in many blocks), so model
fills never join predictions back on them: every row is scored in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.functions.missing import missing_per_row
from tabmend.operators.filters import complete_cases, label_missing_column, rows_with_n_missing
from tabmend.operators.panel import complete_panel_rows, forest_holdout_rmse, impute_panel
from tabmend.plans.sqltext import q
from tabmend.sources.tables import EXPENDITURE_YEARS, SCHEMAS, read_table

TABLE = "expenditure_panel"
COLUMNS = SCHEMAS[TABLE].fieldNames()
YEARS = list(EXPENDITURE_YEARS)
SEED = 42

_ALL = ", ".join(q(c) for c in COLUMNS)


def expenditure(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def _missing_sql(c: str) -> str:
    return f"({q(c)} IS NULL OR isnan({q(c)}))" if c in YEARS else f"({q(c)} IS NULL)"


_MISSING_IN_ROW_SQL = " + ".join(f"{_missing_sql(c)}::INTEGER" for c in COLUMNS)
_MISSING_YEARS_SQL = " + ".join(f"{_missing_sql(c)}::INTEGER" for c in YEARS)


def expenditure_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with no missing cell in any column."""
    return complete_cases(expenditure(spark, folder), policy="null_or_nan")


EXPENDITURE_COMPLETE_ROWS_SQL = f"SELECT {_ALL} FROM expenditure_panel WHERE {_MISSING_IN_ROW_SQL} = 0"


def expenditure_one_gap_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with exactly one missing cell among all columns."""
    return rows_with_n_missing(expenditure(spark, folder), 1, policy="null_or_nan")


EXPENDITURE_ONE_GAP_ROWS_SQL = f"SELECT {_ALL} FROM expenditure_panel WHERE {_MISSING_IN_ROW_SQL} = 1"


def expenditure_gap_routing(spark: SparkSession, folder: str) -> DataFrame:
    """One-gap rows whose gap is a year, labelled with that year's column name."""
    return label_missing_column(expenditure(spark, folder), YEARS, policy="null_or_nan")


EXPENDITURE_GAP_ROUTING_SQL = (
    f"SELECT {_ALL}, CASE "
    + " ".join(f"WHEN {_missing_sql(y)} THEN '{y}'" for y in YEARS)
    + f" END AS missing_column FROM expenditure_panel WHERE {_MISSING_IN_ROW_SQL} = 1 AND {_MISSING_YEARS_SQL} = 1"
)


def expenditure_missing_pattern_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per number k = 0..6 of missing year cells, empty k included."""
    df = expenditure(spark, folder)
    counts = df.groupBy(missing_per_row(df, YEARS, "null_or_nan").cast("int").alias("k")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    grid = spark.range(len(YEARS) + 1).select(F.col("id").cast("int").alias("k"))
    return grid.join(counts, "k", "left").select("k", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


EXPENDITURE_MISSING_PATTERN_COUNTS_SQL = f"""
WITH c AS (SELECT ({_MISSING_YEARS_SQL})::INTEGER AS k, count(*) AS n FROM expenditure_panel GROUP BY 1)
SELECT g.k::INTEGER AS k, coalesce(c.n, 0)::BIGINT AS row_count
FROM (SELECT unnest(range(0, {len(YEARS) + 1})) AS k) g LEFT JOIN c ON g.k = c.k
"""

# ---------------------------------------------------------------- forests


def complete_years(df: DataFrame) -> DataFrame:
    """Training rows: no missing year cell."""
    return complete_panel_rows(df, YEARS)


def forest_fill(df: DataFrame, targets: list[str] | None = None, seed: int = SEED) -> DataFrame:
    """Fill the gap of every one-gap row with a per-year forest prediction from the other five years.

    Rows with zero or several gaps pass through unchanged; see ``impute_panel``.
    """
    return impute_panel(df, YEARS, targets=targets, seed=seed)


def expenditure_forest_fill_1995(spark: SparkSession, folder: str) -> DataFrame:
    """Fill y1995 in rows missing only that year from a forest on the other five years."""
    return forest_fill(expenditure(spark, folder), targets=["y1995"])


def expenditure_forest_holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout RMSE of the y1995 forest on a seeded 80/20 split of complete rows."""
    return forest_holdout_rmse(expenditure(spark, folder), "y1995", [y for y in YEARS if y != "y1995"])
