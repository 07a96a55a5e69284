"""Every published version of the CWUR rows, with the time it was current and what it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmend.operators.dedup import latest_per_key
from tabmend.operators.snapshots import SnapshotTable
from tabmend.plans.cwur import COLUMNS, KEY, cwur
from tabmend.plans.sqltext import q
from tabmend.session import run_folder

JOB = "cwur_version_history_job"
# Columns in which versions of one row can differ.
VALUES = [c for c in COLUMNS if c not in (*KEY, "loaded_at")]


def version_history(df: DataFrame) -> DataFrame:
    """``df`` with one row per version, its number, the end of its validity and the columns that it changed.

    Copies of a version count once. The state at any time is the rows loaded by then
    whose ``valid_to`` is later or NULL. Windows hold the few versions of one institution
    and year.
    """
    versions = latest_per_key(df, [*KEY, "loaded_at"], "loaded_at")
    w = Window.partitionBy(*KEY).orderBy("loaded_at")
    number = F.row_number().over(w)
    before = F.lag(F.struct(*VALUES)).over(w)
    found = versions.select(*COLUMNS, number.alias("version"), F.lead("loaded_at").over(w).alias("valid_to"), before.alias("_before"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in VALUES]))
    none = F.expr("cast(array() as array<string>)")
    return found.withColumn("changed_columns", F.when(F.col("version") > 1, changed).otherwise(none)).drop("_before")


def run_cwur_version_history(df: DataFrame, table: str, report: str) -> DataFrame:
    """Make the history of ``df`` the content of the stored table at ``table``; returns what it then holds.

    The report counts, per ranking year and column, the versions that changed it.
    """
    history = version_history(df)
    stored = SnapshotTable(df.sparkSession, table, history.schema, "year")
    stored.replace(history, ["institution"])
    changes = stored.read().select("year", F.explode("changed_columns").alias("column_name"))
    changes.groupBy("year", "column_name").agg(F.count(F.lit(1)).alias("versions")).write.mode("overwrite").parquet(report)
    return stored.read()


def cwur_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history of the CWUR rankings: every version once, with its validity and changes."""
    run = run_folder(spark, JOB)
    return run_cwur_version_history(cwur(spark, folder), f"{run}/history", f"{run}/reports/changes")


_CHANGED = ", ".join(f"CASE WHEN {q(c)} IS DISTINCT FROM lag({q(c)}) OVER w THEN '{c}' END" for c in VALUES)
CWUR_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM cwur_rankings)
SELECT {", ".join(map(q, COLUMNS))}, (row_number() OVER w)::INTEGER AS version, lead(loaded_at) OVER w AS valid_to,
       CASE WHEN row_number() OVER w > 1 THEN list_filter([{_CHANGED}], lambda c: c IS NOT NULL) ELSE [] END AS changed_columns
FROM v WINDOW w AS (PARTITION BY institution, year ORDER BY loaded_at)
"""
