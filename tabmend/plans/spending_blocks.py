"""Do the parts of a spending report add up? Public and private spending against the total of one block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.plans.sqltext import union_all
from tabmend.sources.tables import EXPENDITURE_YEARS, read_table

# All three figures are rounded to one decimal, so they may differ by this much and still match.
TOLERANCE = 0.15
KINDS = ("Public", "Private", "Total")


def block_mismatches(df: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Years in which Public plus Private spending differs from Total in one block and institute type.

    Years in which one of the three is NULL, NaN or absent are not judged. Repeated rows
    count once: rows of one block, institute type and kind are copies. One aggregate
    brings the three kinds together, so blocks are never joined.
    """
    figures = [
        F.max(F.when((F.col("direct_expenditure_type") == kind) & ~F.isnan(y), F.col(y))).alias(f"{kind}_{y}")
        for kind in KINDS
        for y in EXPENDITURE_YEARS
    ]
    country = F.max(F.when(F.col("direct_expenditure_type") == "Total", F.col("country"))).alias("country")
    blocks = df.where(F.col("direct_expenditure_type").isin(*KINDS)).groupBy("block_id", "institute_type").agg(country, *figures)
    years = F.inline(
        F.array(
            *[
                F.struct(F.lit(int(y[1:])).alias("year"), *[F.col(f"{kind}_{y}").alias(kind.lower()) for kind in KINDS])
                for y in EXPENDITURE_YEARS
            ]
        )
    )
    judged = blocks.select("block_id", "institute_type", "country", years)
    judged = judged.withColumn("difference", F.col("public") + F.col("private") - F.col("total"))
    return judged.where(F.abs("difference") > tolerance).select(
        "block_id", "institute_type", "year", "country", "public", "private", "total", "difference"
    )


def expenditure_block_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Every year of a spending report whose public and private figures don't add up to its total."""
    return block_mismatches(read_table(spark, folder, "expenditure_blocks"))


_FIGURES = union_all(
    [
        f"SELECT DISTINCT block_id, institute_type, direct_expenditure_type AS kind, country, {y[1:]} AS year, {y} AS v "
        f"FROM expenditure_blocks WHERE {y} IS NOT NULL AND NOT isnan({y})"
        for y in EXPENDITURE_YEARS
    ]
)
EXPENDITURE_BLOCK_CONSISTENCY_SQL = f"""
WITH f AS ({_FIGURES})
SELECT t.block_id, t.institute_type, t.year, t.country, a.v AS public, b.v AS private, t.v AS total, a.v + b.v - t.v AS difference
FROM f t JOIN f a ON a.kind = 'Public' AND (a.block_id, a.institute_type, a.year) = (t.block_id, t.institute_type, t.year)
         JOIN f b ON b.kind = 'Private' AND (b.block_id, b.institute_type, b.year) = (t.block_id, t.institute_type, t.year)
WHERE t.kind = 'Total' AND abs(a.v + b.v - t.v) > {TOLERANCE}
"""
