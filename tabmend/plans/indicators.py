"""How closely the performance indicators of the three rankings go with the overall scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.functions.text import parse_decimal
from tabmend.operators.positions import with_central_place
from tabmend.plans.cwur import CWUR_REVISION_MERGE_SQL, KEY, latest_versions
from tabmend.plans.sqltext import parse_decimal as sql_decimal
from tabmend.plans.sqltext import q, union_all
from tabmend.session import delete_folder, run_folder
from tabmend.sources.tables import SCHEMAS, read_table

# Overall score and indicators of each ranking.
INDICATORS = {
    "cwur": (
        "score",
        [
            "quality_of_education",
            "alumni_employment",
            "quality_of_faculty",
            "publications",
            "influence",
            "citations",
            "broad_impact",
            "patents",
        ],
    ),
    "times": ("total_score", ["teaching", "international", "research", "citations", "income"]),
    "shanghai": ("total_score", ["alumni", "award", "hici", "ns", "pub", "pcp"]),
}
GROUPS = ["source", "year", "indicator"]


def _is_text(source: str, name: str) -> bool:
    return SCHEMAS[f"{source}_rankings"][name].dataType.simpleString() == "string"


def indicator_values(spark: SparkSession, folder: str) -> DataFrame:
    """``source, year, indicator, value, score`` wherever both are numbers.

    Repeated rows count once, and of the CWUR rankings only the latest version of a row.
    """
    frames = []
    for source, (score, names) in INDICATORS.items():
        df = read_table(spark, folder, f"{source}_rankings")
        df = latest_versions(df.select(*KEY, "loaded_at", score, *names)) if source == "cwur" else df.distinct()

        def number(name: str, source: str = source):
            # Adding zero makes -0.0 the same value as 0.0.
            return (parse_decimal(F.col(name)) if _is_text(source, name) else F.col(name).cast("double")) + 0.0

        cells = [F.struct(F.lit(n).alias("indicator"), number(n).alias("value")) for n in names]
        frames.append(df.select(F.lit(source).alias("source"), "year", number(score).alias("score"), F.inline(F.array(*cells))))
    every = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return every.where("value IS NOT NULL AND score IS NOT NULL AND NOT isnan(value) AND NOT isnan(score)")


def rank_correlations(values: DataFrame, groups: list[str]) -> DataFrame:
    """Per group, the number of rows and Spearman's rank correlation of ``value`` and ``score``.

    It is NULL if all values or all scores are equal. There must be few groups; each may be
    large. Only distinct values and distinct scores are sorted, and rows are added up by
    score once they know the place of their value.
    """
    spark = values.sparkSession
    path = run_folder(spark, "rank_correlations")
    values.write.parquet(path)
    values = spark.read.schema(values.schema).parquet(path)
    n = F.count(F.lit(1)).alias("n")
    places = with_central_place(values.groupBy(*groups, "value").agg(n), "value", "_x", groups).drop("n")
    sums = [n, F.sum("_x").alias("_x"), F.sum(F.col("_x") * F.col("_x")).alias("_xx")]
    sums = values.join(places, [*groups, "value"]).groupBy(*groups, "score").agg(*sums)
    placed = with_central_place(sums, "score", "_y", groups)
    delete_folder(spark, path)  # the sums are stored by now
    # Places are counted from the middle, so their means are zero.
    spread = F.sqrt(F.sum("_xx")) * F.sqrt(F.sum(F.col("n") * F.col("_y") * F.col("_y")))
    found = F.try_divide(F.sum(F.col("_x") * F.col("_y")), spread)
    found = F.when(found.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))
    return placed.groupBy(*groups).agg(F.sum("n").alias("n"), found.alias("correlation"))


def ranking_indicator_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Per ranking, year and indicator, its rank correlation with the overall score."""
    return rank_correlations(indicator_values(spark, folder), GROUPS)


def _number_sql(source: str, name: str) -> str:
    return sql_decimal(q(name)) if _is_text(source, name) else f"{q(name)}::DOUBLE"


_CELLS = union_all(
    [
        f"SELECT '{source}' AS source, year, '{n}' AS indicator, {_number_sql(source, n)} AS v, {_number_sql(source, score)} AS s FROM {source}"
        for source, (score, names) in INDICATORS.items()
        for n in names
    ]
)
RANKING_INDICATOR_CORRELATIONS_SQL = f"""
WITH cwur AS ({CWUR_REVISION_MERGE_SQL}),
     times AS (SELECT DISTINCT * FROM times_rankings), shanghai AS (SELECT DISTINCT * FROM shanghai_rankings),
     c AS (SELECT * FROM ({_CELLS}) WHERE v IS NOT NULL AND s IS NOT NULL AND NOT isnan(v) AND NOT isnan(s)),
     r AS (SELECT *, rank() OVER (PARTITION BY source, year, indicator ORDER BY v) + count(*) OVER (PARTITION BY source, year, indicator, v) / 2 AS rv,
                  rank() OVER (PARTITION BY source, year, indicator ORDER BY s) + count(*) OVER (PARTITION BY source, year, indicator, s) / 2 AS rs FROM c)
SELECT source, year, indicator, count(*)::BIGINT AS n, CASE WHEN min(v) < max(v) AND min(s) < max(s) THEN corr(rv, rs) END AS correlation
FROM r GROUP BY ALL
"""
