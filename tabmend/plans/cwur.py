"""Jobs over the CWUR rankings: one row per institution, ranking year and publication.

Revisions re-publish an (institution, year) with a later ``loaded_at``; rows equal
in (institution, year, loaded_at) are identical copies. Where a job asks for
"the latest version" it reduces to one row per (institution, year) with
``latest_per_key`` (an aggregate with map-side combination, safe under skew).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmend.operators.dedup import latest_per_key
from tabmend.operators.filters import require
from tabmend.operators.histogram import histogram
from tabmend.operators.impute import patch
from tabmend.operators.merge import read_latest, upsert_latest
from tabmend.operators.models import (
    feature_array,
    fit_linear,
    fit_quality,
    keyed_bucket,
    usable_rows,
)
from tabmend.operators.profile import describe, distinct_count, distinct_values, missing_counts, preview
from tabmend.operators.quantiles import accuracy_for, approx_quantiles, exact_quantiles_disc, iqr_bounds, iqr_fences
from tabmend.operators.snapshots import SnapshotTable
from tabmend.plans.sqltext import q, union_all
from tabmend.session import run_folder
from tabmend.sources.tables import SCHEMAS, read_table

TABLE = "cwur_rankings"
COLUMNS = SCHEMAS[TABLE].fieldNames()
KEY = ["institution", "year"]
TARGET = "broad_impact"
# Model features of the broad_impact regression, in model order.
FEATURES = [
    "quality_of_education",
    "alumni_employment",
    "quality_of_faculty",
    "publications",
    "influence",
    "citations",
    "patents",
    "score",
    "year",
]
NUMERIC = [
    "world_rank",
    "national_rank",
    "quality_of_education",
    "alumni_employment",
    "quality_of_faculty",
    "publications",
    "influence",
    "citations",
    "broad_impact",
    "patents",
    "score",
    "year",
]
MICROS_PER_DAY = 86_400_000_000


def cwur(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def latest_versions(df: DataFrame) -> DataFrame:
    """One row per (institution, year): the most recently loaded version."""
    return latest_per_key(df, KEY, "loaded_at")


# ---------------------------------------------------------------- profiles


def cwur_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL cells per column with the column's Spark type (NaN is not NULL)."""
    return missing_counts(cwur(spark, folder), policy="null")


_SPARK_TYPES = {f.name: f.dataType.simpleString() for f in SCHEMAS[TABLE].fields}
CWUR_NULL_COUNTS_SQL = union_all(
    [
        f"SELECT '{c}' AS column_name, '{_SPARK_TYPES[c]}' AS data_type, "
        f"count(*) FILTER (WHERE {q(c)} IS NULL)::BIGINT AS null_count FROM cwur_rankings"
        for c in COLUMNS
    ]
)


def cwur_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column."""
    return describe(cwur(spark, folder), NUMERIC)


CWUR_DESCRIBE_SQL = union_all(
    [
        f"SELECT '{c}' AS column_name, count({q(c)})::BIGINT AS n, avg({q(c)}::DOUBLE) AS mean, "
        f"stddev_samp({q(c)}::DOUBLE) AS stddev, min({q(c)})::DOUBLE AS min, max({q(c)})::DOUBLE AS max "
        f"FROM cwur_rankings"
        for c in NUMERIC
    ]
)


def cwur_broad_impact_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct broad_impact values, NULL included once."""
    return distinct_values(cwur(spark, folder), TARGET)


CWUR_BROAD_IMPACT_DISTINCT_SQL = "SELECT DISTINCT broad_impact FROM cwur_rankings"


def cwur_broad_impact_distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct broad_impact values, NULL counted as one value."""
    return distinct_count(cwur(spark, folder), TARGET)


CWUR_BROAD_IMPACT_DISTINCT_COUNT_SQL = """
SELECT (count(DISTINCT broad_impact)
        + coalesce(max(CASE WHEN broad_impact IS NULL THEN 1 ELSE 0 END), 0))::BIGINT AS n_distinct
FROM cwur_rankings
"""


def cwur_broad_impact_missing_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rows lacking broad_impact, and their share, per ranking year."""
    df = cwur(spark, folder)
    out = df.groupBy("year").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(TARGET).isNull()).cast("bigint").alias("missing_rows"),
    )
    return out.withColumn("missing_share", F.col("missing_rows") / F.col("total_rows"))


CWUR_BROAD_IMPACT_MISSING_BY_YEAR_SQL = """
SELECT year, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE broad_impact IS NULL)::BIGINT AS missing_rows,
       (count(*) FILTER (WHERE broad_impact IS NULL))::DOUBLE / count(*) AS missing_share
FROM cwur_rankings GROUP BY year
"""


def cwur_broad_impact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and median of broad_impact from a sketch with 0.01 relative rank error."""
    df = cwur(spark, folder)
    return approx_quantiles(df, F.col(TARGET), [0.25, 0.5, 0.75], rel_error=0.01)


def cwur_broad_impact_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """1.5 IQR fences of broad_impact from sketch quartiles; no row is removed."""
    return iqr_bounds(cwur(spark, folder), [TARGET], k=1.5, rel_error=0.01).drop("column_name")


def cwur_broad_impact_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins of broad_impact between its min and max, empty bins included."""
    h = histogram(cwur(spark, folder), {TARGET: F.col(TARGET)}, bins=10)
    return h.drop("column_name")


def histogram_sql(table: str, value_expr: str, bins: int, label: str | None = None) -> str:
    """DuckDB expected result of ``histogram`` over one expression of one table."""
    name = f"'{label}' AS column_name, " if label else ""
    return f"""
WITH v AS (SELECT ({value_expr})::DOUBLE AS v FROM {table}),
     vv AS (SELECT v FROM v WHERE v IS NOT NULL AND NOT isnan(v)),
     r AS (SELECT min(v) AS lo, max(v) AS hi FROM vv HAVING count(*) > 0),
     g AS (SELECT lo, hi, CASE WHEN hi > lo THEN (hi - lo) / {float(bins)} ELSE 0.0 END AS w,
                  unnest(range(0, CASE WHEN hi > lo THEN {bins} ELSE 1 END)) AS bin FROM r),
     c AS (SELECT CASE WHEN r.hi > r.lo THEN least(floor((vv.v - r.lo) / ((r.hi - r.lo) / {float(bins)})), {bins - 1}) ELSE 0 END::INTEGER AS bin,
                  count(*) AS n
           FROM vv, r GROUP BY 1)
SELECT {name}g.bin::INTEGER AS bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
       coalesce(c.n, 0)::BIGINT AS row_count
FROM g LEFT JOIN c ON g.bin = c.bin
"""


CWUR_BROAD_IMPACT_HISTOGRAM_SQL = histogram_sql("cwur_rankings", "broad_impact", 10)


def cwur_score_approx_quantiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: score count, sketch median and 90th percentile (0.01 rank error), in one aggregate."""
    df = cwur(spark, folder).where(F.col("score").isNotNull())
    qs = F.percentile_approx("score", [0.5, 0.9], accuracy_for(0.01))
    one = df.groupBy("year").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return one.select("year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def cwur_score_outliers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose score lies outside the 1.5 IQR fences of their year (exact quartiles)."""
    df = cwur(spark, folder)
    qs = exact_quantiles_disc(df, F.col("score"), {"q1": 0.25, "q3": 0.75}, group_cols=["year"], few_groups=True)
    _, lower, upper = iqr_fences(F.col("q1"), F.col("q3"))
    fences = qs.select("year", lower.alias("lower"), upper.alias("upper"))
    rows = df.select("institution", "year", "loaded_at", "score")
    joined = rows.join(F.broadcast(fences), "year")  # one row for each ranking year
    return joined.where((F.col("score") < F.col("lower")) | (F.col("score") > F.col("upper"))).select(
        "institution", "year", "loaded_at", "score", "lower", "upper"
    )


CWUR_SCORE_OUTLIERS_BY_YEAR_SQL = """
WITH c AS (SELECT year, score, count(*) AS c FROM cwur_rankings WHERE score IS NOT NULL GROUP BY year, score),
     r AS (SELECT year, score, sum(c) OVER (PARTITION BY year ORDER BY score ROWS UNBOUNDED PRECEDING) AS cum,
                  sum(c) OVER (PARTITION BY year) AS n FROM c),
     qs AS (SELECT year, min(score) FILTER (WHERE cum >= 0.25 * n) AS q1,
                   min(score) FILTER (WHERE cum >= 0.75 * n) AS q3 FROM r GROUP BY year),
     f AS (SELECT year, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM qs)
SELECT t.institution, t.year, t.loaded_at, t.score, f.lower, f.upper
FROM cwur_rankings t JOIN f ON t.year = f.year
WHERE t.score < f.lower OR t.score > f.upper
"""


def cwur_approx_distinct_institutions_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct institutions per country.

    A 1% standard error keeps every estimate well inside a 5% bound, and
    sketches merge map-side so a dominant country costs no more than others.
    """
    df = cwur(spark, folder)
    return df.groupBy("country").agg(F.approx_count_distinct("institution", rsd=0.01).cast("bigint").alias("approx_institutions"))


def cwur_country_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct institutions per (year, country) and their share of the year's institutions.

    Both counts come from one distinct (year, country, institution) set, so the
    table is scanned and shuffled once.
    """
    triples = cwur(spark, folder).select("year", "country", "institution").distinct()
    per_country = triples.groupBy("year", "country").agg(F.count(F.lit(1)).alias("institutions"))
    per_year = triples.select("year", "institution").distinct().groupBy("year").agg(F.count(F.lit(1)).alias("_year_total"))
    return per_country.join(per_year, "year").select(
        "year", "country", "institutions", (F.col("institutions") / F.col("_year_total")).alias("share")
    )


CWUR_COUNTRY_YEAR_COUNTS_SQL = """
WITH pc AS (SELECT year, country, count(DISTINCT institution)::BIGINT AS institutions FROM cwur_rankings GROUP BY year, country),
     py AS (SELECT year, count(DISTINCT institution) AS total FROM cwur_rankings GROUP BY year)
SELECT pc.year, pc.country, pc.institutions, pc.institutions::DOUBLE / py.total AS share
FROM pc JOIN py ON pc.year = py.year
"""

_LATEST_SQL = """latest AS (
    SELECT * FROM cwur_rankings
    QUALIFY row_number() OVER (PARTITION BY institution, year ORDER BY loaded_at DESC) = 1)"""


def cwur_top3_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-ranked institutions of each country and year, latest versions only.

    The row-number filter plans as a window group limit: each map task keeps
    only its best three rows per (year, country) before the shuffle, so a
    dominant country does not inflate the shuffle.
    """
    latest = latest_versions(cwur(spark, folder)).select("year", "country", "institution", "world_rank", "score")
    w = Window.partitionBy("year", "country").orderBy(F.col("world_rank").asc(), F.col("institution").asc())
    ranked = latest.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= 3).select("year", "country", "position", "institution", "world_rank", "score")


CWUR_TOP3_PER_COUNTRY_SQL = f"""
WITH {_LATEST_SQL},
r AS (SELECT year, country, institution, world_rank, score,
             row_number() OVER (PARTITION BY year, country ORDER BY world_rank, institution) AS position FROM latest)
SELECT year, country, position::INTEGER AS position, institution, world_rank, score FROM r WHERE position <= 3
"""


def cwur_rank_change(spark: SparkSession, folder: str) -> DataFrame:
    """World-rank change of each institution-year against the previous calendar year.

    After reduction to one row per (institution, year) each institution holds at
    most one row per ranking year, so the per-institution window is small.
    """
    latest = latest_versions(cwur(spark, folder)).select("institution", "year", "world_rank")
    w = Window.partitionBy("institution").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_rank = F.lag("world_rank").over(w)
    out = latest.select(
        "institution",
        "year",
        "world_rank",
        F.when(prev_year == F.col("year") - 1, prev_rank).alias("previous_rank"),
    )
    return out.withColumn("rank_change", (F.col("previous_rank") - F.col("world_rank")).cast("int"))


CWUR_RANK_CHANGE_SQL = f"""
WITH {_LATEST_SQL}
SELECT a.institution, a.year, a.world_rank, b.world_rank AS previous_rank,
       (b.world_rank - a.world_rank)::INTEGER AS rank_change
FROM latest a LEFT JOIN latest b ON a.institution = b.institution AND b.year = a.year - 1
"""


def cwur_country_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and year: institutions, mean score of the latest row versions, and the
    change against the country's previous calendar year (NULL when that year is absent).

    The window runs over the per-(country, year) aggregate, so each country
    holds one row per ranking year however many rows it has.
    """
    latest = latest_versions(cwur(spark, folder))
    per_year = latest.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("institutions"), F.avg("score").alias("mean_score")
    )
    w = Window.partitionBy("country").orderBy("year")
    previous = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("mean_score").over(w))
    return per_year.select("country", "year", "institutions", "mean_score", previous.alias("previous_mean")).withColumn(
        "change", F.col("mean_score") - F.col("previous_mean")
    )


CWUR_COUNTRY_SCORE_TREND_SQL = f"""
WITH {_LATEST_SQL},
p AS (SELECT country, year, count(*)::BIGINT AS institutions, avg(score) AS mean_score FROM latest GROUP BY 1, 2)
SELECT a.country, a.year, a.institutions, a.mean_score, b.mean_score AS previous_mean, a.mean_score - b.mean_score AS change
FROM p a LEFT JOIN p b ON a.country IS NOT DISTINCT FROM b.country AND b.year = a.year - 1
"""


def cwur_preview_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty rows by year desc, world_rank, institution, loaded_at desc."""
    order = [F.col("year").desc(), F.col("world_rank").asc(), F.col("institution").asc(), F.col("loaded_at").desc()]
    return preview(cwur(spark, folder), order, n=20)


CWUR_PREVIEW_ORDERED_SQL = f"""
SELECT (row_number() OVER (ORDER BY year DESC, world_rank, institution, loaded_at DESC))::INTEGER AS pos, {", ".join(q(c) for c in COLUMNS)}
FROM cwur_rankings ORDER BY year DESC, world_rank, institution, loaded_at DESC LIMIT 20
"""


def cwur_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per ranking year and how many arrived on or after 1 July (UTC) of that year."""
    df = cwur(spark, folder)
    window_close = F.unix_date(F.make_date(F.col("year"), F.lit(7), F.lit(1))).cast("bigint") * F.lit(MICROS_PER_DAY)
    late = F.unix_micros(F.col("loaded_at")) >= window_close
    return df.groupBy("year").agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(late).cast("bigint").alias("late_rows"))


CWUR_LATE_ARRIVALS_SQL = """
SELECT year, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) >= (make_date(year, 7, 1) - DATE '1970-01-01')::BIGINT * 86400000000)::BIGINT AS late_rows
FROM cwur_rankings GROUP BY year
"""

# ---------------------------------------------------------------- filters

_ALL = ", ".join(q(c) for c in COLUMNS)


def cwur_rows_with_broad_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that carry a broad_impact value."""
    return require(cwur(spark, folder), [TARGET], policy="null")


CWUR_ROWS_WITH_BROAD_IMPACT_SQL = f"SELECT {_ALL} FROM cwur_rankings WHERE broad_impact IS NOT NULL"


def cwur_rows_with_all_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of the regression fill: broad_impact and all nine features present."""
    return require(cwur(spark, folder), [TARGET] + FEATURES, policy="null")


CWUR_ROWS_WITH_ALL_FEATURES_SQL = (
    f"SELECT {_ALL} FROM cwur_rankings WHERE " + " AND ".join(f"{q(c)} IS NOT NULL" for c in [TARGET] + FEATURES)
)


def cwur_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nine model features of each usable row as one array<double> in model order."""
    df = require(cwur(spark, folder), FEATURES, policy="null")
    return df.select("institution", "year", "loaded_at", feature_array(FEATURES).alias("features"))


CWUR_FEATURE_VECTORS_SQL = (
    "SELECT institution, year, loaded_at, ["
    + ", ".join(f"{q(c)}::DOUBLE" for c in FEATURES)
    + "]::DOUBLE[] AS features FROM cwur_rankings WHERE "
    + " AND ".join(f"{q(c)} IS NOT NULL" for c in FEATURES)
)

# ---------------------------------------------------------------- models


def split_key() -> F.Column:
    """Key text of the repeatable split: institution + "|" + year."""
    return F.concat(F.col("institution"), F.lit("|"), F.col("year").cast("string"))


def cwur_keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 80/20 train/test assignment from an md5 hash of institution and year."""
    df = cwur(spark, folder)
    b = keyed_bucket(split_key(), seed=42)
    return df.select("institution", "year", b.alias("bucket")).withColumn(
        "split", F.when(F.col("bucket") >= 80, F.lit("test")).otherwise(F.lit("train"))
    )


CWUR_KEYED_SPLIT_SQL = """
WITH b AS (SELECT institution, year,
                  (('0x' || substr(md5('42|' || institution || '|' || year::VARCHAR), 1, 8))::UBIGINT % 100)::INTEGER AS bucket
           FROM cwur_rankings)
SELECT institution, year, bucket, CASE WHEN bucket >= 80 THEN 'test' ELSE 'train' END AS split FROM b
"""


def cwur_linear_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of broad_impact on the nine features: terms, r2 and n."""
    df = cwur(spark, folder)
    fit = fit_linear(df, TARGET, FEATURES, policy="null")
    terms = [("intercept", fit.intercept)] + list(zip(fit.features, fit.coefficients))
    coef = spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(t).alias("term"), F.lit(float(v)).alias("coefficient")) for t, v in terms]))
    )
    quality = fit_quality(df, fit, policy="null").select(
        F.inline(
            F.array(
                F.struct(F.lit("r2").alias("term"), F.col("r2").alias("coefficient")),
                F.struct(F.lit("n").alias("term"), F.col("n").cast("double").alias("coefficient")),
            )
        )
    )
    return coef.unionByName(quality)


def cwur_linear_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with the fitted broad_impact line as ``prediction`` (NULL if a feature is missing)."""
    df = cwur(spark, folder)
    fit = fit_linear(df, TARGET, FEATURES, policy="null")
    return df.withColumn("prediction", fit.prediction(df, policy="null"))


def cwur_linear_holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout RMSE of the broad_impact line fitted on the keyed train split."""
    df = usable_rows(cwur(spark, folder), TARGET, FEATURES, policy="null")
    labelled = df.withColumn("_test", keyed_bucket(split_key(), seed=42) >= 80)
    fit = fit_linear(labelled.where(~F.col("_test")), TARGET, FEATURES, policy="null")
    pred = fit.prediction(labelled, policy="null")
    test_only = F.when(F.col("_test"), F.col(TARGET) - pred)
    return labelled.agg(
        F.count_if(~F.col("_test")).cast("bigint").alias("n_train"),
        F.count_if(F.col("_test")).cast("bigint").alias("n_test"),
        F.sqrt(F.avg(test_only * test_only)).alias("rmse"),
    )


def cwur_broad_impact_patch_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Fill NULL broad_impact from each institution's most recent known value.

    The lookup is an aggregate (one row per institution), so the left join
    cannot fan out; adaptive skew handling splits a dominant institution.
    """
    df = cwur(spark, folder)
    known = df.where(F.col(TARGET).isNotNull())
    lookup = known.groupBy("institution").agg(
        F.max_by(F.col(TARGET), F.struct(F.col("year"), F.col("loaded_at"))).alias("_patch")
    )
    return patch(df, lookup, ["institution"], TARGET, on_duplicate="trust")


CWUR_BROAD_IMPACT_PATCH_LATEST_SQL = f"""
WITH lk AS (SELECT institution, arg_max(broad_impact, (year, loaded_at)) AS p
            FROM cwur_rankings WHERE broad_impact IS NOT NULL GROUP BY institution)
SELECT {", ".join("coalesce(t.broad_impact, lk.p) AS broad_impact" if c == TARGET else "t." + q(c) for c in COLUMNS)}
FROM cwur_rankings t LEFT JOIN lk ON t.institution = lk.institution
"""

# ---------------------------------------------------------------- merges

REVISION_CUTOFF_MICROS = 1_577_836_800_000_000  # 2020-01-01 00:00:00 UTC


def store_table(df: DataFrame, target: str) -> None:
    """Write a ranking table at ``target``, partitioned by year, replacing what was there."""
    df.repartitionByRange("year", "institution").write.mode("overwrite").partitionBy("year").parquet(target)


def read_stored(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of every (institution, year) stored at ``target``."""
    return read_latest(spark, target, SCHEMAS[TABLE], KEY, "loaded_at")


def merge_revisions(batch: DataFrame, target: str) -> None:
    """Add newly loaded rows to the stored table. ``read_stored`` then returns a later
    version in place of the earlier one; re-applying a batch changes nothing."""
    upsert_latest(batch, target, KEY, "loaded_at", "year")


def ranking_table(spark: SparkSession, path: str) -> SnapshotTable:
    """A stored CWUR table at ``path``, which can be compacted to one row per institution and year."""
    return SnapshotTable(spark, path, SCHEMAS[TABLE], "year")


def cwur_revision_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the table as known before 2020, merge the rows loaded from 2020 on into it, compact it, read it back."""
    df = cwur(spark, folder)
    micros = F.unix_micros(F.col("loaded_at"))
    table = ranking_table(spark, f"{run_folder(spark, 'cwur_revision_merge')}/table")
    table.replace(latest_versions(df.where(micros < F.lit(REVISION_CUTOFF_MICROS))), ["institution"])
    merge_revisions(df.where(micros >= F.lit(REVISION_CUTOFF_MICROS)), table.folder())
    table.compact(KEY, "loaded_at")
    return table.read()


# The merged table equals the latest version of every key over the whole input.
CWUR_REVISION_MERGE_SQL = f"""
SELECT {_ALL} FROM cwur_rankings
QUALIFY row_number() OVER (PARTITION BY institution, year ORDER BY loaded_at DESC) = 1
"""

# ---------------------------------------------------------------- histories


def cwur_institution_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each institution's latest-version rank and score per year, with the change from the year before.

    A missing year is not bridged: the change is NULL when the institution has no
    row in the year before.
    """
    rows = latest_versions(cwur(spark, folder)).select("institution", "year", "world_rank", "score")
    w = Window.partitionBy("institution").orderBy("year")
    previous = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("score").over(w))
    return rows.withColumn("previous_score", previous).withColumn(
        "score_change", F.col("score") - F.col("previous_score")
    )


CWUR_INSTITUTION_HISTORY_SQL = f"""
WITH latest AS ({CWUR_REVISION_MERGE_SQL})
SELECT a.institution, a.year, a.world_rank, a.score, b.score AS previous_score, a.score - b.score AS score_change
FROM latest a LEFT JOIN latest b ON a.institution = b.institution AND b.year = a.year - 1
"""
