"""Model-based operators: feature arrays, keyed splits, least squares and forests.

Fitting runs on Spark MLlib (distributed normal equations for least squares,
distributed tree growing for forests). Only the fitted parameters - a handful
of numbers, or the trees - reach the Python driver. Scoring a least-squares
line is a plain column expression, so it stays in generated JVM code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmend.functions.missing import column, is_missing
from tabmend.operators.filters import require


def feature_array(features: list[str]) -> Column:
    """The listed columns as one ``array<double>`` in list order."""
    return F.array(*[column(c).cast("double") for c in features])


def keyed_bucket(key_text: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Repeatable bucket in [0, buckets): first eight hex digits of md5("<seed>|" + key) mod buckets.

    Depends only on the key, never on partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}|"), key_text))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def keyed_split(key_text: Column, train_share: int = 80, seed: int = 42) -> Column:
    """"train" for buckets below ``train_share`` (of 100), else "test"."""
    return F.when(keyed_bucket(key_text, seed) >= F.lit(train_share), F.lit("test")).otherwise(F.lit("train"))


def split(
    df: DataFrame, weights: tuple[float, ...] = (0.8, 0.2), seed: int = 42, keys: list[str] | None = None
) -> list[DataFrame]:
    """Split rows into parts with the given relative weights, repeatably.

    Each row gets a bucket in [0, 10000) from a seeded hash: of the ``keys``
    (rows sharing a key land together, e.g. revisions of one institution-year)
    or, without keys, of the whole row. Unlike ``randomSplit`` the result does
    not depend on partitioning or row order. Every part is a plain filter of
    ``df``, so no data is materialised.
    """
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    hashed = [column(k) for k in keys] if keys else [column(c) for c in df.columns]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *hashed), F.lit(10000))
    parts, start = [], 0.0
    for i, w in enumerate(weights):
        end = 10000.0 if i == len(weights) - 1 else start + 10000.0 * w / total
        parts.append(df.where((bucket >= F.lit(start)) & (bucket < F.lit(end))))
        start = end
    return parts


def usable_rows(df: DataFrame, target: str | None, features: list[str], policy: str = "null_or_nan") -> DataFrame:
    """Rows where the target (if given) and every feature are present."""
    cols = list(features) + ([target] if target else [])
    return require(df, cols, policy)


@dataclass
class LinearFit:
    """A fitted least-squares line: ``target = intercept + sum(coef * feature)``."""

    target: str
    features: list[str]
    intercept: float
    coefficients: list[float] = field(default_factory=list)

    def prediction(self, df: DataFrame, policy: str = "null_or_nan") -> Column:
        """Fitted value per row; NULL when any feature is missing."""
        terms = [F.lit(self.intercept)] + [F.lit(b) * column(c).cast("double") for c, b in zip(self.features, self.coefficients)]
        value = reduce(lambda a, b: a + b, terms)
        present = reduce(lambda a, b: a & b, [~is_missing(df, c, policy) for c in self.features], F.lit(True))
        return F.when(present, value)


def _safe_features(features: list[str]) -> list[str]:
    """Internal aliases for model inputs, so user names (dots, spaces) never reach MLlib."""
    return [f"_tabmend_f{i}" for i in range(len(features))]


def fit_linear(df: DataFrame, target: str, features: list[str], policy: str = "null_or_nan") -> LinearFit:
    """Ordinary least squares with intercept and no penalty on the usable rows.

    Raises ``ValueError`` when no training row exists.
    """
    train = usable_rows(df, target, features, policy)
    safe = _safe_features(features)
    vec = "_tabmend_features"
    assembled = VectorAssembler(inputCols=safe, outputCol=vec).transform(
        train.select(*[column(c).cast("double").alias(s) for c, s in zip(features, safe)], column(target).cast("double").alias("_label"))
    )
    if assembled.isEmpty():
        raise ValueError(f"no training row for {target!r}: every row misses the target or a feature")
    lr = LinearRegression(
        featuresCol=vec, labelCol="_label", solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False
    )
    model = lr.fit(assembled)
    return LinearFit(target, list(features), float(model.intercept), [float(x) for x in model.coefficients.toArray()])


def fit_quality(df: DataFrame, fit: LinearFit, policy: str = "null_or_nan") -> DataFrame:
    """One row: training row count ``n`` and coefficient of determination ``r2``."""
    train = usable_rows(df, fit.target, fit.features, policy)
    y = column(fit.target).cast("double")
    resid = y - fit.prediction(train, policy)
    return train.agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(1.0) - F.sum(resid * resid) / (F.var_pop(y) * F.count(F.lit(1)))).alias("r2"),
    )


def impute_linear(df: DataFrame, fit: LinearFit, policy: str = "null_or_nan") -> DataFrame:
    """Replace NULL targets with the fitted value where every feature is present.

    The target column becomes double, so fitted values are never rounded;
    observed targets keep their values. No split, union or join is involved.
    """
    pred = fit.prediction(df, policy)
    t = fit.target
    return df.select(
        *[F.when(column(c).isNull(), pred).otherwise(column(c).cast("double")).alias(c) if c == t else column(c) for c in df.columns]
    )


def rmse(df: DataFrame, actual: Column, predicted: Column, name: str = "rmse") -> Column:
    """Aggregate expression: root mean squared error (NULL on no rows)."""
    d = actual - predicted
    return F.sqrt(F.avg(d * d)).alias(name)


@dataclass
class ForestFit:
    """A fitted forest and the columns it reads, in model order."""

    model: PipelineModel
    features: list[str]

    def score(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Append the forest prediction of every row as ``prediction_col``.

        Rows with a missing feature still get a value (NaN features follow the
        trees' default branch); callers use it only where the features are present.
        """
        safe = _safe_features(self.features)
        inputs = df.select("*", *[column(c).cast("double").alias(s) for c, s in zip(self.features, safe)])
        out = self.model.transform(inputs)
        return out.drop(*safe, "_tabmend_vec").withColumnRenamed("_tabmend_pred", prediction_col)

    def fill(self, df: DataFrame, target: str, where: Column) -> DataFrame:
        """Replace ``target`` by the forest's prediction in the rows for which ``where`` is true.

        Every feature must be present there. Other rows are left alone and cost no model
        work: both the feature vector and the prediction are built only where needed.
        """
        features = F.when(where, array_to_vector(F.array(*[column(c).cast("double") for c in self.features])))
        scored = self.model.stages[-1].transform(df.withColumn("_tabmend_vec", features))
        filled = F.when(where, F.col("_tabmend_pred")).otherwise(column(target)).alias(target)
        return scored.select(*[filled if c == target else column(c) for c in df.columns])


def fit_forest(
    df: DataFrame,
    target: str,
    features: list[str],
    *,
    seed: int = 42,
    num_trees: int = 20,
    max_depth: int = 5,
    max_bins: int = 32,
) -> ForestFit:
    """Random-forest regression of ``target`` on ``features`` (bootstrap on).

    The caller passes training rows with no missing target or feature. Forest
    results depend on the seed and on how rows are partitioned, so they are
    repeatable for a fixed input layout, not across layouts. Raises
    ``ValueError`` when there is no training row.
    """
    safe = _safe_features(features)
    train = df.select(*[column(c).cast("double").alias(s) for c, s in zip(features, safe)], column(target).cast("double").alias("_label"))
    if train.isEmpty():
        raise ValueError(f"no training row for {target!r}")
    assembler = VectorAssembler(inputCols=safe, outputCol="_tabmend_vec", handleInvalid="keep")
    forest = RandomForestRegressor(
        featuresCol="_tabmend_vec",
        labelCol="_label",
        predictionCol="_tabmend_pred",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
    )
    return ForestFit(Pipeline(stages=[assembler, forest]).fit(train), list(features))


def score_forest(fit: ForestFit, df: DataFrame, prediction_col: str) -> DataFrame:
    """Append the forest prediction of every row as ``prediction_col``."""
    return fit.score(df, prediction_col)
