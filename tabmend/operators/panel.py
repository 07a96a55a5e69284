"""Model fills for wide panels: one column per period, rows that miss a single cell.

A panel row with exactly one missing cell among the panel columns gets that
cell predicted by a random forest trained, for that column, on every row with
no missing panel cell, using the other panel columns as features. Rows are
never split, unioned or joined back: the fitted models are chained over the
input in one pass, so row count, order of columns and repeated rows are kept,
and identical rows receive identical values.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmend.functions.missing import column, missing_per_row
from tabmend.operators.filters import missing_column_label
from tabmend.operators.models import fit_forest, score_forest
from tabmend.session import run_concurrently


def complete_panel_rows(df: DataFrame, cols: list[str], policy: str = "null_or_nan") -> DataFrame:
    """Rows with no missing cell among ``cols``."""
    return df.where(missing_per_row(df, cols, policy) == 0)


def single_gap_label(df: DataFrame, cols: list[str], policy: str = "null_or_nan") -> F.Column:
    """Name of the one missing column of ``cols`` in rows with exactly one gap, else NULL."""
    return F.when(missing_per_row(df, cols, policy) == 1, missing_column_label(df, cols, policy))


def gap_targets(df: DataFrame, cols: list[str], policy: str = "null_or_nan") -> list[str]:
    """Columns that are the single gap of at least one row (one small aggregate, at most len(cols) rows)."""
    found = {r[0] for r in df.select(single_gap_label(df, cols, policy).alias("g")).where(F.col("g").isNotNull()).distinct().collect()}
    return [c for c in cols if c in found]


def impute_panel(
    df: DataFrame,
    cols: list[str],
    targets: list[str] | None = None,
    seed: int = 42,
    policy: str = "null_or_nan",
) -> DataFrame:
    """Fill the single gap of every one-gap row with a per-column forest prediction.

    ``targets`` defaults to every column that is some row's single gap. Rows
    with no gap or several gaps pass through unchanged. The per-column fits are
    independent and run concurrently over the persisted training rows. Raises
    ``ValueError`` when a target has no training row.
    """
    targets = gap_targets(df, cols, policy) if targets is None else list(targets)
    scored = df.withColumn("_gap", single_gap_label(df, cols, policy))
    if targets:
        train = complete_panel_rows(df, cols, policy).select(*[column(c) for c in cols]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fits = [
                (lambda t=t: fit_forest(train, t, [c for c in cols if c != t], seed=seed))
                for t in targets
            ]
            models = run_concurrently(fits)
        finally:
            train.unpersist()
        # A row has one gap at most, so a filled column is never a feature of a later model.
        for target, model in zip(targets, models):
            scored = model.fill(scored, target, F.col("_gap") == target)
    return scored.drop("_gap")


def impute_forest(df: DataFrame, target: str, features: list[str], seed: int = 42, policy: str = "null_or_nan") -> DataFrame:
    """Fill ``target`` in rows where it is the only missing cell among target and features."""
    return impute_panel(df, [target] + [f for f in features if f != target], targets=[target], seed=seed, policy=policy)


def hashed_holdout(df: DataFrame, seed: int = 42, test_share: int = 20) -> F.Column:
    """Repeatable pseudo-random test flag from a seeded hash of the row's values.

    Unlike ``randomSplit`` it does not depend on partitioning or row order;
    identical rows land on the same side.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[column(c) for c in df.columns]), F.lit(100))
    return bucket >= F.lit(100 - test_share)


def forest_holdout_rmse(df: DataFrame, target: str, features: list[str], seed: int = 42, policy: str = "null_or_nan") -> DataFrame:
    """Train a forest on about 80% of the complete rows; one row: n_train, n_test, test RMSE."""
    cols = [target] + [f for f in features if f != target]
    complete = complete_panel_rows(df, cols, policy).select(*[column(c) for c in cols])
    flagged = complete.withColumn("_test", hashed_holdout(complete, seed))
    model = fit_forest(flagged.where(~F.col("_test")), target, features, seed=seed)
    scored = score_forest(model, flagged, "_pred")
    return scored.agg(
        F.count_if(~F.col("_test")).cast("bigint").alias("n_train"),
        F.count_if(F.col("_test")).cast("bigint").alias("n_test"),
        F.sqrt(F.avg(F.when(F.col("_test"), (column(target) - F.col("_pred")) ** 2))).alias("rmse"),
    )
