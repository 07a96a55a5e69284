"""Operators on columns whose names contain dots, spaces, backticks or only digits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabmend.functions import column
from tabmend.operators import (
    cast_columns,
    describe,
    fit_linear,
    histogram,
    impute_linear,
    impute_mean,
    impute_panel,
    missing_counts,
    require,
    value_counts,
)

NAMES = ["a.b", "c d", "e`f", "2011", "features", "prediction"]


@pytest.fixture()
def awkward(spark):
    rows = [(float(i), float(2 * i + 1), "x" if i % 2 else None, float(i % 3), float(i), float(i) * 3 + 1) for i in range(30)]
    rows += [(None, 5.0, "y", 1.0, None, None), (7.0, None, None, None, 2.0, None)]
    schema = ", ".join(f"`{n.replace('`', '``')}` {t}" for n, t in zip(NAMES, ["double", "double", "string", "double", "double", "double"]))
    return spark.createDataFrame(rows, schema)


def test_profiles_keep_awkward_names(spark, awkward):
    assert [r.column_name for r in missing_counts(awkward).collect()] == NAMES
    assert {r.column_name for r in describe(awkward).collect()} == {"a.b", "c d", "2011", "features", "prediction"}
    assert {r.column_name for r in histogram(awkward, {"a.b": column("a.b")}, bins=4).collect()} == {"a.b"}
    assert value_counts(awkward, "e`f").count() == 3
    assert require(awkward, ["a.b", "c d"]).count() == 30
    assert cast_columns(awkward, ["e`f"]).columns == NAMES


def test_imputers_and_models_with_awkward_names(spark, awkward):
    filled = impute_mean(awkward, ["a.b"])
    assert filled.where(column("a.b").isNull()).count() == 0
    fit = fit_linear(awkward, "prediction", ["features", "2011"])
    assert fit.coefficients[0] == pytest.approx(3.0, abs=1e-6)
    out = impute_linear(awkward, fit).collect()
    assert len(out) == 32 and out[-2]["prediction"] is None
    panel = impute_panel(awkward, ["a.b", "c d", "2011"])
    assert panel.columns == NAMES and panel.count() == 32
    assert panel.where(F.col("`a.b`").isNull()).count() == 0
