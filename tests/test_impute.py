"""Imputers: constants, means, modes, lookups and least-squares fills."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabmend.operators import fill_constant, fit_linear, impute_linear, impute_mean, impute_mode, patch


def test_fill_constant_rejects_wrong_type(spark):
    df = spark.createDataFrame([(None, None)], "s string, i int")
    with pytest.raises(TypeError):
        fill_constant(df, {"i": "x"})
    with pytest.raises(TypeError):
        fill_constant(df, {"s": 1})
    assert fill_constant(df, {"s": "n/a", "i": 7}).first().asDict() == {"s": "n/a", "i": 7}


def test_mean_of_integer_column_is_not_truncated(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "i int")
    assert [r.i for r in impute_mean(df, ["i"]).collect()] == [1.0, 2.0, 1.5]


def test_mean_ignores_nan_and_leaves_empty_column(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (None, None), (3.0, None)], "x double, e double")
    got = impute_mean(df, ["x", "e"], policy="null_or_nan").collect()
    assert [r.x for r in got] == [1.0, 2.0, 2.0, 3.0]
    assert [r.e for r in got] == [None, None, None, None]


def test_mode_fill_ignores_null_group_without_fallback(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), (None,), (None,)], "v string")
    assert [r.v for r in impute_mode(df, "v").collect()] == ["a", "b", "b", "b", "b", "b"]


def test_mode_fill_uses_label_when_null_dominates(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), (None,)], "v string")
    assert [r.v for r in impute_mode(df, "v", fallback="Not Available").collect()] == ["a", "b", "b", "Not Available", "Not Available"]
    smaller = spark.createDataFrame([("a",), ("b",), ("b",), ("b",), (None,), (None,)], "v string")
    assert [r.v for r in impute_mode(smaller, "v", fallback="N/A").collect()][-2:] == ["b", "b"]


def test_mode_fill_ties_go_to_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "v string")
    assert impute_mode(df, "v").collect()[-1].v == "a"


def test_mode_fill_all_null_and_empty(spark):
    df = spark.createDataFrame([(None,), (None,)], "v string")
    assert [r.v for r in impute_mode(df, "v").collect()] == [None, None]
    assert [r.v for r in impute_mode(df, "v", fallback="N/A").collect()] == ["N/A", "N/A"]
    assert impute_mode(spark.createDataFrame([], "v string"), "v", fallback="N/A").count() == 0


def test_mode_fill_per_group(spark):
    rows = [(1, "x"), (1, "x"), (1, None), (2, None), (2, None), (2, "y"), (3, None)]
    df = spark.createDataFrame(rows, "g int, v string")
    got = sorted(tuple(r) for r in impute_mode(df, "v", fallback="N/A", group_cols=["g"]).collect())
    assert got == sorted([(1, "x"), (1, "x"), (1, "x"), (2, "N/A"), (2, "N/A"), (2, "y"), (3, "N/A")])


def test_patch_refuses_or_allows_repeated_keys(spark):
    df = spark.createDataFrame([("k1", None), ("k2", 1.0)], "key string, v double")
    lookup = spark.createDataFrame([("k1", 1.0), ("k1", 2.0)], "key string, _patch double")
    with pytest.raises(ValueError):
        patch(df, lookup, ["key"], "v")
    assert patch(df, lookup, ["key"], "v", on_duplicate="fanout").count() == 3


def test_patch_fills_from_unique_lookup_only(spark):
    df = spark.createDataFrame([("k1", None), ("k1", 5.0), ("k2", None), (None, None), ("k9", None)], "key string, v double")
    lookup_rows = spark.createDataFrame([("k1", 1.0), ("k1", 2.0), ("k2", 3.0), (None, 4.0)], "key string, w double")
    lookup = lookup_rows.groupBy("key").agg(F.max("w").alias("_patch"))
    got = [tuple(r) for r in patch(df, lookup, ["key"], "v").collect()]
    assert sorted(got, key=str) == sorted([("k1", 2.0), ("k1", 5.0), ("k2", 3.0), (None, None), ("k9", None)], key=str)


def test_linear_fill_matches_exact_line(spark):
    rows = [(float(a), float(b), float(3 + 2 * a - b)) for a, b in [(0, 0), (1, 0), (0, 1), (2, 3), (5, 1), (4, 4)]]
    rows += [(1.0, 1.0, None), (2.0, None, None), (None, 1.0, 7.0)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, y double")
    fit = fit_linear(df, "y", ["x1", "x2"])
    assert fit.intercept == pytest.approx(3.0, abs=1e-9)
    assert fit.coefficients == pytest.approx([2.0, -1.0], abs=1e-9)
    filled = impute_linear(df, fit).collect()
    assert filled[6].y == pytest.approx(4.0)
    assert filled[7].y is None
    assert filled[8].y == 7.0
    assert [r.y for r in filled[:6]] == [r[2] for r in rows[:6]]


def test_linear_fit_without_training_rows_raises(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0)], "x double, y double")
    with pytest.raises(ValueError):
        fit_linear(df, "y", ["x"])


def test_linear_fill_of_integer_target_is_not_rounded(spark):
    rows = [(float(x), 2 * x + 1) for x in range(6)] + [(0.25, None)]
    df = spark.createDataFrame(rows, "x double, y int")
    out = impute_linear(df, fit_linear(df, "y", ["x"])).collect()
    assert out[-1].y == pytest.approx(1.5) and out[0].y == 1.0
