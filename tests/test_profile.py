"""Profiles, quantiles and histograms on small hand-built tables with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tabmend.operators import (
    approx_quantiles,
    boxplot_stats,
    describe,
    distinct_count,
    exact_quantiles_disc,
    histogram,
    missing_counts,
    mode,
    modes,
    table_shape,
    top_values,
    value_counts,
)


def test_counts_are_zero_on_empty_table(spark):
    df = spark.createDataFrame([], "s string, x double")
    got = {r.column_name: r.null_count for r in missing_counts(df).collect()}
    assert got == {"s": 0, "x": 0}
    assert table_shape(df).first().asDict() == {"row_count": 0, "column_count": 2}


def test_describe_handles_single_and_no_values(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "i int, x double")
    got = {r.column_name: r.asDict() for r in describe(df).collect()}
    assert got["i"]["n"] == 1 and got["i"]["mean"] == 1.0 and got["i"]["stddev"] is None
    assert got["x"]["n"] == 0 and got["x"]["mean"] is None and got["x"]["min"] is None


MODE_ROWS = [("a",), ("b",), ("b",), ("c",), ("c",), (None,), (None,), (None,)]


def test_value_counts_keep_null_group(spark):
    df = spark.createDataFrame(MODE_ROWS, "v string")
    got = {r.v: r.row_count for r in value_counts(df, "v").collect()}
    assert got == {"a": 1, "b": 2, "c": 2, None: 3}


def test_modes_with_and_without_null(spark):
    df = spark.createDataFrame(MODE_ROWS, "v string")
    assert [tuple(r) for r in modes(df, "v").collect()] == [(None, 3)]
    assert sorted(tuple(r) for r in modes(df, "v", count_nulls=False).collect()) == [("b", 2), ("c", 2)]
    assert [tuple(r) for r in mode(df, "v").collect()] == [("b", 2)]


def test_mode_of_empty_or_all_null_has_no_row(spark):
    assert mode(spark.createDataFrame([(None,)], "v string"), "v").count() == 0
    assert mode(spark.createDataFrame([], "v string"), "v").count() == 0
    assert modes(spark.createDataFrame([], "v string"), "v").count() == 0


def test_top_values_order_and_rank(spark):
    df = spark.createDataFrame(MODE_ROWS + [("d",), ("d",), ("d",)], "v string")
    got = [tuple(r) for r in top_values(df, "v", k=3).collect()]
    assert got == [(1, "d", 3), (2, None, 3), (3, "b", 2)]


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame(MODE_ROWS, "v string")
    assert distinct_count(df, "v").first()[0] == 4
    assert distinct_count(spark.createDataFrame([], "v string"), "v").first()[0] == 0


def test_exact_discrete_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "v double")
    got = exact_quantiles_disc(df, F.col("v"), {"q1": 0.25, "q2": 0.5, "q3": 0.75}).first().asDict()
    assert got == {"n": 4, "q1": 1.0, "q2": 2.0, "q3": 3.0}
    six = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 6)], "v double")
    assert exact_quantiles_disc(six, F.col("v"), {"q3": 0.75}).first()["q3"] == 5.0


def test_boxplot_interpolates_and_counts_outliers(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)] + [(None,)], "v double")
    got = boxplot_stats(df, {"v": F.col("v")}).first().asDict()
    assert (got["q1"], got["median"], got["q3"]) == (1.75, 2.5, 3.25)
    assert (got["lower_whisker"], got["upper_whisker"], got["outliers"], got["n"]) == (1.0, 4.0, 0, 4)
    far = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "v double")
    got = boxplot_stats(far, {"v": F.col("v")}).first().asDict()
    assert got["outliers"] == 1 and got["upper_whisker"] == 4.0
    empty = boxplot_stats(spark.createDataFrame([(None,)], "v double"), {"v": F.col("v")}).first().asDict()
    assert empty["n"] == 0 and empty["q1"] is None and empty["outliers"] == 0


def test_histogram_edges(spark):
    values = [0.0, 1.0, 2.0, 2.5, 10.0, -10.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = histogram(df, {"v": F.col("v")}, bins=4).orderBy("bin").collect()
    assert [r.bin for r in rows] == [0, 1, 2, 3]
    assert [r.row_count for r in rows] == [1, 0, 4, 1]
    assert rows[0].lower == -10.0 and rows[-1].upper == 10.0
    assert sum(r.row_count for r in rows) == 6


def test_histogram_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(3.0, None), (3.0, None)], "c double, e double")
    rows = histogram(df, {"c": F.col("c"), "e": F.col("e")}, bins=10).collect()
    assert [(r.column_name, r.bin, r.lower, r.upper, r.row_count) for r in rows] == [("c", 0, 3.0, 3.0, 2)]


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(7)
    values = [rng.lognormvariate(3, 1) for _ in range(20000)] + [5.0] * 3000
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(8)
    got = {r.q: r.value for r in approx_quantiles(df, F.col("v"), [0.25, 0.5, 0.75], rel_error=0.01).collect()}
    ordered = sorted(values)
    n = len(ordered)
    for q, v in got.items():
        assert v in set(values)
        lo = sum(1 for x in ordered if x < v)
        hi = sum(1 for x in ordered if x <= v)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (q, v)


def test_approx_quantiles_no_rows_when_empty(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert approx_quantiles(df, F.col("v"), [0.5]).count() == 0


def test_exact_quantiles_with_a_hot_group_match_brute_force(spark):
    rng = random.Random(11)
    rows = [("hot", float(rng.randint(0, 5000))) for _ in range(6000)]
    rows += [(f"g{i % 5}", float(rng.randint(0, 50))) for i in range(900)]
    rows += [(None, 1.0), (None, 2.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "top": 1.0}
    got = {r.g: r.asDict() for r in exact_quantiles_disc(df, F.col("v"), probs, ["g"], slices=7).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[g]["n"] == n
        for name, q in probs.items():
            want = next(v for i, v in enumerate(vals, start=1) if i >= q * n)
            assert got[g][name] == want, (g, name)


def test_cast_columns_never_fails(spark):
    from tabmend.operators import cast_columns

    df = spark.createDataFrame([("1.5", "x", 3), (" n/a", "y", None), ("..", "z", 4)], "a string, b string, c int")
    out = cast_columns(df, ["a", "c"])
    assert out.columns == ["a", "b", "c"]
    assert [tuple(r) for r in out.collect()] == [(1.5, "x", 3.0), (None, "y", None), (None, "z", 4.0)]


def test_summary_exact_and_approx(spark):
    from tabmend.operators import summary

    df = spark.createDataFrame([(float(v), v) for v in (1, 2, 3, 4)] + [(None, None)], "x double, i int")
    exact = {r.column_name: r.asDict() for r in summary(df, exact=True).collect()}
    assert (exact["x"]["p25"], exact["x"]["p50"], exact["x"]["p75"]) == (1.0, 2.0, 3.0)
    assert exact["i"]["n"] == 4 and exact["i"]["max"] == 4.0
    approx = {r.column_name: r.asDict() for r in summary(df).collect()}
    assert approx["x"]["p50"] in (2.0, 3.0)


def test_iqr_bounds_exact(spark):
    from tabmend.operators import iqr_bounds

    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "v double")
    r = iqr_bounds(df, ["v"], rel_error=0).first()
    assert (r.q1, r.q3, r.iqr, r.lower, r.upper) == (2.0, 4.0, 2.0, -1.0, 7.0)


def test_quantiles_exact_and_approx_for_several_columns(spark):
    from tabmend.operators import quantiles

    df = spark.createDataFrame([(float(v), float(10 * v)) for v in (1, 2, 3, 4)] + [(None, 5.0)], "a double, b double")
    exact = {(r.column_name, r.q): r.value for r in quantiles(df, ["a", "b"], [0.25, 0.5], rel_error=0).collect()}
    assert exact == {("a", 0.25): 1.0, ("a", 0.5): 2.0, ("b", 0.25): 10.0, ("b", 0.5): 20.0}
    approx = {(r.column_name, r.q) for r in quantiles(df, ["a", "b"], [0.5]).collect()}
    assert approx == {("a", 0.5), ("b", 0.5)}


def test_preview_without_order_is_repeatable(spark):
    from tabmend.operators import preview

    df = spark.createDataFrame([(3, "c"), (1, None), (2, "b"), (1, "a")], "i int, s string")
    got = [tuple(r) for r in preview(df.repartition(3), n=3).collect()]
    assert got == [(1, 1, "a"), (2, 1, None), (3, 2, "b")]


def test_quartiles_of_few_groups_never_meet_by_group(spark):
    """With the automatic broadcast off, no join may still bring a whole group to one task."""
    df = spark.range(100).selectExpr("id % 2 as g", "cast(id as double) as v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_quantiles_disc(df, F.col("v"), {"q1": 0.25}, ["g"], few_groups=True)
        plan = found._jdf.queryExecution().executedPlan().toString()
        box = boxplot_stats(df, {"v": F.col("v")})
        box_plan = box._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan + box_plan and "percentile(" not in box_plan
    assert {r.g: r.q1 for r in found.collect()} == {0: 24.0, 1: 25.0}
