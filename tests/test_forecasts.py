"""Joint gap fills, score forecasts, near names, the directory and rank correlations."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmend.operators.joint import fit_joint
from tabmend.operators.near_text import near_texts, shared_keys
from tabmend.operators.positions import with_central_place
from tabmend.plans import cwur_joint, directory, indicators, score_forecast
from tabmend.plans.cwur import FEATURES, TARGET
from tests.conftest import data_dir


def assert_on_lines(before: np.ndarray, after: np.ndarray) -> None:
    """Every filled cell lies on its column's least-squares line through the other columns."""
    assert not np.isnan(after).any() and (after == before)[~np.isnan(before)].all()
    for i in range(after.shape[1]):
        gap = np.isnan(before[:, i])
        others = np.delete(after, i, 1)
        others = np.column_stack([np.ones(len(after)), others - others.mean(0)])
        line = np.linalg.lstsq(others[~gap], after[~gap, i], rcond=None)[0]
        assert np.abs(others @ line - after[:, i])[gap].max(initial=0) < 1e-5


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_joint_fill_of_rankings(spark, which, scratch):
    columns, order = [*FEATURES, TARGET], ["institution", "year", "loaded_at"]
    source = spark.read.parquet(os.path.join(data_dir(which), "cwur_rankings.parquet"))
    result = cwur_joint.run_cwur_joint_gap_fill(spark, data_dir(which), os.path.join(scratch, "joint"))
    assert result.rows.columns == source.columns
    before, after = (df.orderBy(*order).select(*columns).toPandas().to_numpy(float) for df in (source, result.rows))
    assert_on_lines(before, after)
    assert spark.read.parquet(os.path.join(scratch, "joint.reports", "rounds")).first()["rounds"] > 1


def test_joint_fill_of_rows_with_several_gaps(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 1)) * 5 + rng.normal(size=(300, 4)) + [0, 100, 2000, 3]
    x[:, 3] = 7  # a column that never varies
    x[:, :2][rng.random((300, 2)) < 0.3] = np.nan
    df = spark.createDataFrame([(*map(float, r), "same") for r in x], "a double, b double, `c.d` double, e double, note string")
    filled = fit_joint(df, ["a", "b"], ["c.d", "e"]).fill(df)
    assert filled.columns == df.columns
    assert_on_lines(x, filled.drop("note").toPandas().to_numpy(float))
    with pytest.raises(ValueError, match="no value"):
        fit_joint(df.withColumn("a", F.lit(None).cast("double")), ["a", "b"], ["e"])
    with pytest.raises(ValueError, match="has gaps"):
        fit_joint(df, ["a"], ["b"])
    none = df.limit(0)
    assert fit_joint(none, ["a"], ["b"]).fill(none).count() == 0


def test_forecast_is_as_good_as_simple_guesses(spark, scratch):
    output = os.path.join(scratch, "forecast")
    rows = score_forecast.run_cwur_score_forecast(spark, data_dir("sf0.01"), output).rows
    errors = spark.read.parquet(f"{output}.reports/errors").first()
    assert errors["forecast"] <= 1.05 * min(errors["previous_score"], errors["mean_of_earlier_scores"])
    assert {r["year"] for r in rows.select("year").distinct().collect()} == {errors["year"], errors["year"] + 1}
    assert rows.where("forecast IS NULL OR previous_score IS NULL").count() == 0


def test_forecast_looks_at_earlier_years_only(spark):
    # Made-up scores: B has none in the newest year, C none before it; one score was revised, one is NaN.
    rows = [("A", y, 50.0 + y % 3, 1) for y in range(2001, 2006)] + [("B", y, 30.0 + y % 2, 1) for y in range(2001, 2005)]
    rows += [("C", 2005, 80.0, 1), ("A", 2003, 99.0, 0), ("A", 2004, 50.0, 1), ("D", 2004, float("nan"), 1)]

    def run(newest: float) -> dict:
        df = spark.createDataFrame([(i, y, newest if y == 2005 else s, n) for i, y, s, n in rows], "institution string, year int, score double, n int")
        found = score_forecast.score_histories(df.withColumn("loaded_at", F.timestamp_seconds("n")))
        return {(r["institution"], r["year"]): r for y in (2005, 2006) for r in score_forecast.forecast(found, y).collect()}

    low, high = run(10.0), run(90.0)
    assert set(low) == {("A", 2005), ("B", 2005), ("A", 2006), ("B", 2006), ("C", 2006)}
    assert low["A", 2005]["forecast"] == pytest.approx(high["A", 2005]["forecast"])
    assert low["A", 2006]["previous_score"] == 10.0 and low["B", 2005]["score"] is None


def test_near_texts_are_all_found(spark):
    rng = random.Random(1)
    lengths = (0, 1, 2, 3, 5, 30, 117, 118, 119, 120, 121, 122, 123, 300)
    texts = {"".join(rng.choice("abé你") for _ in range(n)) for n in lengths for _ in range(5)}

    def changed(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            i = rng.randint(0, len(text))
            text = text[:i] + rng.choice(["", "a", "你"]) + text[i + rng.randint(0, 1) :]
        return text

    left = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    right = spark.createDataFrame([(t,) for t in {changed(t) for t in texts for _ in range(5)}], "text string")
    every = left.crossJoin(right.select(F.col("text").alias("other"))).withColumn("distance", F.levenshtein("text", "other"))
    found = [tuple(r) for r in near_texts(left, right).collect()]
    assert sorted(found) == sorted(tuple(r) for r in every.where("distance <= 2").collect()) and len(found) > 100


def test_near_text_keys_grow_with_the_length_only():
    text = "the quick brown fox jumps over the lazy dog, university of öst " * 2
    for n in (0, 1, 30, 60, 120):
        left, right = shared_keys(text[:n], 0), shared_keys(text[: n + 2], 1)
        assert max(len(left), len(right) - 2) <= n + 164 and set(left) & set(right)


def test_name_suggestions(spark, scratch):
    # Made-up universities.
    schools = [("Nordal University", "X"), ("The Nordan University", "X"), ("Univ of Öst", "X"), (" ", "X")]
    ranked = ["Nordal  University", "NORDAQ University", "univ of ost", "Univ of Osten", None, "", "Sudal College"]
    spark.createDataFrame(schools, "school_name string, country string").write.parquet(os.path.join(scratch, "school_country.parquet"))
    for table, name in directory.NAMES.items():
        if table != directory.LOOKUP:
            spark.createDataFrame([(r,) for r in ranked], f"{name} string").write.parquet(os.path.join(scratch, f"{table}.parquet"))
    found = directory.university_name_suggestions(spark, scratch).collect()
    assert sorted(map(tuple, found)) == [("nordaq university", "Nordal University", 1), ("univ of ost", "Univ of Öst", 1)]


def test_directory_reports(spark, scratch):
    rows = directory.run_university_directory(spark, data_dir("odd"), os.path.join(scratch, "directory")).rows
    several = spark.read.parquet(os.path.join(scratch, "directory.reports", "several_countries"))
    assert several.count() == rows.where("stated_countries > 1").count()
    unknown = spark.read.parquet(os.path.join(scratch, "directory.reports", "unknown_countries"))
    assert unknown.columns == ["table_name", "spelling", "row_count"]


def test_rank_correlation_with_ties(spark):
    rows = [("x", 1.0, 10.0), ("x", 2.0, 100.0), ("x", 2.0, 100.0), ("x", 3.0, 1000.0), ("y", 1.0, 5.0), ("y", 1.0, 6.0), ("z", 1.0, 2.0), ("z", 2.0, 1.0)]
    found = indicators.rank_correlations(spark.createDataFrame(rows, "g string, value double, score double"), ["g"])
    assert {r["g"]: (r["n"], r["correlation"]) for r in found.collect()} == {"x": (4, pytest.approx(1.0)), "y": (2, None), "z": (2, pytest.approx(-1.0))}


def test_central_places_of_repeated_values(spark):
    counts = {(g, float(v)): 1 + (v * 7) % 5 for g in "ab" for v in range(-40, 40)} | {("c", 1.0): 9}
    df = spark.createDataFrame([(g, v, n) for (g, v), n in counts.items()], "g string, value double, n bigint")
    found = {(r["g"], r["value"]): r["at"] for r in with_central_place(df, "value", "at", ["g"]).collect()}
    expected = {}
    for g in "abc":
        values = sorted(v for (h, v), n in counts.items() if h == g for _ in range(n))
        for v in set(values):
            places = [i for i, w in enumerate(values) if w == v]
            expected[g, v] = sum(places) / len(places) - (len(values) - 1) / 2
    assert found == pytest.approx(expected)


def test_rank_correlation_sorts_distinct_values_only(spark, monkeypatch):
    sorted_rows = []

    def count(counts, *args):
        sorted_rows.append(counts.count())
        return with_central_place(counts, *args)

    monkeypatch.setattr(indicators, "with_central_place", count)
    rows = spark.range(5000).selectExpr("'x' AS g", "double(id % 20) AS value", "double(id % 10) AS score")
    found = indicators.rank_correlations(rows, ["g"]).first()
    assert sorted_rows == [20, 10] and found["n"] == 5000 and 0 < found["correlation"] < 1
