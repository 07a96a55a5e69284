"""Keyed splits, feature arrays and forest fills of a wide panel."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tabmend.operators import feature_array, keyed_bucket
from tabmend.plans import expenditure


def test_keyed_bucket_matches_md5_rule(spark):
    keys = ["Uni A|2020", "Université B|2019", "", "x" * 300]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(keyed_bucket(F.col("k"))).collect()]
    want = [int(hashlib.md5(("42|" + k).encode()).hexdigest()[:8], 16) % 100 for k in keys]
    assert got == want


def test_feature_array_order(spark):
    df = spark.createDataFrame([(1, 2.5, 3)], "a int, b double, c int")
    assert df.select(feature_array(["c", "a", "b"])).first()[0] == [3.0, 1.0, 2.5]


def correlated_panel(spark, seed: int = 3):
    """A made-up panel: each year is a row level plus small noise; regions repeat."""
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        level = rng.uniform(0.5, 6.0)
        vals = [level + rng.gauss(0, 0.05) for _ in expenditure.YEARS]
        rows.append([f"r{i % 7}", "Public Institutions ", "Public"] + vals)
    # one-gap rows in two different years, a NaN gap, two-gap rows and an all-missing row
    rows.append(["r1", "Public Institutions ", "Public", None, 2.0, 2.1, 2.0, 1.9, 2.0])
    rows.append(["r1", "Public Institutions ", "Public", None, 2.0, 2.1, 2.0, 1.9, 2.0])
    rows.append(["r2", "Public Institutions ", "Public", 4.0, 4.1, 4.0, 3.9, float("nan"), 4.0])
    rows.append(["r3", "Public Institutions ", "Public", None, None, 3.0, 3.0, 3.0, 3.0])
    rows.append(["r4", "Public Institutions ", "Total", None, None, None, None, None, None])
    schema = "country string, institute_type string, direct_expenditure_type string, " + ", ".join(f"{y} double" for y in expenditure.YEARS)
    return spark.createDataFrame(rows, schema), rows


def test_forest_fill_changes_only_single_gaps(spark):
    df, rows = correlated_panel(spark)
    out = expenditure.forest_fill(df).collect()
    assert len(out) == len(rows)
    filled = out[-5:]
    assert filled[0].y1995 is not None and filled[0].y1995 == filled[1].y1995
    assert 1.0 < filled[0].y1995 < 3.5
    assert filled[2].y2010 is not None and 2.5 < filled[2].y2010 < 5.5
    assert filled[3].y1995 is None and filled[3].y2000 is None
    assert all(getattr(filled[4], y) is None for y in expenditure.YEARS)
    train = [r for r in rows[:400]]
    lo = min(r[3] for r in train)
    hi = max(r[3] for r in train)
    assert lo <= filled[0].y1995 <= hi
    for got, want in zip(out[:400], rows[:400]):
        assert list(got) == want


def test_forest_holdout_beats_constant(spark):
    df, _ = correlated_panel(spark)
    r = expenditure.forest_holdout_rmse(df, "y1995", expenditure.YEARS[1:]).first()
    assert r.n_train + r.n_test == 400
    assert 0 < r.n_test < 200
    complete = [x for x in df.collect()[:400]]
    mean = sum(x.y1995 for x in complete) / len(complete)
    sd = (sum((x.y1995 - mean) ** 2 for x in complete) / len(complete)) ** 0.5
    assert 0 <= r.rmse < sd


def test_impute_forest_on_named_columns(spark):
    from tabmend.operators import impute_forest

    df, rows = correlated_panel(spark)
    out = impute_forest(df, "y1995", ["y2000", "y2005", "y2009", "y2010", "y2011"]).collect()
    assert len(out) == len(rows)
    assert out[-5].y1995 is not None and out[-2].y1995 is None and out[-1].y1995 is None


def test_split_is_repeatable_and_complete(spark):
    from tabmend.operators import split

    df = spark.range(5000).selectExpr("id", "cast(id % 97 AS string) AS k")
    train, test = split(df, (0.8, 0.2), seed=42)
    assert train.count() + test.count() == 5000
    assert 0.75 < train.count() / 5000 < 0.85
    again = split(df.repartition(7), (0.8, 0.2), seed=42)[1]
    assert sorted(r.id for r in test.collect()) == sorted(r.id for r in again.collect())
    by_key = split(df, (0.5, 0.5), keys=["k"])
    left = {r.k for r in by_key[0].select("k").distinct().collect()}
    right = {r.k for r in by_key[1].select("k").distinct().collect()}
    assert not left & right and len(left | right) == 97
