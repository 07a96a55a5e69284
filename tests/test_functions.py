"""Column expressions: missing-value tests, text parsing and name keys."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabmend.functions import is_missing, missing_per_row, normalize_name, parse_decimal
from tabmend.plans.crosstable import parse_rank
from tabmend.plans.times import count_with_commas, percent_value, ratio_share

MIXED_SCHEMA = "id long, s string, i int, x double"
MIXED_ROWS = [
    (1, None, None, None),
    (2, "", 0, float("nan")),
    (3, " ", 5, 1.5),
    (4, "abc", None, -0.0),
]


def test_missing_policies_are_type_aware(spark):
    df = spark.createDataFrame(MIXED_ROWS, MIXED_SCHEMA)
    got = {
        policy: df.select(*[F.sum(is_missing(df, c, policy).cast("int")).alias(c) for c in df.columns]).first().asDict()
        for policy in ("null", "null_or_empty", "null_or_nan", "any")
    }
    assert got["null"] == {"id": 0, "s": 1, "i": 2, "x": 1}
    assert got["null_or_empty"] == {"id": 0, "s": 2, "i": 2, "x": 1}
    assert got["null_or_nan"] == {"id": 0, "s": 1, "i": 2, "x": 2}
    assert got["any"] == {"id": 0, "s": 2, "i": 2, "x": 2}


def test_missing_per_row_counts_cells(spark):
    df = spark.createDataFrame(MIXED_ROWS, MIXED_SCHEMA)
    counts = [r[0] for r in df.orderBy("id").select(missing_per_row(df, None, "any")).collect()]
    assert counts == [3, 2, 0, 1]


def test_parse_decimal(spark):
    texts = ["41.45", " 7 ", "-3.5", "+2", "..", "", " n/a", None, "1e5", "NaN", "5.", ".5", "1,000", "\t12.0\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert got == [41.45, 7.0, -3.5, 2.0, None, None, None, None, None, None, None, None, None, 12.0]


def test_normalize_name(spark):
    names = ["The  University of X ", "university of x", "THE UNIVERSITY OF X", "Theology College", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalize_name(F.col("n"))).collect()]
    assert got == ["university of x", "university of x", "university of x", "theology college", None]


def test_parse_rank_forms(spark):
    ranks = ["12", "=12", "201-225", "1001+", " 7 ", "abc", "", None, "=", "5-"]
    df = spark.createDataFrame([(r,) for r in ranks], "r string")
    low, high, tied = parse_rank(F.col("r"))
    got = [tuple(r) for r in df.select(low, high, tied).collect()]
    assert got == [
        (12, 12, False),
        (12, 12, True),
        (201, 225, False),
        (1001, None, False),
        (7, 7, False),
        (None, None, False),
        (None, None, False),
        (None, None, False),
        (None, None, False),
        (None, None, False),
    ]


def test_printed_numbers(spark):
    rows = [("20,152", "25%", "33 : 67"), ("1,2", "x%", "0 : 0"), (" 900 ", " 7.5 % ", "40:60"), ("-", "-", "-"), (None, None, None)]
    df = spark.createDataFrame(rows, "n string, p string, r string")
    got = [tuple(r) for r in df.select(count_with_commas(F.col("n")), percent_value(F.col("p")), ratio_share(F.col("r"))).collect()]
    assert got[0][0] == 20152 and got[0][1] == 25.0 and math.isclose(got[0][2], 0.33)
    assert got[1] == (None, None, None)
    assert got[2][0] == 900 and got[2][1] == 7.5 and math.isclose(got[2][2], 0.4)
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, None)
