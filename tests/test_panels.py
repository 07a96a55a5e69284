"""Ranks, panels, subjects and gaps: hand-made cases, side reports and plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabmend.operators.positions import with_position
from tabmend.plans import attainment_gaps, cwur_ranks, panels, score_spread, subjects
from tests.conftest import data_dir
from tests.test_plans import plan_of


def test_positions_in_groups(spark):
    rows = [("a", 3.0), ("a", 1.0), ("a", 2.0), (None, 5.0), (None, 4.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    found = with_position(df, [F.col("v")], "place", ["g"])
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [("a", 1.0, 1), ("a", 2.0, 2), ("a", 3.0, 3), (None, 4.0, 1), (None, 5.0, 2), ("b", None, 1)], key=repr
    )
    whole = with_position(spark.range(5000).repartition(7), [F.desc("id")])
    assert whole.where("position <> 5000 - id").count() == 0
    assert with_position(df.limit(0), [F.col("v")], "place", ["g"]).count() == 0


def test_rank_correction_has_no_window_over_a_year(spark, scratch):
    folder = data_dir("sf0.001")
    result = cwur_ranks.run_cwur_rank_correction(spark, folder, os.path.join(scratch, "ranks"))
    corrected = cwur_ranks.corrected_ranks(cwur_ranks.cwur(spark, folder))
    assert "Window" not in plan_of(corrected)
    changed = {r["year"]: r["institutions"] for r in spark.read.parquet(os.path.join(scratch, "ranks.reports", "changed_world_ranks")).collect()}
    rows = result.rows.where("world_rank <> corrected_world_rank").groupBy("year").count().collect()
    assert {r["year"]: r["count"] for r in rows} == {y: n for y, n in changed.items() if n}


def test_nan_scores_come_last(spark):
    # Made-up rows that differ in score, stated rank and name.
    rows = [("A", float("nan"), 1), ("B", 50.0, 3), ("C", 50.0, 2), ("D", 60.0, 9), ("E", 50.0, 3)]
    cols = {c: F.lit(1) for c in ("national_rank", "year")} | {"country": F.lit("X"), "loaded_at": F.current_timestamp()}
    df = spark.createDataFrame(rows, "institution string, score double, world_rank int").withColumns(cols)
    found = cwur_ranks.corrected_ranks(df).orderBy("corrected_world_rank").collect()
    assert [r["institution"] for r in found] == list("DCBEA")
    assert [r["corrected_national_rank"] for r in found] == [1, 2, 3, 4, 5]


def test_subjects_with_commas(spark):
    # Made-up subjects and universities.
    listed = ["Arts", " Arts, Design , Music", "Design", "Music", "", "Art"]
    offers = [
        ("X", "Arts,Design, Music ,Law"), ("The  x", "Law, Arts"), ("Y", "Design"), ("Y", None), ("Y", " "), (None, "Design"), (" ", "Law"),
    ]
    rows = spark.createDataFrame(offers, "university_name string, subjects_offered string").withColumn("year", F.lit(2020))
    found = subjects.subject_counts(rows, spark.createDataFrame([(s,) for s in listed], "subject string"))
    assert {r["subject"]: r["universities"] for r in found.collect()} == {"Arts": 1, "Arts, Design , Music": 1, "Design": 2, "Music": 1}
    plan = plan_of(subjects.times_subject_counts(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_gaps_are_filled_by_calendar_year(spark):
    df = spark.createDataFrame([(None, 10.0, None, None, 40.0, None), (None,) * 6], "a double, b double, c double, d double, e double, f double")
    points = dict(zip((1986, 1987, 1990, 1992, 1993, 1999), map(F.col, "abcdef")))
    first, second = (r[0] for r in df.select(attainment_gaps.interpolate_row(points)).collect())
    assert first == [None, 10.0, pytest.approx(25.0), pytest.approx(35.0), 40.0, None] and second == [None] * 6


def test_gap_fill_reports(spark, scratch):
    attainment_gaps.run_attainment_gap_fill(spark, data_dir("sf0.01"), os.path.join(scratch, "gaps"))
    gaps = spark.read.parquet(os.path.join(scratch, "gaps.reports", "gaps"))
    assert gaps.count() == 27 and gaps.where("gaps_after > gaps_before").count() == 0 < gaps.where("gaps_after < gaps_before").count()
    rejected = spark.read.parquet(os.path.join(scratch, "gaps.reports", "quarantine"))
    assert rejected.columns == ["country_code", "series_code", "year", "text"]
    assert rejected.count() > 0 == rejected.where("cast(trim(text) as double) between 0 and 100").count()


def test_panel_reports(spark, scratch):
    folder = data_dir("odd")
    panels.run_university_ranking_panel(spark, folder, os.path.join(scratch, "uni"))
    unusable = spark.read.parquet(os.path.join(scratch, "uni.reports", "unusable_rows")).collect()
    assert {r["source"] for r in unusable} == set(panels.RANKINGS) and sum(r["without_name"] for r in unusable) > 0
    panels.run_country_education_panel(spark, folder, os.path.join(scratch, "country"))
    unknown = spark.read.parquet(os.path.join(scratch, "country.reports", "unknown_countries"))
    spellings = {r["spelling"] for r in spark.read.parquet(f"{folder}/country_aliases.parquet").collect()}
    found = {(r["spelling"] or "").strip() for r in unknown.collect()}
    assert "Member Average" in found and not found & spellings


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_score_quartiles_lie_within_their_rank_error(spark, which):
    folder = data_dir(which)
    scores: dict[tuple, list[float]] = {}
    for r in score_spread.ranking_scores(spark, folder).collect():
        scores.setdefault((r["source"], r["year"]), []).append(r["score"])
    found = score_spread.ranking_score_boxplots(spark, folder).collect()
    assert {(r["source"], r["year"]) for r in found} == set(scores)
    for r in found:
        values = sorted(scores[r["source"], r["year"]])
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            places = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert places and places[0] - 0.01 * n - 1 <= q * n <= places[-1] + 0.01 * n + 1
        low, high = r["q1"] - 1.5 * (r["q3"] - r["q1"]), r["q3"] + 1.5 * (r["q3"] - r["q1"])
        inside = [v for v in values if low <= v <= high]
        assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (inside[0], inside[-1], n - len(inside))
