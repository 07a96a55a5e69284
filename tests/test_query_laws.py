"""Queries without an exact SQL answer, checked against brute force or their stated laws."""

from __future__ import annotations

import numpy as np
import pytest

from tabmend.plans import attainment, cwur, expenditure, shanghai
from tests.compare import duck


def _values(folder: str, sql: str) -> list:
    return [r[0] for r in duck(folder).sql(sql).fetchall()]


def _within_rank(value: float, ordered: list[float], q: float, eps: float = 0.01) -> bool:
    n = len(ordered)
    below = np.searchsorted(ordered, value, side="left")
    at_or_below = np.searchsorted(ordered, value, side="right")
    return value in set(ordered) and below - eps * n <= q * n <= at_or_below + eps * n


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_broad_impact_quantiles_and_fences(spark, which):
    from tests.conftest import data_dir

    folder = data_dir(which)
    ordered = sorted(_values(folder, "SELECT broad_impact FROM cwur_rankings WHERE broad_impact IS NOT NULL"))
    got = {r.q: r.value for r in cwur.cwur_broad_impact_quantiles(spark, folder).collect()}
    assert set(got) == {0.25, 0.5, 0.75}
    for q, v in got.items():
        assert _within_rank(v, ordered, q)
    f = cwur.cwur_broad_impact_iqr_fences(spark, folder).first()
    assert _within_rank(f.q1, ordered, 0.25) and _within_rank(f.q3, ordered, 0.75)
    assert f.iqr == f.q3 - f.q1 and f.lower == f.q1 - 1.5 * f.iqr and f.upper == f.q3 + 1.5 * f.iqr


def test_score_quantiles_by_year(spark, sf001):
    rows = cwur.cwur_score_approx_quantiles_by_year(spark, sf001).collect()
    scores = {}
    for year, score in duck(sf001).sql("SELECT year, score FROM cwur_rankings WHERE score IS NOT NULL").fetchall():
        scores.setdefault(year, []).append(score)
    assert {r.year for r in rows} == set(scores)
    for r in rows:
        ordered = sorted(scores[r.year])
        assert r.n == len(ordered)
        assert _within_rank(r.p50, ordered, 0.5) and _within_rank(r.p90, ordered, 0.9)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).sql("SELECT country, count(DISTINCT institution) FROM cwur_rankings GROUP BY 1").fetchall())
    got = {r.country: r.approx_institutions for r in cwur.cwur_approx_distinct_institutions_by_country(spark, sf001).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_year_summary_exact_parts_and_quartiles(spark, sf001):
    rows = {r.column_name: r for r in attainment.attainment_year_summary(spark, sf001).collect()}
    long = duck(sf001).sql(attainment.ATTAINMENT_YEARS_TO_DOUBLE_SQL)
    data = long.fetchall()
    cols = long.columns
    for i, y in enumerate(cols[4:], start=4):
        vals = sorted(r[i] for r in data if r[i] is not None)
        r = rows[y]
        assert r.n == len(vals)
        if vals:
            assert r.min == vals[0] and r.max == vals[-1]
            assert r.mean == pytest.approx(np.mean(vals), rel=1e-9)
            for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
                assert _within_rank(v, vals, q)


def _ols(folder: str, target: str, features: list[str], table: str, nan_free: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cond = " AND ".join(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if nan_free else "") for c in [target] + features)
    data = np.array(duck(folder).sql(f"SELECT {', '.join(features)}, {target} FROM {table} WHERE {cond}").fetchall(), dtype=float)
    x = np.column_stack([np.ones(len(data)), data[:, :-1]])
    beta, *_ = np.linalg.lstsq(x, data[:, -1], rcond=None)
    return beta, x, data[:, -1]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_linear_coefficients_match_least_squares(spark, which):
    from tests.conftest import data_dir

    sf001 = data_dir(which)
    beta, x, y = _ols(sf001, "broad_impact", cwur.FEATURES, "cwur_rankings")
    got = {r.term: r.coefficient for r in cwur.cwur_linear_coefficients(spark, sf001).collect()}
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    for name, b in zip(cwur.FEATURES, beta[1:]):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-9)
    resid = y - x @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert got["r2"] == pytest.approx(r2, rel=1e-6)
    assert got["n"] == len(y)


def test_linear_scores_and_holdout(spark, sf001):
    beta, _, _ = _ols(sf001, "broad_impact", cwur.FEATURES, "cwur_rankings")
    scored = cwur.cwur_linear_scores(spark, sf001)
    assert scored.count() == 16000
    r = scored.where("prediction IS NOT NULL").first()
    want = beta[0] + sum(b * getattr(r, c) for c, b in zip(cwur.FEATURES, beta[1:]))
    assert r.prediction == pytest.approx(want, rel=1e-6)
    h = cwur.cwur_linear_holdout_rmse(spark, sf001).first()
    con = duck(sf001)
    buckets = con.sql(cwur.CWUR_KEYED_SPLIT_SQL).fetchall()
    assert h.n_train + h.n_test == len(_ols(sf001, "broad_impact", cwur.FEATURES, "cwur_rankings")[2])
    assert h.n_test > 0 and h.rmse > 0 and len(buckets) == 16000


def test_total_score_fill_matches_least_squares(spark, sf001):
    beta, _, _ = _ols(sf001, "total_score", shanghai.SCORE_FEATURES, "shanghai_rankings", nan_free=True)
    out = shanghai.shanghai_total_score_linear_fill(spark, sf001)
    assert out.count() == 6000
    filled = out.where("world_rank NOT IN ('1','2','3') AND total_score IS NOT NULL").collect()
    original = {tuple(r) for r in duck(sf001).sql("SELECT * FROM shanghai_rankings WHERE total_score IS NOT NULL").fetchall()}
    new = [r for r in filled if tuple(r) not in original]
    assert new, "some scores should be filled"
    r = new[0]
    want = beta[0] + sum(b * getattr(r, c) for c, b in zip(shanghai.SCORE_FEATURES, beta[1:]))
    assert r.total_score == pytest.approx(want, rel=1e-6)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_expenditure_forest_fill_laws(spark, which):
    from tests.conftest import data_dir

    sf001 = data_dir(which)
    out = expenditure.expenditure_forest_fill_1995(spark, sf001).collect()
    src = duck(sf001).sql("SELECT * FROM expenditure_panel").fetchall()
    assert len(out) == len(src)
    lo, hi = duck(sf001).sql(
        "SELECT min(y1995), max(y1995) FROM expenditure_panel WHERE "
        + " AND ".join(f"{y} IS NOT NULL AND NOT isnan({y})" for y in expenditure.YEARS)
    ).fetchall()[0]
    one_gap_1995 = duck(sf001).sql(
        "SELECT count(*) FROM expenditure_panel WHERE (y1995 IS NULL OR isnan(y1995)) AND "
        + " AND ".join(f"{y} IS NOT NULL AND NOT isnan({y})" for y in expenditure.YEARS[1:])
    ).fetchall()[0][0]
    filled = [r for r in out if r.y1995 is not None and r.y1995 == r.y1995]
    original = sum(1 for r in src if r[3] is not None and r[3] == r[3])
    assert len(filled) - original == one_gap_1995
    assert all(lo <= r.y1995 <= hi for r in filled)


def test_panel_fill_job_fills_every_single_gap(spark, sf001):
    from tabmend.plans import jobs

    out = jobs.expenditure_panel_fill_job(spark, sf001)
    assert out.count() == 1500
    assert expenditure.label_missing_column(out, expenditure.YEARS).count() == 0


def test_expenditure_holdout_rmse_laws(spark, sf001):
    r = expenditure.expenditure_forest_holdout_rmse(spark, sf001).first()
    complete = duck(sf001).sql(
        "SELECT count(*) FROM expenditure_panel WHERE " + " AND ".join(f"{y} IS NOT NULL AND NOT isnan({y})" for y in expenditure.YEARS)
    ).fetchall()[0][0]
    assert r.n_train + r.n_test == complete
    assert r.rmse >= 0
