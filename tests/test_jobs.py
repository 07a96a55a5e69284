"""The cleaning jobs and the batch runner."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from tabmend.plans import jobs
from tabmend.sources import read_table
from tests.conftest import data_dir


def _expected_counts(folder: str) -> dict[str, int]:
    def n(sql: str) -> int:
        return duckdb.sql(sql).fetchall()[0][0]

    t = f"'{folder}/times_rankings.parquet'"
    return {
        "times_subjects_filter_job": n(f"SELECT count(*) FROM {t} WHERE subjects_offered IS NOT NULL"),
        "cwur_broad_impact_fill_job": n(f"SELECT count(*) FROM '{folder}/cwur_rankings.parquet'"),
        "expenditure_panel_fill_job": n(f"SELECT count(*) FROM '{folder}/expenditure_panel.parquet'"),
        "attainment_profile_job": n(f"SELECT count(*) FROM '{folder}/attainment_panel.parquet'"),
        "school_country_profile_job": n(f"SELECT count(*) FROM '{folder}/school_country.parquet'"),
        "shanghai_award_mean_fill_job": n(
            f"SELECT count(*) FROM '{folder}/shanghai_rankings.parquet' WHERE award IS NOT NULL AND university_name IS NOT NULL"
        ),
        "times_ratio_fallback_fill_job": n(f"SELECT count(*) FROM {t}"),
    }


def test_batch_writes_every_job_and_reruns_cleanly(spark, scratch):
    folder = data_dir("odd")
    out = os.path.join(scratch, "cleaned")
    want = _expected_counts(folder)
    first = {r.job: r.output_rows for r in jobs.run_cleaning_batch(spark, folder, out).collect()}
    assert first == want
    files_before = {j: sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, j, "part-*"))) for j in want}
    second = {r.job: r.output_rows for r in jobs.run_cleaning_batch(spark, folder, out).collect()}
    assert second == want
    for job in want:
        files = glob.glob(os.path.join(out, job, "part-*"))
        assert len(files) == len(files_before[job])
        assert os.path.exists(os.path.join(out, job, "_SUCCESS"))
    for job in ("attainment_profile_job", "school_country_profile_job", "shanghai_award_mean_fill_job", "times_ratio_fallback_fill_job"):
        assert len(glob.glob(os.path.join(out, job, "part-*"))) == 1
    assert os.path.isdir(os.path.join(out, "cwur_broad_impact_fill_job.reports", "broad_impact_histogram"))


def test_batch_refuses_to_write_inside_input(spark):
    folder = data_dir("odd")
    with pytest.raises(ValueError):
        jobs.run_cleaning_batch(spark, folder, os.path.join(folder, "cleaned"))


def test_fill_jobs_keep_rows_and_fill_gaps(spark, sf001):
    filled = jobs.cwur_broad_impact_fill_job(spark, sf001)
    assert filled.count() == 16000
    left = filled.where("broad_impact IS NULL").collect()
    assert all(any(getattr(r, c) is None for c in ("alumni_employment", "patents", "citations")) for r in left)
    ratio = jobs.times_ratio_fallback_fill_job(spark, sf001)
    assert ratio.where("female_male_ratio IS NULL").count() == 0
    assert ratio.where("female_male_ratio = 'Not Available'").count() > 0


def test_validation_writes_clean_and_quarantine_tables(spark, scratch):
    from tabmend.plans import times

    folder = data_dir("odd")
    df = times.times(spark, folder)
    tagged = times.run_validation(df, scratch)
    clean = spark.read.parquet(os.path.join(scratch, "clean"))
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    counts = {r.rule: r.row_count for r in spark.read.parquet(os.path.join(scratch, "rule_counts")).collect()}
    total = df.count()
    assert clean.count() + quarantine.count() == total == tagged.count()
    assert clean.columns == df.columns and "rule" in quarantine.columns
    assert counts.get(None, 0) == clean.count()
    assert set(counts) - {None} <= set(times.RULES)
    assert quarantine.where("rule IS NULL").count() == 0


@pytest.mark.parametrize("job", ["attainment_profile_job", "school_country_profile_job", "times_subjects_filter_job"])
def test_written_files_hold_every_cell_unchanged(spark, scratch, job):
    """Padded text, empty text and NULL come back from the file as they went in."""
    folder = data_dir("odd")
    jobs.JOBS[job](spark, folder, os.path.join(scratch, job))
    source = read_table(spark, folder, jobs.OUTPUT_TABLE[job])
    if job == "times_subjects_filter_job":
        source = source.where("subjects_offered IS NOT NULL")
    written = jobs.read_output(spark, job, os.path.join(scratch, job))
    assert sorted(map(repr, written.collect())) == sorted(map(repr, source.select(*written.columns).collect()))
