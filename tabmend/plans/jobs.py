"""The seven cleaning jobs and a batch runner that runs them all.

Each job reads one table, writes side reports (profiles that never change the
data) and writes its cleaned rows as CSV, replacing the output folder. The
``run_*`` functions take explicit input and output locations; the functions
named after the jobs take ``(spark, folder)``, write into a fresh run folder
under the shared checkpoint root and return the rows they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.functions.missing import missing_per_row
from tabmend.operators.filters import require
from tabmend.operators.histogram import histogram
from tabmend.operators.models import fit_linear, impute_linear
from tabmend.operators.profile import (
    describe,
    describe_text,
    distinct_count,
    missing_counts,
    mode,
    row_count_audit,
    table_shape,
    top_values,
    value_counts,
)
from tabmend.operators.quantiles import approx_quantiles, boxplot_stats, iqr_fences
from tabmend.plans import attainment, cwur, expenditure, shanghai, times
from tabmend.plans.output import JobResult, finish_job
from tabmend.session import run_concurrently, run_folder
from tabmend.sources.csv import EXACT, read_csv, refuse_overlap
from tabmend.sources.tables import SCHEMAS, TABLES, read_table, table_path


def read_output(spark: SparkSession, job: str, output: str) -> DataFrame:
    """The rows that a job wrote, cell by cell as they were: ``\\N`` is NULL, ``""`` is empty text."""
    return read_csv(spark, output, SCHEMAS[OUTPUT_TABLE[job]], **EXACT)


# ---------------------------------------------------------------- the jobs


def run_times_subjects_filter(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Keep Times rows that state subjects_offered; profile blank cells before and after.

    The ratio column is deliberately not filled: a mode fill is computed for
    the profile only and discarded, so its NULLs survive into the output.
    """
    src = table_path(folder, "times_rankings")
    df = read_table(spark, folder, "times_rankings")
    kept = require(df, ["subjects_offered"], policy="null")
    reports = {
        "blank_counts": missing_counts(df, policy="null_or_empty", count_name="blank_count", with_type=False),
        "row_count_audit": row_count_audit(df, kept),
        "ratio_mode_not_applied": mode(df, times.RATIO),
    }
    return finish_job("times_subjects_filter_job", kept, reports, output, [src], single_file=False)


def run_cwur_broad_impact_fill(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Fill NULL broad_impact from a least-squares line on nine columns; write all rows."""
    src = table_path(folder, "cwur_rankings")
    df = read_table(spark, folder, "cwur_rankings")
    fit = fit_linear(df, cwur.TARGET, cwur.FEATURES, policy="null")
    filled = impute_linear(df, fit, policy="null")
    qs = approx_quantiles(df, F.col(cwur.TARGET), [0.25, 0.5, 0.75], rel_error=0.01)
    wide = qs.agg(*[F.max(F.when(F.col("q") == p, F.col("value"))).alias(n) for n, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
    iqr, lower, upper = iqr_fences(F.col("q1"), F.col("q3"))
    reports = {
        "null_counts": missing_counts(df, policy="null"),
        "shape": table_shape(df),
        "broad_impact_describe": describe(df, [cwur.TARGET]),
        "broad_impact_quartiles": wide.select("q1", "median", "q3", iqr.alias("iqr"), lower.alias("lower"), upper.alias("upper")),
        "broad_impact_histogram": histogram(df, {cwur.TARGET: F.col(cwur.TARGET)}, bins=10),
        "broad_impact_distinct_count": distinct_count(df, cwur.TARGET),
    }
    return finish_job("cwur_broad_impact_fill_job", filled, reports, output, [src], single_file=False)


def run_expenditure_panel_fill(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Fill single year gaps with per-year forest predictions; write the whole panel."""
    src = table_path(folder, "expenditure_panel")
    df = read_table(spark, folder, "expenditure_panel")
    filled = expenditure.forest_fill(df)
    gaps = missing_per_row(df, expenditure.YEARS, "null_or_nan")
    reports = {
        "null_counts": missing_counts(df, policy="null"),
        "row_patterns": df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(gaps == 0).cast("bigint").alias("complete_rows"),
            F.count_if(gaps == 1).cast("bigint").alias("one_gap_rows"),
        ),
        "y1995_holdout_rmse": expenditure.forest_holdout_rmse(df, "y1995", [y for y in expenditure.YEARS if y != "y1995"]),
    }
    return finish_job("expenditure_panel_fill_job", filled, reports, output, [src], single_file=False)


def run_attainment_profile(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Profile every year column read as a number; write the panel unchanged as one CSV file."""
    src = table_path(folder, "attainment_panel")
    df = read_table(spark, folder, "attainment_panel")
    numeric = attainment.years_to_double(df)
    reports = {
        "describe": describe(numeric, attainment.YEARS),
        "describe_text": describe_text(df, attainment.TEXT),
        "null_counts": missing_counts(numeric, policy="null"),
        "year_summary": attainment.year_summary(df),
        "year_histograms": histogram(*attainment.numeric_years(df), bins=20),
        "boxplot_stats": boxplot_stats(*attainment.numeric_years(df, attainment.BOXPLOT_YEARS)),
    }
    return finish_job("attainment_profile_job", df, reports, output, [src], single_file=True)


def run_school_country_profile(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Profile the school lookup (count, min, max, NULLs); write it unchanged as one CSV file."""
    src = table_path(folder, "school_country")
    df = read_table(spark, folder, "school_country")
    reports = {"describe": describe_text(df), "null_counts": missing_counts(df, policy="null")}
    return finish_job("school_country_profile_job", df, reports, output, [src], single_file=True)


def run_shanghai_award_mean_fill(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Drop rows lacking award or name, fill ns with the mean of the kept rows, write one CSV file."""
    src = table_path(folder, "shanghai_rankings")
    df = read_table(spark, folder, "shanghai_rankings")
    filled = shanghai.award_mean_fill(df)
    reports = {
        "describe_before": describe(df),
        "describe_text_before": describe_text(df),
        "null_counts_before": missing_counts(df, policy="null"),
        "describe_after": describe(filled),
        "describe_text_after": describe_text(filled),
        "null_counts_after": missing_counts(filled, policy="null"),
        "shape_after": table_shape(filled),
        "row_count_audit": row_count_audit(df, filled),
    }
    return finish_job("shanghai_award_mean_fill_job", filled, reports, output, [src], single_file=True)


def run_times_ratio_fallback_fill(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Fill NULL female_male_ratio with its mode, or "Not Available" when NULL is the top group."""
    src = table_path(folder, "times_rankings")
    df = read_table(spark, folder, "times_rankings")
    filled = times.times_ratio_fallback_fill(df)
    reports = {
        "describe": describe(df),
        "describe_text": describe_text(df),
        "null_counts": missing_counts(df, policy="null"),
        "ratio_value_counts": value_counts(df, times.RATIO),
        "ratio_top_values": top_values(df, times.RATIO, k=20),
        "row_count_audit": row_count_audit(df, filled),
    }
    return finish_job("times_ratio_fallback_fill_job", filled, reports, output, [src], single_file=True)


# Job name -> runner, in the order the batch runs them.
JOBS = {
    "times_subjects_filter_job": run_times_subjects_filter,
    "cwur_broad_impact_fill_job": run_cwur_broad_impact_fill,
    "expenditure_panel_fill_job": run_expenditure_panel_fill,
    "attainment_profile_job": run_attainment_profile,
    "school_country_profile_job": run_school_country_profile,
    "shanghai_award_mean_fill_job": run_shanghai_award_mean_fill,
    "times_ratio_fallback_fill_job": run_times_ratio_fallback_fill,
}

# Declared schema of each job's CSV output, used to read it back.
OUTPUT_TABLE = {
    "times_subjects_filter_job": "times_rankings",
    "cwur_broad_impact_fill_job": "cwur_rankings",
    "expenditure_panel_fill_job": "expenditure_panel",
    "attainment_profile_job": "attainment_panel",
    "school_country_profile_job": "school_country",
    "shanghai_award_mean_fill_job": "shanghai_rankings",
    "times_ratio_fallback_fill_job": "times_rankings",
}


def _run_into_fresh_folder(spark: SparkSession, folder: str, job: str) -> DataFrame:
    out = f"{run_folder(spark, job)}/{job}"
    return JOBS[job](spark, folder, out).rows


def times_subjects_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with subjects_offered, written as a CSV folder; returns the written rows."""
    return _run_into_fresh_folder(spark, folder, "times_subjects_filter_job")


def cwur_broad_impact_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """All CWUR rows with broad_impact filled by least squares, written as a CSV folder."""
    return _run_into_fresh_folder(spark, folder, "cwur_broad_impact_fill_job")


def expenditure_panel_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """The expenditure panel with single gaps forest-filled, written as a CSV folder."""
    return _run_into_fresh_folder(spark, folder, "expenditure_panel_fill_job")


def attainment_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """The attainment panel, profiled and written unchanged as one CSV file."""
    return _run_into_fresh_folder(spark, folder, "attainment_profile_job")


def school_country_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """The school lookup, profiled and written unchanged as one CSV file."""
    return _run_into_fresh_folder(spark, folder, "school_country_profile_job")


def shanghai_award_mean_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shanghai rows with award and name, ns mean-filled, written as one CSV file."""
    return _run_into_fresh_folder(spark, folder, "shanghai_award_mean_fill_job")


def times_ratio_fallback_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Times rows with female_male_ratio filled by mode or label, written as one CSV file."""
    return _run_into_fresh_folder(spark, folder, "times_ratio_fallback_fill_job")


# ---------------------------------------------------------------- the batch


def run_cleaning_batch(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Run all seven jobs from ``input_folder`` into ``output_folder/<job>``.

    Returns one row per job with the number of rows it wrote, counted by
    reading the written CSV back. Every output folder is replaced as a whole,
    so a rerun after a stop leaves each folder with exactly one complete result.
    An output folder equal to, inside, or containing the input folder is refused
    before anything is written.
    """
    refuse_overlap(spark, output_folder, [input_folder] + [table_path(input_folder, t) for t in TABLES])

    def run(job: str) -> tuple[str, int]:
        out = f"{output_folder.rstrip('/')}/{job}"
        return job, JOBS[job](spark, input_folder, out).rows.count()

    written = run_concurrently([lambda job=job: run(job) for job in JOBS])
    counts = dict(written)
    rows = F.array(*[F.struct(F.lit(j).alias("job"), F.lit(counts[j]).cast("bigint").alias("output_rows")) for j in JOBS])
    return spark.range(1).select(F.inline(rows))


def cleaning_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """All seven cleaning jobs into a fresh run folder; one row per job with its written row count."""
    return run_cleaning_batch(spark, folder, run_folder(spark, "cleaning_batch"))


# ---------------------------------------------------------------- expected-result SQL of the written rows

TIMES_SUBJECTS_FILTER_SQL = f"SELECT {times._ALL} FROM times_rankings WHERE subjects_offered IS NOT NULL"
SCHOOL_COUNTRY_PROFILE_SQL = "SELECT school_name, country FROM school_country"
ATTAINMENT_PROFILE_SQL = "SELECT " + ", ".join(f'"{c}"' for c in attainment.COLUMNS) + " FROM attainment_panel"
CLEANING_BATCH_RUN_SQL = """
SELECT 'times_subjects_filter_job' AS job, count(*)::BIGINT AS output_rows FROM times_rankings WHERE subjects_offered IS NOT NULL
UNION ALL SELECT 'cwur_broad_impact_fill_job', count(*)::BIGINT FROM cwur_rankings
UNION ALL SELECT 'expenditure_panel_fill_job', count(*)::BIGINT FROM expenditure_panel
UNION ALL SELECT 'attainment_profile_job', count(*)::BIGINT FROM attainment_panel
UNION ALL SELECT 'school_country_profile_job', count(*)::BIGINT FROM school_country
UNION ALL SELECT 'shanghai_award_mean_fill_job', count(*)::BIGINT FROM shanghai_rankings WHERE award IS NOT NULL AND university_name IS NOT NULL
UNION ALL SELECT 'times_ratio_fallback_fill_job', count(*)::BIGINT FROM times_rankings
"""
