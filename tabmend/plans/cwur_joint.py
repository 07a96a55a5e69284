"""Fill all gaps in the numeric columns of the CWUR rankings, also in rows that lack several values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabmend.operators.joint import fit_joint
from tabmend.operators.profile import missing_counts
from tabmend.plans.cwur import FEATURES, TABLE, TARGET, cwur
from tabmend.plans.output import JobResult, finish_job, input_paths
from tabmend.session import run_folder

JOB = "cwur_joint_gap_fill_job"
# Columns of the published tables that can lack values; the other columns of the model never do.
GAPPY = ["alumni_employment", "citations", "patents", "broad_impact", "score"]


def run_cwur_joint_gap_fill(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Write all rows with their gaps filled as a CSV folder; report the gaps before and the rounds needed."""
    df = cwur(spark, folder)
    fit = fit_joint(df, GAPPY, [c for c in [*FEATURES, TARGET] if c not in GAPPY])
    reports = {
        "gaps": missing_counts(df.select(*GAPPY), policy="null_or_nan"),
        "rounds": spark.range(1).selectExpr(f"{fit.rounds} AS rounds"),
    }
    return finish_job(JOB, fit.fill(df), reports, output, input_paths(folder, TABLE))


def cwur_joint_gap_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every CWUR row, with five columns as double and all their gaps filled by lines that fit each other."""
    return run_cwur_joint_gap_fill(spark, folder, f"{run_folder(spark, JOB)}/{JOB}").rows
