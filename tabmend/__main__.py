"""Command-line runner.

    python -m tabmend clean INPUT_FOLDER OUTPUT_FOLDER
        Run the seven cleaning jobs and print the rows each one wrote.

    python -m tabmend show MODULE.JOB INPUT_FOLDER [--rows N]
        Print the first rows of one job from ``tabmend.plans`` or
        ``tabmend.streaming`` (for example ``cwur.cwur_top3_per_country``).

Spark settings come from the usual places (spark-submit, spark-defaults);
jobs that write need ``spark.checkpoint.dir`` pointing at a shared folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tabmend.plans.jobs import run_cleaning_batch

MODULES = ("tabmend.plans", "tabmend.streaming")


def find_job(dotted: str):
    """Resolve ``module.function`` inside the job packages."""
    module_name, _, func = dotted.rpartition(".")
    for package in MODULES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, func):
            return getattr(module, func)
    raise SystemExit(f"unknown job {dotted!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tabmend", description="Profile, clean and repair ranking tables on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="run the seven cleaning jobs")
    clean.add_argument("input_folder")
    clean.add_argument("output_folder")
    show = sub.add_parser("show", help="print the first rows of one job")
    show.add_argument("job", help="module.function, e.g. cwur.cwur_top3_per_country")
    show.add_argument("input_folder")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tabmend").getOrCreate()
    if args.command == "clean":
        run_cleaning_batch(spark, args.input_folder, args.output_folder).show(truncate=False)
    else:
        find_job(args.job)(spark, args.input_folder).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
