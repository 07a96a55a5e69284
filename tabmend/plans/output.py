"""What every job that writes has in common: side reports, a replaced CSV folder, and the rows read back.

Reports are written as Parquet into ``<output>.reports/<name>``, next to (never
inside) the CSV output, so readers of the CSV folder see only data files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tabmend.session import run_concurrently
from tabmend.sources.csv import EXACT, read_csv, refuse_overlap, write_csv
from tabmend.sources.tables import table_path


@dataclass
class JobResult:
    """What one job wrote: its name, CSV folder, rows and side reports."""

    job: str
    output: str
    rows: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def input_paths(folder: str, *tables: str) -> list[str]:
    return [table_path(folder, t) for t in tables]


def finish_job(
    job: str, rows: DataFrame, reports: dict[str, DataFrame], output: str, inputs: list[str], single_file: bool = False
) -> JobResult:
    """Write the reports and the rows, replacing earlier ones, and return the rows as the files hold them."""
    refuse_overlap(rows.sparkSession, output, inputs)
    tasks: list[Callable[[], object]] = [
        (lambda rep=rep, name=name: rep.write.mode("overwrite").parquet(f"{output}.reports/{name}"))
        for name, rep in reports.items()
    ]
    tasks.append(lambda: write_csv(rows, output, single_file=single_file, input_paths=inputs, **EXACT))
    run_concurrently(tasks)
    return JobResult(job, output, read_csv(rows.sparkSession, output, rows.schema, **EXACT), reports)
