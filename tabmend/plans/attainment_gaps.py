"""Clean the attainment panel: numbers out of text, no impossible percentages, gaps between known years filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.functions.missing import column
from tabmend.functions.text import parse_decimal, strip_ws
from tabmend.operators.profile import missing_counts
from tabmend.plans.attainment import TABLE, TEXT, YEARS, attainment
from tabmend.plans.output import JobResult, finish_job, input_paths
from tabmend.plans.sqltext import parse_decimal as sql_decimal
from tabmend.plans.sqltext import q, strip_ws as sql_strip
from tabmend.session import run_folder

JOB = "attainment_gap_fill_job"


def _valid(value: Column) -> Column:
    """Whether a number can stand in its row: shares in percent lie between 0 and 100."""
    percent = F.coalesce(strip_ws(F.col("series_name")).endswith("(%)"), F.lit(False))
    return ~percent | value.between(0, 100)


def valid_years(df: DataFrame) -> DataFrame:
    """The panel with its year columns as numbers; text that is none and impossible percentages become NULL."""
    values = {y: parse_decimal(column(y)) for y in YEARS}
    return df.select(*TEXT, *[F.when(_valid(v), v).alias(y) for y, v in values.items()])


def interpolate_row(points: dict[float, Column]) -> Column:
    """An array with one value for each position of ``points``, in order, NULLs between two values filled.

    A filled value lies on the straight line between the nearest values before and
    after it. NULLs before the first or after the last value stay.
    """
    cells = F.array(*[F.struct(F.lit(float(at)).alias("at"), v.alias("value")) for at, v in sorted(points.items())])

    def fill(cells: Column, known: Column) -> Column:
        def value(cell: Column) -> Column:
            before = F.try_element_at(F.filter(known, lambda k: k["at"] < cell["at"]), F.lit(-1))
            after = F.try_element_at(F.filter(known, lambda k: k["at"] > cell["at"]), F.lit(1))
            share = (cell["at"] - before["at"]) / (after["at"] - before["at"])
            return F.coalesce(cell["value"], before["value"] + share * (after["value"] - before["value"]))

        return F.transform(cells, value)

    # The cells pass through an array of one element, so that they are built once and not for every gap.
    both = F.transform(F.array(cells), lambda c: F.struct(c.alias("cells"), F.filter(c, lambda k: k["value"].isNotNull()).alias("known")))
    return F.transform(both, lambda b: fill(b["cells"], b["known"]))[0]


def fill_gaps(valid: DataFrame) -> DataFrame:
    """The panel of ``valid_years`` with the gaps between known years filled, row by row, by calendar year."""
    filled = valid.select(*TEXT, interpolate_row({int(y[1:]): column(y) for y in YEARS}).alias("_filled"))
    return filled.select(*TEXT, *[F.col("_filled")[i].alias(y) for i, y in enumerate(YEARS)])


def rejected_percentages(df: DataFrame) -> DataFrame:
    """Every year cell with an impossible percentage: ``country_code, series_code, year, text``."""
    cells = F.inline(F.array(*[F.struct(F.lit(int(y[1:])).alias("year"), column(y).alias("text")) for y in YEARS]))
    return df.select("country_code", "series_code", "series_name", cells).where(~_valid(parse_decimal(F.col("text")))).drop("series_name")


def run_attainment_gap_fill(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Write the filled panel as one CSV file, the rejected percentages, and the gaps of each year before and after."""
    df = attainment(spark, folder)
    valid = valid_years(df)
    filled = fill_gaps(valid)
    before, after = (
        missing_counts(t.select(*YEARS), policy="null", count_name=name, with_type=False)
        for t, name in ((valid, "gaps_before"), (filled, "gaps_after"))
    )
    reports = {"gaps": before.join(after, "column_name"), "quarantine": rejected_percentages(df)}
    return finish_job(JOB, filled, reports, output, input_paths(folder, TABLE), single_file=True)


def attainment_gap_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """The attainment panel as numbers with the gaps between known years filled, written as one CSV file."""
    return run_attainment_gap_fill(spark, folder, f"{run_folder(spark, JOB)}/{JOB}").rows


def _cells_sql() -> str:
    percent = f"coalesce({sql_strip('series_name')}, '') LIKE '%(\\%)' ESCAPE '\\'"
    return ", ".join(
        f"{{'y': {y[1:]}, 'v': CASE WHEN NOT ({percent}) OR {sql_decimal(q(y))} BETWEEN 0 AND 100 THEN {sql_decimal(q(y))} END}}" for y in YEARS
    )


def _filled_sql(i: int, year: str) -> str:
    before, after = f"list_filter(known, lambda k: k.y < {year[1:]})[-1]", f"list_filter(known, lambda k: k.y > {year[1:]})[1]"
    share = f"({year[1:]} - {before}.y)::DOUBLE / ({after}.y - {before}.y)"
    return f"coalesce(cells[{i + 1}].v, {before}.v + {share} * ({after}.v - {before}.v)) AS {year}"


ATTAINMENT_GAP_FILL_SQL = f"""
WITH c AS (SELECT {", ".join(TEXT)}, [{_cells_sql()}] AS cells FROM attainment_panel),
     k AS (SELECT *, list_filter(cells, lambda k: k.v IS NOT NULL) AS known FROM c)
SELECT {", ".join(TEXT)}, {", ".join(_filled_sql(i, y) for i, y in enumerate(YEARS))} FROM k
"""
