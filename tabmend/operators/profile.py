"""Profiles: shapes, missing-cell counts, descriptive statistics, value counts.

Every profile is computed by a single aggregate over all requested columns (one
scan, partial aggregation on the map side, one tiny shuffle) and is returned as
a typed long table with one row per column (``stack``), so reports of wide
tables stay narrow and the number of jobs does not grow with the number of
columns. The wide aggregates are written as SQL expressions, one per
aggregate, which keeps plan construction fast for tables with hundreds of
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabmend.functions.missing import column, is_float, is_text, missing_sql, quote, sql_literal


def _long(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into rows, one struct per output row."""
    return one_row.select(F.inline(F.array(*structs)))


def _stack(one_row: DataFrame, rows: list[list[str]], names: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate: each inner list holds one output row's SQL expressions."""
    args = ", ".join(e for row in rows for e in row)
    return one_row.selectExpr(f"stack({len(rows)}, {args}) AS ({', '.join(quote(n) for n in names)})")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def table_shape(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row: row_count and column_count (optionally tagged with table_name)."""
    cols = [F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count")]
    if table_name is not None:
        cols.insert(0, F.lit(table_name).alias("table_name"))
    return df.agg(*cols)


def row_count_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after and rows_removed. Both counts are scalar subqueries."""
    b = before.agg(F.count(F.lit(1))).scalar()
    a = after.agg(F.count(F.lit(1))).scalar()
    spark = before.sparkSession
    return spark.range(1).select(
        b.alias("rows_before"), a.alias("rows_after"), (b - a).alias("rows_removed")
    )


def missing_counts(
    df: DataFrame, policy: str = "null", count_name: str = "null_count", with_type: bool = True
) -> DataFrame:
    """Per column: column_name, data_type and the number of missing cells under ``policy``.

    Counts are 0 (never NULL) on an empty table.
    """
    fields = df.schema.fields
    one = df.agg(*[F.expr(f"count_if({missing_sql(f.name, f.dataType, policy)}) AS _m{i}") for i, f in enumerate(fields)])
    rows = [
        [sql_literal(f.name)] + ([sql_literal(f.dataType.simpleString())] if with_type else []) + [f"CAST(_m{i} AS BIGINT)"]
        for i, f in enumerate(fields)
    ]
    names = ["column_name"] + (["data_type"] if with_type else []) + [count_name]
    return _stack(one, rows, names)


def missing_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: NULL, empty-text and NaN counts and the missing share of the rows."""
    aggs = ["count(1) AS _rows"]
    for i, f in enumerate(df.schema.fields):
        c = quote(f.name)
        aggs.append(f"count_if({c} IS NULL) AS _n{i}")
        aggs.append(f"count_if({c} = '') AS _e{i}" if is_text(f.dataType) else f"0L AS _e{i}")
        aggs.append(f"count_if(isnan({c})) AS _x{i}" if is_float(f.dataType) else f"0L AS _x{i}")
    one = df.agg(*[F.expr(a) for a in aggs])
    rows = [
        [
            sql_literal(table_name),
            sql_literal(f.name),
            sql_literal(f.dataType.simpleString()),
            "CAST(_rows AS BIGINT)",
            f"CAST(_n{i} AS BIGINT)",
            f"CAST(_e{i} AS BIGINT)",
            f"CAST(_x{i} AS BIGINT)",
            f"CASE WHEN _rows > 0 THEN CAST(_n{i} + _e{i} + _x{i} AS DOUBLE) / _rows END",
        ]
        for i, f in enumerate(df.schema.fields)
    ]
    names = ["table_name", "column_name", "data_type", "rows", "null_count", "empty_count", "nan_count", "missing_share"]
    return _stack(one, rows, names)


def describe(df: DataFrame, cols: list[str] | None = None, skip_nan: bool = False) -> DataFrame:
    """Per numeric column: n, mean, sample stddev (NULL when n < 2), min, max, all typed.

    NULL cells are ignored. With ``skip_nan`` NaN cells of float columns are
    ignored as well.
    """
    cols = numeric_columns(df) if cols is None else list(cols)
    aggs = []
    for i, c in enumerate(cols):
        v = f"CAST({quote(c)} AS DOUBLE)"
        if skip_nan and is_float(df.schema[c].dataType):
            v = f"CASE WHEN NOT isnan({quote(c)}) THEN {v} END"
        aggs += [
            f"count({v}) AS _n{i}",
            f"avg({v}) AS _a{i}",
            f"stddev_samp({v}) AS _s{i}",
            f"min({v}) AS _lo{i}",
            f"max({v}) AS _hi{i}",
        ]
    one = df.agg(*[F.expr(a) for a in aggs])
    rows = [[sql_literal(c), f"CAST(_n{i} AS BIGINT)", f"_a{i}", f"_s{i}", f"_lo{i}", f"_hi{i}"] for i, c in enumerate(cols)]
    return _stack(one, rows, ["column_name", "n", "mean", "stddev", "min", "max"])


def describe_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: non-NULL count and lexical min and max of the text form."""
    cols = list(df.columns) if cols is None else list(cols)
    aggs = []
    for i, c in enumerate(cols):
        v = column(c).cast("string")
        aggs += [F.count(v).alias(f"_n{i}"), F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").cast("bigint").alias("n"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _long(one, structs)


def value_counts(df: DataFrame, col: str, count_name: str = "row_count") -> DataFrame:
    """True frequency of each value of ``col``; NULL is its own group."""
    return df.groupBy(column(col).alias(col)).agg(F.count(F.lit(1)).alias(count_name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Each distinct value of ``col`` once, NULL included."""
    return df.select(column(col).alias(col)).distinct()


def distinct_count(df: DataFrame, col: str, name: str = "n_distinct") -> DataFrame:
    """Number of distinct values of ``col`` with NULL counted as one value.

    ``count(DISTINCT c)`` skips NULL, so NULL presence is added separately; both
    parts come from one aggregate pass after the distinct shuffle.
    """
    d = distinct_values(df, col)
    return d.agg((F.count(column(col)) + F.max(column(col).isNull().cast("int"))).alias(name)).select(
        F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )


def top_values(df: DataFrame, col: str, k: int = 20, count_name: str = "row_count", rank_name: str = "rank_no") -> DataFrame:
    """The ``k`` most frequent groups of ``col``: count descending, value ascending, NULL last.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each partition keeps
    only its k best), so no full sort of the counts is needed.
    """
    counts = value_counts(df, col, count_name)
    order = [F.col(count_name).desc(), column(col).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), column(col), F.col(count_name)
    )


def modes(df: DataFrame, col: str, count_nulls: bool = True, count_name: str = "row_count") -> DataFrame:
    """Every group of ``col`` tied for the highest frequency (NULL a group when ``count_nulls``)."""
    src = df if count_nulls else df.where(column(col).isNotNull())
    counts = value_counts(src, col, count_name)
    top = counts.agg(F.max(count_name)).scalar()
    return counts.where(F.col(count_name) == top)


def mode(df: DataFrame, col: str, count_name: str = "row_count", value_name: str = "mode_value") -> DataFrame:
    """The single most frequent non-NULL value of ``col`` (ties to the smallest); no row if none."""
    counts = value_counts(df.where(column(col).isNotNull()), col, count_name)
    return counts.orderBy(F.col(count_name).desc(), column(col).asc()).limit(1).select(
        column(col).alias(value_name), F.col(count_name)
    )


def preview(df: DataFrame, order_by: list[Column] | None = None, n: int = 20, pos_name: str = "pos") -> DataFrame:
    """The first ``n`` rows in a total order, numbered 1..n in ``pos_name``.

    Without ``order_by`` the rows are ordered by every column in turn, so the
    preview is still repeatable. ``orderBy(...).limit(n)`` plans as a
    distributed top-n.
    """
    order = list(order_by) if order_by else [column(c).asc_nulls_last() for c in df.columns]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(pos_name), *[column(c) for c in df.columns])


def summary(df: DataFrame, cols: list[str] | None = None, exact: bool = False, rel_error: float = 0.01) -> DataFrame:
    """``describe`` plus the 25th, 50th and 75th percentiles of each numeric column.

    Percentiles are observed values: from sketches with ``rel_error`` rank error
    (one aggregate for every column), or, with ``exact``, the smallest value
    whose cumulative count reaches q*n (distributed prefix sums).
    Output: column_name, n, mean, stddev, min, p25, p50, p75, max.
    """
    from tabmend.operators.quantiles import accuracy_for, exact_quantiles_disc

    cols = numeric_columns(df) if cols is None else list(cols)
    stats = describe(df, cols)
    probs = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    if exact:
        cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), column(c).cast("double").alias("v")) for c in cols]))
        qs = exact_quantiles_disc(df.select(cells), F.col("v"), probs, ["column_name"], few_groups=True).drop("n")
    else:
        acc = accuracy_for(rel_error)
        levels = ", ".join(str(p) for p in probs.values())
        one = df.agg(
            *[F.expr(f"percentile_approx(CAST({quote(c)} AS DOUBLE), array({levels}), {acc}) AS _p{i}") for i, c in enumerate(cols)]
        )
        rows = [[sql_literal(c)] + [f"_p{i}[{j}]" for j in range(len(probs))] for i, c in enumerate(cols)]
        qs = _stack(one, rows, ["column_name", *probs])
    joined = stats.join(qs, "column_name", "left")
    return joined.select("column_name", "n", "mean", "stddev", "min", "p25", "p50", "p75", "max")
