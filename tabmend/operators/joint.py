"""Fill the gaps of several numeric columns together, so that the filled values fit each other."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmend.functions.missing import column, is_missing

# Rounds after which values that still move count as not settling.
ROUNDS = 10_000
# Largest change of a coefficient, in standard deviations, that counts as settled.
SETTLED = 1e-12


@dataclass
class JointFit:
    """Lines that fill each set of gaps from the columns that are present.

    ``weights[gaps]`` has one row for each column: the intercept and the factors of all
    columns. ``gaps`` is a number whose bit i says that column i is missing.
    """

    columns: list[str]
    targets: list[str]
    weights: dict[int, np.ndarray]
    rounds: int

    def fill(self, df: DataFrame) -> DataFrame:
        """``df`` with all gaps of the target columns filled; these columns become double."""
        values = [F.when(~is_missing(df, c, "null_or_nan"), column(c).cast("double")) for c in self.columns]
        gaps = _gaps(df, self.columns)
        found = {}
        for i, c in enumerate(self.columns):
            rows = {g: w[i] for g, w in self.weights.items() if g >> i & 1}
            if c not in self.targets:
                continue
            if not rows:
                found[c] = values[i]
                continue
            factors = F.get(
                F.array(*[F.lit(row.tolist()) for row in rows.values()]), (F.array_position(F.lit(list(rows)), gaps) - 1).cast("int")
            )
            terms = [F.get(factors, F.lit(j + 1)) * F.coalesce(v, F.lit(0.0)) for j, v in enumerate(values)]
            found[c] = F.coalesce(values[i], reduce(Column.__add__, terms, F.get(factors, F.lit(0))))
        return df.select(*[found[c].alias(c) if c in found else column(c) for c in df.columns])


def _gaps(df: DataFrame, columns: list[str]) -> Column:
    bits = [F.when(is_missing(df, c, "null_or_nan"), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(columns)]
    return reduce(Column.__add__, bits)


def _products(df: DataFrame, columns: list[str], mean: np.ndarray, deviation: np.ndarray) -> dict[int, np.ndarray]:
    """Per set of gaps, the sums of products of all pairs of scaled columns and the constant 1, gaps taken as 0."""
    scaled = [
        F.when(~is_missing(df, c, "null_or_nan"), (column(c).cast("double") - F.lit(float(m))) / F.lit(float(s))).otherwise(F.lit(0.0)).alias(f"_x{i}")
        for i, (c, m, s) in enumerate(zip(columns, mean, deviation), 1)
    ]
    size = len(columns) + 1
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    rows = df.select(_gaps(df, columns).alias("gaps"), F.lit(1.0).alias("_x0"), *scaled)
    sums = rows.groupBy("gaps").agg(*[F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")) for i, j in pairs])
    found = {}
    for gaps, *values in sums.collect():
        found[gaps] = np.zeros((size, size))
        for (i, j), v in zip(pairs, values):
            found[gaps][i, j] = found[gaps][j, i] = v
    return found


def _completion(gaps: int, lines: dict[int, np.ndarray], size: int) -> np.ndarray:
    """The matrix that turns a row (1 and its values, gaps as 0) into the same row with its gaps filled.

    Every filled value lies on the line of its column through all others, filled ones
    included: a small system of equations for each set of gaps.
    """
    full = np.eye(size)
    missing = [i for i in range(1, size) if gaps >> (i - 1) & 1]
    if missing:
        present = [i for i in range(size) if i not in missing]
        own = np.eye(len(missing)) - np.array([lines[i][missing] for i in missing])
        given = np.array([lines[i][present] for i in missing])
        solved = np.linalg.lstsq(own, given, rcond=None)[0]
        if not np.allclose(own @ solved, given, atol=1e-9):
            raise ValueError("no values fit each other in rows that miss several columns")
        full[missing] = 0
        full[np.ix_(missing, present)] = solved
    return full


def fit_joint(df: DataFrame, targets: list[str], others: list[str], rounds: int = ROUNDS) -> JointFit:
    """Lines for the gaps (NULL or NaN) of ``targets`` that agree with each other.

    The line of a column is its least-squares line, with intercept, on all other columns
    with their gaps filled, over the rows in which the column itself is present. Lines and
    filled values depend on each other, so both are refined in turn until they settle.

    The table is scanned twice, however many rounds that takes: rows that miss the same
    columns are filled by the same line, so sums of products for each set of gaps are all
    that the rounds need. There are at most 2 to the power of ``len(targets)`` such sets,
    each with one small matrix on the driver.

    Raises ``ValueError`` if a target has no value at all, if one of ``others`` has a gap,
    or if the values don't settle within ``rounds``. An empty table needs no round.
    """
    columns = [*targets, *others]
    present = {c: F.when(~is_missing(df, c, "null_or_nan"), column(c).cast("double")) for c in columns}
    stats = df.agg(F.count(F.lit(1)), *[f(v) for v in present.values() for f in (F.count, F.avg, F.stddev_pop)]).first()
    total, counts = stats[0], stats[1::3]
    if not total:
        return JointFit(columns, targets, {}, 0)
    for c, n in zip(columns, counts):
        if not n:
            raise ValueError(f"column {c!r} has no value to learn from")
        if c in others and n < total:
            raise ValueError(f"column {c!r} has gaps but is not to be filled")
    mean, deviation = np.array(stats[2::3]), np.array([s or 1.0 for s in stats[3::3]])
    products = _products(df, columns, mean, deviation)
    size = len(columns) + 1
    gappy = [i for i in range(1, size) if any(g >> (i - 1) & 1 for g in products)]
    lines = {i: np.zeros(size) for i in gappy}
    for done in range(rounds + 1):
        full = {g: _completion(g, lines, size) for g in products}
        filled = {g: full[g] @ p @ full[g].T for g, p in products.items()}
        moved = 0.0
        fitted = {}
        for i in gappy:
            known = sum(p for g, p in filled.items() if not g >> (i - 1) & 1)
            rest = [j for j in range(size) if j != i]
            fitted[i] = np.zeros(size)
            fitted[i][rest] = np.linalg.lstsq(known[np.ix_(rest, rest)], known[rest, i], rcond=1e-13)[0]
            moved = max(moved, np.abs(fitted[i] - lines[i]).max())
        if moved <= SETTLED:
            break
        lines = fitted
    else:
        raise ValueError(f"values don't settle within {rounds} rounds")
    # Back from scaled columns to the columns themselves.
    scale = np.concatenate([[1.0], deviation])
    weights = {}
    for g, f in full.items():
        w = f[1:] * deviation[:, None] / scale
        for i in range(size - 1):
            if g >> i & 1:
                w[i, 0] += mean[i] - w[i, 1:] @ mean
        weights[g] = w
    return JointFit(columns, targets, weights, done)
