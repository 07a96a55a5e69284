"""Intermediate tables of the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.session import delete_folder, run_folder

# A stored table is sent to all tasks if its files are no larger than this; otherwise the join shuffles both sides.
SMALL_BYTES = 32 << 20

# Spark 4.1 and later: delete an execution's shuffle files once it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Folders to delete at the end of the block that ``freeing_tables`` is used for.
_MADE: ContextVar[list[str] | None] = ContextVar("tables_to_free", default=None)


@contextmanager
def freeing_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the tables that ``stored`` writes inside this block once it ends without an error.

    Results that still read them must be written before, with ``store_at``. The list that
    is passed on takes the paths of further tables of this run that are no longer needed.
    """
    made: list[str] = []
    token = _MADE.set(made)
    try:
        yield made
    finally:
        _MADE.reset(token)
    for path in made:
        delete_folder(spark, path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared checkpoint folder and read it back."""
    path, made = run_folder(df.sparkSession, label), _MADE.get()
    if made is not None:
        made.append(path)
    return store_at(df, path)


def store_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder at ``path`` and read it back.

    This cuts the lineage: a lost executor costs a reread of these files, not a
    rerun of the plan that made them. The shuffle files behind them are of no more
    use and are deleted at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(_CLEANUP)
        else:
            conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, most: int = SMALL_BYTES) -> DataFrame:
    """``table``, as ``stored`` returned it, marked for a broadcast if its files are small.

    The size is checked before the join is planned, so that a table of whole texts on the
    other side isn't shuffled first. The result of a join is the same either way.
    """
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(table) if size <= most else table
