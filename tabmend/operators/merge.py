"""Stored tables that keep the latest version of each key, fed by appends.

A merge only adds the incoming rows, so it costs as much as the batch, whatever
the size of the table, and it never removes a stored row: a run that stops half
way leaves the table as it was, and applying a batch twice changes nothing. The
latest version of each key is chosen when the table is read. To save readers the
work after many merges, write what ``read_latest`` returns to a new folder and
go on from there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabmend.functions.missing import column
from tabmend.operators.dedup import latest_per_key


def read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The stored table at ``path`` with ``schema``, or None when nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_rows(updates: DataFrame, target: str, partition_col: str, keys: list[str]) -> None:
    """Add ``updates`` to the table at ``target``, one folder per ``partition_col``.

    Rows are range-partitioned first: each task writes few folders, and a large
    folder is split across tasks.
    """
    ordered = updates.repartitionByRange(F.col(partition_col), *[column(k) for k in keys])
    ordered.write.mode("append").partitionBy(partition_col).parquet(target)


def upsert_latest(updates: DataFrame, target: str, keys: list[str], order_col: str, partition_col: str) -> None:
    """Add the latest version of each key in ``updates`` to ``target``, to be read with ``read_latest``."""
    others = [k for k in keys if k != partition_col]
    append_rows(latest_per_key(updates, keys, order_col), target, partition_col, others)


def read_latest(spark: SparkSession, target: str, schema: StructType, keys: list[str], order_col: str) -> DataFrame:
    """One row per key of the table at ``target``: the one with the greatest ``order_col``."""
    stored = read_or_none(spark, target, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    return latest_per_key(stored, keys, order_col).select(*schema.fieldNames())
