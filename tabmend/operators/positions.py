"""Exact positions of rows in a sorted table, without sorting a whole group in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmend.functions.missing import column
from tabmend.session import run_folder


def with_position(
    df: DataFrame, order: list[Column], name: str = "position", groups: list[str] | None = None, few_groups: bool = False
) -> DataFrame:
    """``df`` with a bigint column ``name``: the place (1, 2, 3, ...) of each row in ``order`` within its group.

    Rows are range-partitioned by group and order, so a group of any size is spread over
    as many tasks as it needs, and each task sorts its own range. The sorted ranges are
    written to the shared folder; a row's place is then its place in its range plus the
    length of the ranges before it, minus where its group starts. Only one number for each
    range reaches the driver.

    ``df`` is read twice, once to find the ranges: store it first if it is costly to make.

    Rows that are equal in ``order`` take different places, in no fixed order. NULL is a
    group like any other. Set ``few_groups`` when the number of groups cannot grow with
    the table: their starts are then broadcast.
    """
    spark, keys = df.sparkSession, [column(g) for g in groups or []]
    ranged = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    # The upper bits of this id number the range, the lower 33 bits count its rows.
    ranged = ranged.withColumn("_row", F.monotonically_increasing_id())
    path = run_folder(spark, "positions")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    part, place = F.shiftright("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = dict(ranged.groupBy(part.alias("part")).count().collect())
    # Rows before each range; ranges without rows have none.
    last = max(sizes, default=0)
    starts = list(accumulate((sizes.get(i, 0) for i in range(last)), initial=0))
    placed = ranged.withColumn("_row", F.get(F.lit(starts).cast("array<bigint>"), part.cast("int")) + place + 1)
    if keys:
        first = placed.groupBy(*[k.alias(f"_g{i}") for i, k in enumerate(keys)]).agg(F.min("_row").alias("_first"))
        same = F.lit(True)
        for i, k in enumerate(keys):
            same &= k.eqNullSafe(F.col(f"_g{i}"))
        placed = placed.join(F.broadcast(first) if few_groups else first, same)
        placed = placed.withColumn("_row", F.col("_row") - F.col("_first") + 1)
    others = [column(c) for c in df.columns if c != name]
    return placed.select(*others, F.col("_row").alias(name))


def with_place(df: DataFrame, value: str, name: str, groups: list[str], few_groups: bool = False) -> DataFrame:
    """``df`` with an int column ``name``: 1 plus the number of rows of the group with a smaller ``value``.

    Equal values share a place. Neither ``value`` nor a group column may be NULL.
    """
    placed = with_position(df, [column(value)], "_place", groups, few_groups)
    first = placed.groupBy(*groups, value).agg(F.min("_place").cast("int").alias(name))
    return placed.drop("_place").join(first, [*groups, value]).select(*df.columns, name)


def with_central_place(counts: DataFrame, value: str, name: str, groups: list[str]) -> DataFrame:
    """``counts`` with a double column ``name``: how far the rows of a value stand from the middle of their sorted group.

    ``counts`` has one row for each value of a group, with the number ``n`` of rows that
    hold it. Equal rows share the mean of their places. A group of any size is spread over
    sorted ranges; there must be few groups. Neither ``value`` nor a group column may be NULL.
    """
    spark, keys = counts.sparkSession, [column(g) for g in groups]
    ranged = counts.repartitionByRange(*keys, column(value)).withColumn("_part", F.spark_partition_id())
    path = run_folder(spark, "places")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    # Rows of each group in the ranges before, one small row for each range and group.
    sizes = ranged.groupBy(*keys, "_part").agg(F.sum("n").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(*keys)).alias("_size")
    )
    upto = Window.partitionBy(*keys, "_part").orderBy(column(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.withColumn("_upto", F.sum("n").over(upto)).join(F.broadcast(sizes), [*groups, "_part"])
    place = F.col("_before") + F.col("_upto") - (F.col("n") - 1) / 2
    return placed.select(*[column(c) for c in counts.columns], (place - (F.col("_size") + 1) / 2).alias(name))
