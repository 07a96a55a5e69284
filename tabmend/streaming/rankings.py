"""Structured Streaming jobs over CWUR ranking rows.

Every starter takes a ``trigger`` (default: process what is available, then
stop; pass ``{"processingTime": "1 minute"}`` to run continuously).

Every job is restartable: progress lives in a checkpoint folder, and every
write a micro-batch makes is idempotent (replaying a batch after a failure
rewrites the same result), so a stop at any point neither loses nor doubles
rows.

Targets that are "updated in place" are Parquet tables partitioned by a coarse
column (ranking year, or year of arrival), maintained with
``tabmend.operators.merge``: a micro-batch rewrites only the partitions its
rows touch.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabmend.functions.missing import column
from tabmend.operators.merge import append_rows, read_or_none, upsert_latest
from tabmend.operators.snapshots import SnapshotTable
from tabmend.session import run_folder
from tabmend.sources.csv import read_csv
from tabmend.sources.tables import SCHEMAS, table_path

CWUR = "cwur_rankings"
# Default trigger: process everything available, then stop. Pass e.g.
# {"processingTime": "1 minute"} to keep a job running.
RUN_TO_END = {"availableNow": True}
KEY = ["institution", "year"]
MICROS_PER_DAY = 86_400_000_000


# ---------------------------------------------------------------- sources


def read_table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a stored table. A table kept as one file is streamed
    from its folder, restricted to that file name."""
    path = table_path(folder, table)
    files = spark.read.parquet(path).inputFiles()
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet")
    if single:
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(path)


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def _stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a stream wrote at ``path``, or an empty table when it saw no input at all."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    found = read_or_none(spark, path, schema)
    return found if found is not None else spark.createDataFrame([], schema)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- latest version per key


def stream_latest(
    spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep one row per (institution, year) in ``target``: the greatest loaded_at wins,
    whatever the arrival order; older or identical rows change nothing.

    A micro-batch only adds its rows; read the target with ``read_latest``, or let a
    ``SnapshotTable`` compact it between two runs of the stream."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        upsert_latest(batch, target, KEY, "loaded_at", "year")

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or RUN_TO_END))
        .start()
    )


def cwur_stream_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """CWUR rows streamed into a target that keeps the latest version per institution and year."""
    run = run_folder(spark, "cwur_latest_upsert")
    table = SnapshotTable(spark, f"{run}/target", SCHEMAS[CWUR], "year")
    table.replace(spark.createDataFrame([], SCHEMAS[CWUR]), KEY)
    _run(stream_latest(spark, read_table_stream(spark, folder, CWUR), table.folder(), f"{run}/checkpoint"))
    table.compact(KEY, "loaded_at")
    return table.read()


# ---------------------------------------------------------------- running NULL counts


def running_null_counts(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rows seen and NULL cells seen per column, kept in streaming state.

    The one-row state is written whole after every batch, so replays simply
    rewrite it.
    """
    aggs = [F.count(F.lit(1)).alias("rows_seen")] + [
        F.count_if(column(c).isNull()).alias(f"n{i}") for i, c in enumerate(stream.columns)
    ]
    counts = stream.agg(*aggs)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or RUN_TO_END))
        .start()
    )


def null_count_report(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    ddl = "rows_seen bigint, " + ", ".join(f"n{i} bigint" for i in range(len(columns)))
    state = _stored(spark, target, ddl)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows_seen").cast("bigint").alias("rows_seen"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
        )
        for i, c in enumerate(columns)
    ]
    return state.select(F.inline(F.array(*rows)))


CWUR_STREAM_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows_seen, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS null_count "
    f"FROM cwur_rankings"
    for c in SCHEMAS[CWUR].fieldNames()
)


def cwur_stream_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column NULL counts kept while CWUR rows stream in; the final state covers the table."""
    run = run_folder(spark, "cwur_null_counts")
    stream = read_table_stream(spark, folder, CWUR)
    _run(running_null_counts(stream, f"{run}/state", f"{run}/checkpoint"))
    return null_count_report(spark, f"{run}/state", stream.columns)


# ---------------------------------------------------------------- arrivals per day


def daily_arrivals(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rows per (UTC day of loaded_at, institution), with no lateness limit.

    The streaming aggregate emits the new absolute count of every key it
    touched; those are added to the target, partitioned by year. Counts only
    grow, so the largest one stored for a key is the newest, and a replayed
    batch changes nothing.
    """
    keyed = stream.select(utc_day(F.col("loaded_at")).cast("string").alias("day"), "institution")
    counts = keyed.groupBy("day", "institution").agg(F.count(F.lit(1)).alias("n"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        updates = batch.select("day", "institution", "n", F.substring("day", 1, 4).alias("day_year"))
        append_rows(updates, target, "day_year", ["day", "institution"])

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or RUN_TO_END))
        .start()
    )


def arrivals_report(spark: SparkSession, target: str) -> DataFrame:
    """Rows and distinct institutions per day, from what ``daily_arrivals`` has stored so far."""
    stored = _stored(spark, target, "day string, institution string, n bigint, day_year string")
    newest = stored.groupBy("day", "institution").agg(F.max("n").alias("n"))
    return newest.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("distinct_institutions")
    )


CWUR_STREAM_DAILY_ARRIVALS_SQL = """
SELECT strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, count(*)::BIGINT AS row_count,
       count(DISTINCT institution)::BIGINT AS distinct_institutions
FROM cwur_rankings GROUP BY 1
"""


def cwur_stream_daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed CWUR arrivals per UTC day: rows and distinct institutions, late rows included."""
    run = run_folder(spark, "cwur_daily_arrivals")
    _run(daily_arrivals(read_table_stream(spark, folder, CWUR), f"{run}/target", f"{run}/checkpoint"))
    return arrivals_report(spark, f"{run}/target")


# ---------------------------------------------------------------- event-time windows


def watermarked_windows(
    stream: DataFrame, target: str, checkpoint: str, window: str = "1 day", delay: str = "7 days", trigger: dict | None = None
) -> StreamingQuery:
    """Arrivals per event-time window of loaded_at; rows later than the watermark are dropped.

    Every micro-batch adds the new count of each window that it changed, so windows that
    are still open are stored too. Counts only grow: ``window_counts`` takes the largest
    of a window, and a replayed batch changes nothing.
    """
    counted = (
        stream.withWatermark("loaded_at", delay)
        .groupBy(F.window("loaded_at", window))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "row_count")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(target)

    return (
        counted.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or RUN_TO_END))
        .start()
    )


def window_counts(spark: SparkSession, target: str) -> DataFrame:
    """The newest count of every window that ``watermarked_windows`` has stored, open ones included."""
    stored = _stored(spark, target, "window_start timestamp, window_end timestamp, row_count bigint")
    return stored.groupBy("window_start", "window_end").agg(F.max("row_count").alias("row_count"))


def cwur_stream_watermarked_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed CWUR arrivals in one-day windows of loaded_at with a seven-day watermark."""
    run = run_folder(spark, "cwur_windows")
    _run(watermarked_windows(read_table_stream(spark, folder, CWUR), f"{run}/target", f"{run}/checkpoint"))
    return window_counts(spark, f"{run}/target")


# ---------------------------------------------------------------- CSV landing folder


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """The files arriving in ``landing``: one row with the ``path`` of each, whose content is not read."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return spark.readStream.format("binaryFile").schema(schema).load(landing).select("path")


def ingest_csv_folder(
    files: DataFrame,
    schema: StructType,
    target: str,
    quarantine: str,
    checkpoint: str,
    corrupt_column: str = "_corrupt_record",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parse the headed CSV files of ``landed_files`` with a declared schema, append
    well-formed records to ``target`` and malformed ones, with their source file, to
    ``quarantine``.

    Large files are split across tasks, unless a value in the batch holds a line break.
    Each micro-batch writes its own ``batch_id=<n>`` partition with overwrite,
    so a replayed batch replaces itself; the file source's log takes every
    landed file exactly once across restarts.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Characters that stand for patterns in a path are meant as they are.
        paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", row["path"]) for row in batch.collect()]
        if not paths:
            return
        parsed = read_csv(batch.sparkSession, paths, schema, corrupt_column=corrupt_column)
        parsed = parsed.withColumn("source_file", F.col("_metadata.file_path")).persist()
        try:
            good = parsed.where(F.col(corrupt_column).isNull()).select(*schema.fieldNames())
            bad = parsed.where(F.col(corrupt_column).isNotNull()).select(
                F.col(corrupt_column).alias("record"), "source_file"
            )
            good.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return (
        files.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or RUN_TO_END))
        .start()
    )


def run_csv_folder_ingest(spark: SparkSession, landing: str, table: str, run: str) -> DataFrame:
    """Ingest ``landing`` once to completion under ``run``; return the appended table."""
    schema = SCHEMAS[table]
    _run(ingest_csv_folder(landed_files(spark, landing), schema, f"{run}/target", f"{run}/quarantine", f"{run}/checkpoint"))
    return _stored(spark, f"{run}/target", schema).select(*schema.fieldNames())
