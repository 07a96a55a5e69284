"""Streaming jobs: results independent of batching, and restarts neither lose nor double rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tabmend.plans import cwur
from tabmend.sources.csv import TIMESTAMP_FORMAT
from tabmend.sources.tables import SCHEMAS, read_table
from tabmend.streaming import rankings as streams
from tests.compare import assert_same
from tests.conftest import data_dir

SCHEMA = SCHEMAS["cwur_rankings"]


def _land(spark, folder: str, landing: str, part: int, parts: int, files: int = 3) -> None:
    """Append one slice of the CWUR rows (by a hash of the row) to the landing folder as several files."""
    df = read_table(spark, folder, "cwur_rankings")
    piece = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part)
    piece.repartition(files).write.mode("append").parquet(landing)


def _stream(spark, landing: str, per_trigger: int = 2):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", str(per_trigger)).parquet(landing)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_latest_upsert_survives_restart_and_batching(spark, scratch):
    folder = data_dir("odd")
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("landing", "target", "ckpt"))
    _land(spark, folder, landing, 0, 2)
    _run(streams.stream_latest(spark, _stream(spark, landing), target, ckpt))
    _land(spark, folder, landing, 1, 2)
    _run(streams.stream_latest(spark, _stream(spark, landing, per_trigger=1), target, ckpt))
    _run(streams.stream_latest(spark, _stream(spark, landing), target, ckpt))
    got = cwur.read_stored(spark, target)
    assert_same(got, cwur.CWUR_REVISION_MERGE_SQL, folder)


def test_null_counts_cover_whole_table_across_restart(spark, scratch):
    folder = data_dir("odd")
    landing, state, ckpt = (os.path.join(scratch, x) for x in ("landing", "state", "ckpt"))
    _land(spark, folder, landing, 0, 2)
    _run(streams.running_null_counts(_stream(spark, landing), state, ckpt))
    _land(spark, folder, landing, 1, 2)
    _run(streams.running_null_counts(_stream(spark, landing), state, ckpt))
    got = streams.null_count_report(spark, state, SCHEMA.fieldNames())
    sql = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows_seen, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS null_count FROM cwur_rankings"
        for c in SCHEMA.fieldNames()
    )
    assert_same(got, sql, folder)


def test_daily_arrivals_count_late_rows(spark, scratch):
    folder = data_dir("odd")
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("landing", "target", "ckpt"))
    _land(spark, folder, landing, 0, 3)
    _run(streams.daily_arrivals(_stream(spark, landing), target, ckpt))
    _land(spark, folder, landing, 1, 3)
    _land(spark, folder, landing, 2, 3)
    _run(streams.daily_arrivals(_stream(spark, landing, per_trigger=1), target, ckpt))
    assert_same(streams.arrivals_report(spark, target), streams.CWUR_STREAM_DAILY_ARRIVALS_SQL, folder)


def test_watermark_drops_rows_that_are_too_late(spark, scratch):
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("landing", "target", "ckpt"))
    base = dt.datetime(2021, 3, 1, 12, 0, 0)

    def land(offsets_days):
        # made-up arrival rows: only loaded_at matters here
        rows = [(1, "Inst", "C", 1, 1, 1, 1, 1, 1, 1, None, 1, 50.0, 2021, base + dt.timedelta(days=d)) for d in offsets_days]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    land([0, 0, 1, 2, 20])
    _run(streams.watermarked_windows(_stream(spark, landing, per_trigger=1), target, ckpt))
    land([3, 21, 30])
    _run(streams.watermarked_windows(_stream(spark, landing, per_trigger=1), target, ckpt))
    got = {r.window_start.date(): r.row_count for r in spark.read.parquet(target).collect()}
    start = base.date()
    assert got[start] == 2
    assert got[start + dt.timedelta(days=1)] == 1
    assert (start + dt.timedelta(days=3)) not in got
    assert got[start + dt.timedelta(days=20)] == 1
    assert got[start + dt.timedelta(days=21)] == 1


def test_csv_landing_ingest_quarantines_and_takes_files_once(spark, scratch):
    folder = data_dir("sf0.001")
    landing, run = os.path.join(scratch, "landing"), os.path.join(scratch, "run")
    df = read_table(spark, folder, "cwur_rankings")
    writer_opts = {"header": "true", "timestampFormat": TIMESTAMP_FORMAT, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.repartition(4).write.options(**writer_opts).mode("append").csv(landing)
    with open(os.path.join(landing, "broken.csv"), "w") as fh:
        # made-up malformed records: a non-integer rank and a row with a field missing
        fh.write(",".join(SCHEMA.fieldNames()) + "\n")
        fh.write("abc,Made Up Uni,Nowhere,1,1,1,1,1,1,1,1.0,1,50.0,2020,2020-01-01T00:00:00.000000Z\n")
        fh.write("1,Made Up Uni,Nowhere,1,1,1,1,1,1,1,1.0,1,50.0,2020\n")
    got = streams.run_csv_folder_ingest(spark, landing, "cwur_rankings", run)
    assert_same(got, "SELECT * FROM cwur_rankings", folder)
    bad = spark.read.parquet(os.path.join(run, "quarantine")).collect()
    assert len(bad) == 2 and all(r.source_file.endswith("broken.csv") for r in bad)
    again = streams.run_csv_folder_ingest(spark, landing, "cwur_rankings", run)
    assert again.count() == df.count()


@pytest.mark.parametrize("name", ["Nordal University", "Nordal\nUniversity"])
def test_a_large_landed_file_is_split_unless_values_hold_line_breaks(spark, scratch, name):
    # made-up rows in a file whose name could be taken for a pattern
    landing, run = os.path.join(scratch, "landing"), os.path.join(scratch, "run")
    os.makedirs(landing)
    with open(os.path.join(landing, "part {a}[1].csv"), "w") as fh:
        fh.write(",".join(SCHEMA.fieldNames()) + "\n")
        fh.writelines(f'{i},"{name}",Nowhere,1,1,1,1,1,1,1,1.0,1,50.0,2020,2020-01-01T00:00:00.000000Z\n' for i in range(3000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = streams.run_csv_folder_ingest(spark, landing, "cwur_rankings", run)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.world_rank, r.institution) for r in got.collect()) == [(i, name) for i in range(3000)]
    assert (len(got.inputFiles()) > 4) == ("\n" not in name)


def test_streams_over_no_input_give_empty_results(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    got = streams.run_csv_folder_ingest(spark, landing, "cwur_rankings", os.path.join(scratch, "run"))
    assert got.count() == 0 and got.columns == SCHEMA.fieldNames()
    empty = os.path.join(scratch, "empty_tables")
    os.makedirs(empty)
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(empty, "cwur_rankings.parquet"))
    assert streams.cwur_stream_latest_upsert(spark, empty).count() == 0
