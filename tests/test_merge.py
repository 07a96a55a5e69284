"""Upserts into a stored table: in place, idempotent, order independent."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tabmend.plans import cwur
from tests.compare import assert_same
from tests.conftest import data_dir


def test_revision_merge_is_idempotent_and_matches_latest(spark, scratch):
    folder = data_dir("odd")
    df = cwur.cwur(spark, folder)
    cutoff = F.unix_micros("loaded_at") < F.lit(cwur.REVISION_CUTOFF_MICROS)
    target = os.path.join(scratch, "table")
    cwur.store_table(cwur.latest_versions(df.where(cutoff)), target)
    batch = df.where(~cutoff)
    cwur.merge_revisions(batch, target)
    first = sorted((tuple(r) for r in cwur.read_stored(spark, target).collect()), key=repr)
    cwur.merge_revisions(batch, target)
    assert sorted((tuple(r) for r in cwur.read_stored(spark, target).collect()), key=repr) == first
    assert_same(cwur.read_stored(spark, target), cwur.CWUR_REVISION_MERGE_SQL, folder)


def test_older_revision_never_replaces_newer(spark, scratch):
    schema = cwur.SCHEMAS[cwur.TABLE]
    t0 = dt.datetime(2020, 1, 1)

    def row(name, score, days):
        # made-up ranking rows that differ only in score and load time
        return (1, name, "C", 1, 1, 1, 1, 1, 1, 1, None, 1, score, 2020, t0 + dt.timedelta(days=days))

    target = os.path.join(scratch, "table")
    cwur.store_table(spark.createDataFrame([row("A", 50.0, 5), row("B", 60.0, 1)], schema), target)
    cwur.merge_revisions(spark.createDataFrame([row("A", 40.0, 2), row("B", 70.0, 3), row("C", 80.0, 0)], schema), target)
    got = {r.institution: r.score for r in cwur.read_stored(spark, target).collect()}
    assert got == {"A": 50.0, "B": 70.0, "C": 80.0}


def test_merge_adds_the_batch_and_touches_no_stored_file(spark, scratch):
    folder = data_dir("sf0.001")
    df = cwur.cwur(spark, folder)
    target = os.path.join(scratch, "table")
    cwur.store_table(cwur.latest_versions(df), target)

    def files():
        return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(target, "year=*", "*.parquet"))}

    before = files()
    one = df.where(F.col("year") == 2020).orderBy("institution").limit(1)
    newer = one.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY")).withColumn("score", F.lit(99.0))
    cwur.merge_revisions(newer, target)
    after = files()
    assert before.items() <= after.items()
    added = [p for p in after if p not in before]
    assert len(added) == 1 and os.path.basename(os.path.dirname(added[0])) == "year=2020"
    key = newer.first()
    stored = cwur.read_stored(spark, target).where((F.col("institution") == key.institution) & (F.col("year") == 2020)).collect()
    assert [r.score for r in stored] == [99.0]


def test_stop_inside_a_merge_loses_nothing(spark, scratch):
    """A merge that stops while it writes leaves unfinished files; a second run of the batch completes it."""
    df = cwur.cwur(spark, data_dir("sf0.001"))
    early = F.unix_micros("loaded_at") < F.lit(cwur.REVISION_CUTOFF_MICROS)
    target = os.path.join(scratch, "table")
    cwur.store_table(cwur.latest_versions(df.where(early)), target)
    stored = cwur.read_stored(spark, target).count()
    broken = df.where(~early).withColumn("score", F.when(F.col("year") < 2023, F.col("score")).otherwise(F.raise_error(F.lit("stopped for the test")).cast("double")))
    with pytest.raises(Exception, match="stopped for the test"):
        cwur.merge_revisions(broken, target)
    assert cwur.read_stored(spark, target).count() == stored
    cwur.merge_revisions(df.where(~early), target)
    assert_same(cwur.read_stored(spark, target), cwur.CWUR_REVISION_MERGE_SQL, data_dir("sf0.001"))
