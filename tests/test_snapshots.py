"""Stored tables with snapshots: whole contents change at once, and compaction loses nothing wherever it stops."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql.types import StructType

from tabmend.operators.snapshots import SnapshotTable

SCHEMA = StructType().add("name", "string").add("year", "integer").add("score", "double").add("loaded", "integer")
KEY = ["name", "year"]
# Made-up rows: two versions of A, a copy of B, a NULL name.
ROWS = [("A", 2020, 1.0, 1), ("B", 2020, 2.0, 1), ("B", 2020, 2.0, 1), (None, 2021, 3.0, 2)]
MORE = [("A", 2020, 9.0, 5), ("C", 2022, 4.0, 5)]
LATEST = {("A", 2020, 9.0, 5), ("B", 2020, 2.0, 1), (None, 2021, 3.0, 2), ("C", 2022, 4.0, 5)}


@pytest.fixture()
def table(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "table"), SCHEMA, "year")
    table.append(spark.createDataFrame(ROWS, SCHEMA), ["name"])
    table.append(spark.createDataFrame(MORE, SCHEMA), ["name"])
    return table


def stored(table):
    return sorted((tuple(r) for r in table.read().collect()), key=repr)


def test_compaction_keeps_one_row_per_key_and_frees_the_others(spark, table):
    assert stored(table) == sorted(ROWS + MORE, key=repr)
    assert tuple(table.compact(KEY, "loaded").first()) == (6, 4)
    assert stored(table) == sorted(LATEST, key=repr)
    assert len(glob.glob(os.path.join(table.path, "rows-*"))) == 1
    folder = table.folder()
    assert tuple(table.compact(KEY, "loaded").first()) == (4, 4) and table.folder() == folder


@pytest.mark.parametrize("step, old_content", [("_write", True), ("_point_to", True), ("_delete", False)])
def test_stop_between_two_steps_loses_no_row(spark, table, monkeypatch, step, old_content):
    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(table, step, stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            table.compact(KEY, "loaded")
    later = SnapshotTable(spark, table.path, SCHEMA, "year")
    assert stored(later) == sorted(ROWS + MORE if old_content else LATEST, key=repr)
    later.compact(KEY, "loaded")
    assert stored(later) == sorted(LATEST, key=repr)


def test_content_of_an_earlier_run_is_listed_and_kept(spark, table):
    before = table.folder()
    later = SnapshotTable(spark, table.path, SCHEMA, "year")
    later.compact(KEY, "loaded")
    assert later.superseded() == [before] and os.path.isdir(before)


def test_empty_table(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "none"), SCHEMA, "year")
    assert table.folder() is None and table.read().count() == 0 and table.superseded() == []
    assert tuple(table.compact(KEY, "loaded").first()) == (0, 0)
    table.replace(spark.createDataFrame([], SCHEMA), ["name"])
    table.append(spark.createDataFrame(MORE, SCHEMA), ["name"])
    assert stored(table) == sorted(MORE, key=repr)
