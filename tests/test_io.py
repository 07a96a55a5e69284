"""CSV readers and writers: round trips, single files, schemas and malformed records."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from tabmend.sources import read_csv, refuse_overlap, write_csv
from tabmend.sources import csv as csv_files
from tabmend.sources.csv import EXACT, read_csv_checked


def test_awkward_csv_reads(spark, scratch):
    # made-up rows: CR-only line endings, a quoted comma, padded text, non-ASCII, a clock-like ratio, empty cells
    path = os.path.join(scratch, "awkward.csv")
    with open(path, "w", newline="") as fh:
        fh.write('name,ratio,2011\r"Doe, Inc",10:30,1.5\r  Zoë  ,,\r"",33 : 67,2\r')
    df = read_csv(spark, path, "name string, ratio string, `2011` double", lineSep="\r")
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("Doe, Inc", "10:30", 1.5), ("  Zoë  ", None, None), (None, "33 : 67", 2.0)]
    inferred = read_csv(spark, path, lineSep="\r")
    assert inferred.columns == ["name", "ratio", "2011"]
    assert dict(inferred.dtypes)["2011"] == "double"


def test_write_replaces_folder_and_single_file(spark, scratch):
    out = os.path.join(scratch, "out")
    df = spark.range(100).selectExpr("id", "cast(id as string) AS s").repartition(4)
    write_csv(df, out)
    write_csv(df.limit(10), out, single_file=True)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    assert read_csv(spark, out, "id long, s string").count() == 10


@pytest.mark.parametrize("breaks", [False, True])
def test_one_file_is_written_and_read_by_many_tasks(spark, scratch, monkeypatch, breaks):
    monkeypatch.setattr(csv_files, "PIECE_BYTES", 1000)
    # made-up texts with quotes, backslashes, separators, blanks and, in one case, line breaks
    texts = ['say "no"', "a\\b", "x,y", " padded ", "", None, "Zoë"] + (["two\nlines", 'a "quoted\r\n" break'] if breaks else [])
    rows = [(i, texts[i % len(texts)]) for i in range(3000)]
    out = os.path.join(scratch, "one")
    write_csv(spark.createDataFrame(rows, "id int, s string").repartition(5), out, single_file=True, **EXACT)
    (file,) = glob.glob(os.path.join(out, "part-*"))
    with open(file) as fh:
        assert fh.read().count("id,s\n") == 1
    assert os.listdir(scratch) == ["one"]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        back = read_csv(spark, out, "id int, s string", **EXACT)
        assert sorted(tuple(r) for r in back.collect()) == rows
        assert breaks or back.rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_refuse_overlap(spark):
    refuse_overlap(spark, "/data/out", ["/data/in"])
    here = os.getcwd()
    same = ("/data/in", "/data/in/sub", "/data", "file:///data/in/", "/data//in", "/data/x/../in", "file:/data/in/.")
    for bad in same:
        with pytest.raises(ValueError):
            refuse_overlap(spark, bad, ["/data/in"])
    with pytest.raises(ValueError):
        refuse_overlap(spark, "some/folder", [f"{here}/some/folder"])


def test_malformed_records_are_reported(spark, scratch):
    # made-up file: one good row, one short row, one long row, one non-integer field
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c\n1,x,2.0\n2,y\n3,z,4.0,9\nq,w,1.0\n")
    rows, rejects = read_csv_checked(spark, path, spark.createDataFrame([], "a int, b string, c double").schema)
    assert [tuple(r) for r in rows.collect()] == [(1, "x", 2.0)]
    bad = rejects.collect()
    assert sorted(r.record for r in bad) == ["2,y", "3,z,4.0,9", "q,w,1.0"]
    assert all(r.source_file.endswith("bad.csv") for r in bad)


def test_timestamps_round_trip_to_the_microsecond(spark, scratch):
    out = os.path.join(scratch, "ts")
    ts = dt.datetime(2020, 5, 22, 8, 56, 47, 123456)
    df = spark.createDataFrame([(ts, " a,b ")], "t timestamp, s string")
    write_csv(df, out, keep_whitespace=True)
    back = read_csv(spark, out, "t timestamp, s string").first()
    assert back.t == ts and back.s == " a,b "


def test_line_split_reading_of_one_file(spark, scratch):
    path = os.path.join(scratch, "plain.csv")
    with open(path, "w") as fh:
        fh.write("a,b\n" + "".join(f"{i},x{i}\n" for i in range(1000)))
    df = read_csv(spark, path, "a int, b string", multiline=False)
    assert df.count() == 1000 and df.agg({"a": "sum"}).first()[0] == sum(range(1000))
