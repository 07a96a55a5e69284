"""CSV input and output.

Spark's CSV defaults are kept (header line, comma separator, double-quote
quoting, NULL written as an empty field). Two behaviours are worth knowing:
the writer trims leading and trailing blanks of text, and an empty field reads
back as NULL.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabmend.session import delete_folder

# Timestamps are written with microseconds and an explicit offset so they come
# back as the same instant whatever the session time zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# Options of both reader and writer that keep every cell as it is: text is not
# trimmed, and NULL has a mark of its own, so that it differs from empty text.
EXACT = {"nullValue": "\\N", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Options that change how lines and values are marked off.
MARKS = {"lineSep", "quote", "escape", "charToEscapeQuoteEscaping", "encoding", "charset", "comment"}

# Most bytes of a part file that are copied at a time when part files are joined to one file.
PIECE_BYTES = 64 << 20


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and from the root, without ``..`` or doubled slashes."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}/{posixpath.normpath(uri.getPath()).strip('/')}"


def refuse_overlap(spark: SparkSession, output_path: str, input_paths: list[str] | tuple[str, ...]) -> None:
    """Raise when ``output_path`` equals or lies inside (or contains) an input path.

    Reads are lazy, so overwriting an input folder would destroy rows before
    they are read.
    """
    out = _qualified(spark, output_path)
    for src in input_paths:
        s = _qualified(spark, src)
        if out == s or out.startswith(s + "/") or s.startswith(out + "/"):
            raise ValueError(f"output path {output_path!r} overlaps input path {src!r}")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    *,
    corrupt_column: str | None = None,
    multiline: bool | None = None,
    **options: str,
) -> DataFrame:
    """Read headed CSV.

    Without ``schema`` the column types are inferred from the data (one extra
    pass). With a declared ``schema`` no inference pass runs; if
    ``corrupt_column`` is given, records that do not fit are kept with their raw
    text in that column instead of being silently dropped.

    ``multiline=True`` keeps quoted values with line breaks whole; each file is
    then read by one task. With ``multiline=False`` Spark splits large files across
    tasks, but no value may hold a line break. By default a first pass over the
    text finds out whether any does; files with marks of their own are read whole.
    """
    if multiline is None:
        multiline = not MARKS.isdisjoint(options) or has_line_breaks(spark, path)
    reader = spark.read.option("header", "true").option("multiLine", "true" if multiline else "false")
    reader = reader.option("timestampFormat", TIMESTAMP_FORMAT)
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if corrupt_column is not None:
        schema = StructType(list(schema.fields)).add(corrupt_column, "string")
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)


def has_line_breaks(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether any value of the CSV files at ``path`` may hold a line break.

    A record that goes on in the next line leaves a quote open, so its first line has an
    odd number of quotes; escaped ones don't count. Blank lines count as part of a value
    too. Large files are split across tasks.
    """
    line = F.col("value")
    quotes = F.length(F.regexp_replace(F.regexp_replace(line, r"\\.", ""), '[^"]+', ""))
    doubtful = line.contains("\r") | (line.contains('"') & (quotes % 2 == 1)) | ~line.rlike(r"[^\x00-\x20]")
    return bool(spark.read.option("lineSep", "\n").text(path).agg(F.bool_or(doubtful)).first()[0])


def _copy_piece(piece: tuple[str, int, int, str, int]) -> None:
    """Copy so many bytes of one file from a place in it to a place in another file."""
    source, start, size, target, place = piece
    with open(source, "rb") as read, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as write:
        read.seek(start)
        write.seek(place)
        while size:
            block = read.read(min(size, 1 << 20))
            if not block:
                raise EOFError(f"{source} is shorter than it was")
            write.write(block)
            size -= len(block)


def _write_one_file(df: DataFrame, path: str, options: dict[str, str]) -> None:
    """Write ``df`` as one CSV file into the folder ``path``, with all tasks at work.

    Each task writes a part file next to ``path``. The parts' sizes fix their places in the
    whole file, so tasks can copy them there side by side. That needs a shared folder that is
    mounted as a file system; other stores only take a file from one writer.
    """
    spark = df.sparkSession
    place = spark._jvm.org.apache.hadoop.fs.Path
    files = place(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getUri().getScheme() != "file":
        df.repartition(1).write.mode("overwrite").options(**options).csv(path)
        return
    parts = f"{path.rstrip('/')}.parts-{uuid.uuid4().hex[:12]}"
    df.write.options(**{**options, "header": "false"}).csv(parts)
    # An empty table replaces the folder. Its only file holds the header.
    spark.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").options(**options).csv(path)

    def data_files(folder: str) -> list[tuple[str, int]]:
        found = [f for f in files.listStatus(place(folder)) if f.getPath().getName().startswith("part-")]
        return sorted((f.getPath().toUri().getPath(), f.getLen()) for f in found)

    head = data_files(path)
    sources = head + data_files(parts)
    whole = f"{files.makeQualified(place(parts)).toUri().getPath()}/whole.csv"
    *starts, total = accumulate((size for _, size in sources), initial=0)
    pieces = [
        (source, at, min(PIECE_BYTES, size - at), whole, start + at)
        for (source, size), start in zip(sources, starts, strict=True)
        for at in range(0, size, PIECE_BYTES)
    ]
    spark.sparkContext.parallelize(pieces, min(len(pieces), 1 + total // PIECE_BYTES)).foreach(_copy_piece)
    final = place(head[0][0])
    files.delete(final, False)
    if not files.rename(place(whole), final):
        raise OSError(f"can't move {whole} to {final}")
    delete_folder(spark, parts)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    keep_whitespace: bool = False,
    input_paths: list[str] | tuple[str, ...] = (),
    **options: str,
) -> None:
    """Write ``df`` as headed CSV into the folder ``path``, replacing what it held.

    ``single_file=True`` makes exactly one part file, which all tasks write together.
    ``keep_whitespace`` stops the writer from trimming text, for exact round trips.
    """
    refuse_overlap(df.sparkSession, path, input_paths)
    settings = {"header": "true", "timestampFormat": TIMESTAMP_FORMAT}
    if keep_whitespace:
        settings |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    settings |= options
    if single_file:
        _write_one_file(df, path, settings)
    else:
        df.write.mode("overwrite").options(**settings).csv(path)


def read_csv_checked(
    spark: SparkSession,
    path: str,
    schema: StructType,
    corrupt_column: str = "_corrupt_record",
    multiline: bool = True,
    **options: str,
) -> tuple[DataFrame, DataFrame]:
    """Read headed CSV with a declared schema, separating records that do not fit.

    Returns ``(rows, rejects)``: ``rows`` has exactly the declared columns;
    ``rejects`` holds the raw text of every malformed record (wrong field count
    or a value that does not parse as its type) with the file it came from.
    The parsed rows are persisted once, because Spark cannot filter on the
    corrupt-record column of an unpersisted scan.
    """
    parsed = read_csv(spark, path, schema, corrupt_column=corrupt_column, multiline=multiline, **options)
    parsed = parsed.withColumn("_source_file", F.col("_metadata.file_path")).persist()
    rows = parsed.where(F.col(corrupt_column).isNull()).select(*schema.fieldNames())
    rejects = parsed.where(F.col(corrupt_column).isNotNull()).select(
        F.col(corrupt_column).alias("record"), F.col("_source_file").alias("source_file")
    )
    return rows, rejects
