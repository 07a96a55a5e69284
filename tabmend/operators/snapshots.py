"""Stored tables whose whole content one small write replaces.

The rows lie in content folders. A list of pointers beside them says which folder is
current: the newest pointer counts. New content is written in full before its pointer
is, so readers find the whole old content or the whole new one, wherever a run stops,
and a folder without a pointer is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabmend.operators.dedup import latest_per_key
from tabmend.operators.merge import append_rows, read_or_none
from tabmend.session import delete_folder

_POINTERS = "number bigint, folder string"


class SnapshotTable:
    """A stored table at ``path`` with rows of ``schema``, in one folder for each value of ``partition_col``.

    Any number of readers may use it; writers take turns.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_col: str):
        self.spark, self.path, self.schema, self.partition_col = spark, path.rstrip("/"), schema, partition_col
        self._made: set[str] = set()

    def _newest(self) -> tuple[int, str | None]:
        pointers = read_or_none(self.spark, f"{self.path}/current", StructType.fromDDL(_POINTERS))
        newest = pointers.agg(F.max(F.struct("number", "folder"))).first()[0] if pointers is not None else None
        return tuple(newest) if newest else (0, None)

    def folder(self) -> str | None:
        """The folder of the current content, None before anything is stored."""
        name = self._newest()[1]
        return name and f"{self.path}/{name}"

    def read(self) -> DataFrame:
        """All rows that the table holds."""
        folder = self.folder()
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder).select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, keys: list[str]) -> None:
        """Make ``rows`` the whole content; ``keys`` spread a large partition over several files.

        The earlier content is deleted once the new one is current, if this object wrote
        it. Content of earlier runs stays on disk, unread; ``superseded`` lists it.
        """
        number, before = self._newest()
        name = f"rows-{uuid.uuid4().hex[:12]}"
        self._write(rows, name, keys)
        self._made.add(name)
        self._point_to(number + 1, name)
        if before in self._made:
            self._delete(before)

    def append(self, rows: DataFrame, keys: list[str]) -> None:
        """Add ``rows`` to the current content."""
        folder = self.folder()
        if folder is None:
            self.replace(rows, keys)
        else:
            append_rows(rows, folder, self.partition_col, keys)

    def compact(self, keys: list[str], order_col: str) -> DataFrame:
        """Keep only the row with the greatest ``order_col`` of each key; returns the rows stored before and after.

        Stopped at any point it loses no row, and another run completes the work. If no
        key has a second row, nothing is written.
        """
        stored = self.read()
        counts = {"before": stored.count(), "after": stored.select(*keys).distinct().count()}
        if counts["after"] < counts["before"]:
            self.replace(latest_per_key(stored, keys, order_col), [k for k in keys if k != self.partition_col])
        return self.spark.range(1).select(*[F.lit(n).cast("bigint").alias(f"rows_{name}") for name, n in counts.items()])

    def superseded(self) -> list[str]:
        """Folders of earlier content that still have a pointer; some may be gone. No reader needs them."""
        pointers = read_or_none(self.spark, f"{self.path}/current", StructType.fromDDL(_POINTERS))
        names = {r["folder"] for r in pointers.select("folder").collect()} if pointers is not None else set()
        return sorted(f"{self.path}/{n}" for n in names - {self._newest()[1]})

    def _write(self, rows: DataFrame, name: str, keys: list[str]) -> None:
        ordered = rows.repartitionByRange(F.col(self.partition_col), *[F.col(k) for k in keys])
        ordered.write.partitionBy(self.partition_col).parquet(f"{self.path}/{name}")

    def _point_to(self, number: int, name: str) -> None:
        """The one write that changes what readers see."""
        pointer = self.spark.createDataFrame([(number, name)], _POINTERS).coalesce(1)
        pointer.write.mode("append").parquet(f"{self.path}/current")

    def _delete(self, name: str) -> None:
        delete_folder(self.spark, f"{self.path}/{name}")
        self._made.discard(name)
