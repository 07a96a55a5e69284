"""Remove long strings that occur more than once anywhere in a corpus, to the byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.llm.storage import stored
from tabmend.sources.tables import read_table

MIN_BYTES = 200
# Every string of MIN_BYTES is filed under one anchor: the substring of this length with the smallest hash.
ANCHOR_BYTES = 100

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, base, np.uint64))))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


class Text:
    """The bytes of a document with a hash of any substring, and the anchor of every long string in it."""

    def __init__(self, text: str | None, length: int = MIN_BYTES):
        self.data = (text or "").encode("utf-8", "surrogatepass")
        self.length, self.size = length, len(self.data)
        if self.size < length:
            self.chosen = self.firsts = np.zeros(0, np.int64)
            return
        room = 1 << max(16, self.size.bit_length())
        values = _VALUES[np.frombuffer(self.data, np.uint8)] * _powers(int(_BASE), room)[: self.size]
        self._sums = np.concatenate(([np.uint64(0)], np.cumsum(values)))
        self._undo = _powers(int(_INVERSE), room)
        starts = np.arange(self.size - ANCHOR_BYTES + 1)
        # The smallest hash wins, then the last place, so equal strings have their anchor at the same offset.
        bits = np.uint64(self.size.bit_length())
        least = self.hashes(starts, starts + ANCHOR_BYTES) >> bits << bits | (self.size - starts).astype(np.uint64)
        width, span = 1, length - ANCHOR_BYTES + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if span > width:
            least = np.minimum(least[: width - span], least[span - width :])
        self.chosen = self.size - (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        # Strings filed under one anchor start in a row.
        self.firsts = np.flatnonzero(np.concatenate(([True], self.chosen[1:] != self.chosen[:-1])))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[ends] - self._sums[starts]) * self._undo[starts])


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = []
        for doc, value in zip(batch["doc"], batch["text"]):
            text = Text(value)
            if len(text.firsts):
                start, at = text.firsts, text.chosen[text.firsts]
                end = np.append(start[1:], len(text.chosen)) - 1 + text.length
                shape = (at - start) * 1_000_003 + (end - at)
                around = text.hashes(start, end) ^ _mixed(shape.astype(np.uint64))
                parts.append(pd.DataFrame({
                    "doc": doc, "start": start, "end": end,
                    "anchor": _signed(text.hashes(at, at + ANCHOR_BYTES)), "around": _signed(around),
                }))
        if parts:
            yield pd.concat(parts, ignore_index=True)


def _find_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc, value, places in zip(batch["doc"], batch["text"], batch["places"]):
            text = Text(value)
            starts = np.flatnonzero(np.isin(text.chosen, text.chosen[places]))
            strings = _signed(text.hashes(starts, starts + text.length))
            yield pd.DataFrame({"doc": doc, "start": starts, "offset": text.chosen[starts] - starts, "string": strings})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, value, starts, ends in zip(batch["doc_id"], batch["text"], batch["starts"], batch["ends"]):
            data = (value or "").encode("utf-8", "surrogatepass")
            if starts is None or not len(starts):
                rows.append((doc, len(data), 0, 0, data))
                continue
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, ends, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((doc, len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        found = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
        found["kept_sha256"] = [hashlib.sha256(kept).hexdigest() for kept in found["kept"]]
        yield found


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of ``MIN_BYTES`` bytes that also starts anywhere else.

    Returns one row for each row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans``
    (runs removed), ``kept`` (the remaining bytes, which may split a character) and
    ``kept_sha256``. Strings never cross documents, may overlap, and are judged on the
    input. NULL counts as empty. Of repeated rows, all lose their common strings.
    Other columns are ignored.

    Equal strings have equal anchors. An anchor that occurs once is settled, as is one
    whose strings are all the same wherever it occurs: the inside of a long repeat
    costs one row for about 50 bytes. Only where they differ, near the edges of
    repeats, are the single strings compared. All comparisons are counts by hash,
    so no task holds a group of copies. A task needs about 80 bytes of memory for each
    byte of its longest text.
    """
    value = F.col("text").cast("string")
    texts = docs.select(
        F.xxhash64("doc_id", value).alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), value.alias("text")
    )
    schema = "doc long, start int, end int, anchor long, around long"
    places = texts.drop("doc_id").mapInPandas(_find_anchors, schema)
    places = stored(places.withColumn("place", F.monotonically_increasing_id()), "repeat-anchors")
    kinds = places.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min("place").alias("first"))
    anchors = kinds.groupBy("anchor").agg(F.sum("copies").alias("places"), F.count("*").alias("kinds"))
    kinds = stored(kinds.join(anchors.where("places > 1").drop("places"), "anchor"), "repeat-kinds")
    # Places whose strings all occur elsewhere, and one example of each kind that has others beside it.
    marked = places.join(kinds, ["anchor", "around"]).select(
        "doc", "start", "end", (F.col("copies") > 1).alias("known"), F.expr("kinds > 1 and place = first").alias("example")
    )
    marked = stored(marked.where("known or example"), "repeat-places")
    examples = marked.where("example").groupBy("doc").agg(F.collect_list("start").alias("places"))
    asked = texts.join(examples, "doc").select("doc", "text", "places")
    strings = stored(
        asked.mapInPandas(_find_strings, "doc long, start int, offset int, string long"), "repeat-strings"
    )
    twice = strings.groupBy("string", "offset").agg(F.count("*").alias("copies")).where("copies > 1").drop("copies")
    edges = strings.join(twice, ["string", "offset"]).select("doc", "start", (F.col("start") + MIN_BYTES).alias("end"))
    covered = marked.where("known").select("doc", "start", "end").union(stored(edges, "repeat-edges"))
    covered = covered.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    covered = stored(covered, "repeats-covered")
    joined = texts.join(covered, "doc", "left").select("doc_id", "text", "starts", "ends")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return joined.mapInPandas(_cut, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated elsewhere, with a digest of what remains."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
