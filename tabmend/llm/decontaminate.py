"""Benchmark decontamination: find benchmark passages in training documents by word windows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.llm.storage import small_side, stored
from tabmend.sources.tables import read_table

WINDOW_WORDS = 13
# A document is contaminated if at least one in so many of its words lies inside benchmark windows.
ONE_WORD_IN = 20
# Benchmark text held by one task at a time; a larger benchmark is searched for in several passes.
BLOCK_BYTES = 32 << 20

# What is found in one document.
FOUND = "struct<n_words: bigint, ranges: array<struct<start: bigint, end: bigint>>, items: array<string>>"

# Bytes of words in lower case; every other byte separates words.
_WORD_BYTES = bytes(
    c if c >= 0x80 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WindowSet:
    """The word windows of some benchmark items, as sorted hashes beside the numbered words of all items.

    This takes a few numbers for each word. Places with an equal hash are compared word by word.
    """

    def __init__(self, items: list[tuple[str, str]], size: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        numbered, by_length = [], {}
        self.starts = np.zeros(len(items) + 1, np.int64)
        for i, (_, text) in enumerate(items):
            words = words_of(text)
            numbered.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words], np.int32))
            self.starts[i + 1] = self.starts[i] + len(words)
            length = min(size, len(words))
            if length:
                by_length.setdefault(length, []).append(np.arange(self.starts[i], self.starts[i + 1] - length + 1))
        self.words = np.concatenate([np.zeros(0, np.int32), *numbered])
        # Per length of a window: its hashes in order, where each starts, and marks for first and last words,
        # which rule out nearly every place before it is hashed.
        self.windows = {}
        for length, parts in by_length.items():
            places = np.concatenate(parts)
            keys = self._keys(self.words, places, length)
            order = np.argsort(keys, kind="stable")
            marks = np.zeros(1 << max(16, (8 * len(places)).bit_length()), bool)
            marks[self._slots(self.words, places, length, len(marks))] = True
            self.windows[length] = keys[order], places[order].astype(np.int32), marks

    @staticmethod
    def _keys(words: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
        keys = np.zeros(len(places), np.uint64)
        for i in range(length):
            keys = (keys ^ words[places + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
        return keys

    @staticmethod
    def _slots(words: np.ndarray, places: np.ndarray, length: int, size: int) -> np.ndarray:
        first, last = words[places].astype(np.int64), words[places + length - 1].astype(np.int64)
        return (first * 0x9E3779B1 ^ last * 0x85EBCA6B) >> 7 & (size - 1)

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (end exclusive) of all windows that occur, and the items they come from."""
        known = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int32, len(words))
        ranges, items = [], set()
        unknown = np.concatenate(([0], np.cumsum(known < 0)))
        for length, (keys, places, marks) in self.windows.items():
            if len(known) < length:
                continue
            # Windows without any unknown word.
            clean = np.flatnonzero(unknown[length:] == unknown[:-length])
            likely = clean[marks[self._slots(known, clean, length, len(marks))]]
            if not len(likely):
                continue
            found = self._keys(known, likely, length)
            first, last = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
            seen: dict[int, int] = {}  # where a window stands that this text had before
            for at, low, high in zip(likely.tolist(), first.tolist(), last.tolist()):
                own = known[at : at + length]
                if low not in seen or not np.array_equal(self.words[seen[low] : seen[low] + length], own):
                    equal = [p for p in places[low:high].tolist() if np.array_equal(self.words[p : p + length], own)]
                    if not equal:
                        continue
                    seen[low] = equal[0]
                    items.update(self.items[i] for i in np.searchsorted(self.starts, equal, "right") - 1)
                ranges.append((at, at + length))
        return ranges, items


def _search(windows: Broadcast[WindowSet]) -> Callable[[Column], Column]:
    @F.pandas_udf(FOUND)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            rows = []
            for text in series:
                words = words_of(text)
                ranges, ids = windows.value.hits(words)
                rows.append((len(words), _merged(ranges), sorted(ids)))
            yield pd.DataFrame(rows, columns=["n_words", "ranges", "items"])

    return search


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search every whole document for word windows of the benchmark items.

    A window is ``window_words`` consecutive words of an item; a shorter item is one
    window. Adds to every row of ``docs`` a column ``benchmark`` with ``n_words``;
    ``ranges``, the word ranges (start, end exclusive) that windows cover; and
    ``items``, the ids of the items they come from, sorted as text. NULL and empty
    texts have no words and no ranges; items without text or id match nothing. A
    column of that name is replaced; all others are kept.

    The windows of one block of items, at most about ``block_bytes`` of text, are sent
    to the tasks as sorted hashes. A larger benchmark is searched for in several passes,
    so no task ever holds more than a block; a pass stores only what it found.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string")).dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Twice as many blocks as bytes ask for, as hashing deals items out unevenly.
    blocks = 1 if total <= block_bytes else math.ceil(2 * total / block_bytes)
    docs, text, context = docs.drop("benchmark"), F.col("text").cast("string"), docs.sparkSession.sparkContext
    passes = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        search = _search(context.broadcast(WindowSet([tuple(r) for r in part.collect()], window_words)))
        if blocks == 1:
            return docs.withColumn("benchmark", search(text))
        keyed = docs.select(F.xxhash64(text).alias("_hash"), search(text).alias("_found"))
        passes.append(stored(keyed.where(F.size("_found.items") > 0).distinct(), "benchmark-hits"))
    every = passes[0]
    for found in passes[1:]:
        every = every.union(found)
    hits = small_side(stored(_joined_blocks(every), "benchmark-hits"))
    nothing = _search(context.broadcast(WindowSet([])))
    found = docs.withColumn("benchmark", nothing(text)).join(hits, F.xxhash64(text) == F.col("_hash"), "left")
    return found.withColumn("benchmark", F.coalesce("_joined", "benchmark")).drop("_joined", "_hash")


def _joined_blocks(found: DataFrame) -> DataFrame:
    """``_hash, _joined``: what all blocks found in one text, as one value."""

    def merge(acc: Column, r: Column) -> Column:
        last = F.get(acc, F.size(acc) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], r["end"]).alias("end"))
        touch = (F.size(acc) > 0) & (r["start"] <= last["end"])
        return F.when(touch, F.array_append(F.slice(acc, F.lit(1), F.size(acc) - 1), joined)).otherwise(
            F.array_append(acc, r)
        )

    none = F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")
    ranges, items = (F.flatten(F.collect_list(f"_found.{name}")) for name in ("ranges", "items"))
    texts = found.groupBy("_hash").agg(F.max("_found.n_words").alias("n_words"), ranges.alias("ranges"), items.alias("items"))
    joined = F.struct(
        "n_words",
        F.aggregate(F.array_sort("ranges"), none, merge).alias("ranges"),
        F.array_sort(F.array_distinct("items")).alias("items"),
    )
    return texts.select("_hash", joined.alias("_joined"))


def _merged(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def words_hit(found: Column) -> Column:
    """Number of words inside the ranges of a ``benchmark`` column."""
    return F.aggregate(found["ranges"], F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])


def is_contaminated(found: Column, one_word_in: int = ONE_WORD_IN) -> Column:
    """Whether a ``benchmark`` column has at least one hit word, and one in ``one_word_in`` of all words."""
    return (words_hit(found) > 0) & (words_hit(found) * one_word_in >= found["n_words"])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, items found, and whether it is contaminated."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("benchmark")
    return benchmark_hits(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        words_hit(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
    )
