"""Near-duplicate documents by SimHash fingerprints, matched with a pigeonring filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.llm.components import connected_components
from tabmend.llm.storage import small_side, stored
from tabmend.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Shingles hashed at once, so that the longest text needs no more memory than this many.
CHUNK = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are separated by ASCII white space and only A-Z are lower-cased. A text
    of fewer words than a shingle is one shingle; one without words, or NULL, is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)))))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(shingles), CHUNK):
        part = shingles[at : at + CHUNK]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in part), "<u8", len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(2 * counts > len(shingles), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_hash, fp``: the SimHash of every document, and a hash that tells its text from others."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "text_hash"]].assign(fp=[fingerprint(t) for t in batch["text"]])

    text = F.col(text_col).cast("string")
    wanted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return wanted.mapInPandas(run, "doc_id long, text_hash long, fp long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """Shift and width of the ring's segments: 2 * max_bits + 1 of them, as even as 64 bits allow."""
    n = 2 * max_bits + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(value: Column, shift: int, width: int) -> Column:
    return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints that differ in at most ``max_bits`` bits.

    ``distinct`` has one row for each fingerprint ``fp``. The 64 bits form a ring
    of n segments. If two fingerprints differ in at most t bits, some segment
    starts a chain in which the first k segments together hold at most k*t/n
    differences, for every k. Two of 2t+1 segments are allowed none, so they are
    the join key; the budgets of the longer chains prune the pairs that meet there,
    and the full distance is the last chain.
    """
    ring = _segments(max_bits)
    n = len(ring)
    keys = F.array(
        *(
            F.struct(
                F.lit(i).alias("start"),
                _segment(F.col("fp"), *ring[i]).alias("first"),
                _segment(F.col("fp"), *ring[(i + 1) % n]).alias("second"),
            )
            for i in range(n)
        )
    )
    keyed = distinct.select("fp", F.inline(keys))
    left, right = keyed.withColumnRenamed("fp", "a"), keyed.withColumnRenamed("fp", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(False)
    for i in range(n):
        fits = F.col("start") == i
        for length in range(3, n + 1):
            mask = sum(((1 << w) - 1) << s for s, w in (ring[(i + k) % n] for k in range(length)))
            signed = mask - (1 << 64) if mask >> 63 else mask
            fits &= F.bit_count(differ.bitwiseAND(F.lit(signed).cast("long"))) <= length * max_bits // n
        chains |= fits
    pairs = left.join(right, ["start", "first", "second"]).where((F.col("a") < F.col("b")) & chains)
    return pairs.select("a", "b")


def near_duplicates(
    docs: DataFrame, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id, fp, component_id`` for every row of ``docs``; ``component_id``
    is the smallest ``doc_id`` of the group. Exact copies share a fingerprint, so a
    group of any size counts as one node when links are sought. NULL and empty
    texts have fingerprint 0 and form a group like any other. A NULL id is kept and
    never becomes a component id unless the whole group has none. Other columns are ignored.
    """
    found = _with_first(docs, max_bits, id_col, text_col)
    return found.select("doc_id", "fp", F.col("first.doc_id").alias("component_id"))


def _with_first(docs: DataFrame, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_hash, fp`` of every row, and ``first``: id and text hash of the first row of its group."""
    prints = stored(fingerprints(docs, id_col, text_col), "fingerprints")
    row = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    distinct = prints.groupBy("fp").agg(F.min(row).alias("least"))
    components = connected_components(link_fingerprints(distinct.select("fp"), max_bits))
    labelled = distinct.join(components, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("least").alias("first"))
    named = labelled.join(smallest, "component").select("fp", "first")
    return prints.join(named, "fp").select("doc_id", "text_hash", "fp", "first")


def drop_near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each near-duplicate group, whole and unchanged: that with the smallest ``doc_id``.

    Rows are told apart by id and text, so different texts that share an id, or have
    none, are judged each by its own group. A row without an id stays only if no row
    of its group has one.
    """
    groups = stored(_with_first(docs, max_bits), "near-duplicates")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    keys = groups.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), is_first.alias("_first"))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"].cast("string")) == F.col("_hash"))
    copies = small_side(stored(keys.where("not _first").select("_id", "_hash").distinct(), "near-copies"))
    kept = docs.join(copies, same, "left_anti")
    repeated = keys.where("_first").groupBy("_id", "_hash").count().where("count > 1").drop("count")
    if not repeated.isEmpty():
        once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(repeated, same, "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
