"""Best-fit packing: documents packed whole into training sequences of a fixed length."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.llm.storage import stored
from tabmend.llm.tokens import tokenizer_path, word_encoder
from tabmend.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces packed together by one task. A group leaves at most a few sequences badly filled.
GROUP_PIECES = 100_000
# Texts tokenized at once.
TEXTS = 256

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize whole documents, end each with ``end_id`` and cut only those longer than ``capacity``.

    Returns one row per piece: ``doc_id, piece`` (from 0), ``start`` and ``length`` in
    tokens, ``ids`` (little-endian unsigned 32-bit; NULL unless ``with_ids``) and their
    ``ids_crc32``. A NULL or empty text is one piece that holds only the end id.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, step = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part, rows = batch.iloc[at : at + TEXTS], []
                for doc, ids in zip(part["doc_id"], encoder.encode(part["text"].tolist())):
                    ids += end
                    for k, first in enumerate(range(0, len(ids), step)):
                        cut = ids[first : first + step]
                        rows.append(
                            (doc, k, first // 4, len(cut) // 4, cut if with_ids else None, zlib.crc32(cut))
                        )
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    wanted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return wanted.mapInPandas(run, PIECE_SCHEMA)


def best_two_fit(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, int]:
    """Pack pieces of the given lengths (1 to ``capacity``) into bins; none is split.

    Each bin takes the longest piece that still fits, again and again. If a gap is
    left, the bin's smallest piece goes back for the two unpacked pieces that fit the
    gap it leaves most tightly, provided they fill more than it did. Returns each
    piece's bin and offset, and the number of bins.
    """
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    taken = np.concatenate(([0], np.cumsum(counts)[:-1]))  # next unpacked piece of each length, in ``order``
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sizes, left, n = np.arange(capacity + 1), len(lengths), 0
    while left:
        fits = np.maximum.accumulate(np.where(counts > 0, sizes, 0))  # longest piece of at most this length
        content, gap = [], capacity
        while gap:
            size = int(fits[gap])
            while size and not counts[size]:
                size = int(fits[size - 1])
            if not size:
                break
            content.append(size)
            counts[size] -= 1
            gap -= size
        if gap and len(content) > 0:
            pair = _tightest_pair(counts, gap + content[-1])
            if sum(pair) > content[-1]:
                counts[content.pop()] += 1
                for size in pair:
                    counts[size] -= 1
                content += pair
        at = 0
        for size in content:
            piece = order[taken[size]]
            taken[size] += 1
            bins[piece], offsets[piece] = n, at
            at += size
        left -= len(content)
        n += 1
    return bins, offsets, n


def _tightest_pair(counts: np.ndarray, gap: int) -> list[int]:
    """Two unpacked lengths with the largest sum up to ``gap``; empty if no two fit."""
    present = counts[: gap + 1] > 0
    fits = np.maximum.accumulate(np.where(present, np.arange(gap + 1), 0))
    long = np.flatnonzero(present)
    long = long[2 * long >= gap - long[0]] if len(long) else long
    short = fits[np.minimum(gap - long, long)]
    # Twice the same length needs two such pieces; with one, the next shorter length is its partner.
    alone = (short == long) & (counts[long] < 2)
    short = np.where(alone, fits[np.maximum(long - 1, 0)], short)
    if not len(long) or not short.any():
        return []
    best = int(np.argmax(np.where(short > 0, long + short, 0)))
    return [int(long[best]), int(short[best])]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` and a ``number`` of their own, by best-two-fit.

    The pieces are dealt by a hash of their number into groups of about ``group_pieces``,
    and each group is packed by one task, so neither one source, long documents nor
    missing ids can make a group grow. Every row is packed once, repeated rows too. No rows give no sequences.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        bins, offsets, _ = best_two_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=bins * groups + group["pack_group"], offset=offsets).drop(columns="pack_group")

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("number"), F.lit(groups)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack_group").applyInPandas(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Each document's tokens and where they go: one row per piece with its sequence and place in it.

    The ``ids`` of a sequence's pieces, joined by ``offset``, are the sequence. They are
    left out unless ``with_ids``. Packing itself moves only lengths and checksums, so
    no task holds the ids of a whole group.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    pieces = token_pieces(docs, tokenizer or tokenizer_path(), with_ids=with_ids)
    # Ids of documents may repeat or be missing, so pieces meet their tokens again by number.
    pieces = pieces.withColumn("number", F.monotonically_increasing_id())
    pieces = stored(pieces if with_ids else pieces.drop("ids"), "token-pieces")
    placed = pack(pieces.drop("ids"))
    if with_ids:
        placed = placed.join(pieces.select("number", "ids"), "number")
    ids = ["ids"] if with_ids else []
    return placed.select("doc_id", "piece", "start", "length", *ids, "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where all documents go in sequences of 4096 tokens, without the tokens."""
    return pack_documents(read_table(spark, folder, "documents"), with_ids=False)
