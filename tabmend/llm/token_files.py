"""Token ids of a corpus in compressed, checksummed segments, in the order of the documents' ids."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.llm.range_coder import BLOCK_IDS, decode, encode
from tabmend.llm.tokens import tokenizer_path, word_encoder
from tabmend.session import run_folder
from tabmend.sources.tables import read_table

END_ID = 2
# A segment is closed once it holds so many ids; a longer document makes a longer one.
SEGMENT_IDS = 4_000_000
# Texts tokenized at once.
TEXTS = 256

_SEGMENT = "part int, part_start long, ids long, documents binary, lengths binary, coded binary"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize whole documents and write their ids to ``path``, ordered by ``doc_id``.

    Each document ends with ``end_id``; a NULL or empty text is that id alone. The
    folder is a table of segments. A segment holds whole documents: their ids
    (``documents``) and numbers of tokens (``lengths``) as little-endian 64-bit
    integers, and the token ids as coded by ``range_coder`` (``coded``). ``part`` and
    ``part_start`` give its place. Documents are dealt out by ranges of ``doc_id``, so
    any number of tasks can write; rows without an id come first.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, encoder, end = TaskContext.get().partitionId(), word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        start, held, names, texts = 0, 0, [], []

        def segment() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), "<u4")
            lengths = np.array([len(t) // 4 for t in texts], "<i8")
            # Blocks are coded side by side, so a short segment is cut into shorter ones.
            block = min(BLOCK_IDS, max(256, len(ids) // 2048))
            row = (part, start, len(ids), np.array(names, "<i8").tobytes(), lengths.tobytes(), encode(ids, block))
            return pd.DataFrame([row], columns=[c.split()[0] for c in _SEGMENT.split(", ")])

        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                rows = batch.iloc[at : at + TEXTS]
                for name, ids in zip(rows["doc_id"].tolist(), encoder.encode(rows["text"].tolist())):
                    names.append(name)
                    texts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= SEGMENT_IDS:
                        yield segment()
                        start, held, names, texts = start + held, 0, [], []
        if texts:
            yield segment()

    # A missing id is written as the smallest number, which sorts it first.
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    wanted = docs.select(number.alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = wanted.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(run, _SEGMENT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read ``write_tokens`` output: ``doc_id, start, n_tokens, ids, ids_crc32`` per document.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian
    unsigned 32-bit integers (NULL unless ``with_ids``). A damaged block raises an error.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                names, lengths = np.frombuffer(row.documents, "<i8"), np.frombuffer(row.lengths, "<i8")
                data = decode(row.coded).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                cuts = [data[4 * a : 4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pd.DataFrame({
                    "doc_id": names,
                    "start": row.start + ends - lengths,
                    "n_tokens": lengths,
                    "ids": cuts if with_ids else None,
                    "ids_crc32": [zlib.crc32(c) for c in cuts],
                })

    segments = spark.read.parquet(path)
    # One row for each task that wrote, so this is small however long the corpus is.
    parts = segments.groupBy("part").agg(F.sum("ids").alias("ids")).orderBy("part").collect()
    starts = dict(zip([p["part"] for p in parts], np.cumsum([0, *(p["ids"] for p in parts)]).tolist()))
    before = spark.createDataFrame(list(starts.items()), "part int, before long")
    placed = segments.join(F.broadcast(before), "part").select(
        (F.col("before") + F.col("part_start")).alias("start"), "documents", "lengths", "coded"
    )
    found = placed.mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents, read them back, and list where each document's are."""
    path = run_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_path())
    return read_tokens(spark, path, with_ids=False).drop("ids")
