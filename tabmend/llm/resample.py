"""Importance resampling: draw the documents whose words look most like a target corpus.

Every run of words falls into one of a fixed number of buckets by its CRC. A bucket's
gain is the logarithm of how much more common it is in the target than in the documents;
the mean gain of a document is its weight. Adding Gumbel noise to the weights and keeping
the highest scores draws without replacement, with chances in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.llm.batches import slices
from tabmend.llm.decontaminate import words_of
from tabmend.llm.prefix_crc import run_crcs
from tabmend.llm.storage import stored
from tabmend.operators.positions import with_position
from tabmend.sources.tables import read_table

BUCKETS = 10_000
# Runs of 1 to this many words are counted.
LONGEST_RUN = 1
# Weights and noise are whole thousandths.
UNIT = 1000
SEED = "2024"
# Shorter documents are never drawn.
LEAST_WORDS = 20
PERCENT = 10


def _buckets(texts: list[str], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bucket and text number of every run, and the number of words of every text."""
    words = [words_of(t) for t in texts]
    crcs, owners = run_crcs(words, longest)
    return crcs % np.uint32(buckets), owners, [len(w) for w in words]


def bucket_counts(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all whole texts fall into each bucket.

    Each task adds up its own counts, so what is shuffled and what reaches the driver
    depends on the number of buckets, not on the texts.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                total += np.bincount(_buckets(texts, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    found = docs.select(F.col("text").cast("string")).mapInPandas(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of its share in the target over its share in the raw corpus, one added to each count."""
    more, all_raw, all_target = len(raw), float(raw.sum()), float(target.sum())
    return np.array(
        [
            math.floor(UNIT * math.log((t + 1.0) * (all_raw + more) / ((s + 1.0) * (all_target + more))))
            for s, t in zip(raw.tolist(), target.tolist())
        ]
    )


def _noise(doc_id: Column, seed: str) -> Column:
    """Gumbel noise from a hash of the id, the same in every run."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNIT * F.log(-F.log(uniform)))


def with_importance(
    docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: str = SEED
) -> DataFrame:
    """``docs`` with a column ``importance``: ``n_words``, ``n_features``, ``weight`` and ``score`` of each whole text.

    Both tables have a column ``text``. ``n_features`` counts the runs of words, repeats
    included; ``weight`` is their mean gain, rounded down, and 0 for texts without words,
    as NULL and empty ones are. ``score`` adds noise that depends on ``doc_id`` alone, so
    rows with one id share it. A column named ``importance`` is replaced, all others are kept.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in series:
            parts = []
            for texts in slices(batch):
                found, owners, n_words = _buckets(texts, longest, buckets)
                features = np.bincount(owners, minlength=len(texts))
                # Sums of whole numbers, exact as doubles up to 2 ** 53.
                total = np.bincount(owners, gains[found], len(texts)).astype(np.int64)
                parts.append(np.column_stack((n_words, features, total // np.maximum(features, 1))))
            yield pd.DataFrame(np.concatenate(parts), columns=["n_words", "n_features", "weight"])

    found = docs.drop("importance").withColumn("_found", weigh(F.col("text").cast("string")))
    score = F.col("_found.weight") + _noise(F.col("doc_id"), seed)
    return found.withColumn("importance", F.struct("_found.*", score.alias("score"))).drop("_found")


def rank_importance(found: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, the fields of ``importance`` and ``rank`` for every row that ``with_importance`` returned.

    Of the N texts with at least ``least_words`` words, the ``percent`` * N / 100 highest
    scores, rounded down, are drawn. ``rank`` numbers them from 1 by score, ties by smaller
    ``doc_id``, and is NULL for all others. Repeated rows are ranked one by one.
    """
    long_enough = F.col("n_words") >= least_words
    # Sorting by ranges reads its input twice, so the scores are written first.
    found = stored(found.select(F.col("doc_id").cast("long").alias("doc_id"), "importance.*"), "importance")
    placed = with_position(found, [long_enough.desc(), F.desc("score"), F.asc("doc_id")], "rank")
    drawn = percent * placed.where(long_enough).count() // 100
    return placed.withColumn("rank", F.when(long_enough & (F.col("rank") <= drawn), F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """The drawn rows of ``docs``, whole and unchanged.

    Texts are never shuffled: the last score drawn is the bar that the others are held to
    in another scan. Rows that share the id and score of the last one drawn all stay.
    """
    # A column of that name makes room for the scores.
    found = with_importance(docs.withColumnRenamed("importance", "_importance"), target)
    last = rank_importance(found, percent, least_words).orderBy(F.desc_nulls_last("rank")).first()
    if last is None or last["rank"] is None:
        return docs.limit(0)
    score, bar = F.col("importance.score"), F.lit(last["score"])
    tied = (score == bar) & (F.isnull("doc_id") | (F.col("doc_id") <= F.lit(last["doc_id"])))
    kept = found.where((F.col("importance.n_words") >= least_words) & ((score > bar) | tied)).drop("importance")
    return kept.withColumnRenamed("_importance", "importance").select(*docs.columns)


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document looks like the benchmark texts, and which tenth of them is drawn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_importance(docs, read_table(spark, folder, "benchmark"))
    return rank_importance(found).select("doc_id", "n_features", "weight", "score", "rank")
