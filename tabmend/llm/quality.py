"""Quality rules: counts that betray junk, and how much a text reads like trusted ones.

Trusted texts and the whole corpus are each described by a multinomial over hashed byte
n-grams. A text's score is the mean log-likelihood ratio of its n-grams between the two,
so texts of any length are held to the same bar, and equal texts get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.llm.batches import slices
from tabmend.llm.word_windows import covered, numbered, repeated_windows
from tabmend.sources.tables import read_table

NGRAM_BYTES = 3
BUCKETS = 1 << 15
# The trusted multinomial is learned from at most so many documents.
TRUSTED_DOCUMENTS = 20_000
# The trusted counts are smoothed by so many n-grams that are spread as in the whole corpus, so
# that few trusted texts say little, rather than condemning whatever they happen to lack.
PRIOR_NGRAMS = 1 << 20
# Texts whose n-grams are on average less likely than this in trusted texts are dropped (natural logarithm).
LEAST_SCORE = -0.1
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"

FOUND = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def ngram_buckets(text: bytes) -> np.ndarray:
    """The bucket of every byte n-gram of a text."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    n = max(0, len(data) - NGRAM_BYTES + 1)
    packed = np.zeros(n, np.uint32)
    for i in range(NGRAM_BYTES):
        packed = packed << np.uint32(8) | data[i : i + n]
    return packed * np.uint32(0x9E3779B1) >> np.uint32(33 - BUCKETS.bit_length())


def text_counts(text: str) -> list[int]:
    """Words, characters in words, symbols, repeated lines, and words inside windows of words that occur again."""
    data = text.encode("utf-8", "surrogatepass")
    sizes = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    again = covered(repeated_windows(numbered(words), WINDOW_WORDS), WINDOW_WORDS)
    return [
        len(words),
        len(text) - int(sizes[list(SPACES)].sum()),
        int(sizes[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        int(again.sum()) if len(words) >= WINDOW_WORDS else 0,
    ]


def learn_gains(docs: DataFrame, trusted: DataFrame, most: int = TRUSTED_DOCUMENTS) -> np.ndarray:
    """Per bucket, the log-likelihood ratio of an n-gram between trusted texts and all texts.

    ``trusted`` has a column ``doc_id``. At most ``most`` of its ids, chosen by a hash, are
    sent to the tasks, so texts are never shuffled; all texts of ``docs`` are counted.
    Without any trusted text every gain is 0.
    """
    chosen = trusted.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    marked = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen.withColumn("trusted", F.lit(True))), "doc_id", "left"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, is_trusted in zip(batch["text"], batch["trusted"].notna()):
                counts = np.bincount(ngram_buckets((text or "").encode("utf-8", "surrogatepass")), minlength=BUCKETS)
                total[0] += counts
                if is_trusted:
                    total[1] += counts
        used = np.flatnonzero(total[0])
        yield pd.DataFrame({"bucket": used, "every": total[0, used], "trusted": total[1, used]})

    found = marked.select("text", "trusted").mapInPandas(run, "bucket long, every long, trusted long")
    sums = np.zeros((2, BUCKETS))
    for row in found.groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("trusted").alias("trusted")).collect():
        sums[:, row["bucket"]] = row["every"], row["trusted"]
    usual = (sums[0] + 1) / (sums[0].sum() + BUCKETS)
    return np.log((sums[1] + PRIOR_NGRAMS * usual) / (sums[1].sum() + PRIOR_NGRAMS) / usual)


def with_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with a column ``quality``: the counts of ``text_counts`` and the ``score`` of every whole text.

    NULL counts as an empty text; texts too short for an n-gram score 0. A column named
    ``quality`` is replaced, all others are kept. Repeated rows are judged alike.
    """
    gains = learn_gains(docs, trusted)

    @F.pandas_udf(FOUND)
    def judge(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in series:
            rows = []
            for text in (t for texts in slices(batch) for t in texts):
                found = gains[ngram_buckets(text.encode("utf-8", "surrogatepass"))]
                rows.append((*text_counts(text), found.mean() if len(found) else 0.0))
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in FOUND.split(", ")])

    return docs.drop("quality").withColumn("quality", judge(F.col("text").cast("string")))


def fails_counts(found: Column) -> Column:
    """Whether a text is too short or mostly repeats itself."""
    return (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])


def is_good(found: Column, least_score: float = LEAST_SCORE) -> Column:
    """Whether a text passes the counts and reads enough like trusted texts."""
    return ~fails_counts(found) & (found["score"] >= least_score)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, score and verdict of every document; those labelled as good are trusted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("quality")
    return with_quality(docs, read_table(spark, folder, "labels").where("quality = 1")).select(
        "doc_id",
        *(found[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        fails_counts(found).alias("base_failed"),
        is_good(found).alias("kept"),
        found["score"].alias("score"),
    )
