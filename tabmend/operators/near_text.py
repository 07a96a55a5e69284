"""Pairs of short texts that differ in at most two characters, found without comparing all with all."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

# Most characters that may be inserted, deleted or replaced. The keys below are made for two.
DISTANCE = 2
# Base of the polynomial hashes, and its inverse modulo 2 to the power of 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
# Places in a text are dealt over so many classes in turn.
CLASSES = 5
# Weights of the kinds of characters, and marks that keep apart the keys of longer texts on either side.
KINDS = np.array([pow(BASE, k + 2, 1 << 64) for k in range(16)], np.uint64)
MARKS = np.array([[0xBF58476D1CE4E5B9], [0x94D049BB133111EB]], np.uint64)


def shared_keys(text: str, side: int) -> np.ndarray:
    """Hashes of which a text shares one with every text of the other side (0 or 1) at most two changes away.

    Texts of one length either differ in two places at most, so that three of five classes
    of places are equal, or become equal when each loses one character. If one text is
    longer, it holds the same characters as the other once it has lost two and the other
    one or none. That leaves order aside and takes characters by 16 kinds, so there are few
    ways to lose two, however long the text is.
    """
    # The added blank gives an empty text a character to lose.
    codes = np.frombuffer(f"{text} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    powers = np.full(len(codes), BASE, np.uint64)
    powers[0] = 1
    terms = codes * np.cumprod(powers)
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    without_one = before[:-1] + (before[-1:] - before[1:]) * INVERSE

    classes = np.array([terms[k::CLASSES].sum(dtype=np.uint64) for k in range(CLASSES)])
    i, j = np.triu_indices(CLASSES, 1)
    equal_places = before[-1:] - classes[i] - classes[j] + KINDS[i] * KINDS[j + CLASSES] * np.uint64(len(codes))

    kinds, counts = np.unique(codes % np.uint64(len(KINDS)), return_counts=True)
    weights = KINDS[kinds]
    held = (weights * counts.astype(np.uint64)).sum(dtype=np.uint64, keepdims=True)
    i, j = np.triu_indices(len(kinds))
    lost = (i < j) | (counts[i] > 1)
    as_longer = held - weights[i[lost]] - weights[j[lost]] + MARKS[side]
    as_shorter = np.concatenate([held, held - weights]) + MARKS[1 - side]
    return np.unique(np.concatenate([without_one, equal_places, as_longer, as_shorter])).view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def _left_keys(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: shared_keys(t, 0))


@F.pandas_udf(ArrayType(LongType()))
def _right_keys(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: shared_keys(t, 1))


def _number(text: Column) -> Column:
    """Stands for a text while pairs are sought. Texts that share a number only cost a comparison more."""
    return F.xxhash64(text)


def _keyed(texts: DataFrame, keys: Column, number: str) -> DataFrame:
    """One row per text and key. The few texts are spread over all cores first, as each has many keys."""
    spread = texts.where("text IS NOT NULL").repartition(texts.sparkSession.sparkContext.defaultParallelism, "text")
    return spread.select(_number(F.col("text")).alias(number), F.explode(keys).alias("_key"))


def near_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """``text, other, distance``: every text of ``left`` with every text of ``right`` at most two changes away.

    A change inserts, deletes or replaces one character. Both tables have a column
    ``text``; NULL is near nothing, and each table should hold a text once.

    Pairs meet by an equality join on ``shared_keys``, and few others do. A text of n
    characters has n + 164 keys at most. All pairs that meet are compared in full.
    """
    text = F.col("text")
    # Spark's size estimate doesn't know how many keys a text has, so it might broadcast them all.
    pairs = _keyed(left, _left_keys(text), "_left").join(_keyed(right, _right_keys(text), "_right").hint("merge"), "_key")
    pairs = pairs.select("_left", "_right").distinct()
    found = pairs.join(left.select("text", _number(text).alias("_left")), "_left")
    found = found.join(right.select(text.alias("other"), _number(text).alias("_right")), "_right")
    # Spark gives -1 beyond the threshold.
    return found.select("text", "other", F.levenshtein("text", "other", DISTANCE).alias("distance")).where("distance >= 0")
