"""Importance resampling, quality rules and periodic runs against plain Python versions, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmend.llm import periods, quality, resample
from tabmend.llm.prefix_crc import run_crcs
from tests.conftest import data_dir

PROSE = "The quick brown fox jumps over the lazy dog while twenty other animals look on and wonder what it is all about today"
# Made up for the tests: odd texts, copies, one very long text, and columns named like the results.
TEXTS = [
    None, "", " \t\n", "a", "a b", PROSE, PROSE, PROSE + " again", "x " * 40_000, "Ünï ΣΑΣ İ 12²   it's\x0bé" * 9,
    "la la la la la la la fin", "one two\none two\n\n \none two\r\n<|#|>" * 4, " ".join(f"w{i % 7}" for i in range(60)),
]
SCHEMA = "doc_id long, text string, importance int, quality string, repetition string, n_words int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "q", "r", 0) for i, t in enumerate(TEXTS)] + [(5, PROSE, 1, "q", "r", 0), (None, PROSE, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("longest", [1, 3])
def test_crcs_of_all_runs(longest):
    rng = random.Random(longest)
    texts = [[bytes(rng.choices(b"abc", k=rng.choice([1, 2, 31, 32, 33, 1100, 40_000]))) for _ in range(n)] for n in (0, 1, 9, 2, 0)]
    expected = [
        (zlib.crc32(b" ".join(t[i : i + n])), k)
        for n in range(1, longest + 1) for k, t in enumerate(texts) for i in range(len(t) - n + 1)
    ]
    crcs, owners = run_crcs(texts, longest)
    assert list(zip(crcs.tolist(), owners.tolist())) == expected
    assert len(run_crcs([[], []], longest)[0]) == 0


def plain_importance(docs, target):
    def buckets(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]

    raw, wanted = Counter(b for _, t in docs for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    s, t = sum(raw.values()), sum(wanted.values())
    found = []
    for doc, text in docs:
        own = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((raw[b] + 1) * (t + 10_000)))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        found.append((doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    return found


def test_importance(spark, docs):
    target = spark.createDataFrame([(PROSE,), (None,), ("la la",)], "text string")
    found = resample.with_importance(docs, target)
    assert set(found.columns) == set(docs.columns)
    ranked = resample.rank_importance(found, percent=50)
    expected = plain_importance([(r["doc_id"], r["text"]) for r in docs.collect()], [PROSE, None, "la la"])
    rows = ranked.collect()
    assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in rows) == Counter(expected)
    order = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(order) // 2 + 1))
    assert [r["doc_id"] for r in drawn] == [r[0] for r in order[: len(order) // 2]]
    kept = resample.resample(docs, target, percent=50)
    assert kept.columns == docs.columns and kept.where("importance = 1 or doc_id is null").count() == kept.count() >= len(drawn)
    assert resample.resample(docs.limit(0), target).count() == resample.resample(docs, target, percent=0).count() == 0


def plain_counts(text):
    text = text or ""
    words, lines, again = plain_words(text), [], set()
    windows = Counter(zip(words, words[1:], words[2:]))
    for i in range(len(words) - 2):
        if windows[tuple(words[i : i + 3])] > 1:
            again |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if plain_words(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_counts(spark, docs):
    found = quality.with_quality(docs, docs.limit(0))
    assert set(found.columns) == set(docs.columns) and found.count() == docs.count()
    for r in found.select("text", "quality", quality.is_good(F.col("quality")).alias("good")).collect():
        counts = plain_counts(r["text"])
        assert tuple(r["quality"])[:5] == counts and abs(r["quality"]["score"]) < 1e-9
        assert r["good"] == (counts[0] >= 50 and 2 * counts[4] <= counts[0])
    assert quality.with_quality(docs.limit(0), docs).count() == 0


def test_quality_of_texts_that_were_not_trusted(spark):
    """The verdict finds documents labelled as bad, although only other documents are learned from."""
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    found = quality.with_quality(spark.read.parquet(data_dir("sf0.1") + "/documents.parquet"), labels.where("quality = 1 and doc_id % 2 = 0"))
    judged = found.select("doc_id", "text", F.col("quality.score").alias("score")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    judged = judged.where("length(text) > 300").withColumn("good", F.col("score") >= quality.LEAST_SCORE)
    shares = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("good").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.5


def plain_runs(words, times, least):
    found = []
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(least, times * period) and not any(r[:2] == (at, length) for r in found):
                found.append((at, length, period))
            at = end + 1
    return sorted(found)


def test_longest_lyndon_words():
    rng = random.Random(2)
    for _ in range(300):
        word = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(24))]
        starts = range(len(word))
        longest = [
            max(n for n in range(1, len(word) - i + 1) if all(word[i : i + n] < word[i + k : i + n] for k in range(1, n))) for i in starts
        ]
        assert periods.lyndon_lengths(word) == longest


@pytest.mark.parametrize("times, least", [(2, 2), (3, 4), (4, 6)])
def test_runs_match_all_periods(times, least):
    rng = random.Random(times)
    for _ in range(400):
        word = [rng.randrange(3) for _ in range(rng.randrange(12))] + [rng.randrange(3) for _ in range(rng.randrange(1, 5))] * rng.randrange(9)
        assert periods.find_runs(np.array(word, np.int64), times, least) == plain_runs(word, times, least)


def test_repetition(docs):
    found = periods.with_runs(docs)
    assert set(found.columns) == set(docs.columns) and found.count() == docs.count()
    for r in found.withColumn("longest", periods.longest_run(F.col("repetition.runs"))).collect():
        words = plain_words(r["text"])
        runs = plain_runs(words, 4, 6) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r["repetition"]["runs"]] == runs
        assert r["repetition"]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=None)
        assert (tuple(r["longest"]) if r["longest"] else None) == best
    assert periods.with_runs(docs.limit(0)).count() == 0
