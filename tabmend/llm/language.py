"""Language identification with a string kernel, Nyström landmarks and kernel ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabmend.sources.tables import read_table

UNDETERMINED = "und"
# The kernel compares which n-grams of 1 to so many characters occur in two texts.
MAX_GRAM = 3
# N-grams are hashed to so many bits.
BITS = 18
# The model is fitted on at most so many documents of each language, and as many landmarks in all.
SAMPLE_PER_LANGUAGE = 500
LANDMARKS = 128
RIDGE = 1e-3
# Texts scored by one matrix product.
BATCH = 256

_GRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def grams(text: str) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a whole text; small and capital letters count as the same."""
    seen = np.zeros(1 << BITS, bool)
    # Long texts go in overlapping parts, which bounds memory and loses no n-gram.
    step = 1 << 18
    for at in range(0, len(text), step):
        part = text[at : at + step + MAX_GRAM - 1].lower()
        code = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        key = np.zeros(len(code), np.uint64)
        for n in range(min(MAX_GRAM, len(code))):
            key = key[: len(code) - n] * np.uint64(0x110000) + code[n:] + np.uint64(1)
            seen[(key * _GRAM_MULTIPLIER) >> np.uint64(64 - BITS)] = True
    return np.flatnonzero(seen)


@dataclass
class LanguageModel:
    """``columns`` maps an n-gram to its place in the landmark matrix (-1: in no landmark)."""

    languages: list[str]
    columns: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, found: list[np.ndarray]) -> np.ndarray:
        """Share of common n-grams of texts (rows) and landmarks, scaled by both sizes."""
        present = np.zeros((len(found), self.landmarks.shape[1]), np.float32)
        for row, hashes in enumerate(found):
            place = self.columns[hashes]
            present[row, place[place >= 0]] = 1
        sizes = np.sqrt([max(1, len(hashes)) for hashes in found])[:, None]
        return (present @ self.landmarks.T) / sizes

    def scores(self, found: list[np.ndarray]) -> np.ndarray:
        """One column for each language, 0 to 1, adding up to 1 in each row."""
        kernel = self.kernel(found)
        raw = np.hstack([kernel, np.ones((len(kernel), 1))]) @ self.weights
        raw = np.clip(raw, 1e-6, None)
        return raw / raw.sum(axis=1, keepdims=True)


def _fit(found: list[np.ndarray], labels: list[str], landmarks: int, ridge: float) -> LanguageModel:
    languages = sorted(set(labels))
    order = np.argsort([labels[: i + 1].count(label) for i, label in enumerate(labels)], kind="stable")
    chosen = [found[i] for i in order[:landmarks]]  # the languages take turns
    known = np.unique(np.concatenate(chosen)) if chosen else np.zeros(0, np.int64)
    columns = np.full(1 << BITS, -1, np.int32)
    columns[known] = np.arange(len(known))
    matrix = np.zeros((len(chosen), len(known)), np.float32)
    for row, hashes in enumerate(chosen):
        matrix[row, columns[hashes]] = 1 / np.sqrt(max(1, len(hashes)))
    model = LanguageModel(languages, columns, matrix, np.zeros((len(chosen) + 1, len(languages))))
    # Nyström: texts become vectors in which the landmark kernel is an inner product.
    own, vectors = np.linalg.eigh(model.kernel(chosen).astype(float))
    keep = own > 1e-6 * own.max(initial=0)
    project = vectors[:, keep] / np.sqrt(own[keep])
    seen = np.vstack([model.kernel(found[i : i + BATCH]) for i in range(0, len(found), BATCH)]) @ project
    seen = np.hstack([seen, np.ones((len(seen), 1))])
    # One ridge regression for each language against the rest.
    target = np.array([[label == language for language in languages] for label in labels], float)
    gram = seen.T @ seen + ridge * len(seen) * np.eye(seen.shape[1])
    solved = np.linalg.solve(gram, seen.T @ target)
    model.weights = np.vstack([project @ solved[:-1], solved[-1:]])
    return model


def train(
    labelled: DataFrame,
    per_language: int = SAMPLE_PER_LANGUAGE,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel | None:
    """Fit on at most ``per_language`` documents of each ``lang``, chosen by a hash of ``doc_id``.

    ``labelled`` has ``doc_id, text, lang``. Rows without a language or text do
    not count, and a chosen text without a letter is left out; None is returned if no
    row is left. The sample
    does not grow with the table; its texts stay in the tasks, and only their n-gram
    hashes reach the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # The model holds a column for each language, so their counts are few enough to broadcast.
    counts = F.broadcast(usable.groupBy(F.col("lang").alias("counted")).agg(F.count("*").alias("rows")))
    draw = F.xxhash64("doc_id")
    # About twice the wanted rows pass by their draw alone, so no task sorts all rows of a language.
    share = F.lit(2.0 * per_language) / F.col("rows")
    drawn = usable.join(counts, F.col("lang") == F.col("counted")).where(draw / F.lit(2.0**64) + 0.5 <= share)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "doc_id"))
    chosen = drawn.select("doc_id", "lang").withColumn("turn", turn).where(F.col("turn") <= per_language)
    ids = [r["doc_id"] for r in chosen.select("doc_id").collect()]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [grams(t).astype("<i4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "grams": found})

    sample = usable.where(F.col("doc_id").isin(ids)).where(has_letter(F.col("text"))).select("doc_id", "text", "lang")
    rows = sample.mapInPandas(run, "doc_id long, lang string, grams binary").collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"], r["lang"]))
    if not rows:
        return None
    return _fit([np.frombuffer(r["grams"], "<i4") for r in rows], [r["lang"] for r in rows], landmarks, ridge)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row of ``docs``, from its whole ``text``.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text if
    there is no model. Ties go to the language that comes first. Columns of ``docs``
    with these two names are replaced; all others are kept.
    """
    docs = docs.drop("lang_pred", "lang_score")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            names, best = np.full(len(series), UNDETERMINED, object), np.zeros(len(series))
            rows = np.flatnonzero(series.notna()) if sent.value else []
            for at in range(0, len(rows), BATCH):
                part = rows[at : at + BATCH]
                scores = sent.value.scores([grams(series.iloc[i]) for i in part])
                names[part] = np.array(sent.value.languages, object)[scores.argmax(axis=1)]
                best[part] = scores.max(axis=1)
            yield pd.DataFrame({"lang": names, "score": best})

    text = F.col("text").cast("string")
    found = predict(F.when(has_letter(text), text))
    return docs.withColumn("_found", found).select(
        *(docs[c] for c in docs.columns), F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("lang_score")
    )


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
