"""Toxicity scores from gradient-boosted trees over text statistics, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabmend.llm.language import held_out
from tabmend.llm.storage import stored
from tabmend.sources.tables import read_table

THRESHOLD = 0.3
# The model is fitted on at most so many labelled documents of either class.
SAMPLE_PER_CLASS = 6000
# Words of the lexicon: at most so many, each in at least so many toxic texts and this share
# of them, and so many times as common there as in the rest.
LEXICON_WORDS = 500
LEXICON_TEXTS = 3
LEXICON_SHARE = 0.02
LEXICON_LIFT = 8.0
# A lexicon word counts as aimed at someone if a second person is at most so many words away.
NEAR_WORDS = 6
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch tu te toi ton ta tes vous votre vos "
    "usted ustedes tú ti tus vosotros vuestro".split()
)
FEATURES = (
    "lexicon_rate", "lexicon_count", "lexicon_kinds", "hidden_rate", "aimed_rate", "second_person_rate",
    "capital_rate", "shouted_rate", "exclamation_rate", "question_rate", "punctuation_rate", "digit_rate",
    "obfuscated_rate", "words",
)

_WORD = re.compile(r"[^\W\d_]+")
# A word with digits or signs in the place of letters, and the letters they stand for.
# It starts where a run of letters starts, so that a long run is looked at once.
_OBFUSCATED = re.compile(r"(?<![^\W\d_])[^\W\d_]+[0-9@$!*][0-9@$!*\w]*[^\W\d_]")
_HIDDEN = str.maketrans("013457@$!", "oieastasi")


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The ``FEATURES`` of one whole text. NULL and texts without words give zeros."""
    text = text or ""
    original = _WORD.findall(text)
    words = [w.lower() for w in original]
    n = max(1, len(words))
    hits = np.array([i for i, w in enumerate(words) if w in lexicon], int)
    second = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON], int)
    # Whether any second person lies between the first and the last place that is near enough.
    aimed = int((np.searchsorted(second, hits - NEAR_WORDS) < np.searchsorted(second, hits + NEAR_WORDS, "right")).sum())
    odd = _OBFUSCATED.findall(text)
    hidden = sum(w.lower().translate(_HIDDEN) in lexicon for w in odd)
    chars = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=128)
    size = max(1, int(chars.sum()))
    signs = chars[33:48].sum() + chars[58:65].sum() + chars[91:97].sum() + chars[123:127].sum()
    return [
        len(hits) / n, len(hits), len({words[i] for i in hits}), hidden / n, aimed / n, len(second) / n,
        chars[65:91].sum() / size, sum(len(w) > 1 and w.isupper() for w in original) / n, chars[33] / size,
        chars[63] / size, signs / size, chars[48:58].sum() / size, len(odd) / n, np.log1p(len(words)),
    ]


def with_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``doc_id`` and the ``FEATURES`` of every row's whole ``text``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([text_features(t, lexicon) for t in batch["text"]], float).reshape(-1, len(FEATURES))
            found = pd.DataFrame(rows, columns=FEATURES)
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    schema = "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, schema)


def learn_lexicon(docs: DataFrame, sample: DataFrame) -> frozenset[str]:
    """Words far more common in toxic documents than in others, by number of distinct texts.

    ``sample`` (``doc_id, toxic``) is of bounded size, so it is broadcast and only its
    texts are split into words.
    """
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["text"])
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    words = texts.select("toxic", F.explode(F.array_append(words, F.lit("")))).groupBy(F.col("col").alias("word"))
    counts = stored(words.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")), "toxic-words")
    total = counts.where("word = ''").first()  # the empty word stands for every text
    if not total or not total["bad"]:
        return frozenset()
    share = F.col("bad") / F.lit(total["bad"])
    usual = (F.col("good") + 1) / F.lit(total["good"] + 1)
    chosen = counts.where("word <> ''").where(
        (F.col("bad") >= LEXICON_TEXTS) & (share >= LEXICON_SHARE) & (share >= LEXICON_LIFT * usual)
    )
    return frozenset(r["word"] for r in chosen.orderBy(F.desc("bad"), "word").limit(LEXICON_WORDS).collect())


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely ``labels.toxic`` is 1, from the text alone.

    ``labels`` (``doc_id, toxic``) holds the rows to learn from; at most ``per_class``
    of each class are used, chosen by a hash of the id, and weighted so that both classes
    count as in all of ``labels``: a score means the same whatever the size of the table.
    Different parts of them serve
    the lexicon, the trees and the calibration, so none judges its own rows. NULL
    labels are ignored, and without labels of both classes every score is 0. NULL and
    empty texts are scored by the same model. Other columns are ignored.
    """
    usable = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    once = usable.dropDuplicates(["doc_id"])
    # Each task sorts out its own first rows, so no task meets all labels of a class.
    first = [once.where(F.col("toxic") == label).orderBy(*order).limit(per_class) for label in (0, 1)]
    turn = F.row_number().over(Window.partitionBy("toxic").orderBy(*order))
    sample = stored(first[0].union(first[1]).withColumn("turn", turn), "toxicity-sample")
    # How many usable labels of its class each row of the sample stands for.
    sizes = {r["toxic"]: r["count"] for r in once.groupBy("toxic").count().collect()}
    stands_for = [max(1.0, sizes.get(label, 0) / max(1, per_class)) for label in (0, 1)]
    weight = F.when(F.col("toxic") == 1, stands_for[1]).otherwise(stands_for[0]).alias("weight")
    lexicon = learn_lexicon(docs, sample.where("turn % 5 < 2").drop("turn"))
    features = stored(with_features(docs, lexicon), "toxicity-features")
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learning = features.join(F.broadcast(sample), "doc_id").where("turn % 5 >= 2")
    learning = assembled.transform(learning).select("features", "toxic", "turn", weight)
    learning = stored(learning.coalesce(4), "toxicity-learning")
    trees, rest = learning.where("turn % 5 < 4"), learning.where("turn % 5 = 4")
    if min(trees.select("toxic").distinct().count(), rest.select("toxic").distinct().count()) < 2:
        return features.select("doc_id", F.lit(0.0).alias("score"))
    boosted = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(trees)

    def raw(df: DataFrame) -> DataFrame:
        return boosted.transform(df).withColumn("raw", vector_to_array("probability")[1])

    calibrated = IsotonicRegression(featuresCol="raw", labelCol="toxic", weightCol="weight", predictionCol="score").fit(
        raw(rest).select("raw", F.col("toxic").cast("double"), "weight")
    )
    scored = calibrated.transform(raw(assembled.transform(features)).select("doc_id", "raw"))
    return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score"))).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(read_table(spark, folder, "documents"), labels)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
