"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before
it kept, and returns a table. All but the last return the columns of ``docs``.
``run`` stores each result before the next stage reads it, so a failed run can be
examined and a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.llm.decontaminate import benchmark_hits, is_contaminated
from tabmend.llm.language import UNDETERMINED, has_letter, held_out, identify, train
from tabmend.llm.packing import pack_documents
from tabmend.llm.secrets import redact_secrets
from tabmend.llm.simhash import drop_near_duplicates
from tabmend.llm.storage import freeing_tables, store_at
from tabmend.session import run_folder
from tabmend.sources import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or without a letter.

    If no document has a usable ``lang`` to learn from, all others are kept.
    """
    model = train(docs.where(~held_out(F.col("doc_id"))))
    if model is None:
        return docs.where(has_letter(F.col("text").cast("string")))
    return identify(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most two bits.

    NULL and empty texts form a group of their own; repeated rows count as copies.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more. NULL and empty texts stay."""
    found = benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    return found.where(~is_contaminated(F.col("benchmark"))).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; no document is dropped, and NULL and empty texts stay as they are."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every document, or piece of a long one, into tokens with their place in a training sequence.

    NULL and empty texts consist of the end token; repeated rows are packed one by one.
    """
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces.

    What a stage stores for its own use is deleted when its result is written, and so is
    the result of the stage before. A stage that fails leaves both.
    """
    docs, before = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus-{name}")
        with freeing_tables(spark) as made:
            docs = store_at(stage(spark, docs, folder), path)
            if before:
                made.append(before)
        before = path
    return docs
