"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tabmend.llm.simhash import near_duplicates


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, odd)
        assert after.columns == docs.columns, name
        kept = after
    found = near_duplicates(docs.where(F.col("text").rlike(r"\p{L}")))
    assert 0 < kept.count() <= found.select("component_id").distinct().count()
    assert kept.where("text rlike 'AKIA[A-Z0-9]{12,}|[0-9a-f]{32,}'").count() == 0


def test_empty_table(spark, odd):
    kept = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, odd)
    assert kept.count() == 0


def test_documents_without_language_labels_are_kept(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, odd)
    assert kept.columns == docs.columns
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 0


def test_run_packs_every_kept_document_and_leaves_one_table(spark, odd, monkeypatch, scratch):
    monkeypatch.setattr("tabmend.session.shared_root", lambda _: scratch)
    packed = corpus_pipeline.run(spark, odd)
    pieces = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert 0 < pieces.count() and pieces.where("length <> end or length > 4096").count() == 0
    tables = os.listdir(os.path.join(scratch, "tabmend"))
    assert len(tables) == 1 and tables[0].startswith("corpus-packing")
