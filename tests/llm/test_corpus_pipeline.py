"""The stages in a row: rejected texts, boilerplate and copies go, all else is packed."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.llm.packing import WINDOW


def test_stages_on_small_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = spark.read.parquet(f"{folder}/documents.parquet")
    noise = raw.limit(3).withColumn("doc_id", -1 - F.col("doc_id")).withColumn("text", F.lit("12 34 !?"))
    copies = raw.where("doc_id < 20").withColumn("doc_id", 10_000 + F.col("doc_id"))
    docs = raw.unionByName(noise).unionByName(copies)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test-stage")
        assert docs.columns == raw.columns, name
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not any(k < 0 or k >= 10_000 for k in kept)
    assert len(kept) == docs.count() > 0.7 * raw.count()
    pieces = corpus_pipeline.packed(spark, docs, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == kept


def test_sequences_follow_the_mixture_whatever_the_order_of_files(spark):
    rows = [(k, f"word{k} " * 20, "en", f"s{k % 2}") for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rank = {r.doc_id: n for n, r in enumerate(corpus_pipeline.mixed(spark, docs, "").collect())}
    stored = corpus_pipeline.saved(docs.repartition(5, "doc_id"), "test-stage")
    pieces = corpus_pipeline.packed(spark, stored, "").groupBy("doc_id").agg(F.min("sequence_id").alias("at"))
    packed = sorted((r.at, rank[r.doc_id]) for r in pieces.collect())
    # Of the documents before any packed one, no more than a window of them may still wait.
    last = -1
    for done, (_, place) in enumerate(packed):
        last = max(last, place)
        assert last - done <= WINDOW
