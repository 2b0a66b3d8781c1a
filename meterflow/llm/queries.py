"""Corpus queries: each takes a session and a folder of input tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding, label) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.centroids import clustered_vectors
from meterflow.llm.language import identified_documents, learn_languages
from meterflow.llm.licenses import licensed_documents
from meterflow.llm.main_text import extracted_pages
from meterflow.llm.mixing import mixed_documents
from meterflow.llm.near_duplicates import similar_documents
from meterflow.llm.packing import packed_sequences
from meterflow.llm.quality import judged_documents
from meterflow.llm.shared_lines import without_shared_lines
from meterflow.llm.url_filter import judged_pages
from meterflow.llm.vectors import similar_vectors
from meterflow.sources.tables import read_table

# Host, start of the path, and whether such pages are allowed.
URL_RULES = [
    ("com", "/", True),
    ("example.com", "/en/", False),
    ("www.example.com", "/en/", True),
    ("net", "/es/", False),
    ("net", "/fr/", False),
]


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document under 5-gram similarity of 0.8 or more."""
    return similar_documents(read_table(spark, folder, "documents"))


def licensed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """License labels and places of license phrases in every document."""
    return licensed_documents(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules and, where none fits, by the links of its host."""
    return judged_pages(read_table(spark, folder, "pages"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it stays given the record of its host."""
    return judged_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "mild_fault",
        "host_rate",
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten sites or more share."""
    return without_shared_lines(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    model = learn_languages(docs.where(~F.col("held_out")))
    found = identified_documents(docs.select("doc_id", "held_out", "text"), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mixture of all sources."""
    docs = read_table(spark, folder, "documents")
    return mixed_documents(docs, columns=["doc_id"]).select("row.doc_id", "source", "block", "slot", "place")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of at most 4096 tokens."""
    return packed_sequences(read_table(spark, folder, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def similar_vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector under a cosine of 0.98 or more within its label."""
    return similar_vectors(read_table(spark, folder, "embeddings"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector after ten rounds of k-means with eight centroids, in whole numbers."""
    return clustered_vectors(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without menus, notices and comments."""
    return extracted_pages(read_table(spark, folder, "pages"))
