"""From raw documents to packed training sequences.

Documents need ``doc_id``, ``text``, ``lang`` and ``source``; other columns pass
through until packing. Null and empty texts have no language and go in the first
stage, a null ``source`` is a source of its own, documents may share a ``doc_id``
or have none, and an empty table gives no pieces.

Each stage takes (spark, docs, folder) and returns a DataFrame. It is written
to the shared folder and read again before the next one starts, so a lost
executor never sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.language import identified_documents, learn_languages
from meterflow.llm.mixing import in_mixture_order
from meterflow.llm.near_duplicates import distinct_documents
from meterflow.llm.packing import packed_sequences
from meterflow.llm.shared_lines import without_shared_lines
from meterflow.llm.storage import saved
from meterflow.sources.tables import read_table


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages labelled in ``docs``.

    Texts without letters go, and so do those that even the best language explains
    badly. A short text stays if it fits several languages.
    """
    found = identified_documents(docs, learn_languages(docs))
    return found.where("lang_pred != 'und' and fit >= 0.6").select("row.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten sites or more share."""
    return without_shared_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return distinct_documents(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in an order that interleaves the sources by their weights."""
    return in_mixture_order(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of at most 4096 tokens, packed in the order of the mixture.

    A table read from several files does not come back in the order it was
    written in, so the order is worked out from the documents again.
    """
    return packed_sequences(in_mixture_order(docs, columns=["doc_id", "text"]))


STAGES = [
    ("language", in_known_language),
    ("shared lines", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``; return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
