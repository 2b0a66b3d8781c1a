"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Texts are reduced to their set of word n-grams. Documents with the same set
form one class, so exact copies are compared once. MinHash signatures are cut
into bands; classes that share the hash of a band meet in a bucket, and each
pair in a bucket is verified on the full n-gram sets. Large buckets are cut
into blocks that meet pairwise in separate tasks, and a task returns link
counts and a spanning forest of its links instead of the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import linked_classes, reported
from meterflow.llm.storage import saved
from meterflow.llm.text import WordHashes, gram_hashes, plain_words

BLOCK_CLASSES = 512
BLOCK_GRAMS = 1_000_000
_COLUMNS_AT_ONCE = 8192


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` values with which a pair at ``threshold`` meets with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def gram_set(text: str | None, n: int, seen: WordHashes) -> np.ndarray:
    """Sorted distinct n-gram hashes; a shorter text counts as one n-gram, an empty one has none."""
    hashes = seen.of(plain_words(text))
    return np.unique(gram_hashes(hashes, min(n, max(len(hashes), 1))))


def _signatures(n: int, bands: int, rows: int):
    factors = np.random.default_rng(1).integers(1, 2**63, (1, bands * rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = WordHashes()
        for batch in (whole.slice(at, 512) for whole in batches for at in range(0, whole.num_rows, 512)):
            keys, sizes, found = [], [], []
            for text in batch.column("text"):
                grams = gram_set(text.as_py(), n, seen)
                sizes.append(len(grams))
                if not len(grams):
                    keys.append(None)
                    found.append(None)
                    continue
                keys.append(xxhash.xxh3_128_digest(grams.tobytes()))
                least = np.full(bands * rows, np.iinfo(np.uint64).max)
                for at in range(0, len(grams), 2048):
                    least = np.minimum(least, (grams[at : at + 2048, None] * factors).min(axis=0))
                found.append([xxhash.xxh3_64_intdigest(x.tobytes()) - 2**63 for x in least.reshape(bands, rows)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(keys, pa.binary()),
                    pa.array(sizes, pa.int64()),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_key", "key", "n_grams", "bands"],
            )

    return run


def _gram_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                sets = [gram_set(text.as_py(), n, seen).tobytes() for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_key"), pa.array(sets, pa.binary())], names=["text_key", "grams"]
                )

    return run


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common values of every set on the left with every set on the right."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(common), _COLUMNS_AT_ONCE):
        columns = common[at : at + _COLUMNS_AT_ONCE]

        def marked(sets: list[np.ndarray]) -> np.ndarray:
            marks = np.zeros((len(sets), len(columns)), np.float32)
            for mark, values in zip(marks, sets):
                values = values[np.searchsorted(values, columns[0]) : np.searchsorted(values, columns[-1], "right")]
                places = np.searchsorted(columns, values)
                mark[places[columns[places] == values]] = 1
            return marks

        counts += marked(left) @ marked(right).T
    return counts


def _verified(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        band = table.column("band")[0].as_py()
        block = table.column("block").to_numpy()
        bands = np.array(table.column("bands").to_pylist(), np.int64)
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("grams")]
        sizes = np.array([len(x) for x in sets])
        a, b = np.flatnonzero(block == first), np.flatnonzero(block == second)
        linked = np.zeros((len(sets), len(sets)), bool)
        if len(a) and len(b):
            # A pair is verified where its first common band puts it, and nowhere else.
            new = np.ones((len(a), len(b)), bool)
            for earlier in range(band):
                new &= bands[a, earlier][:, None] != bands[b, earlier][None, :]
            if first == second:
                np.fill_diagonal(new, False)
            if new.any():
                common = shared_counts([sets[i] for i in a], [sets[i] for i in b])
                union = sizes[a][:, None] + sizes[b][None, :] - common
                linked[np.ix_(a, b)] = new & (common >= threshold * union - 1e-6)
                linked |= linked.T
        return reported(table.column("key"), linked, table.column("copies").to_numpy())

    return run


def similar_documents(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999, rows: int = 4
) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per row of ``docs`` (columns ``doc_id`` and ``text`` are
    read): ``doc_id``, ``class_id`` (smallest doc_id reachable over links) and
    ``n_links`` (other documents linked directly, copies included). A pair at
    the threshold is found with probability ``recall``, a more similar one with
    more; no pair below the threshold is linked. Null and empty texts link with
    nothing; a text of fewer than ``n`` words links with texts of the same
    words. Rows that repeat a doc_id are documents of their own. ``class_id``
    is null where every doc_id of the class is.
    """
    return _classed(docs, n, threshold, recall, rows).select(
        "doc_id",
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _classed(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999, rows: int = 4
) -> DataFrame:
    """Every row's ``doc_id`` and ``text_key`` with its class; ``key`` is null for texts without words."""
    bands = bands_for(threshold, recall, rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5("text")).alias("text_key"), "text")
    signed = saved(
        texts.mapInArrow(
            _signatures(n, bands, rows),
            "doc_id long, text_key binary, key binary, n_grams long, bands array<long>",
        ),
        "signatures",
    )
    classes = saved(
        signed.where("key is not null").groupBy("key").agg(
            F.min("doc_id").alias("first_id"),
            F.min("text_key").alias("text_key"),
            F.count("*").alias("copies"),
            F.first("n_grams").alias("n_grams"),
            F.first("bands").alias("bands"),
        ),
        "classes",
    )
    found = saved(_links(texts, classes, n, threshold), "similar")
    members = linked_classes(classes, found)
    return signed.select("doc_id", "text_key", "key").join(members, "key", "left")


def _links(texts: DataFrame, classes: DataFrame, n: int, threshold: float) -> DataFrame:
    """Verified links between different n-gram sets, as counts and a spanning forest per task."""
    placed = classes.select("key", "n_grams", F.posexplode("bands").alias("band", "hash"))
    buckets = placed.groupBy("band", "hash").agg(
        F.count("*").alias("classes"),
        F.sum("n_grams").alias("grams"),
        F.bit_xor(F.xxhash64("key")).alias("members"),
        F.bit_xor(F.hash("key")).alias("members_too"),
    )
    # Buckets with the same members hold the same pairs: the first of them is enough.
    buckets = saved(
        buckets.where("classes > 1")
        .groupBy("classes", "members", "members_too")
        .agg(F.min(F.struct("band", "hash")).alias("bucket"), F.first("grams").alias("grams"))
        .select(
            "bucket.band",
            "bucket.hash",
            F.ceil(
                F.greatest(F.col("classes") / F.lit(BLOCK_CLASSES), F.col("grams") / F.lit(BLOCK_GRAMS))
            ).cast("int").alias("blocks"),
        ),
        "buckets",
    )
    members = saved(placed.join(buckets, ["band", "hash"]).select("key", "band", "hash", "blocks"), "members")
    wanted = members.select("key").distinct().join(classes, "key")
    # Copies of a text merge in the tasks that read them, so none of them are shuffled.
    sets = (
        texts.groupBy("text_key")
        .agg(F.first("text").alias("text"))
        .join(wanted.select("text_key"), "text_key", "left_semi")
        .mapInArrow(_gram_sets(n), "text_key binary, grams binary")
    )
    sets = saved(wanted.join(sets, "text_key").select("key", "copies", "bands", "grams"), "gram-sets")
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    meeting = (
        members.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .drop("other", "blocks")
        .join(sets, "key")
    )
    return meeting.groupBy("band", "hash", "first", "second").applyInArrow(
        _verified(threshold), "key binary, links long, root binary"
    )


def distinct_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the one with the smallest doc_id.

    All columns pass through. A null doc_id comes after all others, and of different
    texts under one doc_id the smaller MD5 goes first. Different texts are never
    taken for copies because they share a doc_id. Texts without words stay.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    first = _classed(docs, **options).where("key IS NOT NULL").groupBy("root").agg(F.min(order).alias("first"))
    chosen = first.select(F.struct("first.doc_id", "first.text_key").alias("id"))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5("text")).alias("text_key")).alias("id"),
        F.coalesce("text", F.lit("")).rlike(r"[0-9A-Za-z]|[^\x00-\x7F]").alias("has_words"),
    )
    kept = rows.where("has_words").join(chosen, "id", "left_semi").dropDuplicates(["id"])
    return kept.unionByName(rows.where("NOT has_words")).select("row.*")
