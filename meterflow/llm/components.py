"""Connected components of large, possibly very skewed link tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import saved


def link_components(links: DataFrame) -> DataFrame:
    """Component of every id in ``links`` (columns ``a`` and ``b``): (id, root).

    ``root`` is one id of the component, the same for all its members. Each
    round moves every node to the smallest node next to it and contracts the
    links. Nodes are ordered by a hash, so long chains also shrink by a
    constant share each round. Links with a null end or equal ends are ignored;
    an id without any other link is absent.
    """

    def node(name: str):
        return F.struct(F.xxhash64(name).alias("order"), F.col(name).alias("id"))

    live = saved(
        links.where(F.col("a") != F.col("b")).select(node("a").alias("a"), node("b").alias("b")).distinct(),
        "links",
    )
    roots = None
    while roots is None or not live.isEmpty():
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = saved(
            both.groupBy("a").agg(F.min("b").alias("near")).select(
                F.col("a").alias("node"), F.least("a", "near").alias("to")
            ),
            "moves",
        )
        if roots is None:
            roots = moves.select(F.col("node.id").alias("id"), F.col("to").alias("root"))
        else:
            roots = saved(
                roots.join(moves, F.col("root") == F.col("node"), "left").select(
                    "id", F.coalesce("to", "root").alias("root")
                ),
                "roots",
            )
        start = moves.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        end = moves.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        live = saved(
            live.join(start, "a").join(end, "b").where(F.col("to_a") != F.col("to_b")).select(
                F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")
            ).distinct(),
            "links",
        )
    return roots.select("id", F.col("root.id").alias("root"))


def linked_classes(classes: DataFrame, found: DataFrame) -> DataFrame:
    """Component and number of links of classes of equal rows: (key, class_id, n_links, root).

    ``classes`` holds ``key``, ``first_id`` (smallest id of its rows) and
    ``copies``. ``found`` holds what tasks report of verified links between
    classes: ``key``, ``links`` (rows linked to) and ``root`` (a class linked
    to it, directly or not). ``class_id`` is the smallest id of the component;
    ``n_links`` counts the other copies of the class too. ``root`` is the same for all
    classes of a component, and for no others.
    """
    roots = link_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    joined = saved(
        classes.select("key", "first_id", "copies")
        .join(counts, "key", "left")
        .join(roots.withColumnRenamed("id", "key"), "key", "left")
        .select(
            "key",
            "first_id",
            F.coalesce("root", "key").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "class-links",
    )
    named = joined.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return joined.join(named, "root").select("key", "class_id", "n_links", "root")


def forest(linked: np.ndarray) -> np.ndarray:
    """Smallest reachable row of each row of a symmetric link matrix."""
    labels = np.arange(len(linked))
    while True:
        lower = np.minimum(labels, np.where(linked, labels, len(labels)).min(axis=1, initial=len(labels)))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def reported(keys: pa.ChunkedArray, linked: np.ndarray, copies: np.ndarray) -> pa.Table:
    """What a task reports of the links among its classes: at most one row for each class."""
    links = linked @ copies
    some = np.flatnonzero(links)
    return pa.table(
        {
            "key": keys.take(pa.array(some)),
            "links": pa.array(links[some], pa.int64()),
            "root": keys.take(pa.array(forest(linked)[some])),
        }
    )
