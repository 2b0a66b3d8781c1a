"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of t or more lie within eps = sqrt(2 - 2 t) of each
other, and so do their projections on any axes. Vectors are sorted by grid
cells of that width on their leading principal axes and cut into blocks. Two
blocks meet only if their bounding boxes come within eps; inside a task the
two sequences are halved again and again, and distant intervals are skipped.
What is left is compared in full, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import linked_classes, reported
from meterflow.llm.storage import saved

AXES = 4
BLOCK = 512
LEAF = 64


def principal_axes(vectors: DataFrame, sample: int = 10_000) -> np.ndarray:
    """Leading principal axes of unit vectors, fitted to ``sample`` distinct vectors chosen by hash.

    The axes decide how well the join can skip blocks, never what it links.
    """
    rows = vectors.select("key", "embedding").orderBy("key").limit(sample).toArrow().column("embedding").to_pylist()
    sizes = [len(row) for row in rows]
    if not sizes:
        return np.empty((0, 0))
    common = max(set(sizes), key=sizes.count)
    points = np.array([row for row in rows if len(row) == common], np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points -= points.mean(axis=0)
    return np.linalg.eigh(points.T @ points)[1][:, ::-1][:, :AXES]


def _placed(axes: np.ndarray):
    """Project every unit vector on the axes; vectors of another length keep their first coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.zeros((batch.num_rows, AXES))
            for place, row in zip(places, batch.column("embedding")):
                point = row.values.to_numpy().astype(np.float64)
                point = point / np.linalg.norm(point)
                point = point @ axes if len(point) == len(axes) else point[:AXES]
                place[: len(point)] = point
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c) for c in places.T)],
                names=[*batch.schema.names, *(f"x{k}" for k in range(AXES))],
            )

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the sorted rows of a partition in blocks of one label and vector length."""
    block, filled, last = TaskContext.get().partitionId() << 32, 0, None
    for batch in batches:
        numbers = []
        for kind in zip(batch.column("label").to_pylist(), batch.column("size").to_pylist()):
            if filled == BLOCK or (last is not None and kind != last):
                block, filled = block + 1, 0
            filled, last = filled + 1, kind
            numbers.append(block)
        yield batch.append_column("block", pa.array(numbers, pa.int64()))


def near_rows(places: np.ndarray, a: range, b: range, eps: float) -> Iterator[tuple[range, range]]:
    """Pairs of short intervals of two sequences whose bounding boxes come within ``eps``."""
    one, two = places[a.start : a.stop], places[b.start : b.stop]
    gap = np.maximum(0, np.maximum(one.min(axis=0) - two.max(axis=0), two.min(axis=0) - one.max(axis=0)))
    if gap @ gap > eps * eps:
        return
    if len(a) <= LEAF and len(b) <= LEAF:
        yield a, b
        return
    halves = [[r] if len(r) <= LEAF else [r[: len(r) // 2], r[len(r) // 2 :]] for r in (a, b)]
    for left in halves[0]:
        for right in halves[1]:
            if a != b or left.start <= right.start:
                yield from near_rows(places, left, right, eps)


def _compared(threshold: float, eps: float):
    def run(table: pa.Table) -> pa.Table:
        first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        block = table.column("block").to_numpy()
        places = np.stack([table.column(f"x{k}").to_numpy() for k in range(AXES)], axis=1)
        order = np.lexsort([*np.floor(places / eps).T[::-1], block])
        table, block, places = table.take(pa.array(order)), block[order], places[order]
        vectors = np.array(table.column("embedding").to_pylist(), np.float64)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        split = int(np.searchsorted(block, first, "right"))
        a, b = range(split), range(split) if first == second else range(split, len(block))
        linked = np.zeros((len(block), len(block)), bool)
        for left, right in near_rows(places, a, b, eps):
            i, j = slice(left.start, left.stop), slice(right.start, right.stop)
            linked[i, j] |= vectors[i] @ vectors[j].T / (norms[i, None] * norms[None, j]) >= threshold
        linked |= linked.T
        np.fill_diagonal(linked, False)
        return reported(table.column("key"), linked, table.column("copies").to_numpy())

    return run


def _meeting_blocks(rows: DataFrame, eps: float) -> DataFrame:
    """Pairs of blocks whose bounding boxes come within ``eps``, found by slabs of the first axis."""
    bounds = [f(f"x{k}").alias(f"{name}{k}") for k in range(AXES) for name, f in (("lo", F.min), ("hi", F.max))]
    boxes = saved(rows.groupBy("block", "label", "size").agg(*bounds), "vector-blocks")

    def slabs(wider: int):
        cell = lambda name: F.floor(F.col(name) / eps)
        return F.explode(F.sequence(cell("lo0") - wider, cell("hi0") + wider)).alias("slab")

    one = boxes.select("*", slabs(0)).alias("one")
    two = boxes.select("*", slabs(1)).alias("two")
    gaps = [
        F.greatest(
            F.lit(0.0), F.col(f"one.lo{k}") - F.col(f"two.hi{k}"), F.col(f"two.lo{k}") - F.col(f"one.hi{k}")
        )
        for k in range(AXES)
    ]
    return (
        one.join(two, ["label", "size", "slab"])
        .where(F.col("one.block") <= F.col("two.block"))
        .where(sum((g * g for g in gaps), F.lit(0.0)) <= eps * eps)
        .select(F.col("one.block").alias("first"), F.col("two.block").alias("second"))
        .distinct()
    )


def similar_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label with a cosine of ``threshold`` or more.

    Reads ``vec_id``, ``embedding`` and ``label``; returns one row per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable over links) and ``kept`` (it is that vector).
    Vectors with a null label, and such that are null, zero or hold null or
    non-finite components, link with nothing. Vectors of different length are
    never linked. Rows that repeat a vec_id are vectors of their own.
    """
    eps = float(np.sqrt(2 - 2 * threshold)) * (1 + 1e-6)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    key = F.concat_ws("-", F.hex(F.xxhash64("label", "embedding")), F.hex(F.hash("embedding", "label")))
    rows = vectors.select(
        "vec_id", "label", "embedding", F.when(F.coalesce(usable, F.lit(False)), key).alias("key")
    )
    classes = saved(
        rows.where("key is not null")
        .groupBy("key")
        .agg(
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("size", F.size("embedding")),
        "vector-classes",
    )
    points = classes.select("key", "label", "size", "copies", "embedding")
    places = ", ".join(f"x{k} double" for k in range(AXES))
    kinds = ", ".join(f"{name} {kind}" for name, kind in points.dtypes)
    cells = [F.floor(F.col(f"x{k}") / eps) for k in range(AXES)]
    sorted_rows = saved(
        points.mapInArrow(_placed(principal_axes(classes)), f"{kinds}, {places}")
        .repartitionByRange("label", "size", *cells, "key")
        .sortWithinPartitions("label", "size", *cells, "key")
        .mapInArrow(_blocks, f"{kinds}, {places}, block long"),
        "sorted-vectors",
    )
    pairs = _meeting_blocks(sorted_rows, eps)
    sides = pairs.select("first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    found = saved(
        sides.join(sorted_rows, "block")
        .groupBy("first", "second")
        .applyInArrow(_compared(threshold, eps), "key string, links long, root string"),
        "similar-vectors",
    )
    members = linked_classes(classes, found)
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("class_id"))
    return rows.select("vec_id", "key").join(members, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
