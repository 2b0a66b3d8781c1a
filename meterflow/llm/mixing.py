"""Interleave sources so that every stretch of the result has the target mixture.

The documents of a source, in a fixed random order, are cut into blocks of
equal size, and every half block gets a slot of its own. The sources are the
leaves of a binary tree. Each node deals its slots to its two branches in
proportion to their exact weights, so that a branch is never more than half a
slot off its share of the node. In a Huffman tree these errors add up to less
than 1.7 slots, which is less than one block, however long the mixture gets.
The slot of a half block follows from its number alone; no schedule is stored.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SIZE = 4_000_000


def source_sizes(docs: DataFrame, source: str = "source") -> DataFrame:
    """Characters of every source (and one for each document): (source, size)."""
    return docs.groupBy(F.col(source).cast("string").alias("source")).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1).alias("size")
    )


def branches(weights: list[float]) -> list[list[tuple[float, bool]]]:
    """Way from each source up to the root of the tree: (share of the node above, whether dealt first)."""
    heap = [(weight, k) for k, weight in enumerate(weights)]
    heapq.heapify(heap)
    above: dict[int, tuple[int, float, bool]] = {}
    for node in range(len(weights), 2 * len(weights) - 1):
        (small, one), (large, other) = heapq.heappop(heap), heapq.heappop(heap)
        above[one] = node, small / (small + large), True
        above[other] = node, large / (small + large), False
        heapq.heappush(heap, (small + large, node))
    ways = []
    for at in range(len(weights)):
        way = []
        while at in above:
            at, share, first = above[at]
            way.append((share, first))
        ways.append(way)
    return ways


def slot_of(number: Column, way: Column) -> Column:
    """Slot of the half block ``number`` (from 0) of a source, given its way up the tree."""

    def up(at: Column, step: Column) -> Column:
        turn = (at + 0.5) / step["share"]
        # Whole numbers are ties between both branches; rounding errors must not give one slot to both.
        return F.when(step["first"], F.ceil(turn * (1 - 1e-12)) - 1).otherwise(F.floor(turn * (1 + 1e-12)))

    return F.aggregate(way, number.cast("long"), up)


def mixed_documents(
    docs: DataFrame,
    source: str = "source",
    weights: dict[str, float] | None = None,
    exponent: float = 0.7,
    block_size: int = 100_000,
    columns: list[str] | None = None,
) -> DataFrame:
    """All rows of ``docs`` as a struct ``row`` with their place in the mixture.

    Ordering by ``slot`` and ``place`` gives the mixture: up to any slot, each
    source holds its weight to within one block of ``block_size`` characters,
    as long as it has documents left; then the others go on in their
    proportions. No row is left out or repeated. ``block`` numbers the blocks
    of a source; a slot holds half a block. ``weights`` gives target weights by
    source; without it a weight is the source's size to the power of
    ``exponent``, which lifts small sources. Every source needs a positive
    weight. A null source is a source of its own. A document longer than a block takes up the slots it covers.
    ``columns`` names what ``row`` carries; by default it is every column.
    """
    # Sorted, so that the same documents always give the same tree.
    sizes = {r.source: r.size for r in source_sizes(docs, source).orderBy("source").collect()}
    if weights is None:
        weights = {name: total**exponent for name, total in sizes.items()}
    for name in sizes:
        if not weights.get(name, 0) > 0:
            raise ValueError(f"no positive weight for source {name}")
    ways = branches([weights[name] for name in sizes])
    plan = docs.sparkSession.createDataFrame(
        [(name, total, way) for (name, total), way in zip(sizes.items(), ways)],
        "mixed string, size long, way array<struct<share: double, first: boolean>>",
    )

    draw = F.xxhash64("doc_id", "text")
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1
    # Chunks follow the random order, so running sums need no task that holds a whole source.
    chunk = F.floor(F.shiftrightunsigned("draw", 40) * F.ceil(F.col("size") / CHUNK_SIZE) / 2**24)
    rows = (
        docs.select(
            F.struct(*(columns or ["*"])).alias("row"),
            F.col(source).cast("string").alias("source"),
            draw.alias("draw"),
            size.alias("length"),
        )
        .join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mixed")))
        .withColumn("chunk", chunk)
    )
    totals = rows.groupBy("source", "chunk").agg(F.sum("length").alias("total"))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("source").alias("s"), F.col("chunk").alias("c"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")
    )
    within = (
        Window.partitionBy("source", "chunk").orderBy("draw", "length").rowsBetween(Window.unboundedPreceding, -1)
    )
    place = F.col("before") + F.coalesce(F.sum("length").over(within), F.lit(0))
    return (
        rows.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
        .withColumn("place", place)
        .withColumn("block", F.floor(F.col("place") / block_size))
        .withColumn("slot", slot_of(F.floor(2 * F.col("place") / block_size), F.col("way")))
        .select("row", "source", "block", "slot", "place")
    )


def in_mixture_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` sorted into the mixture: partitions and written files follow its order."""
    return mixed_documents(docs, **options).orderBy("slot", "place").select("row.*")
