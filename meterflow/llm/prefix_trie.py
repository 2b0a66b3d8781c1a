"""The trie of conversation prefixes: which conversations start alike, and how much that saves.

Every prefix of a conversation gets a digest. A count-min sketch counts the
digests of all conversations; as it never counts too low, a count of one proves
that no other conversation starts like this. What follows such a prefix is a
chain of its own and is returned without grouping. Only prefixes that may be
shared are shuffled and grouped exactly.

No step gathers a conversation: turns are range-partitioned, numbered within
each partition, and the few conversations that span partitions carry their
count and digest over.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import saved

NODE = ["depth", "a", "b"]
BLOCK = 1 << 14
STRETCH = 4096


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int = 1 << 24) -> DataFrame:
    """One row per distinct prefix, from the empty one (depth 0) to whole conversations.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name
    further ``conv_id``, which have no turns. Returns, per prefix: ``conv_id``, the
    smallest that starts so; ``depth``; ``parent_conv_id``, that of the prefix one
    turn shorter; ``n_convs``; ``n_children``; ``n_leaves`` below or at it;
    ``saved_tokens``, the characters that conversations below it need not repeat;
    ``ends_sha256`` over the conversations that end here.

    Turns are ordered by ``turn`` (null first), then role, then a digest of the
    text; repeated rows are repeated turns. Null roles and texts are empty. Rows
    without a ``conv_id`` belong to no conversation. Other columns are ignored, and
    no conversation at all gives no row. ``cells`` bounds the sketch (a quarter of
    a byte each is broadcast): with far more prefixes than cells the result is the
    same, but more of them are grouped.
    """
    prefixes = saved(_prefixes(turns), "prefixes")
    placed = saved(_placed(prefixes, conversations, cells), "placed-prefixes")
    shared = placed.where("alone_from IS NULL OR depth <= alone_from")
    nodes = saved(_nodes(shared), "prefix-nodes")
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("a").alias("before_a"),
        F.col("b").alias("before_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    nothing = F.lit(sha256(b"").hexdigest())
    grouped = (
        nodes.join(parents, ["depth", "before_a", "before_b"], "left")
        .join(_subtree_sums(shared, nodes), NODE)
        .join(_ends(shared), NODE, "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    )
    last = F.col("depth") == F.col("length")
    tails = placed.where("depth > alone_from").select(
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    return grouped.select(tails.columns).unionByName(tails)


def _prefixes(turns: DataFrame) -> DataFrame:
    """Depth and digest (``a``, ``b``) of every prefix, and the characters before its last turn.

    A digest is the exclusive or of hashes of the turns with their places.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    order = ["turn", "role", "said"]
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        said.alias("said"),
        F.length(text).cast("long").alias("chars"),
    )
    rows = saved(rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "turns")
    here = Window.partitionBy("conv_id", "part").orderBy(*order)
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = _with_earlier_parts(rows, {"earlier": F.count("*")})
    depth = F.col("earlier") + F.row_number().over(here)
    hashed = counted.withColumn("depth", depth).select(
        "conv_id",
        "part",
        "depth",
        "chars",
        F.xxhash64("depth", "said").alias("own_a"),
        F.xxhash64("said", "depth").alias("own_b"),
        *order,
    )
    local = hashed.select(
        *["conv_id", "part", "depth", "chars", "own_a", "own_b"],
        F.bit_xor("own_a").over(so_far).alias("a"),
        F.bit_xor("own_b").over(so_far).alias("b"),
        F.sum("chars").over(so_far).alias("through"),
    )
    local = saved(local, "prefixes-by-part")
    totals = {"earlier_a": F.bit_xor("own_a"), "earlier_b": F.bit_xor("own_b"), "earlier_chars": F.sum("chars")}
    a, b = (F.col(x).bitwiseXOR(F.col(f"earlier_{x}")) for x in "ab")
    return _with_earlier_parts(local, totals).select(
        "conv_id",
        "depth",
        a.alias("a"),
        b.alias("b"),
        a.bitwiseXOR(F.col("own_a")).alias("before_a"),
        b.bitwiseXOR(F.col("own_b")).alias("before_b"),
        "chars",
        (F.col("earlier_chars") + F.col("through") - F.col("chars")).alias("before"),
    )


def _with_earlier_parts(rows: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Add totals over the parts of the same conversation that precede a row's part (0 if none).

    Only conversations that span parts need them. Parts are ranges, so these are
    at most two rows per part, which is what bounds the broadcast.
    """
    parts = rows.groupBy("conv_id", "part").agg(*(total.alias(name) for name, total in totals.items()))
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    fold = {name: F.bit_xor if name in ("earlier_a", "earlier_b") else F.sum for name in totals}
    spanning = (
        parts.withColumn("parts", F.count("*").over(conversation))
        .where("parts > 1")
        .select("conv_id", "part", *(fold[name](name).over(earlier).alias(name) for name in totals))
    )
    joined = rows.join(F.broadcast(spanning), ["conv_id", "part"], "left")
    return joined.fillna(0, list(totals))


def _placed(prefixes: DataFrame, conversations: DataFrame | None, cells: int) -> DataFrame:
    """All prefixes with the length of their conversation and the depth from which it is alone."""
    spark = prefixes.sparkSession
    single = spark.sparkContext.broadcast(_single_cells(prefixes, cells))

    def screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = single.value
            alone = np.zeros(batch.num_rows, bool)
            for row, name in enumerate("ab"):
                cell = batch[name].to_numpy() & (cells - 1)
                alone |= (found[row, cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["depth"], batch["chars"], pa.array(alone)],
                ["conv_id", "depth", "chars", "alone"],
            )

    schema = "conv_id long, depth long, chars long, alone boolean"
    told = prefixes.select("conv_id", "depth", "chars", "a", "b").mapInArrow(screened, schema)
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").selectExpr(
            "CAST(conv_id AS long) AS conv_id", "0L AS depth", "0L AS chars", "false AS alone"
        )
        told = told.unionByName(silent)
    lengths = told.groupBy("conv_id").agg(
        F.max("depth").alias("length"),
        F.sum("chars").alias("total"),
        F.min(F.when(F.col("alone"), F.col("depth"))).alias("alone_from"),
    )
    lengths = saved(lengths, "conversation-lengths")
    zero = F.lit(0).cast("long")
    roots = lengths.select(
        *["conv_id", "length", "total", "alone_from"],
        *(zero.alias(name) for name in ["depth", "a", "b", "chars", "before"]),
        *(F.lit(None).cast("long").alias(name) for name in ["before_a", "before_b"]),
    )
    return prefixes.withColumn("stretch", _stretch()).join(_by_stretch(lengths), ["conv_id", "stretch"]).drop(
        "stretch"
    ).unionByName(roots)


def _stretch() -> Column:
    """Joins by conversation go by stretches of it, so that a very long one is split."""
    return F.expr(f"depth DIV {STRETCH}")


def _by_stretch(conversations: DataFrame) -> DataFrame:
    stretches = F.sequence(F.lit(0).cast("long"), F.expr(f"length DIV {STRETCH}"))
    return conversations.withColumn("stretch", F.explode(stretches))


def _single_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """Count-min sketch over all prefixes, as one bit per cell: was it hit exactly once?

    Tasks count in arrays of fixed size, which are merged block by block. Counts
    stop at two, since only one and more than one are told apart.
    """
    if cells % BLOCK or cells & (cells - 1):
        raise ValueError(f"cells must be a power of two and at least {BLOCK}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, cells), np.uint8)
        for batch in batches:
            for row, name in enumerate("ab"):
                hit, times = np.unique(batch[name].to_numpy() & (cells - 1), return_counts=True)
                counts[row, hit] = np.minimum(counts[row, hit] + np.minimum(times, 2), 2)
        blocks = counts.reshape(-1, BLOCK)
        for i in np.flatnonzero(blocks.any(axis=1)):
            yield pa.RecordBatch.from_pylist([{"block": int(i), "counts": blocks[i].tobytes()}])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                new = np.frombuffer(counts.as_buffer(), np.uint8)
                sums[block] = np.minimum(sums[block] + new, 2) if block in sums else new.copy()
        for block, counts in sums.items():
            bits = np.packbits(counts == 1, bitorder="little")
            yield pa.RecordBatch.from_pylist([{"block": block, "counts": bits.tobytes()}])

    schema = "block long, counts binary"
    partial = prefixes.select("a", "b").mapInArrow(counted, schema)
    bits = np.zeros((2 * cells // BLOCK, BLOCK // 8), np.uint8)
    for block, found in partial.repartition("block").mapInArrow(merged, schema).collect():
        bits[block] = np.frombuffer(found, np.uint8)
    return bits.reshape(2, -1)


def _nodes(shared: DataFrame) -> DataFrame:
    """Distinct prefixes with their members' number and smallest id."""
    first = F.min(F.struct("conv_id", "before", "length", "before_a", "before_b"))
    nodes = shared.groupBy(*NODE).agg(
        first.alias("first"), F.count("*").alias("n_convs"), F.max("length").alias("longest")
    )
    return nodes.select(*NODE, "n_convs", "longest", "first.*")


def _subtree_sums(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Children, leaves and saved characters of every node, summed over its members.

    The smallest member of a node is also that of all its longer prefixes. So each
    conversation stands for the nodes from one depth on (``own_from``), and repeats
    others' turns before it.
    """
    stands_for = nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", "before")).alias("own"),
        F.max("length").alias("length"),
        F.max(((F.col("longest") == F.col("depth")) | (F.col("n_convs") == 1)).cast("long")).alias("leaf"),
    )
    stands_for = _by_stretch(stands_for).select(
        "conv_id", "stretch", "leaf", F.col("own.depth").alias("own_from"), F.col("own.before").alias("repeated")
    )
    members = shared.withColumn("stretch", _stretch()).join(stands_for, ["conv_id", "stretch"], "left")
    saving = F.greatest(F.coalesce("repeated", "total") - F.col("before"), F.lit(0))
    child = F.coalesce(F.expr("own_from <= depth + 1 AND depth < length"), F.lit(False))
    return members.groupBy(*NODE).agg(
        F.sum(child.cast("long")).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(saving).alias("saved_tokens"),
    )


def _ends(shared: DataFrame) -> DataFrame:
    """SHA-256 over the ids of the conversations that end at a node, in ascending order.

    The ids stream through the hash, so a node may hold any number of them.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            keys = np.stack([batch[name].to_numpy() for name in NODE], axis=1)
            ids = batch["conv_id"].to_pylist()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(ids) else []
            done = []
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                key, joined = tuple(keys[start].tolist()), ",".join(map(str, ids[start:end])).encode()
                if key == node:
                    state.update(b"," + joined)
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = key, sha256(joined)
            yield _end_rows(done)
        if node is not None:
            yield _end_rows([(*node, state.hexdigest())])

    ends = shared.where("depth = length").select(*NODE, "conv_id")
    ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ends.mapInArrow(hashed, "depth long, a long, b long, ends_sha256 string")


def _end_rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([*((name, pa.int64()) for name in NODE), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
