"""Iterative graph algorithms as repeated DataFrame joins and aggregations.

Vertices and weighted edges are DataFrames; each round is a join of the
current vertex state with the edges followed by a grouped aggregation, so
the work is distributed like any other shuffle. Lineage is cut with
``checkpoint()`` (to ``spark.checkpoint.dir``) every few rounds, and the
loop stops on a convergence test that returns one number to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Undirected components of the graph given by ``edges`` (columns src, dst).

    Each vertex starts with its own id as label and repeatedly takes the
    smallest label among itself and its neighbours; at the fixpoint the
    label is the smallest id of its component. Returns (id, component).
    """
    pairs = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = _cut(both.distinct())
    labels = _cut(links.select(F.col("src").alias("id")).distinct().withColumn("component", F.col("id")))
    for _ in range(max_rounds):
        offered = links.join(labels, links.src == labels.id).select(
            F.col("dst").alias("id"), F.col("component")
        )
        nxt = labels.unionByName(offered).groupBy("id").agg(F.min("component").alias("component"))
        nxt = _cut(nxt)
        changed = (
            nxt.join(labels.withColumnRenamed("component", "_old"), "id")
            .where(F.col("component") < F.col("_old"))
            .limit(1)
            .count()
        )
        labels = nxt
        if changed == 0:
            return labels
    raise RuntimeError("connected components did not converge")


def _least_reaching(links: DataFrame) -> DataFrame:
    """Of every vertex in ``links`` (src, dst), the least vertex that reaches it: (id, least).

    Vertices are ordered by a hash, so that long chains split evenly.
    """
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = _cut(ids.select("id", F.struct(F.xxhash64("id").alias("order"), "id").alias("least")))
    while True:
        kept = labels.select("id", "least", F.col("least").alias("before"))
        offered = links.join(labels, links.src == labels.id).select(
            F.col("dst").alias("id"), "least", F.lit(None).cast(labels.schema["least"].dataType).alias("before")
        )
        merged = kept.unionByName(offered).groupBy("id").agg(
            F.min("least").alias("least"), F.min("before").alias("before")
        )
        merged = _cut(merged)
        labels = merged.select("id", "least")
        if merged.where(F.col("least") != F.col("before")).isEmpty():
            return labels


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Groups of vertices that reach each other along directed ``edges`` (src, dst): (id, component).

    ``component`` is the smallest id of the group. An edge with NULL ``dst`` only
    declares ``src``; a vertex on no cycle is a group of its own.

    Each pass finds the least vertex that reaches each vertex, and the least
    one that it reaches. Where both are the same, the vertex lies in a group
    with it. Groups have both in common, so all other links are dropped.
    """
    edges = _cut(edges.select("src", "dst").distinct())
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).where("id is not null").distinct()
    live = edges.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    found = None
    while not live.isEmpty():
        from_above = _least_reaching(live)
        below = _least_reaching(live.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        marks = _cut(
            from_above.join(below.withColumnRenamed("least", "last"), "id").select("id", F.struct("least", "last").alias("mark"))
        )
        settled = marks.where(F.col("mark.least") == F.col("mark.last")).select("id", F.col("mark.least.id").alias("root"))
        found = settled if found is None else found.unionByName(settled)
        open_marks = marks.where(F.col("mark.least") != F.col("mark.last"))
        live = _cut(
            live.join(open_marks.select(F.col("id").alias("src"), F.col("mark").alias("one")), "src")
            .join(open_marks.select(F.col("id").alias("dst"), F.col("mark").alias("other")), "dst")
            .where(F.col("one") == F.col("other"))
            .select("src", "dst")
        )
    if found is None:
        return ids.select("id", F.col("id").alias("component"))
    members = ids.join(found, "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = members.groupBy("root").agg(F.min("id").alias("component"))
    return members.join(smallest, "root").select("id", "component")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    rounds_per_check: int = 10,
    max_rounds: int = 5000,
) -> DataFrame:
    """Weighted PageRank over ``edges`` (src, dst, weight) and the vertices
    appearing in them (an edge with NULL ``dst`` only declares ``src``).

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + sum_{u dangling} r(u)/N).
    Because teleport and dangling mass are both spread uniformly, r is the
    normalised solution of x = (1-d)/N + d * P^T x, in which dangling mass
    simply leaks. That iteration needs no global sum per round, so several
    rounds run per job; ranks are normalised once at the end. Rounds run
    until no rank moves by more than ``tolerance``.
    """
    from meterflow.operators.enrich import BROADCAST_ROW_LIMIT

    real = edges.where(F.col("dst").isNotNull() & (F.col("weight") > 0))
    ids = edges.select(F.col("src").alias("id")).unionByName(
        edges.select(F.col("dst").alias("id"))
    ).where(F.col("id").isNotNull()).distinct()
    out = real.groupBy("src").agg(F.sum("weight").alias("_out"))
    norm = _cut(
        real.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    vertices = _cut(ids)
    n = vertices.count()
    small = n <= BROADCAST_ROW_LIMIT
    teleport = (1 - damping) / n

    def ship(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    ranks = _cut(vertices.select("id", F.lit(1.0 / n).alias("x")))
    done = 0
    while done < max_rounds:
        previous = ranks
        for _ in range(rounds_per_check):
            flow = norm.join(ship(ranks.select(F.col("id").alias("src"), "x")), "src").groupBy("dst").agg(
                F.sum(F.col("x") * F.col("p")).alias("_in")
            )
            ranks = ship(vertices).join(flow, vertices.id == flow.dst, "left").select(
                "id", (F.lit(teleport) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("x")
            )
        ranks = _cut(ranks)
        done += rounds_per_check
        moved = (
            ranks.join(previous.select("id", F.col("x").alias("_old")), "id")
            .agg(F.max(F.abs(F.col("x") - F.col("_old"))))
            .first()[0]
        )
        if moved is None or moved <= tolerance:
            break
    else:
        raise RuntimeError("pagerank did not converge")
    total = Window.partitionBy()
    return ranks.select("id", (F.col("x") / F.sum("x").over(total)).alias("rank"))


def shortest_paths(edges: DataFrame, source: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Least total weight from ``source`` (one row, column id) to every
    reachable vertex over directed ``edges`` (src, dst, weight), and the
    fewest hops among least-weight paths. Bellman-Ford rounds relax all
    edges at once until no vertex improves. Returns (id, dist, hops).
    """
    best = _cut(source.select("id", F.lit(0.0).alias("dist"), F.lit(0).alias("hops")))
    links = _cut(edges.select("src", "dst", "weight"))
    for _ in range(max_rounds):
        reach = links.join(best.select(F.col("id").alias("src"), "dist", "hops"), "src").select(
            F.col("dst").alias("id"),
            (F.col("dist") + F.col("weight")).alias("dist"),
            (F.col("hops") + 1).alias("hops"),
        )
        merged = best.unionByName(reach).groupBy("id").agg(
            F.min(F.struct("dist", "hops")).alias("_b")
        )
        nxt = _cut(merged.select("id", F.col("_b.dist").alias("dist"), F.col("_b.hops").alias("hops")))
        improved = (
            nxt.join(best.select("id", F.col("dist").alias("_d"), F.col("hops").alias("_h")), "id", "left")
            .where(
                F.col("_d").isNull()
                | (F.col("dist") < F.col("_d"))
                | ((F.col("dist") == F.col("_d")) & (F.col("hops") < F.col("_h")))
            )
            .limit(1)
            .count()
        )
        best = nxt
        if improved == 0:
            return best
    raise RuntimeError("shortest paths did not converge")
