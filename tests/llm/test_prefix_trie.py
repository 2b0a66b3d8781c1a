"""The trie of conversation prefixes against one built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from meterflow.llm import prefix_trie as module
from meterflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def made_up_turns():
    """Conversations with common starts, copies, repeated turns, nulls and one long chain."""
    rng, rows = random.Random(5), []
    for conv in range(300):
        shared = rng.randrange(6)
        for turn in range(rng.randrange(1, 9)):
            text = f"turn {turn} of {conv % 7}" if turn < shared else rng.choice(["yes", "", None, f"own {conv}"])
            rows.append((conv, turn, rng.choice(["user", None]) if turn > 5 else "user", text, "x"))
    rows += [(conv, turn, "user", f"long {turn}", "x") for conv in (900, 901) for turn in range(700)]
    rows += [(902, None, "user", "first", "x"), (902, 1, "user", "same", "x"), (902, 1, "user", "same", "x")]
    return rows


def plain_trie(rows, silent=()):
    talks = {conv: [] for conv in silent}
    for conv, turn, role, text, _ in rows:
        talks.setdefault(conv, []).append(((turn is not None, turn or 0), (role or "", text or "")))
    talks = {conv: tuple(said for _, said in sorted(turns)) for conv, turns in talks.items()}
    members, children = {}, {}
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append(conv)
            if depth:
                children.setdefault(said[: depth - 1], set()).add(said[:depth])
    found, below = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        convs, parts = members[prefix], children.get(prefix, ())
        leaves = sum(below[part][0] for part in parts) or 1
        own = (len(convs) - 1) * len(prefix[-1][1]) if prefix else 0
        below[prefix] = leaves, own + sum(below[part][1] for part in parts)
        ends = ",".join(str(conv) for conv in sorted(convs) if talks[conv] == prefix)
        parent = min(members[prefix[:-1]]) if prefix else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found[min(convs), len(prefix)] = (parent, len(convs), len(parts), *below[prefix], digest)
    return found


def as_dict(df):
    rows = [tuple(row) for row in df.collect()]
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2:] for row in rows}


@pytest.mark.parametrize("cells", [module.BLOCK, 1 << 20])
def test_matches_a_plain_trie(spark, monkeypatch, cells):
    monkeypatch.setattr(module, "STRETCH", 16)
    rows = made_up_turns()
    silent = spark.range(295, 310).withColumnRenamed("id", "conv_id")
    got = as_dict(prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), silent, cells))
    assert got == plain_trie(rows, range(295, 310))


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_full_sketch_proves_nothing_alone(spark):
    """Two prefixes in one cell of both rows count as two, so both are grouped."""
    same = spark.range(4).select(F.col("id").alias("a"), F.col("id").alias("b")).selectExpr("a % 2 AS a", "b % 2 AS b")
    assert not module._single_cells(same, module.BLOCK).any()
    assert module._single_cells(same.distinct(), module.BLOCK)[:, 0].tolist() == [3, 3]
