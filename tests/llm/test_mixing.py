"""Every stretch of the mixture must hold its sources within one block of their weights."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm.mixing import branches, in_mixture_order, mixed_documents, slot_of


@pytest.mark.parametrize(
    "weights",
    [
        [0.5, 0.2, 0.171, 0.129],
        [0.61803, 0.38187, 0.0001],
        [1.0],
        [0.25, 0.75],
        [3.0**-k for k in range(9)],
        [1, 1, 2, 3, 5, 8, 13, 21, 34],
        [1 / (k + 2.5) for k in range(40)],
    ],
)
def test_every_slot_is_within_one_block_of_the_exact_weights(spark, weights):
    slots = 40_000
    shares = [w / sum(weights) for w in weights]
    rows = [(k, int(w * slots) + 3, way) for k, (w, way) in enumerate(zip(shares, branches(weights)))]
    plan = spark.createDataFrame(rows, "source int, n int, way array<struct<share: double, first: boolean>>")
    halves = plan.select("source", "way", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("number"))
    found = halves.select("source", slot_of(F.col("number"), F.col("way")).alias("slot")).where(F.col("slot") < slots)
    order = sorted((r.slot, r.source) for r in found.collect())
    assert [slot for slot, _ in order] == list(range(slots))
    placed = np.zeros((slots, len(weights)))
    placed[np.arange(slots), [source for _, source in order]] = 0.5
    target = np.outer(np.arange(1, slots + 1) / 2, shares)
    assert np.abs(placed.cumsum(axis=0) - target).max() < 1


def made_up_documents(spark):
    rng = random.Random(6)
    rows = [(k, "x" * rng.randint(0, 400), rng.choice(["big"] * 6 + ["small", None]), 1) for k in range(900)]
    rows += [(None, None, "big", 1), (5, rows[5][1], "big", 1), (1000, "y" * 30_000, "small", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")


def test_all_rows_once_and_blocks_in_order(spark):
    rows, docs = made_up_documents(spark)
    mixed = mixed_documents(docs, weights={"big": 0.5, "small": 0.3, None: 0.2}, block_size=1000).collect()
    assert sorted((tuple(r.row) for r in mixed), key=repr) == sorted(rows, key=repr)
    for source in ("big", "small", None):
        own = sorted((r for r in mixed if r.source == source), key=lambda r: r.place)
        at = 0
        for r in own:
            assert r.place == at and r.block == at // 1000
            at += len(r.row.text or "") + 1
        assert [r.slot for r in own] == sorted(r.slot for r in own)


def test_order_keeps_columns(spark):
    rows, docs = made_up_documents(spark)
    ordered = in_mixture_order(docs)
    assert ordered.columns == docs.columns and ordered.count() == len(rows)


def test_missing_weight_is_an_error(spark):
    _, docs = made_up_documents(spark)
    with pytest.raises(Exception, match="no positive weight"):
        mixed_documents(docs, weights={"big": 1.0}).count()


def test_empty_table(spark):
    assert mixed_documents(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
