"""The vector join against all pairs in double precision."""

import numpy as np

from meterflow.llm import vectors as module
from meterflow.llm.vectors import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, key string"


def made_up_vectors():
    """Clusters of jittered vectors, chains, exact copies and vectors that cannot be compared."""
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(40):
        centre, label = rng.normal(size=8), int(rng.integers(3))
        for _ in range(int(rng.choice([1, 3, 30]))):
            rows.append((len(rows), centre.astype("f4").tolist(), label))
            centre = centre + rng.normal(size=8) * rng.choice([0, 0.1, 0.2])
    rows += [(900, rows[0][1], None), (901, None, 1), (902, [0.0] * 8, 1), (903, [float("nan")] * 8, 1)]
    rows += [(904, [None, *rows[0][1][1:]], rows[0][2]), (905, [], 1), (906, rows[5][1][:3], 1), (0, rows[9][1], 2)]
    return [(*row, "x") for row in rows]


def brute_force(rows, threshold=0.98):
    def usable(x):
        return x and all(v is not None and np.isfinite(v) for v in x) and any(x)

    links = [set() for _ in rows]
    for i, (_, a, la, _) in enumerate(rows):
        for j, (_, b, lb, _) in enumerate(rows[:i]):
            if la is None or la != lb or not usable(a) or not usable(b) or len(a) != len(b):
                continue
            x, y = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
            if x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                links[i].add(j)
                links[j].add(i)
    out = []
    for i, row in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo.extend(new)
        least = min(rows[j][0] for j in reached)
        out.append((row[0], len(links[i]), least, least == row[0]))
    return sorted(out)


def test_matches_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAF", 4)
    rows = made_up_vectors()
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_distant_intervals_are_skipped():
    places = np.repeat(np.arange(8.0), 64)[:, None]
    pairs = list(module.near_rows(places, range(512), range(512), 0.5))
    assert pairs == [(range(s, s + 64), range(s, s + 64)) for s in range(0, 512, 64)]
