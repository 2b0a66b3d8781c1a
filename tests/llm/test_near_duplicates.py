"""The similarity join against a brute-force comparison of all pairs."""

import random
import tracemalloc

from meterflow.llm.near_duplicates import bands_for, distinct_documents, similar_documents
from meterflow.llm.text import WordHashes, plain_words


def grams(text, n=5):
    words = plain_words(text)
    if not words:
        return set()
    n = min(n, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def brute_force(rows, threshold=0.8):
    sets = [grams(text) for _, text in rows]
    links = [
        {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= threshold * len(a | b) - 1e-9}
        for i, a in enumerate(sets)
    ]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo.extend(new)
        ids = [rows[j][0] for j in reached if rows[j][0] is not None]
        out.append((doc_id, min(ids) if ids else None, len(links[i])))
    return sorted(out, key=repr)


def corpus():
    """Made-up texts: random words, chains of edited copies, exact copies and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for start in range(12):
        text = [word() for _ in range(rng.choice([40, 120, 400]))]
        for _ in range(rng.choice([1, 4, 25])):
            rows.append((len(rows), " ".join(text)))
            if rng.random() < 0.8:
                text[rng.randrange(len(text))] = word()
    rows += [(900 + i, t) for i, t in enumerate(["", None, "one two", "One, two!", "one", " \n ", rows[3][1]])]
    return rows + [(900, "one two"), (None, rows[0][1]), (None, None), (None, "ab cd ef gh")]


def test_matches_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string")
    got = sorted((tuple(r) for r in similar_documents(docs).collect()), key=repr)
    assert got == brute_force(rows)


def test_large_buckets_split_into_blocks(spark, monkeypatch):
    from meterflow.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 4)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in similar_documents(docs).collect()), key=repr)
    assert got == brute_force(rows)


def test_one_document_of_each_class_stays(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = distinct_documents(docs).select("doc_id").collect()
    # An empty text and a class share the doc_id 900, and both stay.
    want = [c for i, c, _ in brute_force(rows) if i is not None and i == c]
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(want)
    # Of the rows without a doc_id, the copy of another text goes.
    assert sum(r.doc_id is None for r in kept) == 2


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_band_count_reaches_the_recall():
    bands = bands_for(0.8, 0.999, 4)
    assert 1 - (1 - 0.8**4) ** bands >= 0.999 > 1 - (1 - 0.8**4) ** (bands - 1)


def test_texts_are_not_lost_because_they_share_an_id(spark):
    text = lambda topic: " ".join(f"{topic}{n}" for n in range(60))
    rows = [(1, text("a"), "x"), (1, text("b"), "x"), (2, text("a"), "x"), (2, text("c"), "x"), (None, text("b"), "x")]
    rows += [(None, text("d"), "x"), (None, text("d") + " end", "x"), (3, None, "x"), (3, "", "x"), (3, "", "x")]
    kept = distinct_documents(spark.createDataFrame(rows, "doc_id long, text string, row string")).collect()
    found = sorted(((r.doc_id, (r.text or "")[:2]) for r in kept), key=str)
    assert found == sorted([(1, "a0"), (1, "b0"), (2, "c0"), (None, "d0"), (3, ""), (3, ""), (3, "")], key=str)


def test_remembered_words_take_little_memory():
    tracemalloc.start()
    seen = WordHashes()
    for start in range(0, 400_000, 1000):
        seen.of([b"word%d" % k for k in range(start, start + 1000)])
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 25e6
