"""Boilerplate removal against exact site counts."""

import random

from meterflow.llm.shared_lines import widespread_lines, without_shared_lines


def test_exact_at_the_threshold(spark):
    rng = random.Random(4)
    rows = [(f"line {n}", f"site{s}") for n in range(1, 30) for s in rng.sample(range(40), n) for _ in range(2)]
    rows += [("line 1", None)] * 30 + [(None, "site1"), ("", "site2")]
    docs = spark.createDataFrame(rows, "text string, source string")
    for least in (5, 12):
        assert widespread_lines(docs, "source", least, precision=5).count() == 30 - least


def test_removes_boilerplate_and_keeps_copies(spark):
    own = lambda k: f"first own line of page {k}\nsecond own line of page {k}"
    rows = [(k, f"{own(k)}\n  Accept all cookies \n", f"s{k}", "x") for k in range(12)]
    rows += [(100 + k, own("copied"), f"s{k}", "x") for k in range(12)]
    rows += [(200, None, "s1", "x"), (201, "", None, "x"), (None, f"Accept all cookies\n{own(7)}7", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key string")
    cleaned = without_shared_lines(docs)
    assert cleaned.columns == docs.columns
    want = [(i, f"{own(i)}\n" if i is not None and i < 12 else t, s, x) for i, t, s, x in rows[:-1]]
    assert sorted(map(tuple, cleaned.collect()), key=repr) == sorted([*want, (None, f"{own(7)}7", None, "x")], key=repr)


def test_short_pages_lose_long_shared_passages(spark):
    passage = "\n".join(f"sentence {n} of a passage that many sites show below their pages" for n in range(6))
    rows = [(k, f"only line of page {k}\n\n{passage}", f"s{k}") for k in range(12)] + [(50, f"{passage}\n \n", "s1")]
    cleaned = without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    want = {k: f"only line of page {k}\n" for k in range(12)} | {50: rows[-1][1]}
    assert {r.doc_id: r.text for r in cleaned.collect()} == want


def test_short_sentences_stay_and_menus_go(spark):
    own = lambda k: [f"line {n} of the text of page {k}" for n in range(6)]
    talk = lambda k: "\n".join([*own(k)[:3], "Yes.", *own(k)[3:]])
    menu = "Home\n\nAbout us\nLog in\n"
    rows = [(k, (menu if k % 9 == 0 else "") + talk(k), f"s{k % 40}") for k in range(360)]
    cleaned = without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    want = {k: ("\n" if k % 9 == 0 else "") + talk(k) for k in range(360)}
    assert {r.doc_id: r.text.replace("\n\n", "\n") for r in cleaned.collect()} == want


def test_empty_table(spark):
    assert without_shared_lines(spark.createDataFrame([], "text string, source string")).collect() == []


def test_what_goes_does_not_depend_on_the_size_of_the_corpus(spark):
    """A notice on all pages goes and a sentence on few stays, also among very many other lines."""
    rows = []
    for k in range(800):
        talk = "It was a good day.\n" if k % 80 < 2 else ""
        rows.append((k, f"page {k} has this line\n{talk}and page {k} has this one\nAll rights reserved", f"s{k % 20}"))
    for filler in (0, 20_000):
        # The made-up page of a further site holds lines that no other page has.
        other = (-1, "\n".join(f"line {n} of a very long page" for n in range(filler)), "other")
        docs = spark.createDataFrame([*rows, other], "doc_id long, text string, source string")
        cleaned = {r.doc_id: r.text for r in without_shared_lines(docs).collect()}
        assert cleaned == {k: text.replace("\nAll rights reserved", "") for k, text, _ in [*rows, other]}
