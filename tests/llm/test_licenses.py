"""License phrases against a plain search, and notices with small changes."""

from meterflow.llm.licenses import PHRASES, licensed_documents
from meterflow.llm.text import plain_words

FILL = " ".join(f"w{k}" for k in range(300))
TEXTS = [
    "Released under the MIT License.", "UNDER THE MIT-LICENSE under the mit license", "cc by nc cc BY-NC 4.0, cc by",
    f"{FILL} Apache License, Version 2.0 {FILL} under the\nmit\nlicense", "under the mit", "", None, FILL,
    "the Apache License version 2", "été CC BY NCé CC BY NC",
]


def base(text):
    words = plain_words(text)
    found = []
    for phrase, label in PHRASES.items():
        want = plain_words(phrase)
        found += [(i, label) for i in range(len(words)) if words[i : i + len(want)] == want]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases(spark):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)] + [(3, TEXTS[0], "x"), (None, TEXTS[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    got = sorted((tuple(r)[:6] for r in licensed_documents(docs).collect()), key=repr)
    assert got == sorted(((i, *base(t)) for i, t, _ in rows), key=repr)


def test_changed_notices(spark):
    notice = (
        "Permission is granted, free of charge, to any person obtaining a copy of this software and its associated "
        "documentation files, to deal in the Software without restriction"
    )
    rows = [(1, f"{FILL} {notice} {FILL}"), (2, "Permission is hereby granted to any person"), (3, FILL)]
    rows += [(4, "Licensed under the GNU General Public License, version 3.")]
    found = {r.doc_id: r for r in licensed_documents(spark.createDataFrame(rows, "doc_id long, text string"), min_cover=0.6).collect()}
    assert [found[k].labels for k in (1, 2, 3, 4)] == ["mit", "", "", "gpl-3"]
    assert found[1].base_labels == "" and 0.6 <= found[1].score < 1


def test_empty_table(spark):
    assert licensed_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_short_notices_with_a_changed_word(spark):
    texts = {
        1: ("Licensed under the GNU General Public License v3.", "gpl-3"),
        2: ("This work is licensed under the Creative Commons Attribution-ShareAlike terms", "cc-by-sa"),
        3: ("This work is licensed under a Creative Commons Attribution-NonCommercial license", "cc-by-nc"),
        4: ("The GNU project and its general public license are well known", ""),
    }
    docs = spark.createDataFrame([(k, f"{FILL} {text} {FILL}") for k, (text, _) in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licensed_documents(docs).collect()} == {k: want for k, (_, want) in texts.items()}
