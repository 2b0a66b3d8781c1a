"""Find license notices in texts by diagonal voting.

All runs of three words of a text are joined with the runs of a small set of
templates. A text that holds a template has its matches on one diagonal: text
position minus template position is constant. Words added to or left out of a
notice move the rest of it to a nearby diagonal, so neighbouring diagonals are
merged into one span, which counts if it covers enough of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import saved
from meterflow.llm.text import WordHashes, gram_hashes, plain_words

GRAM = 3
# Phrases that name a license by themselves: every exact occurrence counts.
PHRASES = {
    "under the MIT license": "mit",
    "Apache License, Version 2": "apache-2",
    "CC BY-NC": "cc-by-nc",
}
# Characteristic sentences of public license notices, found with small changes too.
NOTICES = {
    "licensed under the GNU General Public License, version 3": "gpl-3",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation": "gpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of the "
    "License at http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This work is licensed under a Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial": "cc-by-nc",
}


def _rolling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = WordHashes()
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            found = [gram_hashes(seen.of(plain_words(t.as_py())), GRAM).view(np.int64) for t in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [part.column("text_key"), pa.array(found, pa.list_(pa.int64()))], names=["text_key", "grams"]
            )


def template_grams(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per run of three words of every template; as small as the templates."""
    seen, rows = WordHashes(), []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        grams = gram_hashes(seen.of(plain_words(text)), GRAM).view(np.int64).tolist()
        if not grams:
            raise ValueError(f"a template needs {GRAM} words or more: {text!r}")
        rows += [(g, number, label, number < len(phrases), place, len(grams)) for place, g in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, label string, exact boolean, place int, size int")


def license_spans(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_cover: float = 0.75,
    slack: int = 3,
) -> DataFrame:
    """Places of license notices in the distinct texts of ``docs``.

    Returns ``text_key`` (MD5 of the text), ``label``, ``exact`` (an unchanged
    phrase), ``first_word`` and ``last_word`` (starts of the first and last
    matched run) and ``cover`` (share of the template's words in matched runs, so that
    a changed word costs one word rather than three runs). Diagonals at most
    ``slack`` words apart are one span; notices need ``min_cover``.
    """
    templates = template_grams(docs.sparkSession, phrases, notices)
    grams = (
        docs.where("text is not null")
        .select(F.md5("text").alias("text_key"), "text")
        .mapInArrow(_rolling, "text_key string, grams array<long>")
        .select("text_key", F.posexplode("grams").alias("word", "gram"))
    )
    # The templates are a parameter of a few hundred rows at most.
    votes = (
        grams.join(F.broadcast(templates), "gram")
        .select("text_key", "template", "label", "exact", "size", "place", "word")
        .distinct()
        .withColumn("diagonal", F.col("word") - F.col("place"))
    )
    lines = votes.groupBy("text_key", "template", "label", "exact", "size", "diagonal").agg(
        F.min("word").alias("first_word"), F.max("word").alias("last_word"), F.collect_set("place").alias("places")
    )
    order = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(order) > slack) | F.col("exact")
    words = F.transform("places", lambda place: F.sequence(place, place + GRAM - 1))
    merged = (
        lines.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy("text_key", "template", "label", "exact", "size", "span")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        )
        .withColumn("found", F.size("places"))
        .withColumn("cover", F.size(F.array_distinct(F.flatten(words))) / (F.col("size") + GRAM - 1))
    )
    verified = F.when(F.col("exact"), F.col("found") == F.col("size")).otherwise(
        (F.col("cover") >= min_cover)
        & (F.col("last_word") - F.col("first_word") < F.col("size") + slack * (F.col("size") - F.col("found") + 1))
    )
    # Notices that differ in a word start alike; the one that fits best names the license.
    rivals = Window.partitionBy("text_key", "exact", "first_word")
    best = merged.where(verified).withColumn("best", F.max("cover").over(rivals))
    return best.where(F.col("exact") | (F.col("cover") == F.col("best"))).select(
        "text_key", "label", "exact", "first_word", "last_word", "cover"
    )


def licensed_documents(docs: DataFrame, **options) -> DataFrame:
    """License labels of every row of ``docs`` (columns ``doc_id`` and ``text`` are read).

    Returns ``doc_id``, ``n_words``, ``n_base`` (exact phrases, all places),
    ``first_word`` and ``last_word`` (their first and last start, else null),
    ``base_labels`` (of exact phrases), ``labels`` (of notices too) and
    ``score`` (largest share of a template found, 0 if none). Labels are
    distinct, sorted and joined by commas. Null and empty texts have no words
    and no labels.
    """

    def joined(labels):
        return F.array_join(F.array_sort(labels), ",")

    exact = F.col("exact")
    found = saved(
        license_spans(docs, **options).groupBy("text_key").agg(
            F.count_if(exact).alias("n_base"),
            F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
            joined(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"),
            joined(F.collect_set("label")).alias("labels"),
            F.max("cover").alias("score"),
        ),
        "licenses",
    )
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    rows = docs.select("doc_id", F.md5("text").alias("text_key"), words.cast("long").alias("n_words"))
    return rows.join(found, "text_key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
