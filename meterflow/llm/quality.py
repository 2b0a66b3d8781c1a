"""Quality rules that weigh a document's own faults by the record of its host.

Every document is measured in one pass. Some faults condemn a text by
themselves. Milder faults are common on good hosts too, so they only count on
hosts where they are the norm: failures are summed by host, each host's rate
is shrunk towards the rates of all hosts with a beta prior fitted to them, and
the host's verdict is joined back to its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import saved
from meterflow.llm.text import WordHashes, gram_hashes

WINDOW = 8
_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
# First bytes of characters from U+0800 on, among them all scripts that put no spaces between words.
_WIDE = bytes(range(0xE0, 0xF5))
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_wide_chars"]


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words which the text holds more than once."""
    grams = gram_hashes(hashes, window)
    if len(grams) < 2:
        return 0
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts, append=starts[-1] + window), window).sum())


def _measure(text: str | None, seen: WordHashes) -> tuple[int, ...]:
    if not text:
        return (0,) * len(_MEASURES)
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - (len(raw) - len(raw.translate(None, _SPACES))),
        len(raw) - len(raw.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(seen.of(words)),
        len(raw) - len(raw.translate(None, _WIDE)),
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = WordHashes()
    for batch in batches:
        rows = np.array([_measure(t.as_py(), seen) for t in batch.column("text")], np.int64).reshape(-1, len(_MEASURES))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("host"), *(pa.array(c) for c in rows.T)],
            names=["doc_id", "host", *_MEASURES],
        )


def mild_fault() -> Column:
    """Many symbols, many repeated lines, or words of unusual length for running text.

    Length says nothing in scripts without spaces between words.
    """
    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return (
        (F.col("n_symbols") > 0.1 * F.col("n_words"))
        | (F.col("n_dup_lines") > 0.05 * F.col("n_words"))
        | (F.col("n_repeat_words") > 0.15 * F.col("n_words"))
        | (~length.between(3, 12) & (2 * F.col("n_wide_chars") < F.col("word_chars")))
    )


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior whose mean and variance match the hosts' failure rates (columns n, failed).

    The spread that sampling alone gives is taken off first. The prior weighs as
    much as ten documents at least, so that no host is judged by a few alone, and
    at most as the mean host.
    """
    rate = F.col("failed") / F.col("n")
    row = hosts.agg(
        F.sum("failed").alias("failed"),
        F.sum("n").alias("n"),
        F.avg("n").alias("size"),
        F.avg(1 / F.col("n")).alias("inverse"),
        F.var_pop(rate).alias("spread"),
    ).first()
    if not row.n:
        return 1.0, 1.0
    mean = (row.failed + 1) / (row.n + 2)
    noise = mean * (1 - mean)
    true = row.spread - noise * row.inverse
    weight = noise / true - 1 if true > 0 else row.size
    weight = max(min(weight, row.size), 10.0)
    return mean * weight, (1 - mean) * weight


def judged_documents(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Measure every document and decide whether it stays.

    Reads ``doc_id``, ``text`` and the column ``host``; returns one row per row
    with ``doc_id``, ``host``, the measures ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and
    ``n_wide_chars`` (code points from U+0800 on), then ``base_failed``, ``mild_fault``, ``host_rate`` and ``kept``. A text
    fails by itself with fewer than 20 words or more than 30% repeated words. A
    mild fault removes a document only where the shrunk failure rate of its
    host exceeds ``max_rate``. Null and empty texts have no words and fail.
    Documents without a host are judged together, as one host.
    """
    rows = saved(
        docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), "text")
        .mapInArrow(_measured, "doc_id long, host string, " + ", ".join(f"{m} long" for m in _MEASURES))
        .withColumn(
            "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
        )
        .withColumn("mild_fault", mild_fault()),
        "measures",
    )
    hosts = rows.groupBy("host").agg(
        F.count("*").alias("n"), F.count_if(F.col("base_failed") | F.col("mild_fault")).alias("failed")
    )
    a, b = beta_prior(hosts)
    rates = hosts.select(
        F.col("host").alias("rated"), ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_rate")
    )
    return rows.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left").drop("rated").withColumn(
        "kept", ~F.col("base_failed") & ~(F.col("mild_fault") & (F.col("host_rate") > max_rate))
    )
