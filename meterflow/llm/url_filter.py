"""Allow or block pages by URL rules, and hosts without a rule by their links.

A rule names a host and the start of a path; it covers the host's subdomains,
and the longest fitting rule wins. Where none fits, trust and distrust decide.
Personalised PageRank carries trust from hosts with allowed pages along links.
Distrust travels against links, since who links to bad hosts is suspect: it is
the chance that a walk along a host's links ends at a blocked page, so it does
not shrink with the number of other hosts that link there. Everything runs in
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def host_rules(hosts: DataFrame, rules: list[tuple[str, str, bool]]) -> DataFrame:
    """The rules that cover each host, as an array, by joining its parent domains with the rules."""
    known = hosts.sparkSession.createDataFrame(rules, "domain string, start string, allow boolean")
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(F.slice(labels, at, F.size(labels)), ".")
    )
    return (
        hosts.select("host", F.explode(F.array_distinct(parents)).alias("domain"))
        .join(known, "domain")
        .groupBy("host")
        .agg(
            F.collect_list(
                F.struct(
                    F.length(F.concat("domain", "start")).alias("length"),
                    F.concat("domain", "start").alias("rule"),
                    "start",
                    "allow",
                )
            ).alias("rules")
        )
    )


def propagated(seeds: DataFrame, links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Scores (host, score) that spread from ``seeds`` (host, seed) over ``links`` (a, b, share).

    A host passes ``damping`` of its score on, times the share of each link.
    Scores are not scaled to a sum of one, so a seed without links keeps its
    own value. Rounds end once no host waits for ``tolerance`` or more. What moves
    shrinks by ``damping`` a round, so this takes a number of rounds that grows with
    the logarithm of all seeds together, whatever the links.
    """
    scores = seeds.select("host", F.col("seed").alias("score"))
    moving = scores
    while True:
        # Only what arrived in the last round moves on.
        moving = saved(
            moving.join(links, F.col("host") == F.col("a"))
            .groupBy("b")
            .agg((damping * F.sum(F.col("score") * F.col("share"))).alias("score"))
            .select(F.col("b").alias("host"), "score"),
            "moving-scores",
        )
        if (moving.agg(F.max("score")).first()[0] or 0.0) < tolerance:
            return scores
        scores = saved(
            scores.unionByName(moving).groupBy("host").agg(F.sum("score").alias("score")), "host-scores"
        )


def judged_pages(
    pages: DataFrame,
    rules: list[tuple[str, str, bool]],
    damping: float = 0.85,
    threshold: float = 0.5,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url`` and ``html`` are read).

    ``rules`` are (host, path start, allow). Returns ``page_id``, ``host``,
    ``path``, ``rule`` (else null), ``verdict`` (``allow`` or ``block``), and the
    host's ``trust`` and ``distrust``. A seed is the share of a host's pages
    that rules allow or block. A page without a rule is blocked if distrust
    reaches ``threshold`` and exceeds trust. Rows without a host are allowed.
    ``tolerance`` bounds what is still on its way to each host when rounds end.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = rows.groupBy("host").agg(F.count("*").alias("n")).where("host != ''")
    covering = saved(host_rules(hosts, rules).withColumnRenamed("host", "covered"), "host-rules")
    fitting = F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["start"]))
    ruled = rows.join(covering, F.col("host") == F.col("covered"), "left").select(
        "page_id", "host", "path", F.array_max(fitting).alias("best")
    )
    ruled = saved(ruled, "ruled-pages")
    seeds = saved(
        ruled.where("host != ''")
        .groupBy("host")
        .agg(
            F.avg(F.coalesce(F.col("best.allow"), F.lit(False)).cast("double")).alias("trusted"),
            F.avg(F.coalesce(~F.col("best.allow"), F.lit(False)).cast("double")).alias("blocked"),
        ),
        "seeds",
    )
    target = F.explode(F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINK), 1), F.lower)))
    edges = saved(
        pages.select(host.alias("a"), target.alias("b"))
        .where("a != b and a != '' and b != ''")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n")),
        "host-links",
    )

    total = edges.groupBy("a").agg(F.sum("n").alias("total"))
    shares = edges.join(total, "a").select("a", "b", (F.col("n") / F.col("total")).alias("share"))
    # A walk that ends at a blocked page of a host does not go on from there.
    open_share = F.col("share") * (1 - F.coalesce("blocked", F.lit(0.0)))
    against = shares.join(seeds.select(F.col("host").alias("a"), "blocked"), "a", "left").select(
        F.col("b").alias("a"), F.col("a").alias("b"), open_share.alias("share")
    )

    def spread(seed: str, links: DataFrame, name: str) -> DataFrame:
        start = seeds.where(F.col(seed) > 0).select("host", F.col(seed).alias("seed"))
        return propagated(start, links, damping, tolerance).withColumnRenamed("score", name)

    scores = spread("trusted", shares, "trust").join(spread("blocked", against, "distrust"), "host", "full")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    allowed = F.coalesce(F.col("best.allow"), ~((distrust >= threshold) & (distrust > trust)))
    return ruled.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.when(allowed, "allow").otherwise("block").alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
