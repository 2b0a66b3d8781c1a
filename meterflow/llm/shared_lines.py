"""Remove lines that many sites share.

Every line is reduced to a hash. HyperLogLog sketches of the sites that hold a
line merge by aggregation, so a line on a third of all pages costs no more
than a rare one. Where an estimate lies near the threshold, the sites are
counted exactly. Short lines such as "Yes." reach many sites by chance, and the
more so the larger the corpus. Shared lines that follow one another are judged
together: a long run is no chance, and a shorter one goes only if it stands on a
good part of the pages of its sites. Neither changes with the size of the
corpus. So the entries of a menu go, and a short sentence within a text stays.
Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import saved


# Bytes of a run of shared lines that is never chance, and of one that always may be.
LONG_RUN, SHORT_RUN = 64, 12
# Share of a site's pages that show its boilerplate, at least.
USUAL_SHARE = 0.05


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\v"))


def _line_key(line: Column) -> Column:
    """96 bits of a line, white space at its ends ignored; null for a blank line."""
    bare = _bare(line)
    return F.when(bare != "", F.struct(F.xxhash64(bare).alias("h"), F.hash(bare).alias("k")))


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("t"), F.hash(text).alias("u"))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """Every line of every page with a site that is not blank: (line, site)."""
    keys = F.transform(F.split("text", "\n"), _line_key)
    rows = docs.where(F.col(site).isNotNull()).select(F.explode(keys).alias("line"), F.col(site).cast("string").alias("site"))
    return rows.where("line is not null")


def page_shares(docs: DataFrame, site: str, shared: DataFrame) -> DataFrame:
    """For each line of ``shared``, the mean share of pages that show it on its sites: (line, share)."""
    pages = docs.groupBy(F.col(site).cast("string").alias("site")).agg(F.count("*").alias("pages"))
    held = _lines(docs, site).join(shared.select("line"), "line").groupBy("line", "site").agg(F.count("*").alias("n"))
    share = F.least(F.col("n") / F.col("pages"), F.lit(1.0))
    return held.join(pages, "site").groupBy("line").agg(F.avg(share).alias("share"))


def widespread_lines(docs: DataFrame, site: str, min_sites: int, precision: int = 12) -> DataFrame:
    """Lines of ``docs`` that ``min_sites`` or more distinct sites hold: (line, sites), by key.

    A sketch of 2^precision registers errs by about 1.04 / sqrt(2^precision);
    estimates within four such errors of the threshold are counted exactly.
    Rows without a site add none.
    """
    lines = _lines(docs, site)
    # min and max tell lines of a single site, most of all lines, apart before any sketch is read.
    spread = (
        lines.groupBy("line")
        .agg(
            F.min("site").alias("first"),
            F.max("site").alias("last"),
            F.count("*").alias("n"),
            F.hll_sketch_agg("site", precision).alias("sites"),
        )
        .where((F.col("first") != F.col("last")) & (F.col("n") >= min_sites))
        .select("line", F.hll_sketch_estimate("sites").alias("sites"))
    )
    margin = max(1.0, 4 * 1.04 / 2 ** (precision / 2) * min_sites)
    spread = saved(spread.where(F.col("sites") >= min_sites - margin), "line-sites")
    near = spread.where(F.col("sites") <= min_sites + margin).select("line")
    exact = (
        lines.join(near, "line")
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return spread.where(F.col("sites") > min_sites + margin).unionByName(exact)


def without_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` with widespread lines taken out of ``text``; all other columns pass through.

    A line is boilerplate if ``min_sites`` distinct sites or more hold it, and if it
    and the shared lines next to it are long or usual on the pages of these sites. A text
    without any other line is a copy of a page rather than a page with
    boilerplate: it stays whole, for document-level deduplication to judge.
    Blank lines stay. Null and empty texts and rows without a site pass; the
    latter lose shared lines as well.
    """
    widespread = saved(widespread_lines(docs, site, min_sites), "widespread-lines")
    shared = saved(page_shares(docs, site, widespread), "shared-lines")
    text = F.col("text")
    lines = F.transform(
        F.split(text, "\n"),
        lambda line, at: F.struct(_line_key(line).alias("line"), at.alias("at"), F.octet_length(_bare(line)).alias("size")),
    )
    # Blank lines do not part neighbours, so turns count the others only.
    found = (
        docs.select(
            _text_key(text).alias("key"),
            F.posexplode(F.filter(lines, lambda line: line["line"].isNotNull())).alias("turn", "own"),
        )
        .select("key", "turn", "own.*")
        .join(shared, "line")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("turn", "at", "size", "share"))).alias("lines"))
        .select("key", F.posexplode("lines").alias("n", "own"))
        .groupBy("key", (F.col("own.turn") - F.col("n")).alias("run"))
        .agg(F.sum("own.size").alias("size"), F.min("own.share").alias("share"), F.collect_list("own.at").alias("places"))
        .where((F.col("size") >= LONG_RUN) | ((F.col("size") >= SHORT_RUN) & (F.col("share") >= USUAL_SHARE)))
        .groupBy("key")
        .agg(F.flatten(F.collect_list("places")).alias("shared"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.when(text.isNotNull(), _text_key(text)).alias("key"))
    whole = F.col("row.text")
    left = F.array_join(
        F.filter(
            F.split(whole, "\n"),
            lambda line, at: ~F.array_contains(F.col("shared"), at),
        ),
        "\n",
    )
    cleaned = F.when(F.col("left").rlike(r"[^ \t\r\f\x0B\n]"), F.col("left")).otherwise(whole)
    return (
        rows.join(found, "key", "left")
        .select("row", F.when(F.col("shared").isNotNull(), left).alias("left"))
        .select(F.col("row").withField("text", cleaned).alias("row"))
        .select("row.*")
    )
