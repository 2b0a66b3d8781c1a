"""The main text of web pages by composite text density.

Each element of a page gets a density: its characters per tag, adjusted for the
share of link text. Densities of the children add up to a node's density sum,
and the node with the largest sum marks the article. From there the article
extends upwards to what surrounds it: to the enclosing ``<article>`` or
``<main>``, or else to the outermost element that is denser than the page.
Menus, notices and other page furniture are left out by tag, name and links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a paragraph of their own.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody tfoot thead tr ul".split()
)
# Elements whose content is never text of the page.
UNSEEN = set(
    "audio button canvas datalist head iframe math noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Elements that are page furniture by their meaning.
FURNITURE_TAGS = set("aside dialog footer form header menu nav search".split())
# Words in class, id or role that mark page furniture.
FURNITURE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies copyright "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
COMMENT_WORDS = {"comment", "comments", "commentlist", "disqus", "replies", "respond"}
# A name that starts or ends like this describes the page, as in has-sidebar or comments-open.
STATE_STARTS, STATE_ENDS = {"has", "is", "no", "with", "without"}, {"closed", "disabled", "enabled", "open"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
FRAMES = {"article", "main"}
# An end tag is implied where an element of the second kind starts inside one of the first.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Elements whose content holds no tags.
RAW = set("iframe noembed noframes script style textarea title".split())
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")
# A comment, a tag with its attributes, or a declaration; each may be cut off by the end of the page.
_MARKUP = re.compile(
    r"""<!--(?:>|->|.*?(?:--!?>|\Z))
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^=>]+ | =\s*(?:"[^"]*"? | '[^']*'?) | =)*+)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


def _name_words(attributes: dict[str, str]) -> set[str]:
    """Words in the class, id and role of an element, without names that describe a state."""
    found = set()
    for key in ("class", "id", "role"):
        for name in attributes.get(key, "").split():
            words = [word.lower() for word in _WORDS.findall(name)]
            if words and words[0] not in STATE_STARTS and words[-1] not in STATE_ENDS:
                found.update(words)
    return found


class _Page:
    """Elements of a page in document order, and its text with the paragraph each piece belongs to."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.names, self.hidden = ["html"], [-1], [set()], [False]
        self.pieces: list[tuple[int, int, str]] = []
        self.paragraph = 0
        # Elements that are open, and those of them that start paragraphs or imply end tags.
        self.path, self.blocks, self.open = [0], [0], Counter()
        at = 0
        while mark := _MARKUP.search(html, at):
            if mark.start() > at:
                self._add_text(unescape(html[at : mark.start()]))
            at = mark.end()
            slash, tag, attributes = mark.groups()
            if not tag:
                continue
            tag = tag.lower()
            if slash:
                self._end(tag)
                continue
            self._start(tag, attributes)
            if tag in RAW:
                end = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
        if at < len(html):
            self._add_text(unescape(html[at:]))

    def _add_text(self, text: str) -> None:
        self.pieces.append((self.path[-1], self.paragraph, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.paragraph += 1
        innermost = self.tags[self.blocks[-1]]
        if innermost in CLOSED_BY.get(tag, ()) or (innermost == "p" and tag in BLOCKS):
            self._close(innermost)
        if tag in ("br", "td", "th"):
            self._add_text(" ")
        self.tags.append(tag)
        self.parents.append(self.path[-1])
        found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
        self.names.append(_name_words(found))
        self.hidden.append("hidden" in found or found.get("aria-hidden") == "true")
        if tag not in VOID:
            self.path.append(len(self.tags) - 1)
            self.open[tag] += 1
            if tag in BLOCKS or tag in CLOSED_BY:
                self.blocks.append(len(self.tags) - 1)

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.paragraph += 1
        if self.open[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        """End the innermost element ``tag`` and all that is open in it."""
        ended = None
        while ended != tag:
            node = self.path.pop()
            if node == self.blocks[-1]:
                self.blocks.pop()
            ended = self.tags[node]
            self.open[ended] -= 1


def density(chars: int, tags: int, link_chars: int, links: int, page_share: float) -> float:
    """Characters per tag, lowered by links, the more so where the page as a whole has few."""
    if not chars:
        return 0.0
    linked, plain = max(link_chars, 1), max(chars - link_chars, 1)
    base = log(chars / plain * linked + page_share * chars + e)
    return chars / tags * max(log(chars / linked * tags / max(links, 1)), 0.0) / log(base)


def main_text(html: str | None) -> str:
    """Paragraphs of the article in ``html``, with an empty line between them."""
    page = _Page(html or "")
    tags, parents = page.tags, page.parents
    count = len(tags)
    out = _furniture(page)
    chars, links_in, linked = [0] * count, [0] * count, [0] * count
    own, number = [0] * count, [1] * count
    in_link = [False] * count
    for node in range(1, count):
        in_link[node] = tags[node] == "a" or in_link[parents[node]]
        links_in[node] = int(tags[node] == "a" and not out[node])
    for node, _, text in page.pieces:
        if not out[node] and not text.isspace():
            own[node] += len(text)
            chars[node] += len(text)
            linked[node] += len(text) if in_link[node] else 0
    for node in range(count - 1, 0, -1):
        if not out[node]:
            up = parents[node]
            for sums in (chars, links_in, linked, number):
                sums[up] += sums[node]
            if tags[node] not in BLOCKS:
                own[up] += own[node]
    share = linked[0] / chars[0] if chars[0] else 0.0
    dense = [density(*of, share) for of in zip(chars, number, linked, links_in)]
    # Text beside paragraphs counts like one; a paragraph stands for itself.
    sums = [dense[node] if own[node] == chars[node] else density(own[node], 1, 0, 0, share) for node in range(count)]
    above = [0] * count
    for node in range(1, count):
        up = parents[node]
        above[node] = up if tags[up] in BLOCKS else above[up]
        if tags[node] in BLOCKS and not out[node] and own[above[node]] < chars[above[node]]:
            sums[above[node]] += dense[node]
    plain = [(of - in_links) / tags_in for of, in_links, tags_in in zip(chars, linked, number)]
    inside = _article(page, out, sums, chars, own, plain)
    for node in range(1, count):
        menu = links_in[node] >= 3 and linked[node] >= 0.9 * chars[node] and tags[node] in BLOCKS
        if menu or (not inside[parents[node]] and inside[node] is None):
            inside[node] = False
        elif inside[node] is None:
            inside[node] = True
    paragraphs: dict[int, list[str]] = {}
    for node, paragraph, text in page.pieces:
        if inside[node] and not out[node]:
            paragraphs.setdefault(paragraph, []).append(text)
    joined = (" ".join("".join(texts).split()) for texts in paragraphs.values())
    return "\n\n".join(text for text in joined if text)


def _furniture(page: _Page) -> list[bool]:
    """For every element, whether it or one around it is hidden or page furniture.

    Furniture that holds the article is none, like a form around the whole page,
    and neither is the header of an article with its title.
    """
    tags, parents, names = page.tags, page.parents, page.names
    count = len(tags)
    holds_frame, holds_title = [False] * count, [False] * count
    comments = [bool(words & COMMENT_WORDS) and tag not in ("html", "body") for tag, words in zip(tags, names)]
    for node in range(count - 1, 0, -1):
        up, tag = parents[node], tags[node]
        holds_frame[up] |= not comments[node] and (holds_frame[node] or tag in FRAMES)
        holds_title[up] |= holds_title[node] or tag in HEADINGS
    out, framed = [False] * count, [False] * count
    for node in range(1, count):
        up, tag = parents[node], tags[node]
        framed[node] = framed[up] or tag in FRAMES
        named = tag in FURNITURE_TAGS or (names[node] & FURNITURE_WORDS and tag not in FRAMES | HEADINGS | {"html", "body"})
        if named and (tag == "header" or "header" in names[node]) and framed[up] and holds_title[node]:
            named = False
        if tag == "form" and holds_title[node]:
            named = False
        out[node] = out[up] or page.hidden[node] or tag in UNSEEN or comments[node] or (named and not holds_frame[node])
    return out


def _article(
    page: _Page, out: list[bool], sums: list[float], chars: list[int], own: list[int], plain: list[float]
) -> list[bool | None]:
    """Whether an element belongs to the article; None where that follows from the one around it.

    The largest density sum marks the article. An ``<article>`` or ``<main>`` around
    it is taken whole. Elsewhere the path to the body sets a threshold, half of
    the least characters per tag on it: what lies beside the path belongs to the
    article from there on, and so do headings.
    """
    tags, parents = page.tags, page.parents
    count = len(tags)
    frame = [-1] * count
    for node in range(1, count):
        frame[node] = frame[parents[node]]
        if tags[node] in FRAMES and not out[node] and chars[node]:
            if frame[node] < 0 or tags[frame[node]] == "main":
                frame[node] = node
    framed = {tags[at] for at in frame if at >= 0}
    wanted = "article" if "article" in framed else "main"
    best = max(
        (n for n in range(count) if not out[n] and (not framed or (frame[n] >= 0 and tags[frame[n]] == wanted))),
        key=lambda node: sums[node] if tags[node] in BLOCKS else 0.0,
    )
    inside: list[bool | None] = [None] * count
    inside[0] = False
    if framed:
        inside[frame[best]] = True
        return inside
    inside[best] = True
    path, node = set(), best
    while node:
        node = parents[node]
        path.add(node)
    limit = min([plain[best], *(plain[node] for node in path)]) / 2
    for node in path:
        inside[node] = own[node] >= max(limit, 1)
    for node in range(1, count):
        if parents[node] in path and node not in path and node != best and tags[node] in BLOCKS:
            inside[node] = plain[node] >= limit or tags[node] in HEADINGS
    return inside


def extracted_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and its length ``n_chars``.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. Character
    references are decoded, white space within a paragraph becomes one space, and
    paragraphs are joined by an empty line. A page that is null, empty or without an
    article has an empty text. Each row is worked out by itself: repeated rows give
    repeated results, and an empty table gives none.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            arrays = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extracted, f"page_id {id_type}, url string, text string, n_chars long")
