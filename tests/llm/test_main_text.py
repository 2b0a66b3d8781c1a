"""Main text against pages built from known paragraphs. All pages are made up for the tests."""

import random
from html import escape

import pytest

from meterflow.llm.main_text import density, extracted_pages, main_text

SENTENCE = "The harbour was quiet when the first boats came back, and nobody on the pier said a word. "
FURNITURE = [
    '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">Contact</a></li></ul></nav>',
    "<aside><p>Read also what our readers liked most in the last month of the year.</p></aside>",
    '<div class="ad">Buy the best boots you can find, only today and only here.</div>',
    '<div id="cookie-notice"><p>We use cookies to make this site better for you.</p><button>OK</button></div>',
    '<form action="/s"><label>Get our letter every Sunday morning</label><input name="mail"></form>',
    "<script>if (a < b) document.write('<p>no</p>')</script><style>p > a {color: red}</style>",
    '<section class="comments"><h2>Comments</h2><article><p>' + SENTENCE * 9 + "</p></article></section>",
    '<ul><li><a href="/1">One more story</a></li><li><a href="/2">Another story</a></li><li><a href="/3">Third</a></li></ul>',
    "<!-- <p>left out</p> -->",
]
FRAMES = [
    ("<article>", "</article>"),
    ('<main><div class="page"><article class="post comments-open has-sidebar">', "</article></div></main>"),
    ("<main>", "</main>"),
    ('<div id="wrap"><div class="content with-sidebar">', "</div></div>"),
    ('<form id="page" method="post"><div id="text">', "</div></form>"),
]


@pytest.mark.parametrize("frame", FRAMES)
def test_paragraphs_come_back_from_any_layout(frame):
    rng = random.Random(11)
    for _ in range(60):
        texts = ["A title & more"] + [SENTENCE * rng.randrange(1, 5) for _ in range(rng.randrange(1, 9))] + ["End."]
        marked = [f"<h1>{escape(texts[0])}</h1>"]
        for text in texts[1:]:
            words = escape(text).split()
            words[0] = f"<b>{words[0]}</b>"
            marked.append("<p>" + rng.choice([" ", "\n  "]).join(words) + rng.choice(["</p>", ""]))
            if rng.random() < 0.3:
                marked.append(rng.choice(FURNITURE))
        around = [rng.choice(FURNITURE) for _ in range(4)]
        page = "".join(["<html><head><title>T</title></head><body>", *around[:2], frame[0], *marked, frame[1], *around[2:]])
        assert main_text(page) == "\n\n".join(text.strip() for text in texts)


def test_density_finds_the_article_without_names_or_marks():
    story = "".join(f"<p>{SENTENCE * 3}</p>" for _ in range(5))
    links = "".join(f'<div><a href="/{i}">Some other page</a> today</div>' for i in range(12))
    page = f"<body><div>{links}</div><div><div>{story}</div></div><div>All rights are ours.</div></body>"
    assert main_text(page) == "\n\n".join([(SENTENCE * 3).strip()] * 5)
    assert density(400, 4, 0, 0, 0.2) > density(400, 4, 100, 2, 0.2) > density(400, 4, 390, 3, 0.2)


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<html><body><nav><a href='/'>Home</a></nav></body></html>", ""),
        ("just text &amp; more", "just text & more"),
        ("<article><p>one<br>two&nbsp;&#51; <p>three<table><tr><td>a<td>b</table>", "one two 3\n\nthree\n\na b"),
        ("<article><header><h1>Title</h1></header><p>Text</p><footer>By me</footer></article>", "Title\n\nText"),
        ("<article><p>cut &am", "cut &am"),
        ("<article><p>a < b <![odd[x]]> c</p><p title='>'>d</p></article><p class='", "a < b c\n\nd"),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_long_and_deep_pages():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert len(main_text("<article>" + f"<p>{SENTENCE}</p>" * 50_000)) == 50_000 * (len(SENTENCE) + 1) - 2


def test_rows_and_empty_table(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(1, "u", "<article>a\U0001f600</article>", "x"), (1, "u", "<article>a\U0001f600</article>", "x"), (2, None, None, "x")]
    got = sorted(extracted_pages(spark.createDataFrame(rows, schema)).collect())
    assert list(map(tuple, got)) == [(1, "u", "a\U0001f600", 2), (1, "u", "a\U0001f600", 2), (2, None, "", 0)]
    assert extracted_pages(spark.createDataFrame([], schema)).collect() == []
