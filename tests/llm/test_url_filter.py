"""URL rules against a plain search, and verdicts that travel along links."""

import random
import re

from meterflow.llm.url_filter import judged_pages, propagated

RULES = [("com", "/", True), ("example.com", "/en/", False), ("www.example.com", "/en/", True), ("net", "/es/", False)]
URLS = [
    "http://EXAMPLE.com/en/1", "https://www.example.com/en/x?q", "http://a.www.example.com/en/", "http://b.com", "http://b.com/#x",
    "http://x.net/es/a", "http://x.net/en/a", "http://notexample.com/en/", "no scheme", None, "", "http://", "ftp://É.org/p a?x://y",
    "http://com/en/", "http://a.b/\nes/",
]


def expected(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, ok) for h, p, ok in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[1], best and ("allow" if best[2] else "block")


def test_rules(spark):
    pages = spark.createDataFrame([(k, u, None, "x") for k, u in enumerate(URLS)], "page_id long, url string, html string, host string")
    rows = judged_pages(pages, RULES).collect()
    assert len(rows) == len(URLS)
    for r in rows:
        host, path, rule, verdict = expected(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert verdict in (r.verdict, None)


def test_distrust_travels_against_links(spark):
    link = lambda *hosts: "".join(f'<a class="x" href="https://{h}/p">x</a>' for h in hosts)
    rows = [
        (1, "http://bad.net/es/1", ""),
        (2, "http://farm.org/", link("bad.net")),
        (3, "http://fan.org/", link("good.com", "friend.org")),
        (4, "http://good.com/", link("friend.org", "good.com")),
        (5, "http://friend.org/", "<a href='/es/'>own</a>"),
    ]
    found = {r.page_id: r for r in judged_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()}
    assert {k: r.verdict for k, r in found.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}
    assert abs(found[2].distrust - 0.85) < 1e-9 and abs(found[5].trust - 0.85) < 1e-9


def test_distrust_does_not_shrink_with_the_number_of_linking_hosts(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/p">x</a>' for h in hosts)
    rows = [(0, "http://bad.net/es/1", link("worse.net")), (1, "http://worse.net/es/1", link("bad.net"))]
    rows += [(k, f"http://farm{k}.org/", link("bad.net")) for k in range(2, 60)]
    rows += [(60, "http://press.org/", link("bad.net", "a.org", "b.org", "c.org"))]
    found = {r.page_id: r for r in judged_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()}
    assert all(found[k].verdict == "block" and abs(found[k].distrust - 0.85) < 1e-9 for k in range(2, 60))
    assert found[60].verdict == "allow" and abs(found[60].distrust - 0.85 / 4) < 1e-9


def test_empty_table(spark):
    assert judged_pages(spark.createDataFrame([], "page_id long, url string, html string"), RULES).collect() == []


def test_scores_equal_plain_page_rank_on_random_links(spark):
    rng, n = random.Random(4), 40
    links = {(a, rng.randrange(n)) for a in range(n) for _ in range(rng.randrange(5))}
    out = {a: [y for x, y in links if x == a] for a in range(n)}
    seeds = {k: rng.random() for k in range(0, n, 3)}
    want = [seeds.get(k, 0.0) for k in range(n)]
    for _ in range(300):
        want = [seeds.get(k, 0.0) + 0.85 * sum(want[a] / len(out[a]) for a, b in links if b == k) for k in range(n)]
    rows = [(str(a), str(b), 1 / len(out[a])) for a, b in links]
    given = spark.createDataFrame([(str(k), v) for k, v in seeds.items()], "host string, seed double")
    found = propagated(given, spark.createDataFrame(rows, "a string, b string, share double"), 0.85, 1e-3).collect()
    found = {int(r.host): r.score for r in found}
    assert all(abs(found.get(k, 0.0) - want[k]) < 1e-3 / 0.15 for k in range(n))


def test_trust_settles_on_a_large_ring(spark):
    hosts = spark.range(20_000)
    ring = hosts.selectExpr("string(id) AS a", "string((id + 1) % 20000) AS b", "1D AS share")
    scores = propagated(hosts.selectExpr("string(id) AS host", "1D AS seed"), ring, 0.85, 1e-3)
    low, high = scores.selectExpr("min(score)", "max(score)").first()
    assert abs(low - 1 / 0.15) < 1e-2 and abs(high - low) < 1e-9
