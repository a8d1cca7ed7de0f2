"""Main text and URL verdicts on small made-up pages."""

from pyspark.sql import functions as F

from cadenza.llm import main_text, url_filter
from cadenza.llm.url_filter import Rule

PROSE = "Rivers carry silt from the hills, and the silt builds the plain where the towns stand today."


def page(body, around="div"):
    return (f"<html><head><title>x</title><style>p{{}}</style></head><body><nav><ul><li><a href='/a'>Home</a></ul></nav>"
            f"<{around} class='post-12 entry'><h1>On  rivers</h1>{body}<div class='share'>Share this</div><form>Mail <input></form></{around}>"
            f"<section id=comments><p>{PROSE * 9}</p></section><div class=sidebar>{PROSE * 3}</div><footer>&copy; us</footer></body>")


def test_blocks_and_noise(spark):
    rows = [
        (1, "http://a.org/1", page(f"<p>{PROSE}<p>Fish &amp; chips\n <b>now</b><br>next<script>var t='</p>'</script>")),
        (2, "http://a.org/2", page("<p>Short.</p><!-- <p>no</p> -->")),
        (3, None, None), (4, "http://b.org", ""), (5, "", "no markup  at all"), (1, "http://a.org/1", page("<p>again")),
        (7, "http://c.org/", f"<main><p>{PROSE}</p><aside>{PROSE}</aside></main>"), (8, "http://c.org/x", "<p>1 < 2 and \"<a b='"),
    ]
    pages = spark.createDataFrame([(*row, "old") for row in rows], "page_id long, url string, html string, TEXT string")
    out = main_text.extract(pages)
    assert out.columns == ["page_id", "url", "text"]
    got = sorted((row.page_id, row.text) for row in out.collect())
    assert got == [
        (1, f"On rivers\n{PROSE}\nFish & chips now\nnext"), (1, "On rivers\nagain"), (2, "On rivers\nShort."), (3, ""), (4, ""),
        (5, "no markup at all"), (7, PROSE), (8, '1 < 2 and "'),
    ]
    assert main_text.extract(pages.filter(F.lit(False))).count() == 0


def test_long_broken_markup():
    for text in ("<a" * 100_000, "<!--" * 100_000, "<p class='" * 50_000, "<div>" * 20_000 + "x"):
        main_text.text_at(text, None)


def test_url_rules_and_link_graph(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/"), Rule("block", "spam.net", "/")]
    link = '<a class=x href="https://{}/">x</a>'.format
    rows = [
        (1, "http://shop.com/en/1?q", ""), (2, "HTTP://WWW.Shop.com/en/1#x", None), (3, "http://shop.com", link("good.org")),
        (4, "http://a.spam.net/x", ""), (5, "http://farm.org/y", link("a.spam.net") * 3), (6, "http://good.org/z", ""),
        (7, None, None), (8, "mailto:x", ""), (9, "http://myshop.com/en/", ""), (6, "http://good.org/z", ""), (None, "http://lone.org/en/?x", None),
    ]
    pages = spark.createDataFrame([(*row, "old") for row in rows], "page_id long, url string, html string, RULE string")
    got = {row.page_id: row for row in url_filter.judge_urls(pages, rules, most_distrust=0.05).collect()}
    assert {k: (row.host, row.path, row.rule, row.verdict) for k, row in got.items()} == {
        1: ("shop.com", "/en/1", "shop.com/en/", "block"), 2: ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
        3: ("shop.com", "", None, "allow"), 4: ("a.spam.net", "/x", "spam.net/", "block"), 5: ("farm.org", "/y", None, "block"),
        6: ("good.org", "/z", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("myshop.com", "/en/", "com/", "allow"), None: ("lone.org", "/en/", None, "allow"),
    }
    assert got[6].trust > 0 and url_filter.judge_urls(pages, rules).count() == len(rows)
    assert url_filter.judge_urls(pages.filter(F.lit(False)), rules).count() == 0


def test_distrust_converges(spark):
    link = '<a href="https://{}/">x</a>'.format
    rows = [(0, "http://a.spam.net/x", "")] + [(i, f"http://h{i}.org/", link(f"h{i - 1}.org" if i > 1 else "a.spam.net")) for i in range(1, 13)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {row.page_id: row.distrust for row in url_filter.judge_urls(pages, [Rule("block", "spam.net", "/")]).collect()}
    # The host and its domain pass distrust to each other, and the host also down the chain of those that link to it.
    whole = 0.15 / (1 - 0.85 ** 2)
    assert abs(got[0] - whole) < 1e-3
    assert all(abs(got[i] - whole * 0.85 ** i) < 1e-3 for i in range(1, 13))


def test_ranks_equal_plain_pagerank(spark):
    """Power iteration in plain Python over made-up hosts, some of which link in circles."""
    links = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "a", 1.0), ("c", "d", 0.25), ("c", "a", 0.75), ("d", "d2", 1.0)]
    seeds = {"a": 0.3, "d": 1.0}
    want = {}
    for _ in range(300):
        moved = {host: 0.15 * rank for host, rank in seeds.items()}
        for source, target, weight in links:
            moved[target] = moved.get(target, 0) + 0.85 * weight * want.get(source, 0)
        want = moved
    rows = spark.createDataFrame([("trust", *link) for link in links], "kind string, source string, target string, weight double")
    start = spark.createDataFrame([("trust", host, rank) for host, rank in seeds.items()], "kind string, host string, rank double")
    got = {row.host: row["rank"] for row in url_filter.spread_rank(rows, start, 0.85, 1e-4).collect()}
    assert got.keys() == want.keys() and all(abs(got[host] - want[host]) < 1e-3 for host in want)


def test_links_in_broken_markup(spark):
    html = "<a " * 400_000 + "<a class=x href='//b.org/y'>"
    pages = spark.createDataFrame([("a.org", html)], "host string, html string")
    assert {(row.source, row.target) for row in url_filter.host_links(pages).collect()} == {("a.org", "b.org")}
