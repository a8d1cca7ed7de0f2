"""Crawl, search plan, report and playlist rules on small rows built here.

The pages, titles, authors and playlist payloads below are made up for the tests.
"""

from __future__ import annotations

import json

import bruteforce as bf
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from cadenza.operators import catalogue as cat
from cadenza.operators import reports as rep
from cadenza.sources import html
from cadenza.sources import playlists as pl
from cadenza.sources.tables import FILES, PLAYLIST_PAYLOADS, WEB_PAGES

INDEX = """<html><head><script>var x = '</p><div class="letter-section">';</script></head><body>
<nav><a href="/outside/">out</a></nav>
<div class="letter-section wide" id="A"><ul>
  <li><a href="https://site.test/songs/one/">One</a></li>
  <li><div><p><a href="/songs/two/">Two</a></p></div></li>
  <li><a href="#topo">top</a><a href="mailto:x@y.z">mail</a><a href>empty</a><a>no href</a></li>
  <li><a href="//site.test/songs/three/">Three<br></a></li>
  <li><img src="x.png"><a href="https://site.test.evil/songs/four/">Four</a>
</ul></div>
<p>between <a href="/songs/never/">never</a></p>
<div class="letter-section"><a href="/songs/two/">Two again</a></div>
</body></html>"""

SONG = """<html><body><h1 class="entry-title">
  Blue &amp; Green </h1>
<div class="entry-content"><p class="has-text-align-right"> 1959 – Ann <b>Lee</b> </p>more</div>
<h1 class="entry-title">Second</h1></body></html>"""


def test_section_links_follow_nesting():
    hrefs = html.section_links_of(INDEX)
    assert hrefs == [
        "https://site.test/songs/one/", "/songs/two/", "#topo", "mailto:x@y.z", "",
        "//site.test/songs/three/", "https://site.test.evil/songs/four/", "/songs/two/",
    ]


def test_repeated_attributes_keep_the_last_value():
    page = '<div class="x" class="letter-section"><a href="/first/" href="/last/">a</a></div>'
    assert html.section_links_of(page) == ["/last/"]


def test_hidden_text_is_left_out():
    page = ('<h1 class="entry-title">A<script>var t = "x";</script><template><b>hidden</b></template>'
            '<ruby>B<rt>bee</rt></ruby><br></br>C</h1>')
    assert html.song_fields_of(page)["title"] == "ABC"


def test_song_fields_take_first_elements_and_decode_text():
    f = html.song_fields_of(SONG)
    assert f["title"] == "Blue & Green"
    assert f["credit"] == "1959 – Ann Lee more"
    assert html.song_fields_of("<p>no heading</p>")["title"] is None
    assert html.song_fields_of(None) is None


def test_extract_links_resolves_and_dedupes(spark):
    pages = spark.createDataFrame(
        [("https://site.test/indice/a/", None, 200, INDEX), ("https://site.test/indice/b/", None, 500, INDEX)],
        WEB_PAGES,
    )
    got = sorted(r.url for r in cat.extract_links(pages, "https://site.test").collect())
    assert got == sorted([
        "https://site.test//site.test/songs/three/", "https://site.test/songs/one/",
        "https://site.test/songs/two/", "https://site.test.evil/songs/four/",
    ])


def test_crawl_details_and_rejects(spark):
    from datetime import datetime

    t0, t1 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    base = "https://site.test"
    index = f'<div class="letter-section"><a href="/songs/a/">a</a><a href="/songs/b/">b</a>' \
            f'<a href="/songs/c/">c</a><a href="/songs/d/">d</a><a href="/songs/e/">e</a></div>'
    rows = [
        (f"{base}/indice/x/", t0, 200, index),
        (f"{base}/songs/a/", t0, 200, '<h1 class="entry-title">A</h1><p class="has-text-align-right">1950 - X</p>'),
        (f"{base}/songs/b/", t0, 200, '<h1 class="entry-title">B</h1>'),
        (f"{base}/songs/b/", t1, 404, None),
        (f"{base}/songs/c/", t0, 200, "<h1>no class</h1>"),
        (f"{base}/songs/e/", t0, 200, '<h1 class="entry-title">A</h1><p class="has-text-align-right">1950 - X</p>'),
    ]
    links, details, rejects = cat.crawl(spark.createDataFrame(rows, WEB_PAGES), base)
    assert links.count() == 5
    assert {(r.url.rsplit("/", 2)[1], r.reason) for r in rejects.collect()} == {
        ("b", "fetch failed"), ("c", "no title"), ("d", "fetch failed")}
    catalogue = cat.dedupe_catalogue(details).collect()
    assert [(r.title, r.author, r.year) for r in catalogue] == [("A", "X", 1950)]
    counts = cat.ingest_counts(links, cat.dedupe_catalogue(details), rejects).first()
    assert (counts.unique_links, counts.saved_songs, counts.failed_links) == (5, 1, 3)


def test_search_plan_cases(spark):
    rows = [("Misty", "A / B", 1950), ("  ", "X", None), ("Lonely?", None, 1960), ("T", "  ", None)]
    plan = {(r.title): r for r in rep.plan_searches(spark.createDataFrame(rows, "title string, author string, year int")).collect()}
    assert (plan["Misty"].query, plan["Misty"].folder, plan["Misty"].file_name, plan["Misty"].search_mode) == (
        "Misty A", "busca_completa", "Misty - A.mp3", "Busca completa")
    assert (plan["  "].query, plan["  "].folder, plan["  "].file_name) == ("Título Vazio", None, None)
    assert (plan["Lonely?"].query, plan["Lonely?"].folder, plan["Lonely?"].file_name, plan["Lonely?"].search_mode) == (
        "Lonely?", "busca_por_titulo", "Lonely.mp3", "Busca por título")
    assert plan["T"].search_mode == "Busca por título"


def test_report_statuses_and_verification(spark):
    from datetime import datetime

    plan = rep.plan_searches(spark.createDataFrame(
        [("Song A", "X"), ("Song B", "Y"), ("Song C", "Z"), ("", "W"), ("Song A", "X / Q")],
        "title string, author string").withColumn("year", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("int")))
    hits = spark.createDataFrame([
        Row(search_text="Song A X audio", rank=2, link="l2", title="A2", duration_s=1, searched_at=datetime(2024, 1, 1)),
        Row(search_text="Song A X audio", rank=1, link="l1", title="A1", duration_s=1, searched_at=datetime(2024, 1, 1)),
        Row(search_text="Song B Y", rank=1, link="l3", title="B1", duration_s=1, searched_at=datetime(2024, 1, 1)),
    ])
    files = spark.createDataFrame([
        ("busca_completa", "Song A - X.mp3", 10, datetime(2024, 1, 1)),
        ("busca_completa", "temp_Song B - Y.mp3", 10, datetime(2024, 1, 1)),
        ("busca_completa", "temp_Song B - Y.webm", 10, datetime(2024, 1, 1)),
        ("busca_por_titulo", "temp_Song B - Y.mp3", 10, datetime(2024, 1, 1)),
    ], FILES)
    resolved = rep.resolve_search_hits(plan.filter("folder is not null"), hits)
    report = rep.build_report(plan, resolved, files)
    got = sorted((r.query, r.video_title, r.status) for r in report.collect())
    assert got == sorted([
        ("Song A X", "A1", "Sucesso"), ("Song A X", "A1", "Sucesso"),
        ("Song B Y", "B1", "Falha (erro no download)"),
        ("Song C Z", None, "Falha (vídeo não encontrado)"),
        ("Título Vazio", None, "Falha"),
    ])
    summary = rep.run_summary(report).first()
    assert (summary.successes, summary.failures, summary.total) == (2, 3, 5)
    verified = rep.verify_report(report, rep.duplicate_file_plan(files))
    assert verified.count() == report.count()
    assert {r.query: r.status for r in verified.filter("verified").collect()} == {"Song B Y": "Sucesso (Verificado)"}


def test_duplicate_file_plan_example(spark):
    from datetime import datetime

    names = ["temp_a.mp3", "temp_a.webm", "temp_b.webm", "temp_b.m4a", "a.mp3"]
    files = spark.createDataFrame([("busca_completa", n, 1, datetime(2024, 1, 1)) for n in names], FILES)
    plan = {r.filename: (r.action, r.recovered_key) for r in rep.duplicate_file_plan(files).collect()}
    assert plan == {"temp_a.mp3": ("keep", "a"), "temp_a.webm": ("remove", "a"),
                    "temp_b.webm": ("leave", None), "temp_b.m4a": ("leave", None)}


def test_flatten_playlists_handles_bad_payloads(spark):
    from datetime import datetime

    good = json.dumps({"entries": [{"url": "u0", "title": " T0 "}, None, {"url": None, "title": "T2"},
                                   {"title": "Canção"}]})
    rows = [
        ("p1", datetime(2024, 1, 1), '{"entries": [{"url": "old", "title": "old"}]}'),
        ("p1", datetime(2024, 2, 1), good),
        ("p2", datetime(2024, 1, 1), '{"entries": null}'),
        ("p3", datetime(2024, 1, 1), '{"title": "no entries"}'),
        ("p4", datetime(2024, 1, 1), '{"entries": [{"url": "x", "tit'),
        ("p5", datetime(2024, 1, 1), None),
        ("p6", datetime(2024, 1, 1), '{"entries": "not a list"}'),
        ("p7", datetime(2024, 1, 1), '[{"url": "top-level array"}]'),
        ("p8", datetime(2024, 1, 1), '{"entries": [5, {"url": 7, "title": {"a": 1}}, {"url": "ok"}]}'),
    ]
    payloads = spark.createDataFrame(rows, PLAYLIST_PAYLOADS)
    videos = pl.flatten_playlists(payloads)
    got = sorted((r.playlist_url, r.entry_index, r.url, r.title) for r in videos.collect())
    assert got == [("p1", 0, "u0", " T0 "), ("p1", 2, None, "T2"), ("p1", 3, None, "Canção"),
                   ("p8", 0, None, None), ("p8", 1, "7", '{"a":1}'), ("p8", 2, "ok", None)]
    counts = {r.playlist_url: r.videos for r in pl.videos_per_playlist(payloads, videos).collect()}
    assert counts == {"p1": 3, "p2": 0, "p3": 0, "p4": 0, "p5": 0, "p6": 0, "p7": 0, "p8": 3}


def test_playlist_report(spark):
    from datetime import datetime

    videos = spark.createDataFrame(
        [("p", 0, "u", " Song: One "), ("p", 1, " ", "Two"), ("p", 2, "u", None), ("p", 3, "u", "Three")],
        "playlist_url string, entry_index int, url string, title string")
    files = spark.createDataFrame([("audios_playlist", "Song One.mp3", 1, datetime(2024, 1, 1))], FILES)
    got = sorted((r.query, r.video_title, r.status) for r in rep.playlist_report(videos, files).collect())
    assert got == sorted([
        ("Song: One", "Song: One", "Sucesso"),
        ("Two", "Two", "Falha (URL ou Título vazio no CSV)"),
        ("Título Vazio", None, "Falha (URL ou Título vazio no CSV)"),
        ("Three", "Three", "Falha (erro no download)"),
    ])


FRAGMENTS = [
    '<div class="letter-section">', '<div class="x letter-section">', "<div>", "</div>", '<a href="/x">',
    '<a href="/y"/>', "<a>", "</a>", "<p>", "</p>", '<p class="has-text-align-right">',
    '<div class="entry-content">', '<h1 class="entry-title">', "<h1>", "</h1>", "<b>", "</b>", "<br>",
    "</br>", '<script>var a = "</p><h1>";</script>', "<template>hidden</template>", "text", " 1959 – Ann ",
    "&amp;", "\n", "<ruby>R<rt>r</rt></ruby>", "</span>",
]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_walker_agrees_with_a_full_tree(page):
    assert html.section_links_of(page) == bf.section_hrefs(page)
    assert html.song_fields_of(page) == bf.song_fields(page)
