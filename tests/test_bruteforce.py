"""Crawl, report, scoring and playlist queries equal their plain-Python statements."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from conftest import data_root

import bruteforce as bf
from cadenza.plans import catalogue as cp


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


TABLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", TABLES)
def test_crawl(spark, tables):
    root = data_root(tables)
    links, catalogue, rejects = bf.crawl(root)
    assert bag(cp.index_song_links(spark, root)) == Counter((u,) for u in links)
    assert bag(cp.catalogue_ingest(spark, root)) == Counter(catalogue)
    assert bag(cp.crawl_rejects(spark, root)) == Counter(rejects.items())
    counts = cp.catalogue_ingest_counts(spark, root).first()
    assert (counts.unique_links, counts.saved_songs, counts.failed_links) == (len(links), len(catalogue), len(rejects))
    details = bf.details(root)
    assert bag(cp.song_page_details(spark, root)) == Counter((u, *v) for u, v in details.items())


@pytest.mark.parametrize("tables", TABLES)
def test_plan_and_reports(spark, tables):
    root = data_root(tables)
    assert bag(cp.search_plan(spark, root)) == Counter(bf.plan(root))
    assert bag(cp.search_mode_counts(spark, root)) == Counter(Counter(p[6] for p in bf.plan(root)).items())
    assert bag(cp.resolved_search_hits(spark, root)) == Counter((q, *v) for q, v in bf.resolved(root).items())
    report = bf.report(root)
    assert bag(cp.download_report(spark, root)) == Counter(report)
    s = cp.run_summary(spark, root).first()
    ok = sum(1 for r in report if r[2] == "Sucesso")
    assert (s.successes, s.failures, s.total) == (ok, len(report) - ok, len(report))
    assert bag(cp.duplicate_file_plan(spark, root)) == Counter(bf.file_plan(root))
    verified = bf.verified(root)
    assert bag(cp.verified_report(spark, root)) == Counter(verified)
    assert bag(cp.status_counts(spark, root)) == Counter(Counter(v[2] for v in verified if v[2]).items())


@pytest.mark.parametrize("tables", TABLES)
def test_scoring(spark, tables):
    root = data_root(tables)
    scored = bf.scored(root)
    assert bag(cp.match_scoring(spark, root)) == Counter(scored)
    assert bag(cp.good_matches(spark, root)) == Counter(r for r in scored if r[5] > 85)
    assert bag(cp.quality_bands(spark, root)) == Counter((r[0], r[1], r[5], bf.band(r[5])) for r in scored)
    got = sorted((r.band, r.rows, r.share) for r in cp.band_shares(spark, root).collect())
    want = sorted(bf.band_shares(root))
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all((g[2] is None and w[2] is None) or abs(g[2] - w[2]) < 1e-12 for g, w in zip(got, want))
    hist = sorted(tuple(r) for r in cp.score_histogram(spark, root).collect())
    want_hist = bf.histogram(root)
    assert [h[0] for h in hist] == [w[0] for w in want_hist] and [h[3] for h in hist] == [w[3] for w in want_hist]
    assert np.allclose([h[1:3] for h in hist], [w[1:3] for w in want_hist]) if want_hist else not hist
    ranked = sorted(cp.rank_by_similarity(spark, root).collect(), key=lambda r: r.rank)
    keys = [(-r.score, r.query is not None, r.query or "", r.video_title is not None, r.video_title or "")
            for r in ranked]
    assert keys == sorted(keys) and [r.rank for r in ranked] == list(range(1, len(scored) + 1))
    plan = bf.plan(root)
    rates = {}
    for p in plan:
        for r in scored:
            if r[0] == p[3]:
                n, g = rates.get(p[6], (0, 0))
                rates[p[6]] = (n + 1, g + (r[5] > 85))
    got = {r.search_mode: (r.scored, r.good) for r in cp.good_match_rate_by_search_mode(spark, root).collect()}
    assert got == rates


@pytest.mark.parametrize("tables", TABLES)
def test_title_similarity(spark, tables):
    root = data_root(tables)
    pairs = {(h["search_text"], h["title"]) for h in bf.rows(root, "search_hits")}
    want = Counter((a, b, bf.definition_score(bf.clean(a), bf.clean(b))) for a, b in pairs)
    assert bag(cp.title_similarity(spark, root)) == want
    titles = {h["title"] for h in bf.rows(root, "search_hits")}
    assert bag(cp.clean_video_titles(spark, root)) == Counter((t, bf.clean(t)) for t in titles)


@pytest.mark.parametrize("tables", TABLES)
def test_playlists(spark, tables):
    root = data_root(tables)
    videos = bf.playlist_videos(root)
    assert bag(cp.playlist_ingest(spark, root)) == Counter(videos)
    urls = {p["playlist_url"] for p in bf.rows(root, "playlist_payloads")}
    per = Counter(v[0] for v in videos)
    assert bag(cp.playlist_video_counts(spark, root)) == Counter((u, per.get(u, 0)) for u in urls)
    assert bag(cp.playlist_download_report(spark, root)) == Counter(bf.playlist_report(root))
