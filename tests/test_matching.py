"""Bands, shares, ranking, histogram, density and quantiles against NumPy and plain Python.

Queries and video titles below are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from cadenza.operators import matching as m
from test_fuzzy import definition_score


def scored_frame(spark, scores, parts=4):
    rows = [(f"q{i % 7}", f"t{i % 5}" if i % 11 else None, "Sucesso (Verificado)", "", "", s)
            for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "query string, video_title string, status string, query_clean string, "
                                     "title_clean string, score int")
    return df.repartition(parts)


def test_quality_band_rules(spark):
    df = spark.createDataFrame([(s,) for s in (59, 60, 85, 86, -1, 101)], "score int")
    got = {r.score: (r.a, r.b) for r in df.select(
        "score", m.quality_band("score").alias("a"), m.quality_band("score", "cut").alias("b")).collect()}
    assert got[59] == ("Ruins (<60)", "Ruim (<60)")
    assert got[60] == ("Razoáveis (60-85)", "Razoável (60-85)")
    assert got[85] == ("Razoáveis (60-85)", "Bom (>85)")
    assert got[86] == ("Boas (>85)", "Bom (>85)")
    assert got[101][1] is None


def test_band_shares(spark):
    shares = {r.band: (r.rows, r.share) for r in m.band_shares(scored_frame(spark, [10, 60, 85, 86, 100])).collect()}
    assert shares == {"Boas (>85)": (2, 0.4), "Razoáveis (60-85)": (2, 0.4), "Ruins (<60)": (1, 0.2)}
    empty = m.band_shares(scored_frame(spark, [])).collect()
    assert sorted((r.band, r.rows, r.share) for r in empty) == sorted(
        [("Boas (>85)", 0, None), ("Razoáveis (60-85)", 0, None), ("Ruins (<60)", 0, None)])


@pytest.mark.parametrize("scores", [[0, 100, 50, 55, 60, 61, 99, 7, 13, 85, 85, 86], [12, 97, 20, 55], [70, 70, 70],
                                    list(range(3, 96, 4))])
def test_histogram_matches_numpy(spark, scores):
    got = sorted((r.bin, r.lower, r.upper, r.rows) for r in m.score_histogram(scored_frame(spark, scores)).collect())
    lo, hi = min(scores), max(scores)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, edges = np.histogram(scores, bins=20, range=(lo, hi))
    assert [g[3] for g in got] == counts.tolist()
    assert [g[0] for g in got] == list(range(1, 21))
    assert np.allclose([g[1] for g in got], edges[:-1]) and np.allclose([g[2] for g in got], edges[1:])
    assert m.score_histogram(scored_frame(spark, [])).count() == 0


def test_density_matches_definition(spark):
    scores = [40, 55, 60, 61, 80, 85, 86, 90, 100, 100, 64]
    got = sorted((r.point, r.x, r.value) for r in m.score_density(scored_frame(spark, scores)).collect())
    s = np.array(scores, dtype=float)
    n, h = s.size, s.std(ddof=1) * s.size ** -0.2
    xs = np.linspace(s.min(), s.max(), 200)
    dens = np.exp(-((xs[:, None] - s[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    want = dens * n * (s.max() - s.min()) / 20
    assert [g[0] for g in got] == list(range(200))
    assert np.allclose([g[1] for g in got], xs) and np.allclose([g[2] for g in got], want)
    assert m.score_density(scored_frame(spark, [70, 70, 70])).count() == 0


def test_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 101, 5000).tolist()
    got = {r.q: r.score for r in m.approx_score_quantiles(scored_frame(spark, scores)).collect()}
    s = np.array(scores)
    for q, v in got.items():
        assert v in set(scores)
        assert (s <= v).sum() >= (q - 0.01) * s.size
        assert (s < v).sum() <= (q + 0.01) * s.size
    assert m.approx_score_quantiles(scored_frame(spark, [])).count() == 0


def test_rank_rows_across_partitions(spark):
    rng = np.random.default_rng(5)
    scores = rng.integers(0, 101, 300).tolist()
    df = scored_frame(spark, scores, parts=6)
    ranked = m.rank_by_similarity(df).collect()
    assert sorted(r.rank for r in ranked) == list(range(1, len(scores) + 1))
    by_rank = sorted(ranked, key=lambda r: r.rank)
    keys = [(-r.score, r.query or "", r.video_title is not None, r.video_title or "") for r in by_rank]
    assert keys == sorted(keys)


def test_scored_report_relabels_and_keeps_verified(spark):
    report = spark.createDataFrame(
        [("misty errol garner", "Misty - Errol Garner (Official Video)", "Falha (erro no download)"),
         ("a b", "a b", "Sucesso"), ("so what", "cooking pasta", "Sucesso (Verificado)")],
        "query string, video_title string, status string")
    out = {r.query: (r.status, r.title_clean, r.score) for r in m.scored_report(report).collect()}
    assert out == {"misty errol garner": ("Sucesso (Verificado)", "misty errol garner", 100),
                   "so what": ("Sucesso (Verificado)", "cooking pasta", definition_score("so what", "cooking pasta"))}
