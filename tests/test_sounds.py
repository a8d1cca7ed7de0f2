"""Songs compared by sound: neighbours, learned genres and what arrivals leave behind."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import data_root

from cadenza.operators import sounds as so
from cadenza.plans import sounds
from cadenza.sources.tables import SONG_SOUNDS, Tables

CHART = "chart string, year int, position int, song string, artist string, country string, genre string"


def unit_sounds(spark, root):
    rows = Tables(spark, root).song_sounds.collect()
    good = {r.song_key: np.array(r.sound, float) for r in rows
            if r.sound and len(r.sound) == 64 and all(x is not None and math.isfinite(x) for x in r.sound) and any(r.sound)}
    return {key: sound / np.linalg.norm(sound) for key, sound in good.items()}


def share_found(units, rows):
    """Checks every song's places and similarities; the share of rows as near as the tenth nearest."""
    keys = sorted(units)
    at = {key: i for i, key in enumerate(keys)}
    every = np.array([units[key] for key in keys])
    alike = every @ every.T
    tenth = np.sort(np.where(np.eye(len(keys), dtype=bool), -9, alike), axis=1)[:, -10]
    songs = {}
    for row in rows:
        assert row.song_key != row.neighbour_key
        assert row.similarity == pytest.approx(alike[at[row.song_key], at[row.neighbour_key]], abs=1e-9)
        songs.setdefault(row.song_key, []).append(row)
    assert songs.keys() == units.keys()
    for found in songs.values():
        found.sort(key=lambda r: r.place)
        assert [r.place for r in found] == list(range(1, 11)) and len({r.neighbour_key for r in found}) == 10
        assert found == sorted(found, key=lambda r: (-r.similarity, r.neighbour_key.encode()))
    return np.mean([row.similarity >= tenth[at[row.song_key]] - 1e-9 for row in rows])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_neighbours_equal_a_full_search(spark, tables):
    root = data_root(tables)
    assert share_found(unit_sounds(spark, root), sounds.similar_songs(spark, root).collect()) == 1


def test_neighbours_found_in_cells(spark):
    root = data_root("sf0.01")
    found = so.similar_songs(Tables(spark, root).song_sounds, cell_size=40, probes=6).collect()
    assert share_found(unit_sounds(spark, root), found) >= 0.9


def test_neighbours_among_equal_and_unusable_sounds(spark):
    one, other = [1.0] * 64, [1.0] * 32 + [-1.0] * 32
    rows = [(f"copy{i:02}", one, None) for i in range(15)] + [("other", other, None), ("silent", [0.0] * 64, None), ("short", [1.0], None),
            ("broken", [float("nan")] * 64, None), ("gap", [None] * 64, None), ("none", None, "unreadable"), ("copy00", one, None)]
    found = so.similar_songs(spark.createDataFrame(rows, SONG_SOUNDS), cell_size=3).collect()
    songs = {row.song_key for row in found}
    assert songs == {f"copy{i:02}" for i in range(15)} | {"other"} and len(found) == 160
    assert all(row.similarity == pytest.approx(1.0) for row in found if row.song_key != "other")
    few = so.similar_songs(spark.createDataFrame(rows[13:], SONG_SOUNDS)).collect()
    assert len(few) == 12 and {row.place for row in few} == {1, 2, 3}
    assert so.similar_songs(spark.createDataFrame([], SONG_SOUNDS)).collect() == []


def test_genres_learned_from_other_songs_only(spark):
    def sound(at):
        return [float(i == at) for i in range(64)]

    chart = [("c", 2000, i, f"s{i}", "a", None, genre) for i, genre in enumerate([" Rock", "rock", "rock", "Samba", "samba", None, "Unknown", "polka"])]
    heard = [(f"s{i}-a", sound(at), None) for i, at in enumerate([0, 0, 0, 1, 1, 1, 0, 2])]
    songs = spark.createDataFrame(heard, SONG_SOUNDS)
    found = {r.song_key: r[1:] for r in so.sound_genres(spark.createDataFrame(chart, CHART), songs).collect()}
    assert found["s0-a"] == ("rock", "rock") and found["s5-a"] == (None, "samba") and found["s6-a"] == (None, "rock")
    # The only song of its genre can't teach it to itself.
    assert found["s7-a"][0] == "polka" and found["s7-a"][1] in ("rock", "samba")
    relabelled = [(*row[:6], "polka") if row[3] == "s0" else row for row in chart]
    again = {r.song_key: r[1:] for r in so.sound_genres(spark.createDataFrame(relabelled, CHART), songs).collect()}
    assert again["s0-a"] == ("polka", "rock")
    alone = so.sound_genres(spark.createDataFrame(chart[7:], CHART), songs).collect()
    assert [tuple(r) for r in alone] == [("s7-a", "polka", None)]


def test_genre_job_completes_the_chart(spark, scratch):
    root = data_root("sf0.01")
    genres = sounds.run_sound_genres(spark, root, scratch).collect()
    known = [r for r in genres if r.known_genre]
    accuracy = spark.read.option("header", True).csv(f"{scratch}/accuracy_csv").first()
    right = sum(r.known_genre == r.predicted_genre for r in known) / len(known)
    assert int(accuracy.known) == len(known) and float(accuracy.share_right) == pytest.approx(right) and right > 0.8
    chart, filled = Tables(spark, root).chart_entries.distinct(), spark.read.parquet(f"{scratch}/chart")
    assert filled.count() == chart.count() and filled.filter("predicted").count() > 0
    assert filled.filter("predicted AND (genre IS NULL OR lower(trim(genre)) IN ('', 'unknown'))").count() == 0


def test_arrivals_in_small_blocks_give_the_same_counts(spark):
    from cadenza.operators.charts import artist_profiles

    t = Tables(spark, data_root("sf0.01"))
    whole, small = (so.arrival_effects(t.market_weekly_chart, artist_profiles(t.artist_hits), t.song_sounds, block=n) for n in (2000, 7))
    assert sorted(whole.collect()) == sorted(small.collect())


def test_songs_that_search_several_cells_are_written_once(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(f"s{i}", [float(x) for x in rng.normal(size=64)], None) for i in range(200)]
    written = []

    def counted(table, path, materialize=so.materialize):
        table = materialize(table, path)
        written.append(table.count())
        return table

    monkeypatch.setattr(so, "materialize", counted)
    so.similar_songs(spark.createDataFrame(rows, SONG_SOUNDS), places=3, cell_size=40, probes=3)
    assert written and max(written) == 200
