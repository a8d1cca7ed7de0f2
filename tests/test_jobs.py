"""Whole jobs write the tables and exports they are meant to leave behind."""

from __future__ import annotations

import glob
import os

from conftest import data_root

from cadenza.plans import audio, catalogue, charts, coverage
from cadenza.sources.csv import read_table_csv


def csv_rows(spark, path, df):
    return sorted(map(tuple, read_table_csv(spark, path, df.schema).collect()), key=str)


def test_coverage_audit_writes_table_and_csv(spark, scratch):
    root = data_root("sf0.01")
    missing = coverage.run_coverage_audit(spark, root, scratch)
    assert csv_rows(spark, f"{scratch}/missing_songs_csv", missing) == sorted(map(tuple, missing.collect()), key=str)
    header = open(sorted(glob.glob(f"{scratch}/missing_songs_csv/part-*.csv"))[0], encoding="utf-8").readline()
    assert header.strip() == "chart,year,position,country,genre,song_key"
    per_year = spark.read.option("header", True).csv(f"{scratch}/missing_per_year_csv")
    assert per_year.columns == ["year", "missing"] and per_year.count() > 0


def test_catalogue_ingest_writes_rejects_and_counts(spark, scratch):
    root = data_root("sf0.01")
    cat = catalogue.run_catalogue_ingest(spark, root, scratch)
    rejects = spark.read.parquet(f"{scratch}/rejects")
    counts = spark.read.option("header", True).csv(f"{scratch}/counts_csv").first()
    assert int(counts.saved_songs) == cat.count() and int(counts.failed_links) == rejects.count()
    assert int(counts.unique_links) == spark.read.parquet(f"{scratch}/links").count()


def test_scoring_and_reports_write_exports(spark, scratch):
    root = data_root("sf0.01")
    report = catalogue.run_download_report(spark, root, f"{scratch}/report")
    summary = spark.read.option("header", True).csv(f"{scratch}/report/run_summary_csv").first()
    assert int(summary.total) == report.count()
    verified = catalogue.run_verified_report(spark, root, f"{scratch}/verified")
    updated = spark.read.option("header", True).csv(f"{scratch}/verified/updated_csv").first()
    assert int(updated.updated) == verified.filter("verified").count()
    scored = catalogue.run_match_scoring(spark, root, f"{scratch}/scored")
    good = spark.read.option("header", True).csv(f"{scratch}/scored/good_matches_csv")
    assert good.count() == scored.filter("score > 85").count()


def test_playlist_and_enrichment_jobs(spark, scratch):
    root = data_root("odd")
    videos = catalogue.run_playlist_ingest(spark, root, f"{scratch}/pl")
    counts = spark.read.option("header", True).csv(f"{scratch}/pl/counts_csv").collect()
    total = [r for r in counts if r.playlist_url is None]
    assert len(total) == 1 and int(total[0].videos) == videos.count()
    enriched = charts.run_artist_enrichment(spark, root, f"{scratch}/en")
    assert os.path.exists(f"{scratch}/en/enriched_chart/_SUCCESS") and enriched.count() > 0


def test_beat_job_writes_one_report_per_stem(spark, scratch):
    root = data_root("sf0.01")
    results = audio.run_beat_extraction(spark, root, scratch)
    stems = [r.stem for r in results.collect()]
    reports = os.listdir(f"{scratch}/batidas")
    assert sorted(reports) == sorted(f"{stem}.txt" for stem in stems) and stems
    for name in reports:
        assert open(f"{scratch}/batidas/{name}", encoding="utf-8").read().startswith("Arquivo: ")
    assert spark.read.parquet(f"{scratch}/rejects").columns == ["stem", "path", "error"]


def test_beat_job_resumes(spark, scratch):
    from datetime import datetime

    import pyarrow as pa
    import pyarrow.parquet as pq

    src, root = data_root("sf0.01"), os.path.join(scratch, "tables")
    os.makedirs(root)
    pq.write_table(pq.read_table(f"{src}/files.parquet"), f"{root}/files.parquet")
    media = pq.read_table(f"{src}/media.parquet")
    pq.write_table(media, f"{root}/media.parquet")
    first = sorted(audio.run_beat_extraction(spark, root, f"{scratch}/out").collect())
    tracked = spark.read.parquet(f"{scratch}/out/tracked")
    assert tracked.count() == tracked.select("path").distinct().count() > 0
    # With the recordings' bytes gone, a second run can only use what the first has tracked.
    at = media.schema.get_field_index("content")
    pq.write_table(media.set_column(at, media.schema.field(at), pa.array([b"gone"] * len(media), pa.binary())), f"{root}/media.parquet")
    spark.catalog.clearCache()
    assert sorted(audio.run_beat_extraction(spark, root, f"{scratch}/out").collect()) == first
    # Landed anew at another time, the (deliberately broken) recordings are read again.
    media = pq.read_table(f"{root}/media.parquet")
    at = media.schema.get_field_index("modified_at")
    pq.write_table(media.set_column(at, media.schema.field(at), pa.array([datetime(2031, 1, 1)] * len(media), media.schema.field(at).type)), f"{root}/media.parquet")
    spark.catalog.clearCache()
    assert audio.run_beat_extraction(spark, root, f"{scratch}/out").count() == 0


def test_chart_import_from_two_layouts(spark, scratch):
    from cadenza.sources.csv import write_table_csv

    text = 'a "quoted", name\\ with\nbreaks '
    rows = [("c", "1990", "1", text, "NA", None, " rock "), ("c", "1990", "1", text, "NA", None, " rock "),
            ("c", "n/a", "2", "x", "y", "", None), ("c", "1991", "2.0", "x", "y", "", None), (None, "-5", "3", "", "é", "", "%")]
    names = ["chart", "year", "position", "song", "artist", "country", "genre"]
    for i, part in enumerate((rows[:3], rows[3:])):
        frame = spark.createDataFrame(part, ", ".join(f"{name} string" for name in names))
        write_table_csv(frame.select(*(names[::-1] if i else names)), f"{scratch}/csv{i}")
    chart = charts.run_chart_import(spark, [f"{scratch}/csv0", f"{scratch}/csv1"], f"{scratch}/out")
    assert sorted(map(tuple, chart.collect()), key=str) == sorted([
        ("c", 1990, 1, text, "NA", None, " rock "), ("c", 1990, 1, text, "NA", None, " rock "), (None, -5, 3, None, "é", None, "%")], key=str)
    assert {r.position for r in spark.read.parquet(f"{scratch}/out/rejects").collect()} == {"2", "2.0"}


def test_latent_backfill_encodes_only_what_is_missing(spark, scratch):
    import numpy as np

    from cadenza.operators import audio as au
    from cadenza.sources.tables import Tables

    root = data_root("sf0.01")
    out = {r.clip_name: r for r in audio.run_latent_backfill(spark, root, scratch, au.frame_energy_encoder()).collect()}
    t = Tables(spark, root)
    clips = {}
    for clip in au.segment_audio(au.clip_audio(au.decode_audio(t.media))).collect():
        clips[clip.clip_name] = min(clips.get(clip.clip_name, clip), clip, key=lambda c: c.path)
    good = {r.clip_name: r for r in t.latents.filter("latent IS NOT NULL AND error IS NULL").collect()}
    assert out.keys() == clips.keys()
    for name, row in out.items():
        if name in good:
            assert (row.source, row.latent) == ("kept", good[name].latent)
        elif len(clips[name].samples) < 256:
            assert (row.source, row.latent, row.shape) == ("failed", None, None)
        else:
            n = len(clips[name].samples)
            parts = [clips[name].samples[i * n // 256:(i + 1) * n // 256] for i in range(256)]
            assert row.source == "new" and row.shape == [64, 4]
            assert np.allclose(row.latent, [np.sqrt(np.mean(np.square(part))) for part in parts], atol=1e-6)
    assert spark.read.parquet(f"{scratch}/rejects").count() == sum(r.source == "failed" for r in out.values())
    # Besides the pass over headers, whose result is written first, the audio is read once.
    plan = au.complete_latents(t.media, t.latents)._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "content" in line for line in plan.splitlines()) == 1


def test_folder_beats_go_on_with_late_files(spark, scratch):
    from test_audio import clicks, wav_bytes

    music, reports = f"{scratch}/music", f"{scratch}/reports"
    os.makedirs(music)
    os.makedirs(reports)
    good = wav_bytes(clicks(120, 8000, 5)[0], 8000)

    def land(**files):
        for name, data in files.items():
            with open(f"{music}/{name.replace('__', '.')}", "wb") as file:
                file.write(data)

    with open(f"{reports}/old.txt", "w") as file:
        file.write("old")
    # Made-up undecodable bytes under audio names.
    land(old__wav=good, _b__wav=good, b__flac=b"undecodable", b__wav=good, bad__mp3=b"undecodable", no__WAV=good)
    assert sorted((r.stem, r.path) for r in audio.folder_beats(spark, music, reports).collect()) == [("_b", "_b.wav"), ("b", "b.wav")]
    land(a__wav=good, b__aa__wav=good, b__mp3=good)
    os.remove(f"{reports}/_b.txt")  # as if the run had stopped before this report
    assert sorted(r.stem for r in audio.folder_beats(spark, music, reports).collect()) == ["_b", "a", "b.aa"]
    land(bad__mp3=good + b"\0")
    assert [r.stem for r in audio.folder_beats(spark, music, reports).collect()] == ["bad"]
    assert sorted(os.listdir(reports)) == ["_b.txt", "a.txt", "b.aa.txt", "b.txt", "bad.txt", "old.txt"]
    assert open(f"{reports}/old.txt").read() == "old" and open(f"{reports}/b.txt").read().startswith("Arquivo: b.wav\n")


def test_real_folders_and_csv_tables_as_inputs(spark, scratch):
    from test_audio import clicks, wav_bytes

    from cadenza.sources.csv import write_table_csv

    music = os.path.join(scratch, "music")
    os.makedirs(music)
    for name in ("Song-X.wav", "Other-Y.wav", "notes.txt"):
        with open(os.path.join(music, name), "wb") as file:
            file.write(wav_bytes(clicks(120, 8000, 5)[0], 8000))
    beats = audio.folder_beats(spark, music, f"{scratch}/reports").collect()
    assert sorted(r.stem for r in beats) == ["Other-Y", "Song-X"] and all(r.bpm > 0 for r in beats)
    chart = spark.createDataFrame([("c", 2000, 1, "Song", "X", None, "a,b"), ("c", 2000, 2, "Lost", "Z", None, None)],
                                  "chart string, year int, position int, song string, artist string, country string, genre string")
    write_table_csv(chart, f"{scratch}/tables/chart_entries.csv")
    missing = coverage.missing_in_folder(spark, f"{scratch}/tables", music).collect()
    assert [(r.position, r.song_key) for r in missing] == [(2, "Lost-Z")]


def test_better_videos_beat_the_chosen_ones(spark, scratch):
    root = data_root("sf0.01")
    better = catalogue.run_better_video_hits(spark, root, scratch).collect()
    counts = spark.read.option("header", True).csv(f"{scratch}/counts_csv").first()
    assert int(counts.replacements) == len(better) and int(counts.good) == sum(r.score > 85 for r in better)
    chosen = {r.query: r.link for r in catalogue.resolved_search_hits(spark, root).collect()}
    titles = {}
    for r in catalogue.title_similarity(spark, root).collect():
        titles[r.search_text.removesuffix(" audio"), r.title] = r.score
    assert len({r.query for r in better}) == len(better)
    for r in better:
        assert chosen[r.query] == r.old_link and r.old_score <= 85 and r.score > r.old_score


def test_better_video_of_equal_scores_is_the_earlier_one(spark):
    from cadenza.operators.matching import better_hits

    queries = spark.createDataFrame([("blue moon",), ("red sun",), ("green sea",), (None,)], "query string")
    hits = spark.createDataFrame([
        ("blue moon audio", 1, "a", "cooking"), ("blue moon audio", 2, "b", "Blue Moon"), ("blue moon", 1, "c", "Blue Moon"),
        ("blue moon audio", 2, "b", "Blue Moon"), ("red sun", 1, "d", None), ("red sun", 2, "e", "Red Sun"),
        ("green sea audio", 1, "f", "Green Sea"), ("green sea", 1, "g", "Green Sea"),
    ], "search_text string, rank int, link string, title string")
    found = sorted(map(tuple, better_hits(queries, hits).collect()))
    assert [(r[0], r[1], r[3], r[5]) for r in found] == [("blue moon", "a", "b", 100), ("red sun", "d", "e", 100)]
