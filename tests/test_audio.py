"""Audio jobs on recordings synthesised here: exact round trips, bounds and click tracks."""

from __future__ import annotations

import io
import tracemalloc
import wave
import weakref
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from cadenza.functions.signal import AudioDecodeError, frames_to_seconds, parse_wav
from cadenza.operators import audio as au
from cadenza.operators.basic import likely_matches, split_rejects
from cadenza.sources.tables import FILES, LATENTS, MEDIA

T0 = datetime(2024, 1, 1)


def wav_bytes(frames: np.ndarray, rate: int, width: int = 2) -> bytes:
    frames = np.asarray(frames)
    channels = 1 if frames.ndim == 1 else frames.shape[1]
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(width)
        w.setframerate(rate)
        w.writeframes(frames.astype("<i2" if width == 2 else "u1").tobytes())
    return buf.getvalue()


def clicks(bpm: float, rate: int, seconds: float, seed: int = 0):
    rng = np.random.default_rng(seed)
    y = rng.normal(0, 300, int(rate * seconds))
    onsets = np.arange(0.25, seconds, 60.0 / bpm)
    width = int(0.01 * rate)
    for t in onsets:
        i = int(t * rate)
        y[i:i + width] += 25000 * np.hanning(2 * width)[width:][: len(y[i:i + width])]
    return np.clip(y, -32768, 32767).astype(np.int16), onsets


def media_frame(spark, items):
    return spark.createDataFrame([(p, T0, len(b), b) for p, b in items], MEDIA)


def test_parse_wav_exact_and_errors():
    rate, frames, samples = parse_wav(wav_bytes(np.array([0, 16384, -32768, 32767]), 8000))
    assert (rate, frames) == (8000, 4)
    assert samples.tolist() == [0.0, 0.5, -1.0, np.float32(32767 / 32768)]
    stereo = np.array([[100, 300], [-2, -4]])
    assert parse_wav(wav_bytes(stereo, 11025))[2].tolist() == [np.float32(200 / 32768), np.float32(-3 / 32768)]
    assert parse_wav(wav_bytes(np.array([], dtype=np.int16), 8000))[2].size == 0
    good = wav_bytes(np.arange(100), 8000)
    # Truncated, garbled and 8-bit files made up for the test.
    for bad in (good[:-10], b"RIFF0000WAVEjunk", b"", wav_bytes(np.arange(10), 8000, width=1), None):
        try:
            parse_wav(bad)
        except AudioDecodeError:
            continue
        raise AssertionError("expected a decode error")


def test_frames_to_seconds():
    assert frames_to_seconds([0, 43, 86], 22050).tolist() == [0.0, 43 * 512 / 22050, 86 * 512 / 22050]


def test_headers_without_python(spark):
    good, odd = wav_bytes(np.arange(99).reshape(-1, 3), 8000), b"LIST" + (3).to_bytes(4, "little") + b"abc\0"
    many = good[:12] + odd * 40 + good[12:]
    extensible = good[:16] + (40).to_bytes(4, "little") + b"\xfe\xff" + good[22:36] + b"\0" * 8 + b"\1\0" + b"\0" * 14 + good[36:]
    # Truncated, garbled and 8-bit files made up for the test.
    files = [good, many, extensible, wav_bytes(np.array([], dtype=np.int16), 8000), good[:-10], good[:30], good[:12], b"RIFF0000WAVEjunk", b"",
             wav_bytes(np.arange(10), 8000, width=1), good[:12] + good[36:], good[:22] + b"\0\0" + good[24:]]
    media = media_frame(spark, [(f"{i:02}.wav", data) for i, data in enumerate(files)])
    probed = au.probe_audio(media)
    for row, data in zip(sorted(probed.collect()), files, strict=True):
        try:
            assert (row.sample_rate, row.frames, row.error) == (*parse_wav(data, with_samples=False)[:2], None)
        except AudioDecodeError:
            assert row.frames is None and row.error
    assert "Python" not in au.unencoded_clips(au.clip_names(probed), spark.createDataFrame([], LATENTS))._jdf.queryExecution().executedPlan().toString()


def test_decode_clip_segment(spark):
    rate = 100
    items = [
        ("f/long.wav", wav_bytes(np.arange(55 * rate) % 1000, rate)),
        ("f/mid.wav", wav_bytes(np.arange(25 * rate) % 1000, rate)),
        ("f/empty.wav", wav_bytes(np.array([], dtype=np.int16), rate)),
        ("f/bad.flac", b"not audio"),  # made-up undecodable bytes
        ("f/UPPER.WAV", wav_bytes(np.arange(10), rate)),
        ("f/capa.jpg", b"\xff\xd8"),
    ]
    audio = au.decode_audio(media_frame(spark, items))
    decoded = {r.path: r for r in audio.collect()}
    assert set(decoded) == {"f/long.wav", "f/mid.wav", "f/empty.wav", "f/bad.flac"}
    assert decoded["f/bad.flac"].error and decoded["f/bad.flac"].samples is None
    assert decoded["f/mid.wav"].samples == [np.float32((i % 1000) / 32768) for i in range(25 * rate)]

    clipped = {r.path: r for r in au.clip_audio(audio).collect()}
    assert set(clipped) == {"f/long.wav", "f/mid.wav", "f/empty.wav"}
    assert len(clipped["f/long.wav"].samples) == 40 * rate and clipped["f/long.wav"].duration_s == 55.0
    assert len(clipped["f/mid.wav"].samples) == 25 * rate
    assert clipped["f/empty.wav"].samples is None and clipped["f/empty.wav"].error

    parts = au.segment_audio(au.clip_audio(audio)).filter(F.col("path") == "f/mid.wav").orderBy("part").collect()
    assert [(p.clip_name, p.part, len(p.samples)) for p in parts] == [
        ("mid_parte_000", 0, 1000), ("mid_parte_001", 1, 1000), ("mid_parte_002", 2, 500)]
    assert sum((p.samples for p in parts), []) == clipped["f/mid.wav"].samples

    names = sorted(r.clip_name for r in au.clip_names(au.probe_audio(media_frame(spark, items))).collect())
    assert names == [f"long_parte_00{i}" for i in range(4)] + [f"mid_parte_00{i}" for i in range(3)]


def test_beats_on_click_track(spark):
    y, onsets = clicks(120, 8000, 20)
    out = au.beats_from_bytes(media_frame(spark, [("f/c.wav", wav_bytes(y, 8000))])).first()
    assert out.error is None
    assert any(abs(out.bpm - t) / t < 0.05 for t in (120, 240, 60))
    times = np.array(out.beat_times)
    assert np.all(np.diff(times) > 0) and times.min() >= 0 and times.max() <= 20
    if abs(out.bpm - 120) / 120 < 0.05:
        near = np.mean([np.min(np.abs(onsets - t)) < 0.07 for t in times])
        assert near >= 0.8


def test_beat_summary_and_report(spark):
    df = spark.createDataFrame(
        [("a.wav", 92.256, [0.125, 0.555, 1.0] + [float(i) for i in range(2, 12)]), ("b.wav", None, []),
         ("c.wav", float("nan"), [0.5])],
        "filename string, bpm double, beat_times array<double>")
    rows = {r.filename: r for r in df.select("filename", au.format_beat_report("filename").alias("report"),
                                              *[c.alias(n) for n, c in au.beat_summary().items()]).collect()}
    a = rows["a.wav"]
    assert (a.bpm_valid, a.beats, a.more) == (True, 13, 3)
    assert a.first_beats == [round(x, 2) for x in ([0.125, 0.555, 1.0] + [float(i) for i in range(2, 9)])]
    assert a.report.startswith("Arquivo: a.wav\nBPM Estimado: 92.26\n" + "=" * 30 + "\nTempos das Batidas (em segundos):\n")
    assert a.report.endswith("0.5550\n1.0000\n2.0000\n3.0000\n4.0000\n5.0000\n6.0000\n7.0000\n8.0000\n9.0000\n"
                             "10.0000\n11.0000\n")
    assert rows["b.wav"].report == "Arquivo: b.wav\nBPM Estimado: N/D\n" + "=" * 30 + "\nTempos das Batidas (em segundos):\n"
    assert (rows["c.wav"].bpm_valid, rows["b.wav"].beats, rows["b.wav"].more) == (False, 0, 0)


def test_incremental_beat_job(spark):
    y, _ = clicks(100, 8000, 6)
    good = wav_bytes(y, 8000)
    folder = "musicas_com_boa_similaridade"
    media = media_frame(spark, [
        # The .flac twin holds made-up undecodable bytes.
        (f"{folder}/a.wav", good), (f"{folder}/a.flac", b"undecodable twin"),
        (f"{folder}/b.wav", good), (f"{folder}/c.wav", good), (f"{folder}/c.ogg", good),
        (f"{folder}/leia-me.txt", b"x"), ("outra/d.wav", good),
    ])
    files = spark.createDataFrame([("batidas", "b.txt", 10, T0)], FILES)
    pending = {r.stem: r.path for r in au.pending_audio(media, files).collect()}
    assert pending == {"a": f"{folder}/a.flac", "c": f"{folder}/c.ogg"}
    tracked = au.track_pending(media, au.pending_audio(media, files))
    results, rejects = split_rejects(tracked)
    assert [(r.stem, r.path) for r in results.collect()] == [("c", f"{folder}/c.ogg")]
    assert [r.stem for r in rejects.collect()] == ["a"]
    report = results.first().report
    assert report.startswith("Arquivo: c.ogg\nBPM Estimado: ")
    assert au.pending_audio(media, files, max_bytes=100).filter("path LIKE '%.wav'").count() == 0


def test_encode_and_unencoded(spark):
    rate = 100
    items = [("f/x.wav", wav_bytes(np.arange(15 * rate) % 50, rate)), ("f/y.wav", wav_bytes(np.arange(1), rate))]
    clips = au.segment_audio(au.clip_audio(au.decode_audio(media_frame(spark, items))))
    latents = {r.clip_name: r for r in au.encode_clips(clips).collect()}
    assert latents["x_parte_000"].shape == [64, 4] and len(latents["x_parte_000"].latent) == 256
    assert latents["y_parte_000"].error and latents["y_parte_000"].latent is None

    landed = spark.createDataFrame([("x_parte_000", [1.0], [1], None), ("y_parte_000", None, None, "boom"),
                                    ("zzz_parte_000", [1.0], [1], None)], LATENTS)
    got = {r.clip_name: r.reason for r in au.unencoded_clips(clips, landed).collect()}
    assert got == {"x_parte_001": "missing", "y_parte_000": "failed"}


def test_select_good_clips_and_admit(spark):
    files = spark.createDataFrame([
        ("divididas_busca_completa", "temp_Song A - X_parte_000.mp3", 1, T0),
        ("divididas_busca_completa", "temp_Song A - X_parte_001.mp3", 1, T0),
        ("divididas_busca_por_titulo", "Other_parte_000.mp3", 1, T0),
        ("busca_completa", "Song A - X_parte_000.mp3", 1, T0),
        ("x", "big.wav", au.MAX_MEDIA_BYTES + 1, T0),
        ("x", "ok.WAV", 1, T0),
        ("x", "zero.mp3", 0, T0),
    ], FILES)
    good = spark.createDataFrame([("Song A X",)], "query string")
    got = sorted((r.folder, r.clip_name) for r in au.select_good_clips(files, good).collect())
    assert got == [("divididas_busca_completa", "Song A - X_parte_000.mp3"),
                   ("divididas_busca_completa", "Song A - X_parte_001.mp3")]
    admitted = sorted(r.filename for r in au.admit_media(files).collect())
    assert admitted == sorted(["temp_Song A - X_parte_000.mp3", "temp_Song A - X_parte_001.mp3",
                               "Other_parte_000.mp3", "Song A - X_parte_000.mp3", "zero.mp3"])


def test_tracking_decoded_samples_equals_fused_pass(spark):
    y, _ = clicks(95, 11025, 12, seed=4)
    media = media_frame(spark, [("f/a.wav", wav_bytes(y, 11025)), ("f/silent.wav", wav_bytes(np.zeros(11025), 11025))])
    two_pass = {r.path: (r.bpm, r.beat_times) for r in au.track_beats_of(au.decode_audio(media)).collect()}
    fused = {r.path: (r.bpm, r.beat_times) for r in au.beats_from_bytes(media).collect()}
    assert two_pass == fused
    assert two_pass["f/silent.wav"] == (None, [])


def test_tempo_histogram(spark):
    df = spark.createDataFrame([(95.0,), (99.9,), (100.0,), (None,), (float("nan"),), (181.2,)], "bpm double")
    got = sorted((r.bpm_from, r.bpm_to, r.recordings) for r in au.tempo_histogram(df).collect()
                 if r.bpm_from is not None)
    assert got == [(90, 100, 2), (100, 110, 1), (180, 190, 1)]
    nulls = [r.recordings for r in au.tempo_histogram(df).collect() if r.bpm_from is None]
    assert nulls == [2]


def test_recordings_are_picked_in_the_scan(spark):
    big = spark.createDataFrame([(f"p{i}", bytes([i % 256])) for i in range(500)], "path string, content binary")
    keys = spark.createDataFrame([(f"p{i}",) for i in range(0, 500, 70)], "path string")
    picked = likely_matches(big, "path", keys, "path")
    assert {r.path for r in picked.collect()} == {f"p{i}" for i in range(0, 500, 70)}
    todo = keys.withColumn("stem", F.col("path"))
    plan = au.track_pending(big, todo)._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange" in line and "content" in line for line in plan.splitlines())


def clips_alive():
    """A factory of encoders that return how many of the clips they had before are still in memory."""

    def factory():
        earlier = []

        def encode(samples, rate):
            alive = sum(clip() is not None for clip in earlier)
            earlier.append(weakref.ref(samples))
            return [alive]

        return encode

    return factory


def test_each_row_is_handed_on_before_the_next(spark):
    rows = spark.range(30).selectExpr("string(id) AS clip_name", "array(float(id)) AS samples").coalesce(1)

    def factory():
        earlier = []

        def work(samples):
            alive = sum(found() is not None for found in earlier)
            found = np.full(4, alive, np.float32)
            earlier.append(weakref.ref(found))
            return found, [4]

        return work

    assert max(row.latent[0] for row in au.map_each(rows, factory, au.LATENT_SCHEMA).collect()) <= 1


def test_decoding_takes_little_more_than_the_samples():
    data = wav_bytes(np.arange(1 << 21) % 999, 8000)
    tracemalloc.start()
    parse_wav(data)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * len(data)


def test_encoding_holds_one_clip_at_a_time(spark):
    clips = spark.range(30).selectExpr("string(id) AS clip_name", "8000 AS sample_rate", "array(float(id)) AS samples").coalesce(1)
    assert max(row.latent[0] for row in au.encode_clips(clips, clips_alive()).collect()) <= 1


def test_completing_latents_holds_one_clip_at_a_time(spark):
    media = media_frame(spark, [(f"a/{i}.wav", wav_bytes(np.arange(35 * 100), 100)) for i in range(8)]).coalesce(1)
    rows = au.complete_latents(media, spark.createDataFrame([], LATENTS), clips_alive()).collect()
    assert len(rows) == 32 and max(row.latent[0] for row in rows) <= 1
