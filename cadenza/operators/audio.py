"""Audio jobs over a table with one row per recording.

Decoding, beat tracking and encoding run per recording in ``mapInArrow``
tasks, which hold one decoded recording at a time (see ``cadenza.functions.signal``); everything around them is native:

* candidates, stems, already-written reports and the lowest path per stem are
  worked out on metadata columns only, so the bytes of a recording are read
  only when it still needs work;
* clipping, segmenting, summaries and report text are array and string
  expressions;
* samples and bytes are never shuffled: recordings to work on are picked in
  the scan by a filter of fixed size, and only small results are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cadenza.functions.signal import EXTENSIBLE, PCM, band_energy_latent, parse_wav, track_beats
from cadenza.functions.text import base_name, last_dot_stem
from cadenza.operators.basic import likely_matches
from cadenza.sources.folders import write_files
from cadenza.sources.outputs import materialize, run_dir

AUDIO_EXTENSIONS = (".mp3", ".wav", ".ogg", ".flac")
MAX_MEDIA_BYTES = 50 * 1024 * 1024
CLIP_SECONDS = 40
SEGMENT_SECONDS = 10
GOOD_MATCH_FOLDER = "musicas_com_boa_similaridade"
REPORT_FOLDER = "batidas"
CLIP_FOLDERS = ("divididas_busca_completa", "divididas_busca_por_titulo")

AUDIO_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("samples", T.ArrayType(T.FloatType())),
        T.StructField("error", T.StringType()),
    ]
)
BEATS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("bpm", T.DoubleType()),
        T.StructField("beat_times", T.ArrayType(T.DoubleType())),
        T.StructField("error", T.StringType()),
    ]
)


def has_audio_extension(name) -> Column:
    """True when the name ends, case-sensitively, in one of the audio extensions."""
    n = F.col(name) if isinstance(name, str) else name
    test = n.endswith(AUDIO_EXTENSIONS[0])
    for ext in AUDIO_EXTENSIONS[1:]:
        test = test | n.endswith(ext)
    return test


def audio_rows(media: DataFrame) -> DataFrame:
    """Media rows whose path has an audio extension."""
    return media.filter(has_audio_extension("path"))


def admit_media(files: DataFrame, max_bytes: int = MAX_MEDIA_BYTES) -> DataFrame:
    """Listed audio files no larger than ``max_bytes``; rejects oversized media before decoding."""
    return files.filter(has_audio_extension("filename") & (F.col("length") <= max_bytes)).select(
        "folder", "filename", "length"
    )


def map_each(rows: DataFrame, factory: Callable[[], Callable[..., tuple]], schema: T.StructType) -> DataFrame:
    """Call a function on the last columns of each row; the first column names the row and is kept.

    ``factory`` makes the function once per task.  It returns the values
    between the name and the error; if it fails, they are null.  Each row is
    handed on before the next is worked on, so the memory of a task doesn't
    grow with the number of recordings.  Lists of numbers come as arrays.
    """
    types = to_arrow_schema(schema)

    def value(cell: pa.Scalar) -> object:
        return np.array(cell.values) if isinstance(cell, pa.ListScalar) and cell.is_valid else cell.as_py()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = factory()
        for batch in batches:
            for name, *cells in zip(*batch.columns):
                try:
                    found = [*work(*map(value, cells)), None]
                except Exception as exc:
                    found = [None] * (len(types) - 2) + [f"{type(exc).__name__}: {exc}"]
                yield pa.RecordBatch.from_arrays([pa.array([x], field.type) for x, field in zip([name.as_py(), *found], types)], schema=types)

    return rows.mapInArrow(run, schema)


def decode_audio(media: DataFrame) -> DataFrame:
    """Bytes to mono float samples at the file's own rate; unreadable files become error rows."""

    def decode(content: bytes | None) -> tuple[int, np.ndarray]:
        rate, _, samples = parse_wav(content)
        return rate, samples

    return map_each(audio_rows(media).select("path", "content"), lambda: decode, AUDIO_SCHEMA)


def little_endian(data: Column, at: Column, width: int) -> Column:
    """The unsigned number in ``width`` bytes of ``data`` from offset ``at`` on."""
    turned = F.concat(*(F.substr(data, (at + i + 1).cast("int"), F.lit(1)) for i in reversed(range(width))))
    return F.conv(F.hex(turned), 16, 10).cast("long")


def wav_header(content: str | Column) -> Column:
    """Rate and frames of a 16-bit PCM WAV file as a struct (rate, frames); frames are null for anything else.

    The chunks of the file are walked by built-in byte functions, so no
    sample is read and no Python worker is needed.
    """
    data = F.col(content) if isinstance(content, str) else content
    size = F.octet_length(data).cast("long")
    state = "struct<at:bigint,rate:bigint,channels:bigint,plain:boolean,frames:bigint,done:boolean>"

    def step(s: Column, _: Column) -> Column:
        name, length = F.substr(data, (s["at"] + 1).cast("int"), F.lit(4)), little_endian(data, s["at"] + 4, 4)
        body = s["at"] + 8
        after, whole = body + length + length % 2, body + length <= size
        coded = little_endian(data, body, 2)
        coded = F.when((coded == EXTENSIBLE) & (length >= 26), little_endian(data, body + 24, 2)).otherwise(coded)
        plain = (coded == PCM) & (little_endian(data, body + 14, 2) == 16)
        usable = s["plain"] & (s["channels"] > 0) & (s["rate"] > 0) & whole
        form = F.struct(after, little_endian(data, body + 4, 4), little_endian(data, body + 2, 2), plain, s["frames"], (length < 16) | ~whole)
        samples = F.struct(s["at"], s["rate"], s["channels"], s["plain"], F.when(usable, F.floor(length / (2 * s["channels"]))), F.lit(True))
        other = F.struct(after, s["rate"], s["channels"], s["plain"], s["frames"], F.lit(False))
        end = F.struct(s["at"], s["rate"], s["channels"], s["plain"], s["frames"], F.lit(True))
        return F.when(s["done"] | (s["at"] + 8 > size), end.cast(state)).when(name == F.lit(b"fmt "), form.cast(state)).when(
            name == F.lit(b"data"), samples.cast(state)).otherwise(other.cast(state))

    riff = (F.substr(data, F.lit(1), F.lit(4)) == F.lit(b"RIFF")) & (F.substr(data, F.lit(9), F.lit(4)) == F.lit(b"WAVE"))
    none = F.lit(None).cast("long")
    start = F.struct(F.lit(12), none, none, F.lit(None).cast("boolean"), none, ~F.coalesce(riff, F.lit(False))).cast(state)
    # Few files have more than 16 chunks; only for those does the second walk, of a step per possible chunk, do anything.
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(16)), start, step)
    rest = F.aggregate(F.when(walked["done"], F.array().cast("array<bigint>")).otherwise(F.sequence(F.lit(0).cast("long"), F.floor(size / 8))), walked, step)
    return F.struct(rest["rate"].cast("int").alias("rate"), rest["frames"].alias("frames"))


def probe_audio(media: DataFrame) -> DataFrame:
    """(path, sample_rate, frames, error) from each file's header, without converting samples."""
    probed = audio_rows(media).select("path", wav_header("content").alias("header"))
    readable = F.col("header.frames").isNotNull()
    return probed.select("path", F.when(readable, F.col("header.rate")).alias("sample_rate"), F.col("header.frames").alias("frames"),
                         F.when(~readable, "not a complete 16-bit PCM WAV file").alias("error"))


def clip_audio(audio: DataFrame, seconds: int = CLIP_SECONDS) -> DataFrame:
    """The first ``min(duration, seconds)`` seconds of each decoded recording.

    An empty recording is a failure: null samples and an error.
    """
    ok = audio.filter(F.col("error").isNull())
    n = F.size("samples")
    keep = F.least(n, F.col("sample_rate") * F.lit(seconds))
    empty = n == 0
    return ok.select(
        "path", "sample_rate",
        (n.cast("double") / F.col("sample_rate")).alias("duration_s"),
        F.when(empty, F.lit(None)).otherwise(F.slice("samples", F.lit(1), keep)).alias("samples"),
        F.when(empty, F.lit("empty recording")).alias("error"),
    )


def segment_audio(clipped: DataFrame, seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Consecutive ``seconds``-long clips ``<stem>_parte_NNN``; the last may be shorter."""
    ok = clipped.filter(F.col("error").isNull() & (F.size("samples") > 0))
    length = F.col("sample_rate") * F.lit(seconds)
    parts = F.sequence(F.lit(0), (F.ceil(F.size("samples") / length) - 1).cast("int"))
    exploded = ok.select("path", "sample_rate", "samples", F.explode(parts).alias("part"))
    return exploded.select(
        "path",
        F.concat(last_dot_stem(base_name("path")), F.lit("_parte_"), F.format_string("%03d", F.col("part"))).alias(
            "clip_name"
        ),
        F.col("part").cast("int").alias("part"),
        "sample_rate",
        F.slice("samples", F.col("part") * length + 1, length).alias("samples"),
    )


def clip_names(probed: DataFrame, clip_seconds: int = CLIP_SECONDS, seconds: int = SEGMENT_SECONDS,
               keep_path: bool = False) -> DataFrame:
    """Names of the clips segmenting would produce, from header information alone; with ``keep_path``, also their paths."""
    ok = probed.filter(F.col("error").isNull() & (F.col("frames") > 0))
    kept = F.least(F.col("frames"), F.col("sample_rate").cast("long") * clip_seconds)
    count = F.ceil(kept / (F.col("sample_rate").cast("long") * seconds)).cast("int")
    parts = ok.select("path", F.explode(F.sequence(F.lit(0), count - 1)).alias("part"))
    return parts.select(
        F.concat(last_dot_stem(base_name("path")), F.lit("_parte_"), F.format_string("%03d", F.col("part"))).alias(
            "clip_name"
        ),
        *(["path"] if keep_path else []),
    ).distinct()


def _beats(samples: np.ndarray | None, rate: int) -> tuple[float | None, np.ndarray]:
    if samples is None or len(samples) == 0:
        raise ValueError("empty recording")
    return track_beats(samples, int(rate))


def track_beats_of(audio: DataFrame) -> DataFrame:
    """Tempo and beat times of each decoded recording with at least one sample."""
    ok = audio.filter(F.col("error").isNull() & (F.size("samples") > 0)).select("path", "samples", "sample_rate")
    return map_each(ok, lambda: _beats, BEATS_SCHEMA).select("path", "bpm", "beat_times")


def beats_from_bytes(media: DataFrame) -> DataFrame:
    """Decode and track in one pass over the bytes; undecodable files keep an error."""

    def decode_and_track(content: bytes | None) -> tuple[float | None, np.ndarray]:
        rate, _, samples = parse_wav(content)
        return _beats(samples, rate)

    return map_each(media.select("path", "content"), lambda: decode_and_track, BEATS_SCHEMA)


def beat_summary(bpm="bpm", beat_times="beat_times") -> dict[str, Column]:
    """Tempo validity, beat count, first ten beats rounded to 2 decimals, and the rest's count."""
    b = F.col(bpm) if isinstance(bpm, str) else bpm
    t = F.col(beat_times) if isinstance(beat_times, str) else beat_times
    n = F.size(t)
    return {
        "bpm_valid": b.isNotNull() & ~F.isnan(b),
        "beats": n.cast("int"),
        "first_beats": F.transform(F.slice(t, 1, 10), lambda x: F.rint(x * 100.0) / 100.0),
        "more": F.greatest(n - 10, F.lit(0)).cast("int"),
    }


def tempo_histogram(beats: DataFrame, width: int = 10) -> DataFrame:
    """Recordings per tempo bin of ``width`` bpm: (bpm_from, bpm_to, recordings).

    A recording without a tempo counts in the bin with null bounds.  Half-
    and double-tempo estimates show up as peaks an octave apart.
    """
    lower = (F.floor(F.col("bpm") / width) * width).cast("int")
    binned = beats.select(F.when(~F.isnan("bpm"), lower).alias("bpm_from"))
    counts = binned.groupBy("bpm_from").agg(F.count(F.lit(1)).alias("recordings"))
    return counts.select("bpm_from", (F.col("bpm_from") + width).alias("bpm_to"), "recordings")


def format_beat_report(filename, bpm="bpm", beat_times="beat_times") -> Column:
    """The text beat report of one recording."""
    name = F.col(filename) if isinstance(filename, str) else filename
    b = F.col(bpm) if isinstance(bpm, str) else bpm
    t = F.col(beat_times) if isinstance(beat_times, str) else beat_times
    bpm_text = F.when(b.isNull() | F.isnan(b), F.lit("N/D")).otherwise(F.format_string("%.2f", b))
    lines = F.array_join(F.transform(t, lambda x: F.format_string("%.4f\n", x)), "")
    return F.concat(
        F.lit("Arquivo: "), name, F.lit("\n"),
        F.lit("BPM Estimado: "), bpm_text, F.lit("\n"),
        F.lit("=" * 30), F.lit("\n"),
        F.lit("Tempos das Batidas (em segundos):"), F.lit("\n"),
        F.coalesce(lines, F.lit("")),
    )


def audio_candidates(media_meta: DataFrame, folder: str = GOOD_MATCH_FOLDER) -> DataFrame:
    """Rows whose ``path`` is an audio file of one folder, with its stem."""
    name = base_name("path")
    return media_meta.filter(
        (F.substring_index("path", "/", 1) == folder) & F.col("path").contains("/") & has_audio_extension(name)
    ).withColumn("stem", last_dot_stem(name))


def done_stems(files: DataFrame, folder: str = REPORT_FOLDER) -> DataFrame:
    """Stems that already have a '.txt' beat report."""
    return files.filter((F.col("folder") == folder) & F.col("filename").endswith(".txt")).select(
        F.expr("substring(filename, 1, char_length(filename) - 4)").alias("stem")
    ).distinct()


def pending_audio(media: DataFrame, files: DataFrame, max_bytes: int | None = None,
                  folder: str = GOOD_MATCH_FOLDER) -> DataFrame:
    """Lowest candidate path of each stem that has no beat report yet: (stem, path).

    Reads only metadata columns of ``media``.
    """
    cands = audio_candidates(media.select("path", "length"), folder)
    if max_bytes is not None:
        cands = cands.filter(F.col("length") <= max_bytes)
    todo = cands.join(done_stems(files), "stem", "left_anti")
    return todo.groupBy("stem").agg(F.min("path").alias("path"))


TRACKED = "stem STRING, path STRING, bpm DOUBLE, beat_times ARRAY<DOUBLE>, report STRING, error STRING"


def track_pending(media: DataFrame, todo: DataFrame) -> DataFrame:
    """(stem, path, bpm, beat_times, report, error) of the recordings in ``todo`` (stem, path).

    The scan of the audio bytes skips other recordings by a filter of fixed
    size, so bytes are never shuffled; only the small results are joined.
    """
    chosen = likely_matches(media.select("path", "content"), "path", todo, "path")
    tracked = beats_from_bytes(chosen).join(todo, "path", "inner")
    report = F.when(F.col("error").isNull(), format_beat_report(base_name("path"), "bpm", "beat_times"))
    return tracked.select("stem", "path", "bpm", "beat_times", report.alias("report"), "error")


def write_beat_reports(beats: DataFrame, folder: str, replace: bool = True) -> None:
    """Write the report of each row of ``beats`` (stem, report) as the text file ``<stem>.txt`` in ``folder``.

    A listing of the folder then marks these stems as done (``done_stems``).
    """
    write_files(beats.select(F.concat("stem", F.lit(".txt")).alias("path"), F.col("report").alias("content")), folder, replace)


def select_good_clips(files: DataFrame, good_queries: DataFrame, folders=CLIP_FOLDERS) -> DataFrame:
    """Clip files of well-matched songs with their working-copy prefix removed."""
    from cadenza.functions.text import file_query_key

    clips = files.filter(F.col("folder").isin(list(folders))).select(
        "folder", "filename",
        file_query_key(F.regexp_replace(last_dot_stem("filename"), r"_parte_\p{Nd}+$", "")).alias("query"),
    )
    keys = good_queries.select("query").distinct()
    kept = clips.join(keys, "query", "left_semi")
    return kept.select("folder", "filename", F.replace(F.col("filename"), F.lit("temp_"), F.lit("")).alias("clip_name"))


def unencoded_clips(clips: DataFrame, latents: DataFrame) -> DataFrame:
    """Clips without a successful latent: reason 'missing' (no row) or 'failed'."""
    status = latents.groupBy("clip_name").agg(
        F.bool_or(F.col("latent").isNotNull() & F.col("error").isNull()).alias("encoded")
    )
    j = clips.select("clip_name").distinct().join(status, "clip_name", "left")
    return j.filter(~F.coalesce(F.col("encoded"), F.lit(False))).select(
        "clip_name", F.when(F.col("encoded").isNull(), F.lit("missing")).otherwise(F.lit("failed")).alias("reason")
    )


LATENT_SCHEMA = T.StructType(
    [
        T.StructField("clip_name", T.StringType()),
        T.StructField("latent", T.ArrayType(T.FloatType())),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("error", T.StringType()),
    ]
)


def default_encoder() -> Callable[[np.ndarray, int], np.ndarray]:
    """Band-energy encoder giving a (64, 4) array per clip."""
    return band_energy_latent


def encode_clips(clips: DataFrame, encoder_factory: Callable[[], Callable] = default_encoder) -> DataFrame:
    """One latent per clip from a caller-supplied encoder; failures become error rows.

    ``encoder_factory`` is called once per task, so a model is loaded once
    and reused for every clip that task encodes.  The encoder maps
    ``(samples, sample_rate)`` to an array; it is stored flat, row-major,
    with its shape.
    """

    def factory() -> Callable[[np.ndarray, int], tuple]:
        encoder = encoder_factory()

        def encode(samples: np.ndarray, sample_rate: int) -> tuple[np.ndarray, list[int]]:
            latent = np.asarray(encoder(samples, int(sample_rate)), dtype=np.float32)
            return latent.ravel(), list(latent.shape)

        return encode

    return map_each(clips.select("clip_name", "samples", "sample_rate"), factory, LATENT_SCHEMA)


def frame_energy_encoder(frames: int = 256, shape: tuple[int, int] = (64, 4)) -> Callable[[], Callable]:
    """An encoder factory: the root mean square of ``frames`` equal parts of a clip, as an array of ``shape``."""

    def encode(samples: np.ndarray, sample_rate: int) -> np.ndarray:
        y = np.asarray(samples, dtype=np.float64)
        if len(y) < frames:
            raise ValueError(f"clip of {len(y)} samples is too short for {frames} frames")
        edges = np.arange(frames + 1) * len(y) // frames
        return np.sqrt(np.add.reduceat(y * y, edges[:-1]) / np.diff(edges)).reshape(shape)

    return lambda: encode


def complete_latents(media: DataFrame, latents: DataFrame, encoder_factory: Callable[[], Callable] = default_encoder) -> DataFrame:
    """(clip_name, source, latent, shape, error) of every clip; only clips without a good latent are encoded.

    ``source`` is ``'kept'``, ``'new'`` or ``'failed'``.  Of clips that share
    a name the one of lowest path counts.  Clips are named from file headers,
    so recordings whose clips are all encoded are not decoded at all.
    """
    named = clip_names(probe_audio(media), keep_path=True).groupBy("clip_name").agg(F.min("path").alias("path"))
    good = latents.filter(F.col("latent").isNotNull() & F.col("error").isNull()).groupBy("clip_name").agg(
        F.min_by(F.struct("latent", "shape"), F.struct("shape", "latent")).alias("known"))
    # Written once, so that the audio is read for its headers once and then only to encode.
    clips = materialize(named.join(good, "clip_name", "left"), run_dir(media.sparkSession, "latent_clips"))
    todo = clips.filter(F.col("known").isNull()).select("path", "clip_name", F.concat_ws("\n", "path", "clip_name").alias("clip"))
    chosen = segment_audio(clip_audio(decode_audio(likely_matches(media, "path", todo, "path"))))
    chosen = chosen.withColumn("clip_name", F.concat_ws("\n", "path", "clip_name"))
    encoded = encode_clips(likely_matches(chosen, "clip_name", todo, "clip"), encoder_factory).withColumnRenamed("clip_name", "clip")
    new = todo.join(encoded, "clip", "left").select(
        "clip_name", F.when(F.col("error").isNull(), "new").otherwise("failed").alias("source"), "latent", "shape", "error")
    kept = clips.filter(F.col("known").isNotNull()).select(
        "clip_name", F.lit("kept").alias("source"), "known.latent", "known.shape", F.lit(None).cast("string").alias("error"))
    return kept.unionByName(new)
