"""Audio jobs over a folder of landed tables: decode, clip, segment, beats, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import base_name, last_dot_stem
from cadenza.operators import audio as au
from cadenza.operators import matching as m
from cadenza.operators.basic import split_rejects
from cadenza.plans.catalogue import scored_table
from cadenza.sources.folders import list_files, scan_media, with_content
from cadenza.sources.outputs import exists, job_dir, materialize, run_dir
from cadenza.sources.tables import Tables


# Expected results as DuckDB SQL for the metadata-only queries, used by the tests.
ADMIT_MEDIA_SQL = r"""
SELECT folder, filename, length FROM files
WHERE regexp_matches(filename, '\.(mp3|wav|ogg|flac)$') AND length <= 52428800"""
PENDING_AUDIO_SQL = r"""
WITH cands AS (
    SELECT path, CASE WHEN regexp_matches(split_part(path, '/', -1), '^\.*[^.].*\.[^.]*$')
                      THEN regexp_extract(split_part(path, '/', -1), '^(\.*[^.].*)\.[^.]*$', 1)
                      ELSE split_part(path, '/', -1) END AS stem
    FROM media
    WHERE split_part(path, '/', 1) = 'musicas_com_boa_similaridade' AND contains(path, '/')
      AND regexp_matches(path, '\.(mp3|wav|ogg|flac)$')
), done AS (
    SELECT DISTINCT substr(filename, 1, length(filename) - 4) AS stem FROM files
    WHERE folder = 'batidas' AND ends_with(filename, '.txt')
)
SELECT stem, min(path) AS path FROM cands WHERE stem NOT IN (SELECT stem FROM done) GROUP BY stem"""


def decode_audio(spark: SparkSession, root: str) -> DataFrame:
    """Mono float samples of each audio file, or an error for unreadable ones."""
    return au.decode_audio(Tables(spark, root).media)


def clip_audio(spark: SparkSession, root: str) -> DataFrame:
    """The first forty seconds of each decoded recording."""
    return au.clip_audio(au.decode_audio(Tables(spark, root).media))


def segment_audio(spark: SparkSession, root: str) -> DataFrame:
    """Ten-second clips of each clipped recording."""
    return au.segment_audio(au.clip_audio(au.decode_audio(Tables(spark, root).media)))


def _tracked(spark: SparkSession, root: str) -> DataFrame:
    """Tempo, beats or error of every audio file."""
    return au.beats_from_bytes(au.audio_rows(Tables(spark, root).media))


def track_beats(spark: SparkSession, root: str) -> DataFrame:
    """Tempo and beat times of each decodable, non-empty recording (decode and track fused)."""
    return _tracked(spark, root).filter(F.col("error").isNull()).select("path", "bpm", "beat_times")


def beat_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Tempo validity, beat count, first ten beats and the rest's count per recording."""
    beats = track_beats(spark, root)
    return beats.select("path", "bpm", "beat_times", *[c.alias(n) for n, c in au.beat_summary().items()])


def tempo_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Decodable recordings per 10-bpm tempo bin; no-tempo recordings in the null bin."""
    return au.tempo_histogram(track_beats(spark, root))


def admit_media(spark: SparkSession, root: str) -> DataFrame:
    """Listed audio files small enough to decode."""
    return au.admit_media(Tables(spark, root).files)


def pending_audio(spark: SparkSession, root: str) -> DataFrame:
    """Good-match audio stems without a beat report, with their lowest path."""
    t = Tables(spark, root)
    return au.pending_audio(t.media, t.files)


def run_beat_extraction(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Track pending recordings of the landed media table; see ``extract_beats``."""
    t = Tables(spark, root)
    return extract_beats(t.media, au.pending_audio(t.media, t.files, au.MAX_MEDIA_BYTES), out_dir)


def extract_beats(media: DataFrame, pending: DataFrame, out_dir: str) -> DataFrame:
    """Track the ``pending`` recordings and keep results, text reports and rejects under ``out_dir``.

    Each recording is decoded once: what an earlier run in the same folder has
    tracked is read from there, unless its length or modification time has
    changed since.  Only new reports are written.  The result covers all
    pending recordings.
    """
    spark = media.sparkSession
    table = f"{out_dir}/tracked"
    schema, keys = f"{au.TRACKED}, version STRING", ["stem", "path", "version"]
    versions = media.select("path", F.concat_ws(" ", F.col("length").cast("string"), F.col("modified_at").cast("string")).alias("version"))
    pending = pending.join(versions.distinct(), "path")
    todo = pending
    if exists(spark, table):
        todo = pending.join(spark.read.schema(schema).parquet(table), keys, "left_anti")
    todo = materialize(todo.select(*keys), f"{out_dir}/todo")
    fresh = materialize(au.track_pending(media, todo.select("stem", "path")).join(todo, ["stem", "path"]), f"{out_dir}/fresh")
    # The reports come first: a run that stops here tracks these recordings again.
    au.write_beat_reports(split_rejects(fresh)[0], f"{out_dir}/{au.REPORT_FOLDER}")
    fresh.write.mode("append").parquet(table)
    tracked = spark.read.schema(schema).parquet(table).join(pending, keys, "left_semi")
    good, rejects = split_rejects(tracked)
    rejects.select("stem", "path", "error").write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return good.select("stem", "path", "bpm", "beat_times", "report")


def beat_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Whole incremental beat job over the good-match folder, written as tables and text reports."""
    return run_beat_extraction(spark, root, job_dir(spark, "beat_extraction", root))


def folder_beats(spark: SparkSession, recordings: str, reports: str, max_bytes: int = au.MAX_MEDIA_BYTES) -> DataFrame:
    """Track the new audio files in the storage folder ``recordings`` and leave a text file for each in ``reports``.

    Run it whenever files have landed.  A recording whose ``<stem>.txt`` is in
    ``reports`` is done, so a run goes on where the last one, whole or stopped,
    ended, and no report is ever changed.  Of files that share a stem the
    lowest name that can be decoded counts.  Files that can't be decoded, or
    are empty, are kept in a table of rejects and tried again only once they
    have changed.  Returns the reports of this run: (stem, path, bpm,
    beat_times, report).
    """
    rejects = f"{job_dir(spark, 'folder_beats', recordings, reports)}/rejects"
    listed = scan_media(spark, [recordings], extensions=au.AUDIO_EXTENSIONS, content=False).filter(F.col("length") <= max_bytes)
    folder, name = F.substring_index("path", "/", 1), base_name("path")
    files = listed.select(folder.alias("folder"), name.alias("filename"), "length", "modified_at", last_dot_stem(name).alias("stem"))
    done = au.done_stems(list_files(spark, reports), folder=reports.rstrip("/").rpartition("/")[2])
    todo = files.join(done, "stem", "left_anti")
    if exists(spark, rejects):
        todo = todo.join(spark.read.parquet(rejects), ["filename", "length", "modified_at"], "left_anti")
    out = run_dir(spark, "folder_beats")
    todo = materialize(todo, f"{out}/todo")
    read = with_content(todo.select("folder", "filename"), recordings.rstrip("/").rpartition("/")[0] or "/")
    beats = au.beats_from_bytes(read.select(F.col("filename").alias("path"), "content"))
    good, bad = split_rejects(materialize(beats.join(todo.withColumnRenamed("filename", "path"), "path"), f"{out}/tracked"))
    first = good.groupBy("stem").agg(F.min_by(F.struct("path", "bpm", "beat_times"), "path").alias("found")).select("stem", "found.*")
    written = first.withColumn("report", au.format_beat_report("path"))
    au.write_beat_reports(written, reports, replace=False)
    bad.select(F.col("path").alias("filename"), "length", "modified_at", "error").write.mode("append").parquet(rejects)
    return written


def select_good_clips(spark: SparkSession, root: str) -> DataFrame:
    """Clip files of songs whose found video matched well."""
    return au.select_good_clips(Tables(spark, root).files, m.good_matches(scored_table(spark, root)))


def unencoded_clips(spark: SparkSession, root: str) -> DataFrame:
    """Clips of the decodable recordings that got no latent, and why."""
    t = Tables(spark, root)
    return au.unencoded_clips(au.clip_names(au.probe_audio(t.media)), t.latents)


def encode_clips(spark: SparkSession, root: str) -> DataFrame:
    """One latent per ten-second clip from the default band-energy encoder."""
    clips = au.segment_audio(au.clip_audio(au.decode_audio(Tables(spark, root).media)))
    return au.encode_clips(clips)


def run_latent_backfill(spark: SparkSession, root: str, out_dir: str, encoder_factory=au.default_encoder) -> DataFrame:
    """Write the completed latent table, and failed clips with their error, under ``out_dir``.

    ``encoder_factory`` is the caller's own: called once per task, it returns
    a function from (samples, sample rate) to an array.
    """
    t = Tables(spark, root)
    latents = materialize(au.complete_latents(t.media, t.latents, encoder_factory), f"{out_dir}/latents")
    latents.filter("source = 'failed'").select("clip_name", "error").write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return latents.select("clip_name", "source", "latent", "shape")


def latent_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Latents of all clips: good ones kept, the others from an encoder of frame energies, written as a table."""
    return run_latent_backfill(spark, root, run_dir(spark, "latent_backfill"), au.frame_energy_encoder())
