"""Streaming jobs over a folder of landed tables.

The listing or media table of the folder is read as a file stream; a
deployment points the same functions in ``cadenza.streaming.jobs`` at its
landing folder.  Each job keeps one output folder, with its checkpoint, per
input folder: a later call goes on where the last one ended.  A job that keeps
a snapshot of another table starts anew once that table's files change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.sources.outputs import job_dir, table_state
from cadenza.sources.tables import Tables
from cadenza.streaming import jobs


# Expected result as DuckDB SQL: the streamed table after the whole stream is consumed.
LANDED_FILES_PER_DAY_SQL = """
SELECT folder, CAST(modified_at AS DATE) AS day, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes
FROM files GROUP BY 1, 2"""


def streaming_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing chart songs per year, kept current while the file listing streams in."""
    files = jobs.read_table_stream(spark, root, "files")
    return jobs.missing_per_year_stream(Tables(spark, root).chart_entries, files,
                                        job_dir(spark, "streaming_coverage_audit", root, table_state(spark, root, "chart_entries")))


def streaming_landed_files_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes landed per folder and day, over the listing read as a stream."""
    files = jobs.read_table_stream(spark, root, "files")
    return jobs.landed_files_per_day_stream(files, job_dir(spark, "streaming_landed_files_per_day", root))


def streaming_beat_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Beat reports of good-match audio files as they land."""
    media = jobs.read_table_stream(spark, root, "media")
    return jobs.beat_extraction_stream(media, Tables(spark, root).files,
                                       job_dir(spark, "streaming_beat_extraction", root, table_state(spark, root, "files")))
