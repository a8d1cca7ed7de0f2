"""Streaming jobs: after restarts and late files, the result equals the batch query."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from conftest import assert_same_rows, data_root, duck, spark_rows
from cadenza.plans import audio, coverage, streams
from cadenza.sources.tables import  table_path


MEDIA_ARROW = pa.schema([("path", pa.string()), ("modified_at", pa.timestamp("us")), ("length", pa.int64()),
                         ("content", pa.binary())])


def land_parts(table_file: str, landing: str, parts: int, sort_desc: str | None = None) -> list[str]:
    """Split one table into ``parts`` files, newest rows first when ``sort_desc`` names a column."""
    t = pq.read_table(table_file)
    if sort_desc:
        t = t.sort_by([(sort_desc, "descending")])
    bounds = np.linspace(0, t.num_rows, parts + 1).astype(int)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), path + ".pending")
    return paths


def publish(path: str) -> None:
    os.rename(path + ".pending", path)


def test_beat_stream_is_the_first_job_of_a_session():
    script = f"""
from cadenza.plans import streams
from cadenza.session import build_session
assert streams.streaming_beat_extraction(build_session("local[2]"), {data_root("sf0.01")!r}).count()
"""
    subprocess.run([sys.executable, "-c", script], check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})


def test_tables_that_spark_wrote(spark, scratch):
    src = data_root("sf0.01")
    for name in ("files", "media", "chart_entries"):
        spark.read.parquet(table_path(src, name)).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for _ in range(2):
        assert_same_rows(streams.streaming_coverage_audit(spark, scratch), duck(src), coverage.MISSING_PER_YEAR_SQL)
        assert_same_rows(streams.streaming_landed_files_per_day(spark, scratch), duck(src), streams.LANDED_FILES_PER_DAY_SQL)
        assert spark_rows(streams.streaming_beat_extraction(spark, scratch)) == spark_rows(audio.beat_extraction(spark, src))


def test_registered_stream_queries_run(spark):
    root = data_root("odd")
    cols, rows = spark_rows(streams.streaming_landed_files_per_day(spark, root))
    assert cols == ["folder", "day", "files", "bytes"] and rows


def test_replaced_chart_is_read_again(spark, scratch):
    src = data_root("sf0.01")
    chart = pq.read_table(table_path(src, "chart_entries"))
    pq.write_table(pq.read_table(table_path(src, "files")), f"{scratch}/files.parquet")
    for rows in (len(chart) // 2, len(chart)):
        pq.write_table(chart.slice(0, rows), f"{scratch}/chart_entries.parquet")
        spark.catalog.clearCache()
        assert_same_rows(streams.streaming_coverage_audit(spark, scratch), duck(scratch), coverage.MISSING_PER_YEAR_SQL)
