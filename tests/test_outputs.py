"""Where jobs write: the configured output folder first, else the checkpoint folder."""

from __future__ import annotations

from cadenza.sources.outputs import OUTPUT_CONF, job_dir, materialize_once, run_dir, shared_dir


def test_output_folder_setting_wins(spark, scratch):
    previous = spark.conf.get(OUTPUT_CONF, None)
    try:
        spark.conf.set(OUTPUT_CONF, scratch)
        a, b = run_dir(spark, "job"), run_dir(spark, "job")
        assert a.startswith(f"{scratch}/job/run-") and a != b
    finally:
        if previous is None:
            spark.conf.unset(OUTPUT_CONF)
        else:
            spark.conf.set(OUTPUT_CONF, previous)
    assert shared_dir(spark).endswith("/cadenza")


def test_materialize_once_reuses_a_complete_write(spark, scratch):
    path = f"{scratch}/t"
    first = materialize_once(spark.range(3), path)
    again = materialize_once(spark.range(5), path)
    assert first.count() == again.count() == 3


def test_incremental_jobs_keep_their_folder(spark):
    assert job_dir(spark, "job", "/a") == job_dir(spark, "job", "/a") != job_dir(spark, "job", "/b")
