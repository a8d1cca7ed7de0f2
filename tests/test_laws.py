"""Laws the query results obey on the test tables."""

from __future__ import annotations

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from cadenza.functions.text import first_dot_stem, last_dot_stem, song_key
from cadenza.operators import coverage as cov
from cadenza.plans import catalogue, coverage
from cadenza.sources.tables import Tables

TABLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", TABLES)
def test_every_chart_slot_is_missing_or_matched(spark, tables):
    t = Tables(spark, data_root(tables))
    slots = cov.chart_slots(t.chart_entries)
    missing = coverage.coverage_audit(spark, data_root(tables))
    stems = cov.downloaded_stems(t.files)
    matched = slots.join(stems, slots["song_key"] == stems["stem"], "left_semi")
    assert missing.count() + matched.count() == slots.count()
    assert missing.join(matched, list(missing.columns), "inner").count() == 0


@pytest.mark.parametrize("tables", TABLES)
def test_last_dot_audit_is_a_subset_when_cuts_agree(spark, tables):
    root = data_root(tables)
    files = Tables(spark, root).files.filter(F.col("folder") == "downloaded_audios")
    differ = files.filter(first_dot_stem("filename") != last_dot_stem("filename")).count()
    extra = coverage.coverage_audit_last_dot(spark, root).exceptAll(coverage.coverage_audit(spark, root))
    if differ == 0:
        assert extra.count() == 0
    # A row missing under the last-dot cut but not under the first-dot cut has a key that equals
    # some file's first-dot stem.
    keys = extra.select("song_key").distinct()
    firsts = files.select(first_dot_stem("filename").alias("song_key"))
    assert keys.join(firsts, "song_key", "left_anti").count() == 0


@pytest.mark.parametrize("tables", TABLES)
def test_shares_and_counts(spark, tables):
    root = data_root(tables)
    shares = catalogue.band_shares(spark, root).collect()
    assert len(shares) == 3
    if all(r.share is not None for r in shares):
        assert abs(sum(r.share for r in shares) - 1.0) < 1e-12
    c = catalogue.catalogue_ingest_counts(spark, root).first()
    assert c.saved_songs <= c.unique_links - c.failed_links
    report = catalogue.download_report(spark, root)
    assert catalogue.verified_report(spark, root).count() == report.count()


@pytest.mark.parametrize("tables", TABLES)
def test_keys_ignore_space_placement(spark, tables):
    chart = Tables(spark, data_root(tables)).chart_entries.select("song", "artist").distinct()
    squeezed = chart.select(song_key(F.regexp_replace("song", " ", ""), F.regexp_replace("artist", " ", "")).alias("a"),
                            song_key("song", "artist").alias("b"))
    assert squeezed.filter(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
