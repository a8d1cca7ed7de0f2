"""Each query equals the SQL that states its result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_root, duck, duck_rows

from cadenza.plans import audio, catalogue, charts, coverage, sounds, streams

CASES = {
    "coverage_audit": (coverage.coverage_audit, coverage.COVERAGE_AUDIT_SQL),
    "missing_per_year": (coverage.missing_per_year, coverage.MISSING_PER_YEAR_SQL),
    "missing_per_position": (coverage.missing_per_position, coverage.MISSING_PER_POSITION_SQL),
    "coverage_audit_last_dot": (coverage.coverage_audit_last_dot, coverage.COVERAGE_AUDIT_LAST_DOT_SQL),
    "missing_by_country_genre": (coverage.missing_by_country_genre, coverage.MISSING_BY_COUNTRY_GENRE_SQL),
    "chart_song_keys": (coverage.chart_song_keys, coverage.CHART_SONG_KEYS_SQL),
    "file_name_parts": (coverage.file_name_parts, coverage.FILE_NAME_PARTS_SQL),
    "matched_downloads": (coverage.matched_downloads, coverage.MATCHED_DOWNLOADS_SQL),
    "matched_per_year": (coverage.matched_per_year, coverage.MATCHED_PER_YEAR_SQL),
    "least_covered_years": (coverage.least_covered_years, coverage.LEAST_COVERED_YEARS_SQL),
    "years_without_match": (coverage.years_without_match, coverage.YEARS_WITHOUT_MATCH_SQL),
    "earliest_matched_year_rows": (coverage.earliest_matched_year_rows, coverage.EARLIEST_MATCHED_YEAR_ROWS_SQL),
    "coverage_rate_by_year": (coverage.coverage_rate_by_year, coverage.COVERAGE_RATE_BY_YEAR_SQL),
    "coverage_by_decade": (coverage.coverage_by_decade, coverage.COVERAGE_BY_DECADE_SQL),
    "year_country_max": (coverage.year_country_max, coverage.YEAR_COUNTRY_MAX_SQL),
    "duplicate_chart_rows": (coverage.duplicate_chart_rows, coverage.DUPLICATE_CHART_ROWS_SQL),
    "orphan_downloads": (coverage.orphan_downloads, coverage.ORPHAN_DOWNLOADS_SQL),
    "artists_most_missing": (coverage.artists_most_missing, coverage.ARTISTS_MOST_MISSING_SQL),
    "retry_candidates": (coverage.retry_candidates, coverage.RETRY_CANDIDATES_SQL),
    "chart_download_report": (coverage.chart_download_report, coverage.CHART_DOWNLOAD_REPORT_SQL),
    "country_year_counts": (charts.country_year_counts, charts.COUNTRY_YEAR_COUNTS_SQL),
    "country_decade_series": (charts.country_decade_series, charts.COUNTRY_DECADE_SQL),
    "genre_year_counts": (charts.genre_year_counts, charts.GENRE_YEAR_COUNTS_SQL),
    "genre_totals": (charts.genre_totals, charts.GENRE_TOTALS_SQL),
    "genre_decade_totals": (charts.genre_decade_totals, charts.GENRE_DECADE_TOTALS_SQL),
    "genre_trends": (charts.genre_trends, charts.GENRE_TRENDS_SQL),
    "top_weekly_artists": (charts.top_weekly_artists, charts.TOP_WEEKLY_ARTISTS_SQL),
    "top_weeks_on_board": (charts.top_weeks_on_board, charts.TOP_WEEKS_ON_BOARD_SQL),
    "chart_rows_filter": (charts.chart_rows_filter, charts.CHART_ROWS_FILTER_SQL),
    "decade_chart_rows": (charts.decade_chart_rows, charts.DECADE_CHART_ROWS_SQL),
    "artist_enrichment": (charts.artist_enrichment, charts.ARTIST_ENRICHMENT_SQL),
    "artist_lookup_gaps": (charts.artist_lookup_gaps, charts.ARTIST_LOOKUP_GAPS_SQL),
    "enriched_country_year_counts": (charts.enriched_country_year_counts, charts.ENRICHED_COUNTRY_YEAR_COUNTS_SQL),
    "country_share_by_decade": (charts.country_share_by_decade, charts.COUNTRY_SHARE_BY_DECADE_SQL),
    "genre_share_by_decade": (charts.genre_share_by_decade, charts.GENRE_SHARE_BY_DECADE_SQL),
    "artist_profiles": (charts.artist_profiles, charts.ARTIST_PROFILES_SQL),
    "weekly_chart_runs": (charts.weekly_chart_runs, charts.WEEKLY_CHART_RUNS_SQL),
    "market_debut_lags": (charts.market_debut_lags, charts.MARKET_DEBUT_LAGS_SQL),
    "genre_exports": (charts.genre_exports, charts.GENRE_EXPORTS_SQL),
    "foreign_influence": (charts.foreign_influence, charts.FOREIGN_INFLUENCE_SQL),
    "year_end_charts": (charts.year_end_charts, charts.YEAR_END_CHARTS_SQL),
    "sound_diversity": (sounds.sound_diversity, sounds.SOUND_DIVERSITY_SQL),
    "arrival_effects": (sounds.arrival_effects, sounds.ARRIVAL_EFFECTS_SQL),
    "missing_retry_report": (coverage.missing_retry_report, coverage.MISSING_RETRY_REPORT_SQL),
    "duplicate_file_plan": (catalogue.duplicate_file_plan, catalogue.DUPLICATE_FILE_PLAN_SQL),
    "clean_video_titles": (catalogue.clean_video_titles, catalogue.CLEAN_VIDEO_TITLES_SQL),
    "admit_media": (audio.admit_media, audio.ADMIT_MEDIA_SQL),
    "pending_audio": (audio.pending_audio, audio.PENDING_AUDIO_SQL),
    "streaming_coverage_audit": (streams.streaming_coverage_audit, coverage.MISSING_PER_YEAR_SQL),
    "streaming_landed_files_per_day": (streams.streaming_landed_files_per_day, streams.LANDED_FILES_PER_DAY_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_its_sql(spark, name, tables):
    query, sql = CASES[name]
    root = data_root(tables)
    assert_same_rows(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_songs_within_five_percent(spark, tables):
    root = data_root(tables)
    approx = {r.year: r.songs for r in charts.approx_distinct_songs_per_year(spark, root).collect()}
    _, exact = duck_rows(duck(root), charts.DISTINCT_SONGS_PER_YEAR_SQL)
    exact = {year: songs for (year, songs) in exact}
    assert approx.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n, (year, approx[year], n)
