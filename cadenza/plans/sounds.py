"""Jobs that compare charted songs by how they sound, over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import sounds as so
from cadenza.operators.charts import artist_profiles
from cadenza.plans.charts import PROFILES_CTE
from cadenza.sources.csv import write_table_csv
from cadenza.sources.outputs import materialize, run_dir
from cadenza.sources.tables import Tables

# Expected results as DuckDB SQL over views named after the tables; these form all pairs.
_SOUNDS_CTE = PROFILES_CTE + """, sounds AS (
    SELECT song_key, any_value(sound::DOUBLE[]) AS sound FROM song_sounds
    WHERE len(sound) = 64 AND len(list_filter(sound, lambda x: isfinite(x))) = 64 AND list_sum(list_transform(sound, lambda x: abs(x))) > 0
    GROUP BY song_key
)
"""
SOUND_DIVERSITY_SQL = _SOUNDS_CTE + """, songs AS (
    SELECT DISTINCT c.year, coalesce(p.country, 'Unknown') AS origin, c.song, c.artist, s.sound
    FROM chart_entries c JOIN sounds s ON s.song_key = replace(c.song || '-' || c.artist, ' ', '') LEFT JOIN profiles p ON p.artist = c.artist
), pairs AS (
    SELECT a.year, a.origin, avg(list_cosine_similarity(a.sound, b.sound)) AS mean_similarity
    FROM songs a JOIN songs b ON a.year = b.year AND a.origin = b.origin AND (a.song, a.artist) != (b.song, b.artist) GROUP BY ALL
)
SELECT year, origin, count(*) AS songs, any_value(mean_similarity) AS mean_similarity
FROM songs JOIN pairs USING (year, origin) GROUP BY ALL"""
ARRIVAL_EFFECTS_SQL = _SOUNDS_CTE + """, weeks AS (
    SELECT DISTINCT m.market, m.song, m.artist, p.country AS origin, m.chart_date, s.sound
    FROM market_weekly_chart m JOIN profiles p ON p.artist = m.artist AND p.country != 'Unknown'
    JOIN sounds s ON s.song_key = replace(m.song || '-' || m.artist, ' ', '')
), arrivals AS (
    SELECT market, song, artist, origin, min(chart_date) AS arrival, any_value(sound) AS sound
    FROM weeks WHERE origin != market GROUP BY ALL
), natives AS (
    SELECT market, song, artist, any_value(sound) AS sound, list(chart_date) AS dates FROM weeks WHERE origin = market GROUP BY ALL
), pairs AS (
    SELECT a.market, a.song, a.artist, list_cosine_similarity(a.sound, n.sound) >= 0.6 AS alike,
           len(list_filter(n.dates, lambda d: a.arrival - d BETWEEN 1 AND 56)) AS before,
           len(list_filter(n.dates, lambda d: d - a.arrival BETWEEN 1 AND 56)) AS after
    FROM arrivals a JOIN natives n ON a.market = n.market
)
SELECT a.market, a.song, a.artist, a.origin, a.arrival, count(*) FILTER (alike) AS alike_songs,
       coalesce(sum(before) FILTER (alike), 0)::BIGINT AS alike_before, coalesce(sum(after) FILTER (alike), 0)::BIGINT AS alike_after,
       coalesce(sum(before) FILTER (NOT alike), 0)::BIGINT AS unlike_before, coalesce(sum(after) FILTER (NOT alike), 0)::BIGINT AS unlike_after
FROM arrivals a LEFT JOIN pairs p USING (market, song, artist) GROUP BY ALL"""


def similar_songs(spark: SparkSession, root: str) -> DataFrame:
    """Each song's ten nearest by sound, as references for people who write music."""
    return so.similar_songs(Tables(spark, root).song_sounds)


def sound_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Whether popular music has come to sound more alike over the years, for each country of origin."""
    t = Tables(spark, root)
    return so.sound_diversity(t.chart_entries, artist_profiles(t.artist_hits), t.song_sounds)


def arrival_effects(spark: SparkSession, root: str) -> DataFrame:
    """Whether foreign songs change what a market listens to: native songs before and after each arrival."""
    t = Tables(spark, root)
    return so.arrival_effects(t.market_weekly_chart, artist_profiles(t.artist_hits), t.song_sounds)


def run_sound_genres(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write each song's known and predicted genre, the completed chart and the share predicted right under ``out_dir``."""
    t = Tables(spark, root)
    genres = materialize(so.sound_genres(t.chart_entries, t.song_sounds), f"{out_dir}/genres")
    so.fill_genres(t.chart_entries, genres).write.mode("overwrite").parquet(f"{out_dir}/chart")
    right = F.avg(F.coalesce(F.col("known_genre") == F.col("predicted_genre"), F.lit(False)).cast("int"))
    known = genres.filter("known_genre IS NOT NULL")
    write_table_csv(known.agg(F.count(F.lit(1)).alias("known"), right.alias("share_right")), f"{out_dir}/accuracy_csv")
    return genres


def sound_genres(spark: SparkSession, root: str) -> DataFrame:
    """Learn how each genre sounds, predict the genre of every song and complete the chart with it."""
    return run_sound_genres(spark, root, run_dir(spark, "sound_genres"))
