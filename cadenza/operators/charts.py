"""Chart analytics: entries by year, decade, country and genre; top weekly artists.

All counts are over distinct chart rows, since a chart row can land twice.
Grouping uses Spark's partial aggregation, so a dominant artist or country
costs one pre-aggregated row per map task in the shuffle.  Country and genre
values are compared exactly as stored: 'brazil', 'Brazil' and 'rock ' differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import strip_text
from cadenza.operators.basic import salted_join
from cadenza.operators.coverage import top_k

# Genre allow-lists of the two chart studies, as plain lower-case labels.
US_GENRES = ("pop", "folk", "rock", "hip hop", "jazz", "rap")
BRAZIL_GENRES = ("pop", "samba", "rock", "sertanejo", "funk", "rap")
# Decades of the chart study, labelled by their first year.
STUDY_DECADES = tuple(range(1960, 2030, 10))


def decade_of(year) -> F.Column:
    """``year - year mod 10``."""
    y = F.col(year) if isinstance(year, str) else year
    return (y - F.pmod(y, F.lit(10))).cast("int")


def filter_chart(chart: DataFrame, artist=None, country=None, year=None, position=None) -> DataFrame:
    """Rows equal to every given value; a value left as ``None`` does not filter."""
    out = chart
    for name, value in (("artist", artist), ("country", country), ("year", year), ("position", position)):
        if value is not None:
            out = out.filter(F.col(name) == F.lit(value))
    return out


def filter_decade(df: DataFrame, decade: int) -> DataFrame:
    """Rows with ``decade <= year <= decade + 9``."""
    return df.filter(F.col("year").between(decade, decade + 9))


def filter_genres(df: DataFrame, genres: Iterable[str]) -> DataFrame:
    """Rows whose genre is exactly one of ``genres``."""
    return df.filter(F.col("genre").isin(list(genres)))


def chart_rows(chart: DataFrame, *columns: str) -> DataFrame:
    """The distinct chart rows, with only the given columns besides chart, year and position.

    Rows equal in these three are landed copies, so no other column has to be
    read or shuffled to tell rows apart.
    """
    return chart.select("chart", "year", "position", *columns).distinct()


def _count(df: DataFrame, *keys: str, name: str = "entries") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def country_year_counts(chart: DataFrame, country: str) -> DataFrame:
    """Distinct chart rows of one country per year."""
    return _count(chart_rows(filter_chart(chart, country=country), "country"), "year")


def country_decade_series(chart: DataFrame, country: str, decades: Sequence[int] = STUDY_DECADES) -> DataFrame:
    """The one-country yearly series labelled by decade, for the listed decades only."""
    counts = country_year_counts(chart, country).withColumn("decade", decade_of("year"))
    return counts.filter(F.col("decade").isin(list(decades))).select("decade", "year", "entries")


def genre_year_counts(chart: DataFrame, country: str) -> DataFrame:
    """Distinct rows of one country with a genre, per (genre, year)."""
    rows = chart_rows(filter_chart(chart, country=country).filter(F.col("genre").isNotNull()), "genre")
    return _count(rows, "genre", "year")


def genre_totals(chart: DataFrame, country: str, genres: Iterable[str] = US_GENRES) -> DataFrame:
    """Distinct rows of one country per allow-listed genre, over all years."""
    rows = chart_rows(filter_genres(filter_chart(chart, country=country), genres), "genre")
    return _count(rows, "genre")


def genre_decade_totals(
    chart: DataFrame, country: str, genres: Iterable[str] = US_GENRES, decades: Sequence[int] = STUDY_DECADES
) -> DataFrame:
    """Distinct rows of one country per (decade, allow-listed genre)."""
    rows = chart_rows(filter_genres(filter_chart(chart, country=country), genres), "genre")
    rows = rows.withColumn("decade", decade_of("year")).filter(F.col("decade").isin(list(decades)))
    return _count(rows, "decade", "genre")


def genre_trends(chart: DataFrame, country: str, genres: Iterable[str] = BRAZIL_GENRES) -> DataFrame:
    """Per (genre, year) entry series of the allow-listed genres; order by genre, then year to plot."""
    rows = chart_rows(filter_genres(filter_chart(chart, country=country), genres), "genre")
    return _count(rows, "genre", "year")


def decade_chart_rows(chart: DataFrame, decade: int, genres: Iterable[str] = BRAZIL_GENRES) -> DataFrame:
    """Distinct chart rows of one decade with an allow-listed genre."""
    return filter_genres(filter_decade(chart, decade), genres).distinct()


def top_artists(weekly: DataFrame, k: int = 10) -> DataFrame:
    """Artists with the most weekly chart rows (rows with a song, not distinct songs)."""
    counts = (
        weekly.filter(F.col("artist").isNotNull()).select("chart", "chart_date", "rank", "artist", "song").distinct()
        .groupBy("artist")
        .agg(F.count("song").alias("rows"))
    )
    return top_k(counts, [F.desc("rows"), F.asc("artist")], k).select("rank", "artist", "rows")


def top_weeks_on_board(weekly: DataFrame, k: int = 10) -> DataFrame:
    """The most frequent weeks-on-board values, by weekly rows with a song."""
    counts = (
        weekly.filter(F.col("weeks_on_board").isNotNull())
        .select("chart", "chart_date", "rank", "weeks_on_board", "song").distinct()
        .groupBy("weeks_on_board")
        .agg(F.count("song").alias("rows"))
    )
    return top_k(counts, [F.desc("rows"), F.asc("weeks_on_board")], k).select("rank", "weeks_on_board", "rows")


def best_artist_hits(artist_hits: DataFrame) -> DataFrame:
    """The lowest-rank lookup answer per artist: (artist, area, first_tag)."""
    best = F.min_by(F.struct("area", "tags"), "rank")
    return (
        artist_hits.groupBy("artist")
        .agg(best.alias("hit"))
        .select("artist", F.col("hit.area").alias("area"), F.try_element_at(F.col("hit.tags"), F.lit(1)).alias("tag"))
    )


def enrich_artists(chart: DataFrame, artist_hits: DataFrame) -> DataFrame:
    """Replace each distinct chart row's country and genre from its artist's best lookup hit.

    country is the hit's area and genre its first tag; either is 'Unknown'
    when the artist is null, has no hit, or the value is missing.  Values that
    are not really countries or genres pass through unchanged.
    """
    hits = best_artist_hits(artist_hits)
    rows = chart.distinct().drop("country", "genre")
    # One artist may hold a large share of the chart; salting spreads its rows over many tasks.
    joined = salted_join(rows, hits, "artist", "left", hot_from=chart.select("artist"))
    return joined.select(
        "chart", "year", "position", "song", "artist",
        F.coalesce(F.col("area"), F.lit("Unknown")).alias("country"),
        F.coalesce(F.col("tag"), F.lit("Unknown")).alias("genre"),
    )


def artist_lookup_gaps(chart: DataFrame, artist_hits: DataFrame) -> DataFrame:
    """Chart artists with no lookup answer, with their number of distinct chart rows."""
    counts = (
        chart_rows(chart.filter(F.col("artist").isNotNull()), "artist").groupBy("artist").agg(F.count(F.lit(1)).alias("rows"))
    )
    answered = artist_hits.select("artist").distinct()
    return counts.join(answered, "artist", "left_anti")


def approx_distinct_songs_per_year(chart: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct song keys per year with a HyperLogLog++ sketch.

    The sketch is merged across partitions, so the cost is one small state
    per (task, year) regardless of how many songs chart.
    """
    from cadenza.functions.text import song_key

    keyed = chart.filter(F.col("song").isNotNull() & F.col("artist").isNotNull()).select(
        "year", song_key("song", "artist", "propagate").alias("song_key")
    )
    return keyed.groupBy("year").agg(F.approx_count_distinct("song_key", rsd).alias("songs"))


def country_share_by_decade(chart: DataFrame) -> DataFrame:
    """Per decade, each origin country's distinct chart rows and share of the decade's rows.

    Rows without a country count in the decade total but get no row of
    their own.  The decade totals are a second aggregate of at most one row
    per decade joined back, not a window over the table.
    """
    rows = chart_rows(chart, "country").withColumn("decade", decade_of("year"))
    totals = rows.groupBy("decade").agg(F.count(F.lit(1)).alias("decade_rows"))
    per = rows.filter(F.col("country").isNotNull()).groupBy("decade", "country").agg(
        F.count(F.lit(1)).alias("entries")
    )
    return per.join(totals, "decade").select(
        "decade", "country", "entries", (F.col("entries") / F.col("decade_rows")).alias("share")
    )


def genre_share_by_decade(chart: DataFrame, country: str) -> DataFrame:
    """Per decade, each genre's share of one country's distinct chart rows with a genre."""
    rows = chart_rows(filter_chart(chart, country=country).filter(F.col("genre").isNotNull()), "genre")
    rows = rows.withColumn("decade", decade_of("year"))
    totals = rows.groupBy("decade").agg(F.count(F.lit(1)).alias("decade_rows"))
    per = rows.groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("entries"))
    return per.join(totals, "decade").select(
        "decade", "genre", "entries", (F.col("entries") / F.col("decade_rows")).alias("share")
    )


# Spellings that an artist lookup's area and tags are matched with, without regard to case.
COUNTRIES = ("Brazil", "United States", "United Kingdom", "Portugal", "Argentina", "Colombia", "Puerto Rico", "Canada",
             "Angola", "Sweden", "Mexico", "Jamaica", "France", "Germany", "Australia")
PLACES = {"Brasil": "Brazil", "Rio de Janeiro": "Brazil", "São Paulo": "Brazil", "Minas Gerais": "Brazil",
          "Bahia": "Brazil", "Nashville": "United States"}
GENRES = ("pop", "folk", "rock", "hip hop", "jazz", "rap", "samba", "sertanejo", "funk")


def artist_profiles(artist_hits: DataFrame, countries: Iterable[str] = COUNTRIES, places: dict[str, str] = PLACES,
                    genres: Iterable[str] = GENRES) -> DataFrame:
    """One usable country and genre per looked-up artist, with the raw ``area`` and ``tags`` of the best hit.

    The country is the listed one that the area names, or in which the listed
    place lies; the genre is the first tag that is a listed one.  Case and
    white space around a value don't count.  What matches nothing is 'Unknown'.
    """
    def known(values: dict[str, str]) -> F.Column:
        return F.create_map(*(F.lit(x) for name, value in values.items() for x in (name.lower(), value)))

    def plain(text) -> F.Column:
        return F.lower(strip_text(text))

    areas = known({**{name: name for name in countries}, **places})
    labels = known({name: name for name in genres})
    best = artist_hits.groupBy("artist").agg(F.min_by(F.struct("area", "tags"), "rank").alias("hit")).select("artist", "hit.*")
    found = F.filter(F.transform("tags", lambda tag: F.try_element_at(labels, plain(tag))), lambda genre: genre.isNotNull())
    return best.select(
        "artist", F.coalesce(F.try_element_at(areas, plain("area")), F.lit("Unknown")).alias("country"),
        F.coalesce(F.get(found, F.lit(0)), F.lit("Unknown")).alias("genre"), "area", "tags",
    )


def weekly_runs(weekly: DataFrame) -> DataFrame:
    """Each unbroken run of weeks that a song spent on a weekly chart, with its best rank.

    A song is a chart, song and artist, all not null.  Its weeks, numbered in
    order for each weekday, keep the same distance to their dates for as long
    as none is missing, which names the run.
    """
    songs = ["chart", "song", "artist"]
    weeks = weekly.dropna(subset=["song", "artist"]).groupBy(*songs, "chart_date").agg(F.min("rank").alias("rank"))
    number = F.row_number().over(Window.partitionBy(*songs, F.weekday("chart_date")).orderBy("chart_date"))
    numbered = weeks.withColumn("run", F.date_sub("chart_date", 7 * number))
    return numbered.groupBy(*songs, "run").agg(
        F.min("chart_date").alias("first_week"), F.max("chart_date").alias("last_week"),
        F.min("rank").alias("peak_rank"), F.count(F.lit(1)).alias("weeks"),
    ).drop("run")


def market_debut_lags(market_weekly: DataFrame) -> DataFrame:
    """For each ordered pair of markets: the songs that charted first in one, and by how many weeks on average.

    A song's debuts are gathered first, at most one per market, so pairs are
    formed within one short list per song.
    """
    debuts = market_weekly.dropna(subset=["song", "artist", "market"]).groupBy("song", "artist", "market").agg(F.min("chart_date").alias("debut"))
    songs = debuts.groupBy("song", "artist").agg(F.collect_list(F.struct("market", "debut")).alias("debuts"))
    first = songs.select("debuts", F.explode("debuts").alias("a"))
    pairs = first.select("a", F.explode("debuts").alias("b")).filter(F.col("a.debut") < F.col("b.debut"))
    return pairs.groupBy(F.col("a.market").alias("leader"), F.col("b.market").alias("follower")).agg(
        F.count(F.lit(1)).alias("songs"), (F.avg(F.date_diff("b.debut", "a.debut")) / 7).alias("mean_lag_weeks"))


def genre_exports(market_weekly: DataFrame, profiles: DataFrame) -> DataFrame:
    """Songs on each market's weekly charts by artists of another known country, per genre, with their share."""
    songs = market_weekly.dropna(subset=["song", "artist"]).select("market", "song", "artist").distinct()
    known = profiles.filter(F.col("country") != "Unknown").select("artist", F.col("country").alias("origin"), "genre")
    foreign = salted_join(songs, known, "artist", "inner").filter(F.col("origin") != F.col("market"))
    counts = foreign.groupBy("origin", "market", "genre").agg(F.count(F.lit(1)).alias("songs"))
    total = F.sum("songs").over(Window.partitionBy("origin", "market"))
    return counts.withColumn("share", F.col("songs") / total)


def foreign_influence(market_weekly: DataFrame, profiles: DataFrame) -> DataFrame:
    """Chart places of each market and year by the country their artist comes from, with their share of all places.

    Places are counted per artist first, so one row per artist, market and
    year meets the profiles.
    """
    places = market_weekly.select("market", "chart", "chart_date", "rank", "artist").distinct()
    per_artist = places.groupBy("market", F.year("chart_date").alias("year"), "artist").agg(F.count(F.lit(1)).alias("n"))
    origins = per_artist.join(profiles.select("artist", "country"), "artist", "left")
    counts = origins.groupBy("market", "year", F.coalesce("country", F.lit("Unknown")).alias("origin")).agg(F.sum("n").alias("places"))
    return counts.withColumn("share", F.col("places") / F.sum("places").over(Window.partitionBy("market", "year")))


def year_end_charts(weekly: DataFrame, profiles: DataFrame, size: int = 100) -> DataFrame:
    """Yearly charts from weekly ones: a song earns more points the higher it stands, for each date it charts on.

    Rank 1 earns ``size`` points and rank ``size`` one.  Songs with equal
    points are ordered by their best rank, then by song and artist.
    """
    songs = ["chart", "song", "artist"]
    ranked = weekly.dropna(subset=["song", "artist"]).filter(F.col("rank").between(1, size))
    dates = ranked.groupBy(*songs, "chart_date").agg(F.min("rank").alias("rank"))
    years = dates.groupBy(*songs, F.year("chart_date").alias("year")).agg(
        F.sum(size + 1 - F.col("rank")).alias("points"), F.min("rank").alias("best"))
    order = Window.partitionBy("chart", "year").orderBy(F.desc("points"), "best", "song", "artist")
    placed = years.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= size)
    known = salted_join(placed, profiles.select("artist", "country", "genre"), "artist", "left")
    return known.select("chart", "year", "position", "song", "artist", F.coalesce("country", F.lit("Unknown")).alias("country"),
                        F.coalesce("genre", F.lit("Unknown")).alias("genre"), "points")
