"""How songs sound: neighbours by sound, genres learned from sound, and comparisons of charts by it.

A sound is a vector of 64 numbers per song, made by an audio encoder.  Sounds
that are null, of another length or not finite are left out.  Where songs are
compared with each other, it is by cosine similarity, in blocks of bounded
size inside tasks; pairs of songs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cadenza.functions.text import song_key, strip_text
from cadenza.operators.basic import salted_join
from cadenza.sources.outputs import materialize, run_dir

SIZE = 64


def valid_sounds(song_sounds: DataFrame) -> DataFrame:
    """(song_key, sound) of the songs with a usable sound, each once."""
    finite = F.forall("sound", lambda x: F.abs(x) < F.lit(float("inf")))
    rows = song_sounds.filter((F.size("sound") == SIZE) & finite & F.col("song_key").isNotNull())
    return rows.groupBy("song_key").agg(F.min("sound").cast("array<double>").alias("sound"))


def with_lengths(song_sounds: DataFrame) -> DataFrame:
    """(song_key, sound, length) of the usable sounds; silent ones are left out."""
    length = F.sqrt(F.aggregate("sound", F.lit(0.0), lambda total, x: total + x * x))
    return valid_sounds(song_sounds).withColumn("length", length).filter("length > 0")


def directions(song_sounds: DataFrame) -> DataFrame:
    """(song_key, sound) with sounds scaled to length 1, so that cosine similarity is a plain product; silent ones are left out."""
    return with_lengths(song_sounds).select("song_key", F.transform("sound", lambda x: x / F.col("length")).alias("sound"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row per sound of an Arrow column without nulls."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.zeros(0), *(chunk.flatten().to_numpy(zero_copy_only=False) for chunk in chunks)]).reshape(-1, SIZE)


def scaled(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """One row per sound of columns (sound, length), scaled to length 1."""
    return matrix(rows.column("sound")) / rows.column("length").to_numpy()[:, None]


def sums(name: str) -> list[Column]:
    """The sum of each entry of a sound, as one aggregate per entry, so tasks add up before the shuffle."""
    return [F.sum(F.get(name, F.lit(i))).alias(f"s{i}") for i in range(SIZE)]


def similar_songs(song_sounds: DataFrame, places: int = 10, cell_size: int = 4000, probes: int = 8) -> DataFrame:
    """Each song's ``places`` nearest others by sound, with their similarity.

    Songs are dealt into cells around some of them, chosen by a hash of their
    key, about one for every ``cell_size`` songs.  Each song looks for
    neighbours in the ``probes`` cells nearest to it, so below
    ``probes * cell_size`` songs the result is exact, and above it a nearer
    song may be missed.  Of songs with equal sounds, the first ``places + 1``
    are enough as neighbours of all.  Cells that would hold fewer are given
    up, so every song finds as many neighbours as there are.

    Sounds move between tasks as they were given, next to their length, since
    scaled ones would take twice the room.
    """
    folder = run_dir(song_sounds.sparkSession, "similar_songs")
    given = song_sounds.schema["sound"].dataType
    songs = materialize(with_lengths(song_sounds).withColumn("sound", F.col("sound").cast(given)), f"{folder}/songs")
    copies = F.row_number().over(Window.partitionBy("sound").orderBy("song_key"))
    members = materialize(songs.withColumn("copy", copies).filter(F.col("copy") <= places + 1).drop("copy"), f"{folder}/members")
    wanted = -(-members.count() // cell_size)
    # At most 65,536 centres (32 MB) are sent to tasks; beyond that, cells grow.
    centres = scaled(members.orderBy(F.xxhash64("song_key"), "song_key").limit(min(wanted, 1 << 16)).select("sound", "length").toArrow())

    def with_cells(rows: DataFrame, centres: np.ndarray, count: int) -> DataFrame:
        """``rows`` with the ``count`` cells nearest to them as ``cells``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 512):
                    part = batch.slice(start, 512)
                    near = np.argsort(-(scaled(part) @ centres.T), axis=1, kind="stable")[:, :count]
                    cells = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1], near.ravel().astype(np.int32))
                    yield pa.RecordBatch.from_arrays([*part.columns, cells], names=[*part.schema.names, "cells"])

        return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("cells", ArrayType(IntegerType()))]))

    def in_cells(rows: DataFrame) -> DataFrame:
        """``rows`` once for each of their cells."""
        return rows.withColumn("cell", F.explode("cells")).drop("cells")

    while len(centres) > 1:
        held = {row.cell: row["count"] for row in in_cells(with_cells(members, centres, 1)).groupBy("cell").count().collect()}
        full = [cell for cell in range(len(centres)) if held.get(cell, 0) > places]
        if len(full) == len(centres):
            break
        centres = centres[full]

    # A cell that many songs search is searched in several tasks.
    queries = in_cells(materialize(with_cells(songs, centres, probes), f"{folder}/queries"))
    parts = F.broadcast(queries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (8 * cell_size)).cast("int").alias("parts")))
    dealt = queries.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("song_key"), F.col("parts")).cast("int")).drop("parts")
    repeated = in_cells(with_cells(members, centres, 1)).join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def nearest(asking: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("song_key")
        keys, there = members["song_key"].to_pylist(), scaled(members)
        at = {key: i for i, key in enumerate(keys)}
        songs, sounds = asking["song_key"].to_pylist(), scaled(asking)
        out = [[], [], []]
        for start in range(0, len(songs), 512):
            block = songs[start:start + 512]
            alike = sounds[start:start + 512] @ there.T
            own = [(i, at[key]) for i, key in enumerate(block) if key in at]
            if own:
                alike[tuple(np.array(own).T)] = -np.inf
            best = np.argpartition(-alike, min(places, len(keys)) - 1, axis=1)[:, :places]
            value = np.take_along_axis(alike, best, 1)
            row, column = np.nonzero(value > -np.inf)
            out[0] += [block[i] for i in row]
            out[1] += [keys[i] for i in best[row, column]]
            out[2] += value[row, column].tolist()
        return pa.table([pa.array(out[0], pa.string()), pa.array(out[1], pa.string()), pa.array(out[2], pa.float64())],
                        names=["song_key", "neighbour_key", "similarity"])

    grouped = [side.groupBy("cell", "part") for side in (dealt, repeated)]
    found = grouped[0].cogroup(grouped[1]).applyInArrow(nearest, "song_key string, neighbour_key string, similarity double")
    place = F.row_number().over(Window.partitionBy("song_key").orderBy(F.desc("similarity"), "neighbour_key"))
    return found.withColumn("place", place).filter(F.col("place") <= places).select("song_key", "neighbour_key", "place", "similarity")


def sound_diversity(chart: DataFrame, profiles: DataFrame, song_sounds: DataFrame) -> DataFrame:
    """How alike the songs of each year and country of origin sound: the mean similarity over all pairs of them.

    The sum over all pairs follows from the length of the summed sounds, so
    no pairs are formed.  Songs are (song, artist) pairs, once a year each.
    """
    songs = chart.dropna(subset=["song", "artist"]).select("year", "song", "artist").distinct()
    origins = profiles.select("artist", F.col("country").alias("origin"))
    keyed = salted_join(songs, origins, "artist", "left").select(
        "year", F.coalesce("origin", F.lit("Unknown")).alias("origin"), song_key("song", "artist").alias("song_key"))
    groups = keyed.join(directions(song_sounds), "song_key").groupBy("year", "origin").agg(F.count(F.lit(1)).alias("songs"), *sums("sound"))
    n, length = F.col("songs"), sum((F.col(f"s{i}") * F.col(f"s{i}") for i in range(SIZE)), F.lit(0.0))
    mean = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (length - n) / (n * (n - 1))))
    return groups.filter(n > 1).select("year", "origin", "songs", mean.alias("mean_similarity"))


def known_genre(genre: str) -> Column:
    """A chart row's genre in lower case without outer white space; null for none."""
    plain = F.lower(strip_text(genre))
    return F.when(~plain.isin("", "unknown"), plain)


def sound_genres(chart: DataFrame, song_sounds: DataFrame, most: int = 1000) -> DataFrame:
    """The known genre of each charted song that has a sound, and the one predicted from how it sounds.

    The prediction is the genre whose mean sound is nearest.  A song is taken
    out of the mean of its own genre first, so what is known about it has no
    effect.  Only the ``most`` most frequent genres are learned.
    """
    rows = chart.dropna(subset=["song", "artist"]).select(
        "chart", "year", "position", song_key("song", "artist").alias("song_key"), known_genre("genre").alias("genre")).distinct()
    counts = rows.groupBy("song_key", "genre").agg(F.count(F.lit(1)).alias("n"))
    ordered = F.struct(F.col("genre").isNull(), -F.col("n"), "genre")
    genres = counts.groupBy("song_key").agg(F.min_by("genre", ordered).alias("known_genre"))
    songs = materialize(genres.join(valid_sounds(song_sounds), "song_key"), f"{run_dir(chart.sparkSession, 'sound_genres')}/songs")
    learned = songs.filter("known_genre IS NOT NULL").groupBy("known_genre").agg(F.count(F.lit(1)).alias("n"), *sums("sound"))
    model = learned.orderBy(F.desc("n"), "known_genre").limit(most).collect()
    names = [row.known_genre for row in model]
    held = np.array([row.n for row in model], float)
    total = np.array([row[2:] for row in model], float).reshape(-1, SIZE)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {name: i for i, name in enumerate(names)}
        for batch in batches:
            known, out = batch.column("known_genre").to_pylist(), []
            for genre, sound in zip(known, matrix(batch.column("sound"))):
                n, means = held, total
                if genre in places:
                    n, means = held.copy(), total.copy()
                    n[places[genre]] -= 1
                    means[places[genre]] -= sound
                far = np.where(n > 0, ((means / np.maximum(n, 1)[:, None] - sound) ** 2).sum(1), np.inf)
                out.append(names[far.argmin()] if (n > 0).any() else None)
            yield pa.RecordBatch.from_arrays([batch.column("song_key"), batch.column("known_genre"), pa.array(out, pa.string())],
                                             names=["song_key", "known_genre", "predicted_genre"])

    return songs.mapInArrow(predict, "song_key string, known_genre string, predicted_genre string")


def fill_genres(chart: DataFrame, genres: DataFrame) -> DataFrame:
    """The distinct chart rows, with a missing genre taken from ``genres``, and whether it was predicted."""
    guessed = genres.select("song_key", F.coalesce("known_genre", "predicted_genre").alias("guess"))
    rows = chart.distinct().withColumn("song_key", song_key("song", "artist", "propagate"))
    missing = known_genre("genre").isNull() & F.col("guess").isNotNull()
    return salted_join(rows, guessed, "song_key", "left").select(
        *(c for c in chart.columns if c != "genre"), F.when(missing, F.col("guess")).otherwise(F.col("genre")).alias("genre"),
        missing.alias("predicted"))


def arrival_effects(market_weekly: DataFrame, profiles: DataFrame, song_sounds: DataFrame, least: float = 0.6,
                    days: int = 56, block: int = 2000) -> DataFrame:
    """How the native songs of a market fared before and after each foreign song arrived there, by whether they sound alike.

    One row per market and foreign song.  Native songs whose sound has a
    cosine similarity of ``least`` or more are alike.  Each counts once for
    every date it charts on, from 1 to ``days`` days before and after the
    arrival.  Foreign and native songs of a market are compared in blocks of
    about ``block`` songs a side, and only counts leave a block.
    """
    weeks = market_weekly.dropna(subset=["song", "artist"]).groupBy("market", "song", "artist").agg(
        F.sort_array(F.collect_set(F.unix_date("chart_date"))).alias("dates"))
    origins = profiles.filter("country != 'Unknown'").select("artist", F.col("country").alias("origin"))
    placed = salted_join(weeks, origins, "artist").withColumn("song_key", song_key("song", "artist"))
    songs = materialize(placed.join(directions(song_sounds), "song_key").drop("song_key"), f"{run_dir(market_weekly.sparkSession, 'arrival_effects')}/songs")
    native, foreign = songs.filter("origin = market"), songs.filter("origin != market")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("market").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))

    sizes = blocks(foreign, "fs").join(blocks(native, "ns"), "market")
    at = F.xxhash64("song", "artist")
    arrived = foreign.join(sizes, "market").select(
        "market", "song", "artist", F.get("dates", F.lit(0)).alias("arrival"), "sound",
        F.pmod(at, F.col("fs")).cast("int").alias("f"), F.explode(F.sequence(F.lit(0), F.col("ns") - 1)).alias("n"))
    there = native.join(sizes, "market").select(
        F.col("market").alias("market"), "dates", F.col("sound").alias("sound"),  # own columns, apart from those of ``arrived``
        F.explode(F.sequence(F.lit(0), F.col("fs") - 1)).alias("f"), F.pmod(at, F.col("ns")).cast("int").alias("n"))
    names = ["alike_songs", "alike_before", "alike_after", "unlike_before", "unlike_after"]

    def count(foreign: pa.Table, native: pa.Table) -> pa.Table:
        alike = matrix(foreign["sound"]) @ matrix(native["sound"]).T >= least
        song = np.repeat(np.arange(native.num_rows), [len(dates) for dates in native["dates"].to_pylist()])
        date = np.array([d for dates in native["dates"].to_pylist() for d in dates], np.int64)
        arrival = foreign["arrival"].to_numpy()
        out = np.zeros((5, foreign.num_rows), np.int64)
        out[0] = alike.sum(1)
        for day in np.unique(arrival):
            rows = np.flatnonzero(arrival == day)
            for i, near in enumerate(((date >= day - days) & (date < day), (date > day) & (date <= day + days)), 1):
                charted = np.bincount(song[near], minlength=native.num_rows)
                out[i, rows] = alike[rows] @ charted
                out[i + 2, rows] = charted.sum() - out[i, rows]
        return pa.table([foreign["market"], foreign["song"], foreign["artist"], *map(pa.array, out)], names=["market", "song", "artist", *names])

    keys = ["market", "f", "n"]
    counted = arrived.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(
        count, "market string, song string, artist string, " + ", ".join(f"{name} long" for name in names))
    total = counted.groupBy("market", "song", "artist").agg(*(F.sum(name).alias(name) for name in names))
    # A market without native songs has no block, but its arrivals still count.
    rows = foreign.select("market", "song", "artist", "origin", F.date_from_unix_date(F.get("dates", F.lit(0))).alias("arrival"))
    return rows.join(total, ["market", "song", "artist"], "left").select(
        *rows.columns, *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in names))
