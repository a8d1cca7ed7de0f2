"""Small operators, folder sources and the alternative rules, on rows built here.

Chart rows, file names and titles below are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from cadenza.operators import audio as au
from cadenza.operators import basic, charts
from cadenza.operators import coverage as cov
from cadenza.sources.csv import read_table_csv, write_table_csv
from cadenza.sources.folders import list_files, list_tree, scan_media, with_content, write_files
from cadenza.sources.tables import CHART_ENTRIES, FILES

T0 = datetime(2024, 1, 1)


def chart(spark, rows):
    return spark.createDataFrame(rows, CHART_ENTRIES)


def test_year_country_max_modes(spark):
    rows = [("c", 2000, i, f"s{i}", "a", "Brazil", "pop") for i in range(60)]
    rows += [("c", 2000, 100 + i, f"t{i}", "b", "United States", "pop") for i in range(30)]
    df = chart(spark, rows + rows[:5])
    col = cov.year_country_max(df, "columnwise").first()
    arg = cov.year_country_max(df, "argmax").first()
    assert (col.country, col.entries) == ("United States", 60)
    assert (arg.country, arg.entries) == ("Brazil", 60)


def test_missing_song_in_two_years_gives_two_rows(spark):
    df = chart(spark, [("c", 1990, 1, "Blue Moon", "Ana", "Brazil", "pop"),
                       ("c", 1991, 5, "Blue Moon", "Ana", "Brazil", "pop"),
                       ("c", 1991, 5, "Blue Moon", "Ana", "Brazil", "pop"),
                       ("c", 1992, 2, "Jr. Song", "Bo Jr.", None, None)])
    files = spark.createDataFrame([("downloaded_audios", "Jr.Song-BoJr..mp3", 1, T0)], FILES)
    first = sorted((r.year, r.song_key) for r in cov.missing_songs(df, files).collect())
    assert first == [(1990, "BlueMoon-Ana"), (1991, "BlueMoon-Ana"), (1992, "Jr.Song-BoJr.")]
    last = sorted((r.year, r.song_key) for r in cov.missing_songs(df, files, stem="last_dot").collect())
    assert last == [(1990, "BlueMoon-Ana"), (1991, "BlueMoon-Ana")]


def test_basic_operators(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, "b")], "k int, v string")
    assert basic.project(df, keep=["v"], add={"one": 1}).columns == ["v", "one"]
    assert basic.union_sources(df, df, df).count() == 12


def test_folder_sources(spark, scratch):
    a = os.path.join(scratch, "busca_completa")
    os.makedirs(a)
    for name, data in (("temp_x.mp3", b"abc"), ("temp_x.webm", b"de"), ("y: z.wav", b"f"), ("keep.txt", b"gh")):
        with open(os.path.join(a, name), "wb") as fh:
            fh.write(data)
    listed = sorted((r.folder, r.filename, r.length) for r in list_files(spark, a).collect())
    assert listed == [("busca_completa", "keep.txt", 2), ("busca_completa", "temp_x.mp3", 3),
                      ("busca_completa", "temp_x.webm", 2), ("busca_completa", "y: z.wav", 1)]
    media = scan_media(spark, [a], glob="temp_*", extensions=(".mp3", ".wav"))
    assert [(r.path, bytes(r.content)) for r in media.collect()] == [("busca_completa/temp_x.mp3", b"abc")]


def test_folders_come_back_exactly(spark, scratch):
    # Made-up names with every character that a path may treat specially.
    files = {"a/.hidden": b"x", "a/_b#%20+é.wav": b"yy", "c [1] {2}*.txt": b"", "a/b/c/d e.mp3": None, "a/A.wav": b"\xff\x00"}
    root = f"{scratch}/x %41 [a]"
    write_files(spark.createDataFrame(list(files.items()), "path string, content binary"), root)
    listed = list_tree(spark, root)
    got = {f"{r.folder}/{r.filename}".removeprefix("/"): (r.length, bytes(r.content)) for r in with_content(listed, root).collect()}
    assert got == {name: (len(data or b""), data or b"") for name, data in files.items()}
    assert {r.filename for r in list_files(spark, root).collect()} == {"c [1] {2}*.txt"} and list_tree(spark, f"{root}/none").count() == 0
    again = spark.createDataFrame([("a/A.wav", "new"), ("n", "new")], "path string, content string")
    for replace, kept in ((False, b"\xff\x00"), (True, b"new")):
        write_files(again, root, replace)
        assert {r.filename: bytes(r.content) for r in with_content(list_tree(spark, root), root).collect()}["A.wav"] == kept


def test_weekly_runs_keep_weekdays_apart(spark):
    dates = [("2020-01-04", 9), ("2020-01-07", 5), ("2020-01-11", 3), ("2020-01-18", 4), ("2020-01-21", 8)]
    weekly = spark.createDataFrame([("c", date, rank, "s", "a") for date, rank in dates], "chart string, chart_date string, rank int, song string, artist string")
    runs = charts.weekly_runs(weekly.withColumn("chart_date", F.to_date("chart_date"))).collect()
    assert sorted((str(r.first_week), r.weeks, r.peak_rank) for r in runs) == [("2020-01-04", 3, 3), ("2020-01-07", 1, 5), ("2020-01-21", 1, 8)]


def test_csv_round_trip(spark, scratch):
    # Made-up titles with commas, quotes, edge spaces and a newline.
    rows = [("A, B", ' "quoted" ', 1959), ("line\\nbreak", None, None), ("Canção", "x", 2000)]
    df = spark.createDataFrame([(a.replace("\\\\n", "\\n"), b, c) for a, b, c in rows],
                               "title string, author string, year int")
    path = os.path.join(scratch, "catalogue_csv")
    write_table_csv(df, path)
    back = read_table_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_split_path_and_rejects(spark):
    from cadenza.functions.text import split_path

    df = spark.createDataFrame([("f/a.b.mp3",), ("f/g/.mp3",), ("x",)], "p string")
    got = [tuple(r.s) for r in df.select(split_path("p").alias("s")).collect()]
    assert got == [("f", "a.b.mp3", "a.b", ".mp3"), ("f/g", ".mp3", ".mp3", ""), (None, "x", "x", "")]
    rows = spark.createDataFrame([(1, None), (2, "bad")], "k int, error string")
    good, bad = basic.split_rejects(rows)
    assert [r.k for r in good.collect()] == [1] and [r.k for r in bad.collect()] == [2]


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame(
        [(i, "hot" if i % 3 == 0 else (None if i % 11 == 0 else f"k{i % 97}"), i % 2) for i in range(6000)],
        "id int, k string, g int")
    small = spark.createDataFrame([(f"k{j}", j % 2, j) for j in range(50)] + [("hot", 0, -1), ("hot", 1, -2)],
                                  "k string, g int, v int")
    for on in ("k", ["k", "g"]):
        right = small.drop("g") if on == "k" else small
        for how in ("inner", "left", "left_semi", "left_anti"):
            cols = ["id", "k", "g"] + (["v"] if how in ("inner", "left") else [])
            salted = basic.salted_join(big, right, on, how)
            assert _rows(salted, cols) == _rows(big.join(right, on, how), cols)


def test_salted_join_spreads_a_hot_key(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        big = spark.createDataFrame([(i, "hot" if i % 3 == 0 else f"k{i % 97}") for i in range(9000)],
                                    "id int, k string").repartition(4)
        small = spark.createDataFrame([(f"k{j}", j) for j in range(97)] + [("hot", -1)], "k string, v int")

        def largest(df):
            return max(r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect())

        assert largest(basic.salted_join(big, small, "k")) < largest(big.join(small, "k")) / 2
        nulls = big.withColumn("k", F.when(F.col("k") != "hot", F.col("k")))
        assert largest(basic.salted_join(nulls, small, "k", "left")) < largest(nulls.join(small, "k", "left")) / 2
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_command_line_lists_and_runs(spark, capsys):
    from cadenza.__main__ import available, main

    assert {"missing_per_year", "run_summary", "beat_extraction"} <= set(available())
    assert not any(name.startswith("run_") and name != "run_summary" for name in available())
    from conftest import data_root

    assert main(["top_weeks_on_board", data_root("odd")]) == 0
    assert capsys.readouterr().out.strip().isdigit()


def test_catalogue_csv_with_float_years(spark, scratch):
    import os

    from cadenza.sources.csv import read_catalogue_csv

    path = os.path.join(scratch, "catalogue.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # A made-up catalogue as a spreadsheet tool might write it, CRLF line ends included.
        fh.write('title,author,year\r\n"A, B",X,1959.0\r\nC,,\r\n"D ""q""",Y / Z,1960\r\n')
    got = sorted(map(tuple, read_catalogue_csv(spark, path).collect()), key=str)
    assert got == sorted([("A, B", "X", 1959), ("C", None, None), ('D "q"', "Y / Z", 1960)], key=str)
