"""Acquisition reports: plan each search, pick its hit, and record what landed.

Searching and downloading happen outside Spark; their outcomes land as the
``search_hits`` and ``files`` tables.  These operators rebuild the report the
acquisition run would have written, as joins over those tables.  Status
values are data and stay as the report writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import (
    extension,
    file_query_key,
    is_blank,
    last_dot_stem,
    primary_author,
    sanitize_filename,
    strip_text,
)
from cadenza.operators.basic import salted_join

# Report status values, as the acquisition run writes them.
STATUS_BLANK_TITLE = "Falha"
STATUS_NOT_FOUND = "Falha (vídeo não encontrado)"
STATUS_DOWNLOAD_ERROR = "Falha (erro no download)"
STATUS_SUCCESS = "Sucesso"
STATUS_BLANK_PLAYLIST_ROW = "Falha (URL ou Título vazio no CSV)"
STATUS_VERIFIED = "Sucesso (Verificado)"

# Query written for a song without a title, and the two search modes.
EMPTY_TITLE_QUERY = "Título Vazio"
MODE_FULL = "Busca completa"
MODE_TITLE = "Busca por título"

# Target folders of the two search modes and of playlist downloads.
FOLDER_FULL = "busca_completa"
FOLDER_TITLE = "busca_por_titulo"
FOLDER_PLAYLIST = "audios_playlist"
WORKING_COPY_PREFIX = "temp_"


def search_mode(author) -> F.Column:
    """'Busca completa' when the author is not blank, else 'Busca por título'."""
    return F.when(is_blank(author), F.lit(MODE_TITLE)).otherwise(F.lit(MODE_FULL))


def stored_file_name(name) -> F.Column:
    """File name an audio download is stored under: sanitised name plus '.mp3'."""
    return F.concat(sanitize_filename(name), F.lit(".mp3"))


def plan_searches(catalogue: DataFrame) -> DataFrame:
    """Each catalogue song with its query, target folder, stored file name and search mode."""
    title = strip_text("title")
    author = strip_text("author")
    primary = primary_author(author)
    blank_title, blank_author = is_blank("title"), is_blank("author")
    query = (
        F.when(blank_title, F.lit(EMPTY_TITLE_QUERY))
        .when(blank_author, title)
        .otherwise(F.concat(title, F.lit(" "), primary))
    )
    folder = F.when(blank_title, F.lit(None).cast("string")).when(blank_author, F.lit(FOLDER_TITLE)).otherwise(
        F.lit(FOLDER_FULL)
    )
    name = F.when(blank_title, F.lit(None).cast("string")).when(blank_author, title).otherwise(
        F.concat(title, F.lit(" - "), primary)
    )
    return catalogue.select(
        "title", "author", "year",
        query.alias("query"), folder.alias("folder"), stored_file_name(name).alias("file_name"),
        search_mode("author").alias("search_mode"),
    )


def best_hits(search_hits: DataFrame) -> DataFrame:
    """The lowest-rank hit of each search text: (search_text, link, video_title)."""
    best = F.min_by(F.struct("link", "title"), "rank")
    return search_hits.groupBy("search_text").agg(best.alias("h")).select(
        "search_text", F.col("h.link").alias("link"), F.col("h.title").alias("video_title")
    )


def resolve_search_hits(queries: DataFrame, search_hits: DataFrame, suffix: str | None = " audio") -> DataFrame:
    """Top hit per distinct query: for query + suffix first, else for the bare query, else nulls.

    ``suffix=None`` looks up the bare query only.
    """
    qs = queries.select("query").distinct()
    hits = best_hits(search_hits)
    bare = hits.select(
        F.col("search_text").alias("bare_text"), F.struct("link", "video_title").alias("bare")
    )
    out = qs.join(bare, qs["query"] == bare["bare_text"], "left")
    if suffix is None:
        pick = F.col("bare")
    else:
        suffixed = hits.select(
            F.col("search_text").alias("suffixed_text"), F.struct("link", "video_title").alias("suffixed")
        )
        out = out.join(suffixed, F.concat(out["query"], F.lit(suffix)) == suffixed["suffixed_text"], "left")
        pick = F.coalesce(F.col("suffixed"), F.col("bare"))
    return out.select("query", pick["link"].alias("link"), pick["video_title"].alias("video_title"))


def build_report(plan: DataFrame, resolved: DataFrame, files: DataFrame) -> DataFrame:
    """Status of each planned search from its resolved hit and whether its file landed.

    One row per plan row, so two songs with one query give two rows.
    """
    landed = files.select(
        F.col("folder").alias("landed_folder"), F.col("filename").alias("landed_name"), F.lit(True).alias("landed")
    ).distinct()
    p = plan.select("query", "folder", "file_name", is_blank("title").alias("blank_title"))
    j = p.join(resolved, "query", "left").join(
        landed, (F.col("folder") == F.col("landed_folder")) & (F.col("file_name") == F.col("landed_name")), "left"
    )
    status = (
        F.when(F.col("blank_title"), F.lit(STATUS_BLANK_TITLE))
        .when(F.col("link").isNull(), F.lit(STATUS_NOT_FOUND))
        .when(F.col("landed").isNotNull(), F.lit(STATUS_SUCCESS))
        .otherwise(F.lit(STATUS_DOWNLOAD_ERROR))
    )
    title = F.when(F.col("blank_title") | F.col("link").isNull(), F.lit(None).cast("string")).otherwise(
        F.col("video_title")
    )
    return j.select("query", title.alias("video_title"), status.alias("status"))


def run_summary(report: DataFrame) -> DataFrame:
    """One row: successes (status exactly 'Sucesso'), failures (all other rows) and total."""
    return report.agg(
        F.count_if(F.col("status") == STATUS_SUCCESS).alias("successes"),
        F.count_if(~(F.col("status") == STATUS_SUCCESS) | F.col("status").isNull()).alias("failures"),
        F.count(F.lit(1)).alias("total"),
    )


def status_counts(report: DataFrame) -> DataFrame:
    """Rows per non-null status; order by rows descending to read it."""
    return report.filter(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def search_mode_counts(catalogue: DataFrame) -> DataFrame:
    """Catalogue songs per search mode."""
    return catalogue.groupBy(search_mode("author").alias("search_mode")).agg(F.count(F.lit(1)).alias("songs"))


def duplicate_file_plan(files: DataFrame, folders=(FOLDER_FULL, FOLDER_TITLE)) -> DataFrame:
    """Cleanup plan of working-copy downloads; nothing is deleted.

    Working copies (``temp_*``) are grouped by folder and stem.  In a group
    holding an '.mp3' that file is kept, the others removed, and the name is
    recovered under its query key; a group without one is left alone.  Groups
    are summarised with a partial aggregate and joined back with hot groups
    salted, so a huge group is never gathered into one task.
    """
    copies = files.filter(
        F.col("folder").isin(list(folders)) & F.col("filename").startswith(WORKING_COPY_PREFIX)
    ).select("folder", "filename", last_dot_stem("filename").alias("stem"), extension("filename").alias("ext"))
    groups = copies.groupBy("folder", "stem").agg(F.bool_or(F.col("ext") == ".mp3").alias("has_mp3"))
    j = salted_join(copies, groups, ["folder", "stem"], "inner")
    action = F.when(~F.col("has_mp3"), F.lit("leave")).when(F.col("ext") == ".mp3", F.lit("keep")).otherwise(
        F.lit("remove")
    )
    key = F.when(F.col("has_mp3"), file_query_key("stem"))
    return j.select("folder", "filename", "stem", action.alias("action"), key.alias("recovered_key"))


def verify_report(report: DataFrame, file_plan: DataFrame) -> DataFrame:
    """Mark report rows whose query equals a recovered key as verified successes.

    Keys are made distinct before the join, so the row count is unchanged.
    """
    keys = file_plan.filter(F.col("recovered_key").isNotNull()).select(
        F.col("recovered_key").alias("query"), F.lit(True).alias("verified")
    ).distinct()
    j = report.join(keys, "query", "left")
    verified = F.coalesce(F.col("verified"), F.lit(False))
    return j.select(
        "query", "video_title",
        F.when(verified, F.lit(STATUS_VERIFIED)).otherwise(F.col("status")).alias("status"),
        verified.alias("verified"),
    )


def validate_playlist_rows(videos: DataFrame) -> DataFrame:
    """Each playlist video with its stripped title as query and whether the row is blank.

    A blank (or null) URL or title fails the row; its query is the stripped
    title, or 'Título Vazio' when the title is blank.
    """
    blank = is_blank("url") | is_blank("title")
    query = F.when(is_blank("title"), F.lit(EMPTY_TITLE_QUERY)).otherwise(strip_text("title"))
    return videos.select("url", "title", query.alias("query"), blank.alias("blank"))


def playlist_report(videos: DataFrame, files: DataFrame, folder: str = FOLDER_PLAYLIST) -> DataFrame:
    """Validate each playlist video row and check whether its audio landed.

    A blank URL or title fails the row; otherwise the stripped title is both
    the query and the stored file name.
    """
    landed = files.filter(F.col("folder") == folder).select(
        F.col("filename").alias("landed_name"), F.lit(True).alias("landed")
    ).distinct()
    rows = validate_playlist_rows(videos).withColumn(
        "file_name", F.when(~F.col("blank"), stored_file_name(F.col("query")))
    )
    j = rows.join(landed, rows["file_name"] == landed["landed_name"], "left")
    title = F.when(F.col("blank"), F.col("title")).otherwise(F.col("query"))
    status = (
        F.when(F.col("blank"), F.lit(STATUS_BLANK_PLAYLIST_ROW))
        .when(F.col("landed").isNotNull(), F.lit(STATUS_SUCCESS))
        .otherwise(F.lit(STATUS_DOWNLOAD_ERROR))
    )
    return j.select("query", title.alias("video_title"), status.alias("status"))
