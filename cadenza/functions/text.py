"""String expressions, all built from Spark's native functions.

Character classes follow Python's Unicode-aware definitions rather than
Java's defaults, because titles and names carry accents, no-break spaces and
Cyrillic:

* ``WS``    what Python's ``str.strip``/``split`` treat as whitespace
* ``WORD``  a Unicode letter, digit or underscore
* ``DOT``   any character but a newline
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
WORD = r"[\p{L}\p{N}_]"
DOT = r"[^\n]"

# Characters a file name may not hold on common file systems.
RESERVED_FILENAME_CHARS = r'[\\/*?:"<>|]'
MAX_FILENAME_CHARS = 150

# Noise words removed from video titles before matching, in the order they are removed.
TITLE_NOISE_WORDS = (
    "official", "video", "audio", "lyric", "lyrics", "hd", "4k",
    "remastered", "clipe", "oficial", "full", "album", "hq", "live",
)


def _c(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def strip_text(text) -> Column:
    """Remove leading and trailing Unicode whitespace, like Python's ``str.strip``."""
    return F.regexp_replace(_c(text), rf"^{WS}+|{WS}+$", "")


def is_blank(text) -> Column:
    """True when the text is null or only whitespace."""
    t = _c(text)
    return t.isNull() | (strip_text(t) == F.lit(""))


def song_key(song, artist, nulls: str = "nan") -> Column:
    """Download key ``song-artist`` with every U+0020 removed; case and other spaces kept.

    ``nulls='nan'`` writes a missing part as the text ``nan``; ``'propagate'``
    makes the key null instead.
    """
    s, a = _c(song), _c(artist)
    if nulls == "nan":
        s, a = F.coalesce(s, F.lit("nan")), F.coalesce(a, F.lit("nan"))
    elif nulls != "propagate":
        raise ValueError("nulls must be 'nan' or 'propagate'")
    return F.replace(F.concat(s, F.lit("-"), a), F.lit(" "), F.lit(""))


def base_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_c(path), "/", -1)


def split_path(path) -> Column:
    """``struct<folder, name, stem, extension>`` of a 'folder/name.ext' path; the split is at the last dot."""
    p = _c(path)
    name = base_name(p)
    folder = F.when(p.contains("/"), F.regexp_replace(p, "/[^/]*$", ""))
    return F.struct(folder.alias("folder"), name.alias("name"), last_dot_stem(name).alias("stem"),
                    extension(name).alias("extension"))


def first_dot_stem(name) -> Column:
    """Text before the first '.', the whole name when it has none."""
    return F.substring_index(_c(name), ".", 1)


_SPLITEXT = r"(?s)^(\.*[^.].*)(\.[^.]*)$"


def last_dot_stem(name) -> Column:
    """Name without its last extension; leading dots never start an extension."""
    n = _c(name)
    return F.when(n.rlike(_SPLITEXT), F.regexp_extract(n, _SPLITEXT, 1)).otherwise(n)


def extension(name) -> Column:
    """Last extension with its dot and case, or '' when there is none."""
    n = _c(name)
    return F.when(n.rlike(_SPLITEXT), F.regexp_extract(n, _SPLITEXT, 2)).otherwise(
        F.when(n.isNotNull(), F.lit(""))
    )


def file_stem(name, stem: str = "first_dot") -> Column:
    """Stem of a file name cut at the first dot (``'first_dot'``) or the last (``'last_dot'``)."""
    if stem == "first_dot":
        return first_dot_stem(name)
    if stem == "last_dot":
        return last_dot_stem(name)
    raise ValueError("stem must be 'first_dot' or 'last_dot'")


def sanitize_filename(name) -> Column:
    """Delete reserved file-name characters, then keep the first 150 code points."""
    return F.substring(F.regexp_replace(_c(name), RESERVED_FILENAME_CHARS, ""), 1, MAX_FILENAME_CHARS)


def primary_author(author) -> Column:
    """Text before the first '/', stripped."""
    return strip_text(F.substring_index(_c(author), "/", 1))


def file_query_key(stem) -> Column:
    """Search query a working-copy file name stands for: drop 'temp_', turn ' - ' into a space."""
    return F.replace(F.replace(_c(stem), F.lit("temp_"), F.lit("")), F.lit(" - "), F.lit(" "))


def resolve_link(href, base) -> Column:
    """Keep an href starting with ``base``; prefix a root-relative one; else null.

    A protocol-relative ``//host/x`` starts with '/' and is prefixed, and a
    look-alike host that starts with ``base`` is kept: the rule is a prefix
    test, not URL parsing.
    """
    h = _c(href)
    b = base if isinstance(base, Column) else F.lit(base)
    return F.when(h.startswith(b), h).when(
        h.startswith("/"), F.concat(F.regexp_replace(b, "/+$", ""), h)
    )


_EN_DASH_CREDIT = rf"(\p{{Nd}}{{4}}) – ({DOT}+)"
_HYPHEN_CREDIT = rf"(\p{{Nd}}{{4}}) - ({DOT}+)"


def parse_credit(text) -> Column:
    """Composition year and author from a free-text credit line.

    The first rule that matches anywhere wins: four digits, an en dash and the
    rest of that line; the same with a hyphen; with no run of four digits the
    whole text is the author and the year is null; otherwise both are null.
    An empty author makes both null.  Returns ``struct<year INT, author STRING>``.
    """
    t = _c(text)
    year = (
        F.when(t.rlike(_EN_DASH_CREDIT), F.regexp_extract(t, _EN_DASH_CREDIT, 1))
        .when(t.rlike(_HYPHEN_CREDIT), F.regexp_extract(t, _HYPHEN_CREDIT, 1))
    )
    author = (
        F.when(t.rlike(_EN_DASH_CREDIT), strip_text(F.regexp_extract(t, _EN_DASH_CREDIT, 2)))
        .when(t.rlike(_HYPHEN_CREDIT), strip_text(F.regexp_extract(t, _HYPHEN_CREDIT, 2)))
        .when(~t.rlike(r"\p{Nd}{4}"), strip_text(t))
    )
    keep = author.isNotNull() & (author != F.lit(""))
    return F.struct(
        F.when(keep, year.try_cast("int")).alias("year"),
        F.when(keep, author).alias("author"),
    )


def clean_title(text, whole_words: bool = False) -> Column:
    """Normalise a title for matching.

    Null becomes ''.  Lower-case, delete each noise word in turn (as a
    substring by default, so 'oliver' becomes 'or'; ``whole_words=True``
    deletes whole words only), delete shortest ``[...]`` then ``(...)`` spans
    within a line, delete everything that is not a letter, digit, '_' or
    whitespace, collapse whitespace and strip.
    """
    t = F.lower(F.coalesce(_c(text), F.lit("")))
    for word in TITLE_NOISE_WORDS:
        if whole_words:
            t = F.regexp_replace(t, rf"(?<!{WORD}){word}(?!{WORD})", "")
        else:
            t = F.replace(t, F.lit(word), F.lit(""))
    t = F.regexp_replace(t, rf"\[{DOT}*?\]", "")
    t = F.regexp_replace(t, rf"\({DOT}*?\)", "")
    t = F.regexp_replace(t, r"[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]", "")
    t = F.regexp_replace(t, rf"{WS}+", " ")
    return strip_text(t)
