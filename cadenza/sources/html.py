"""Pieces of crawled HTML pages, extracted in Arrow-batched Python UDFs.

Crawled pages are not well-formed XML (unclosed tags, markup inside scripts),
so Spark's XPath functions cannot read them.  These UDFs parse each page with
the standard library's ``html.parser`` and return only the small pieces the
jobs need (link targets, a title and a credit line); filtering, resolving,
joining and deduplicating stay in native Spark expressions.

Element nesting follows the markup as written: an end tag closes the most
recent open element of that name and everything opened inside it; an end tag
with no open element is ignored; void elements never open.  An element's text
is all of its descendant text, character references decoded, without the
text of scripts, styles, templates and ruby annotations.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# HTML elements that never have content, including obsolete ones still met on crawled pages.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose text is not page text: scripts, styles, templates and ruby annotations.
HIDDEN_TEXT_ELEMENTS = frozenset({"script", "style", "template", "rt", "rp"})


def _classes(attrs) -> set[str]:
    """Class names of a tag; a repeated attribute keeps its last value."""
    return set((dict(attrs).get("class") or "").split())


class _Walker(HTMLParser):
    """Keeps the stack of open elements; subclasses react to starts, ends and text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, object]] = []

    def handle_starttag(self, tag, attrs):
        state = self.on_start(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append((tag, state))

    def handle_startendtag(self, tag, attrs):
        self.on_close(tag, self.on_start(tag, attrs))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    self.on_close(*self.stack.pop())
                return

    def hidden_text(self) -> bool:
        return any(tag in HIDDEN_TEXT_ELEMENTS for tag, _ in self.stack)

    def on_start(self, tag, attrs):
        return None

    def on_close(self, tag, state):
        pass


class _SectionLinks(_Walker):
    def __init__(self, container_class: str):
        super().__init__()
        self.container_class = container_class
        self.open_containers = 0
        self.hrefs: list[str] = []

    def on_start(self, tag, attrs):
        if tag == "a" and self.open_containers > 0:
            values = dict(attrs)
            if "href" in values:
                self.hrefs.append(values["href"] if values["href"] is not None else "")
        if tag == "div" and self.container_class in _classes(attrs):
            self.open_containers += 1
            return "container"
        return None

    def on_close(self, tag, state):
        if state == "container":
            self.open_containers -= 1


class _SongFields(_Walker):
    def __init__(self, title_class: str, credit_classes: tuple[str, ...]):
        super().__init__()
        self.title_class = title_class
        self.credit_classes = set(credit_classes)
        self.title: list[str] | None = None
        self.credit: list[str] | None = None
        self.capturing: list[list[str]] = []
        self.done = {"title": False, "credit": False}

    def on_start(self, tag, attrs):
        classes = _classes(attrs)
        state = None
        if tag == "h1" and not self.done["title"] and self.title_class in classes:
            self.title, self.done["title"] = [], True
            state = self.title
        elif tag in ("p", "div") and not self.done["credit"] and classes & self.credit_classes:
            self.credit, self.done["credit"] = [], True
            state = self.credit
        if state is not None and tag not in VOID_ELEMENTS:
            self.capturing.append(state)
        return state

    def on_close(self, tag, state):
        if state is not None:
            self.capturing = [c for c in self.capturing if c is not state]

    def handle_data(self, data):
        if self.capturing and not self.hidden_text():
            for target in self.capturing:
                target.append(data)


def _feed(parser: _Walker, html: str) -> _Walker:
    parser.feed(html)
    parser.close()
    return parser


def section_links_of(html: str | None, container_class: str = "letter-section") -> list[str] | None:
    """Every ``a[href]`` inside a div whose class list holds ``container_class``, in page order."""
    if html is None:
        return None
    return _feed(_SectionLinks(container_class), html).hrefs


def song_fields_of(
    html: str | None, title_class: str = "entry-title",
    credit_classes: tuple[str, ...] = ("has-text-align-right", "entry-content"),
) -> dict | None:
    """Stripped text of the first ``h1.<title_class>`` and of the first credit ``p``/``div``."""
    if html is None:
        return None
    p = _feed(_SongFields(title_class, credit_classes), html)
    title = "".join(p.title).strip() if p.title is not None else None
    credit = "".join(p.credit).strip() if p.credit is not None else None
    return {"title": title, "credit": credit}


def section_links(html_col, container_class: str = "letter-section"):
    """Column ``array<string>`` of link targets inside the container divs of each page."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _links(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: section_links_of(h, container_class))

    return _links.asNondeterministic()(html_col)


SONG_FIELDS = T.StructType(
    [T.StructField("title", T.StringType()), T.StructField("credit", T.StringType())]
)


def song_fields(html_col, title_class: str = "entry-title",
                credit_classes: tuple[str, ...] = ("has-text-align-right", "entry-content")):
    """Column ``struct<title, credit>`` of each song page; title is null without the heading."""

    @F.pandas_udf(SONG_FIELDS)
    def _fields(pages: pd.Series) -> pd.DataFrame:
        parsed = [song_fields_of(h, title_class, credit_classes) or {"title": None, "credit": None} for h in pages]
        return pd.DataFrame(parsed, columns=["title", "credit"])

    return _fields.asNondeterministic()(html_col)
