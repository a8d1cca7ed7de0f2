"""Main text of web pages, found by agreement among the pages of a host.

Pages of one host share a template.  Each page scores its containers by the
prose they hold; the scores vote, per host, for a path of tags and classes;
and each page is then read again at the path that won on its host.  A page
without that path is read at its own best container.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.skew import spread_join

# Markup: comments, elements whose content is no text, and tags with quoted attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an opening tag of the same kind ends.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
# Elements that never belong to an article.
OUTSIDE_TAGS = frozenset("head nav header footer aside form menu dialog button select option".split())
# Words in a class, id or role that mark such parts.
OUTSIDE_NAMES = frozenset(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices popup"
    " promo promoted promotion recommended related reply replies search share sharing sidebar signup skip social"
    " sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))


@dataclass
class Container:
    path: str
    parent: Container | None
    is_article: bool
    prose: float = 0.0


def _names(attributes: str) -> list[str]:
    return [word for found in NAMES.finditer(attributes) for word in next(filter(None, found.groups()), "").lower().split()]


def read_page(page: str) -> tuple[list[tuple[str, Container]], list[Container]]:
    """The text blocks of a page with the container of each, and all containers.

    A container is the body, an article or main element, or an element with a
    class, id or role.  Its path lists the containers around it, each as tag
    and names with numbers left out, so numbered parts share a path.
    """
    top = Container("body", None, False)
    containers, blocks = [top], []
    stack: list[tuple[str, Container, bool]] = []  # open element, its container, whether it is outside of articles
    here, outside = top, False
    parts: list[str] = []
    linked = 0
    in_link = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not outside:
            here.prose += max(0, len(text) - 2 * linked)
            blocks.append((text, here))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if in_link:
                linked += len(text)

    at = 0
    for found in MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = 0 if found["close"] else 1
        if tag in INLINE:
            continue
        end_block()
        if found["close"] or tag in SELF_CLOSING:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            # An unclosed list item or paragraph ends with its sibling, not across an element around it.
            if depth is not None and (found["close"] or all(name in SELF_CLOSING for name, *_ in stack[depth:])):
                del stack[depth:]
                here, outside = stack[-1][1:] if stack else (top, False)
        if found["close"] or tag in VOID or tag in ("html", "body"):
            continue
        names = _names(found["attributes"])
        words = {word for name in names for word in re.split(r"[^a-z]+", name)}
        outside = outside or tag in OUTSIDE_TAGS or not words.isdisjoint(OUTSIDE_NAMES)
        if not outside and tag not in SELF_CLOSING and (names or tag in ARTICLE_TAGS):
            label = ".".join([tag, *sorted({re.sub(r"[\d_-]+", "", name) for name in names} - {""})])
            here = Container(f"{here.path}/{label}", here, tag in ARTICLE_TAGS or here.is_article)
            containers.append(here)
        stack.append((tag, here, outside))
    add(page[at:])
    end_block()
    return blocks, containers


def path_scores(containers: list[Container]) -> dict[str, float]:
    """The prose at each path: a container's own, and a part of what the containers in it hold.

    Prose in an article element counts in full for the article.
    """
    scores: dict[str, float] = defaultdict(float)
    for container in containers:
        if container.prose:
            share, at = container.prose, container
            while at:
                scores[at.path] += share * (2 if at.is_article else 1)
                share *= 1 if at.parent and at.parent.is_article else 0.5
                at = at.parent
    return scores


def text_at(page: str, path: str | None) -> str:
    """The blocks of all containers at ``path`` or inside one, joined by line ends; else those of the best path."""
    blocks, containers = read_page(page)
    if not any(c.path == path and c.prose for c in containers):
        path = best_path(containers)
    inside = {id(c) for c in containers if c.path == path or c.path.startswith(f"{path}/")}
    return "\n".join(text for text, container in blocks if id(container) in inside)


def best_path(containers: list[Container]) -> str:
    """The path of most prose; the outermost of equals."""
    scores = path_scores(containers)
    return min(scores, key=lambda path: (-scores[path], len(path), path), default="body")


def host_of(url: str):
    """The lower-cased host of a url column; empty without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1)), F.lit(""))


def host_paths(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """(host, path): the path with most votes on each host, from columns ``host`` and ``html``.

    Each page shares out one vote among its paths by score.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for host, page in zip(batch.column("host"), batch.column(html_column)):
                scores = path_scores(read_page(page.as_py() or "")[1])
                total = sum(scores.values())
                for path, score in scores.items():
                    votes[host.as_py(), path] += score / total
            hosts, paths = zip(*votes) if votes else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.float64())],
                names=["host", "path", "votes"],
            )

    votes = pages.select("host", html_column).mapInArrow(vote, "host string, path string, votes double")
    # Rounded, so that the order in which votes are added can't decide between equals.
    summed = votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    order = F.struct(F.col("votes"), -F.length("path"), F.col("path"))
    return summed.groupBy("host").agg(F.max_by("path", order).alias("path"))


def extract(pages: DataFrame, url: str = "url", html_column: str = "html", into: str = "text", parts: int = 16) -> DataFrame:
    """Add column ``into``: the main text of each page, one line per block; empty if there is none.

    A null page counts as empty, a null url or one without a host as a host
    of its own name, the empty one.  All rows and columns are kept but for the
    html; a column already named ``into`` is replaced.  Pages meet their host's path
    by host and a hash of the page, so a host with a large share of all pages
    is spread over ``parts`` tasks.
    """
    rest = [c for c in pages.columns if c.lower() not in (into.lower(), html_column.lower())]
    packed = pages.select(F.struct(*(pages[c] for c in rest)).alias("row"), host_of(pages[url]).alias("host"),
                          pages[html_column].alias("html"))
    placed = spread_join(packed, host_paths(packed), ["host"], F.col("html"), parts=parts).select("row", "path", "html")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [text_at(page.as_py() or "", path.as_py()) for page, path in zip(part.column("html"), part.column("path"))]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    schema = placed.select("row").schema.add("text", "string")
    out = placed.mapInArrow(read, schema)
    return out.select(*(F.col("row")[c].alias(c) for c in rest), F.col("text").alias(into))
