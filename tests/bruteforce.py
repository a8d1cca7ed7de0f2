"""Plain-Python statements of the crawl, report, scoring and playlist queries.

They read the Parquet tables with pyarrow and compute each result row by row,
building a full element tree per page, so they share no code path with the
Spark jobs they check.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow.parquet as pq

from test_fuzzy import definition_score

VOID = set("area base br col embed hr img input keygen link menuitem meta param source track wbr "
           "basefont bgsound command frame image isindex nextid spacer".split())
HIDDEN = {"script", "style", "template", "rt", "rp"}
BASE = "https://standards-archive.test"
NOISE = ["official", "video", "audio", "lyric", "lyrics", "hd", "4k", "remastered", "clipe", "oficial",
         "full", "album", "hq", "live"]


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def classes(self):
        return set((self.attrs.get("class") or "").split())

    def walk(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.walk()

    def hidden(self):
        node = self
        while node is not None:
            if node.tag in HIDDEN:
                return True
            node = node.parent
        return False

    def text(self):
        if self.hidden():
            return ""
        out = []
        for c in self.children:
            if isinstance(c, str):
                out.append(c)
            elif c.tag not in HIDDEN:
                out.append(c.text())
        return "".join(out)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, [(k, v if v is not None else "") for k, v in attrs], self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, [(k, v if v is not None else "") for k, v in attrs], self.open[-1])
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def tree(html: str) -> Node:
    b = TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def strip(s):
    return s.strip() if s is not None else None


def blank(s):
    return s is None or s.strip() == ""


def parse_credit(credit):
    if credit is None:
        return None, None
    m = re.search(r"(\d{4}) – (.+)", credit) or re.search(r"(\d{4}) - (.+)", credit)
    if m:
        year, author = int(m.group(1)), m.group(2).strip()
    elif not re.search(r"\d{4}", credit):
        year, author = None, credit.strip()
    else:
        return None, None
    return (year, author) if author else (None, None)


def section_hrefs(html):
    out = []
    for node in tree(html).walk():
        if node.tag != "a" or "href" not in node.attrs:
            continue
        anc, inside = node.parent, False
        while anc is not None:
            if anc.tag == "div" and "letter-section" in anc.classes():
                inside = True
            anc = anc.parent
        if inside:
            out.append(node.attrs["href"])
    return out


def song_fields(html):
    doc = tree(html)
    h1 = next((n for n in doc.walk() if n.tag == "h1" and "entry-title" in n.classes()), None)
    credit = next((n for n in doc.walk() if n.tag in ("p", "div")
                   and n.classes() & {"has-text-align-right", "entry-content"}), None)
    return {"title": h1.text().strip() if h1 is not None else None,
            "credit": credit.text().strip() if credit is not None else None}


def links(root):
    out = set()
    for p in rows(root, "web_pages"):
        if p["status_code"] != 200 or p["html"] is None or "/indice/" not in p["url"]:
            continue
        for node in tree(p["html"]).walk():
            if node.tag != "a" or "href" not in node.attrs:
                continue
            anc, inside = node.parent, False
            while anc is not None:
                if anc.tag == "div" and "letter-section" in anc.classes():
                    inside = True
                anc = anc.parent
            if not inside:
                continue
            href = node.attrs["href"]
            if href.startswith(BASE):
                out.add(href)
            elif href.startswith("/"):
                out.add(BASE.rstrip("/") + href)
    return out


def latest_fetches(root):
    latest = {}
    for p in rows(root, "web_pages"):
        cur = latest.get(p["url"])
        if cur is None or p["fetched_at"] > cur["fetched_at"]:
            latest[p["url"]] = p
    return latest


def details(root):
    out = {}
    for url, p in latest_fetches(root).items():
        if "/indice/" in url or p["status_code"] != 200 or p["html"] is None:
            continue
        doc = tree(p["html"])
        h1 = next((n for n in doc.walk() if n.tag == "h1" and "entry-title" in n.classes()), None)
        if h1 is None or h1.text().strip() == "":
            continue
        credit_node = next((n for n in doc.walk() if n.tag in ("p", "div")
                            and n.classes() & {"has-text-align-right", "entry-content"}), None)
        year, author = parse_credit(credit_node.text().strip() if credit_node is not None else None)
        out[url] = (h1.text().strip(), author, year)
    return out


def crawl(root):
    ls, det, latest = links(root), details(root), latest_fetches(root)
    catalogue = {det[u] for u in ls if u in det}
    rejects = {}
    for u in ls - set(det):
        p = latest.get(u)
        failed = p is None or p["status_code"] != 200 or p["html"] is None
        rejects[u] = "fetch failed" if failed else "no title"
    return ls, catalogue, rejects


def sanitize(name):
    return re.sub(r'[\\/*?:"<>|]', "", name)[:150]


def plan(root):
    out = []
    for title, author, year in crawl(root)[1]:
        t, a = strip(title), strip(author)
        mode = "Busca por título" if blank(author) else "Busca completa"
        if blank(title):
            out.append((title, author, year, "Título Vazio", None, None, mode))
        elif blank(author):
            out.append((title, author, year, t, "busca_por_titulo", sanitize(t) + ".mp3", mode))
        else:
            primary = a.split("/")[0].strip()
            out.append((title, author, year, f"{t} {primary}", "busca_completa",
                        sanitize(f"{t} - {primary}") + ".mp3", mode))
    return out


def best_hits(root):
    best = {}
    for h in rows(root, "search_hits"):
        cur = best.get(h["search_text"])
        if cur is None or h["rank"] < cur["rank"]:
            best[h["search_text"]] = h
    return best


def resolved(root):
    best, out = best_hits(root), {}
    for p in plan(root):
        if p[4] is None:
            continue
        hit = best.get(p[3] + " audio") or best.get(p[3])
        out[p[3]] = (hit["link"], hit["title"]) if hit else (None, None)
    return out


def report(root):
    res = resolved(root)
    landed = {(f["folder"], f["filename"]) for f in rows(root, "files")}
    out = []
    for title, author, year, query, folder, file_name, _ in plan(root):
        if blank(title):
            out.append((query, None, "Falha"))
            continue
        link, vtitle = res.get(query, (None, None))
        if link is None:
            out.append((query, None, "Falha (vídeo não encontrado)"))
        elif (folder, file_name) in landed:
            out.append((query, vtitle, "Sucesso"))
        else:
            out.append((query, vtitle, "Falha (erro no download)"))
    return out


def splitext(name):
    return os.path.splitext(name)


def file_plan(root):
    copies = [f for f in rows(root, "files")
              if f["folder"] in ("busca_completa", "busca_por_titulo") and f["filename"].startswith("temp_")]
    groups = {}
    for f in copies:
        stem, ext = splitext(f["filename"])
        groups.setdefault((f["folder"], stem), []).append((f["filename"], ext))
    out = []
    for (folder, stem), members in groups.items():
        has = any(ext == ".mp3" for _, ext in members)
        key = stem.replace("temp_", "").replace(" - ", " ") if has else None
        for name, ext in members:
            action = "leave" if not has else ("keep" if ext == ".mp3" else "remove")
            out.append((folder, name, stem, action, key))
    return out


def verified(root):
    keys = {r[4] for r in file_plan(root) if r[4] is not None}
    return [(q, t, "Sucesso (Verificado)" if q in keys else s, q in keys) for q, t, s in report(root)]


def clean(text):
    s = (text or "").lower()
    for w in NOISE:
        s = s.replace(w, "")
    s = re.sub(r"\[.*?\]", "", s)
    s = re.sub(r"\(.*?\)", "", s)
    s = "".join(ch for ch in s if ch.isalnum() or ch == "_" or ch.isspace())
    return " ".join(s.split())


def scored(root):
    out = []
    for q, t, s, _ in verified(root):
        if s == "Falha (erro no download)":
            s = "Sucesso (Verificado)"
        if s != "Sucesso (Verificado)":
            continue
        qc, tc = clean(q), clean(t)
        out.append((q, t, s, qc, tc, definition_score(qc, tc)))
    return out


def band(score):
    return "Boas (>85)" if score > 85 else ("Razoáveis (60-85)" if score >= 60 else "Ruins (<60)")


def band_shares(root):
    sc = [r[5] for r in scored(root)]
    n = len(sc)
    counts = Counter(band(s) for s in sc)
    return [(b, counts.get(b, 0), counts.get(b, 0) / n if n else None)
            for b in ("Boas (>85)", "Razoáveis (60-85)", "Ruins (<60)")]


def histogram(root):
    sc = [r[5] for r in scored(root)]
    if not sc:
        return []
    lo, hi = min(sc), max(sc)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / 20
    counts = Counter(min(int(math.floor(20 * (s - lo) / (hi - lo))) + 1, 20) for s in sc)
    return [(i, lo + (i - 1) * w, lo + i * w, counts.get(i, 0)) for i in range(1, 21)]


def playlist_videos(root):
    latest = {}
    for p in rows(root, "playlist_payloads"):
        cur = latest.get(p["playlist_url"])
        if cur is None or p["fetched_at"] > cur["fetched_at"]:
            latest[p["playlist_url"]] = p
    out = []
    for url, p in latest.items():
        try:
            doc = json.loads(p["payload"]) if p["payload"] is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("entries"), list):
            continue
        for i, e in enumerate(doc["entries"]):
            if e is None:
                continue
            e = e if isinstance(e, dict) else {}
            out.append((url, i, as_text(e.get("url")), as_text(e.get("title"))))
    return out


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def playlist_report(root):
    landed = {f["filename"] for f in rows(root, "files") if f["folder"] == "audios_playlist"}
    out = []
    for _, _, url, title in playlist_videos(root):
        u, t = strip(url), strip(title)
        if blank(url) or blank(title):
            out.append((t if not blank(title) else "Título Vazio", title, "Falha (URL ou Título vazio no CSV)"))
        else:
            ok = sanitize(t) + ".mp3" in landed
            out.append((t, t, "Sucesso" if ok else "Falha (erro no download)"))
    return out
