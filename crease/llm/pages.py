"""Main text of web pages by composite text density.

Elements that never hold an article (menus, forms, scripts, and what a page
calls advert, comment or the like) are left out while a page is read. For
every other element the characters per tag, adjusted for how much of them is
link text, give its density; an article's container is the element whose
children's densities add up to most. Articles in several sections have
several such containers: as long as the next element on the path up to the
body stays at least half as dense, it holds the article too.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crease.llm.text import map_texts

# Elements whose content is never part of an article.
DROPPED = frozenset("""aside audio button canvas datalist dialog embed footer form head iframe input label map menu
    nav noscript object option script select style svg template textarea title video""".split())
# Elements whose content is not markup.
RAW = frozenset("iframe noscript script style textarea title".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
CONTAINERS = frozenset("article body center div main section table tbody td tr blockquote".split())
# A start tag ends an open element of these kinds, unless one of the scopes lies between.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
SCOPES = frozenset("article body div dl main ol section table ul".split())
# First or last part of a class, id or role that marks something beside the article.
BESIDE = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice
    notices popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split())
STILL_DENSE = 0.5

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def beside(attributes: str) -> bool:
    """Whether an element's class, id or role says that it isn't the article."""
    for names in _NAMES.findall(attributes):
        for name in "".join(names).lower().split():
            parts = re.split(r"[-_]+", name)
            if parts[0] in BESIDE or (parts[-1] in BESIDE and parts[0] not in ("has", "no", "with")):
                return True
    return False


class Element:
    __slots__ = ("tag", "parent", "dropped", "begin", "end", "chars", "link_chars", "tags", "link_tags", "children", "own")

    def __init__(self, tag: str, parent: "Element | None", dropped: bool, begin: int):
        self.tag, self.parent, self.dropped, self.begin, self.end = tag, parent, dropped, begin, begin
        self.chars = self.link_chars = self.tags = self.link_tags = self.own = 0
        self.children: list[Element] = []


def read(html: str) -> tuple[list[Element], list[str | None]]:
    """The elements of a page, the outermost first, and its text in order:
    strings, with None where a block begins or ends."""
    root = Element("html", None, False, 0)
    elements, open_, pieces = [root], [root], []

    def close(upto: int) -> None:
        while len(open_) > upto:
            x = open_.pop()
            if x.tag in BLOCKS:
                pieces.append(None)
            x.end = len(pieces)
            up = x.parent
            if up and not x.dropped:
                link = x.tag == "a"
                up.chars += x.chars
                up.link_chars += x.chars if link else x.link_chars
                up.tags += x.tags + 1
                up.link_tags += x.tags + 1 if link else x.link_tags

    def find(tags: tuple[str, ...], scopes: frozenset[str]) -> int:
        for k in range(len(open_) - 1, 0, -1):
            if open_[k].tag in tags:
                return k
            if open_[k].tag in scopes:
                break
        return 0

    def text(part: str) -> None:
        at = open_[-1]
        if part and not at.dropped:
            part = unescape(part)
            pieces.append(part)
            n = len(part.strip())
            at.chars += n
            at.own += n

    at = 0
    while True:
        lt = html.find("<", at)
        if lt < 0:
            text(html[at:])
            break
        if html.startswith("<!--", lt):
            text(html[at:lt])
            end = html.find("-->", lt + 2)
            if end < 0:
                break
            at = end + 3
            continue
        tag = _TAG.match(html, lt) or _LOOSE_TAG.match(html, lt)
        if not tag:
            if html.startswith(("<!", "<?", "</"), lt):
                text(html[at:lt])
                end = html.find(">", lt)
                if end < 0:
                    break
                at = end + 1
            else:                                       # a plain less-than sign
                text(html[at:lt + 1])
                at = lt + 1
            continue
        text(html[at:lt])
        at, name = tag.end(), tag[2].lower()
        if tag[1]:
            k = find((name,), frozenset() if name in BLOCKS else BLOCKS)
            if k:
                close(k)
            continue
        if name == "br":
            text(" ")
            continue
        if name in ("html", "body") and (name == "html" or any(x.tag == "body" for x in open_)):
            continue
        if name in BLOCKS:
            for ended in (("p",), ENDS.get(name, ())):
                if k := find(ended, SCOPES):
                    close(k)
            pieces.append(None)
        if name in VOID:
            continue
        up = open_[-1]
        inside = any(x.tag in ("article", "main") for x in open_)
        dropped = up.dropped or name in DROPPED or (name == "header" and not inside) or (
            name not in ("article", "main", "body") and bool(tag[3]) and beside(tag[3]))
        if name in RAW:
            end = re.compile(f"</{name}\\s*>", re.I).search(html, at)
            if not end:
                break
            at = end.end()
            continue
        x = Element(name, up, dropped, len(pieces))
        if not dropped:
            up.children.append(x)
            elements.append(x)
        open_.append(x)
    close(0)
    return elements, pieces


def density(x: Element, link_share: float) -> float:
    """Characters per tag, lowered by the share of links among both."""
    plain = x.chars / max(x.tags, 1)
    if not link_share or not x.chars:
        return plain
    base = log(x.chars / max(x.chars - x.link_chars, 1) * x.link_chars + link_share * x.chars + e)
    return plain * log(max(x.chars / max(x.link_chars, 1) * max(x.tags, 1) / max(x.link_tags, 1), 1.0)) / max(log(base), 1e-3)


def main_text(html: str | None) -> str:
    """The blocks of a page's article, one to a line; empty if it has none."""
    elements, pieces = read(html or "")
    body = next((x for x in elements if x.tag == "body"), elements[0])
    share = body.link_chars / max(body.chars, 1)
    dense = {id(x): density(x, share) for x in elements}
    best = max((x for x in elements if x.tag in CONTAINERS or x is body),
               key=lambda x: x.own + sum(dense[id(c)] for c in x.children))
    path = []
    while best is not body and best.parent:
        path.append(best)
        best = best.parent
    article = next((x for x in reversed(path) if x.tag in ("article", "main")), None)
    if path and not article:
        article = path[0]
        for x in path[1:]:
            if dense[id(x)] < STILL_DENSE * dense[id(article)]:
                break
            article = x
    article = article or body
    blocks, block = [], []
    for piece in [*pieces[article.begin:article.end], None]:
        if piece is not None:
            block.append(piece)
        elif block:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n".join(b for b in blocks if b)


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: page_id, url, text and n_chars, its code points.
    A null or empty page has an empty text; repeated rows stay repeated."""
    def measure(batch: pa.RecordBatch) -> dict:
        texts = [main_text(h) for h in batch.column(2).to_pylist()]
        return {"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64())}

    return map_texts(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).cast("string").alias("html")),
                     measure, "page_id long, url string, text string, n_chars long")
