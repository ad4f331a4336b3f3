"""Main text of web pages by wrappers inferred from pages of the same host.

A page is a stream of text blocks, each with the path of elements around it. A wrapper is a regular expression
without unions over such streams: items in order, each a fixed text or a slot, some repeated, some optional. Two
streams are aligned item by item: differing texts become slots, runs of one path a repeated group, and what only
one of them has is optional. Every task aligns its own pages, and wrappers are then aligned with each other, so
a host with a third of all pages is spread over all tasks.

Elements named for menus, adverts, comments and the like hold no main text, unless the page's article is in them. Of the other items of a host's wrapper,
those inside an article are its content; where it has no article, all slots are, and fixed texts are the host's own.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"  # closed at once
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|button|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.DOTALL | re.IGNORECASE,
)
NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
SIDE_ELEMENTS = frozenset("nav footer aside form dialog".split())
#: Elements that are never told from main text by their names.
FRAMES = frozenset("html body main article".split())
#: Whole names in class, id and role that mark what is not main text.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " login masthead menu modal nav navbar navigation newsletter notice popup promo related replies respond search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
    " ad-banner ad-container comment-form comment-list comment-section comments-area comments-section cookie-banner cookie-consent"
    " cookie-notice footer-widgets main-menu main-nav main-navigation nav-bar nav-links nav-menu newsletter-signup post-navigation"
    " related-articles related-posts search-form share-buttons side-bar site-footer site-navigation social-links social-share"
    " widget-area".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
MERGE_WAYS = 64
LEAST_PAGES = 3  # that must agree before a text counts as the host's own


def _is_side(name: str, attributes: str, in_article: bool) -> bool:
    if name in SIDE_ELEMENTS or (name == "header" and not in_article):
        return True
    if name in FRAMES:
        return False
    named = " ".join(next(filter(None, m.groups()), "") for m in NAME.finditer(attributes)) if "=" in attributes else ""
    return any(word in SIDE_NAMES for word in named.lower().replace("_", "-").split())


class Block(NamedTuple):
    """A text, the path of elements around it, and the numbers of the innermost side element and article (0: none)."""

    path: str
    text: str
    side: int
    article: int


def _main_blocks(found: list[Block], around: list[int], outer: list[int]) -> list[Block]:
    """The blocks outside side elements, where those around the page's article do not count as such.

    An article in a side element is the page's own if none stands outside and it is longer than all text outside.
    ``around`` has the side element around each article, ``outer`` that around each side element.
    """
    clear = [x for x in found if not x.side]
    if len(around) == 1 or any(x.article for x in clear):
        return clear
    sizes = [0] * len(around)
    for x in found:
        if x.side == around[x.article]:
            sizes[x.article] += len(x.text)
    largest = max(range(1, len(around)), key=sizes.__getitem__)
    if sizes[largest] <= sizes[0]:
        return clear
    side, holders = around[largest], {0}
    while side:
        holders.add(side)
        side = outer[side]
    return [x for x in found if x.side in holders]


def blocks(page: str) -> list[tuple[str, str]]:
    """(path, text) of every block that may hold main text, in page order."""
    found: list[Block] = []
    stack: list[tuple[str, int, int]] = [("", 0, 0)]  # element, side element, article
    around, outer = [0], [0]
    text: list[str] = []

    def close_block() -> None:
        words = html.unescape("".join(text)).split()
        if words:
            found.append(Block("/".join(x[0] for x in stack), " ".join(words), *stack[-1][1:]))
        text.clear()

    at = 0
    for m in TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name not in BLOCKS:
            if name == "br" or m[1]:
                text.append(" ")
            continue
        close_block()
        if not m[2]:
            if stack[-1][0] in HEADINGS or (name == "li" and stack[-1][0] == "li"):
                stack.pop()  # a new block ends an open paragraph
            _, side, article = stack[-1]
            if name in ("article", "main"):
                article = len(around)
                around.append(side)
            if name != "hr":
                if _is_side(name, m[4], article > 0):
                    outer.append(side)
                    side = len(outer) - 1
                stack.append((name, side, article))
        elif any(x[0] == name for x in stack):
            while stack.pop()[0] != name:
                pass
    text.append(page[at:])
    close_block()
    return [(x.path, x.text) for x in _main_blocks(found, around, outer)]


def _key(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def _pattern(found: list[tuple[str, str]]) -> list[list]:
    """The wrapper of one page: [path, text hash or null for a slot, repeated, optional] per item."""
    items: list[list] = []
    for path, text in found:
        if items and items[-1][0] == path:
            items[-1][1:3] = [None, True]
        else:
            items.append([path, _key(text), False, False])
    return items


def align(a: list[list], b: list[list]) -> list[list]:
    """The wrapper that matches what either of two wrappers matches."""
    both = lambda x, y: [x[0], x[1] if x[1] == y[1] else None, x[2] or y[2], x[3] or y[3]]
    left, right = [x[0] for x in a], [x[0] for x in b]
    if left == right:
        return [both(x, y) for x, y in zip(a, b, strict=True)]
    out: list[list] = []
    for what, i, j, k, m in SequenceMatcher(None, left, right, False).get_opcodes():
        if what == "equal":
            out += [both(x, y) for x, y in zip(a[i:j], b[k:m], strict=True)]
        else:
            for item in (*a[i:j], *b[k:m]):
                if out and out[-1][0] == item[0]:
                    out[-1][1:3] = [None, True]
                else:
                    out.append([*item[:3], True])
    return out


def _host(url: str | None) -> str:
    return re.sub(r"^\w+://|[/?#].*$", "", url or "", flags=re.DOTALL).lower()


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (JSON) and ``pages`` of every host of ``pages`` (url, html)."""
    schema = "host string, way int, wrapper string, pages bigint"

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        way = TaskContext.get().partitionId() % MERGE_WAYS
        for batch in batches:
            wrappers: dict[str, tuple[list[list], int]] = {}
            for url, page in zip(batch.column(0), batch.column(1), strict=True):
                if pattern := _pattern(blocks(page.as_py() or "")):
                    host = _host(url.as_py())
                    known, n = wrappers.get(host, (pattern, 0))
                    wrappers[host] = align(known, pattern), n + 1
            rows = [(h, way, json.dumps(w), n) for h, (w, n) in wrappers.items()]
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            kinds = pa.string(), pa.int32(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "way", "wrapper", "pages"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        wrappers = [json.loads(x) for x in sorted(group["wrapper"])]
        merged = wrappers[0]
        for other in wrappers[1:]:
            merged = align(merged, other)
        return group[:1].assign(wrapper=json.dumps(merged), pages=group["pages"].sum(), way=0)

    parts = pages.select("url", "html").mapInArrow(own, schema)
    return parts.groupBy("host", "way").applyInPandas(merge, schema).groupBy("host").applyInPandas(merge, schema).drop("way")


@lru_cache(1000)
def _content(wrapper: str, pages: int) -> tuple[frozenset[str], frozenset[tuple[str, str]]]:
    """Paths of a wrapper's article, and its fixed texts if enough pages agree on them."""
    items = json.loads(wrapper)
    article = frozenset(path for path, *_ in items if {"article", "main"} & set(path.split("/")))
    return article, frozenset((path, key) for path, key, *_ in items if key and pages >= LEAST_PAGES)


def main_text(page: str | None, wrapper: str, pages: int) -> str:
    """The text of the blocks that match content of the host's wrapper, joined by an empty line."""
    article, fixed = _content(wrapper, pages)
    found = blocks(page or "")
    inside = [text for path, text in found if path in article]
    return "\n\n".join(inside or [x[1] for x in found if (x[0], _key(x[1])) not in fixed])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: ``id``, ``url`` and ``text``, the main text of the whole page.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by two
    line feeds. Null and empty pages have an empty text. Pages without a url count as one host. A fixed text counts
    as the host's own only where three pages or more agree on it.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    wrappers = infer_wrappers(pages)
    host = F.lower(F.regexp_replace(F.coalesce("url", F.lit("")), r"(?s)^\w+://|[/?#].*$", ""))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p, w or "[]", n or 0) for p, w, n in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])

    joined = pages.withColumn("host", host).join(wrappers, "host", "left").select("id", "url", "html", "wrapper", "pages")
    return joined.mapInArrow(extract, f"id {pages.schema['id'].dataType.simpleString()}, url string, text string")
