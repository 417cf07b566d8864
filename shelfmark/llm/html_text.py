"""Main text of web pages: the contiguous region with the highest score.

Words score above zero and tags below, with weights learned from pages that mark their article.
A linear scan finds the best region, which is then widened to the section that holds it. Menus,
adverts, forms and other page furniture never count and are left out.
"""

from __future__ import annotations

import html as html_lib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import table

# A quote counts only after an equals sign, and a tag ends before the next "<" outside quotes. No part is read twice.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)"
                   r"((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^<>])*+)>|[^<]+|<", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")
# Elements whose content is not read as markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", *RAW}
# Whole names in class, id or role that mark page furniture. Parts of names say less: "has-sidebar" is a layout.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "cookie", "cookies", "consent", "footer", "menu", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "promotion", "related", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "widget",
    "ad-banner", "ad-container", "ad-slot", "ad-unit", "comment-form", "comment-list", "comments-area",
    "cookie-banner", "cookie-bar", "cookie-consent", "cookie-notice", "footer-links", "main-menu", "main-nav",
    "main-navigation", "nav-bar", "nav-links", "nav-menu", "newsletter-form", "newsletter-signup", "page-footer",
    "post-navigation", "related-articles", "related-links", "related-posts", "share-bar", "share-buttons",
    "share-links", "sidebar-widget", "site-footer", "site-nav", "site-navigation", "social-icons",
    "social-links", "social-share", "sponsored-content", "widget-area",
    "cookie-message", "discussion-thread", "disqus", "disqus-thread", "gdpr", "gdpr-banner", "gdpr-notice",
    "reader-comments", "replies", "respond", "responses", "site-notice", "top-bar", "topbar", "topnav", "user-comments"}
COMMENT_NAMES = {"comment", "comments", "comment-list", "comments-area", "discussion-thread", "disqus", "disqus-thread",
                 "reader-comments", "replies", "respond", "responses", "user-comments"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SECTIONS = {"article", "main", "section", "div", "body", "html", "td"}
BLOCKS = SECTIONS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "table", "tr", "th", "pre",
                     "blockquote", "figure", "figcaption", "header", "dl", "dt", "dd", "hr", "address", "thead", "tbody"}


@dataclass
class Article:
    """An ``article`` or ``main`` element: where its text starts and ends, counted in characters of
    text, and the elements around it if they are left out."""
    start: int
    hidden_in: list[int]
    beside: bool  # in comments or an aside
    end: int = 0

    @property
    def size(self) -> int:
        return self.end - self.start


def article_holders(articles: list[Article], shown: int) -> set[int]:
    """Elements that hold the page's article though they look like furniture.

    The page's article is its longest, with those inside it that hold half of its text. Comments and
    asides use the same elements, so there it must be longer than the text ``shown`` without it.
    """
    top = max(articles, key=lambda a: a.size)
    return {e for a in articles if top.start <= a.start and a.end <= top.end and 2 * a.size >= top.size
            and not (a.beside and a.size <= shown) for e in a.hidden_in}


def read_page(page: str | None, keep: set[int] | None = None) -> tuple[list, list]:
    """(events, sections) of a page without its furniture. An event is (tag, text, section); the tag
    is empty for text. A section is (tag, parent). Elements that start at a place in ``keep`` are
    never furniture; by default these are the ones that hold the page's article."""
    events, sections, stack, at, skip = [], [("html", 0)], [("html", 0)], 0, 0
    places, beside, articles, opened, size, shown = [0], [False], [], [], 0, 0
    unclosed = Counter(["html"])  # tags on the stack
    page = page or ""
    while at < len(page):
        place = at
        m = TOKEN.match(page, at)
        at = m.end()
        close, tag, attrs = m[1], (m[2] or "").lower(), m[3] or ""
        if not tag:
            if m[0][:2] not in ("<!", "<?"):
                size += len(m[0].strip())
                if not skip:
                    shown += len(m[0].strip())
                    events.append(("", html_lib.unescape(m[0]), stack[-1][1]))
            continue
        if close:
            if tag in BLOCKS and not skip:
                events.append((tag, "", stack[-1][1]))
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0) if unclosed[tag] else 0
            if depth:
                unclosed.subtract(t for t, _ in stack[depth:])
                del stack[depth:], places[depth:], beside[depth:]
                while opened and opened[-1][0] >= depth:
                    opened.pop()[1].end = size
                skip = skip if len(stack) > skip else 0
            continue
        if tag == "svg" and attrs.endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        names = {n.replace("_", "-").rstrip("-0123456789") for x in NAMES.findall(attrs) for n in "".join(x).lower().split()}
        inside = bool(opened)
        if tag in VOID or attrs.endswith("/") and tag not in BLOCKS:
            if not skip:
                events.append((tag, " ", stack[-1][1]))
            continue
        if tag in BLOCKS and tag not in SECTIONS and stack[-1][0] == tag and tag in ("p", "li"):
            stack.pop(), places.pop(), beside.pop()
            unclosed[tag] -= 1
        section = stack[-1][1]
        if tag in SECTIONS and not skip:
            sections.append((tag, section))
            section = len(sections) - 1
        if tag in BLOCKS and not skip:
            events.append((tag, "", section))
        if tag in ("article", "main"):
            articles.append(Article(size, places[1:] if skip else [], beside[-1]))
            opened.append((len(stack), articles[-1]))
        stack.append((tag, section))
        unclosed[tag] += 1
        places.append(place)
        beside.append(beside[-1] or tag == "aside" or bool(names & COMMENT_NAMES))
        if not skip and tag not in ("body", "html", "article", "main") and place not in (keep or ()) and (
                tag in FURNITURE or names & FURNITURE_NAMES or tag == "header" and not inside):
            skip = len(stack) - 1
    for _, a in opened:
        a.end = size
    if keep is None and any(a.hidden_in for a in articles):
        keep = article_holders(articles, shown)
        if keep:
            return read_page(page, keep)
    return events, sections


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Weights from pages whose ``article`` or ``main`` element labels their content: a word scores
    1, a tag the logarithm of its share outside against inside, at most -0.1."""
    seen = {True: Counter(), False: Counter()}
    for page in pages:
        inside = False
        for m in TOKEN.finditer(page or ""):
            if m[2]:
                tag = m[2].lower()
                if tag in ("article", "main"):
                    inside = not m[1]
                seen[inside][tag] += 1
    total = {k: sum(v.values()) + 1 for k, v in seen.items()}
    return {t: min(-0.1, math.log((seen[True][t] + 1) / total[True] * total[False] / (seen[False][t] + 1)))
            for t in seen[True] | seen[False]}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best-scoring region's section, one line per block."""
    events, sections = read_page(page)
    best, total, start, region = 0.0, 0.0, 0, None
    for i, (tag, text, _) in enumerate(events):
        total += weights.get(tag, -1.0) if tag else len(text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i)
    if region is None:
        return ""

    def above(s: int) -> list[int]:
        out = [s]
        while s:
            s = sections[s][1]
            out.append(s)
        return out

    # Sections are numbered in page order, so the first and the last one's common section holds all between.
    held = [e[2] for e in events[region[0]:region[1] + 1] if not e[0] and e[1].strip()]
    top = max(set(above(min(held))) & set(above(max(held))))
    chosen = next((s for s in above(top) if sections[s][0] in ("article", "main")), top)
    inside = {chosen}
    for s in range(chosen + 1, len(sections)):
        if sections[s][1] in inside:
            inside.add(s)
    blocks = [[]]
    for tag, text, section in events:
        if tag in BLOCKS:
            blocks.append([])
        if section in inside:
            blocks[-1].append(text)
    lines = (SPACE.sub(" ", "".join(b)).strip() for b in blocks)
    return "\n".join(x for x in lines if x)


def extract_text(pages: DataFrame, train_rows: int = 500) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    NULL or empty html, and pages without words, give an empty text. Weights come from at most
    ``train_rows`` different pages, chosen by a hash of their html; all pages are extracted whole.
    """
    # Hashes choose the pages, so that only these pages' html is sent, not the first of every task.
    hashed = pages.where("html is not null").select("html", F.xxhash64("html").alias("h"))
    last = hashed.select("h").distinct().orderBy("h").limit(train_rows).agg(F.max("h")).first()[0]
    sample = hashed.where(F.col("h") <= F.lit(last)).distinct().orderBy("h", "html")
    weights = learn_weights([r[0] for r in sample.collect()])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            text = [main_text(x, weights) for x in b["html"]]
            yield pd.DataFrame({"page_id": b["page_id"].astype("Int64"), "url": b["url"], "text": text,
                                "n_chars": [len(x) for x in text]})

    return pages.select("page_id", "url", "html").mapInPandas(
        run, "page_id bigint, url string, text string, n_chars bigint")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(table(spark, data_dir, "pages"))
