"""The main text of web pages, by agreement among the pages of a host.

Every page scores its containers by how well they frame its article, and names the best one as a path of tags and
classes without numbers. The pages of a host vote on these paths, and each is read again from a path that won. So lists
of links that belong to the articles of a host are read on all of its pages, and text that one page has beside the place
of the host's articles is read on none.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from math import inf
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvewise.llm.staging import measured

#: Share of a host's pages that must name a path for it to win; so a host has ten of them at most.
MIN_VOTES = 0.1
#: Share of a page's text, links left out, that counts as most of it.
MOST = 0.7
#: Characters of other text that a container may hold to have one more character of the article.
MISSING = 9

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title", "object", "math"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "figcaption", "td", "th", "tr", "caption", "summary", "hr"}
_CONTAINERS = {
    "html", "body", "div", "article", "main", "section", "ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "figure",
    "center", "details", "fieldset", "address", "nav", "header", "footer", "aside", "form", "menu", "dialog", "select", "button", "head",
}
_ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "select", "button", "head"}
#: Words in classes, ids and roles of what surrounds an article.
_ASIDE = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|login|masthead|"
    r"menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|signup|"
    r"social|sponsor\w*|subscribe|toolbar|widgets?)"
)
_ASIDE_WORDS = re.compile(rf"(?:^|[\s_-]){_ASIDE}(?:$|[\s_-])", re.I)
#: Inside an article a name must be made of such words alone, or have only these beside them: "related-posts" surrounds
#: the article, "related-work" is a part of it.
_PLAIN = r"(?:area|articles?|bar|block|box|buttons?|container|content|form|icons?|inner|links?|list|posts?|section|slot|wrapper|\d+)"
_ASIDE_NAME = re.compile(rf"(?:{_PLAIN}[_-])*{_ASIDE}(?:[_-](?:{_PLAIN}|{_ASIDE}))*", re.I)
#: Readers' texts, which can be longer than the article above them.
_COMMENTS = re.compile(r"comment|disqus|replies|respond", re.I)
#: How notices begin that stand below the articles of a site.
_NOTICE = re.compile(r"\s*(?:©|\(c\)|copyright\b|all rights reserved)", re.I)


class Block(NamedTuple):
    """A readable block of a page."""

    container: int
    text: str
    inside: bool  # in an <article> or <main>
    title: bool  # an <h1>
    linked: bool  # most of it is links


class Container(NamedTuple):
    """A container of a page, linked to the one around it; containers are numbered in page order."""

    around: int
    depth: int
    step: str  # its tag and names, without numbers


def path_of(containers: list[Container], i: int) -> tuple[str, ...]:
    """The steps from the page to a container."""
    steps = []
    while i:
        steps.append(containers[i].step)
        i = containers[i].around
    return tuple(reversed(steps))


@dataclass
class _Area:
    """What a container marked as beside the article holds; the first one is the page without such containers."""

    parent: int
    wraps: bool = False  # its marks also suit a wrapper of the page, as in "has-sidebar"
    inside: bool = False  # in an <article> or <main>
    chars: int = 0  # of text that is no link, without areas within
    total: int = 0  # the same with areas within
    article: float = 0  # of its largest <article>, with areas within; a <main> counts as larger than any
    largest: float = 0  # the same for articles in areas within too
    articles: int = 0  # the part of ``chars`` in <article> or <main>


def _readable_areas(areas: list[_Area]) -> set[int]:
    """The page itself, and the marked containers that hold its article rather than stand beside it.

    The largest come first. Each must hold a <main>, an <article> larger than all that is readable without it, or,
    if its marks suit a wrapper and no <article> is found outside, most of the text.
    """
    for area in reversed(areas[1:]):
        area.largest = max(area.largest, area.article)
        areas[area.parent].total += area.total
        areas[area.parent].largest = max(areas[area.parent].largest, area.largest)
    readable, chars, articles, article = {0}, areas[0].chars, areas[0].articles, areas[0].article
    for i in sorted(range(1, len(areas)), key=lambda i: -areas[i].total):
        area = areas[i]
        most = area.wraps and (area.inside or not articles) and area.total >= MOST * (area.total + chars)
        if area.total and area.parent in readable and (area.largest > max(chars, article) or most):
            readable.add(i)
            chars, articles, article = chars + area.chars, articles + area.articles, max(article, area.article)
    return readable


def page_blocks(html: str) -> tuple[list[Block], list[Container]]:
    """Every readable block in page order, without what surrounds articles, and all containers."""
    blocks: list[tuple[int, Block]] = []
    areas = [_Area(-1)]
    articles: list[list[int]] = []  # area, characters, whether it is a <main>, the article around it
    containers = [Container(-1, 0, "")]
    stack: list[tuple[str, int, int, int]] = []  # tag, container, area, article
    opened: Counter[str] = Counter()
    text: list[str] = []
    title = link = False
    link_chars = 0

    def end_block() -> None:
        nonlocal link_chars
        if text:
            raw = "".join(text)
            joined = " ".join(unescape(raw).split())
            if joined:
                _, container, area, article = stack[-1] if stack else ("", 0, 0, -1)
                linked = 2 * link_chars > len(raw)
                blocks.append((area, Block(container, joined, article >= 0, title, linked)))
                if not linked:
                    areas[area].chars += len(joined)
                    areas[area].total += len(joined)
                    if article >= 0:
                        areas[area].articles += len(joined)
                        articles[article][1] += len(joined)
            text.clear()
        link_chars = 0

    at = 0
    while at < len(html):
        found = _TOKEN.search(html, at)
        if not found:
            text.append(html[at:])
            break
        text.append(html[at : found.start()])
        if link:
            link_chars += found.start() - at
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag in _RAW and not closing:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
            close = html.find(">", end.end()) if end else -1
            at = close + 1 if close >= 0 else len(html)
        elif tag == "br":
            text.append(" ")
        elif tag == "a":
            link = not closing and "href" in found[3].lower()
        elif tag in _TEXT_BLOCKS:
            end_block()
            title = tag == "h1" and not closing
        elif tag in _CONTAINERS:
            end_block()
            if not closing:
                names = " ".join(a or b or c for a, b, c in _CLASS.findall(found[3]))
                _, around, area, article = stack[-1] if stack else ("", 0, 0, -1)
                by_tag = tag in _ASIDE_TAGS and not (tag == "header" and article >= 0)
                by_name = any(map(_ASIDE_NAME.fullmatch, names.split())) if article >= 0 else _ASIDE_WORDS.search(names)
                if by_tag or (tag not in ("html", "body", "article", "main") and by_name):
                    named = _COMMENTS.search(names) or any(_ASIDE_WORDS.fullmatch(n) for n in names.split())
                    areas.append(_Area(area, not named and (not by_tag or tag in ("form", "head")), article >= 0))
                    area = len(areas) - 1
                if tag in ("article", "main"):
                    articles.append([area, 0, tag == "main", article])
                    article = len(articles) - 1
                step = ".".join([tag, *sorted(set(re.sub(r"\d+", "0", names).lower().split()))])
                containers.append(Container(around, len(stack) + 1, step))
                stack.append((tag, len(containers) - 1, area, article))
                opened[tag] += 1
            elif opened[tag]:
                closed = None
                while closed != tag:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
    end_block()
    for area, chars, main, around in reversed(articles):
        if around >= 0:
            articles[around][1] += chars
        areas[area].article = max(areas[area].article, inf if main and chars else chars)
    readable = _readable_areas(areas)
    return [block for area, block in blocks if area in readable], containers


def article_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of a page that are surely its article.

    If most of the text stands in <article> or <main>, that is the article, with the title if it stands outside.
    Else it is all text but links and copyright notices.
    """
    prose = [b for b in blocks if not b.linked and not _NOTICE.match(b.text)] or blocks
    inside = [b for b in blocks if b.inside]
    if inside and sum(len(b.text) for b in prose if b.inside) >= MOST * sum(len(b.text) for b in prose):
        return inside if any(b.title for b in inside) else [b for b in blocks if b.inside or b.title]
    return prose


def container_scores(blocks: list[Block], containers: list[Container]) -> list[float]:
    """How well each container frames the article: 1 if it holds all of it and nothing else, 0 if nothing of it.

    A character of the article that is missing weighs as much as ``MISSING`` characters of other text.
    """
    held, other = [0] * len(containers), [0] * len(containers)
    for b in blocks:
        other[b.container] += len(b.text)
    for b in article_blocks(blocks):
        held[b.container] += len(b.text)
        other[b.container] -= len(b.text)
    for i in range(len(containers) - 1, 0, -1):  # containers come after the one around them
        held[containers[i].around] += held[i]
        other[containers[i].around] += other[i]
    return [h and h / (h + MISSING * (held[0] - h) + o) for h, o in zip(held, other)]


def best_path(blocks: list[Block], containers: list[Container]) -> tuple[str, ...] | None:
    """The container with the highest score, the lowest of equals; None for a page without text."""
    if not blocks:
        return None
    scores = container_scores(blocks, containers)
    return path_of(containers, max(range(len(containers)), key=lambda i: (scores[i], containers[i].depth)))


def under_path(blocks: list[Block], containers: list[Container], path: tuple[str, ...]) -> list[Block]:
    """The blocks in containers at ``path`` or below."""
    on_path = [True]  # as deep as the path goes
    for around, depth, step in containers[1:]:
        on_path.append(on_path[around] and (depth > len(path) or step == path[depth - 1]))
    return [b for b in blocks if on_path[b.container] and containers[b.container].depth >= len(path)]


def read_text(html: str, winners: list[str]) -> str:
    """The text under the path that the host's vote gives a page.

    That is the first winning path around the page's own best one. If there is none, the page is unlike the others of
    its host, and the first winning path with most of its article counts: what else it has stands where the host has no
    articles. A page without such a path is read from its own best one.
    """
    blocks, containers = page_blocks(html)
    own = best_path(blocks, containers)
    if own is None:
        return ""
    paths = [tuple(w.split(" > ")) if w else () for w in winners]
    path = next((p for p in paths if own[: len(p)] == p), None)
    if path is None:
        article = article_blocks(blocks)
        enough = MOST * sum(len(b.text) for b in article)
        path = next((p for p in paths if sum(len(b.text) for b in under_path(article, containers, p)) >= enough), own)
    return "\n".join(b.text for b in under_path(blocks, containers, path))


def url_host(url: str | Column) -> Column:
    """The host in lower case, without user and port; NULL where there is none."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1))
    return F.when(host != "", host)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with ``text`` in place of ``html``: one line for each block of the article.

    NULL or empty html gives an empty text. Pages without a host vote as one host. Other columns stay.
    """

    @F.pandas_udf("string")
    def vote(pages: pd.Series) -> pd.Series:
        found = [best_path(*page_blocks(h or "")) for h in pages]
        return pd.Series([None if p is None else " > ".join(p) for p in found], dtype=object)

    @F.pandas_udf("string")
    def read(html: pd.Series, winners: pd.Series) -> pd.Series:
        return pd.Series([read_text(h or "", [] if w is None else list(w)) for h, w in zip(html, winners)], dtype=object)

    votes = pages.select(url_host("url").alias("host"), vote("html").alias("path")).where("path is not null").groupBy("host", "path").agg(F.count("*").alias("n"))
    votes = measured(votes, "path-votes")
    totals = votes.groupBy("host").agg(F.sum("n").alias("total")).withColumnRenamed("host", "of")
    winners = votes.join(totals, F.col("host").eqNullSafe(F.col("of"))).where(F.col("n") >= MIN_VOTES * F.col("total"))
    winners = winners.groupBy("host").agg(F.transform(F.array_sort(F.collect_list(F.struct(-F.col("n"), "path"))), lambda w: w["path"]).alias("_paths"))
    winners = measured(winners, "winning-paths").withColumnRenamed("host", "_host")
    return pages.join(winners, url_host("url").eqNullSafe(F.col("_host")), "left").withColumn("text", read("html", "_paths")).drop("html", "_host", "_paths")
