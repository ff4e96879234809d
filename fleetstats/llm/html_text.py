"""Main text of web pages, found by consensus among the pages of a host.

Pages of one host share a template. Each page scores its containers by the running text
in them, takes the article around the best one as a whole, and votes for its path: tags
and classes from the top, digits generalised. The host's winning path then says where the
text is on all its pages, also on those where a long menu or a short article would mislead
a look at the page alone. A page without the winning path falls back on its own article, and so
does one whose marked article has parts around the winning path, such as a second section.

A page that doesn't mark its article, by tag or by a usual class name, has all its running
text outside page furniture taken for the article.

Null and empty pages, and pages with nothing but page furniture, have an empty text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import saved, table
from fleetstats.llm.url_filter import url_host

#: Comments, declarations, elements whose content isn't markup, and tags (also cut off at the end).
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(script|style|textarea|title|iframe|noscript|xmp)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a paragraph's text, not paragraphs.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt pre blockquote figcaption td th tr ul ol dl tbody table".split()) | INLINE
#: Elements that end when one of the same kind starts.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

FURNITURE_TAGS = frozenset("nav header footer aside form button select option dialog svg head menu template canvas object".split())
#: Class names, ids and roles of page furniture. Only whole names count: `has-sidebar` or `comments-open` describe
#: a layout or a post, and the text is inside.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer header menu modal nav navbar navigation newsletter notice notification popup promo "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-block ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle banner-ad google-ad "
    "breadcrumb-list breadcrumb-trail comment-form comment-list comment-respond comment-section comments-area "
    "comments-list comments-section comments-wrapper consent-banner cookie-banner cookie-bar cookie-consent "
    "cookie-notice cookie-popup disqus-thread footer-menu footer-nav footer-widgets global-footer global-header "
    "header-menu main-footer main-menu main-nav main-navigation main-sidebar mobile-menu mobile-nav nav-bar nav-links "
    "nav-menu newsletter-box newsletter-form newsletter-signup page-footer page-navigation page-sidebar "
    "post-navigation posts-navigation primary-menu primary-nav primary-navigation primary-sidebar promo-banner "
    "promo-box related-articles related-content related-links related-news related-posts related-stories "
    "secondary-menu secondary-nav secondary-navigation secondary-sidebar share-bar share-box share-buttons "
    "share-links sharing-buttons side-bar side-menu side-nav sidebar-menu sidebar-nav sidebar-primary "
    "sidebar-secondary sidebar-widget sidebar-widgets site-footer site-header site-menu site-nav site-navigation "
    "site-sidebar social-icons social-links social-media social-share sponsored-content sponsored-links "
    "subscribe-box subscribe-form top-menu top-nav widget-area".split()
)
#: Elements that hold the page's text; their classes tell of the page, not of themselves.
TEXT_TAGS = frozenset("html body main article".split())
#: Elements, and class names, ids and roles of others, that mark an article.
ARTICLE_TAGS = frozenset(("main", "article"))
ARTICLE_NAMES = frozenset("article content entry hentry main main-content post story".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


#: Hosts up to which their paths are broadcast (about 100 bytes each); beyond, Spark joins and splits large hosts.
BROADCAST_HOSTS = 200_000


def _attribute(pattern: re.Pattern, attributes: str) -> list[str]:
    return [word for m in pattern.finditer(attributes) for word in (m[1] or m[2] or m[3] or "").split()]


class Container(NamedTuple):
    name: str  # tag and classes, digits generalised
    number: int
    article: bool
    inside: bool  # an article, or inside one


class Block(NamedTuple):
    path: tuple[Container, ...]
    heading: str  # h1 to h6, or empty
    text: str
    weight: int  # characters of running text


def _is_article(tag: str, attributes: str) -> bool:
    return tag in ARTICLE_TAGS or (
        tag not in TEXT_TAGS and any(n.lower() in ARTICLE_NAMES for n in _attribute(CLASSES, attributes))
    )


def _is_furniture(tag: str, attributes: str, path: list[Container]) -> bool:
    if tag == "header" and path and path[-1].inside:  # the article's own, with its heading
        return False
    if tag in FURNITURE_TAGS:
        return True
    if tag in TEXT_TAGS or not attributes:
        return False
    # Modifiers (--left), numbers and sizes (300x250) don't count.
    names = (re.sub(r"[^a-z]+(?:x\d+)?", "-", n.lower().partition("--")[0]) for n in _attribute(CLASSES, attributes))
    return any(n.strip("-") in FURNITURE_NAMES for n in names)


def text_blocks(html: str) -> Iterator[Block]:
    """The blocks of text outside page furniture."""
    stack: list[tuple[str, bool]] = []  # tag, furniture
    path: list[Container] = []
    text: list[str] = []
    hidden = links = linked = number = place = 0

    def block():
        words = " ".join("".join(text).split())
        text.clear()
        if not words:
            return []
        within = next((t for t, _ in reversed(stack) if t not in INLINE), "")
        return [Block(tuple(path), within if within in HEADINGS else "", words, max(0, len(words) - 2 * linked))]

    def close(k: int) -> None:
        """Drop the open elements from the k-th on."""
        nonlocal hidden, links
        for tag, furniture in stack[k:]:
            hidden -= furniture
            links -= tag == "a"
            if tag not in LEAVES:
                path.pop()
        del stack[k:]

    for m in MARKUP.finditer(html):
        if not hidden and m.start() > place:
            found = unescape(html[place : m.start()])
            text.append(found)
            linked += len(found) if links else 0
        place = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in INLINE:
            yield from block()
            linked = 0
        if m[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    close(k)
                    break
                if tag in LEAVES and stack[k][0] not in LEAVES:
                    break
        elif tag not in VOID:
            if tag in SELF_CLOSING or tag not in INLINE:
                ends = SELF_CLOSING.get(tag, ()) if tag in SELF_CLOSING and tag != "p" else ("p",)
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] in ends:
                        close(k)
                        break
                    if stack[k][0] not in INLINE:
                        break
            furniture = _is_furniture(tag, m[4], path)
            stack.append((tag, furniture))
            hidden += furniture
            links += tag == "a"
            if tag not in LEAVES:
                number += 1
                classes = "".join(f".{c}" for c in _attribute(CLASS, m[4])) if m[4] else ""
                article = _is_article(tag, m[4])
                inside = article or bool(path) and path[-1].inside
                path.append(Container(re.sub(r"\d+", "#", f"{tag}{classes}"), number, article, inside))
    if not hidden and place < len(html):
        text.append(unescape(html[place:]))
    yield from block()


def _joined(path: tuple[Container, ...]) -> str:
    return "".join(f"{c.name}/" for c in path)


def _own_path(found: list[Block]) -> tuple[str | None, bool]:
    """Path of the article around the container with the most running text, and whether the page marks it.

    Paragraphs count half for the next container out. The article is the outermost marked one
    that holds the page's titles: its highest headings, or without headings the text of all marked
    articles. The path leads to the innermost container with all headings and running text of the article.
    """
    if not found:
        return None, False
    blocks = [b for b in found if b.weight] or found
    score: dict = defaultdict(float)  # by the number of the container
    paths = {}
    for b in blocks:
        for path, weight in ((b.path, b.weight), (b.path[:-1], b.weight / 2 if b.path else 0)):
            number = path[-1].number if path else 0
            score[number] += weight
            paths[number] = path
    best = paths[max(score, key=lambda n: (score[n], -len(paths[n])))]
    highest = min((b.heading for b in blocks if b.heading), default=None)
    titles = [b.path for b in blocks if (b.heading == highest if highest else b.path and b.path[-1].inside)]
    within = lambda path, k: k == 0 or (len(path) >= k and path[k - 1].number == best[k - 1].number)
    article = next((k for k in range(1, len(best) + 1) if best[k - 1].article and all(within(t, k) for t in titles)), 0)
    parts = [b for b in found if b.heading] + blocks  # a heading may be a link
    parts = [b.path for b in parts if within(b.path, article)]
    shared = len(parts[0])
    for path in parts:
        shared = min(shared, len(path))
        while shared and path[shared - 1].number != parts[0][shared - 1].number:
            shared -= 1
    return _joined(parts[0][:shared]), article > 0


def best_path(html: str | None) -> str | None:
    """Path of the page's own article; None if it has no text."""
    return _own_path(list(text_blocks(html or "")))[0]


def _texts_below(blocks: list[Block], path: str) -> list[str]:
    """Texts of the blocks at or below a path. Each container is compared once, however deep the page."""
    matched, found = {}, []  # per container, the characters of the path that lead to it, or -1
    for b in blocks:
        k = next((k for k in range(len(b.path), 0, -1) if b.path[k - 1].number in matched), 0)
        at = matched[b.path[k - 1].number] if k else 0
        for c in b.path[k:]:
            if 0 <= at < len(path):
                at = at + len(c.name) + 1 if path.startswith(f"{c.name}/", at) else -1
            matched[c.number] = at
        if at == len(path):
            found.append(b.text)
    return found


def main_text(html: str | None, path: str | None) -> str:
    """Text of the blocks at or below a path, or of the page's own article where that is wider or has no such path."""
    blocks = list(text_blocks(html or ""))
    own, marked = _own_path(blocks)
    wider = own is not None and marked and path is not None and path.startswith(own)
    found = [] if path is None or wider else _texts_below(blocks, path)
    if not found and own is not None:
        found = _texts_below(blocks, own)
    return " ".join(found)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = pa.array([best_path(h.as_py()) for h in batch.column(1)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), paths], names=["host", "path"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h.as_py(), p.as_py()) for h, p in zip(batch.column(2), batch.column(3), strict=True)]
        sizes = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes],
            names=["page_id", "url", "text", "n_chars"],
        )


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path) with the most votes; ties go to the path that sorts last."""
    votes = pages.select(url_host(F.col("url")).alias("host"), "html").mapInArrow(_votes, "host string, path string")
    counted = votes.where("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes"))
    return counted.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path"))


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars."""
    paths = saved(host_paths(pages).withColumnRenamed("host", "path_host"), "host_paths")
    if paths.count() <= BROADCAST_HOSTS:
        paths = F.broadcast(paths)
    own = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    return (
        own.join(paths, F.col("host") == F.col("path_host"), "left")
        .select("page_id", "url", "html", "path")
        .mapInArrow(_texts, "page_id bigint, url string, text string, n_chars bigint")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_text(table(spark, data_dir, "pages"))
