"""Main text of web pages by consensus about where each site keeps it.

Every container of a page is scored by the running text it holds, and votes
for its path of tags and classes.  An article often spreads over several
containers, so each vote also names the element around them that holds it
whole.  What wins on a site is then used to read all its pages, so one odd page
does not decide for itself.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecensus.jobs.common import run_folder

_TAG = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
#: The rest of a tag: quoted values may hold the sign that ends it.
_REST = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is text, not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
#: Elements that end an open one of their kind, and the parents that end that search.
_CLOSES_ITSELF = {"p": {"article", "section", "div", "td", "li", "blockquote", "body"}, "li": {"ul", "ol"}, "dt": {"dl"},
                  "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}

#: Elements and roles that are not the article, and class or id words that hint at it.
_ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu"} | _RAW
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "dialog"}
_ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies",
                "consent", "notice", "popup", "modal", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb",
                "breadcrumbs", "footer", "comment", "comments", "disqus", "share", "sharing", "social", "related",
                "newsletter", "subscribe", "login", "pagination"}
_COMMENT_WORDS = {"comment", "comments", "disqus"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold text but do not lay out a page.
_NO_HOLDERS = _INLINE | _HEADINGS | set(_CLOSES_ITSELF) | {"pre", "blockquote", "ul", "ol", "dl", "table", "tbody"}
#: As in browsers, elements nest no deeper; further ones become siblings.
_DEEPEST = 512
#: Quotes in tags that may stay open before quotes no longer count on a page.
_OPEN_QUOTES = 20
#: Characters of a tag in which names are looked for.
_NAMED_WITHIN = 10_000
#: Names that tell what a layout has or lacks, or what state it is in, not what an element is.
_LAYOUT_NAME = re.compile(r"\S*(?<![a-z])(?:has|no|with|without)[-_]\S*|\S*[-_](?:open|closed|enabled|disabled)(?!\S)")


@dataclass
class _Element:
    tag: str
    path: str
    aside: bool
    #: Numbers of the elements from here up whose names hint at an aside.
    hints: tuple[int, ...] = ()
    #: An article or main element whose own names do not speak against it.
    article: bool = False


@dataclass
class _Block:
    text: str
    running: int
    around: tuple[str, ...]
    holders: tuple[str, ...]
    hints: tuple[int, ...]
    in_article: bool
    in_paragraph: bool
    title: bool


@dataclass
class Page:
    """``blocks``: (text, containers around it) in page order; ``scores``: running
    text by container path; ``held``: all running text inside a path, and
    ``titles``: the number of main headings there, both with "" for the page."""

    blocks: list[tuple[str, tuple[str, ...]]] = field(default_factory=list)
    scores: dict[str, float] = field(default_factory=lambda: defaultdict(float))
    held: dict[str, int] = field(default_factory=lambda: defaultdict(int))
    titles: dict[str, int] = field(default_factory=lambda: defaultdict(int))

    def whole(self, path: str) -> str:
        """The path that holds the whole article of which ``path`` holds a part: the
        nearest article or main element, or else the smallest one with a main
        heading, if there is any, and nearly all running text."""
        steps = path.split("/")
        above = ["/".join(steps[:n]) for n in range(len(steps), 0, -1)]
        for up, step in zip(above, reversed(steps), strict=True):
            if step.split(".")[0] in ("article", "main"):
                return up
        for up in above:
            if 20 * self.held[up] >= 19 * self.held[""] and (self.titles[up] or not self.titles[""]):
                return up
        return ""

    def text(self, paths: list[tuple[str, str]]) -> str:
        """The text of the article by the first of ``paths``, pairs of a container and
        what holds its article whole, that is on the page, else by the page's own
        best container."""
        own = [(path, self.whole(path)) for path in sorted(self.scores, key=lambda path: (-self.scores[path], path))[:1]]
        for path, whole in [*paths, *own]:
            if any(path in around for _, around in self.blocks):
                return " ".join(text for text, around in self.blocks if not whole or whole in around)
        return ""


def _described(tag: str, attributes: str, inside_article: bool) -> tuple[str, bool, set[str]]:
    """An element's step in a path, whether it is not part of an article, and the
    words in its names that hint at that."""
    if tag == "header":
        aside = not inside_article
    else:
        aside = tag in _ASIDE_TAGS
    step, hints = tag, set()
    if attributes:
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name == "role":
                aside = aside or value.strip() in _ASIDE_ROLES
                continue
            # Ids of headings, of inline elements and of sections in an article are link targets made from titles.
            if name == "class" or not (tag in _HEADINGS or tag in _INLINE or tag == "section" and inside_article):
                hints |= _ASIDE_WORDS.intersection(re.split(r"[^a-z]+", _LAYOUT_NAME.sub(" ", value)))
            if name == "class":
                step += "".join(f".{c}" for c in sorted(set(re.sub(r"[\d/]+", "", value).split())))
    return step, aside, hints


def _without_asides(blocks: list[_Block], comments: list[bool]) -> list[_Block]:
    """``blocks`` outside elements that are asides by their names.

    ``comments`` tells for each such element whether it is named after comments.
    An element that holds most of the article is none, whatever its name: most
    of the text in article and main elements, or, where these hold little, of
    the paragraphs, or else of all text; comments can outweigh an article and
    do not count in the last two.
    """
    if not comments:
        return blocks
    own = [b for b in blocks if not any(comments[h] for h in b.hints)]
    articles = [b for b in blocks if b.in_article]
    if 5 * sum(b.running for b in articles) < sum(b.running for b in own):
        articles = []
    for basis in (articles, [b for b in own if b.in_paragraph], own, blocks):
        whole = sum(b.running for b in basis)
        if whole:
            break
    held = [0] * len(comments)
    for block in basis:
        for hint in block.hints:
            held[hint] += block.running
    return [b for b in blocks if all(2 * held[h] > whole for h in b.hints)]


def read_page(html: str | None) -> Page:
    """The blocks of text of a page outside menus, adverts and the like.

    A block is the text between two block-level tags, with character references
    decoded and white space turned into single blanks.  Unclosed and stray tags
    are tolerated, and a page needs no body or other container; the time grows in
    proportion to its length.  Null and empty pages have no blocks.
    """
    html = html or ""
    blocks: list[_Block] = []
    comments: list[bool] = []
    stack = [_Element("", "", False)]  # the page, for text outside any container
    parts: list[str] = []
    linked, at, open_quotes = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            around = tuple(dict.fromkeys(e.path for e in stack if e.tag not in _INLINE))
            holders = [e for e in stack if e.tag not in _NO_HOLDERS]
            blocks.append(_Block(
                text, max(0, len(text) - linked), around, tuple(e.path for e in holders[:-3:-1]), stack[-1].hints,
                any(e.article for e in stack), any(e.tag == "p" for e in stack),
                any(e.tag == "h1" for e in stack)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].aside:
            text = unescape(text)
            parts.append(text)
            if any(e.tag == "a" for e in stack):
                linked += len(text)

    while match := _TAG.search(html, at):
        rest = _REST.match(html, match.end()) if match[3] and open_quotes < _OPEN_QUOTES else None
        if match[1]:
            end = html.find("-->", match.end()) + 3
            end = end if end > 2 else len(html)
        elif rest:
            end = rest.end()
        else:
            open_quotes += bool(match[3])
            end = html.find(">", match.end()) + 1
            if not end:  # no tag ends any more; only a comment may follow
                break
        add(html[at:match.start()])
        at = end
        if not match[3]:
            continue
        tag, attributes = match[3].lower(), html[match.end():min(end, match.end() + _NAMED_WITHIN)]
        if tag == "br":
            add(" ")
        elif tag not in _INLINE:
            end_block()
        if match[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if tag in _INLINE and stack[depth].tag not in _INLINE:
                    break
            continue
        if tag in _VOID:
            continue
        if tag in _RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if tag in _CLOSES_ITSELF:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag in _CLOSES_ITSELF[tag]:
                    break
        del stack[_DEEPEST:]
        parent = stack[-1]
        step, aside, words = _described(tag, attributes, any(e.tag == "article" for e in stack))
        path = parent.path if tag in _INLINE else f"{parent.path}/{step}"
        hints = parent.hints
        if words and tag in _INLINE:
            aside = True
        elif words and tag not in ("html", "body", "article", "main"):
            hints += (len(comments),)
            comments.append(not words.isdisjoint(_COMMENT_WORDS))
        stack.append(_Element(tag, path, aside or parent.aside, hints, tag in ("article", "main") and not words))
    add(html[at:].partition("<!--")[0])
    end_block()
    page = Page()
    for block in _without_asides(blocks, comments):
        page.blocks.append((block.text, block.around))
        for path in block.around:
            page.held[path] += block.running
            # A heading that is only a link is the site's name.
            page.titles[path] += block.title and block.running > 0
        for share, path in zip((1.0, 0.5), block.holders, strict=False):
            page.scores[path] += share * block.running
    return page


def site_paths(pages: DataFrame, *, html_col: str = "html", least_share: float = 0.1) -> DataFrame:
    """``(host, paths)``: the containers that hold at least ``least_share`` of a
    site's votes, best first, each as ``(path, whole)`` with the path that most
    votes for it name as the whole article.  Every page has one vote, shared by
    its containers."""

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cast: dict[tuple[str, str, str], float] = defaultdict(float)
            for host, html in zip(batch["host"], batch[html_col], strict=True):
                page = read_page(html)
                total = sum(page.scores.values())
                for path, score in page.scores.items():
                    cast[host, path, page.whole(path)] += score / total if total else 0.0
            yield pd.DataFrame([(*k, v) for k, v in cast.items()], columns=["host", "path", "whole", "votes"])

    cast = pages.select("host", html_col).mapInPandas(votes, "host string, path string, whole string, votes double")
    named = cast.groupBy("host", "path", "whole").agg(F.round(F.sum("votes"), 6).alias("votes"))
    shares = named.groupBy("host", "path").agg(
        F.sum("votes").alias("votes"), F.max_by("whole", F.struct("votes", "whole")).alias("whole")).withColumn(
        "share", F.col("votes") / F.sum("votes").over(Window.partitionBy("host")))
    best = F.sort_array(F.collect_list(F.struct(-F.col("share"), "path", "whole")))
    return shares.filter(F.col("share") >= least_share).groupBy("host").agg(
        F.transform(best, lambda x: F.struct(x["path"].alias("path"), x["whole"].alias("whole"))).alias("paths"))


def extract_pages(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, url and main ``text``.

    A page whose site has no winning path in it falls back to its own best
    container.  Null and empty pages give an empty text; pages without a url
    count as one site; repeated rows give repeated results.
    """
    host = F.coalesce(F.regexp_extract(F.lower(F.col(url_col)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))
    located = pages.select(id_col, url_col, html_col, host.alias("host"))
    folder = run_folder(pages.sparkSession, "site_paths")
    site_paths(located, html_col=html_col).write.parquet(folder)
    known = pages.sparkSession.read.parquet(folder)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [read_page(h).text([(x["path"], x["whole"]) for x in p] if p is not None else [])
                     for h, p in zip(batch[html_col], batch["paths"], strict=True)]
            yield pd.DataFrame({id_col: batch[id_col], url_col: batch[url_col], "text": texts})

    return located.join(known, "host", "left").select(id_col, url_col, html_col, "paths").mapInPandas(
        work, f"`{id_col}` {pages.schema[id_col].dataType.simpleString()}, `{url_col}` string, text string")
