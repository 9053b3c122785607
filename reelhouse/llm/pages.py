"""Main text of web pages, from the containers that the pages of a host agree on.

Every page scores its containers: text under them counts for, menus, adverts and the
like count against.  Spark sums the scores by host and generalised path of tags and
classes, and the text is then taken from the host's winning path, widened to main text beside it.
"""

from __future__ import annotations

import hashlib
import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.tables import stored

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+|[^>]*)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no markup; it ends at their closing tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
#: Elements that never hold main text.  One that is never closed is ignored, since it would hold the rest of the page.
ASIDE = {"head", "nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "svg", "canvas", "object",
         "audio", "video", "map", "fieldset", "datalist"}
#: Parts of class names, ids and roles that mark the same, unless the main text is inside.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "recommended", "related", "replies",
    "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    "alert", "complementary", "contentinfo"}
CONTAINERS = {"html", "body", "div", "main", "article", "section", "table", "tbody", "tr", "td", "center", "content"}
#: Elements that hold no main text unless a whole page is wrapped in one.
WRAPPERS = {"form"}
#: Elements that mark main text; their headers hold its title.
MAIN = {"article", "main"}
#: Elements that begin and end a block of text; containers and asides do so too.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "figure", "figcaption",
          "address", "hr", "thead", "tfoot", "th", "caption", "details", "summary", "hgroup", "legend", "option"}
WHOLE_PAGE = ""
VOTES = 3


@dataclass
class Page:
    """Text blocks with the containers around them, and what each container holds.  Dropped ones are asides."""

    blocks: list[tuple[int, str]] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [-1])
    paths: list[str] = field(default_factory=lambda: [WHOLE_PAGE])
    scores: list[float] = field(default_factory=lambda: [0.0])
    dropped: list[bool] = field(default_factory=lambda: [False])
    main: list[float] = field(default_factory=lambda: [0.0])
    marked: bool = False

    def within(self, chosen: set[int]) -> str:
        """The blocks inside any of the chosen containers, joined by blank lines."""
        inside = []
        for i, parent in enumerate(self.parents):
            inside.append(i in chosen or (parent >= 0 and inside[parent]))
        return "\n\n".join(text for at, text in self.blocks if inside[at])

    def by_path(self) -> dict[str, float]:
        """The summed score of all containers with the same path."""
        sums: dict[str, float] = {}
        for path, score, dropped in zip(self.paths, self.scores, self.dropped):
            if not dropped:
                sums[path] = sums.get(path, 0) + score
        return sums


    def widened(self, path: str) -> set[int]:
        """The containers with this path, or the nearest ones around them beside which no main text is left.

        Main text is what ``article`` and ``main`` elements hold.  On pages without them a container counts if
        it adds a tenth to the text so far, so that an imprint does not.
        """
        around = wide = {i for i, p in enumerate(self.paths) if p == path}
        held = sum(self.main[i] for i in wide)
        while around := {self.parents[i] for i in around} - {-1}:
            more = sum(self.main[i] for i in around)
            if more - held > (0 if self.marked else held / 10):
                wide, held = around, more
        return wide


def _with_inner(parents: list[int], own: list[float]) -> list[float]:
    """What each container holds, with all containers inside it."""
    sums = list(own)
    for i in range(len(sums) - 1, 0, -1):
        sums[parents[i]] += sums[i]
    return sums


def _asides(parents: list[int], paths: list[str], named: list[bool], own: list[float]) -> list[bool]:
    """Which containers are asides or inside one, of those that are named like asides.

    A layout may be named after its sidebar and hold the article too.  So containers of one path stay if
    together they hold more main text than lies beside all that are named so, and half as much as the largest of these.
    """
    whole, around = _with_inner(parents, own), [0]
    beside, held, largest = {0: own[0]}, {}, {}
    for i in range(1, len(parents)):
        outer = around[parents[i]]
        around.append(i if named[i] else outer)
        beside[around[i]] = beside.get(around[i], 0) + own[i]
        if named[i]:
            held[outer, paths[i]] = held.get((outer, paths[i]), 0) + whole[i]
            largest[outer] = max(largest.get(outer, 0), held[outer, paths[i]])
    dropped = [False]
    for i in range(1, len(parents)):
        outer = around[parents[i]]
        dropped.append(dropped[parents[i]] or named[i] and not max(beside[outer] + 1, largest[outer] / 2) <= held[outer, paths[i]])
    return dropped


def _path(outer: str, name: str) -> str:
    """A container's path as its depth and a hash of all names from the page down, so that deep pages stay small."""
    depth = int(outer[:6] or 0) + 1
    return f"{depth:06d}{hashlib.blake2b(f'{outer}/{name}'.encode('utf-8', 'replace'), digest_size=8).hexdigest()}"


def _name(tag: str, names: str) -> str:
    """A tag with its classes, without digits, so that numbered ones are alike."""
    return ".".join([tag, *sorted(set(re.sub(r"\d+", "", names).lower().split()))])


def read_page(source: str | None) -> Page:
    """Split a page into blocks; malformed markup is read as far as it goes."""
    page, source = Page(), source or ""
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    named, marked = [False], [False]
    texts: list[tuple[int, str, bool, bool]] = []
    held: list[str] = []
    linked = in_link = at = 0
    lower = source.lower()
    closed = {tag: lower.rfind(f"</{tag}") for tag in ASIDE | WRAPPERS}

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            texts.append((stack[-1][1], text, linked > len(text) / 2, stack[-1][2]))
        linked = 0

    while found := TAG.search(source, at):
        if found.start() > at:
            held.append(source[at:found.start()])
            linked += (found.start() - at) * bool(in_link)
        at, tag = found.end(), (found[2] or "").lower()
        if tag in RAW and not found[1]:
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag == "a":
            in_link = not found[1]
        elif tag in ("br", "img"):
            held.append(" ")
        elif tag in BLOCKS or tag in CONTAINERS or tag in closed:
            close()
            in_link = 0
            if found[1]:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
            elif tag != "hr" and not found[3].endswith("/") and at <= closed.get(tag, at):
                names = " ".join("".join(x) for x in NAMES.findall(found[3])) if "=" in found[3] else ""
                _, here, aside = stack[-1]
                aside = aside or tag in ASIDE and not (tag == "header" and marked[here])
                like_aside = tag in WRAPPERS or tag not in ("html", "body") and not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names.lower()))
                if tag in BLOCKS and not aside and not like_aside:
                    continue
                if not aside:
                    page.parents.append(here)
                    page.paths.append(_path(page.paths[here], _name(tag, names)))
                    named.append(like_aside)
                    marked.append(marked[here] or tag in MAIN and not like_aside)
                    here = len(page.paths) - 1
                stack.append((tag, here, aside))
    if at < len(source):
        held.append(source[at:])
    close()

    plain = [(here, len(text)) for here, text, links, aside in texts if not links and not aside]
    main = [x for x in plain if marked[x[0]]]
    page.marked = bool(main)
    own = [0.0] * len(page.paths)
    for here, size in main or plain:
        own[here] += size
    page.dropped = _asides(page.parents, page.paths, named, own)
    page.main = _with_inner(page.parents, [0.0 if gone else size for gone, size in zip(page.dropped, own)])
    scores = [0.0] * len(page.paths)
    for here, text, links, aside in texts:
        aside = aside or page.dropped[here]
        if not aside:
            page.blocks.append((here, text))
        while page.dropped[here]:
            here = page.parents[here]
        scores[here] += -2 * len(text) if aside or links else len(text)
    page.scores = _with_inner(page.parents, scores)
    return page


def main_text(source: str | None, agreed: str | None) -> str:
    """The text under the host's path, or the page's own best one if that scores twice as much, and main text around it."""
    page = read_page(source)
    scores = page.by_path()
    best = max(scores, key=lambda p: (scores[p], p))
    path = agreed if agreed in scores and scores[agreed] >= scores[best] / 2 else best
    return page.within(page.widened(path))


@F.pandas_udf(T.ArrayType(T.StructType().add("path", T.StringType()).add("score", T.DoubleType())))
def _votes(source: pd.Series) -> pd.Series:
    out = []
    for text in source:
        scores = read_page(text).by_path()
        total = sum(s for s in scores.values() if s > 0)
        top = sorted(scores, key=lambda p: (scores[p], p), reverse=True)[:VOTES]
        out.append([{"path": p, "score": scores[p] / total} for p in top if scores[p] > 0])
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.StringType())
def _extract(source: pd.Series, path: pd.Series) -> pd.Series:
    return pd.Series([main_text(s, p) for s, p in zip(source, path)], dtype=object)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Character references are decoded, white space in a block becomes one space, and
    blocks are joined by a blank line.  A null or empty page gives an empty text.
    Pages without a readable host vote together.  Repeated rows stay; other columns go.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    votes = (pages.select(host.alias("host"), F.explode(_votes("html")).alias("vote"))
             .groupBy("host", "vote.path").agg(F.sum("vote.score").alias("score")))
    agreed = stored(votes.groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")))
    text = pages.select("page_id", "url", "html", host.alias("host")).join(agreed, "host", "left").select(
        "page_id", "url", _extract("html", "path").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
