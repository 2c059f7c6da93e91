"""Main text of web pages by the best-scoring run of the token stream.

A page is a stream of tags and words.  Words score by the elements around them
and tags cost a little; both weights are log-odds learned from pages whose
markup names the article.  One linear scan finds the contiguous run with the
largest sum, and the blocks of text in it that are no boilerplate are the
result.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|button)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)([^>]*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that never hold other content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that mark the article in labelled pages, so they are no evidence themselves.
ARTICLE = frozenset(("article", "main"))
#: Containers whose names say nothing about their content.
NEUTRAL = ARTICLE | frozenset(("html", "body", "div", "section", "span"))
#: Elements, and words in class, id or role, that stand for boilerplate before anything is learned.
BOILERPLATE = frozenset(
    "nav header footer aside form menu dialog ad ads advert advertisement banner breadcrumb breadcrumbs comment "
    "comments cookie cookies consent disclaimer navigation newsletter notice popup promo promotion related search "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Elements that hold boilerplate even where they hold nearly all of a page.
FIRM = frozenset("nav header footer aside menu dialog".split())
#: Share of the words outside ``FIRM`` elements from which an element wraps the page, so its names say nothing.
WRAPS = 0.75
PRIOR_WORDS = 50.0
LIMIT = 2.0
#: Weight of a tag before anything is learned, and the most that one takes off: a link of two words in the article stays.
TAG = -0.02
TAG_LIMIT = 0.45
#: Most that one boilerplate text takes off a run, so that an advert does not cut an article in two.
BRIDGE = 0.5


@dataclass(eq=False)
class Element:
    """An open element's name, its marks, and the words in it."""

    name: str
    marks: tuple[str, ...]
    words: int = 0


@dataclass
class Piece:
    """A tag (no text) or a text, with the elements around it and their marks, outermost first."""

    text: str
    around: tuple[Element, ...]
    marks: tuple[tuple[str, ...], ...] = ()
    breaks: bool = False
    in_article: bool = False
    tag: str = ""


@dataclass
class ExtractionModel:
    """Log-odds to lie in the article: of an element mark around a word, and of a tag."""

    marks: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def word(self, marks: tuple[tuple[str, ...], ...]) -> float:
        """Weight of a word: boilerplate marks around it, each element for half of the next closer one, or else the
        strongest evidence against it."""
        total = 0.0
        for group in marks:
            if known := [self.marks.get(mark, -LIMIT) for mark in group if mark in BOILERPLATE]:
                total = total / 2 + min(known)
        return total or min((self.marks.get(mark, 1.0) for group in marks for mark in group), default=0.5)


def read_page(page: str) -> list[Piece]:
    """The page's pieces with the marks around them, without those of elements that wrap the page."""
    read = list(pieces(page))
    loose = 0
    for piece in read:
        if n := len(piece.text.split()):
            loose += 0 if any(element.name in FIRM for element in piece.around) else n
            for element in piece.around:
                element.words += n
    for piece in read:
        piece.marks = tuple(element.marks for element in piece.around
                            if element.name in FIRM or element.words < WRAPS * loose
                            or not BOILERPLATE.intersection(element.marks))
    return read


def pieces(page: str) -> Iterator[Piece]:
    """Read a page, which may be cut off or badly nested, in one pass."""
    stack: list[Element] = []
    around: tuple[Element, ...] = ()
    inside = 0
    at = 0
    for found in TOKEN.finditer(page):
        if found.start() > at:
            yield Piece(page[at:found.start()], around, in_article=inside > 0)
        at = found.end()
        closing, name = found[2], (found[3] or "").lower()
        if not name:
            continue
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].name == name:
                    del stack[depth:]
                    break
        elif name not in VOID and not found[4].endswith("/"):
            words = {part for group in NAMES.findall(found[4]) for part in re.split(r"[^a-z]+", "".join(group).lower())}
            own = () if name in NEUTRAL else (name,)
            named = () if name in ("html", "body") else tuple(sorted(words & BOILERPLATE))
            stack.append(Element(name, own + named))
        around = tuple(element for element in stack if element.marks)
        inside = sum(element.name in ARTICLE for element in stack)
        yield Piece("\n" if name == "br" else "", around, breaks=name not in INLINE, in_article=inside > 0, tag=name)
    if at < len(page):
        yield Piece(page[at:], around, in_article=inside > 0)


def fit_extraction(pages: list[str]) -> ExtractionModel:
    """Learn weights from pages whose article is marked; others are ignored.

    Each known boilerplate mark starts with ``PRIOR_WORDS`` words outside, and
    takes the words in it on itself: a link in a menu says nothing about links.
    """
    inside, outside = Counter(), Counter({mark: PRIOR_WORDS for mark in BOILERPLATE})
    tags_in, tags_out = Counter(), Counter()
    for page in pages:
        read = read_page(page)
        if any(piece.in_article for piece in read):
            for piece in read:
                n = len(piece.text.split())
                marks = {mark for group in piece.marks for mark in group}
                marks = marks & BOILERPLATE or marks
                if piece.tag and piece.tag not in NEUTRAL:
                    (tags_in if piece.in_article else tags_out)[piece.tag] += 1
                (inside if piece.in_article else outside).update({mark: n for mark in marks} if n else {})
    if not inside:
        return ExtractionModel()
    total_in, total_out = sum(inside.values()) + 1, sum(outside.values()) + 1
    odds = {mark: math.log((inside[mark] + 1) / total_in * total_out / (outside[mark] + 1))
            for mark in set(inside) | set(outside)}
    odds = {mark: max(-LIMIT, min(LIMIT, weight)) for mark, weight in odds.items()}
    all_in, all_out = sum(tags_in.values()) + 1, sum(tags_out.values()) + 1
    tags = {tag: math.log((tags_in[tag] + 1) / all_in * all_out / (tags_out[tag] + 1)) for tag in {*tags_in, *tags_out}}
    return ExtractionModel(odds, {tag: max(-TAG_LIMIT, min(TAG, weight)) for tag, weight in tags.items()})


def best_run(weights: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the largest positive sum, the longest of equals."""
    best, at, total, start = 0.0, (0, 0), 0.0, 0
    for i, weight in enumerate(weights):
        if total < 0:
            total, start = 0.0, i
        total += weight
        if total > best or (total == best and best > 0):
            best, at = total, (start, i + 1)
    return at


def main_text(page: str | None, model: ExtractionModel) -> str:
    """Blocks of the page's main text, joined by empty lines; empty if there is none."""
    read = read_page(page or "")
    worth = [model.word(piece.marks) for piece in read]
    sizes = [len(piece.text.split()) for piece in read]
    start, end = best_run([max(w * n, -BRIDGE) if n else model.tags.get(piece.tag, TAG)
                           for piece, w, n in zip(read, worth, sizes)])
    blocks, block = [], []
    for piece, weight in zip(read[start:end], worth[start:end]):
        if piece.breaks:
            blocks.append("".join(block))
            block = []
        if weight > 0:
            block.append(piece.text)
    blocks.append("".join(block))
    texts = (" ".join(html.unescape(text).split()) for text in blocks)
    return "\n\n".join(text for text in texts if text)


def page_text(model: ExtractionModel) -> Column:
    """Main text of column ``html``."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, model) for page in pages], dtype=object)

    return extract(F.coalesce(F.col("html"), F.lit("")))


def extract_pages(pages: DataFrame, sample_rows: int = 1_000) -> DataFrame:
    """Main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Weights come from at
    most ``sample_rows`` different pages with an article element, chosen by hash
    before any page is fetched; without any, words
    outside known boilerplate count as content.  Returns per row ``page_id``,
    ``url``, ``text`` (empty for null, empty or contentless pages) and
    ``n_chars``.
    """
    marked = (pages.filter(F.col("html").rlike("(?i)<(?:article|main)[ >]"))
              .select(F.xxhash64("html").alias("key"), "html"))
    chosen = marked.select("key").distinct().orderBy("key").limit(sample_rows)
    sample = marked.join(F.broadcast(chosen), "key").groupBy("key").agg(F.min("html").alias("html"))
    model = fit_extraction([row.html for row in sample.orderBy("key").collect()])
    return (pages.select("page_id", "url", page_text(model).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
