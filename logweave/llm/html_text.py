"""Main text of web pages by scoring their element tree.

Paragraphs pass points for length and commas to the elements around them,
discounted by the share of their text that is links. The element with the best
score, or the article it belongs to, is kept with siblings that read like text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that never hold article text.
UNWANTED = frozenset("head nav footer aside form script style noscript template iframe object svg button select textarea menu dialog title".split())
#: Elements whose content is raw text up to their end tag.
RAW = frozenset("script style textarea title noscript iframe template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements of one kind end where the next one starts; paragraphs end at any block.
KINDS = {"p": "p", "li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td"}
#: Elements over whose start no element of these kinds ends.
BOUNDS = {"ul": ("li",), "ol": ("li",), "dl": ("dt",), "table": ("tr", "td", "p"), "tr": ("td",), "td": ("p",), "div": ("p",), "article": ("p",), "section": ("p",)}
#: Words that name text put beside an article, which may be longer than it.
REMARKS = frozenset("ad ads comment comments consent cookie cookies disqus gdpr respond".split())
#: Words that name other page furniture.
FIXTURES = frozenset(
    "banner breadcrumb breadcrumbs footer login masthead menu modal newsletter notice notification pagination popup related share sharing sidebar signup social"
    " subscribe toolbar widget".split()
)
FIXTURE_STEMS = ("advert", "nav", "promo", "sponsor")
#: Words that, beside those above, only say which piece of furniture it is.
PLACES = frozenset(
    "area article articles bar block blog body bottom box button buttons col column container content desktop div entry fb fixed floating form global google gpt group"
    " holder icon icons inner item items js label left link links list main message mobile news outer overlay page panel placeholder policy post posts primary reader"
    " right secondary section site slot space sticky stories text thread title top unit user widgets wp wrap wrapper zone".split()
)
#: Elements that are never furniture by name.
CONTENT = frozenset("html body main article".split())
#: The names and values of a tag's attributes. A quote only opens a value right after an equals sign.
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_RAW_END = {tag: re.compile(f"</{tag}", re.IGNORECASE | re.ASCII) for tag in RAW}
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.DOTALL)


@lru_cache(maxsize=100_000)
def furniture_kind(name: str) -> str:
    """``remark``, ``fixture`` or ``header`` if a whole class name, id or role says so, else empty.

    ``site-footer`` names a footer; ``has-footer`` and ``category-social`` say
    something else about their element.
    """
    kinds = set()
    for word in re.split("[_-]+", name.lower()):
        if word in REMARKS:
            kinds.add("remark")
        elif word in FIXTURES or word.startswith(FIXTURE_STEMS):
            kinds.add("fixture")
        elif word == "header":
            kinds.add("header")
        elif word not in PLACES and len(word) > 1 and not word[0].isdigit():
            return ""
    return next((kind for kind in ("remark", "fixture", "header") if kind in kinds), "")


@dataclass(slots=True)
class Furniture:
    """An element that is unwanted only by name, and how many characters outside links it holds."""

    start: int
    around: Furniture | None
    remark: bool
    in_article: bool
    chars: int = 0
    headline: bool = False


@dataclass(slots=True, eq=False)
class Element:
    """An open or closed element of a page.

    ``holder`` is the nearest element around it that is not inline, or itself;
    ``ends`` has the open element of each kind that the next of its kind ends.
    """

    tag: str
    parent: Element | None
    unwanted: bool = False
    furniture: Furniture | None = None
    in_article: bool = False
    holder: Element | None = None
    ends: dict[str, Element] = field(default_factory=dict)
    points: float = 0.0
    chars: int = 0
    linked: int = 0
    kept: bool = False
    branch: Element | None = None

    def __post_init__(self) -> None:
        around = self.parent
        self.in_article = self.tag in ("article", "main") or (around is not None and around.in_article)
        self.holder = around.holder if around and self.tag in INLINE else self
        kind, bounds = KINDS.get(self.tag), BOUNDS.get(self.tag, ())
        self.ends = around.ends if around else {}
        if kind or any(name in self.ends for name in bounds):
            self.ends = {name: element for name, element in self.ends.items() if name not in bounds}
        if kind:
            self.ends[kind] = self

    def score(self) -> float:
        """Points, discounted by link density."""
        return self.points * (1 - self.linked / max(1, self.chars))


@dataclass(slots=True)
class Block:
    """A run of text that no block-level tag interrupts."""

    element: Element
    text: str
    linked: int


@dataclass(slots=True)
class _Page:
    element: Element
    spared: frozenset[int] = frozenset()
    elements: list[Element] = field(default_factory=list)
    tags: Counter[str] = field(default_factory=Counter)
    furniture: list[Furniture] = field(default_factory=list)
    chars: int = 0
    article: set[str] = field(default_factory=set)
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split()) if self.parts else ""
        if text and not self.element.unwanted:
            self.blocks.append(Block(self.element.holder, text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def add(self, text: str) -> None:
        if text and not self.element.unwanted:
            self.parts.append(text)
            self.linked += len(text) if self.links else 0
            self.chars += 0 if self.links else len(text.strip())
        elif text and self.element.furniture and not self.links:
            self.element.furniture.chars += len(text.strip())

    def enter(self, element: Element) -> None:
        """Make an element the innermost open one."""
        self.element = element
        self.elements.append(element)
        self.tags[element.tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if there is one, and all in it."""
        while self.tags[tag]:
            last = self.element
            self.tags[last.tag] -= 1
            self.element = last.parent or last
            if last.tag == tag:
                break

    def open(self, tag: str, attributes: str, start: int) -> None:
        before = self.element.ends.get(KINDS.get(tag, "p")) if tag not in INLINE else None
        if before:
            self.close(before.tag)
        around = self.element.furniture
        if tag in UNWANTED or (self.element.unwanted and not around) or (tag == "header" and not self.element.in_article):
            self.enter(Element(tag, self.element, True))
            return
        named = attributes and tag not in CONTENT and start not in self.spared
        values = ["".join(texts) for name, *texts in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role")] if named else []
        kinds = {furniture_kind(name) for value in values for name in value.split()}
        if "remark" in kinds or "fixture" in kinds or ("header" in kinds and not self.element.in_article):
            around = Furniture(start, around, "remark" in kinds, self.element.in_article)
            self.furniture.append(around)
        elif tag in ("h1", "p") and tag not in self.article and not around and self.element.in_article:
            self.article.add(tag)
        if tag == "h1" and around:
            around.headline = True
        self.enter(Element(tag, self.element, around is not None, around))

    def misnamed(self) -> frozenset[int]:
        """Starts of the elements that are named like furniture but hold the article.

        Those with most of the page's text do, where remarks don't count as text
        of the page or of what is around them. Remarks, which may be longer than
        the article, only do if the page's headline is in them. Where an article
        element has the headline and paragraphs, nothing outside it is taken for
        the article.
        """
        rest = self.chars
        for item in reversed(self.furniture):
            if item.around:
                item.around.headline |= item.headline
            if item.around and (item.around.remark or not item.remark):
                item.around.chars += item.chars
            elif not item.around and (not item.remark or item.headline):
                rest += item.chars
        return frozenset(
            item.start
            for item in self.furniture
            if (item.in_article or len(self.article) < 2) and (item.headline if item.remark else 2 * item.chars > rest)
        )


def read_page(page: str) -> _Page:
    """Elements of a page and its text blocks in order, without blocks in unwanted elements.

    An element that is unwanted by name stays if it holds the article.
    """
    state = _read(page, frozenset())
    spared = state.misnamed() if state.furniture else None
    return _read(page, spared) if spared else state


def _read(page: str, spared: frozenset[int]) -> _Page:
    state, position = _Page(Element("", None), spared), 0
    state.elements.append(state.element)
    while match := _MARKUP.search(page, position):
        state.add(page[position : match.start()])
        position = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            state.add(" ")
            continue
        if tag not in INLINE:
            state.end_block()
        if tag == "a":
            state.links = 0 if match[1] else 1
        if match[1]:
            state.close(tag)
        elif tag in RAW:
            end = _RAW_END[tag].search(page, position)
            position = end.start() if end else len(page)
            state.enter(Element(tag, state.element, True))
        elif tag not in VOID:
            state.open(tag, match[3], match.start())
    state.add(page[position:])
    state.end_block()
    return state


def main_text(page: str | None) -> str:
    """The article of a page as one line of text; empty if there is none, or for a null page.

    The time taken grows with the length of the page, however deep its elements lie.
    """
    found = read_page(page or "")
    if not found.blocks:
        return ""
    for block in found.blocks:
        points = 1 + block.text.count(",") + min(len(block.text) / 100, 3.0) if len(block.text) >= 25 else 0.2
        at = block.element
        if at.tag in ("p", "pre", "blockquote", "li", *HEADINGS):
            at = at.parent or at
        at.chars += len(block.text)
        at.linked += block.linked
        for share in (1, 2, 6, 9, 12):
            at.points += points / share
            at = at.parent
            if at is None:
                break
    for element in reversed(found.elements):  # parents come before what is in them
        if element.parent:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
    scored = [element for element in found.elements if element.chars]
    best = max(scored, key=lambda e: (e.score() * (1.5 if e.tag in ("article", "main") else 1), e.chars))
    around = {}
    at: Element | None = best
    while at is not None:
        around.setdefault(at.tag, at)
        at = at.parent
    best = around.get("article") or around.get("main") or best
    least = max(10.0, best.score() * 0.2)
    for element in found.elements:
        element.kept = element is best or (element.parent is not None and element.parent.kept)
        apart = element.parent is None or element.parent is best.parent or (best.tag == "main" and element.parent is best)
        element.branch = element if apart else element.parent.branch

    def kept(block: Block) -> bool:
        at = block.element.branch
        if block.element.kept:
            # Lists of links stand in the main part of a page too, beside the article.
            return best.tag != "main" or at is best or at.tag in HEADINGS or 2 * at.linked <= at.chars
        if at.parent is None or best.tag in ("article", "body", "html", "", "main"):
            return False
        reads = at.tag in ("p", *HEADINGS) and block.linked < 0.25 * len(block.text) and (at.tag != "p" or len(block.text) > 80)
        return reads or (at.tag == best.tag and at.score() >= least)

    return " ".join(block.text for block in found.blocks if kept(block))


def extracted_text(page: str | Column) -> Column:
    """Column with the main text of HTML pages."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype="object")

    return extract(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", extracted_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
