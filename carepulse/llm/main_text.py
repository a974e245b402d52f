"""Extracting the main text of web pages by the distribution of text over their lines.

Markup is stripped to lines: one for each block element, each with the length of its text. Navigation,
adverts, forms, comments and other page furniture are left out, so they never part the text around
them. Where an ``<article>``, or else ``<main>``, holds most of the text, only its lines count. Lines that
consist mostly of links weigh nothing, unless they stand in an article or between the text lines of a
block. The lengths are summed over a sliding window of lines. The article begins where the sums surge
from nothing towards their highest point and ends where they dive back to nothing; all text between
these two points is kept.

An element is furniture by its kind, or if its class, id or role says so. Some words say it alone.
Others, such as "share", do so only among words on layout: "share-buttons" is furniture, "share prices"
is not.

Odd input: NULL html and pages without text give an empty text; elements that are never closed end
with the page; repeated and NULL page ids are kept row by row; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tables import long_rows, pages

WINDOW = 3

# Elements whose whole content is no text of the page.
HIDDEN = "script style noscript template svg head iframe object select textarea button canvas audio video math"
# Elements that stand within a line of text.
INLINE = "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr"
# Elements around the article, and the words that name such parts in class, id and role.
FURNITURE = "nav header footer aside form menu dialog"
FURNITURE_WORDS = "advert advertisement advertising adverts breadcrumb breadcrumbs comments consent cookie cookies disqus footer masthead nav navbar navigation newsletter pagination sidebar sponsored subscribe toolbar"
# These also have other meanings.
AMBIGUOUS_WORDS = "ad ads banner comment header menu notice popup promo promoted promotion related replies respond share sharing social sponsor widget"
LAYOUT_WORDS = "area bar block bottom box button buttons card center col column container fixed form global group holder icons inner item items left link links list mobile module outer page panel post posts reader right row section site slot sticky thread top unit user wrap wrapper"
# The text's own container can be named after what stands beside it, as in "with-sidebar".
TEXT_WORDS = "article body content entry has main no story text with without"
# Elements that hold running text: for them, no single word decides.
TEXT_BLOCKS = "article blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td"

# Elements that hold the lines of a text.
BLOCKS = "article main section div td"

_BLOCKS = frozenset(BLOCKS.split())
_HIDDEN, _INLINE, _FURNITURE = (frozenset(x.split()) for x in (HIDDEN, INLINE, FURNITURE))
_CERTAIN, _AMBIGUOUS, _LAYOUT, _TEXT, _TEXT_BLOCKS = (
    frozenset(x.split()) for x in (FURNITURE_WORDS, AMBIGUOUS_WORDS, LAYOUT_WORDS, TEXT_WORDS, TEXT_BLOCKS)
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAMES = re.compile(r"""(?<!\S)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.DOTALL
)
_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>" + ("|(?=<body[\\s>])" if name == "head" else ""), re.IGNORECASE) for name in _HIDDEN}


class Line(NamedTuple):
    text: str
    weight: int  # the length of its text outside links, 0 if most of it is links
    block: int  # the place of the innermost open block
    article: int  # the place of the outermost open article, 0 outside
    main: bool


def is_furniture(name: str, attributes: str) -> bool:
    """Whether an element's class, id or role names a part of the page around the text."""
    for values in _NAMES.findall(attributes):
        words = {w.lower() for w in _WORD.findall("".join(values))}
        known = words & (_CERTAIN | _AMBIGUOUS)
        if known and (words <= known | _LAYOUT or words & _CERTAIN and not words & _TEXT and name not in _TEXT_BLOCKS):
            return True
    return False


def text_lines(html: str) -> list[Line]:
    """The lines of a page outside its furniture."""
    lines: list[Line] = []
    blocks: list[tuple[str, int]] = []  # open blocks, each with its place in the page
    opened: Counter[str] = Counter()  # how many of each are open
    parts: list[str] = []
    linked = depth = at = article_at = 0
    inside = ""  # the element of furniture that the text stands in
    in_link = False

    def end_line():
        nonlocal parts, linked
        if not inside and (line := " ".join("".join(parts).split())):
            weight = len(line) - linked
            place = blocks[-1][1] if blocks else 0
            lines.append(Line(line, weight if 2 * weight >= len(line) else 0, place, article_at, opened["main"] > 0))
        parts, linked = [], 0

    def add(raw: str):
        nonlocal linked
        text = unescape(raw)
        parts.append(text)
        if in_link:
            linked += len(" ".join(text.split()))

    while tag := _MARKUP.search(html, at):
        if tag.start() > at:
            add(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in _INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                parts.append(" ")
            continue
        if name in _HIDDEN:
            if not closing:
                end = _END[name].search(html, at)
                at = end.end() if end else len(html)
            if name == "head":
                end_line()
            continue
        end_line()
        if name in _VOID:
            continue
        in_link = False
        if inside:
            if name == inside:
                depth += -1 if closing else 1
                inside = inside if depth else ""
        elif closing:
            while opened[name]:
                block, place = blocks.pop()
                opened[block] -= 1
                article_at = 0 if place == article_at else article_at
                if block == name:
                    break
        elif name not in ("body", "html", "main") and (name in _FURNITURE and not (name == "header" and article_at) or is_furniture(name, tag[3])):
            inside, depth = name, 1
        elif name in _BLOCKS:
            blocks.append((name, at))
            opened[name] += 1
            if name == "article":
                article_at = article_at or at
    add(html[at:])
    end_line()
    return lines


def of_the_article(lines: list[Line]) -> list[Line]:
    """The lines of the element that holds the article, or all if no element says so."""
    sizes: Counter[int] = Counter()
    for line in lines:
        sizes[line.article] += line.weight
    loose = sizes.pop(0, 0)
    if sizes:
        best, size = max(sizes.items(), key=lambda x: (x[1], -x[0]))
        if 2 * size >= loose:
            return [line for line in lines if line.article == best]
    return [line for line in lines if line.main] if sum(line.weight for line in lines if line.main) else lines


def weights(lines: list[Line]) -> list[int]:
    """The weight of each line; lines of links weigh a little in an article and between text lines of their block."""
    first, last = {}, {}
    for i, line in enumerate(lines):
        if line.weight:
            first.setdefault(line.block, i)
            last[line.block] = i
    return [line.weight or int(line.article > 0 or first.get(line.block, i) < i < last.get(line.block, i)) for i, line in enumerate(lines)]


def article(html: str | None, window: int = WINDOW) -> str:
    """The text between the surge and the dive around the window with the most text."""
    lines = of_the_article(text_lines(html or ""))
    own = weights(lines)
    sums = [sum(own[max(0, i - window + 1) : i + 1]) for i in range(len(own))]
    if not any(line.weight for line in lines):
        return ""
    peak = sums.index(max(sums))
    surge = next((i + 1 for i in range(peak, -1, -1) if not sums[i]), 0)
    dive = next((i for i in range(peak, len(sums)) if not sums[i]), len(sums))
    return "\n".join(line.text for line, weight in zip(lines[surge:dive], own[surge:dive]) if weight)


def extract(web: DataFrame) -> DataFrame:
    """Per row: ``page_id``, ``url`` and the main ``text`` of its ``html``."""

    def run(batches):
        for batch in batches:
            text = pa.array([article(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], names=["page_id", "url", "text"])

    columns = long_rows(web).select(F.col("page_id").cast("long").alias("page_id"), "url", F.col("html").cast("string").alias("html"))
    return columns.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every crawled page, with its length."""
    return extract(pages(spark, folder)).withColumn("n_chars", F.char_length("text").cast("long"))
