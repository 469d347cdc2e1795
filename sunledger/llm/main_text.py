"""Main text of web pages, chosen by text and punctuation ratios of tag paths.

Every block of text on a page belongs to a tag path, such as ``body/article/p``. Running
text sits on few paths that hold much text and punctuation per block; menus, notices and
adverts sit on paths of short fragments. The paths are rated over the whole page, so one
short paragraph stays with its long neighbours.

The element around the chosen paragraphs is the page's content, and all text in it is kept, such as
lists, tables and short headings. Parts that are marked as menus, adverts, comments and the like are left
out by their tag, or by a word in their class, id or role. Such a word doesn't count on headings, in names such
as ``no-sidebar``, or on an element with most of the page's sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A comment, a declaration or a tag; one that never closes runs to the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?。，、！？…]")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup: it ends only at their own end tag.
RAW = frozenset("script style textarea title xmp noembed noframes".split())
#: Elements inside a line of text; they neither start a block nor belong to a path.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold a page's main text.
ASIDE = frozenset(
    "head nav header footer aside form script style noscript template iframe object svg math textarea select button dialog menu title xmp noembed noframes audio video canvas".split()
)
#: Words in a class, id or role that mark the same.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs complementary contentinfo cookie cookies footer form header menu nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related search share sharing sidebar sidebars social sponsor sponsored subscribe".split()
)
#: The same for what readers wrote, however much it is.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
#: Words that turn a name such as ``no-sidebar`` or ``has-comments`` into a property of the whole element.
PROPERTY_WORDS = frozenset("can disabled enabled free has layout no non not supports with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements, and roles, that a page's author gives to its main text.
MAIN = frozenset(("article", "main"))
#: Start tags that end an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that an implied end does not reach across.
SCOPE = frozenset("article aside body div dl footer form header main nav ol section table td th ul".split())


#: How much more a path counts inside such an element.
MAIN_WEIGHT = 1.25


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    main: bool  # inside an element meant for main text
    nodes: tuple[int, ...]  # the elements of the path, by their number on the page
    marks: tuple[int, ...]  # those whose names mark them as no main text
    linked: bool  # all text is in links


class Element(NamedTuple):
    tag: str
    label: str
    aside: bool
    main: bool
    number: int
    marks: tuple[int, ...]


NOWHERE = Element("", "", False, False, 0, ())


def _names(attributes: str) -> list[list[str]]:
    """The words of each class, id and role."""
    values = (unescape(a or b or c).lower() for a, b, c in ATTRIBUTE.findall(attributes))
    return [words for value in values for name in value.split() if (words := [w for w in re.split(r"[^a-z0-9]+", name) if w])]


def _marked(names: list[list[str]], by: frozenset[str]) -> bool:
    return any(not by.isdisjoint(words) and PROPERTY_WORDS.isdisjoint(words) for words in names)


def blocks_of(html: str) -> Iterator[Block]:
    """The blocks of visible text in page order, without those of asides."""
    open_elements: list[Element] = []
    pieces: list[str] = []
    at, end, number, plain = 0, len(html), 0, False

    def block() -> Iterator[Block]:
        nonlocal plain
        text, linked = " ".join(unescape("".join(pieces)).split()), not plain
        pieces.clear()
        plain = False
        if text:
            path = [e for e in open_elements if e.tag not in INLINE]
            last = open_elements[-1] if open_elements else NOWHERE
            yield Block(tuple(e.label for e in path), text, last.main, tuple(e.number for e in path), last.marks, linked)

    while at < end:
        found = MARKUP.search(html, at)
        start = found.start() if found else end
        if start > at and not (open_elements and open_elements[-1].aside):
            pieces.append(html[at:start])
            plain = plain or not (html[at:start].isspace() or any(e.tag == "a" for e in open_elements))
        if not found:
            break
        at = found.end()
        closing, tag, attributes = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            yield from block()
        if closing:
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth].tag == tag:
                    if len(open_elements) - depth > 1 or open_elements[depth].aside or open_elements[depth].number in open_elements[depth].marks:
                        yield from block()
                    del open_elements[depth:]
                    break
                if tag in INLINE and open_elements[depth].tag not in INLINE:
                    break
            continue
        if tag in VOID or attributes.endswith("/") and tag in ("svg", "math"):
            continue
        if tag not in INLINE:
            ends = CLOSES.get(tag, {"p"})
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth].tag in ends:
                    del open_elements[depth:]
                    break
                if open_elements[depth].tag in SCOPE:
                    break
        names = _names(attributes) if "=" in attributes else []
        words = [word for name in names for word in name]
        above = open_elements[-1] if open_elements else NOWHERE
        # The root elements' classes describe the page, not a part of it.
        may_be_marked = bool(names) and tag not in ("html", "body") and tag not in HEADINGS
        aside = above.aside or tag in ASIDE or (may_be_marked and _marked(names, COMMENT_WORDS))
        number += 1
        marks = (*above.marks, number) if may_be_marked and _marked(names, ASIDE_WORDS) else above.marks
        if (aside, marks) != (above.aside, above.marks):
            yield from block()
        open_elements.append(Element(tag, ".".join([tag, *words]), aside, above.main or tag in MAIN or "main" in words or "articlebody" in words, number, marks))
        if tag in RAW:
            close = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, at)
            at = close.start() if close else end
    yield from block()


def without_marked(blocks: list[Block]) -> list[Block]:
    """The blocks outside marked elements.

    A mark doesn't count on an element with three sentences or more that are most of the page's.
    """
    reads = [b for b in blocks if len(b.text) >= 40 and PUNCTUATION.search(b.text)]
    held, sentences = Counter(), Counter()
    for b in reads:
        held.update(dict.fromkeys(b.marks, len(b.text)))
        sentences.update(b.marks)
    total = sum(len(b.text) for b in reads)
    void = {mark for mark, size in held.items() if 2 * size > total and sentences[mark] >= 3}
    return [b for b in blocks if void.issuperset(b.marks)]


def content_nodes(blocks: list[Block], chosen: list[bool]) -> set[int]:
    """Elements that directly hold chosen blocks, where these are most of the element's text."""
    size, own = Counter(), Counter()
    for b, is_chosen in zip(blocks, chosen, strict=True):
        for node in b.nodes:
            size[node] += len(b.text)
            own[node] += len(b.text) if is_chosen else 0
    around = {b.nodes[-2] for b, is_chosen in zip(blocks, chosen, strict=True) if is_chosen and len(b.nodes) > 1}
    return {node for node in around if 2 * own[node] > size[node]}


def path_scores(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """Rating of each tag path: smoothed text per block times smoothed punctuation.

    Ratios are smoothed over each block and its two neighbours on the page, so a heading
    or a short list between paragraphs is rated with them.
    """
    sums: dict[tuple[str, ...], list[float]] = {}
    for path, text, *_ in blocks:
        s = sums.setdefault(path, [0, 0, 0])
        s[0] += len(text)
        s[1] += len(PUNCTUATION.findall(text))
        s[2] += 1
    ratios = [(s[0] / s[2], s[1] / s[2]) for s in (sums[b.path] for b in blocks)]
    fused: dict[tuple[str, ...], float] = dict.fromkeys(sums, 0.0)
    for k, b in enumerate(blocks):
        near = ratios[max(0, k - 1) : k + 2]
        fused[b.path] += sum(r[0] for r in near) / len(near) * (1 + sum(r[1] for r in near) / len(near))
    return {path: total / sums[path][2] for path, total in fused.items()}


def main_text(html: str | None, threshold: float = 0.1) -> str:
    """The main text of a page, one block a line; empty if it has none.

    A path is chosen if its rating reaches ``threshold`` times the best one. Paths inside an
    ``article`` or ``main`` element are rated somewhat higher. All text in an element around chosen
    paths is kept; of text right in the page's body, that is all but blocks of links.
    """
    blocks = without_marked(list(blocks_of(html or "")))
    scores = path_scores(blocks)
    weighed = [scores[b.path] * (MAIN_WEIGHT if b.main else 1) for b in blocks]
    least = threshold * max(weighed, default=0.0)
    chosen = [score >= least for score in weighed]
    content = content_nodes(blocks, chosen)

    def kept(b: Block) -> bool:
        around = [label for label, node in zip(b.path, b.nodes, strict=True) if node in content]
        return any(label.split(".")[0] not in ("html", "body") for label in around) or (bool(around) and not b.linked)

    return "\n".join(b.text for b, is_chosen in zip(blocks, chosen, strict=True) if is_chosen or kept(b))


def extract_main_text(pages: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Main text of every page and its length in code points.

    One row per input row. A null or empty page, or one without text, gives an empty
    text of length 0. Other columns of ``pages`` are neither read nor returned.
    """

    @F.pandas_udf(StringType())
    def extracted(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, threshold) for page in html], dtype="object")

    texts = pages.select("page_id", "url", extracted("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
