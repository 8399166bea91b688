"""The main text of web pages, found by tag-path ratios.

All text blocks of a page with the same path of tags from the root form a group.
A path's ratio is its text length per block, its second ratio the punctuation per
block; both are smoothed over neighbouring blocks and multiplied.  Running text
gives high values, link lists and labels low ones.  Blocks above a threshold show
where the article is: the innermost section that holds nearly all of their text,
widened to the article or main element around it.  A page without such an element
gives the section that holds all of these blocks and the headline before them; of
the page's body, only the headline is added.
Every block of that section belongs to the article, short ones too, except those
in menus and in parts whose names speak of adverts, comments and the like.

A name is weak evidence: themes also call a whole page "no-sidebar", and some pages
are one form.  So the path scores come first, and a part that holds most of the
high-scoring text and the headline belongs to the article, whatever its name.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barsmith.llm.storage import read_table

HELD_SHARE = 0.8
# A named part with this share of the high-scoring text is no side matter.
WRAPPING_SHARE = 0.5
SMOOTHING = np.array([0.25, 0.5, 0.25])

# Elements by their role, after the HTML standard.
RAW = ("script", "style", "title", "noscript", "template", "textarea", "iframe", "svg")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var".split())
SECTIONS = frozenset("html body main article section div td center".split())
NOT_ARTICLE = frozenset("nav footer aside menu dialog button select head".split())
NOT_ARTICLE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert "
                              "menu form".split())
# Words of a class or id that name the head of an article, not that of a page.
ARTICLE_HEAD_NAMES = frozenset("post entry article story content".split())
# Words of a class or id that mark a part outside the article.
NOT_ARTICLE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner sponsor sponsored promo cookie cookies consent gdpr "
    "notice newsletter subscribe signup comment comments disqus respond sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer header masthead share sharing social related popup "
    "modal overlay widget toolbar paywall".split())
# What a start tag ends, if it is still open.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",), "body": ("head",)}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(RAW)})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[!?/a-z][^>]*(?:>|\Z)", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")


@dataclass(eq=False)
class Element:
    """``outside``: surely no part of the article; ``named``: called something else by its marks."""

    tag: str
    parent: Element | None
    outside: bool = False
    named: bool = False
    path: str = field(init=False)
    weight: float = 0.0

    def __post_init__(self) -> None:
        self.path = f"{self.parent.path}/{self.tag}" if self.parent else self.tag

    def upwards(self) -> Iterator[Element]:
        """The element and all around it."""
        at: Element | None = self
        while at:
            yield at
            at = at.parent


@lru_cache(4096)
def _attributes(text: str) -> tuple[bool, frozenset[str], frozenset[str]]:
    """Whether an element is hidden, the words of its class and id, and its roles."""
    values = {name.lower(): value.strip("\"'").lower() for name, value in _ATTRIBUTE.findall(text)}
    hidden = ("hidden" in values or values.get("aria-hidden") == "true"
              or "display:none" in values.get("style", "").replace(" ", ""))
    words = re.split(r"[^a-z0-9]+", f"{values.get('class', '')} {values.get('id', '')}")
    return hidden, frozenset(words), frozenset(values.get("role", "").split())


def _marks(tag: str, attributes: str, parent: Element) -> tuple[bool, bool]:
    """Whether an element is surely outside the article, and whether its names say so."""
    hidden, words, roles = _attributes(attributes)
    if tag in NOT_ARTICLE or hidden and tag not in ("html", "body"):
        return True, False
    if tag in ("html", "body", "article", "main"):
        return False, False
    found = words & NOT_ARTICLE_NAMES | {tag} & {"header", "form"}
    # The head of an article names it, the head of a page does not.
    if found == {"header"} and (words & ARTICLE_HEAD_NAMES or "/article" in parent.path or "/main" in parent.path):
        found = set()
    return False, bool(found) or not NOT_ARTICLE_ROLES.isdisjoint(roles)


def text_blocks(page: str) -> list[tuple[Element, str]]:
    """The page's text blocks in order, each with the innermost block element around it."""
    open_now = Element("html", None)
    blocks: list[tuple[Element, str]] = []
    held: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text and not open_now.outside:
            blocks.append((open_now, text))

    def close(tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        nonlocal open_now
        at = open_now
        while at.parent and at.tag not in tags and at.tag not in within:
            at = at.parent
        if at.parent and at.tag in tags:
            open_now = at.parent

    done = 0
    for found in _TOKEN.finditer(page):
        held.append(page[done:found.start()])
        done = found.end()
        tag, is_inline = (found[3] or "").lower(), False
        if tag == "br":
            held.append(" ")
        if not tag or tag in VOID or tag == "html" or tag in INLINE and not (
                found[4] and not open_now.outside and any(_marks(tag, found[4], open_now))):
            if tag == "hr":
                flush()
            continue
        if tag in INLINE:
            # Marked as no part of the text; its end tag is met as that of a block.
            tag, is_inline = f"inline-{tag}", True
        flush()
        if found[2]:
            close((tag,))
            continue
        close(("p",), SECTIONS | {"li", "td", "th"})
        if tag in CLOSES:
            close(CLOSES[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        if not found[4].endswith("/"):
            outside, named = _marks(tag, found[4], open_now)
            open_now = Element(tag, open_now, open_now.outside or outside or is_inline, named)
    held.append(page[done:])
    flush()
    return blocks


def path_scores(blocks: list[tuple[Element, str]]) -> np.ndarray:
    """Each block's smoothed product of its path's text and punctuation ratios."""
    _, path = np.unique([e.path for e, _ in blocks], return_inverse=True)
    number = np.bincount(path)
    length = np.bincount(path, [len(t) for _, t in blocks]) / number
    stops = np.bincount(path, [1 + len(PUNCTUATION.findall(t)) for _, t in blocks]) / number

    def smooth(values: np.ndarray) -> np.ndarray:
        return np.convolve(np.pad(values, 1, mode="edge"), SMOOTHING, "valid")

    return smooth(length[path]) * smooth(stops[path])


def _weigh(blocks: list[tuple[Element, str]]) -> float:
    """Give every element the length of the high-scoring text in it; the length of all."""
    scores = path_scores(blocks)
    for element, _ in blocks:
        for at in element.upwards():
            at.weight = 0.0
    total = 0.0
    for (element, text), high in zip(blocks, scores >= min(scores.mean(), scores.max())):
        if high:
            total += len(text)
            for at in element.upwards():
                at.weight += len(text)
    return total


def _article_blocks(blocks: list[tuple[Element, str]]) -> list[tuple[Element, str]]:
    """Blocks outside all named parts but those that the article itself lies in."""
    if not any(at.named for element, _ in blocks for at in element.upwards()):
        return blocks
    total = _weigh(blocks)
    # Comments can be longer than what they are about, but do not hold its headline.
    for heads in (("h1", "main"), ("article",), ("html",)):
        start = [element for element, _ in blocks if any(at.tag in heads for at in element.upwards())]
        if start:
            break
    if heads == ("article",):
        start = start[:1]
    # Without any of these, a part must hold all of the high-scoring text.
    share = 1 if heads == ("html",) else WRAPPING_SHARE
    around = {id(at) for element in start for at in element.upwards() if at.weight >= share * total}
    return [(element, text) for element, text in blocks
            if not any(at.named and id(at) not in around for at in element.upwards())]


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty for a page without text."""
    blocks = _article_blocks(text_blocks(page or ""))
    if not blocks:
        return ""
    total = _weigh(blocks)
    section = _innermost(blocks, HELD_SHARE * total)
    around = next((s for s in _sections(section) if s.tag in ("article", "main")), None)
    section = around or _innermost(blocks, total)
    inside = [section in _sections(e) for e, _ in blocks]
    titles = [i for i, (e, _) in enumerate(blocks) if e.tag == "h1"]
    if not around and not any(inside[i] for i in titles):
        for i in [i for i in titles if i < inside.index(True)][-1:]:
            inside[i] = True
            both = next(s for s in _sections(section) if s in _sections(blocks[i][0]))
            if both.tag not in ("html", "body"):
                inside = [both in _sections(e) for e, _ in blocks]
    return "\n".join(t for (_, t), own in zip(blocks, inside) if own)


def _innermost(blocks: list[tuple[Element, str]], weight: float) -> Element:
    """The innermost section of at least this weight; its depth is its path's."""
    return max((s for e, _ in blocks for s in _sections(e) if s.weight >= weight),
               key=lambda s: s.path.count("/"))


def _sections(element: Element) -> list[Element]:
    return [at for at in element.upwards() if at.tag in SECTIONS]


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` by ``text`` and ``n_chars`` (code points of the text).

    Other columns stay, but for earlier ones of these two names.  A null page has an
    empty text; rows that repeat an id are pages of their own.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(page) for page in batch[html_col].to_pylist()]
            yield (batch.select(kept).append_column("text", pa.array(text, pa.string()))
                   .append_column("n_chars", pa.array([len(t) for t in text], pa.int64())))

    schema = pages.select(kept).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*kept, html_col).mapInArrow(apply, schema)


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every one of the ``pages``."""
    return extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
