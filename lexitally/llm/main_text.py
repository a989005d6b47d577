"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks at block-level tags. The first pass decides the clear cases from
stop-word density, length and link density, and from the landmark the block stands in
(an article, or a menu, footer, advert, form, comment list and the like). The second pass
gives each block left undecided, mostly short ones, the label of its nearest decided
neighbours.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.words import slices

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was "
    "we were which will with you au aux avec ce ces dans des du elle en est et il ils je la le les leur mais ne nous on ou par pas "
    "pour que qui sa se ses son sur un une vous aber als auch auf aus bei das dem den der die ein eine einen er es für im ist mit "
    "nach nicht noch sich sie sind und von war wie wir zu zum zur al como con de del el ella ellos era es esta este fue ha han las "
    "lo los más no o para pero por se sin su sus te una y".split(" ")
)
#: Words: stop-word share and length that make a block outside an article text, link share that makes it none.
LEAST_STOP_WORDS, LEAST_WORDS, MOST_LINKED = 0.2, 15, 0.4

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_ENDS = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "noscript", "template", "textarea", "select", "svg", "iframe", "title")}
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split(" "))
_OUTSIDE = frozenset("nav footer aside form menu dialog button head".split(" "))
_INSIDE = frozenset(("article", "main"))
_NAMED = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|overlay|newsletter|subscribe|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|pagination|masthead|header|footer|toolbar|share|social|related|recommended|widget|"
    r"comments?|replies|disqus|respond|login|signup|search|contentinfo|complementary)(?![a-z])"
)
_LABELS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split(" "))


def _landmark(tag: str, attributes: str, now: int) -> int:
    """1 inside an article, -1 in a part that isn't main text, 0 elsewhere."""
    if now < 0 or tag in _OUTSIDE or (tag == "header" and now == 0):
        return -1
    if attributes and tag not in ("html", "body"):
        if _HIDDEN.search(attributes):
            return -1
        if tag not in _INSIDE and any(_NAMED.search(value.lower()) for value in _LABELS.findall(attributes)):
            return -1
    return 1 if tag in _INSIDE else now


def blocks(page: str) -> Iterator[tuple[str, int, int]]:
    """``(text, linked characters, landmark)`` of each non-empty block, in page order."""
    parts, linked, links = [], 0, 0
    opened: list[tuple[str, int]] = []
    place, at = 0, 0

    def block():
        return " ".join(html.unescape("".join(parts)).split()), linked, place

    while True:
        token = _TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        parts.append(text)
        linked += len(text) if links else 0
        if token is None:
            break
        at = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        if tag in _ENDS and not closing:
            end = _ENDS[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _INLINE or (opened and opened[-1][0] == tag):
            yield block()
            parts, linked = [], 0
            if not closing and tag not in _VOID and tag != "p":
                opened.append((tag, place))
                place = _landmark(tag, attributes, place)
            elif closing and any(tag == name for name, _ in opened):
                while opened:
                    name, place = opened.pop()
                    if name == tag:
                        break
    yield block()


def main_text(page: str | None) -> str:
    """The text blocks of a page joined by line feeds; empty if there are none."""
    found = [b for b in blocks(page or "") if b[0]]
    labels: list[bool | None] = []
    for text, linked, place in found:
        words = text.lower().split()
        if place < 0 or linked > MOST_LINKED * len(text):
            labels.append(False)
        elif place > 0:
            labels.append(True)
        elif len(words) < LEAST_WORDS:
            labels.append(None)
        else:
            labels.append(sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * len(words))
    return "\n".join(text for (text, _, _), good in zip(found, inherited(labels)) if good)


def inherited(labels: list[bool | None]) -> list[bool]:
    """Give each undecided block the label of its neighbours.

    Where the nearest decided blocks on both sides differ, the closer one counts, and text
    wins a tie. Without any decided block there is no main text.
    """
    decided = [i for i, label in enumerate(labels) if label is not None]
    out, after = [], 0
    for i, label in enumerate(labels):
        while after < len(decided) and decided[after] < i:
            after += 1
        if label is None:
            near = [(abs(j - i), not labels[j]) for j in decided[max(after - 1, 0) : after + 1]]
            label = bool(near) and not min(near)[1]
        out.append(label)
    return out


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)`` per page.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by one line feed. A null page is an empty one and has empty text.
    Repeated rows are extracted each; other columns are ignored; an empty table gives an
    empty result.
    """
    source = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html")
    )
    texts = source.mapInArrow(_extract, "page_id long, url string, text string")
    return texts.select(
        F.col("page_id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars")
    )
