"""The main text of web pages, by two passes of rules over their blocks.

The first pass decides blocks by link density, length and density of stop words. Where no block of a page
reaches that density, as in a language without a list here, length alone decides. The second pass gives
undecided blocks, mostly short ones that say too little by themselves, the label of the nearest decided block.

Menus, footers and other elements that never hold main text are left out first. Words such as ``sidebar`` or
``comments`` in a class or id are evidence only: if nothing is left without such parts, they are read as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.common import slices

# Frequent function words of English, Spanish, French, German, Portuguese, Italian, Dutch, Polish and Russian.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it not of on or that the this to was were with "
    "al como con de del el en es la las lo los no para por que se su un una y "
    "au aux ce dans des du elle est et il la le les leur ne par pas pour qui sur une "
    "auf aus bei das dem den der die ein eine für im in ist mit nicht sich sie und von zu "
    "ao aos as com da das do dos e em mais na nas no nos não o os ou pela pelo são uma "
    "alla che con dei della di gli i il nel non per più sono un "
    "aan dat de een en het is met niet of op te van voor zijn "
    "ale co do i jak jest na nie od po się to w z za że "
    "а в для и из к как на не но о от по с что это".split()
)
# Quotes count only where an attribute's value begins.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)|[^>=]++)*+)>|<[!?][^>]*>""", re.DOTALL
)
_LINK = re.compile(r"<(/?)a(?=[\s>])", re.IGNORECASE)
_TEXT_ONLY = frozenset("script style textarea title iframe".split())
_SKIPPED = _TEXT_ONLY | {"noscript", "template", "svg", "select"}
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_OUTSIDE = frozenset("head nav footer aside menu dialog button".split())
_ARTICLE = frozenset(("article", "main"))
_PARTS = _OUTSIDE | _ARTICLE | {"form", "header", "div", "section", "ul", "ol", "dl", "table", "p", "figure"}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""", re.IGNORECASE)
_HINT = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|"
    r"notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=[\s_-]|$)",
    re.IGNORECASE,
)
_ABSENT = re.compile(r"(?:^|\s)(?:has|no|with|without|hide)[_-]\S*", re.IGNORECASE)
LONG, MOST_LINKS, LEAST_STOP_WORDS = 70, 0.5, 0.2


class Block(NamedTuple):
    """A block's text, its characters in links, the article it is in (0: none), and whether a class or id speaks against it."""

    text: str
    linked: int
    article: int
    doubtful: bool


def _hinted(attributes: str) -> bool:
    """Whether a class, id or role names a part beside the main text; ``has-sidebar`` or ``no-comments`` don't."""
    return any(_HINT.search(_ABSENT.sub(" ", "".join(names))) for names in _NAMES.findall(attributes))


def blocks(html: str) -> list[Block]:
    """The blocks of a page in order, without elements that never hold main text."""
    found: list[Block] = []
    # Name, article, in an element left out, doubtful.
    open_parts: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    pieces: list[str] = []
    linked, in_link, link_end, articles, at, end = 0, False, 0, 0, 0, len(html)

    def close() -> None:
        nonlocal linked
        _, article, outside, doubtful = open_parts[-1]
        text = "" if outside else " ".join(unescape("".join(pieces)).split())
        if text:
            found.append(Block(text, linked, article, doubtful))
        pieces.clear()
        linked = 0

    while at < end:
        token = _TOKEN.search(html, at)
        text = html[at : token.start()] if token else html[at:]
        if text:
            pieces.append(text)
            linked += len(" ".join(unescape(text).split())) if in_link else 0
        if not token:
            break
        at = token.end()
        closing, name = token[1], (token[2] or "").lower()
        if name in _SKIPPED:
            if not closing and not (name == "svg" and token[3].endswith("/")):
                stop = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = stop.end() if stop else end if name in _TEXT_ONLY else at
        elif name in _INLINE:
            if name == "a":
                in_link = not closing
                following = _LINK.search(html, at) if in_link else None
                link_end = following.start() if following and following[1] else 0
            elif name == "br":
                pieces.append(" ")
        elif name:
            close()
            # A link may hold whole blocks, but one that is never closed ends with its own.
            in_link = in_link and at <= link_end
            if name not in _PARTS:
                continue
            if closing:
                places = [k for k, part in enumerate(open_parts) if part[0] == name]
                if places:
                    del open_parts[places[-1] :]
            else:
                if name == "p" and open_parts[-1][0] == "p":
                    open_parts.pop()
                _, article, outside, doubtful = open_parts[-1]
                if name in _ARTICLE and not article:
                    articles += 1
                    article = articles
                outside = outside or name in _OUTSIDE or (name == "header" and not article)
                doubtful = (doubtful and name != "main") or name == "form" or _hinted(token[3])
                open_parts.append((name, article, outside, doubtful))
    close()
    return found


def _stop_words(text: str) -> float:
    words = text.lower().split()
    return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)


def decided(page: list[Block]) -> list[bool | None]:
    """The first pass: main text, not main text, or undecided, for each block.

    A long block without stop words is undecided inside an article and no main text elsewhere. An article
    without any decided text, and a page without articles and without any, count as main text but for links.
    """
    density = [_stop_words(block.text) if len(block.text) >= LONG else 0.0 for block in page]
    least = LEAST_STOP_WORDS if max(density, default=0.0) >= LEAST_STOP_WORDS else 0.0
    labels: list[bool | None] = []
    for block, share in zip(page, density, strict=True):
        if block.linked > MOST_LINKS * len(block.text):
            labels.append(False)
        elif len(block.text) < LONG:
            labels.append(None)
        else:
            labels.append(True if share >= least else None if block.article else False)
    settled = {block.article for block, label in zip(page, labels, strict=True) if label}
    if any(block.article for block in page):
        settled.add(0)
    return [True if label is None and block.article not in settled else label for block, label in zip(page, labels, strict=True)]


def inherited(labels: list[bool | None]) -> list[bool]:
    """The second pass: undecided blocks follow the nearest decided one; at equal distance, the one that is kept."""
    before = _distances(labels)
    after = reversed(_distances(labels[::-1]))
    return [min(pair, key=lambda x: (x[0], not x[1]))[1] for pair in zip(before, after, strict=True)]


def main_text(html: str) -> str:
    """The blocks of the main text in page order, one per line."""
    page = blocks(html)
    sure = [block for block in page if not block.doubtful]
    for candidates in (sure, page if any(len(block.text) >= LONG for block in page) else []):
        kept = inherited(decided(candidates))
        if any(kept):
            return "\n".join(block.text for block, keep in zip(candidates, kept, strict=True) if keep)
    return ""


def _distances(labels: list[bool | None]) -> list[tuple[int, bool]]:
    """Distance to the last decided block so far, and its label; a decided one is its own."""
    found, last = [], (len(labels) + 1, False)
    for label in labels:
        last = (last[0] + 1, last[1]) if label is None else (0, label)
        found.append(last)
    return found


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page, from its whole ``html``.

    White space inside a block is one space. A null or empty page, or one without main text, has an empty
    text. Between two decided neighbours at equal distance a short block follows the one that is kept.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [main_text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(step, "page_id long, url string, text string")
