"""Extract the main text of web pages by the distribution of text over their lines.

Markup is stripped and every block of text takes one line. Text lengths are
summed over a sliding window of lines: where the sum surges the article
starts, and where it dives to zero the article ends. Boundaries between parts
of a page count as empty lines, so that surges and dives fall on them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.batches import slices

#: Lines in a window, and empty lines between two parts of a page.
WINDOW = 3
#: Characters outside links that make a window surge on pages that mark no article.
SURGE = 80
#: Share of the longest stretch's text that another stretch needs to belong to the article.
SHARE = 0.2

#: Elements without text of their own, and those that end by themselves.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OPTIONAL_END = frozenset("p li dt dd tr td th".split())
#: Elements whose start and end also end a line.
BLOCKS = OPTIONAL_END - {"td", "th"} | frozenset(
    "address article aside blockquote body caption center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend main menu nav ol pre section summary table tbody tfoot thead ul".split()
)
#: Elements that divide a page into parts.
PARTS = frozenset("article aside div footer header main nav section table".split())
#: Never part of an article.
DROPPED = frozenset(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title video".split()
)
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in class names and ids of menus, headers, footers, sidebars, notices, adverts, forms and reader comments.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer"
    " disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination paywall popup promo"
    " promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription"
    " toolbar topbar widget".split()
)
#: Beside such a word, a name tells about the rest of the page ("has-sidebar") or about the article ("post-header").
ABOUT_REST, ABOUT_ARTICLE = frozenset("closed has no open with without".split()), frozenset("article content entry post story".split())
#: Marks of the article, the surest first.
MARKS = ("article", "main", "named")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=10_000)
def _names(value: str) -> tuple[bool, bool]:
    """Whether class names or an id tell that an element is no article text, or that it holds the article."""
    dropped = marked = False
    for name in value.split():
        words = {word.lower() for word in _WORD.findall(name)}
        if not words & ABOUT_REST:
            found = words & DROPPED_NAMES
            dropped |= bool(found) and not (found == {"header"} and words & ABOUT_ARTICLE)
            marked |= bool(words & ABOUT_ARTICLE) and not found
    return dropped, marked


class Line(NamedTuple):
    """A block of text: characters in links, the number of its line, whether it is a page title, and the marked parts it is in."""

    text: str
    linked: int
    place: int
    title: bool
    parts: tuple[int, ...]


class _Open(NamedTuple):
    """An open element with what it passes on to the text in it."""

    tag: str
    dropped: str
    link: bool
    title: bool
    parts: tuple[int, ...]


class PageLines(HTMLParser):
    """Strips the markup of one page and collects its lines."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [_Open("", "", False, False, (0,) * len(MARKS))]
        self.text: list[str] = []
        self.linked = self.place = self.count = 0
        self.closed = False
        self.feed(html)
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append(Line(text, self.linked, self.place, self.open[-1].title, self.open[-1].parts))
            self.place += 1
            self.closed = False
        self.text, self.linked = [], 0

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.text.append(data)
            self.linked += len(data.strip()) if self.open[-1].link else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
            self._close("p")
        if tag in VOID or tag == "td" or tag == "th":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in OPTIONAL_END or tag == "a":
            self._close(tag)
        above, known = self.open[-1], dict(attrs)
        dropped, marked = _names(f"{known.get('class') or ''} {known.get('id') or ''}") if attrs and tag not in ("html", "body") else (False, False)
        role = (known.get("role") or "").lower()
        if above.dropped == "form" and tag in ("article", "main"):
            above = above._replace(dropped="")  # some sites put whole pages into a form
        hidden = "hidden" in known or "display:none" in (known.get("style") or "").replace(" ", "").lower()
        if dropped or hidden or tag in DROPPED or role in DROPPED_ROLES or tag == "header" and not any(above.parts[:2]):
            above = above._replace(dropped=above.dropped or tag)
        if not above.dropped and tag in PARTS:
            if self.closed:
                self.place += WINDOW
            self.closed = False
        marks = (tag == "article" or role == "article", tag == "main" or role == "main", marked or known.get("itemprop") == "articleBody")
        if any(marks):
            self.count += 1
            above = above._replace(parts=tuple(part or self.count * mark for part, mark in zip(above.parts, marks)))
        self.open.append(_Open(tag, above.dropped, above.link or tag == "a", above.title or tag == "h1", above.parts))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost element of this name; only the end of a part of the page reaches beyond a part."""
        for i in range(len(self.open) - 1, 0, -1):
            found = self.open[i]
            if found.tag == tag:
                self.closed |= tag in PARTS and not found.dropped
                del self.open[i:]
                return
            if found.tag in PARTS and tag not in PARTS and tag not in ("body", "html", "form"):
                return
            if tag in OPTIONAL_END and found.tag in ("ul", "ol", "dl"):
                return


def _stretches(lengths: np.ndarray) -> list[tuple[int, int]]:
    """(surge, dive) line numbers between which no window of lines is empty."""
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))  # sums[i]: the window that ends with line i
    rises = np.flatnonzero(np.diff(np.r_[0, sums > 0, 0]))
    return [(start, end - WINDOW + 1) for start, end in zip(rises[::2].tolist(), rises[1::2].tolist())]


def main_lines(lines: list[Line]) -> list[Line]:
    """The lines of the article.

    On pages that mark articles, lines outside the longest one weigh nothing.
    On others, links weigh nothing, the stretch with the most text counts, and
    others do that hold a good share of as much or the title right before it.
    """
    for i in range(len(MARKS)):
        sizes: defaultdict[int, int] = defaultdict(int)
        for line in lines:
            sizes[line.parts[i]] += len(line.text) * (line.parts[i] > 0)
        if sizes and max(sizes.values()):
            chosen = max(sizes, key=lambda part: (sizes[part], -part))
            lines = [line for line in lines if line.parts[i] == chosen]
            marked = True
            break
    else:
        marked = False
    if not lines:
        return []
    first = lines[0].place
    lengths = np.zeros(lines[-1].place - first + 1, np.int64)
    for line in lines:
        lengths[line.place - first] = len(line.text) - (0 if marked else min(line.linked, len(line.text)))
    stretches = _stretches(lengths)
    if not stretches:
        return []
    totals = [int(lengths[start:end].sum()) for start, end in stretches]
    least = 1 if marked else max(min(SURGE, max(totals)), SHARE * max(totals))
    surging = [i for i, total in enumerate(totals) if total >= least]
    start, end = stretches[surging[0]][0], stretches[surging[-1]][1]
    if surging[0]:
        before = stretches[surging[0] - 1][0]
        start = next((line.place - first for line in lines if line.title and before <= line.place - first < start), start)
    return [line for line in lines if start <= line.place - first < end]


def extract_text(html: str | None) -> str:
    """The main text of one page, one block a line; empty for pages without text."""
    return "\n".join(line.text for line in main_lines(PageLines(html or "").lines))


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col``, the main text of ``html_col``, in place of that column.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks. Null, empty and textless pages
    give an empty text. Repeated rows stay, an empty table gives an empty
    result, and all other columns are kept; one named ``text_col`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, html_col):
            texts = pa.array(map(extract_text, part.column(html_col).to_pylist()), pa.string())
            yield pa.record_batch([*(part.column(c) for c in kept), texts], [*kept, text_col])

    rows = pages.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{html_col}`"))
    schema = rows.select(*(F.col(f"`{c}`") for c in kept), F.lit("").cast("string").alias(text_col)).schema
    return rows.mapInArrow(run, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    found = extract(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
