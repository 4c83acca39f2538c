"""Visible text of web pages, laid out as a text browser would show it.

Elements are opened and closed by HTML's rules, with the end tags that authors leave out implied.
Text of invisible elements is skipped and all other text is kept, in page order: blocks stand on lines
of their own, paragraphs are set apart, list items get bullets or numbers, and the cells of a table are
aligned in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelnet.llm.storage import keep_batches_small
from reelnet.session import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INVISIBLE = set("head iframe noscript object script style template title".split())
#: Blank lines around a block: none, but a new line; or one.
LINES = set("address article aside body caption dd details dialog div dt fieldset figcaption figure footer form header hgroup html "
            "legend li main nav option section summary tbody tfoot thead tr".split())
SPACED = set("blockquote dl h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
BLOCKS = LINES | SPACED
#: Opening one of these ends the open elements named, up to the nearest boundary.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}), "tbody": ({"tbody", "thead", "tfoot"}, {"table"}), "thead": ({"tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}), "body": ({"head"}, set()),
}
ROWS = {"tr", "tbody", "thead", "tfoot"}
_ENDS_PARAGRAPH = BLOCKS - {"caption", "tbody", "tfoot", "thead", "tr", "body", "html", "option", "legend"}
_PARAGRAPH_BOUNDARY = {"table", "td", "th", "caption", "button"}
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: Cells are padded to their column's width up to this many characters.
WIDEST = 40


class _Flow:
    """Text of one page or table cell, with white space collapsed across its parts."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.blank, self.prefix = 0, True, ""

    def gap(self, lines: int) -> None:
        self.breaks, self.blank = max(self.breaks, lines), True

    def write(self, text: str, exact: bool = False) -> None:
        if not exact:
            text = _SPACE.sub(" ", text)
            if self.blank:
                text = text.removeprefix(" ")
        if not text:
            return
        if self.parts:
            self.parts.append("\n" * self.breaks)
        self.parts += [self.prefix, text]
        self.breaks, self.prefix, self.blank = 0, "", text[-1] in " \n"

    def text(self) -> str:
        return "\n".join(line.rstrip(" ") for line in "".join(self.parts).split("\n")).strip("\n")


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.count: Counter[str] = Counter()  # of open elements by name, so that deep nesting is not searched for each tag
        self.hidden = 0  # depth from which on elements are invisible; 0: none
        self.flows, self.tables, self.lists = [_Flow()], [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ROWS:
            self._end_open({"td", "th"}, {"table"})
        if tag in ROWS - {"tr"}:
            self._end_open({"tr"}, {"table"})
        if tag in IMPLIED_END:
            self._end_open(*IMPLIED_END[tag])
        elif tag not in VOID and "head" in self.open[-1:] and tag not in INVISIBLE:
            self._close("head")
        if tag in _ENDS_PARAGRAPH:
            self._end_open({"p"}, _PARAGRAPH_BOUNDARY)
        flow = self.flows[-1]
        if not self.hidden:
            if tag == "br":
                flow.breaks, flow.blank = flow.breaks + 1, True
            elif tag in BLOCKS:
                flow.gap(2 if tag in SPACED and not (tag in ("ul", "ol", "menu") and self.lists) else 1)
        if tag in VOID:
            return
        self.open.append(tag)
        self.count[tag] += 1
        if self.hidden:
            return
        given = dict(attrs)
        if tag in INVISIBLE or "hidden" in given or _HIDING.search(given.get("style") or ""):
            self.hidden = len(self.open)
        elif tag in ("ul", "ol", "menu"):
            start = given.get("start") or ""
            self.lists.append(int(start) if tag == "ol" and re.fullmatch("[0-9]{1,9}", start) else 1 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            if number is not None:
                self.lists[-1] += 1
            flow.prefix = "  " * (len(self.lists) - 1) + ("- " if number is None else f"{number}. ")
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(_Flow())

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            self._close(tag)
        elif tag in ("p", "br") and not self.hidden:
            self.flows[-1].gap(2 if tag == "p" else 1)

    def handle_data(self, data: str) -> None:
        if self.open[-1:] == ["head"] and data.strip():
            self._close("head")  # text is never part of the head
        if not self.hidden:
            self.flows[-1].write(data, self.count["pre"] > 0 or self.count["textarea"] > 0)

    def _end_open(self, tags: set[str], boundary: set[str]) -> None:
        if not any(self.count[t] for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i] in tags:
                while len(self.open) > i:
                    self._pop()
                return
            if self.open[i] in boundary:
                return

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` and all in it; inside a table cell only what the cell holds."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i] == tag:
                while len(self.open) > i:
                    self._pop()
                return
            if self.open[i] in ("td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def _pop(self) -> None:
        tag = self.open.pop()
        self.count[tag] -= 1
        if self.hidden:
            if len(self.open) < self.hidden:
                self.hidden = 0
            return
        if tag in ("td", "th") and self.tables:
            self.tables[-1][-1].append(self.flows.pop().text())
        flow = self.flows[-1]
        if tag == "table":
            rows = [r for r in self.tables.pop() if any(r)]
            if rows:
                flow.gap(1)
                flow.write(aligned(rows), exact=True)
        if tag in ("ul", "ol", "menu"):
            self.lists.pop()
        if tag in BLOCKS:
            flow.gap(2 if tag in SPACED and not (tag in ("ul", "ol", "menu") and self.lists) else 1)

    def text(self) -> str:
        while self.open:
            self._pop()
        return self.flows[0].text()


def aligned(rows: list[list[str]]) -> str:
    """Cells in columns two blanks apart; a cell of several lines makes its row as high."""
    cells = [[c.split("\n") for c in row] for row in rows]
    widths: list[int] = []
    for row in cells:
        widths += [0] * (len(row) - len(widths))
        for i, lines in enumerate(row):
            widths[i] = max(widths[i], min(WIDEST, max(map(len, lines))))
    out = []
    for row in cells:
        for k in range(max(map(len, row), default=0)):
            out.append("  ".join((c[k] if k < len(c) else "").ljust(w) for c, w in zip(row, widths)).rstrip())
    return "\n".join(out)


def render(html: str | None) -> str | None:
    """Visible text of one page; null stays null."""
    if html is None:
        return None
    page = _Page()
    page.feed(html)
    page.close()
    return page.text()


def visible_text(html: Column) -> Column:
    """The visible text of each page; null for null, empty for a page without any."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([render(p) for p in pages], dtype=object)

    return texts(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every fetched page."""
    keep_batches_small(spark)
    pages = read_table(spark, root, "pages")
    return pages.select("page_id", visible_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
