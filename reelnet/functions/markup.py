"""Wiki markup expressions: section cutting, link unwrapping and cleaning."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PLOT_HEADINGS = ("Plot", "Synopsis", "Plot summary")

# '[[target|shown]]' or '[[target]]', where neither part holds '[', ']' or another '|'.
LINK = r"\[\[(?:[^\[\]|]*\|)?([^\[\]|]*)\]\]"


def _heading_alternation(headings: Sequence[str]) -> str:
    return "|".join(re.escape(h.strip()) for h in headings)


def has_plot_section(markup: Column, headings: Sequence[str] = PLOT_HEADINGS) -> Column:
    """True when some line is exactly '==' + heading + '==' (spaces around the name allowed,
    case-insensitive, exactly two '=' on each side)."""
    pattern = rf"(?dim)^== *(?:{_heading_alternation(headings)}) *==$"
    return markup.rlike(pattern)


def plot_section(markup: Column, headings: Sequence[str] = PLOT_HEADINGS,
                 subsections: bool = False) -> Column:
    """Body of the first plot heading: the lines after it up to the next heading line
    (a line starting with '='), trimmed; NULL when the page has no such heading.

    With ``subsections=True`` the body runs on through deeper headings ('===') and stops
    at the next heading of level one or two.  The content itself is not cleaned.
    """
    stop = r"^=(?!==)" if subsections else r"^="
    pattern = (rf"(?dims)^== *(?:{_heading_alternation(headings)}) *==$"
               rf"(.*?)(?={stop}|\z)")
    body = F.regexp_replace(F.regexp_extract(markup, pattern, 1), r"^\s+|\s+$", "")
    return F.when(has_plot_section(markup, headings), body)


def unwrap_links(col: Column) -> Column:
    """Replace '[[target|shown]]' by 'shown' and '[[target]]' by 'target', in one pass."""
    return F.regexp_replace(col, LINK, "$1")


def clean_markup(col: Column) -> Column:
    """Strip wiki leftovers, in this order:

    self-closing ``<ref .../>``; paired ``<ref ...>...</ref>`` (shortest); ``{{templates}}``,
    innermost first, up to three deep; lines of only '=' or starting with 'thumb|'; links;
    ``<br>`` to a space; runs of two or more apostrophes; ``&nbsp;`` to a space and the
    entities ``&lt; &gt; &quot; &amp;`` decoded; white space collapsed and trimmed.
    Words inside templates are lost.
    """
    s = F.regexp_replace(col, r"<ref(?:\s[^>]*)?/>", "")
    s = F.regexp_replace(s, r"(?s)<ref(?:\s[^>]*)?>.*?</ref>", "")
    for _ in range(3):
        s = F.regexp_replace(s, r"\{\{[^{}]*\}\}", "")
    s = F.regexp_replace(s, r"(?dm)^(?:=+|thumb\|.*)$", "")
    s = unwrap_links(s)
    s = F.regexp_replace(s, r"(?i)<br\s*/?>", " ")
    s = F.regexp_replace(s, r"'{2,}", "")
    s = F.regexp_replace(s, r"&nbsp;", " ")
    s = F.regexp_replace(s, r"&lt;", "<")
    s = F.regexp_replace(s, r"&gt;", ">")
    s = F.regexp_replace(s, r"&quot;", '"')
    s = F.regexp_replace(s, r"&amp;", "&")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.regexp_replace(s, r"^ | $", "")
