"""Token, bigram and name-mention expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text a plot file holds when no plot could be fetched.
SENTINEL = "Plot not found."

BETWEEN_TOKENS = r"\P{L}+"
# A cited name: 2 to 4 words, each an upper-case letter followed by lower-case letters.
NAME = r"^\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+){1,3}$"


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased, as an array (empty for NULL text)."""
    # Splitting takes time in proportion to the text; regexp_extract_all copies the text for every match.
    found = F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_TOKENS), "")
    return F.transform(found, lambda t: F.lower(t))


def bigrams(toks: Column) -> Column:
    """Consecutive token pairs joined by one space."""
    n = F.greatest(F.size(toks) - 1, F.lit(0))
    return F.zip_with(F.slice(toks, 1, n), F.slice(toks, 2, n),
                      lambda a, b: F.concat_ws(" ", a, b))


def word_sequences(toks: Column, n: int) -> Column:
    """Every ``n`` consecutive tokens joined by spaces; none where there are fewer."""
    starts = F.slice(toks, 1, F.greatest(F.size(toks) - (n - 1), F.lit(0)))
    return F.transform(starts, lambda _, i: F.array_join(F.slice(toks, i + 1, n), " "))


def mentions(text: Column) -> Column:
    """Distinct person names cited in parentheses, such as 'Character (Actor Name)'.

    Each parenthesised span without nested parentheses loses a leading 'played by ' and is
    split on ', ' and ' and '; the pieces that are wholly a name are kept as written.
    """
    spans = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\(([^()]*)\)"), 1)
    pieces = F.flatten(F.transform(
        spans, lambda s: F.split(F.regexp_replace(s, r"^played by ", ""), r", | and ")))
    return F.array_distinct(F.filter(pieces, lambda p: p.rlike(NAME)))
