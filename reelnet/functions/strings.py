"""String folding and slug expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics and their base letters.

    Built by rule from Unicode: every letter of Latin-1 Supplement, Latin Extended-A/B
    and Latin Extended Additional whose canonical decomposition is one ASCII letter
    followed only by combining marks.
    """
    src, dst = [], []
    for block in (range(0x00C0, 0x0250), range(0x1E00, 0x1F00)):
        for cp in block:
            ch = chr(cp)
            parts = unicodedata.normalize("NFD", ch)
            base = parts[0]
            if (len(parts) > 1 and base.isascii() and base.isalpha()
                    and all(unicodedata.combining(c) for c in parts[1:])):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, BASE_LETTERS = _accent_table()


def fold_accents(col: Column) -> Column:
    """Replace each Latin letter bearing a diacritic by its base letter (é→e, Ñ→N)."""
    return F.translate(col, ACCENTED, BASE_LETTERS)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def slugify(col: Column) -> Column:
    """File-name slug: accents folded, '.' and '!' deleted, any other non-ASCII-alphanumeric
    character replaced by '_'. Case and runs of '_' are kept; nothing is trimmed."""
    folded = fold_accents(col)
    dropped = F.regexp_replace(folded, r"[.!]", "")
    return F.regexp_replace(dropped, r"[^A-Za-z0-9]", "_")


def fold_name(col: Column) -> Column:
    """Key for comparing person names: trimmed, accents folded, lower-cased."""
    return F.lower(fold_accents(strip_space(col)))
