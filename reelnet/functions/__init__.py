"""Column expressions: slugs, markup cleaning, section cutting, tokens and name mentions.

All of them are built from Spark's own SQL functions, so they run inside whole-stage
code generation with no Python round trip.
"""

from reelnet.functions.strings import fold_accents, slugify, strip_space, fold_name
from reelnet.functions.markup import clean_markup, plot_section, has_plot_section, unwrap_links
from reelnet.functions.text import tokens, bigrams, word_sequences, mentions, SENTINEL
from reelnet.functions.predicates import truthy, cast_values

__all__ = [
    "fold_accents", "slugify", "strip_space", "fold_name", "clean_markup", "plot_section",
    "has_plot_section", "unwrap_links", "tokens", "bigrams", "word_sequences", "mentions", "SENTINEL",
    "truthy", "cast_values",
]
