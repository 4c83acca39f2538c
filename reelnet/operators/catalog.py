"""Catalogue construction: slugs, one category per film, newest page fetch, attached text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelnet.functions import SENTINEL, clean_markup, plot_section, slugify, strip_space


def title_slugs(films: DataFrame, key: str = "film_id", title: str = "title") -> DataFrame:
    """One row per film: (key, slug) of its title, untrimmed."""
    return films.select(key, slugify(F.col(title)).alias("slug"))


def disambiguated_slugs(films: DataFrame, key: str = "film_id", title: str = "title",
                        qualifier: str = "director", trim_titles: bool = False) -> DataFrame:
    """(key, slug): the title's slug, plus '_' and the slug of the lower-cased qualifier when
    another row has exactly the same title (case-sensitive, any year) and the qualifier is set.

    The collision count is a grouped aggregate joined back on the title, so a title shared by
    many rows is counted with partial aggregation rather than in one window partition.
    """
    t = strip_space(F.col(title)) if trim_titles else F.col(title)
    base = films.select(F.col(key), t.alias("_title"), F.col(qualifier).alias("_qual"))
    shared = (base.groupBy("_title").agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).select("_title", F.lit(True).alias("_collides")))
    joined = base.join(shared, "_title", "left")
    slug = slugify(F.col("_title"))
    suffixed = F.concat(slug, F.lit("_"), slugify(F.lower(F.col("_qual"))))
    return joined.select(
        key,
        F.when(F.col("_collides") & F.col("_qual").isNotNull(), suffixed).otherwise(slug)
        .alias("slug"))


def resolve_category(listings: DataFrame, key: str = "film_id", genre: str = "genre",
                     mixed: str = "Mix") -> DataFrame:
    """One row per distinct key: its single distinct non-null genre, ``mixed`` when it has two
    or more, NULL when it has only NULL genres.

    min and max of the genre decide it, so the aggregate combines map-side and repeated rows
    need no separate distinct step.
    """
    agg = listings.groupBy(key).agg(F.min(genre).alias("_lo"), F.max(genre).alias("_hi"))
    return agg.select(
        key,
        F.when(F.col("_lo").isNull(), F.lit(None).cast("string"))
        .when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
        .otherwise(F.lit(mixed)).alias("category"))


def build_catalog(films: DataFrame, listings: DataFrame) -> DataFrame:
    """(film_id, title, year, category, slug): one category per film and a file slug from
    the trimmed title, disambiguated by director when trimmed titles collide."""
    cats = resolve_category(listings)
    slugs = disambiguated_slugs(films, trim_titles=True)
    return (films.select("film_id", "title", "year")
            .join(cats, "film_id", "left")
            .join(slugs, "film_id", "left")
            .select("film_id", "title", "year", "category", "slug"))


def colliding_slugs(catalog: DataFrame) -> DataFrame:
    """Films whose slug still collides with another film's in the same category and year."""
    keys = ["category", "year", "slug"]
    dup = (catalog.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_same"))
           .filter(F.col("n_same") > 1))
    return catalog.join(dup, keys, "left_semi")


NEWEST_ORDER = ("revision", "fetched_at", "page_id")


def newest_fetch(pages: DataFrame, key: str = "film_id", keep: Column | None = None) -> DataFrame:
    """Per film, its fetch with non-null markup that has the largest revision, then the
    latest fetched_at, then the largest page_id.

    A max over a struct led by the ordering fields is a map-side-combinable aggregate, so
    only one candidate per film and partition crosses the shuffle.  ``keep``, taken from each page
    beforehand, replaces its markup, so that whole pages are neither sorted nor shuffled.
    """
    best = (pages.filter(F.col("markup").isNotNull())
            .select(key, *NEWEST_ORDER, (F.col("markup") if keep is None else keep).alias("markup"))
            .groupBy(key)
            .agg(F.max(F.struct(*NEWEST_ORDER, "markup")).alias("_b")))
    return best.select(key, "_b.page_id", "_b.revision", "_b.fetched_at", "_b.markup")


def attach_text(catalog: DataFrame, texts: DataFrame, key: str = "film_id",
                text: str = "text", fill: str | None = SENTINEL) -> DataFrame:
    """Every catalogue row with its text, ``fill`` where it has none."""
    return (catalog.select(key).join(texts.select(key, text), key, "left")
            .select(key, F.coalesce(F.col(text), F.lit(fill)).alias(text)))


def plot_status(plot) -> "F.Column":
    """'missing' for NULL, 'empty' for '', 'truncated' when ending in ':', else 'ok'."""
    return (F.when(plot.isNull(), "missing").when(plot == "", "empty")
            .when(plot.endswith(":"), "truncated").otherwise("ok"))


def plot_corpus_from_pages(films: DataFrame, pages: DataFrame) -> DataFrame:
    """(film_id, plot, status): the cleaned plot section of each film's newest usable fetch."""
    newest = newest_fetch(pages, keep=plot_section(F.col("markup"))).select("film_id", clean_markup(F.col("markup")).alias("plot"))
    return (films.select("film_id").join(newest, "film_id", "left")
            .select("film_id", "plot", plot_status(F.col("plot")).alias("status")))
