"""Summaries of categories by year that can be merged, and sliding windows made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelnet.operators.catalog import resolve_category

#: Registers of the sketch of people, as a power of two: a standard error of 0.8 %.
PEOPLE_LOG_SIZE = 14
#: Size of the sketch of takings: ranks are right to about 0.2 % of the values.
TAKINGS_SIZE = 1600
#: How two summaries of one category and year become one.
MERGES = {"n_films": F.sum, "people": F.hll_union_agg, "takings": lambda c: F.kll_merge_agg_double(c, TAKINGS_SIZE)}


def summarise(films: DataFrame, listings: DataFrame, credits: DataFrame) -> DataFrame:
    """(category, year, n_films, people, takings) of films with both; people and takings are sketches.

    Sketches are built on every partition before anything is exchanged, so no category is gathered.
    """
    cats = resolve_category(listings).filter(F.col("category").isNotNull())
    dated = (films.filter(F.col("year").isNotNull()).join(cats, "film_id")
             .select("film_id", "category", "year", F.when(~F.isnan("box_office_usd"), F.col("box_office_usd")).alias("usd")))
    key = ["category", "year"]
    whole = dated.groupBy(*key).agg(F.count(F.lit(1)).alias("n_films"), F.kll_sketch_agg_double("usd", TAKINGS_SIZE).alias("takings"))
    people = dated.join(credits.select("film_id", "person_id"), "film_id").groupBy(*key).agg(F.hll_sketch_agg("person_id", PEOPLE_LOG_SIZE).alias("people"))
    return whole.join(people, key, "left").select(*key, "n_films", "people", "takings")


def sliding_profile(summaries: DataFrame, years: int = 5) -> DataFrame:
    """(category, year, n_films, n_people, median_box_office) of each year with films and the ``years`` - 1 before it."""
    window = summaries.select("category", F.explode(F.sequence("year", F.col("year") + years - 1)).alias("year"), *MERGES)
    merged = (window.join(summaries.select("category", "year"), ["category", "year"], "left_semi")
              .groupBy("category", "year").agg(*[merge(c).alias(c) for c, merge in MERGES.items()]))
    known = F.kll_sketch_get_n_double("takings") > 0
    return merged.select("category", "year", "n_films", F.coalesce(F.hll_sketch_estimate("people"), F.lit(0)).cast("long").alias("n_people"),
                         F.when(known, F.kll_sketch_get_quantile_double("takings", F.lit(0.5))).alias("median_box_office"))
