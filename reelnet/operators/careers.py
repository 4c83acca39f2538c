"""What was known about people before a given film: totals over strictly earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelnet.session import cut_lineage


def earlier_totals(credits: DataFrame, films: DataFrame) -> DataFrame:
    """(person_id, year, n_films, n_rated, mean_rating) of each person's films before ``year``.

    There is a row for every year with a film of theirs.  Films are first summed by person and year, so
    that running totals pass over a person's years, never over all films of a prolific one.
    """
    yearly = credits.join(films, "film_id").groupBy("person_id", "year").agg(
        F.count(F.lit(1)).alias("films"), F.count("rating").alias("rated"), F.sum("rating").alias("ratings"))
    before = Window.partitionBy("person_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    return (yearly.select("person_id", "year", total("films").alias("n_films"), total("rated").alias("n_rated"), total("ratings").alias("_r"))
            .select("person_id", "year", "n_films", "n_rated", F.when(F.col("n_rated") > 0, F.col("_r") / F.col("n_rated")).alias("mean_rating")))


def cast_track_record(films: DataFrame, credits: DataFrame) -> DataFrame:
    """(film_id, n_cast, n_newcomers, n_earlier_credits, mean_earlier_rating) of every film with a year.

    Only films of smaller years count, so nothing about the film itself, its year or later years enters.
    NaN ratings are unknown.  A film without credits has zeros and a null rating.
    """
    dated = films.filter(F.col("year").isNotNull()).select(
        "film_id", "year", F.when(~F.isnan("rating"), F.col("rating")).alias("rating"))
    cast = credits.select("film_id", "person_id").filter(F.col("person_id").isNotNull()).distinct()
    # Stored, so that Spark sees its size and can split the films of one person.
    known = cut_lineage(earlier_totals(cast, dated))
    records = (cast.join(dated.select("film_id", "year"), "film_id").join(known, ["person_id", "year"]).groupBy("film_id")
               .agg(F.count(F.lit(1)).alias("n_cast"), F.count_if(F.col("n_films") == 0).alias("n_newcomers"),
                    F.sum("n_films").alias("n_earlier_credits"), F.avg("mean_rating").alias("mean_earlier_rating")))
    return (dated.select("film_id").join(records, "film_id", "left")
            .select("film_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_cast", "n_newcomers", "n_earlier_credits")],
                    "mean_earlier_rating"))
