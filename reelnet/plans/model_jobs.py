"""Model jobs: genre from plot text and rating from film features, each scored on
held-out films (film_id divisible by 5)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelnet.operators import catalog as cat
from reelnet.operators import models
from reelnet.plans.text_jobs import film_features
from reelnet.session import read_table

GENRES = ("Action", "Adventure", "Comedy", "Fantasy", "Horror", "Science_Fiction", "Thriller")


def held_out(col: str = "film_id"):
    return F.pmod(F.col(col), F.lit(5)) == 0


def genre_examples(spark: SparkSession, root: str) -> DataFrame:
    """(film_id, plot, category) of films with a usable plot and a single genre."""
    films = read_table(spark, root, "films")
    corpus = cat.plot_corpus_from_pages(films, read_table(spark, root, "wiki_pages")).filter(
        F.col("status") == "ok")
    cats = cat.resolve_category(read_table(spark, root, "genre_listings")).filter(
        F.col("category").isNotNull() & (F.col("category") != "Mix"))
    return corpus.join(cats, "film_id").select("film_id", "plot", "category")


def genre_classifier(spark: SparkSession, root: str) -> DataFrame:
    """(film_id, predicted) for held-out films, from a naive Bayes model of plot words."""
    ex = genre_examples(spark, root)
    model = models.text_classifier(ex.filter(~held_out()), "plot", "category")
    pred = model.transform(ex.filter(held_out()))
    return pred.select("film_id", F.col("predicted_label").alias("predicted"))


def rating_examples(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    feats = film_features(spark, root).filter(F.col("rating").isNotNull())
    numeric = ["budget_usd", "box_office_usd", "cast_size", "mean_cast_degree", "n_tokens", "sentiment"]
    money = ["budget_usd", "box_office_usd"]
    prepared, names = models.numeric_features(feats, numeric, log_cols=money, square_cols=money)
    return prepared, names


def rating_model(spark: SparkSession, root: str) -> DataFrame:
    """(film_id, predicted) ratings of held-out films from budget, box office, category,
    cast and plot features of the film feature table; rating itself is never a feature."""
    prepared, names = rating_examples(spark, root)
    prepared = prepared.fillna("none", ["category", "status"])
    model = models.rating_regressor(prepared.filter(~held_out()), names, ["category", "status"], "rating")
    return model.transform(prepared.filter(held_out())).select("film_id", "predicted")
