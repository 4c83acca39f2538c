"""Language and success-analysis jobs: vocabulary, tf-idf, sentiment, plot lengths and
film-level features against ratings and box office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelnet.functions import tokens
from reelnet.operators import catalog as cat
from reelnet.operators import iterative as it
from reelnet.operators import corpus as cor
from reelnet.operators import metrics as me
from reelnet.operators import phrases
from reelnet.operators import text as tx
from reelnet.operators.stats import outcome_association
from reelnet.plans import _sql
from reelnet.plans.cast_jobs import _cast_lpa_sql, cast_graph
from reelnet.session import cut_lineage, new_work_path, read_table


def usable_plots(spark: SparkSession, root: str) -> DataFrame:
    """(path, category, year, text): plot files with status 'ok', text cleaned (the cleaned
    text the status was decided on, so the cleaning runs once)."""
    docs, _ = cor.plot_corpus(read_table(spark, root, "plot_files"), keep_clean=True)
    return docs.filter(F.col("status") == "ok").select("path", "category", "year", F.col("clean").alias("text"))


_USABLE_CTE = "WITH " + _sql.CORPUS_CTE + """,
ok AS (SELECT path, category, year, clean AS text FROM corpus WHERE status = 'ok')"""


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """(category, term, count): word occurrences in usable plots per category."""
    return tx.term_counts(usable_plots(spark, root), ["category"])


TERM_COUNTS_SQL = _USABLE_CTE + f"""
SELECT category, term, count(*) AS count
FROM (SELECT category, unnest({_sql.tokens('text')}) AS term FROM ok) GROUP BY 1, 2"""


def bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """(category, term, count): consecutive word pairs in usable plots per category."""
    return tx.term_counts(usable_plots(spark, root), ["category"], n=2)


BIGRAM_COUNTS_SQL = _USABLE_CTE + f""",
t AS (SELECT category, {_sql.tokens('text')} AS tk FROM ok)
SELECT category, term, count(*) AS count FROM (
  SELECT category, unnest(list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1])) AS term
  FROM t WHERE len(tk) >= 2) GROUP BY 1, 2"""


def trigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """(category, term, count): runs of three words in usable plots per category."""
    return tx.term_counts(usable_plots(spark, root), ["category"], n=3)


TRIGRAM_COUNTS_SQL = _USABLE_CTE + f""",
t AS (SELECT category, {_sql.tokens('text')} AS tk FROM ok)
SELECT category, term, count(*) AS count FROM (
  SELECT category, unnest(list_transform(range(1, len(tk) - 1), lambda i: tk[i] || ' ' || tk[i + 1] || ' ' || tk[i + 2])) AS term
  FROM t WHERE len(tk) >= 3) GROUP BY 1, 2"""


def top_terms(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """(category, term, tfidf, rank): each category's k most characteristic words."""
    docs = cut_lineage(usable_plots(spark, root))
    g = docs.select("category").distinct().count()
    return tx.top_terms(tx.term_counts(docs, ["category"]), "category", k, n_groups=g)


def _top_terms_sql(docs_cte: str, k: int) -> str:
    return docs_cte + f""",
tc AS (SELECT category, term, count(*) AS count
       FROM (SELECT category, unnest({_sql.tokens('text')}) AS term FROM ok) GROUP BY 1, 2),
tot AS (SELECT category, sum(count) AS total FROM tc GROUP BY 1),
df AS (SELECT term, count(*) AS df FROM tc GROUP BY 1),
g AS (SELECT count(DISTINCT category)::DOUBLE AS g FROM ok),
s AS (SELECT tc.category, tc.term, (tc.count / tot.total) * ln((SELECT g FROM g) / df.df) AS tfidf
      FROM tc JOIN tot USING (category) JOIN df USING (term)),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY tfidf DESC, term ASC) AS rank FROM s)
SELECT category, term, tfidf, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= {k}"""


TOP_TERMS_SQL = _top_terms_sql(_USABLE_CTE, 10)


def lexicon_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """(path, score, n_matched): mean lexicon score of each usable plot's matched words."""
    return tx.lexicon_sentiment(usable_plots(spark, root), read_table(spark, root, "lexicon"))


LEXICON_SENTIMENT_SQL = _USABLE_CTE + f""",
lex AS (SELECT lower(term) AS tok, score FROM lexicon),
t AS (SELECT path, unnest({_sql.tokens('text')}) AS tok FROM ok),
m AS (SELECT t.path, sum(CAST(round(lex.score * 100000000) AS BIGINT))::DOUBLE / 100000000.0 / count(lex.score) AS score,
             count(lex.score) AS n_matched FROM t JOIN lex USING (tok) GROUP BY 1)
SELECT ok.path, m.score, coalesce(m.n_matched, 0) AS n_matched FROM ok LEFT JOIN m USING (path)"""


def sentiment_by_category_year(spark: SparkSession, root: str) -> DataFrame:
    """(category, year, n_docs, n_scored, mean_score) over usable plots."""
    docs = usable_plots(spark, root)
    scores = tx.lexicon_sentiment(docs, read_table(spark, root, "lexicon"))
    j = docs.select("path", "category", "year").join(scores, "path", "left")
    return j.groupBy("category", "year").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_score"))


SENTIMENT_BY_CATEGORY_YEAR_SQL = LEXICON_SENTIMENT_SQL.replace(
    "SELECT ok.path, m.score, coalesce(m.n_matched, 0) AS n_matched FROM ok LEFT JOIN m USING (path)",
    """SELECT ok.category, ok.year, count(*) AS n_docs, count(m.score) AS n_scored, avg(m.score) AS mean_score
FROM ok LEFT JOIN m USING (path) GROUP BY 1, 2""")


def plot_length_by_category(spark: SparkSession, root: str) -> DataFrame:
    """(category, n_docs, mean_tokens, min_tokens, max_tokens, median_tokens) of usable plots."""
    docs = tx.token_lengths(usable_plots(spark, root))
    return tx.length_summary(docs, "category")


PLOT_LENGTH_BY_CATEGORY_SQL = _USABLE_CTE + f""",
t AS (SELECT category, len({_sql.tokens('text')}) AS n FROM ok)
SELECT category, count(*) AS n_docs, avg(n) AS mean_tokens, min(n) AS min_tokens, max(n) AS max_tokens,
       median(n)::DOUBLE AS median_tokens FROM t GROUP BY 1"""


def _film_plots(spark: SparkSession, root: str) -> DataFrame:
    films = read_table(spark, root, "films")
    return cat.plot_corpus_from_pages(films, read_table(spark, root, "wiki_pages"))


def genre_vocabulary_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """(category, term, tfidf, rank): the k most characteristic plot words per catalogue
    category, over films whose extracted plot is usable."""
    cats = cat.resolve_category(read_table(spark, root, "genre_listings")).filter(
        F.col("category").isNotNull())
    docs = (_film_plots(spark, root).filter(F.col("status") == "ok").join(cats, "film_id")
            .select("film_id", "category", F.col("plot").alias("text")))
    docs = cut_lineage(docs)
    g = docs.select("category").distinct().count()
    return tx.top_terms(tx.term_counts(docs, ["category"]), "category", k, n_groups=g)


GENRE_VOCABULARY_REPORT_SQL = _top_terms_sql(
    "WITH " + _sql.PLOT_CORPUS_CTES + ",\n" + _sql.category_cte() + """,
ok AS (SELECT p.film_id, c.category, p.plot AS text FROM plot_corpus p JOIN cats c USING (film_id)
       WHERE p.status = 'ok' AND c.category IS NOT NULL)""", 20)


def film_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per film: category, cast_size, mean_cast_degree, status, n_tokens, sentiment,
    rating and box_office_usd."""
    films = read_table(spark, root, "films")
    cats = cat.resolve_category(read_table(spark, root, "genre_listings"))
    credits = read_table(spark, root, "cast_credits")
    nodes, links = cast_graph(credits, min_weight=1)
    deg = me.degrees(nodes, links).select(F.col("node_id").alias("person_id"), "degree")
    cast = (credits.select("film_id", "person_id").distinct().join(deg, "person_id")
            .groupBy("film_id").agg(F.count(F.lit(1)).alias("cast_size"),
                                    F.avg("degree").alias("mean_cast_degree")))
    # The plot extraction (regular expressions over whole pages) feeds both the status
    # and the sentiment branch; it is stored once so neither branch repeats it.
    is_ok = F.col("status") == "ok"
    plots = cut_lineage(_film_plots(spark, root).select(
        "film_id", "status", F.when(is_ok, F.col("plot")).alias("text")))
    plots = tx.token_lengths(plots).select(
        "film_id", "status", "text", F.when(is_ok, F.col("n_tokens")).alias("n_tokens"))
    ok = plots.filter(is_ok).select("film_id", "text")
    sent = tx.lexicon_sentiment(ok, read_table(spark, root, "lexicon"), key="film_id")
    return (films.select("film_id", "rating", "box_office_usd", "budget_usd")
            .join(cats, "film_id", "left").join(cast, "film_id", "left")
            .join(plots.select("film_id", "status", "n_tokens"), "film_id", "left")
            .join(sent.select("film_id", F.col("score").alias("sentiment")), "film_id", "left")
            .select("film_id", "category", F.coalesce("cast_size", F.lit(0)).cast("long").alias("cast_size"),
                    "mean_cast_degree", "status", "n_tokens", "sentiment", "rating", "box_office_usd",
                    "budget_usd"))


FEATURE_COLUMNS = ["film_id", "category", "cast_size", "mean_cast_degree", "status", "n_tokens",
                   "sentiment", "rating", "box_office_usd"]


def film_feature_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The film feature table, written to ``out`` (a fresh shared folder by default)."""
    feats = film_features(spark, root).select(*FEATURE_COLUMNS)
    out = out or new_work_path(spark, "film_features")
    feats.write.mode("errorifexists").parquet(out)
    return spark.read.schema(feats.schema).parquet(out)


FILM_FEATURES_CTES = ("WITH " + _sql.PLOT_CORPUS_CTES + ",\n" + _sql.category_cte() + ",\n"
                      + "c AS (SELECT DISTINCT film_id, person_id FROM cast_credits),\n"
                      + """net AS (SELECT a.person_id AS src, b.person_id AS dst FROM c a JOIN c b
        ON a.film_id = b.film_id AND a.person_id < b.person_id GROUP BY 1, 2),
deg AS (SELECT p.person_id, count(x.o) AS degree FROM (SELECT DISTINCT person_id FROM c) p
        LEFT JOIN (SELECT src AS person_id, dst AS o FROM net UNION ALL SELECT dst, src FROM net) x
        USING (person_id) GROUP BY 1),
cast_f AS (SELECT film_id, count(*) AS cast_size, avg(degree) AS mean_cast_degree FROM c JOIN deg USING (person_id)
           GROUP BY 1),
ok AS (SELECT film_id, plot AS text FROM plot_corpus WHERE status = 'ok'),
lex AS (SELECT lower(term) AS tok, score FROM lexicon),
t AS (SELECT film_id, unnest(""" + _sql.tokens('text') + """) AS tok FROM ok),
sent AS (SELECT t.film_id, sum(CAST(round(lex.score * 100000000) AS BIGINT))::DOUBLE
                 / 100000000.0 / count(lex.score) AS sentiment FROM t JOIN lex USING (tok) GROUP BY 1),
ntok AS (SELECT film_id, len(""" + _sql.tokens('text') + """) AS n_tokens FROM ok),
feat AS (SELECT f.film_id, cats.category, coalesce(cast_f.cast_size, 0) AS cast_size, cast_f.mean_cast_degree,
       pc.status, ntok.n_tokens, sent.sentiment, f.rating, f.box_office_usd
FROM films f LEFT JOIN cats USING (film_id) LEFT JOIN cast_f USING (film_id)
LEFT JOIN plot_corpus pc USING (film_id) LEFT JOIN ntok USING (film_id) LEFT JOIN sent USING (film_id))""")

FILM_FEATURE_TABLE_SQL = FILM_FEATURES_CTES + "\nSELECT * FROM feat"


def text_success_study(spark: SparkSession, root: str) -> DataFrame:
    """(category, feature, outcome, n, pearson, slope): plot sentiment and length against
    rating and box office, per catalogue category, over films with a usable plot.

    A category without such films has rows with n = 0.
    """
    feats = film_features(spark, root)
    films = read_table(spark, root, "films")
    catalog = cat.build_catalog(films, read_table(spark, root, "genre_listings"))
    df = (feats.drop("category").join(catalog.select("film_id", "category"), "film_id")
          .filter(F.col("category").isNotNull()))
    res = outcome_association(df, ["sentiment", "n_tokens"], ["rating", "box_office_usd"], by=["category"])
    return res.select("category", "feature", "outcome", "n", "pearson", "slope")


def network_success_study(spark: SparkSession, root: str) -> DataFrame:
    """(feature, outcome, n, pearson, slope): cast size and cast connectedness against
    rating and box office over all films."""
    feats = film_features(spark, root)
    res = outcome_association(feats, ["cast_size", "mean_cast_degree"], ["rating", "box_office_usd"])
    return res.select("feature", "outcome", "n", "pearson", "slope")


def _assoc_sql(src: str, by: str, features: list[str], outcomes: list[str]) -> str:
    sel = " UNION ALL ".join(
        f"SELECT {by + ', ' if by else ''}'{f}' AS feature, '{o}' AS outcome, {f}::DOUBLE AS x, {o}::DOUBLE AS y FROM {src}"
        for f in features for o in outcomes)
    grp = (by + ", " if by else "")
    return f"""al AS ({sel}),
ab AS (SELECT {grp}feature, outcome, CASE WHEN y IS NOT NULL THEN x END AS x, CASE WHEN x IS NOT NULL THEN y END AS y FROM al),
aa AS (SELECT {grp}feature, outcome, count(x) AS n, covar_pop(x, y) AS c, var_pop(x) AS vx, var_pop(y) AS vy FROM ab GROUP BY ALL)
SELECT {grp}feature, outcome, n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS pearson,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN c / vx END AS slope FROM aa"""


NETWORK_SUCCESS_STUDY_SQL = (FILM_FEATURES_CTES + ",\n"
                             + _assoc_sql("feat", "", ["cast_size", "mean_cast_degree"],
                                          ["rating", "box_office_usd"]))

TEXT_SUCCESS_STUDY_SQL = (FILM_FEATURES_CTES + """,
feat_ok AS (SELECT * FROM feat WHERE category IS NOT NULL),
""" + _assoc_sql("feat_ok", "category", ["sentiment", "n_tokens"], ["rating", "box_office_usd"]))


def success_vocabulary(spark: SparkSession, root: str, min_films: int = 5) -> DataFrame:
    """(term, n_words, n_films, mean_rating, expected_rating): words and phrases of up to three words
    in the plots of at least ``min_films`` rated films, against what their categories would give."""
    rated = read_table(spark, root, "films").filter(F.col("rating").isNotNull() & ~F.isnan("rating")).select("film_id", "rating")
    cats = cat.resolve_category(read_table(spark, root, "genre_listings")).filter(F.col("category").isNotNull())
    plots = _film_plots(spark, root).filter(F.col("status") == "ok").select("film_id", tokens(F.col("plot")).alias("tokens"))
    return phrases.success_vocabulary(cut_lineage(plots.join(rated, "film_id").join(cats, "film_id")), min_films)


SUCCESS_VOCABULARY_SQL = ("WITH " + _sql.PLOT_CORPUS_CTES + ",\n" + _sql.category_cte() + f""",
d AS (SELECT film_id, c.category, f.rating, avg(f.rating) OVER (PARTITION BY c.category) AS expected, {_sql.tokens('p.plot')} AS t
      FROM plot_corpus p JOIN cats c USING (film_id) JOIN films f USING (film_id)
      WHERE p.status = 'ok' AND c.category IS NOT NULL AND f.rating IS NOT NULL AND NOT isnan(f.rating)),
w AS (SELECT DISTINCT film_id, rating, expected, n, array_to_string(t[i:i + n - 1], ' ') AS term
      FROM (SELECT *, unnest(range(1, len(t) - n + 2)) AS i FROM d, (SELECT unnest([1, 2, 3]) AS n)))
SELECT term, CAST(n AS INTEGER) AS n_words, count(*) AS n_films, avg(rating) AS mean_rating, avg(expected) AS expected_rating
FROM w GROUP BY 1, 2 HAVING count(*) >= 5""")


def film_communities(credits: DataFrame, communities: DataFrame) -> DataFrame:
    """(film_id, community): the community that holds most of a film's distinct people, ties to the smallest."""
    votes = (credits.select("film_id", "person_id").distinct().join(communities, "person_id")
             .groupBy("film_id", "community").agg(F.count(F.lit(1)).alias("n")))
    return (votes.groupBy("film_id").agg(F.max(F.struct("n", (-F.col("community")).alias("less"))).alias("most"))
            .select("film_id", (-F.col("most.less")).alias("community")))


def community_vocabulary(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """(community, rank, term, tfidf): the ``k`` most characteristic plot words of each community of
    people who often appear together, over the films that belong to it."""
    credits = read_table(spark, root, "cast_credits")
    people = it.label_propagation(*cast_graph(credits, min_weight=2)).withColumnRenamed("node_id", "person_id")
    plots = _film_plots(spark, root).filter(F.col("status") == "ok").select("film_id", F.col("plot").alias("text"))
    docs = cut_lineage(plots.join(film_communities(credits, people), "film_id"))
    groups = docs.select("community").distinct().count()
    counts = cut_lineage(tx.term_counts(docs, ["community"]))
    return tx.top_terms(counts, "community", k, n_groups=groups).select("community", "rank", "term", "tfidf")


COMMUNITY_VOCABULARY_SQL = _top_terms_sql(
    _cast_lpa_sql() + ",\n" + _sql.PLOT_CORPUS_CTES + """,
votes AS (SELECT cc.film_id, c5.label, count(*) AS n FROM (SELECT DISTINCT film_id, person_id FROM cast_credits) cc
          JOIN c5 ON c5.node_id = cc.person_id GROUP BY 1, 2),
home AS (SELECT film_id, arg_min(label, (-n, label)) AS community FROM votes GROUP BY 1),
ok AS (SELECT p.film_id, home.community AS category, p.plot AS text FROM plot_corpus p JOIN home USING (film_id) WHERE p.status = 'ok')""", 20).replace(
    "SELECT category, term, tfidf", "SELECT category AS community, term, tfidf")
