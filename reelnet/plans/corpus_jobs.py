"""Corpus jobs: cutting plot sections from wiki pages, cleaning plot files, statuses,
coverage, duplicates and cited names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelnet.functions import SENTINEL, clean_markup, fold_name, mentions, plot_section, strip_space, tokens, unwrap_links
from reelnet.operators import catalog as cat
from reelnet.operators import corpus as cor
from reelnet.operators.near_duplicates import near_duplicate_groups
from reelnet.operators.pairs import cooccurrence_network
from reelnet.plans import _sql
from reelnet.session import cut_lineage, read_table, write_beside


def extract_section(spark: SparkSession, root: str) -> DataFrame:
    """(page_id, text): the uncleaned plot section of every fetched page with markup."""
    pages = read_table(spark, root, "wiki_pages").filter(F.col("markup").isNotNull())
    return pages.select("page_id", plot_section(F.col("markup")).alias("text"))


EXTRACT_SECTION_SQL = ("WITH " + _sql.SECTION_CTES.format(pages="wiki_pages")
                       + " SELECT page_id, text FROM section")


def unwrap_links_job(spark: SparkSession, root: str) -> DataFrame:
    """(path, text): plot files with wiki links replaced by their display text."""
    files = read_table(spark, root, "plot_files")
    return files.select("path", unwrap_links(F.col("content")).alias("text"))


UNWRAP_LINKS_SQL = f"SELECT path, {_sql.unwrap('content')} AS text FROM plot_files"


def attach_text(spark: SparkSession, root: str) -> DataFrame:
    """(film_id, text): every catalogue film with the plot section of its newest usable
    fetch, or the sentinel when it has none."""
    films = read_table(spark, root, "films")
    newest = cat.newest_fetch(read_table(spark, root, "wiki_pages"), keep=plot_section(F.col("markup")))
    return cat.attach_text(films, newest.withColumnRenamed("markup", "text"))


ATTACH_TEXT_SQL = ("WITH " + _sql.NEWEST_CTE + ",\n" + _sql.SECTION_CTES.format(pages="newest") + """
SELECT f.film_id, coalesce(s.text, 'Plot not found.') AS text
FROM films f LEFT JOIN newest n USING (film_id) LEFT JOIN section s ON s.page_id = n.page_id""")


def clean_markup_job(spark: SparkSession, root: str) -> DataFrame:
    """(path, text): plot files stripped of wiki leftovers."""
    files = read_table(spark, root, "plot_files")
    return files.select("path", clean_markup(F.col("content")).alias("text"))


CLEAN_MARKUP_SQL = f"SELECT path, {_sql.clean('content')} AS text FROM plot_files"


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """(path, status): missing, empty, truncated or ok for every plot file."""
    return cor.classify_files(read_table(spark, root, "plot_files")).select("path", "status")


CLASSIFY_DOCUMENTS_SQL = (f"SELECT path, {_sql.status('content', _sql.clean('content'))} AS status "
                          f"FROM plot_files")


def read_plot_corpus(spark: SparkSession, root: str, categories=None, years=None,
                     rejected: str | None = None) -> DataFrame:
    """(path, category, year, slug, text, status) for plot files with a valid path.

    Invalid paths are written to ``rejected`` with the reason (by default to a new folder
    ``rejected-paths-...`` under the shared one).
    """
    docs, invalid = cor.plot_corpus(read_table(spark, root, "plot_files"), categories, years)
    write_beside(invalid, rejected, "rejected-paths")
    return docs


READ_PLOT_CORPUS_SQL = ("WITH " + _sql.CORPUS_CTE
                        + " SELECT path, category, year, slug, text, status FROM corpus")


def corpus_coverage(spark: SparkSession, root: str) -> DataFrame:
    """(category, year, level, n_docs, n_ok, ok_rate) with category subtotals and a total."""
    return cor.coverage(read_plot_corpus(spark, root))


CORPUS_COVERAGE_SQL = ("WITH " + _sql.CORPUS_CTE + """
SELECT category, year, CAST(bit_count(grouping(category, year)) AS INTEGER) AS level,
       count(*) AS n_docs, count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'ok') / count(*) AS ok_rate
FROM corpus GROUP BY ROLLUP (category, year)""")


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """(path, keep_path): usable plot files with identical cleaned bodies."""
    return cor.duplicate_texts(read_table(spark, root, "plot_files"))


DUPLICATE_TEXTS_SQL = f"""
WITH c AS (SELECT path, {_sql.clean('content')} AS clean, content FROM plot_files),
d AS (SELECT path, clean FROM c WHERE {_sql.status('content', 'clean')} IN ('ok', 'truncated')),
g AS (SELECT clean, count(*) AS n, min(path) AS keep_path FROM d GROUP BY clean HAVING count(*) > 1)
SELECT d.path, g.keep_path FROM d JOIN g USING (clean)"""


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """(path, keep_path): plot files naming the same year and slug apart from case and '_'."""
    return cor.duplicate_titles(read_plot_corpus(spark, root))


DUPLICATE_TITLES_SQL = ("WITH " + _sql.CORPUS_CTE + """,
k AS (SELECT path, CAST(year AS VARCHAR) || '/' || replace(lower(slug), '_', '') AS key FROM corpus),
g AS (SELECT key, count(*) AS n, min(path) AS keep_path FROM k GROUP BY key HAVING count(*) > 1)
SELECT k.path, g.keep_path FROM k JOIN g USING (key)""")


def extract_mentions(spark: SparkSession, root: str) -> DataFrame:
    """(path, name): person names cited in parentheses in each plot file."""
    return cor.mention_rows(read_table(spark, root, "plot_files"))


def _mentions_sql(text: str) -> str:
    spans = f"regexp_extract_all(coalesce({text}, ''), '\\(([^()]*)\\)', 1)"
    pieces = (f"flatten(list_transform({spans}, lambda s: "
              f"regexp_split_to_array(regexp_replace(s, '^played by ', ''), ', | and ')))")
    return (f"list_distinct(list_filter({pieces}, lambda p: "
            f"regexp_full_match(p, '\\p{{Lu}}\\p{{Ll}}+(?: \\p{{Lu}}\\p{{Ll}}+){{1,3}}')))")


MENTIONS_SQL_EXPR = _mentions_sql("{text}")

EXTRACT_MENTIONS_SQL = f"""
SELECT DISTINCT path, unnest({_mentions_sql(_sql.clean('content'))}) AS name FROM plot_files"""


def cited_persons(spark: SparkSession, root: str) -> DataFrame:
    """(path, name): cited names that the table of persons holds, spelled alike apart from outer spaces."""
    known = read_table(spark, root, "persons").select(F.trim("name").alias("name"))
    return cor.mention_rows(read_table(spark, root, "plot_files"), known=known)


CITED_PERSONS_SQL = f"""
SELECT path, name FROM ({EXTRACT_MENTIONS_SQL}) WHERE name IN (SELECT trim(name) FROM persons WHERE name IS NOT NULL)"""


def _ok_mentions(spark: SparkSession, root: str) -> DataFrame:
    docs, _ = cor.plot_corpus(read_table(spark, root, "plot_files"), keep_clean=True)
    return docs.filter(F.col("status") == "ok").select(
        "path", "category", F.explode(mentions(F.col("clean"))).alias("name"))


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """(name, n_files, n_categories): how widely each cited name occurs in usable plots."""
    m = _ok_mentions(spark, root)
    return m.groupBy("name").agg(F.count_distinct("path").alias("n_files"),
                                 F.count_distinct("category").alias("n_categories"))


_OK_MENTIONS_CTE = ("WITH " + _sql.CORPUS_CTE + f""",
m AS (SELECT DISTINCT path, category, unnest({_mentions_sql(_sql.clean('text'))}) AS name
      FROM corpus WHERE status = 'ok')""")

MENTION_COUNTS_SQL = _OK_MENTIONS_CTE + """
SELECT name, count(DISTINCT path) AS n_files, count(DISTINCT category) AS n_categories
FROM m GROUP BY name"""


def mention_network(spark: SparkSession, root: str) -> DataFrame:
    """(name_a, name_b, weight): names cited together in at least two usable plot files."""
    # The pairing reads the mentions several times (sizes, salting, both join sides);
    # they are stored once so the texts are cleaned and scanned for names only once.
    m = cut_lineage(_ok_mentions(spark, root).select("path", "name"))
    net = cooccurrence_network(m, "path", "name", min_weight=2)
    return net.select(F.col("src").alias("name_a"), F.col("dst").alias("name_b"), "weight")


MENTION_NETWORK_SQL = _OK_MENTIONS_CTE + """
SELECT a.name AS name_a, b.name AS name_b, count(*) AS weight
FROM m a JOIN m b ON a.path = b.path AND a.name < b.name
GROUP BY 1, 2 HAVING count(*) >= 2"""


def mention_cast_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """(film_id, n_cited, n_credited, n_matched): cited names of each usable plot against
    the film's credited cast, compared trimmed, case-folded and accent-folded."""
    films = read_table(spark, root, "films")
    # Cited names and the credited-cast filter both read the usable plots; extracting
    # them once keeps the regular expressions over the pages to a single pass.
    plots = cut_lineage(cat.plot_corpus_from_pages(films, read_table(spark, root, "wiki_pages"))
                        .filter(F.col("status") == "ok").select("film_id", "plot"))
    cited = plots.select("film_id", F.explode(mentions(F.col("plot"))).alias("_n")).select(
        "film_id", fold_name(F.col("_n")).alias("key")).distinct()
    persons = read_table(spark, root, "persons").select("person_id", "name")
    credited = (read_table(spark, root, "cast_credits").select("film_id", "person_id").distinct()
                .join(persons, "person_id")
                .join(plots.select("film_id"), "film_id", "left_semi")
                .select("film_id", fold_name(F.col("name")).alias("key")).distinct())
    both = (cited.withColumn("_c", F.lit(1)).join(credited.withColumn("_k", F.lit(1)),
                                                   ["film_id", "key"], "full"))
    per = both.groupBy("film_id").agg(F.count("_c").alias("n_cited"), F.count("_k").alias("n_credited"),
                                      F.count_if(F.col("_c").isNotNull() & F.col("_k").isNotNull())
                                      .alias("n_matched"))
    return (plots.select("film_id").join(per, "film_id", "left")
            .select("film_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("n_cited", "n_credited", "n_matched")]))


def _fold_sql(x: str) -> str:
    return f"lower(strip_accents({_sql.strip(x)}))"


MENTION_CAST_RECONCILIATION_SQL = ("WITH " + _sql.PLOT_CORPUS_CTES + f""",
ok AS (SELECT film_id, plot FROM plot_corpus WHERE status = 'ok'),
cited AS (SELECT DISTINCT film_id, {_fold_sql('n')} AS key
          FROM (SELECT film_id, unnest({_mentions_sql('plot')}) AS n FROM ok)),
credited AS (SELECT DISTINCT c.film_id, {_fold_sql('p.name')} AS key
             FROM (SELECT DISTINCT film_id, person_id FROM cast_credits) c
             JOIN persons p USING (person_id) WHERE c.film_id IN (SELECT film_id FROM ok))
SELECT ok.film_id,
       (SELECT count(*) FROM cited WHERE cited.film_id = ok.film_id) AS n_cited,
       (SELECT count(*) FROM credited WHERE credited.film_id = ok.film_id) AS n_credited,
       (SELECT count(*) FROM cited JOIN credited USING (film_id, key) WHERE cited.film_id = ok.film_id)
         AS n_matched
FROM ok""")


def resolve_mentions(spark: SparkSession, root: str) -> DataFrame:
    """(film_id, name, person_id, credited, n_people): known people behind the names that usable plots cite."""
    plots = (cat.plot_corpus_from_pages(read_table(spark, root, "films"), read_table(spark, root, "wiki_pages"))
             .filter(F.col("status") == "ok"))
    cited = plots.select("film_id", F.explode(mentions(F.col("plot"))).alias("name"))
    return cor.resolve_names(cited, read_table(spark, root, "persons"), read_table(spark, root, "cast_credits"))


RESOLVE_MENTIONS_SQL = ("WITH " + _sql.PLOT_CORPUS_CTES + f""",
m AS (SELECT DISTINCT film_id, name, {_fold_sql('name')} AS key
      FROM (SELECT film_id, unnest({_mentions_sql('plot')}) AS name FROM plot_corpus WHERE status = 'ok')),
bearers AS (SELECT person_id, {_fold_sql('name')} AS key FROM persons),
c AS (SELECT DISTINCT film_id, person_id FROM cast_credits),
j AS (SELECT m.film_id, m.name, count(*) AS n_people, count(c.person_id) AS n_credited, min(c.person_id) AS known, min(b.person_id) AS bearer
      FROM m JOIN bearers b USING (key) LEFT JOIN c ON c.film_id = m.film_id AND c.person_id = b.person_id GROUP BY 1, 2)
SELECT film_id, name, CASE WHEN n_credited = 1 THEN known WHEN n_credited = 0 AND n_people = 1 THEN bearer END AS person_id,
       n_credited > 0 AS credited, n_people FROM j""")


def plot_revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """(film_id, revision, previous_revision, n_tokens, n_added, n_removed): how much of each film's
    plot changed from one usable page revision to the next."""
    pages = read_table(spark, root, "wiki_pages").filter(F.col("markup").isNotNull())
    # The words are cut out first, so that whole pages are neither sorted nor exchanged.
    fetches = pages.select("film_id", "revision", "fetched_at", "page_id",
                           tokens(clean_markup(plot_section(F.col("markup")))).alias("tokens"))
    newest = (fetches.groupBy("film_id", "revision").agg(F.max(F.struct("fetched_at", "page_id", "tokens")).alias("f"))
              .select("film_id", "revision", F.col("f.tokens").alias("tokens")))
    return cor.revision_changes(newest, "film_id", "revision", "tokens")


PLOT_REVISION_CHANGES_SQL = ("WITH usable AS (SELECT * FROM wiki_pages WHERE markup IS NOT NULL),\n" + _sql.SECTION_CTES.format(pages="usable") + f""",
r AS (SELECT film_id, revision, page_id, lag(revision) OVER (PARTITION BY film_id ORDER BY revision) AS previous_revision
      FROM (SELECT *, row_number() OVER (PARTITION BY film_id, revision ORDER BY fetched_at DESC, page_id DESC) AS rn FROM usable)
      WHERE rn = 1),
t AS (SELECT r.*, {_sql.tokens(_sql.clean('s.text'))} AS tk FROM r JOIN section s USING (page_id)),
n AS (SELECT film_id, revision, term, count(*) AS n FROM (SELECT film_id, revision, unnest(tk) AS term FROM t) GROUP BY 1, 2, 3),
d AS (SELECT t.film_id, t.revision, coalesce(a.n, 0) - coalesce(b.n, 0) AS more
      FROM t JOIN (SELECT DISTINCT film_id, term FROM n) v USING (film_id)
      LEFT JOIN n a ON a.film_id = t.film_id AND a.revision = t.revision AND a.term = v.term
      LEFT JOIN n b ON b.film_id = t.film_id AND b.revision = t.previous_revision AND b.term = v.term)
SELECT t.film_id, t.revision, t.previous_revision, len(t.tk) AS n_tokens,
       coalesce(sum(d.more) FILTER (WHERE d.more > 0), 0)::BIGINT AS n_added,
       coalesce(-sum(d.more) FILTER (WHERE d.more < 0), 0)::BIGINT AS n_removed
FROM t LEFT JOIN d USING (film_id, revision) GROUP BY ALL""")


def extract_plot_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """(film_id, plot, status): the project's corpus, one cleaned plot per catalogue film.

    The corpus is written to ``out`` as a Parquet table (by default to a new folder
    ``plot-corpus-...`` under the shared one) and read back.
    """
    films = read_table(spark, root, "films")
    corpus = cat.plot_corpus_from_pages(films, read_table(spark, root, "wiki_pages"))
    return write_beside(corpus, out, "plot-corpus")


EXTRACT_PLOT_CORPUS_SQL = "WITH " + _sql.PLOT_CORPUS_CTES + " SELECT film_id, plot, status FROM plot_corpus"


def near_duplicate_plots(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """(path, keep_path, similarity): usable plot files ('ok' or 'truncated') whose cleaned
    texts are near copies, by MinHash-estimated Jaccard similarity of word 3-shingles of at
    least ``threshold`` to the group's kept file (the smallest path)."""
    cls = cor.classify_files(read_table(spark, root, "plot_files")).filter(
        F.col("status").isin("ok", "truncated"))
    return near_duplicate_groups(cls.select("path", F.col("clean").alias("text")), "path", "text", threshold)
