"""Export and merge jobs: plot files written to folders, page revisions merged into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelnet.functions import SENTINEL
from reelnet.operators import catalog as cat
from reelnet.operators import corpus as cor
from reelnet.plans import _sql
from reelnet.plans.catalog_jobs import BUILD_FILM_CATALOG_SQL
from reelnet.sources.plot_folder import fit_name, read_plot_folder, write_plot_folder
from reelnet.sources.store import LatestRowStore
from reelnet.session import new_work_path, read_table

#: Longest file name in bytes that every usual store takes.
NAME_BYTES = 255
PAGE_COLUMNS = ["film_id", "page_id", "revision", "fetched_at", "markup"]


def plot_files_to_write(films: DataFrame, listings: DataFrame, pages: DataFrame,
                        root_name: str = "plot texts") -> DataFrame:
    """(path, content, category, year, missing): one file per film with a category and a
    year, at ``<root_name>/<category>/<year>/<slug>.txt``; a slug that collides within a
    folder is written once, from the smallest film_id."""
    catalog = cat.build_catalog(films, listings).filter(
        F.col("category").isNotNull() & F.col("year").isNotNull())
    corpus = cat.plot_corpus_from_pages(films, pages)
    rows = catalog.join(corpus, "film_id").select(
        "film_id", "category", "year", "slug",
        F.when(F.col("status") == "missing", F.lit(SENTINEL)).otherwise(F.col("plot")).alias("content"),
        (F.col("status") == "missing").alias("missing"))
    first = (rows.groupBy("category", "year", "slug")
             .agg(F.min(F.struct("film_id", "content", "missing")).alias("_r")))
    return first.select(
        F.concat_ws("/", F.lit(root_name), "category", F.col("year").cast("string"),
                    F.concat(F.col("slug"), F.lit(".txt"))).alias("path"),
        "_r.content", "category", "year", "_r.missing")


def _beside(base: str, name: str) -> str:
    return f"{base.rstrip('/')}-{name}"


def write_plot_files(spark: SparkSession, root: str, base: str | None = None,
                     root_name: str = "plot texts") -> DataFrame:
    """Write the corpus as one UTF-8 text file per film under ``base`` (a fresh shared
    folder by default) and return (category, year, n_files, n_missing) per folder.

    The rows written are kept in the table ``<base>-manifest``.  A file name that the store refuses for its length is shortened.  The table ``<base>-names``
    holds short and full paths, from which ``read_plot_files`` restores the full ones.
    """
    films = read_table(spark, root, "films")
    files = plot_files_to_write(films, read_table(spark, root, "genre_listings"),
                                read_table(spark, root, "wiki_pages"), root_name)
    base = base or new_work_path(spark, "plot_export")
    staged = _beside(base, "manifest")
    files.write.mode("errorifexists").parquet(staged)
    written = spark.read.parquet(staged)
    shortened = F.udf(lambda path: fit_name(path, NAME_BYTES), "string")
    (written.filter(F.octet_length(F.regexp_extract("path", "[^/]+$", 0)) > NAME_BYTES)
     .select(shortened("path").alias("stored"), F.col("path").alias("full")).write.parquet(_beside(base, "names")))
    write_plot_folder(written, base, NAME_BYTES)
    return written.groupBy("category", "year").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if("missing").alias("n_missing"))


def read_plot_files(spark: SparkSession, base: str) -> DataFrame:
    """The files under ``base`` as a plot-file table, with their full paths."""
    files = read_plot_folder(spark, base)
    names = spark._jvm.org.apache.hadoop.fs.Path(_beside(base, "names"))
    if not names.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(names):
        return files
    return (files.join(spark.read.parquet(_beside(base, "names")), F.col("path") == F.col("stored"), "left")
            .withColumn("path", F.coalesce("full", "path")).select(*files.columns))


def sync_plot_files(spark: SparkSession, root: str) -> DataFrame:
    """(category, year, slug, action, path): which stored plot files to add, fill, rewrite, remove
    or keep so that they hold what the current pages give; 'lost' marks plots that the pages lack now."""
    slug = F.regexp_extract("path", r"([^/]*)\.txt$", 1)
    wanted = plot_files_to_write(read_table(spark, root, "films"), read_table(spark, root, "genre_listings"),
                                 read_table(spark, root, "wiki_pages")).withColumn("slug", slug)
    stored = cor.parse_plot_paths(read_table(spark, root, "plot_files")).filter(F.col("reason").isNull())
    return cor.sync_actions(wanted, stored)


def upsert_page_revisions(spark: SparkSession, root: str, store_path: str | None = None,
                          n_batches: int = 1) -> DataFrame:
    """Merge wiki_pages into a store holding the newest usable revision per film.

    The table is merged in ``n_batches`` slices of page_id hash; any split, order or
    repetition of batches gives the same store.  Rerunning with the same ``store_path``
    resumes from its last committed version.
    """
    pages = read_table(spark, root, "wiki_pages").filter(F.col("markup").isNotNull()).select(*PAGE_COLUMNS)
    store = LatestRowStore(spark, store_path or new_work_path(spark, "page_store"), ["film_id"],
                           ["revision", "fetched_at", "page_id"], PAGE_COLUMNS)
    for b in range(n_batches):
        part = pages.filter(F.pmod(F.xxhash64("page_id"), F.lit(n_batches)) == b) if n_batches > 1 else pages
        store.merge(part)
    return store.read()


WRITE_PLOT_FILES_SQL = ("WITH " + _sql.PLOT_CORPUS_CTES + ",\ncatalog AS (" + BUILD_FILM_CATALOG_SQL + """),
rows AS (SELECT c.film_id, c.category, c.year, c.slug, p.status = 'missing' AS missing
         FROM catalog c JOIN plot_corpus p USING (film_id) WHERE c.category IS NOT NULL AND c.year IS NOT NULL),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, year, slug ORDER BY film_id) AS rn
                         FROM rows) WHERE rn = 1)
SELECT category, year, count(*) AS n_files, count(*) FILTER (WHERE missing) AS n_missing FROM first GROUP BY 1, 2""")


SYNC_PLOT_FILES_SQL = ("WITH " + _sql.PLOT_CORPUS_CTES + ",\ncatalog AS (" + BUILD_FILM_CATALOG_SQL + f"""),
want AS (SELECT * FROM (SELECT c.category, c.year, c.slug, {_sql.clean("CASE WHEN p.status = 'missing' THEN 'Plot not found.' ELSE p.plot END")} AS wants,
                               row_number() OVER (PARTITION BY c.category, c.year, c.slug ORDER BY c.film_id) AS rn
                        FROM catalog c JOIN plot_corpus p USING (film_id) WHERE c.category IS NOT NULL AND c.year IS NOT NULL) WHERE rn = 1),
have AS (SELECT * FROM (SELECT regexp_extract(path, '{_sql.PLOT_PATH}', 2) AS category, CAST(regexp_extract(path, '{_sql.PLOT_PATH}', 3) AS INTEGER) AS year,
                               regexp_extract(path, '{_sql.PLOT_PATH}', 4) AS slug, path, {_sql.clean('content')} AS has, modified_at
                        FROM plot_files WHERE regexp_matches(path, '{_sql.PLOT_PATH}'))
         QUALIFY row_number() OVER (PARTITION BY category, year, slug ORDER BY modified_at DESC, path) = 1)
SELECT category, year, slug,
       CASE WHEN wants IS NULL THEN 'remove' WHEN has IS NULL THEN 'add' WHEN has = wants THEN 'keep' WHEN has = 'Plot not found.' THEN 'fill'
            WHEN wants = 'Plot not found.' THEN 'lost' ELSE 'rewrite' END AS action, path
FROM want FULL JOIN have USING (category, year, slug)""")
