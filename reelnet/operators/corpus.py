"""Plot-file corpus: path validation, status, coverage, duplicates and mentions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelnet.functions import SENTINEL, clean_markup, fold_name, mentions, strip_space
from reelnet.session import cut_lineage, write_beside

# <root>/<category>/<year>/<slug>.txt; root is any first segment, year 1900-2099.
PLOT_PATH = r"^([^/]+)/([\p{L}_]+)/((?:19|20)[0-9]{2})/([A-Za-z0-9_]+)\.txt$"
#: Words that one task counts when revisions are compared.
TASK_WORDS = 1_000_000


def document_status(content: Column, clean: Column) -> Column:
    """'missing' (NULL or the sentinel), 'empty', 'truncated' (ends in ':') or 'ok'."""
    return (F.when(content.isNull() | (clean == SENTINEL), "missing")
            .when(clean == "", "empty")
            .when(clean.endswith(":"), "truncated")
            .otherwise("ok"))


def cleaned_with_status(content: Column) -> Column:
    """A generator adding ``clean`` and ``status`` columns, for ``select("*", ...)``.

    The cleaning chain is evaluated once, inside a one-element array, and the status reads
    its result through a lambda variable.  Because both come out of a generator, a later
    filter on ``status`` cannot be pushed beneath it and inlined, which would repeat the
    whole chain of regular expressions in every branch of the status test.
    """
    return F.inline(F.transform(
        F.array(clean_markup(content)),
        lambda c: F.struct(c.alias("clean"), document_status(content, c).alias("status"))))


def classify_files(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """(path, clean, status) for every file row; the cleaning chain runs once per row."""
    return files.select(F.col(path).alias("path"), cleaned_with_status(F.col(content)))


def parse_plot_paths(files: DataFrame, path: str = "path") -> DataFrame:
    """Adds root, category, year, slug and a quarantine ``reason`` (NULL for valid paths)."""
    p = F.col(path)
    ok = p.rlike(PLOT_PATH)
    txt = p.endswith(".txt")
    depth = F.size(F.split(p, "/"))
    reason = (F.when(p.isNull(), "null path")
              .when(ok, F.lit(None).cast("string"))
              .when(~txt, "not a .txt file")
              .when(depth != 4, "not <root>/<category>/<year>/<slug>.txt")
              .when(~F.regexp_extract(p, r"^[^/]*/[^/]*/([^/]*)/", 1).rlike(r"^(?:19|20)[0-9]{2}$"),
                    "year not 1900-2099")
              .when(~F.regexp_extract(p, r"^[^/]*/([^/]*)/", 1).rlike(r"^[\p{L}_]+$"),
                    "bad category")
              .otherwise("bad slug"))
    return files.select(
        "*",
        F.when(ok, F.regexp_extract(p, PLOT_PATH, 2)).alias("category"),
        F.when(ok, F.regexp_extract(p, PLOT_PATH, 3).cast("int")).alias("year"),
        F.when(ok, F.regexp_extract(p, PLOT_PATH, 4)).alias("slug"),
        reason.alias("reason"))


def plot_corpus(files: DataFrame, categories: Sequence[str] | None = None,
                years: Sequence[int] | None = None,
                keep_clean: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed corpus rows and the quarantined rows of a table of plot files.

    Returns ``(docs, quarantine)``: docs are (path, category, year, slug, text, status) for
    valid paths, where text is NULL when the file holds only the sentinel; quarantine is
    (path, reason) for the rest.  ``keep_clean`` adds ``clean``, the cleaned text the
    status was decided on, so callers need not clean again.  ``categories`` and ``years`` restrict the read; as column
    filters they reach a partitioned scan.
    """
    parsed = parse_plot_paths(files)
    if categories is not None:
        parsed = parsed.filter(F.col("category").isin(list(categories)))
    if years is not None:
        parsed = parsed.filter(F.col("year").isin([int(y) for y in years]))
    valid = parsed.filter(F.col("reason").isNull())
    content = F.col("content")
    staged = valid.select("path", "category", "year", "slug", "content", cleaned_with_status(content))
    docs = staged.select(
        "path", "category", "year", "slug",
        F.when(strip_space(content) == SENTINEL, F.lit(None).cast("string"))
        .otherwise(content).alias("text"),
        "status", *(["clean"] if keep_clean else []))
    quarantine = (files.transform(parse_plot_paths)
                  .filter(F.col("reason").isNotNull()).select("path", "reason"))
    return docs, quarantine


def coverage(docs: DataFrame, by: Sequence[str] = ("category", "year"),
             ok_status: str = "ok") -> DataFrame:
    """Usable share per group with subtotals: ``level`` 0 for full groups, up to len(by) for
    the grand total (rollup)."""
    cols = list(by)
    agg = (docs.rollup(*cols)
           .agg(F.count(F.lit(1)).alias("n_docs"),
                F.count_if(F.col("status") == ok_status).alias("n_ok"),
                F.grouping_id(*cols).alias("_gid")))
    return agg.select(*cols, F.bit_count("_gid").cast("int").alias("level"), "n_docs",
                      F.col("n_ok").cast("long").alias("n_ok"),
                      (F.col("n_ok") / F.col("n_docs")).alias("ok_rate"))


def keep_first(rows: DataFrame, key: Column, path: str = "path") -> DataFrame:
    """(path, keep_path) for rows whose key is shared with another row; keep_path is the
    smallest path of the group.

    Group sizes and minima come from one map-side-combined aggregate that is stored and joined
    back on the key: Spark can then split the rows of a very large group among tasks.
    """
    keyed = rows.select(F.col(path).alias("path"), key.alias("_k")).filter(F.col("_k").isNotNull())
    groups = cut_lineage(keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"), F.min("path").alias("keep_path"))
                         .filter(F.col("_n") > 1))
    return keyed.join(groups, "_k").select("path", "keep_path")


def duplicate_texts(files: DataFrame) -> DataFrame:
    """Files ('ok' or 'truncated') whose cleaned bodies are identical byte for byte; the
    group key is the SHA-256 of the body together with its length."""
    cls = classify_files(files).filter(F.col("status").isin("ok", "truncated"))
    key = F.concat_ws(":", F.sha2(F.col("clean"), 256), F.octet_length("clean").cast("string"))
    # Grouping and joining back both read the keys; storing the small (path, key) rows
    # once keeps the cleaning of every text to a single pass.
    keyed = cut_lineage(cls.select("path", key.alias("_dk")))
    return keep_first(keyed, F.col("_dk"))


def duplicate_titles(docs: DataFrame) -> DataFrame:
    """Corpus rows naming the same film twice: same year and slug apart from case and '_'."""
    key = F.when(F.col("year").isNotNull(),
                 F.concat_ws("/", F.col("year").cast("string"),
                             F.regexp_replace(F.lower("slug"), "_", "")))
    return keep_first(docs, key)


def mention_rows(files: DataFrame, path: str = "path", content: str = "content",
                 cleaned: bool = False, known: DataFrame | None = None) -> DataFrame:
    """(path, name): one row per file and distinct cited name; with ``known``, only names in its column ``name``."""
    text = F.col(content) if cleaned else clean_markup(F.col(content))
    cited = files.select(F.col(path).alias("path"), F.explode(mentions(text)).alias("name"))
    return cited if known is None else cited.join(known.select("name"), "name", "left_semi").select("path", "name")


def resolve_names(cited: DataFrame, persons: DataFrame, credits: DataFrame) -> DataFrame:
    """(film_id, name, person_id, credited, n_people) of each cited name that at least one person bears.

    Names are compared trimmed, case-folded and accent-folded.  Of several bearers, the one credited in the
    film is meant; where none or several are, the name stays ambiguous and ``person_id`` is null.
    """
    names = cited.select("film_id", "name", fold_name(F.col("name")).alias("key")).distinct()
    bearers = persons.select("person_id", fold_name(F.col("name")).alias("key"))
    # Both sides of the joins are stored and small, so Spark can split the films that cite one frequent name.
    by_name = cut_lineage(bearers.groupBy("key").agg(F.count(F.lit(1)).alias("n_people"), F.min("person_id").alias("bearer")))
    cast = (credits.select("film_id", "person_id").distinct().join(bearers, "person_id").groupBy("film_id", "key")
            .agg(F.count(F.lit(1)).alias("n_credited"), F.min("person_id").alias("known")))
    return names.join(by_name, "key").join(cast, ["film_id", "key"], "left").select(
        "film_id", "name",
        F.when(F.col("n_credited") == 1, F.col("known"))
        .when(F.col("n_credited").isNull() & (F.col("n_people") == 1), F.col("bearer")).alias("person_id"),
        F.col("n_credited").isNotNull().alias("credited"), "n_people")


def revision_changes(revisions: DataFrame, key: str, revision: str, tokens: str) -> DataFrame:
    """(key, revision, previous_revision, n_tokens, n_added, n_removed), each revision against the one before.

    Each revision's words are also sent to the revision that follows, so comparing is one sum by word: the texts
    of a long history are spread over tasks, and only revision numbers are put in order.  Tasks are as many as
    the words need, so that none counts many more than ``TASK_WORDS``.
    """
    revisions = write_beside(revisions.select(key, revision, F.col(tokens).alias("_t")), None, "revision-words")
    beside = Window.partitionBy(key).orderBy(revision)
    order = cut_lineage(revisions.select(key, revision, F.coalesce(F.size("_t"), F.lit(0)).cast("long").alias("n_tokens"))
                        .withColumns({"previous_revision": F.lag(revision).over(beside), "_next": F.lead(revision).over(beside)}))
    words = order.agg(F.sum("n_tokens")).first()[0] or 0
    tasks = max(int(revisions.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * words // TASK_WORDS)
    texts = revisions.repartition(tasks, key, revision).join(order.select(key, revision, "_next"), [key, revision])
    now, before = (F.struct(F.col(r).alias("r"), F.lit(n).alias("n")) for r, n in ((revision, 1), ("_next", -1)))
    sent = (texts.select(key, "_t", F.explode(F.array(now, before)).alias("_w")).filter("_w.r IS NOT NULL")
            .select(key, F.col("_w.r").alias(revision), F.col("_w.n").alias("_n"), "_t").repartition(tasks, key, revision))
    more = sent.select(key, revision, "_n", F.explode("_t").alias("_t")).groupBy(key, revision, "_t").agg(F.sum("_n").alias("_more"))
    changes = more.groupBy(key, revision).agg(F.sum(F.greatest("_more", F.lit(0))).alias("n_added"), F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("n_removed"))
    return order.join(changes, [key, revision], "left").select(
        key, revision, "previous_revision", "n_tokens", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_added", "n_removed")])


def sync_actions(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """(category, year, slug, action, path): what brings the ``stored`` plot files in line with the ``wanted`` ones.

    Both have category, year, slug and content; stored files also path and modified_at.  Of stored files with
    the same key the newest counts, ties to the smallest path.  Contents are compared cleaned, by digest, so
    that texts are not exchanged.  Null contents count as missing plots.
    """
    key = ["category", "year", "slug"]
    clean = clean_markup(F.coalesce("content", F.lit(SENTINEL)))
    newest = Window.partitionBy(*key).orderBy(F.col("modified_at").desc(), "path")
    have = (stored.select(*key, "path", "modified_at", F.sha2(clean, 256).alias("has")).withColumn("_rank", F.row_number().over(newest))
            .filter("_rank = 1").select(*key, "path", "has"))
    want = wanted.select(*key, F.sha2(clean, 256).alias("wants"))
    missing = F.sha2(F.lit(SENTINEL), 256)
    action = (F.when(F.col("wants").isNull(), "remove").when(F.col("has").isNull(), "add").when(F.col("has") == F.col("wants"), "keep")
              .when(F.col("has") == missing, "fill").when(F.col("wants") == missing, "lost").otherwise("rewrite"))
    return want.join(have, key, "full").select(*key, action.alias("action"), "path")
