"""Allowing or blocking URLs: by rules where one fits, else by boosted trees on lexical features.

The trees learn from URLs that rules have judged.  Features come from the URL alone: lengths, depth,
digits, entropy of characters, parameters, and how often URLs with the same host suffix or first path
segment are blocked among all labelled ones.  Only the fitting of the trees is limited to a sample.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelnet.session import broadcast_if_small, cut_lineage, read_table

#: (host, path prefix, verdict); a rule fits its host and all subdomains, and the longest wins.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
#: Distinct labelled URLs that the trees are fitted on at most.
TRAIN_ROWS = 20_000
#: Suffixes up to which their statistics are broadcast.
BROADCAST_SUFFIXES = 100_000


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A(?:(?!://).)*://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A(?:(?!://).)*://[^/?#]*([^?#]*)", 1)


def with_rule(urls: DataFrame, rules=RULES) -> DataFrame:
    """``urls`` with ``rule`` (like ``net/es/``) and ``rule_verdict``, null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for host, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(prefix)
        rule, verdict = F.when(fits, host + prefix).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return urls.withColumn("rule", rule).withColumn("rule_verdict", verdict)


FEATURES = ["_length", "_host_length", "_depth", "_labels", "_digits", "_entropy", "_parameters", "_hyphens", "_suffix_blocked",
            "_segment_blocked"]


def with_features(urls: DataFrame, url: Column) -> DataFrame:
    """Lexical features of each URL, and the keys of its suffix statistics."""
    text = F.coalesce(url, F.lit(""))
    length, some = F.length(text), F.greatest(F.length(text), F.lit(1))
    share = lambda c: (length - F.length(F.replace(text, c, F.lit("")))) / some
    entropy = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                          lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    count = lambda column, pattern: F.regexp_count(column, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "_length": length.cast("double"), "_host_length": F.length("host").cast("double"), "_depth": count(F.col("path"), "/[^/]"),
        "_labels": count(F.col("host"), r"[^.]+"), "_digits": count(text, "[0-9]") / some,
        "_entropy": F.when(length > 0, entropy).otherwise(0.0), "_parameters": count(text, "[?&][^=&#]+="), "_hyphens": count(text, "[-_%]"),
        "_suffix": F.regexp_extract("host", r"[^.]*$", 0), "_segment": F.regexp_extract("path", r"^/([^/]*)/", 1)})


def _blocked_share(counts: DataFrame, key: str) -> DataFrame:
    """Smoothed share of blocked URLs for each value of ``key``, as if ten more had the share one half."""
    return counts.groupBy(key).agg(((F.sum("_blocked") + 5) / (F.sum("_n") + 10)).alias(f"{key}_blocked"))


def judge_urls(urls: DataFrame, url_col: str = "url", rules=RULES, rows: int = TRAIN_ROWS) -> DataFrame:
    """``urls`` with host, path, rule, ``block_chance`` of the trees and the verdict.

    The rule's verdict holds where one fits.  Elsewhere a chance of one half or more blocks.  Null URLs and
    those without ``://`` have an empty host and path.  With fewer than two kinds of labels no trees are
    fitted and the chance is that of the labels, or 0 without any.  The trees are fitted on at most ``rows``
    distinct URLs.  Columns of these names are replaced.
    """
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "block_chance", "verdict")]
    judged = with_rule(urls.select(*own).withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))}), rules)
    labelled = (judged.filter("rule_verdict is not null")
                .select(F.col(url_col).alias("url"), "host", "path", (F.col("rule_verdict") == "block").cast("long").alias("_label")))
    counts = cut_lineage(with_features(labelled, F.col("url")).groupBy("_suffix", "_segment")
                         .agg(F.sum("_label").alias("_blocked"), F.count(F.lit(1)).alias("_n")))
    tables = {key: broadcast_if_small(cut_lineage(_blocked_share(counts, key)), BROADCAST_SUFFIXES) for key in ("_suffix", "_segment")}

    def complete(frame: DataFrame) -> DataFrame:
        for key, table in tables.items():
            frame = frame.join(table, key, "left").fillna(0.5, [f"{key}_blocked"])
        return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(frame)

    blocked, total = counts.agg(F.coalesce(F.sum("_blocked"), F.lit(0)), F.coalesce(F.sum("_n"), F.lit(0))).first()
    if 0 < blocked < total:
        sample = cut_lineage(labelled.distinct().orderBy(F.xxhash64("url"), "url").limit(rows))
        trees = (GBTClassifier(labelCol="_label", featuresCol="_features", predictionCol="_says", maxIter=12, maxDepth=4, seed=7)
                 .setProbabilityCol("_chance").setRawPredictionCol("_raw"))
        model = trees.fit(complete(with_features(sample, F.col("url"))).select(F.col("_label").cast("double"), "_features"))
        scored = model.transform(complete(with_features(judged, F.col(url_col)))).withColumn("block_chance", vector_to_array("_chance")[1])
    else:
        scored = judged.withColumn("block_chance", F.lit(1.0 if blocked else 0.0))
    method = F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("rule_verdict", method)).select(*own, "host", "path", "rule", "block_chance", "verdict")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL, with the rule that gave it if one did."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_chance")
