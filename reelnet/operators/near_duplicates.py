"""Near-duplicate documents by MinHash and locality-sensitive hashing.

Word 3-shingles come from Spark ML's ``NGram`` and are hashed into a sparse binary vector;
Spark ML's ``MinHashLSH`` computes the signature inside each row in compiled code, so
this step needs no shuffle.  Signatures are cut into bands, and each document of a band
bucket is compared with the bucket's leader, its smallest key: they are linked if their
signatures agree on at least ``threshold`` of the positions, an unbiased estimate of their
Jaccard similarity.  Where a bucket then still holds several groups, their documents are
compared in blocks of bounded size, and only links between groups are returned.  So every two
documents that share a bucket are compared, or known to be in one group.  Groups are the
connected components of the links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, MinHashLSH, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelnet.functions import tokens
from reelnet.operators.iterative import connected_components
from reelnet.session import cut_lineage

SHINGLE_SPACE = 1 << 26
#: Signatures on either side that are compared with each other at a time.
BLOCK_ROWS = 2048


def signatures(docs: DataFrame, key: str, text: str, num_hashes: int, k: int = 3,
               seed: int = 7) -> DataFrame:
    """(_key, _sig): MinHash signature of the word k-shingles of each non-empty text; a
    text shorter than k words is a single shingle."""
    toks = docs.select(F.col(key).alias("_key"), tokens(F.col(text)).alias("_t"))
    grams = NGram(n=k, inputCol="_t", outputCol="_g").transform(toks)
    sh = grams.select("_key", F.when(F.size("_g") > 0, F.col("_g"))
                      .otherwise(F.array(F.concat_ws(" ", "_t"))).alias("_sh"),
                      F.size("_t").alias("_n")).filter(F.col("_n") > 0)
    vec = HashingTF(inputCol="_sh", outputCol="_v", numFeatures=SHINGLE_SPACE, binary=True).transform(sh)
    model = MinHashLSH(inputCol="_v", outputCol="_h", numHashTables=num_hashes, seed=seed).fit(vec)
    return model.transform(vec).select(
        "_key", F.transform("_h", lambda v: vector_to_array(v)[0]).alias("_sig"))


def _components(links: DataFrame) -> DataFrame:
    """(_key, component) of every document that ``links`` (u, v) name."""
    links = cut_lineage(links.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    ends = links.select(F.col("u").alias("_key")).union(links.select("v")).distinct()
    return connected_components(ends, links, "_key").select("_key", "component")


def _links_between_groups(entries: DataFrame, groups: DataFrame, sig: DataFrame, least: float) -> DataFrame:
    """Links (u, v) between groups of which two documents share a bucket and ``least`` positions.

    A document without a group is one by itself.  In each bucket, those outside its largest group are
    compared with all others; both sides are dealt into blocks, so that no task holds a whole bucket.
    """
    entries = cut_lineage(entries.join(groups, "_key", "left").withColumn("component", F.coalesce("component", "_key")))
    blocks = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    # In a bucket of two documents, both have been compared.
    apart = cut_lineage(
        entries.groupBy("_bucket", "component").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("_bucket").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"))
        .filter("groups > 1 AND n > 2")
        .select("_bucket", F.col("largest.component").alias("largest"), blocks(F.col("n") - F.col("largest.n")).alias("asking_blocks"),
                blocks(F.col("n")).alias("blocks")))
    apart = entries.join(apart, "_bucket")
    block = lambda n: F.pmod(F.xxhash64("_key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    key = ["_bucket", "asking", "asked"]
    dealt = (apart.filter("component != largest").withColumn("asking", block("asking_blocks")).withColumn("asked", every("blocks"))
             .select("_key", "component", *key, F.lit(True).alias("asks"))
             .union(apart.withColumn("asked", block("blocks")).withColumn("asking", every("asking_blocks"))
                    .select("_key", "component", *key, F.lit(False).alias("asks"))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        signature, group, asks = np.stack(rows["_sig"]), rows["component"].to_numpy(), rows["asks"].to_numpy(bool)
        number, found = pd.factorize(group)[0], set()
        others, theirs = np.flatnonzero(~asks), signature[~asks]
        for i in np.flatnonzero(asks):
            like = others[(theirs == signature[i]).sum(axis=1) >= least]
            found.update((group[i], group[j]) for j in like[number[like] != number[i]])
        return pd.DataFrame(sorted(found), columns=["u", "v"])

    kind = sig.schema["_key"].dataType.simpleString()
    return dealt.join(sig, "_key").groupBy(*key).applyInPandas(compare, f"u {kind}, v {kind}").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "path", text: str = "text",
                          threshold: float = 0.8, bands: int = 16, rows: int = 4) -> DataFrame:
    """(key, keep_key, similarity): documents linked, directly or through others, by an
    estimated Jaccard similarity of word 3-shingles of at least ``threshold``.

    keep_key is the smallest key of the group and similarity the estimate for that document;
    the kept document has a row with similarity 1.0.  Only groups of two or more documents are returned.
    """
    k = bands * rows
    sig = cut_lineage(signatures(docs, key, text, k))
    banded = sig.select("_key", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.slice(F.col("_sig"), b * rows + 1, rows)))).alias("_band", "_bucket"))
    banded = banded.select("_key", F.concat_ws(":", F.col("_band").cast("string"),
                                               F.col("_bucket").cast("string")).alias("_bucket"))
    size = F.size(F.filter(F.zip_with("_sig", "_lead_sig", lambda a, b: a == b), lambda x: x))
    entries = cut_lineage(banded)
    leaders = cut_lineage(entries.groupBy("_bucket").agg(F.min("_key").alias("_lead"), F.count(F.lit(1)).alias("_n"))
                          .filter("_n > 1").drop("_n"))
    pairs = entries.join(leaders, "_bucket").filter(F.col("_key") != F.col("_lead")).select("_key", "_lead").distinct()
    links = cut_lineage(pairs.join(sig, "_key").join(sig.select(F.col("_key").alias("_lead"), F.col("_sig").alias("_lead_sig")), "_lead")
                        .filter(size >= threshold * k).select(F.col("_lead").alias("u"), F.col("_key").alias("v")))
    links = cut_lineage(links.union(_links_between_groups(entries, _components(links), sig, threshold * k)))
    members = _components(links).join(sig, "_key")
    keep = members.groupBy("component").agg(F.min(F.struct(F.col("_key"), F.col("_sig"))).alias("_k"))
    j = members.join(keep, "component")
    agree = F.size(F.filter(F.zip_with("_sig", F.col("_k._sig"), lambda a, b: a == b), lambda x: x)) / F.lit(float(k))
    scored = j.select(F.col("_key").alias(key), F.col("_k._key").alias("keep_" + key), agree.alias("similarity"))
    return scored
