"""Preparation of a document table for language-model training, in five stages.

Each stage takes what the one before kept, is stored as Parquet and read again, so that a failed run
goes on from the last finished stage and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelnet.llm.decontamination import remove_passages
from reelnet.llm.mixing import mix_sources
from reelnet.llm.near_copies import keep_one_of_each
from reelnet.llm.quality import score_quality, train_quality
from reelnet.llm.sharding import shard_rows
from reelnet.session import new_work_path, read_table

#: Documents with a lower probability of being good are rejected.
LEAST_QUALITY = 0.3


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, fitted on the labelled ones, finds good enough."""
    net = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, net, out_col="_quality").filter(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark, and their new length."""
    clean = remove_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix by source weights takes them."""
    return (mix_sources(docs).filter("mix.copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))).select(*docs.columns))


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their training shard and place in it."""
    return shard_rows(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("sharding", shuffle_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored in the shared folder before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
