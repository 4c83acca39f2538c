"""Uniform shuffling of a table into shards of exact size.

How many rows each stored partition sends to each shard is drawn from the multivariate
hypergeometric distribution, as a uniform shuffle of all rows would have it.  Each partition then
deals its rows to those counts in random order, the rows are exchanged, and each shard is permuted
again, in ranges of random keys so that a shard is never sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelnet.llm.storage import stored
from reelnet.session import broadcast_if_small, cut_lineage, read_table

#: numpy draws from at most 10 ** 9 rows; more rows are dealt in groups of partitions up to this size.
GROUP_ROWS = 500_000_000
#: Rows of a shard that are put in order together.
RANGE_ROWS = 5_000


def communication_matrix(rows: np.ndarray, shards: int, seed: int, group_rows: int = GROUP_ROWS) -> np.ndarray:
    """Rows that each partition sends to each shard; shard totals differ by at most one."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(rows), shards), np.int64)
    first, dealt = 0, 0
    while first < len(rows):
        last = max(first + 1, int(np.searchsorted(np.cumsum(rows[first:]), group_rows, "right")) + first)
        total = int(rows[first:last].sum())
        room = (dealt + total + np.arange(shards)) // shards - (dealt + np.arange(shards)) // shards
        for i in range(first, last):
            matrix[i] = rng.multivariate_hypergeometric(room, rows[i])
            room -= matrix[i]
        first, dealt = last, dealt + total
    return matrix


def shard_rows(docs: DataFrame, shards: int = 16, seed: int = 29, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Every row with ``shard`` (0 to shards - 1) and its ``slot`` in it, gapless from 0.

    Each assignment of rows to shards and slots is equally likely, whatever the rows hold: repeated
    rows are dealt apart like others.  Shard sizes differ by at most one.  Columns named ``shard`` or
    ``slot`` are replaced.  The rows are stored once in the shared folder, so that a task that runs
    again deals them alike.
    """
    spark = docs.sparkSession
    placed = stored(docs.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id()), "dealt")
    block = F.shiftright("_row", 33)
    counts = sorted(placed.groupBy(block.alias("block")).count().collect())
    ids = np.array([r["block"] for r in counts], np.int64)
    matrix = communication_matrix(np.array([r["count"] for r in counts], np.int64), shards, seed)
    shared = spark.sparkContext.broadcast((ids, matrix))

    @F.pandas_udf("int")
    def deal(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, sent = shared.value
        at, order = None, None
        for rows in batches:
            values = rows.to_numpy()
            out = np.empty(len(values), np.int32)
            for b in np.unique(values >> 33):
                if b != at:
                    at, order = b, np.repeat(np.arange(shards, dtype=np.int32), sent[np.searchsorted(known, b)])
                    np.random.default_rng([seed, int(b)]).shuffle(order)
                mine = values >> 33 == b
                out[mine] = order[values[mine] & ((1 << 33) - 1)]
            yield pd.Series(out)

    total = int(matrix.sum())
    ranges = max(1, -(-total // (shards * range_rows)))
    draw = F.xxhash64(F.lit(seed), F.col("_row"))
    dealt = placed.withColumn("shard", deal("_row")).withColumn("_draw", draw) \
        .withColumn("_range", F.pmod(F.shiftright("_draw", 8), F.lit(ranges)))
    sizes = dealt.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(sizes.select("shard", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("shard", "_range").orderBy("_draw", "_row"))
    return (dealt.join(broadcast_if_small(starts, 1_000_000), ["shard", "_range"])
            .withColumn("slot", F.col("_start") + within - 1)
            .select(*docs.drop("shard", "slot").columns, "shard", "slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt uniformly to 16 shards whose row counts differ by at most one."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"))
    return shard_rows(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))
