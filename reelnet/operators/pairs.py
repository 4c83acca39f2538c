"""Co-occurrence networks: members linked when they share a group.

Each group of n distinct members yields n(n-1)/2 pairs, which is the size of the result
itself.  To keep one huge group from landing on a single task, the self-join is salted:
a group with more than ``chunk`` members has its left side split into
ceil(n / chunk) slices by a hash of the member, and its right side copied once per slice,
so each task joins at most ``chunk`` left rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelnet.session import cut_lineage

DEFAULT_CHUNK = 2048


def group_pairs(memberships: DataFrame, group: str, member: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """(group, a, b) for every pair a < b of distinct members of a group."""
    m = (memberships.select(F.col(group).alias("g"), F.col(member).alias("m"))
         .filter(F.col("g").isNotNull() & F.col("m").isNotNull()).distinct())
    sizes = cut_lineage(m.groupBy("g").agg(F.count(F.lit(1)).alias("_n")))  # stored, so that the join can split a huge group
    salted = (m.join(sizes, "g")
              .withColumn("_slices", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(chunk))).cast("int"))
              .filter(F.col("_n") > 1))
    left = salted.select("g", F.col("m").alias("a"),
                         F.pmod(F.xxhash64("m"), F.col("_slices")).cast("int").alias("_s"))
    right = salted.select("g", F.col("m").alias("b"),
                          F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_s"))
    return (left.join(right, ["g", "_s"]).filter(F.col("a") < F.col("b"))
            .select(F.col("g").alias(group), "a", "b"))


def cooccurrence_network(memberships: DataFrame, group: str, member: str, min_weight: int = 1,
                         max_group_size: int | None = None, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """(src, dst, weight): src < dst members sharing at least ``min_weight`` distinct groups.

    ``max_group_size`` drops groups with more distinct members before pairing; it changes
    the result, so it is off unless asked for.
    """
    m = memberships.select(group, member)
    if max_group_size is not None:
        m = m.filter(F.col(group).isNotNull() & F.col(member).isNotNull()).distinct()
        big = (m.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > max_group_size))
        m = m.join(big, group, "left_anti")
    pairs = group_pairs(m, group, member, chunk)
    net = pairs.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))
    return net.filter(F.col("weight") >= min_weight)


def oversized_groups(memberships: DataFrame, group: str, member: str, max_group_size: int) -> DataFrame:
    """(group, n_members) of groups with more than ``max_group_size`` distinct members."""
    m = memberships.select(group, member).filter(F.col(member).isNotNull()).distinct()
    return (m.groupBy(group).agg(F.count(F.lit(1)).alias("n_members"))
            .filter(F.col("n_members") > max_group_size))
