"""Prefix trie of conversations: which turns many conversations begin with, and what sharing them saves.

Turns become 64-bit ids.  Conversations are exchanged into shards by ranges of their id sequences, so that
those with the same beginning lie together.  In a shard they form padded matrices, one for each band of
depths, which numpy sorts; masks of changed columns, accumulated by OR, mark where nodes start, and
``reduceat`` adds up each depth.  Only nodes on the first and last path of a shard can go on in another
one: these few boundary nodes are recombined by the hash of their path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelnet.llm.storage import keep_batches_small, stored
from reelnet.session import cut_lineage, read_table

#: Turns of a shard, of which a task holds about 100 bytes each.
SHARD_TURNS = 200_000
#: Conversation ids that are joined in one piece for the digest of equal conversations.
PIECE_BITS = 12
#: Depths of the first band; each further band is as wide as all before it.
BAND = 16

NODE = ("shard long, side int, depth long, path binary, above binary, conv_id long, parent_conv_id long, above_side int, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, size long, ends string")
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): every conversation as an array of (id, size) in turn order.

    A turn's id is a hash of its role and text, its size the UTF-8 bytes of the text; null counts as
    empty.  Null turn numbers come first; turns of the same number stand in the order of their ids.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("id"), F.octet_length(text).alias("size"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("t"))
            .select("conv_id", F.transform("t", lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size"))).alias("turns")))


def distinct_sequences(convs: DataFrame) -> DataFrame:
    """(ids, sizes, conv_id, n, ends): every different conversation, its smallest id, how many are equal and their digest.

    Ids of equal conversations are first joined in pieces of at most 4,096, so that a conversation that
    very many repeat is neither collected nor hashed row by row.
    """
    pieces = (convs.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))
              .groupBy("ids", F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.any_value("sizes").alias("sizes"), F.array_sort(F.collect_list("conv_id")).alias("c"))
              .select("ids", "piece", "sizes", F.col("c")[0].alias("conv_id"), F.size("c").cast("long").alias("n"),
                      F.array_join(F.col("c").cast("array<string>"), ",").alias("members"), F.xxhash64("ids").alias("key")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if last and last[0] == row["ids"]:
                    last[3] += row["n"]
                    last[4].update(b"," + row["members"].encode())
                    continue
                if last:
                    done.append(last)
                last = [row["ids"], row["sizes"], row["conv_id"], row["n"], hashlib.sha256(row["members"].encode())]
            yield _sequences(done)
        yield _sequences([last] if last else [])

    return (pieces.repartition("ids").sortWithinPartitions("key", "ids", "piece").drop("key", "piece")
            .mapInArrow(join, "ids array<long>, sizes array<int>, conv_id long, n long, ends string"))


def _sequences(rows: list[list]) -> pa.RecordBatch:
    ids, sizes, conv, n, ends = zip(*rows) if rows else [()] * 5
    return pa.record_batch([pa.array(ids, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32())), pa.array(conv, pa.int64()),
                            pa.array(n, pa.int64()), pa.array([e.hexdigest() for e in ends], pa.string())],
                           ["ids", "sizes", "conv_id", "n", "ends"])


def _bands(longest: int) -> list[tuple[int, int]]:
    """Ranges of depths that cover ``longest``: no conversation is padded to more than twice its length, or to ``BAND``."""
    bands, start = [], 0
    while start < longest:
        bands.append((start, min(longest, max(BAND, 2 * start))))
        start = bands[-1][1]
    return bands


def _matrix(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray, start: int, end: int) -> np.ndarray:
    """Places ``start`` to ``end`` of the given sequences, padded with the smallest number."""
    at = offsets[rows][:, None] + np.arange(start, end)
    inside = at < offsets[rows + 1][:, None]
    return np.where(inside, values[np.where(inside, at, 0)], np.iinfo(np.int64).min)


def sorted_rows(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Order of the sequences, those that begin others first."""
    length, order = np.diff(offsets), np.arange(len(offsets) - 1)
    for start, end in reversed(_bands(int(length.max(initial=0)))):
        longer = length[order] > start
        rows = order[longer]
        order = np.concatenate([order[~longer], rows[np.lexsort(_matrix(ids, offsets, rows, start, end).T[::-1])]])
    return order


def shard_nodes(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard's conversations; see ``NODE``.

    Nodes on the path of the first (side 0) or last conversation (side 1) carry the hash of their path
    and count only what lies off both paths below them.  A node on both is counted on side 0.
    """
    held = table.column("ids").combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(held)))]).astype(np.int64)
    ids, sizes = np.asarray(held.flatten()), np.asarray(table.column("sizes").combine_chunks().flatten())
    order = sorted_rows(ids, offsets)
    length, begin = np.diff(offsets)[order], offsets[order]
    conv, n = np.asarray(table.column("conv_id"))[order], np.asarray(table.column("n"))[order]
    rows = len(order)
    # Depth by depth: first row, number of rows' node, members and parent of every node.
    levels = [(np.zeros(1, np.int64), conv.min(keepdims=True), n.sum(keepdims=True), np.zeros(1, np.int64))]
    node = np.zeros(rows, np.int64)
    live, carried = np.arange(rows), np.zeros(rows, bool)
    for start, end in _bands(int(length.max())):
        group = np.cumsum(carried)
        kept = length[live] > start
        live, group = live[kept], group[kept]
        block = _matrix(ids, offsets, order[live], start, end)
        changed = np.ones(block.shape, bool)
        changed[1:] = (block[1:] != block[:-1]) | (group[1:] != group[:-1])[:, None]
        changed = np.logical_or.accumulate(changed, axis=1)
        carried = changed[:, -1]
        for column in range(end - start):
            here = length[live] > start + column
            at = live[here]
            starts = np.flatnonzero(changed[here, column])
            first = at[starts]
            levels.append((first, np.minimum.reduceat(conv[at], starts), np.add.reduceat(n[at], starts), node[first]))
            node[at] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(at))))
    yield from _emit(levels, table.column("ends"), order, length, begin, ids, sizes, conv)


def _emit(levels: list, ends: pa.ChunkedArray, order: np.ndarray, length: np.ndarray, begin: np.ndarray, ids: np.ndarray,
          sizes: np.ndarray, conv: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over subtrees, from the deepest level up, as rows of ``NODE``."""
    shard, last = int(conv.min()), len(order) - 1
    paths = []
    for row in (0, last):
        digest, path = hashlib.sha256(), [hashlib.sha256().digest()[:16]]
        for turn in ids[begin[row]:begin[row] + length[row]]:
            digest.update(turn.tobytes())
            path.append(digest.digest()[:16])
        paths.append(path)
    below = None
    for depth in range(len(levels) - 1, -1, -1):
        first, smallest, members, parent = levels[depth]
        k = len(first)
        side = np.full(k, -1)
        if length[last] >= depth:
            side[-1] = 1
        if length[0] >= depth:
            side[0] = 0
        inner = side < 0
        size = sizes[begin[first] + depth - 1].astype(np.int64) if depth else np.zeros(k, np.int64)
        children, leaves, saved = (np.zeros(k, np.int64) for _ in range(3))
        if below is not None:
            of, starts = np.unique(below[0], return_index=True)
            for total, part in zip((children, leaves, saved), below[1:]):
                total[of] = np.add.reduceat(part, starts)
        leaves += inner & (children == 0)
        saved += np.where(inner, (members - 1) * size, 0)
        below = parent, inner.astype(np.int64), leaves, saved
        above = levels[depth - 1] if depth else None
        above_side = np.full(k, -1)
        if depth:
            above_side[(parent == len(above[0]) - 1) & (length[last] >= depth - 1)] = 1
            above_side[(parent == 0) & (length[0] >= depth - 1)] = 0
        ended = pa.array(order[first], mask=length[first] != depth)
        whole = [pa.array(np.full(k, shard)), pa.array(side, pa.int32()), pa.array(np.full(k, depth)),
                 pa.array([paths[s][depth] if s >= 0 else None for s in side.tolist()], pa.binary()),
                 pa.array([paths[s][depth - 1] if s >= 0 and depth else None for s in side.tolist()], pa.binary()), pa.array(smallest),
                 pa.array(above[1][parent] if depth else np.zeros(k, np.int64), mask=(above_side >= 0) | (depth == 0)),
                 pa.array(above_side, pa.int32()), *map(pa.array, (members, children, leaves, saved, size)), ends.take(ended).combine_chunks()]
        yield pa.record_batch(whole, [c.split()[0] for c in NODE.split(", ")])
        if depth <= length[last] and side[-1] == 0:  # on both paths
            twin = [x.slice(k - 1) for x in whole]
            twin[1] = pa.array([1], pa.int32())
            twin[8:12] = [pa.array([0])] * 4
            yield pa.record_batch(twin, [c.split()[0] for c in NODE.split(", ")])


def _recombine(edge: DataFrame) -> DataFrame:
    """Whole boundary nodes from their parts in all shards.

    ``edge`` counts what lies off the boundary.  What boundary nodes add themselves belongs to all nodes
    above them on a path; each is added on one path only, as a running sum from its deepest node up.
    """
    way = F.struct("shard", "side")
    nodes = edge.groupBy("path").agg(
        F.any_value("depth").alias("depth"), F.any_value("above").alias("above"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in COUNTS], F.any_value("size").alias("size"), F.max("ends").alias("ends"), F.min(way).alias("way"))
    children = nodes.groupBy(F.col("above").alias("path")).agg(F.count(F.lit(1)).alias("more"))
    nodes = cut_lineage(nodes.join(children, "path", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more"))
    own = nodes.select("path", "way", F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saves"))
    deeper = Window.partitionBy("way").orderBy(F.col("depth").desc())
    sums = (edge.select("path", "depth", way.alias("way")).join(own, ["path", "way"], "left")
            .select("path", F.sum(F.coalesce("leaf", F.lit(0))).over(deeper).alias("leaf"), F.sum(F.coalesce("saves", F.lit(0))).over(deeper).alias("saves"))
            .groupBy("path").agg(F.sum("leaf").alias("leaf"), F.sum("saves").alias("saves")))
    parent = nodes.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return cut_lineage(nodes.join(sums, "path").join(parent, "above", "left")
                       .withColumns({"n_leaves": F.col("n_leaves") + F.col("leaf"), "saved_tokens": F.col("saved_tokens") + F.col("saves")}))


def prefix_nodes(convs: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, turns), the empty one included.

    A node is known by its depth and the smallest conversation that begins so (``conv_id``); see
    ``conversation_tree`` for the columns.  The turn ids of one conversation must fit in a task.
    """
    keep_batches_small(convs.sparkSession)
    sequences = stored(distinct_sequences(convs), "sequences")
    turns = sequences.agg(F.sum(F.size("ids") + 1)).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, sequences_schema)
        if len(table):
            yield from shard_nodes(table)

    sequences_schema = _sequences([]).schema
    nodes = stored(sequences.repartitionByRange(turns // shard_turns + 1, "ids").mapInArrow(build, NODE), "trie-nodes")
    edge = nodes.filter("side >= 0")
    whole = _recombine(edge)
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256")]
    inner = nodes.filter("side < 0")
    ways = cut_lineage(edge.select("shard", F.col("side").alias("above_side"), (F.col("depth") + 1).alias("depth"), "path")
                       .join(whole.select("path", F.col("conv_id").alias("known")), "path").drop("path"))
    return (inner.filter("above_side < 0").select(*columns)
            .union(inner.filter("above_side >= 0").join(ways, ["shard", "above_side", "depth"]).withColumn("parent_conv_id", F.col("known"))
                   .select(*columns))
            .union(whole.select(*columns)))


def share_beginnings(convs: DataFrame, family: int = 5, most: int = 9) -> DataFrame:
    """Conversations that take up to ``most`` - 1 first turns from the first conversation of their ``family``.

    How many, h, follows from the id; the conversation's own turns after its first h come next.
    """
    base = F.col("conv_id") - F.col("conv_id") % family
    h = (F.crc32(F.col("conv_id").cast("string")) % most).cast("int")
    whole = Window.partitionBy("base")
    first = F.max(F.when(F.col("conv_id") == F.col("base"), F.slice("turns", 1, most - 1))).over(whole)
    none = F.slice("turns", 1, 0)
    return (convs.withColumn("base", base).withColumn("first", first)
            .select("conv_id", F.concat(F.coalesce(F.slice("first", 1, h), none),
                                        F.slice("turns", h + 1, F.greatest(F.size("turns") - h, F.lit(0)))).alias("turns")))


def conversation_tree(turns: DataFrame) -> DataFrame:
    """The trie of all rebuilt conversations.

    Per node: ``n_convs`` conversations begin so, ``n_children`` ways go on, ``n_leaves`` end below, keeping one copy
    of each shared turn in the subtree saves ``saved_tokens`` bytes, and ``ends_sha256`` is the digest of
    the conversations that end here.  Repeated rows are turns of their own; an empty table gives no rows.
    """
    return prefix_nodes(share_beginnings(conversation_turns(turns)))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The trie of the table of conversations."""
    return conversation_tree(read_table(spark, root, "conversations").select("conv_id", "turn", "role", "text"))
