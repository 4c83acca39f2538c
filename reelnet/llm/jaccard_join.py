"""Exact join of documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

Signatures follow PartEnum (Arasu et al., 2006).  Sets are grouped into bands of similar size.  Two linked
sets of a band differ in at most k shingles, so if all possible shingles are dealt into more than k parts, the sets
agree in one part at least.  Each set has one signature for every part: a hash of its shingles there.  Sets
that share a signature are compared exactly, so no link is missed and none is made up.

It is also known in how many parts two linked sets agree at least.  Pairs that share fewer signatures are
not compared, and a set that has enough signatures of few sets finds all its links through these.  Only sets
without them, as in large groups of near copies, are compared by signatures of many sets.  Such sets share dozens
of them, so each goes to one crowd first: of all signatures of the sets that it shares one with, the most frequent.
So nearly all of a large group meet in one crowd.  Sets of two crowds that share another signature are compared
afterwards, once for each two crowds.  No crowd is expanded into pairs: one of its sets is
compared with all others first.  Where they still belong to several components, they are compared in blocks, and
only links between components are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelnet.llm.storage import keep_batches_small, stored
from reelnet.llm.text_arrays import NOT_SPACE, mix, pieces, shingles, utf8, words
from reelnet.operators.iterative import connected_components
from reelnet.session import broadcast_if_small, cut_lineage, read_table

SHINGLE = 5
#: For so many parts in which linked sets may differ, one more is made in which they agree.
SPARE = 12
#: Sets link when PERCENT of their union is shared.
PERCENT = 80
#: Signatures that are searched for equal ones together.
BUCKET_SIGNATURES = 2_000_000
#: Sets that share a signature and are compared in pairs at once.
FEW = 8
#: Rounds in which one set of every crowd is compared with the others, before all that are left.
LEADERS = 1
#: Sets of a crowd that are compared with each other in one task, and the shingles they have in all.  Every set is sent
#: once for each block of the others.
BLOCK, BLOCK_SHINGLES = 4096, 1 << 20
#: Texts to compare up to which their keys (about 50 bytes each) are broadcast, so that no other text is shuffled.
BROADCAST_TEXTS = 500_000

_HASH_BITS, _SIGN_BYTES = 48, 6
_LOW = np.uint64((1 << _HASH_BITS) - 1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 48-bit hash of every distinct shingle, sorted by both."""
    data, offsets = utf8(texts)
    text, shingle = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for i, j in pieces(offsets):
        hashes, bounds = shingles(*words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], NOT_SPACE), SHINGLE)
        of = np.repeat(np.arange(j - i, dtype=np.uint64), np.diff(bounds))
        key = np.sort(of << np.uint64(_HASH_BITS) | hashes & _LOW)
        key = key[np.flatnonzero(np.diff(key, prepend=~key[:1]))]
        text.append((key >> np.uint64(_HASH_BITS)).astype(np.int64) + i)
        shingle.append(key & _LOW)
    return np.concatenate(text), np.concatenate(shingle)


def size_bands(largest: int) -> np.ndarray:
    """Largest set sizes of all bands, from 0; the larger set of a link decides its band."""
    ends = [0, 4]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, ends[-1] * 3 // 2))
    return np.array(ends)


def part_signatures(text: np.ndarray, shingle: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and signature of every part that a set has, in each band whose sets it may link with.

    The third array tells for each text how many signatures it shares at least with every set that it links with.

    A part without shingles agrees in most sets and gives no signature.  Only where a set has so many of
    them that they could be all it shares with a linked set, they give one too.
    """
    size = np.bincount(text, minlength=texts)
    ends = size_bands(2 * int(size.max(initial=0)) + 4)
    own = np.searchsorted(ends, size)
    owner, found, surely = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], np.full(texts, 1 << 30)
    for above in (0, 1):
        end = ends[own + above]
        # A set links with none of the band above if it is smaller than 0.8 times the least one there.
        joins = (size > 0) & ((above == 0) | (5 * size >= 4 * (ends[own] + 1)))
        differ = 2 * end // 9
        parts = differ + 1 + np.where(differ > 0, 1 + differ // SPARE, 0)
        here = joins[text]
        t, s = text[here], shingle[here]
        if not len(t):
            continue
        part = ((s >> np.uint64(16)) * parts[t].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], (t[1:] != t[:-1]) | (part[1:] != part[:-1])]))
        t, part = t[starts], part[starts]
        owner.append(t)
        place = mix(end[t].astype(np.uint64) << np.uint64(32) | part.astype(np.uint64))
        found.append(mix(np.add.reduceat(mix(s, 1), starts) + place))
        empty = parts - np.bincount(t, minlength=texts)
        agree = parts - (size + np.minimum(end, size * 5 // 4)) // 9 - empty
        surely = np.where(joins, np.minimum(surely, np.maximum(agree, 0)), surely)
        for i in np.flatnonzero(joins & (agree <= 0)):
            none = np.setdiff1d(np.arange(parts[i]), part[t == i])
            owner.append(np.full(len(none), i))
            found.append(mix(end[i].astype(np.uint64) << np.uint64(32) | none.astype(np.uint64), 2))
    return np.concatenate(owner), np.concatenate(found), surely


def _signed(text: Column) -> Column:
    """Set size, packed signatures and number of those shared with every linked set, of each text."""
    @F.pandas_udf("n long, surely long, signatures binary")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            of, shingle = shingle_sets(pa.array(texts, pa.large_string()))
            owner, found, surely = part_signatures(of, shingle, len(texts))
            order = np.argsort(owner, kind="stable")
            packed = found[order].view(np.uint8).reshape(-1, 8)[:, :_SIGN_BYTES]
            bounds = np.searchsorted(owner[order], np.arange(len(texts) + 1))
            yield pd.DataFrame({"n": np.bincount(of, minlength=len(texts)), "surely": surely,
                                "signatures": [packed[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]})

    return sign(text)


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // _SIGN_BYTES, 8), np.uint8)
    out[:, :_SIGN_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, _SIGN_BYTES)
    return out.view(np.uint64).ravel()


def shared_signatures(sets: DataFrame, few: int = FEW, bucket_signatures: int = BUCKET_SIGNATURES) -> DataFrame:
    """(signature, u, v, n): sets that share a signature.

    Up to ``few`` sets are paired, with ``n`` signatures in common.  Of more, each one comes alone as ``v``, with the signature.
    """
    total = sets.agg(F.sum(F.octet_length("signatures"))).first()[0] or 0
    buckets = total // _SIGN_BYTES // bucket_signatures + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("signatures").to_pylist()
            found = _unpack(b"".join(packed))
            owner = np.repeat(np.asarray(batch.column("set_id")), [len(p) // _SIGN_BYTES for p in packed])
            bucket = (found % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            held, starts = np.unique(bucket[order], return_index=True)
            rows = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
            yield pa.record_batch([pa.array(held), pa.array([found[r].view(np.uint8).reshape(-1, 8)[:, :_SIGN_BYTES].tobytes() for r in rows], pa.binary()),
                                   # High halves of the ids are much alike and compress well by themselves.
                                   pa.array([(owner[r] >> 32).astype(np.uint32).tobytes() for r in rows], pa.binary()),
                                   pa.array([owner[r].astype(np.uint32).tobytes() for r in rows], pa.binary())], ["bucket", "found", "high", "low"])

    def match(table: pa.Table) -> pa.Table:
        joined = {c: b"".join(table.column(c).to_pylist()) for c in ("found", "high", "low")}
        found = _unpack(joined["found"])
        owner = np.frombuffer(joined["high"], np.uint32).astype(np.int64) << 32 | np.frombuffer(joined["low"], np.uint32)
        order = np.lexsort((owner, found))
        found, owner = found[order], owner[order]
        starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        count = np.diff(np.append(starts, len(found)))
        first, crowd = np.repeat(starts, count), np.repeat(count > few, count)
        pairs = [np.zeros((0, 2), np.int64)]
        for k in range(1, few):
            at = np.flatnonzero((first[k:] == first[:-k]) & ~crowd[k:])
            pairs.append(np.stack([owner[at], owner[at + k]], 1))
        pairs, n = np.unique(np.concatenate(pairs), axis=0, return_counts=True)
        none = lambda x: pa.nulls(len(x), pa.int64())
        alone = owner[crowd]
        return pa.table({"signature": pa.concat_arrays([none(pairs), pa.array(found[crowd].astype(np.int64))]),
                         "u": pa.concat_arrays([pa.array(pairs[:, 0]), none(alone)]), "v": np.concatenate([pairs[:, 1], alone]),
                         "n": pa.concat_arrays([pa.array(n), none(alone)])})

    return (sets.select("set_id", "signatures").mapInArrow(deal, "bucket long, found binary, high binary, low binary")
            .groupBy("bucket").applyInArrow(match, "signature long, u long, v long, n long"))


def linked(first: Column, second: Column) -> Column:
    """Whether the shingle sets of two texts link."""
    @F.pandas_udf("boolean")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        out = [np.zeros(0, bool)]
        for i in range(0, len(a), 500):
            keys = [of.astype(np.uint64) << np.uint64(_HASH_BITS) | s for of, s in
                    (shingle_sets(pa.array(x[i:i + 500], pa.large_string())) for x in (a, b))]
            n = len(a[i:i + 500])
            count = lambda key: np.bincount((key >> np.uint64(_HASH_BITS)).astype(np.int64), minlength=n)
            shared = count(np.intersect1d(*keys, assume_unique=True))
            out.append((shared > 0) & (100 * shared >= PERCENT * (count(keys[0]) + count(keys[1]) - shared)))
        return pd.Series(np.concatenate(out))

    return compare(first, second)


def differences(text: np.ndarray, shingle: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Text and shingle number of all differences from the shingles that most texts have, sorted by text.

    Also how many of these each text has, and how many there are.  Near copies differ little from them, so two
    sets are compared by few numbers: they share ``has[a] + has[b] - most`` shingles and all differences in common.
    """
    _, kind, held = np.unique(shingle, return_inverse=True, return_counts=True)
    most = np.flatnonzero(2 * held > texts)
    usual = (2 * held > texts)[kind]
    lacks = np.ones((texts, len(most)), bool)
    lacks[text[usual], np.searchsorted(most, kind[usual])] = False
    without, which = np.nonzero(lacks)
    of, number = np.concatenate([text[~usual], without]), np.concatenate([kind[~usual], most[which]])
    order = np.argsort(of, kind="stable")
    return of[order], number[order], np.bincount(text[usual], minlength=texts), len(most)


def links_between(texts: pa.Array, component: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Pairs of components (u, v) with linked texts, one of side 0 and one of side 1.

    Only as many as join all linked components: those that earlier pairs have joined already give no more.
    """
    text, shingle = shingle_sets(texts)
    n, size = len(side), np.bincount(text, minlength=len(side))
    text, shingle, has, most = differences(text, shingle, n)
    asked = np.flatnonzero(side[text] == 1)
    asked = asked[np.argsort(shingle[asked], kind="stable")]
    low, high = (np.searchsorted(shingle[asked], shingle, s) for s in ("left", "right"))
    bounds, joined, out = np.searchsorted(text, np.arange(n + 1)), component.copy(), []
    for i in np.flatnonzero(side == 0):
        own = slice(bounds[i], bounds[i + 1])
        count = high[own] - low[own]
        at = np.repeat(low[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = has + has[i] - most + np.bincount(text[asked[at]], minlength=n)
        hit = (side == 1) & (shared > 0) & (100 * shared >= PERCENT * (size + size[i] - shared)) & (joined != joined[i])
        if hit.any():
            others, at = np.unique(joined[hit], return_index=True)
            out += [(component[i], c) for c in component[hit][at]]
            joined[np.isin(joined, others)] = joined[i]
    return np.array(out, np.int64).reshape(-1, 2)


def _merge(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (set_id, n, component) after joining those with sets that ``links`` (u, v) name.

    Results are stored, not checkpointed: a checkpoint passes on what Spark infers about its columns, and that
    grows with every merge until planning takes longer than the work.
    """
    of = lambda end: components.select(F.col("set_id").alias(end), F.col("component").alias(f"of_{end}"))
    between = stored(links.join(of("u"), "u").join(of("v"), "v").filter("of_u != of_v")
                          .select(F.col("of_u").alias("u"), F.col("of_v").alias("v")).distinct(), "component-links")
    if between.isEmpty():
        return components
    ends = between.select(F.explode(F.array("u", "v")).alias("end")).distinct()
    joined = stored(connected_components(ends, between, "end").select(F.col("end").alias("component"), F.col("component").alias("joined")), "joined-components")
    return stored(components.join(joined, "component", "left").select("set_id", "n", F.coalesce("joined", "component").alias("component")), "components")


def _open_members(crowds: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the signatures whose sets are not all in one component, with the largest component there."""
    members = cut_lineage(crowds.join(components, "set_id"))
    parts = members.groupBy("signature", "component").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("shingles"))
    blocks = lambda sets, shingles: F.ceil(F.greatest(sets / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")
    still_open = cut_lineage(parts.groupBy("signature").agg(F.max(F.struct("sets", "component", "shingles")).alias("most"), F.sum("sets").alias("sets"),
                                                            F.sum("shingles").alias("shingles"), F.count(F.lit(1)).alias("parts"))
                             .filter("parts > 1").select("signature", F.col("most.component").alias("largest"),
                                                         blocks(F.col("sets"), F.col("shingles")).alias("blocks"),
                                                         blocks(F.col("sets") - F.col("most.sets"), F.col("shingles") - F.col("most.shingles")).alias("asking_blocks")))
    return stored(members.join(still_open, "signature"), "open-crowds")


def _linked_pairs(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """Those of the pairs (u, v) whose texts link."""
    return cut_lineage(pairs.join(bodies.withColumnsRenamed({"set_id": "u", "body": "a"}), "u")
                       .join(bodies.withColumnsRenamed({"set_id": "v", "body": "b"}), "v").filter(linked(F.col("a"), F.col("b"))).select("u", "v"))


def _links_in_crowds(members: DataFrame, bodies: DataFrame) -> DataFrame:
    """Links (u, v) between components whose sets share a frequent signature and have not been compared yet."""
    key = ["signature", "asking", "asked"]
    block = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = (members.filter("component != largest").withColumn("asking", block("asking_blocks")).withColumn("asked", every("blocks"))
             .select(*key, "set_id", "component", F.lit(0).alias("side"))
             .union(members.withColumn("asked", block("blocks")).withColumn("asking", every("asking_blocks"))
                    .select(*key, "set_id", "component", F.lit(1).alias("side"))))

    def compare(table: pa.Table) -> pa.Table:
        found = links_between(table.column("body"), np.asarray(table.column("component")), np.asarray(table.column("side")))
        return pa.table({"u": found[:, 0], "v": found[:, 1]})

    return dealt.join(bodies, "set_id").groupBy(*key).applyInArrow(compare, "u long, v long").distinct()


def _homes(crowds: DataFrame) -> DataFrame:
    """(set_id, home): the most frequent signature among those of each set and of all sets that share one with it."""
    best = cut_lineage(crowds.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).select("signature", F.struct("n", "signature").alias("home")))
    own = cut_lineage(crowds.join(best, "signature").groupBy("set_id").agg(F.max("home").alias("home")))
    best = cut_lineage(crowds.join(own, "set_id").groupBy("signature").agg(F.max("home").alias("home")))
    return crowds.join(best, "signature").groupBy("set_id").agg(F.max("home").alias("home")).select("set_id", F.col("home.signature").alias("home"))


def _meetings(crowds: DataFrame, homes: DataFrame) -> DataFrame:
    """(signature, set_id): sets of two homes that share any signature, under one number for each two homes."""
    members = cut_lineage(crowds.join(homes, "set_id"))
    met = cut_lineage(members.select("signature", "home").distinct())
    others = cut_lineage(met.join(met.withColumnRenamed("home", "other"), "signature").filter("home != other"))
    return cut_lineage(members.join(others, ["signature", "home"])
                       .select(F.xxhash64(F.least("home", "other"), F.greatest("home", "other")).alias("signature"), "set_id").distinct())


def _join_crowds(crowds: DataFrame, bodies: DataFrame, components: DataFrame, leaders: int) -> DataFrame:
    """``components`` after comparing all sets of a crowd (signature, set_id) that are in different components."""
    for turn in range(leaders + 1):
        members = _open_members(crowds, components)
        if members.isEmpty():
            break
        if turn == leaders:
            more = cut_lineage(_links_in_crowds(members, bodies))
        else:
            # One set of each crowd is compared with all others there, and is then done with it.
            first = cut_lineage(members.filter("component != largest").groupBy("signature").agg(F.min(F.struct("set_id", "component")).alias("first")))
            asked = members.join(first, "signature").filter("component != first.component").select(F.col("first.set_id").alias("u"), F.col("set_id").alias("v"))
            more = _linked_pairs(asked.distinct(), bodies)
            crowds = cut_lineage(members.select("signature", "set_id").join(first.select("signature", "first.set_id"), ["signature", "set_id"], "left_anti"))
        components = _merge(components, more)
    return components


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", few: int = FEW,
                 bucket_signatures: int = BUCKET_SIGNATURES, leaders: int = LEADERS) -> DataFrame:
    """(text_key, n_shingles, component_id) of every distinct text (``text_key`` is its MD5 digest).

    ``component_id`` is the smallest document id that links lead to, the text's own included.  A text of
    fewer than five words is one shingle.  Null, empty and blank texts have none and link with nothing, not
    even with each other, so each such document keeps its own id; their row here has a null component.
    Null ids come after all others.
    """
    keep_batches_small(docs.sparkSession)
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), text_key(F.col(text_col)).alias("text_key"))
    sets = stored(keyed.select("text_key", "id", _signed(F.col("body")).alias("s")).groupBy("text_key")
                  .agg(F.min("id").alias("id"), F.any_value("s").alias("s"))
                  .select("text_key", "id", "s.n", "s.surely", "s.signatures", F.monotonically_increasing_id().alias("set_id")), "shingle-sets")
    shared = stored(shared_signatures(sets.filter("n > 0"), few, bucket_signatures), "shared-signatures")
    crowds = shared.filter("signature IS NOT NULL").select("signature", F.col("v").alias("set_id"))
    # How many signatures of few sets each set shares with every linked one; none if they may all be in crowds.
    crowded = crowds.groupBy("set_id").agg(F.count(F.lit(1)).alias("lost"))
    least = cut_lineage(sets.select("set_id", "surely").join(crowded, "set_id", "left")
                        .select("set_id", F.greatest(F.col("surely") - F.coalesce("lost", F.lit(0)), F.lit(0)).alias("least")))
    crowds = cut_lineage(crowds.join(least.filter("least = 0"), "set_id", "left_semi"))
    few_share = (shared.filter("signature IS NULL").groupBy("u", "v").agg(F.sum("n").alias("n"))
                 .join(least.withColumnsRenamed({"set_id": "u", "least": "of_u"}), "u").join(least.withColumnsRenamed({"set_id": "v", "least": "of_v"}), "v")
                 .filter("n >= of_u AND n >= of_v"))
    pairs = cut_lineage(few_share.select("u", "v"))
    needed = cut_lineage(pairs.select(F.explode(F.array("u", "v")).alias("set_id")).union(crowds.select("set_id")).distinct()
                         .join(sets.select("set_id", "text_key", "n"), "set_id"))
    bodies = stored(keyed.select("text_key", "body").join(broadcast_if_small(needed.drop("n"), BROADCAST_TEXTS), "text_key").groupBy("set_id").agg(F.any_value("body").alias("body")),
                    "compared-texts")
    components = _merge(needed.select("set_id", "n", F.col("set_id").alias("component")), _linked_pairs(pairs, bodies))
    crowds = _open_members(crowds, components).select("signature", "set_id")
    homes = cut_lineage(_homes(crowds))
    components = _join_crowds(homes.select(F.col("home").alias("signature"), "set_id"), bodies, components, leaders)
    crowds = _open_members(crowds, components).select("signature", "set_id")
    components = _join_crowds(_meetings(crowds, homes), bodies, components, 0)
    labelled = cut_lineage(sets.join(components.drop("n"), "set_id", "left").select("text_key", "id", "n", F.coalesce("component", "set_id").alias("component")))
    least = cut_lineage(labelled.groupBy("component").agg(F.min("id").alias("component_id")))
    return labelled.join(least, "component").select("text_key", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).alias("component_id"))


def text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest document that links lead to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = cut_lineage(join_similar(docs))
    return (docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(found, "text_key")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
