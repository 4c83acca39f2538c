"""Near copies among documents, by consistent weighted sampling of word shingles.

A text is a weighted set of its five-word shingles: one plus the logarithm of their occurrences, times
their inverse document frequency.
Improved consistent weighted sampling (Ioffe, 2010) draws samples of which two texts share each with a
probability equal to their weighted Jaccard similarity.  Samples are grouped into bands, texts that
share a band are compared exactly, and groups are the connected components of the links that hold.

A band shared by many texts is never expanded into pairs.  Its texts are first compared with one of them,
the leader, which joins most near copies into groups.  Where a band still holds several groups, their
texts are compared in blocks, and only links between groups are returned.  So every two texts that share a
band are compared, or known to be in one group.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelnet.llm.storage import keep_batches_small, stored
from reelnet.llm.text_arrays import mix, pieces, shingles, utf8, words
from reelnet.operators.iterative import connected_components
from reelnet.session import cut_lineage, read_table

SHINGLE, SIMILARITY = 5, 0.8
#: A pair of similarity 0.8 shares no band with a probability of (1 - 0.8 ** 3) ** 10 = 0.08 %.
BANDS, BAND_ROWS = 10, 3
#: Weight of a shingle that stands in every document; one that stands in a single document weighs 1.
COMMON_WEIGHT = 0.8
#: Characters of the documents whose shingles are sent together to be counted, and shingles counted together.
CHUNK_CHARS, BUCKET_SHINGLES = 1 << 22, 2_000_000
#: Characters of the texts that are compared with each other at a time.
BLOCK_CHARS = 1 << 18

_HASH_BITS = 48
_LOW = np.uint64((1 << _HASH_BITS) - 1)


def _gamma_quantiles(bits: int) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at evenly spaced chances."""
    x = np.concatenate([np.geomspace(1e-6, 0.1, 20_000), np.linspace(0.1, 40, 200_000)[1:]])
    chance = -np.expm1(-x) - x * np.exp(-x)
    chance[:20_000] = x[:20_000] ** 2 / 2 - x[:20_000] ** 3 / 3 + x[:20_000] ** 4 / 8  # without cancellation
    return np.interp((np.arange(1 << bits) + 0.5) / (1 << bits), chance, x).astype(np.float32)


def weighted_sets(texts: pa.Array | pa.ChunkedArray, rarity: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and weight of every distinct shingle, sorted by text and hash.

    ``rarity`` holds the packed inverse document frequencies of each text's shingles; see ``sampled_sets``.
    """
    key, count = distinct_shingles(*utf8(texts), SHINGLE)
    weight = (1 + np.log(count)).astype(np.float32) * np.frombuffer(b"".join(rarity), np.float16)
    return (key >> np.uint64(_HASH_BITS)).astype(np.int64), key & _LOW, weight


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each text's distinct shingles in one number, and how often each occurs."""
    hashes, bounds = shingles(*words(data, offsets), size)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    key = np.sort(text << np.uint64(_HASH_BITS) | hashes & _LOW)
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[first], np.diff(np.append(first, len(key)))


class Sampler:
    """Improved consistent weighted sampling of ``samples`` elements from each weighted set."""

    def __init__(self, samples: int):
        self.samples = samples
        self.rate = _gamma_quantiles(14)
        self.log_scale = np.log(_gamma_quantiles(20))

    def draw(self, text: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts with any shingle, and their samples as hashes, one column for each draw."""
        starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        log_weight, index = np.log(weight), np.arange(len(text), dtype=np.uint64)
        out = np.empty((len(starts), self.samples), np.uint64)
        for k in range(self.samples):
            h = mix(shingle, k + 1)
            r = self.rate[(h & np.uint64(0x3FFF)).astype(np.int32)]
            shift = (h >> np.uint64(34)).astype(np.float32) * np.float32(2.0 ** -30)
            step = np.floor(log_weight / r + shift)
            value = self.log_scale[(h >> np.uint64(14) & np.uint64(0xFFFFF)).astype(np.int32)] - r * (step - shift + 1)
            # Order by value; the place of the element rides along in the low half.
            ordered = ((value.astype(np.float64) + 512) * (1 << 22)).astype(np.uint64) << np.uint64(32) | index
            best = (np.minimum.reduceat(ordered, starts) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            out[:, k] = mix(shingle[best] + (step[best].astype(np.int64).astype(np.uint64) << np.uint64(_HASH_BITS)), k + 1)
        return text[starts], out


@cache
def _sampler(samples: int) -> Sampler:
    """One sampler for all chunks of a Python worker: its tables take longer to make than a chunk to sample."""
    return Sampler(samples)


def _chunk_shingles(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, text after text, how often each occurs there, and how many each text has."""
    found, times, held = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(texts), 1000):
        data, offsets = utf8(texts.slice(start, 1000))
        for i, j in pieces(offsets):
            key, count = distinct_shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], SHINGLE)
            found.append(key & _LOW)
            times.append(count)
            held.append(np.bincount((key >> np.uint64(_HASH_BITS)).astype(np.int64), minlength=j - i))
    return np.concatenate(found), np.concatenate(times), np.concatenate(held)


def _counted(shingle: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles, sorted, the sum of ``n`` (or the number) of each, and the place of every given one among them."""
    order = np.argsort(shingle)
    ordered = shingle[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)]
    place = np.empty(len(shingle), np.int64)
    place[order] = np.cumsum(first) - 1
    return ordered[first], np.bincount(place, n).astype(np.int64), place


def sampled_sets(docs: DataFrame, row_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_rarity`` and ``bands`` of each text instead of the text.

    ``_rarity`` is the inverse document frequency of each distinct shingle, in order of their hashes.  It falls with the logarithm of the number of documents that hold the shingle, from 1 to ``COMMON_WEIGHT``, and is
    packed as half-precision numbers.  Documents are dealt into chunks.  Each chunk sends every shingle once, to the
    task that counts its range of hashes, and gets the frequencies back in the same order.
    """
    total, chars = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length(text_col)), F.lit(0))).first()
    chunks, buckets = max(chars // CHUNK_CHARS, total // 10_000) + 1, chars // 6 // BUCKET_SHINGLES + 1
    dealt = docs.withColumn("_chunk", F.pmod(F.xxhash64(row_col), F.lit(chunks)))
    edges = np.array([-(-(b << _HASH_BITS) // buckets) for b in range(buckets + 1)], np.uint64)

    def send(table: pa.Table) -> pa.Table:
        shingle, n, _ = _counted(_chunk_shingles(table.column(text_col))[0])
        cuts = np.searchsorted(shingle, edges)
        held = np.flatnonzero(np.diff(cuts))
        # Byte by byte: the high bytes of sorted hashes are much alike and compress well.
        packed = [shingle[cuts[b]:cuts[b + 1]].view(np.uint8).reshape(-1, 8)[:, :_HASH_BITS // 8].T.tobytes() for b in held]
        return pa.table({"_chunk": pa.array(np.full(len(held), table.column("_chunk")[0].as_py())), "bucket": pa.array(held),
                         "shingles": pa.array(packed, pa.binary()),
                         "n": pa.array([n[cuts[b]:cuts[b + 1]].astype(np.uint32).tobytes() for b in held], pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        parts = []
        for packed in table.column("shingles").to_pylist():
            planes = np.frombuffer(packed, np.uint8).reshape(_HASH_BITS // 8, -1)
            part = np.zeros((planes.shape[1], 8), np.uint8)
            part[:, :_HASH_BITS // 8] = planes.T
            parts.append(part.view(np.uint64).ravel())
        _, n, place = _counted(np.concatenate(parts), np.frombuffer(b"".join(table.column("n").to_pylist()), np.uint32))
        rarity = (1 - (1 - COMMON_WEIGHT) * np.log(n) / np.log(max(total, 2))).astype(np.float16)[place]
        ends = np.cumsum([len(p) for p in parts])
        return pa.table({"_chunk": table.column("_chunk"), "bucket": table.column("bucket"),
                         "rarity": pa.array([r.tobytes() for r in np.split(rarity, ends[:-1])], pa.binary())})

    def receive(rows: pa.Table, counted: pa.Table) -> pa.Table:
        shingle, times, held = _chunk_shingles(rows.column(text_col))
        rarity = np.frombuffer(b"".join(counted.sort_by("bucket").column("rarity").to_pylist()), np.float16)[_counted(shingle)[2]]
        ends = np.cumsum(held)
        own = [rarity[end - n:end].tobytes() for n, end in zip(held.tolist(), ends.tolist())]
        bands = band_hashes(shingle, (1 + np.log(times)).astype(np.float32) * rarity, held)
        return (rows.drop_columns(["_chunk", text_col]).append_column("_rarity", pa.array(own, pa.binary()))
                .append_column("bands", pa.array(bands, pa.list_(pa.int64()))))

    counted = (dealt.select("_chunk", text_col).groupBy("_chunk").applyInArrow(send, "_chunk long, bucket long, shingles binary, n binary")
               .groupBy("bucket").applyInArrow(count, "_chunk long, bucket long, rarity binary"))
    schema = docs.drop(text_col).withColumns({"_rarity": F.lit(None).cast("binary"), "bands": F.lit(None).cast("array<long>")}).schema
    return dealt.groupBy("_chunk").cogroup(counted.groupBy("_chunk")).applyInArrow(receive, schema)


def band_hashes(shingle: np.ndarray, weight: np.ndarray, held: np.ndarray, bands: int = BANDS, rows: int = BAND_ROWS) -> list:
    """One hash for each band of ``rows`` samples; none for a text without words.  ``held`` is the number of shingles by text."""
    bounds, text, out = np.concatenate([[0], np.cumsum(held)]), np.repeat(np.arange(len(held)), held), [[]] * len(held)
    for i, j in pieces(bounds, 1 << 14):
        part = slice(bounds[i], bounds[j])
        if bounds[i] == bounds[j]:
            continue
        who, drawn = _sampler(bands * rows).draw(text[part], shingle[part], weight[part])
        band = np.zeros((len(who), bands), np.uint64)
        for r in range(rows):
            band = mix(band + drawn[:, r::rows], r + 1)
        for t, hashes in zip(who.tolist(), band.astype(np.int64)):
            out[t] = hashes
    return out


def weighted_jaccard(first: Column, first_rarity: Column, second: Column, second_rarity: Column) -> Column:
    """Exact weighted Jaccard similarity of the shingles of two texts."""
    def sets(texts: pd.Series, rarity: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        text, shingle, weight = weighted_sets(pa.array(texts, pa.large_string()), rarity.tolist())
        return text.astype(np.uint64) << np.uint64(_HASH_BITS) | shingle, weight

    @F.pandas_udf("double")
    def similarity(a: pd.Series, rare_a: pd.Series, b: pd.Series, rare_b: pd.Series) -> pd.Series:
        out, rows = [np.zeros(0)], 500
        for i in range(0, len(a), rows):
            (ka, wa), (kb, wb) = sets(a[i:i + rows], rare_a[i:i + rows]), sets(b[i:i + rows], rare_b[i:i + rows])
            n = len(a[i:i + rows])
            total = lambda key, weight: np.bincount((key >> np.uint64(_HASH_BITS)).astype(np.int64), weight, n)
            both, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
            shared = total(both, np.minimum(wa[ia], wb[ib]))
            out.append(shared / np.maximum(total(ka, wa) + total(kb, wb) - shared, 1e-9))
        return pd.Series(np.concatenate(out))

    return similarity(first, first_rarity, second, second_rarity)


def text_groups(docs: DataFrame, id_col: str, text_col: str, threshold: float = SIMILARITY) -> DataFrame:
    """(_text_key, component) of every distinct text of ``docs``; component is the smallest key of its near copies."""
    keep_batches_small(docs.sparkSession)
    keyed = with_keys(docs, id_col, text_col)
    texts = stored(
        sampled_sets(keyed.select("_text_key", "_row_key", F.length(text_col).alias("_chars"), F.col(text_col).alias("_body")), "_row_key", "_body")
        .groupBy("_text_key").agg(F.min("_row_key").alias("_row_key"), F.any_value("_chars").alias("_chars"),
                                  F.any_value("_rarity").alias("_rarity"), F.any_value("bands").alias("bands")), "weighted-texts")
    entries = cut_lineage(texts.select("_text_key", "_chars", F.posexplode("bands").alias("band", "bucket")))
    pairs = cut_lineage(_leader_pairs(entries))
    needed = stored(pairs.select("_text_key").union(pairs.select("leader")).distinct()
                    .join(texts, "_text_key").select("_row_key", "_rarity"), "compared-rarity")
    bodies = stored(keyed.select("_row_key", "_text_key", F.col(text_col).alias("_body")).join(needed, "_row_key")
                    .groupBy("_text_key").agg(F.any_value("_body").alias("_body"), F.any_value("_rarity").alias("_rarity")), "compared-texts")
    groups = _merge(texts.select("_text_key", F.col("_text_key").alias("component")),
                    _links_to_leaders(pairs, bodies, threshold))
    return _merge(groups, _links_between_groups(entries, groups, bodies, threshold))


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining those whose components ``links`` (u, v) name."""
    links = cut_lineage(links)
    if links.isEmpty():
        return groups
    ends = links.select("u").union(links.select("v")).distinct()
    joined = connected_components(ends, links, "u").select(F.col("u").alias("component"), F.col("component").alias("_joined"))
    return cut_lineage(groups.join(cut_lineage(joined), "component", "left")
                       .select("_text_key", F.coalesce("_joined", "component").alias("component")))


def _leader_pairs(entries: DataFrame) -> DataFrame:
    """(_text_key, leader): every text that shares a band with others, and one text of that band."""
    # Bands differ in which of their texts lead, so that a group has several leaders.
    rank = F.struct(F.xxhash64("_text_key", F.col("band") % 3).alias("r"), F.col("_text_key").alias("k"))
    leaders = cut_lineage(entries.groupBy("band", "bucket").agg(F.min(rank).alias("_first"), F.count(F.lit(1)).alias("_n"))
                          .filter("_n > 1").select("band", "bucket", F.col("_first.k").alias("leader")))
    return (entries.join(leaders, ["band", "bucket"]).filter(F.col("_text_key") != F.col("leader"))
            .select("_text_key", "leader").distinct())


def _links_to_leaders(pairs: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """Links (u, v) between texts and leaders that are alike."""
    return (pairs.join(bodies, "_text_key")
            .join(bodies.select(F.col("_text_key").alias("leader"), F.col("_body").alias("_leader_body"), F.col("_rarity").alias("_leader_rarity")), "leader")
            .filter(weighted_jaccard(F.col("_body"), F.col("_rarity"), F.col("_leader_body"), F.col("_leader_rarity")) >= threshold)
            .select(F.col("_text_key").alias("u"), F.col("leader").alias("v")))


def _links_between_groups(entries: DataFrame, groups: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """Links (u, v) between components whose texts share a band but are not in one group yet.

    In each such band, the texts outside its largest component are compared with all others.  Both sides
    are dealt into blocks of bounded length, so that no task holds a whole band.
    """
    size = F.col("_chars") + 100
    entries = cut_lineage(entries.join(groups, "_text_key"))
    parts = entries.groupBy("band", "bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("size"))
    # A band of two texts has been compared in full.
    open_bands = cut_lineage(
        parts.groupBy("band", "bucket")
        .agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("size"), F.sum("n").alias("n"),
             F.count(F.lit(1)).alias("parts"))
        .filter("parts > 1 AND n > 2")
        .select("band", "bucket", F.col("largest.component").alias("largest"),
                F.ceil((F.col("size") - F.col("largest.size")) / BLOCK_CHARS).cast("int").alias("asking_blocks"),
                F.ceil(F.col("size") / BLOCK_CHARS).cast("int").alias("blocks")))
    apart = entries.join(open_bands, ["band", "bucket"])
    block = lambda n: F.pmod(F.xxhash64("_text_key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    key = ["band", "bucket", "asking", "asked"]
    dealt = cut_lineage(
        apart.filter("component != largest").withColumn("asking", block("asking_blocks")).withColumn("asked", every("blocks"))
        .select("_text_key", "component", *key, F.lit(True).alias("asks"))
        .union(apart.withColumn("asked", block("blocks")).withColumn("asking", every("asking_blocks"))
               .select("_text_key", "component", *key, F.lit(False).alias("asks"))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return group_links(rows["_body"], rows["_rarity"], rows["component"].to_numpy(), rows["asks"].to_numpy(bool), threshold)

    return dealt.join(bodies, "_text_key").groupBy(*key).applyInPandas(compare, "u string, v string").distinct()


def group_links(texts: pd.Series, rarity: pd.Series, component: np.ndarray, asks: np.ndarray, threshold: float) -> pd.DataFrame:
    """Pairs of components (u, v) with a text that asks in u and one that does not in v, at least ``threshold`` alike."""
    text, shingle, weight = weighted_sets(pa.array(texts, pa.large_string()), rarity.tolist())
    n, number = len(texts), pd.factorize(component)[0]
    total = np.bincount(text, weight, n)
    asked = ~asks[text]
    # The asked texts by shingle, and where those of each asking text's shingles stand.
    order = np.flatnonzero(asked)[np.argsort(shingle[asked], kind="stable")]
    first, end = (np.searchsorted(shingle[order], shingle, side) for side in ("left", "right"))
    bounds = np.searchsorted(text, np.arange(n + 1))
    found = set()
    for i in np.flatnonzero(asks):
        own = slice(bounds[i], bounds[i + 1])
        count = end[own] - first[own]
        at = order[np.repeat(first[own] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        shared = np.bincount(text[at], np.minimum(weight[at], np.repeat(weight[own], count)), n)
        like = shared / np.maximum(total + total[i] - shared, 1e-9)
        found.update((component[i], component[j]) for j in np.flatnonzero((like >= threshold) & (number != number[i])))
    return pd.DataFrame(sorted(found), columns=["u", "v"])


def with_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with the key of its text (null as a text of its own) and of its id and text."""
    text = F.coalesce(F.md5(text_col), F.lit("null"))
    return docs.withColumn("_text_key", text) \
        .withColumn("_row_key", F.concat_ws(":", F.coalesce(F.col(id_col).cast("string"), F.lit("null")), "_text_key"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: float = SIMILARITY) -> DataFrame:
    """(_text_key, group, leader, members): the group of each distinct text.

    ``group`` is the smallest id of the group's documents and ``leader`` the row key of that document.
    Texts of fewer than five words have one shingle of all their words; texts without words, empty
    and null ones belong with exact copies only.  Repeated rows count as members.
    """
    parts = text_groups(docs, id_col, text_col, threshold)
    owners = (with_keys(docs.select(id_col, text_col), id_col, text_col).groupBy("_text_key")
              .agg(F.min(F.struct(F.col(id_col).isNull().alias("n"), F.col(id_col).alias("id"), F.col("_row_key").alias("row"))).alias("first"),
                   F.count(F.lit(1)).alias("n")))
    member = cut_lineage(owners.join(parts, "_text_key"))
    groups = cut_lineage(member.groupBy("component").agg(F.min("first").alias("first"), F.sum("n").alias("members")))
    return member.select("_text_key", "component").join(groups, "component").select(
        "_text_key", F.col("first.id").alias("group"), F.col("first.row").alias("leader"), "members")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: float = SIMILARITY) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.  Columns stay."""
    kept = cut_lineage(near_copy_groups(docs, id_col, text_col, threshold).select(F.col("leader").alias("_row_key")).distinct())
    again = F.row_number().over(Window.partitionBy("_row_key").orderBy("_text_key"))
    return (with_keys(docs, id_col, text_col).join(kept, "_row_key")
            .withColumn("_again", again).filter("_again = 1").select(*docs.columns))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among its near copies and how many documents they are."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    groups = cut_lineage(near_copy_groups(docs))
    return (with_keys(docs, "doc_id", "text").select("doc_id", "_text_key").join(groups, "_text_key")
            .select("doc_id", F.col("group").alias("group_id"), F.col("members").alias("group_size")))
