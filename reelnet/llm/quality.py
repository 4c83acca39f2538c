"""Quality of documents, judged by a small byte-level convolutional network in numpy.

The network reads the whole text: filters over 8 bytes, every 4 bytes, max-pooled over chunks of
256 bytes that overlap by half.  Each chunk gets a logit from its pooled features and the mean of
the logits is the document's.  It is fitted on a bounded sample of labelled documents and sent to
the executors (about 25 kB), which score the table in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelnet.llm.storage import keep_batches_small
from reelnet.llm.text_arrays import pieces, utf8
from reelnet.session import read_table

STRIDE, WIDTH, BLOCK = 4, 8, 128
_UNITS = BLOCK // STRIDE
#: Labelled documents that training reads at most, and the longest text among them in bytes.
TRAIN_ROWS, TRAIN_BYTES = 4000, 200_000


class ByteConvNet:
    """Bytes -> embedding -> filters -> max over chunks -> dense layer -> mean logit."""

    def __init__(self, embed: int = 8, filters: int = 32, hidden: int = 32, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.p = {
            "embed": normal(256, embed, scale=0.5),
            "head": normal(STRIDE * embed, filters, scale=0.25),
            "tail": normal(STRIDE * embed, filters, scale=0.25),
            "bias": np.zeros(filters, np.float32),
            "dense": normal(filters, hidden, scale=0.25),
            "dense_bias": np.zeros(hidden, np.float32),
            "out": normal(hidden, 1, scale=0.25),
            "out_bias": np.zeros(1, np.float32),
        }

    @staticmethod
    def layout(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes padded with zeros to whole blocks for each text, and the text of each block."""
        sizes = np.diff(offsets)
        blocks = np.maximum(1, -(-sizes // BLOCK))
        at = np.concatenate([[0], np.cumsum(blocks)]) * BLOCK
        padded = np.zeros(at[-1], np.uint8)
        for i, size in enumerate(sizes):
            padded[at[i]:at[i] + size] = data[offsets[i]:offsets[i + 1]]
        return padded, np.repeat(np.arange(len(sizes)), blocks)

    def _filters(self, padded: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter responses at every unit; a filter sees zeros beyond its text's last block."""
        units = self.p["embed"].take(padded, 0).reshape(len(padded) // STRIDE, -1)
        response = units @ self.p["head"]
        following = units @ self.p["tail"]
        last = np.flatnonzero(np.append(owner[1:] != owner[:-1], True)) * _UNITS + _UNITS - 1
        following[(last + 1)[:-1]] = 0
        response[:-1] += following[1:]
        return units, response, last

    def _pairs(self, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chunks as pairs of neighbouring blocks of one text; a single block is its own pair."""
        same = np.append(owner[1:] == owner[:-1], False)
        alone = ~same & ~np.insert(same[:-1], 0, False)
        first = np.flatnonzero(same | alone)
        return first, first + same[first]

    def logits(self, data: np.ndarray, offsets: np.ndarray, blocks: int = 64) -> np.ndarray:
        """One logit for each text; at most ``blocks`` blocks are in memory as features."""
        padded, owner = self.layout(data, offsets)
        pooled = np.empty((len(owner), len(self.p["bias"])), np.float32)
        for i in range(0, len(owner), blocks):
            j = min(len(owner), i + blocks + 1)  # one more block, for filters that reach over the edge
            response = self._filters(padded[i * BLOCK:j * BLOCK], owner[i:j])[1]
            top = response.reshape(j - i, _UNITS, -1).max(1)
            pooled[i:min(j, i + blocks)] = top[:blocks]
        first, second = self._pairs(owner)
        chunk = np.maximum(np.maximum(pooled[first], pooled[second]) + self.p["bias"], 0)
        z = np.maximum(chunk @ self.p["dense"] + self.p["dense_bias"], 0) @ self.p["out"] + self.p["out_bias"]
        n = len(offsets) - 1
        return np.bincount(owner[first], z[:, 0], n) / np.bincount(owner[first], minlength=n)

    def gradients(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over the given texts."""
        p = self.p
        padded, owner = self.layout(data, offsets)
        units, response, last = self._filters(padded, owner)
        cube = response.reshape(len(owner), _UNITS, -1)
        where = cube.argmax(1)
        pooled = np.take_along_axis(cube, where[:, None], 1)[:, 0]
        first, second = self._pairs(owner)
        take_second = pooled[second] > pooled[first]
        chunk = np.maximum(np.where(take_second, pooled[second], pooled[first]) + p["bias"], 0)
        hidden = np.maximum(chunk @ p["dense"] + p["dense_bias"], 0)
        z = (hidden @ p["out"] + p["out_bias"])[:, 0]
        count = np.bincount(owner[first], minlength=len(labels))
        logit = np.bincount(owner[first], z, len(labels)) / count
        error = (1 / (1 + np.exp(-logit)) - labels) / len(labels)

        g: dict[str, np.ndarray] = {}
        dz = (error / count)[owner[first]].astype(np.float32)[:, None]
        g["out"], g["out_bias"] = hidden.T @ dz, dz.sum(0)
        dh = (dz @ p["out"].T) * (hidden > 0)
        g["dense"], g["dense_bias"] = chunk.T @ dh, dh.sum(0)
        dc = (dh @ p["dense"].T) * (chunk > 0)
        g["bias"] = dc.sum(0)
        block = np.where(take_second, second[:, None], first[:, None])
        column = np.broadcast_to(np.arange(dc.shape[1]), dc.shape)
        dr = np.zeros_like(response)
        np.add.at(dr, (block * _UNITS + where[block, column], column), dc)
        after = dr.copy()
        after[last] = 0
        after = np.concatenate([np.zeros_like(after[:1]), after[:-1]])
        g["head"], g["tail"] = units.T @ dr, units.T @ after
        used = np.flatnonzero(dr.any(1) | after.any(1))
        du = (dr[used] @ p["head"].T + after[used] @ p["tail"].T).reshape(-1, p["embed"].shape[1])
        seen = padded.reshape(-1, STRIDE)[used].ravel()
        g["embed"] = np.stack([np.bincount(seen, du[:, k], 256) for k in range(du.shape[1])], 1).astype(np.float32)
        return g

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 700, batch: int = 32,
            rate: float = 8e-3, seed: int = 0) -> "ByteConvNet":
        """Adam over random batches, with a rate that falls to zero."""
        rng = np.random.default_rng(seed)
        labels = np.asarray(labels, np.float64)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(texts), min(batch, len(texts)))
            chosen = [texts[i] for i in rows]
            offsets = np.concatenate([[0], np.cumsum([len(t) for t in chosen])])
            g = self.gradients(np.frombuffer(b"".join(chosen), np.uint8), offsets, labels[rows])
            now = rate * (1 - (step - 1) / steps)
            for k, v in g.items():
                mean[k] = 0.9 * mean[k] + 0.1 * v
                square[k] = 0.99 * square[k] + 0.01 * v * v
                self.p[k] -= now * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", rows: int = TRAIN_ROWS, longest: int = TRAIN_BYTES) -> ByteConvNet:
    """Fit the network on at most ``rows`` labelled documents, chosen by a hash of their id.

    Rows of ``labels`` with a null id or label are ignored, as are ids with both labels and texts
    of more than ``longest`` bytes.  Without any usable label every document scores one half.
    """
    known = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")).dropna()
             .groupBy("_id").agg(F.min("_label").alias("_label"), F.max("_label").alias("_most"))
             .filter(F.col("_label") == F.col("_most")).drop("_most")
             .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    chosen = (docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
              .filter(F.octet_length("_text") <= longest)
              .join(F.broadcast(known), "_id").dropDuplicates(["_id"]))
    found = sorted(chosen.select("_id", "_text", "_label").toLocalIterator(), key=lambda r: r["_id"])
    net = ByteConvNet()
    if not found:
        net.p["out"][:] = 0
        return net
    return net.fit([r["_text"].encode() for r in found], np.array([r["_label"] for r in found]))


def score_quality(docs: DataFrame, net: ByteConvNet, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Every row with ``out_col``: the probability that its text is good.

    A null text is scored as an empty one.  All other columns stay; a column named ``out_col`` is replaced.
    """
    keep_batches_small(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for texts in batches:
            data, offsets = utf8(pa.array(texts, pa.large_string()))
            parts = [model.logits(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                     for i, j in pieces(offsets)]
            yield pd.Series(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *parts]).clip(-500, 500))))

    return docs.withColumn(out_col, score(F.col(text_col)))


def held_out(id_col: str = "doc_id"):
    """True for the fifth of the ids that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document, with the fifth that was held out from training marked."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    net = train_quality(docs, labels.filter(~held_out()))
    return (score_quality(docs.select("doc_id", "text"), net)
            .select("doc_id", held_out().alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
