"""Texts of an Arrow column as numpy arrays: UTF-8 bytes, word hashes, word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
PIECE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: ASCII letters in lower case, everything else as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words: ASCII letters and digits, and every byte of a non-ASCII character.
IN_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)

#: Bytes of everything but ASCII white space.
NOT_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the n + 1 offsets between them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) \
        else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges [first, last) of whole texts with at most ``limit`` bytes, or one text alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the rolling base and of its inverse, computed once up to the longest text."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = max(n, PIECE_BYTES + 1)
            up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up), np.cumprod(down)
        return cls.up, cls.down


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling sums S with S[e] - S[s] fixed by the bytes s..e and their place; see ``span_hashes``."""
    up, _ = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans, equal for equal bytes wherever they stand."""
    _, down = _Powers.upto(len(sums))
    return mix((sums[end] - sums[start]) * down[start])


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word, in text order.

    Words are runs of the bytes that ``in_word`` marks: as a rule ASCII letters, digits and non-ASCII
    characters.  They never cross from one text into the next.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = in_word[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    start[cuts] = inside[cuts]
    end[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, A-Z read as a-z, and the n + 1 offsets of each text's words."""
    start, end = word_spans(data, offsets, in_word)
    return span_hashes(prefix_hashes(LOWER[data]), start, end), np.searchsorted(start, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, with the offsets by text.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    n = len(hashes)
    counts = np.diff(offsets)
    total = np.zeros(n, np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    left = (offsets[1:][text] - np.arange(n)) if n else np.zeros(0, np.int64)
    for i in range(size):
        part = np.zeros(n, np.uint64)
        part[:max(0, n - i)] = hashes[i:]
        part[left <= i] = 0
        total = total * np.uint64(_BASE) + part
    keep = left >= size
    short = (counts > 0) & (counts < size)
    keep[offsets[:-1][short]] = True
    made = np.where(short, 1, np.maximum(counts - size + 1, 0))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(made)])
