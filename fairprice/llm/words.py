"""Word boundaries and word-sequence hashes of whole text columns, in NumPy.

A task sees its texts as one Arrow buffer.  Words are found and hashed on that
buffer, so no Python string is made per word.  The hash of a run of words is
built from the hashes of its halves, which makes a long run as cheap as a
short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_SLICE = 1 << 22  # bytes hashed at once; bounds the 8-byte temporaries


@dataclass
class Words:
    """Words of a column of texts, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array | pa.ChunkedArray, separators: bytes = SPACES) -> Words:
    """Maximal runs of bytes outside ``separators``; none crosses two texts."""
    data, offsets = text_bytes(texts)
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(starts)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return x


def word_hashes(words: Words, seed: int) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    rng = np.random.default_rng(seed)
    letters = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    base = rng.integers(1, 1 << 62, 1, dtype=np.uint64) * np.uint64(4) + np.uint64(1)
    starts, ends = words.starts, words.ends
    out = np.zeros(len(starts), np.uint64)
    longest = int((ends - starts).max()) if len(starts) else 0
    powers = np.cumprod(np.repeat(base, longest), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _SLICE, "right")))
        sizes = ends[first:last] - starts[first:last]
        heads = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(heads, sizes)
        at = place + np.repeat(starts[first:last], sizes)
        out[first:last] = np.add.reduceat(letters[words.data[at]] * powers[place], heads)
        first = last
    return _mix(out)


def run_hashes(hashes: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring words, by first word.

    Runs are taken over the whole array; ``run_starts`` says which of them
    stay inside one text.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    step = int(np.random.default_rng(seed).integers(1, 1 << 61)) * 8 + 5
    modulus = 1 << 64
    total, covered, part, size = None, 0, hashes, 1
    while size <= length:
        if length & size:
            if total is None:
                total = part
            else:
                kept = len(part) - covered
                total = total[:kept] + part[covered:] * np.uint64(pow(step, covered, modulus))
            covered += size
        if size * 2 <= length:
            part = part[:-size] + part[size:] * np.uint64(pow(step, size, modulus))
        size *= 2
    return _mix(total[:n])


def run_starts(words: Words, length: int) -> np.ndarray:
    """First words of all runs of ``length`` words that stay in one text."""
    n = np.maximum(words.counts() - length + 1, 0)
    heads = np.cumsum(n) - n
    return np.arange(int(n.sum())) - np.repeat(heads, n) + np.repeat(words.bounds[:-1], n)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:width - size + n])


def covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a run of ``length`` from ``starts``."""
    steps = np.zeros(n_words + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:-1]) > 0
