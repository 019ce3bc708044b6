"""Benchmark passages in a corpus, by Wu-Manber search over words.

Every run of ``window`` words of a benchmark item is a pattern; a shorter item
is one pattern.  Patterns of one length share two tables over blocks of up to
three words: how far the search may move on when it reads a block, and which
patterns end with it.  Blocks that no pattern holds move it on by nearly a
whole pattern.  Candidates are then compared word for word.

Texts are cut into stripes that advance together, so each step of the search
is one NumPy operation over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairprice.llm.arrow import pieces
from fairprice.llm.words import Words, find_words, run_hashes, run_starts, word_hashes

# Benchmarks are published test sets; all of them together are smaller.
MOST_BENCHMARK_BYTES = 256 << 20
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_STRIPE = 256
_SLOTS = 20  # bits of a shift table's index


def _read(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words in lower case (A to Z only) and their hashes."""
    words = find_words(texts, _SEPARATORS)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    words.data = lower[words.data]
    return words, word_hashes(words, 21)


def _slots(hashes: np.ndarray, block: int) -> np.ndarray:
    return (run_hashes(hashes, block, 22) >> np.uint64(64 - _SLOTS)).astype(np.int32)


class Patterns:
    """Patterns of one length, with the items that hold them."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        """``words``: hashes, a row for each pattern; ``items``: its item."""
        self.length = words.shape[1]
        self.block = min(3, self.length)
        self.words, which = np.unique(words, axis=0, return_inverse=True)
        slots = np.stack([_slots(row, self.block) for row in self.words])
        order = np.argsort(slots[:, -1], kind="stable")
        self.words, slots = self.words[order], slots[order]
        self.last = slots[:, -1]
        most = self.length - self.block + 1
        self.shifts = np.full(1 << _SLOTS, most, np.int32)
        for at in range(most):
            np.minimum.at(self.shifts, slots[:, at], most - 1 - at)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        held = np.unique(np.stack([place[which.ravel()], items], 1), axis=0)
        self.items = held[:, 1]
        self.bounds = np.searchsorted(held[:, 0], np.arange(len(order) + 1))

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern of every occurrence."""
        runs = np.maximum(words.counts() - self.length + 1, 0)
        stripes = -(-runs // _STRIPE)
        text = np.repeat(np.arange(len(runs)), stripes)
        part = np.arange(len(text)) - np.repeat(np.cumsum(stripes) - stripes, stripes)
        at = words.bounds[text] + part * _STRIPE
        end = np.minimum(at + _STRIPE, words.bounds[text] + runs[text])
        if not len(at):
            return at, at
        slots = _slots(hashes, self.block)
        tail, found = self.length - self.block, []
        while len(at):
            shift = self.shifts[slots[at + tail]]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            open_ = at < end
            at, end = at[open_], end[open_]
        at = np.concatenate(found)
        slot = slots[at + tail]
        first, last = np.searchsorted(self.last, slot), np.searchsorted(self.last, slot, "right")
        sizes = last - first
        pattern = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
        at = np.repeat(at, sizes)
        for k in range(self.length):
            same = hashes[at + k] == self.words[pattern, k]
            at, pattern = at[same], pattern[same]
        return at, pattern


class Benchmark:
    """All patterns of a benchmark; ``names`` are its item ids in text order."""

    def __init__(self, names: list[str | None], texts: pa.Array, window: int):
        self.names = sorted({n for n in names if n is not None})
        rank = {n: k for k, n in enumerate(self.names)}
        item = np.array([rank.get(n, -1) for n in names], np.int64)
        words, hashes = _read(texts)
        counts = words.counts()
        self.patterns = []
        for length in np.unique(np.minimum(counts, window)):
            if length:
                own = np.minimum(counts, window) == length
                starts = run_starts(words, int(length))
                text = np.searchsorted(words.bounds, starts, "right") - 1
                starts, text = starts[own[text]], text[own[text]]
                self.patterns.append(Patterns(hashes[starts[:, None] + np.arange(length)], item[text]))

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words and hit words of each text; text and item of each leak."""
        words, hashes = _read(texts)
        steps = np.zeros(len(hashes) + 1, np.int64)
        leaks = [np.zeros((0, 2), np.int64)]
        for own in self.patterns:
            at, pattern = own.search(words, hashes)
            if not len(at):
                continue
            once = np.unique(at)
            np.add.at(steps, once, 1)
            np.add.at(steps, once + own.length, -1)
            text = np.searchsorted(words.bounds, at, "right") - 1
            met = np.unique(text * len(own.words) + pattern)
            text, pattern = met // len(own.words), met % len(own.words)
            sizes = own.bounds[pattern + 1] - own.bounds[pattern]
            entry = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes - own.bounds[pattern], sizes)
            leaks.append(np.stack([np.repeat(text, sizes), own.items[entry]], 1))
        hit = np.concatenate([[0], np.cumsum(np.cumsum(steps[:-1]) > 0)])[words.bounds]
        pairs = np.unique(np.concatenate(leaks), axis=0)
        pairs = pairs[pairs[:, 1] >= 0]
        return words.counts(), np.diff(hit), pairs[:, 0], pairs[:, 1]


def _benchmark(benchmark: DataFrame, window: int):
    """The benchmark's search tables, broadcast after a check of its size."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of "
                         f"{MOST_BENCHMARK_BYTES} at most")
    rows = benchmark.select(F.col("item_id").cast("string"), "text").toArrow()
    made = Benchmark(rows["item_id"].to_pylist(), rows["text"], window)
    return benchmark.sparkSession.sparkContext.broadcast(made)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``items`` of every row.

    ``n_hit`` counts the words inside any occurrence of a pattern; ``items``
    lists the ids of the items found, as sorted strings.  Null and empty texts
    have no words and no hits.  Items with equal ids count as one; an item
    without an id has hits but is not listed.
    """
    tables = _benchmark(benchmark, window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(tables.value.names, pa.string())
        for batch in pieces(batches):
            n_words, n_hit, text, item = tables.value.search(batch.column("text"))
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            items = pa.ListArray.from_arrays(pa.array(bounds), names.take(pa.array(item)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(n_hit), items],
                ["doc_id", "n_words", "n_hit", "items"])
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(search, "doc_id long, n_words long, n_hit long, items array<string>"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no benchmark passage."""
    tables = _benchmark(benchmark, window)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield batch.filter(pa.array(tables.value.search(batch.column("text"))[1] == 0))
    return docs.mapInArrow(keep, docs.schema)
