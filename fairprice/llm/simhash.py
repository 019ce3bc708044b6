"""Near-duplicate groups by SimHash fingerprints.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked, and linked texts form a group.

Fingerprints that differ in at most ``r`` bits agree in full on some ``m`` of
``r + m`` bit blocks.  Each choice of ``m`` blocks is a table of buckets, and
only fingerprints of one bucket are compared, so no link is lost.  Inside a
bucket the comparison is bit-sliced (``compare``).  A bucket beyond
``CHUNK`` fingerprints is dealt to several tasks as pairs of chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairprice.llm.arrow import pieces
from fairprice.llm.components import connected_components
from fairprice.llm.words import find_words
from fairprice.session import materialize

CHUNK = 4096
_ROWS = 1 << 16     # fingerprints compared at once
_ENTRIES = 1 << 16  # 64-fingerprint words compared at once
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


# Fingerprints ---------------------------------------------------------------

def text_fingerprints(texts: pa.Array, shingle: int, seed: int) -> np.ndarray:
    """Fingerprint of each text; zero where a text has no words."""
    words = find_words(texts)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    # The words again, one byte apart.
    sizes = words.ends - words.starts
    heads = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int((sizes + 1).sum()), 32, np.uint8)
    shift = np.repeat(words.starts - heads, sizes)
    at = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)
    joined[at] = lower[words.data[at + shift]]
    data, tails = joined.tobytes(), heads + sizes

    counts = words.counts()
    runs = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + words.bounds[:-1][text]
    last = np.minimum(first + shingle, words.bounds[1:][text]) - 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros((len(counts), 64), np.int64)
    for cut in range(0, len(text), 1 << 17):
        part = slice(cut, cut + (1 << 17))
        spans = zip(heads[first[part]].tolist(), tails[last[part]].tolist())
        hashes = np.fromiter((digest(data[a:b], seed) for a, b in spans), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own, at = np.unique(text[part], return_index=True)
        ones[own] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    return np.packbits(ones * 2 > runs[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a long) of every row.

    A bit is one if it is set in over half of the XXH64 hashes of the text's
    lower-cased ``shingle``-word runs; a shorter text is one run.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = text_fingerprints(batch.column("text"), shingle, seed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(hashed, "doc_id long, fingerprint long"))


# Comparison -----------------------------------------------------------------

def _beyond(count: list[np.ndarray], radius: int) -> np.ndarray:
    """Bitwise ``count > radius`` of vertical counters, lowest bit first."""
    more, equal = np.zeros_like(count[0]), np.full_like(count[0], _FULL)
    for k in range(len(count) - 1, -1, -1):
        if radius >> k & 1:
            equal = equal & count[k]
        else:
            more = more | equal & count[k]
            equal = equal & ~count[k]
    return more


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up


def compare(prints: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the first row of its group of linked fingerprints.

    Row ``i`` is compared with rows ``i + 1`` to ``ends[i] - 1`` (the rest of
    its bucket).  Bit planes are stored vertically, so one machine word holds
    one bit of 64 fingerprints; carry-save counters add up 64 distances at a
    time, and a word is given up once all of them exceed the radius.  Words
    whose rows are already in the row's group are skipped.
    """
    n = len(prints)
    words = -(-n // 64)
    padded = np.concatenate([prints, np.zeros(words * 64 - n, np.uint64)])
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)
    rows = np.flatnonzero(ends > np.arange(n) + 1)
    first, last = (rows + 1) // 64, (ends[rows] - 1) // 64
    total = np.cumsum(last - first + 1)
    parent, at = np.arange(n), 0
    while at < len(rows):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _ENTRIES, "right")))
        sizes = (last - first + 1)[at:stop]
        row = np.repeat(rows[at:stop], sizes)
        word = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first[at:stop], sizes)
        at = stop
        groups = np.concatenate([parent, np.full(words * 64 - n, -1)]).reshape(-1, 64)
        low, high = groups.min(axis=1)[word], groups.max(axis=1)[word]
        open_ = (low != high) | (low != parent[row])
        row, word = row[open_], word[open_]
        # Rows outside i + 1 .. ends[i] - 1 count as too far from the start.
        before = np.clip(row + 1 - word * 64, 0, 63).astype(np.uint64)
        after = np.clip(ends[row] - word * 64, 1, 64).astype(np.uint64)
        far = ~(_FULL << before) | ~(_FULL >> (np.uint64(64) - after))
        count = [np.zeros(len(row), np.uint64) for _ in range(max(1, radius.bit_length()))]
        for bit in range(64):
            carry = planes[bit][word] ^ np.where(prints[row] >> np.uint64(bit) & np.uint64(1), _FULL, np.uint64(0))
            for k, digit in enumerate(count):
                count[k], carry = digit ^ carry, digit & carry
            far |= carry
            if bit % 8 == 7:
                far |= _beyond(count, radius)
                near = far != _FULL
                row, word, far, count = row[near], word[near], far[near], [c[near] for c in count]
        hit = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        entry, place = np.nonzero(hit)
        parent = _join(parent, row[entry], word[entry] * 64 + place)
    return parent


def _link(radius: int):
    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buckets arrive whole and in order; they are compared in large lots."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= _ROWS:
                table = pa.Table.from_batches(held).combine_chunks()
                cut = _ends(table)[1]
                if cut:
                    yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
                size = table.num_rows - cut
        if size:
            yield pa.Table.from_batches(held).combine_chunks()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches):
            prints = table["fingerprint"].to_numpy().view(np.uint64)
            ids = table["doc_id"].to_numpy()
            parent = compare(prints, _ends(table)[0], radius)
            moved = np.flatnonzero(parent != np.arange(len(parent)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[moved]), pa.array(ids[parent[moved]])], ["a", "b"])
    return link


def _ends(table: pa.Table) -> tuple[np.ndarray, int]:
    """End of each row's bucket, and where the last bucket starts."""
    change = np.zeros(table.num_rows, bool)
    for name in ("choice", "bucket", "low", "high"):
        values = table[name].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    starts = np.concatenate([[0], np.flatnonzero(change)])
    ends = np.append(starts[1:], table.num_rows)
    return np.repeat(ends, ends - starts), int(starts[-1])


def bucket_masks(radius: int, n: int) -> list[int]:
    """Bits that fingerprints of one bucket share, for each table of buckets.

    More blocks make more tables of smaller buckets; there are as many as keep
    ``n`` evenly spread fingerprints at a few to a bucket.
    """
    equal = 1
    while 64 * equal // (radius + equal) < max(n, 2).bit_length() and equal < 8:
        equal += 1
    edges = [64 * k // (radius + equal) for k in range(radius + equal + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, equal)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, radius: int, chunk: int = CHUNK) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``radius`` bits.

    ``prints`` has distinct fingerprints, each with the id that stands for it.
    Each task returns a spanning forest of what it compared, not all pairs.
    """
    masks = bucket_masks(radius, prints.count())
    choices = F.array(*[F.struct(F.lit(k).alias("choice"),
                                 F.col("fingerprint").bitwiseAND(F.lit(_signed(m)).cast("long")).alias("bucket"))
                        for k, m in enumerate(masks)])
    rows = prints.select("doc_id", "fingerprint", F.inline(choices))
    sizes = rows.groupBy("choice", "bucket").count().where("count > 1")
    chunks = F.ceil(F.col("count") / F.lit(chunk)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    dealt = (rows.join(sizes, ["choice", "bucket"])
             .withColumn("chunks", chunks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("doc_id", "fingerprint", "choice", "bucket",
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    key = ["choice", "bucket", "low", "high"]
    return (dealt.repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(_link(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Needs ``doc_id`` (an integer) and ``text``.  ``component_id`` is the
    smallest id that links reach, the row's own included.  Texts without words
    have fingerprint zero and are linked like any other.  A row without an id
    gets the component of its fingerprint, null if no row with an id has one.
    """
    spark = docs.sparkSession
    found = materialize(fingerprints(docs, shingle, seed), spark, "simhash")
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(near_links(prints.where("doc_id is not null"), radius))
    labelled = (prints.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return found.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")
