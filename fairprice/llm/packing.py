"""Packing of tokenized documents into as few training sequences as possible.

Which document goes where depends on lengths alone, and there are only as many
lengths as a sequence has tokens.  So the search runs on the count of each
length, however many documents there are.  It yields fillings, each used many
times, and every document then finds its place by arithmetic.

The search is bin completion: take the longest document left, go through the
undominated ways to fill up its sequence, least waste first, and turn back once
the waste so far rules out a better result.  Best fit gives the result to beat.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairprice.llm.arrow import pieces
from fairprice.llm.shards import number_rows
from fairprice.session import materialize

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SEARCH_STEPS = 5_000  # fillings tried before the best result so far is taken

# A filling: how often each length occurs in one sequence, and in how many
# sequences it is used.
Filling = tuple[dict[int, int], int]


class ByteTokens:
    """Token ids of texts by a byte-level vocabulary, read once a process."""

    def __init__(self, path: str, specials: dict[str, int]):
        with open(path, "rb") as file:
            self._file, self._specials = file.read(), specials

    def __getstate__(self) -> dict:
        return {"_file": self._file, "_specials": self._specials}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self._file.splitlines())}
        return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self._specials)

    def encode(self, text: str | None) -> np.ndarray:
        return self._encoding.encode_to_numpy(text or "", allowed_special="all")


def token_pieces(docs: DataFrame, capacity: int = 1024, end: int = 2, vocabulary: str | None = None) -> DataFrame:
    """Documents as token ids, those longer than a sequence cut into pieces.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids`` (little-endian 32-bit numbers).  Each document ends
    with the id ``end``; a null or empty text is that id alone.  All pieces of a
    long document fill a sequence, except the first, which takes the rest.
    ``vocabulary`` is the path of a rank file on the driver, by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    Rows with equal or null ids are all kept; other columns are not read.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    shared = docs.sparkSession.sparkContext.broadcast(ByteTokens(path, {"<|endoftext|>": 50256}))
    kind = docs.select(F.col("doc_id")).schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        for batch in pieces(batches, most=4 << 20):
            rows: list[tuple[int, int, int, int]] = []
            parts = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(tokens.encode(text), end).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((row, piece, a, b - a))
                    parts.append(ids[a:b].tobytes())
            row, piece, start, length = np.array(rows).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length), pa.array(parts, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def least_sequences(counts: Counter[int], capacity: int) -> int:
    """A number of sequences that no packing can beat.

    For each ``k``, documents longer than ``capacity - k`` leave no room for one of
    ``k`` tokens or more; those above half a sequence need one each.
    """
    number = np.zeros(capacity + 1, np.int64)
    number[list(counts)] = list(counts.values())
    tokens = number * np.arange(capacity + 1)
    best = -(-int(tokens.sum()) // capacity)
    half = capacity // 2
    for k in range(1, half + 1):
        alone, big = int(number[capacity - k + 1:].sum()), int(number[half + 1:capacity - k + 1].sum())
        room = big * capacity - int(tokens[half + 1:capacity - k + 1].sum())
        best = max(best, alone + big + max(0, -(-(int(tokens[k:half + 1].sum()) - room) // capacity)))
    return best


def best_fit(counts: Counter[int], capacity: int) -> list[Filling]:
    """Longest documents first, each into the fullest sequence that has room.

    Sequences with equal contents are kept as one entry with their number.
    """
    by_room: dict[int, list[Filling]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, entries in by_room.items() if r >= length and entries), default=None)
            content, number = ({}, left) if room is None else by_room[room].pop()
            room = capacity if room is None else room
            fits = min(room // length, left)
            used = min(number, left // fits)
            if content and used < number:
                by_room[room].append((content, number - used))
            by_room.setdefault(room - fits * length, []).append(({**content, length: fits}, used))
            left -= fits * used
    return [entry for entries in by_room.values() for entry in entries]


def _with_length(reached: int, length: int, number: int, most: int) -> int:
    """Sums up to ``most`` (as bits) once ``number`` documents of ``length`` may join in."""
    number, step = min(number, most // length), 1
    while number > 0:
        take = min(step, number)
        reached |= reached << take * length & (1 << most + 1) - 1
        number, step = number - take, step * 2
    return reached


def dominated(content: dict[int, int], left: Counter[int], waste: int) -> bool:
    """Whether one unused document could replace some of ``content``.

    The filling with that document is then at least as good, because what it
    replaces fits wherever it would have gone.
    """
    one = more = 0  # sums of one document, and of two or more
    for length, number in content.items():
        for _ in range(number):
            more |= (one | more) << length
            one |= 1 << length
    unused = sum(1 << length for length, number in left.items() if number > content.get(length, 0))
    return any((more | one if w else more) << w & unused for w in range(waste + 1))


def fillings(left: Counter[int], room: int, most_waste: int) -> Iterator[tuple[dict[int, int], int]]:
    """Contents for ``room`` tokens and their waste, least waste and longest
    documents first."""
    lengths = sorted((length for length in left if length <= room), reverse=True)
    reach = [1]  # at the end: sums of the lengths from each one downwards
    for length in reversed(lengths):
        reach.append(_with_length(reach[-1], length, left[length], room))
    reach.reverse()

    def exact(at: int, target: int) -> Iterator[dict[int, int]]:
        if not target:
            yield {}
        while target and reach[at] >> target & 1:
            length = lengths[at]
            at += 1
            for number in range(min(left[length], target // length), 0, -1):
                if reach[at] >> target - number * length & 1:
                    for rest in exact(at, target - number * length):
                        yield {length: number, **rest}

    for waste in range(min(most_waste, room) + 1):
        if reach[0] >> room - waste & 1:
            for content in exact(0, room - waste):
                yield content, waste


def complete_bins(counts: Counter[int], capacity: int, steps: int = SEARCH_STEPS) -> list[Filling]:
    """The fewest sequences found for documents of the counted lengths.

    A filling is first used as often as the documents left allow, then once, so
    the search misses nothing if it may go on.  It ends after ``steps`` fillings,
    or as soon as the result equals ``least_sequences``.
    """
    def choices(left: Counter[int], waste: int) -> Iterator[tuple[Counter[int], int, Filling]]:
        nonlocal steps
        longest = max(left)
        others = left - Counter({longest: 1})
        for content, wasted in fillings(others, capacity - longest, spare - waste):
            steps -= 1
            if steps < 0:
                return
            if dominated(content, others, wasted):
                continue
            content = Counter(content) + Counter({longest: 1})
            most = min(left[length] // number for length, number in content.items())
            for times in sorted({most, 1}, reverse=True):
                if waste + wasted * times <= spare:
                    rest = left - Counter({length: number * times for length, number in content.items()})
                    yield rest, waste + wasted * times, (dict(content), times)

    best = best_fit(counts, capacity)
    tokens, least = sum(k * n for k, n in counts.items()), least_sequences(counts, capacity)
    used = sum(times for _, times in best)
    spare = (used - 1) * capacity - tokens  # waste that a better result may have
    path: list[Filling] = []
    open_ = [choices(counts, 0)] if used > least else []
    while open_:
        step = next(open_[-1], None)
        if step is None:
            open_.pop()
            if path:
                path.pop()
            continue
        left, waste, filling = step
        path.append(filling)
        if left:
            open_.append(choices(left, waste))
            continue
        best, used = [*path], sum(times for _, times in path)
        spare = (used - 1) * capacity - tokens
        path.pop()
        if used <= least:
            break
    return best


def pack(rows: DataFrame, order: list[str], capacity: int = 1024) -> DataFrame:
    """``rows`` with ``sequence_id`` and ``offset``, their place in a sequence.

    Each row has a ``length`` from 1 to ``capacity``; another length, or a null,
    is an error.  Sequences hold at most ``capacity`` tokens, without gaps.  Rows
    of one length are dealt out in the order of the columns ``order``, and rows
    that are equal there in any order.  The rows are written once, because they
    are counted and then sorted.  An empty table gives no rows.  Input columns
    named ``sequence_id`` or ``offset`` are replaced.
    """
    spark = rows.sparkSession
    rows = materialize(rows.drop("sequence_id", "offset"), spark, "packing")
    found = rows.groupBy("length").count().limit(capacity + 1).collect()
    counts = Counter({r["length"]: r["count"] for r in found})
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")

    first = np.zeros(capacity + 1, np.int64)  # place of the first row of each length
    for length in sorted(counts):
        first[length + 1:] += counts[length]
    taken, slots, sequence = first.copy(), [], 0
    for content, times in complete_bins(counts, capacity):
        offset = 0
        for length, number in content.items():
            slots.append((taken[length], sequence, number, offset, length))
            taken[length] += number * times
            offset += number * length
        sequence += times
    begins, sequences, numbers, offsets, lengths = np.array(sorted(slots), np.int64).reshape(-1, 5).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(at: pd.Series) -> pd.DataFrame:
        slot = np.searchsorted(begins, at, side="right") - 1
        times, within = np.divmod(at.to_numpy() - begins[slot], numbers[slot])
        return pd.DataFrame({"sequence_id": sequences[slot] + times, "offset": offsets[slot] + within * lengths[slot]})

    keys = ["length", *order]
    slim = rows.select(*[F.col(c).alias(f"key{k}") for k, c in enumerate(keys)], F.struct("*").alias("row"))
    numbered, _ = number_rows(slim, [f"key{k}" for k in range(len(keys))])
    return numbered.withColumn("place", place("row_number")).select("row.*", "place.*")
