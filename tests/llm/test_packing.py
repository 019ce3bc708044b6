"""Packing against exhaustive search, and token pieces against another library."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fairprice.llm import packing


def fewest(items, capacity):
    """Tries every bin for every item."""
    best = len(items)

    def go(at, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(items):
            best = len(bins)
            return
        for room in {b for b in bins if b + items[at] <= capacity}:
            rest = [*bins]
            rest.remove(room)
            go(at + 1, [*rest, room + items[at]])
        go(at + 1, [*bins, items[at]])

    items = sorted(items, reverse=True)
    go(0, [])
    return best


def cut_up(pick, bins, capacity):
    """Items that fill ``bins`` sequences to the last token."""
    for _ in range(bins):
        a = pick.randint(capacity // 5, capacity // 2)
        b = pick.randint(capacity // 5, capacity - a - capacity // 5)
        yield from (a, b, capacity - a - b)


@pytest.mark.parametrize("seed", range(60))
def test_search_finds_the_fewest_sequences(seed):
    pick = random.Random(seed)
    items = list(cut_up(pick, 4, 100)) if seed % 2 else [pick.randint(1, 30) for _ in range(10)]
    capacity = 100 if seed % 2 else 30
    counts = Counter(items)
    found = packing.complete_bins(counts, capacity)
    used = Counter()
    for content, times in found:
        assert sum(length * n for length, n in content.items()) <= capacity
        used.update({length: n * times for length, n in content.items()})
    assert used == counts
    number = sum(times for _, times in found)
    assert number == (4 if seed % 2 else fewest(items, capacity)) >= packing.least_sequences(counts, capacity)


def test_search_beats_best_fit():
    beaten = 0
    for seed in range(40):
        counts = Counter(cut_up(random.Random(seed), 5, 100))
        beaten += sum(t for _, t in packing.best_fit(counts, 100)) > sum(t for _, t in packing.complete_bins(counts, 100))
    assert beaten


# Texts are made up; one holds the vocabulary's own end mark.
TEXTS = [None, "", "a", "two  words\n\n  here ", "word " * 3000, "x<|endoftext|>y", "naïve 東京 🙂" * 40, "a" * 5000, "a"]


def test_packed_pieces_give_back_every_text(spark):
    # The first two texts have no id.
    docs = spark.createDataFrame([(k if k > 1 else None, t, 5) for k, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    pieces = packing.token_pieces(docs, capacity=64)
    found = packing.pack(pieces, ["doc_id", "piece"], 64).toPandas()
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        assert (rows.offset == rows.length.cumsum() - rows.length).all() and rows.length.sum() <= 64
    assert (found.length[found.piece > 0] == 64).all()

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [np.frombuffer(i, "<u4").tolist() for i in found[found.doc_id.isna()].ids] == [[2], [2]]
    for k, text in [*enumerate(TEXTS)][2:]:
        rows = found[found.doc_id == k].sort_values("piece")
        ids = np.frombuffer(b"".join(rows.ids), "<u4").tolist()
        assert ids == own.encode(text, add_special_tokens=False).ids + [2]
        assert (rows.start == rows.length.cumsum() - rows.length).all()


def test_odd_lengths(spark):
    rows = spark.createDataFrame([], "length long, offset string")
    assert packing.pack(rows, [], 8).collect() == []
    for length in (0, 9, None):
        with pytest.raises(ValueError):
            packing.pack(spark.createDataFrame([(length,)], "length long"), [], 8)
