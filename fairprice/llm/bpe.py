"""Byte-pair encoding of whole texts with a published word vocabulary.

The vocabulary file is a ``tokenizers`` JSON file whose words end in ``</w>``.
Its normalizer (NFC, lower case), its word pattern and its merges are applied
here; ids and decoded text equal those of that library.  Letters that are
newer than the library's Unicode tables may be split otherwise.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from fairprice.llm.arrow import pieces

END = "</w>"
_NONE = 1 << 40        # rank of a pair that does not merge
_SHORT = 200           # symbols up to which the rank array is scanned
_WORDS_HELD = 400_000  # encoded words kept by each worker
_SPACE = regex.compile(r"\p{White_Space}+")
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary:
    itself where it is printable in Latin-1, else the next letter from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe(dict):
    """Packed token ids by word between spaces, in lower case.

    A word that is not held yet is encoded when it is asked for.
    """

    def __init__(self, spec: str):
        super().__init__()
        spec = json.loads(spec)
        model = spec["model"]
        self._spec_vocab: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._letters = dict(enumerate(_byte_letters()))
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        tokens = {i: t for t, i in chain(self._spec_vocab.items(), self._special.items())}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())

    def __missing__(self, word: str) -> bytes:
        ids = array("i")
        for part in _WORD.findall(word):
            symbols = part.encode().decode("latin-1").translate(self._letters)
            merge = self._merge if len(symbols) <= _SHORT else self._merge_long
            ids.extend(map(self._spec_vocab.__getitem__, merge(symbols)))
        ids = ids.tobytes()
        if len(word) <= _SHORT:
            if len(self) >= _WORDS_HELD:
                self.clear()
            self[word] = ids
        return ids

    def _merge(self, symbols: str) -> list[str]:
        """Merge by a contiguous array of ranks.

        ``cuts`` are the part boundaries and ``ranks`` the merge ranks of
        neighbouring parts.  The leftmost smallest rank loses its boundary, and
        the two ranks beside it are looked up again.
        """
        text, n = symbols + END, len(symbols)
        cuts = [*range(n), len(text)]
        rank = lambda i: self._ranks.get((text[cuts[i]:cuts[i + 1]], text[cuts[i + 1]:cuts[i + 2]]), _NONE)
        ranks = [rank(i) for i in range(n - 1)]
        while ranks and (least := min(ranks)) < _NONE:
            i = ranks.index(least)
            del cuts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(i)
            if i:
                ranks[i - 1] = rank(i - 1)
        return [text[a:b] for a, b in pairwise(cuts)]

    def _merge_long(self, symbols: str) -> list[str]:
        """The same merges from a heap, for words too long to scan each time."""
        parts = [*symbols[:-1], symbols[-1] + END]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(r, i, p) for i, p in enumerate(pairwise(parts)) if (r := self._ranks.get(p)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= len(parts) or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = pair[0] + pair[1], "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(parts):
                    pair = (parts[a], parts[after[a]])
                    if (r := self._ranks.get(pair)) is not None:
                        heapq.heappush(heap, (r, a, pair))
        return [p for p in parts if p]

    def _encode_plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        # Lower case letter by letter: the final form of sigma is not used.
        text = text.replace("Σ", "σ").lower()
        # str.split also splits at four control characters that are no space.
        plain = not any(c in text for c in "\x1c\x1d\x1e\x1f")
        return b"".join(map(self.__getitem__, text.split() if plain else _SPACE.split(text)))

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if self._split is None or "<|" not in text:
            return np.frombuffer(self._encode_plain(text), np.int32)
        return np.frombuffer(b"".join(
            array("i", [self._special[part]]).tobytes() if part in self._special else self._encode_plain(part)
            for part in self._split.split(text)), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Tokens joined by a space, as the file names no decoder of its own."""
        return pa.compute.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded`` in place of ``text``.

    ``vocabulary`` is the path of the vocabulary file on the driver, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.  Null and
    empty texts have no tokens.  Input columns named ``token_ids`` or
    ``decoded`` are replaced.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(WordBpe(file.read()))
    docs = docs.drop("token_ids", "decoded")
    kept = [c for c in docs.columns if c != "text"]
    schema = docs.select(*kept).schema.add("token_ids", ArrayType(IntegerType())).add("decoded", "string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in pieces(batches, most=2 << 20):
            ids = [bpe.encode(t) for t in batch.column("text").to_pylist()]
            bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists, bpe.decode(lists)],
                                             [*kept, "token_ids", "decoded"])
    return docs.mapInArrow(encode, schema)
