"""Removal of long word passages that occur earlier in the corpus.

A window is a run of ``window`` neighbouring words of one text.  A word goes
if some window over it has the same words as a window that starts earlier
(smaller document id, or earlier in the same text).

The corpus is read as a De Bruijn graph of its words:

1. **Edges.**  Every window holds one 10-word k-mer with the smallest hash, so
   equal windows share it.  A Spark window over these k-mers finds the edges
   that occur in more than one block of texts; only windows on such an edge
   can repeat across blocks.
2. **Sources.**  Those windows meet by their 96-bit hash, one row for each
   block, and learn the coordinates of the first window with their words.
3. **Paths.**  Neighbouring windows whose sources are neighbours too lie on one
   nonbranching path and become one row: a span and its source span.
4. The spans return to their block, where the texts are cut.

Texts are dealt to blocks of bounded size by document id.  A passage that
fills a third of the corpus costs each shuffle one row a block, not one an
occurrence, so no key is hot and nothing is capped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairprice.llm.words import (Words, covered, find_words, run_hashes, run_starts,
                                 sliding_min, word_hashes)

BLOCK_BYTES = 8 << 20
EDGE = 10
_BLOCK = "__block"


def place_in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deal whole texts to blocks of about ``block_bytes`` by document id."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    return docs.withColumn(_BLOCK, F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))


def _in_order(texts: pa.Table) -> pa.Table:
    """Rows in the order that decides which window is first; rows of one id
    are ordered by their text, so the order is the same whenever it is made."""
    return texts.take(pa.compute.sort_indices(
        texts.select(["doc_id", "text"]),
        sort_keys=[("doc_id", "ascending"), ("text", "ascending")]))


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


class _Windows:
    """Windows of a block: first words, hashes and smallest edge."""

    def __init__(self, texts: pa.Table, window: int):
        self.words: Words = find_words(texts["text"])
        edge = min(EDGE, window)
        hashes = word_hashes(self.words, 11)
        self.starts = run_starts(self.words, window)
        self.high = run_hashes(hashes, window, 12)[self.starts]
        self._hashes, self._window = hashes, window
        self._edges = (edge, window - edge + 1)

    def low(self) -> np.ndarray:
        return (run_hashes(self._hashes, self._window, 13)[self.starts] >> np.uint64(32)).astype(np.uint32)

    def edges(self) -> np.ndarray:
        edge, width = self._edges
        return sliding_min(run_hashes(self._hashes, edge, 14), width)[self.starts]

    def again(self) -> np.ndarray:
        """Whether the block has an earlier window with the same words."""
        order = np.argsort(self.high, kind="stable")
        same = self.high[order[1:]] == self.high[order[:-1]]
        found = np.zeros(len(order), bool)
        found[order[1:][same]] = True
        return found


def _edges_of(window: int):
    def edges(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        found = np.unique(_Windows(texts, window).edges())
        return pa.table({"edge": _signed(found), _BLOCK: np.full(len(found), key[0].as_py())})
    return edges


def _candidates_of(window: int):
    def candidates(key: tuple[pa.Scalar, ...], texts: pa.Table, shared: pa.Table) -> pa.Table:
        texts = _in_order(texts)
        found = _Windows(texts, window)
        on_shared = np.isin(_signed(found.edges()), shared["edge"].to_numpy())
        rows = np.flatnonzero(on_shared & ~found.again())
        first = found.starts[rows]
        text = np.searchsorted(found.words.bounds, first, "right") - 1
        ids = texts["doc_id"].take(pa.array(text))
        return pa.table({
            "high": _signed(found.high[rows]), "low": found.low()[rows].view(np.int32),
            "doc_id": ids.combine_chunks(), "text_no": text.astype(np.int32),
            "start": (first - found.words.bounds[text]).astype(np.int32),
            _BLOCK: np.full(len(rows), key[0].as_py())})
    return candidates


def _cut(window: int, names: list[str]):
    def cut(key: tuple[pa.Scalar, ...], texts: pa.Table, paths: pa.Table) -> pa.Table:
        texts = _in_order(texts)
        found = _Windows(texts, window)
        words = found.words
        lengths = paths["windows"].to_numpy().astype(np.int64)
        heads = words.bounds[paths["text_no"].to_numpy()] + paths["start"].to_numpy()
        steps = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        starts = np.concatenate([found.starts[found.again()], np.repeat(heads, lengths) + steps])
        gone = covered(starts, window, len(words.starts))
        removed = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
        out = texts.select([n for n in names if n in texts.column_names])
        out = out.set_column(out.column_names.index("text"), "text",
                             _without(texts["text"], words, gone))
        return (out.append_column("n_words", pa.array(words.counts().astype(np.int64)))
                .append_column("n_removed", pa.array(np.diff(removed).astype(np.int64))))
    return cut


def _without(texts: pa.ChunkedArray, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts less the words marked ``gone``, each with the space after it."""
    if not gone.any():
        return texts.combine_chunks()
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0), np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    text = np.searchsorted(words.bounds, np.arange(len(gone)), "right") - 1
    until = np.minimum(np.append(words.starts[1:], len(words.data)), offsets[text + 1])
    steps = np.zeros(len(words.data) + 1, np.int8)
    steps[words.starts[gone]] += 1
    steps[until[gone]] -= 1
    kept = np.cumsum(steps[:-1], dtype=np.int8) == 0
    before = np.concatenate([[0], np.cumsum(kept)])[offsets]
    new = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(before.astype(np.int64)), pa.py_buffer(words.data[kept]))
    return pa.compute.if_else(texts.is_valid().combine_chunks(), new, None).cast(pa.string())


def repeated_paths(placed: DataFrame, window: int = 20) -> DataFrame:
    """Spans of windows that occur earlier in another block.

    One row per nonbranching path: block, ``text_no`` (place of the text in
    its block), ``start`` and ``windows`` (first window and their number),
    ``source_id`` and ``source_start`` (where the same words are first).
    """
    blocks = placed.groupBy(_BLOCK)
    edges = blocks.applyInArrow(_edges_of(window), f"edge long, {_BLOCK} long")
    shared = (edges.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("edge")))
              .where("n > 1").drop("n"))
    windows = blocks.cogroup(shared.groupBy(_BLOCK)).applyInArrow(
        _candidates_of(window),
        f"high long, low int, doc_id long, text_no int, start int, {_BLOCK} long")
    # A null id orders last, as in the blocks.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_no", "start")
    # One row for each window is most of what is shuffled, so it holds nothing twice.
    again = (windows.select("high", "low", _BLOCK, place.alias("place"))
             .withColumn("source", F.min("place").over(Window.partitionBy("high", "low")))
             .where(F.col("place") != F.col("source"))
             .select(_BLOCK, "place.text_no", "place.start", "source.doc_id",
                     F.col("source.text_no").alias("source_no"),
                     F.col("source.start").alias("source_start")))
    path = [_BLOCK, "text_no", "doc_id", "source_no", F.col("start") - F.col("source_start")]
    return (again.repartition(_BLOCK)
            .withColumn("path", F.col("start") - F.row_number().over(
                Window.partitionBy(*path).orderBy("start")))
            .groupBy(_BLOCK, "text_no", F.col("doc_id").alias("source_id"), "source_no",
                     (F.col("start") - F.col("source_start")).alias("shift"), "path")
            .agg(F.min("start").alias("start"), F.min("source_start").alias("source_start"),
                 F.count(F.lit(1)).alias("windows"))
            .drop("source_no", "shift", "path"))


def drop_repeats(docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``.

    Needs ``doc_id`` (an integer) and ``text``; other columns stay, but for
    ``n_words`` and ``n_removed``, which are set here.  A kept word keeps the
    white space after it, so a text without repeats is unchanged.  A null text
    stays null and has no words.  Rows with equal ids are separate texts,
    ordered by their text; rows without an id order last.
    """
    docs = docs.drop("n_words", "n_removed", _BLOCK).withColumn("doc_id", F.col("doc_id").cast("long"))
    schema = docs.schema.add("n_words", "long").add("n_removed", "long")
    placed = place_in_blocks(docs, block_bytes)
    paths = repeated_paths(placed, window)
    return (placed.groupBy(_BLOCK).cogroup(paths.groupBy(_BLOCK))
            .applyInArrow(_cut(window, docs.columns), schema))
