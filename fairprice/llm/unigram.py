"""Token counts of a unigram tokenizer, without making the tokens.

A unigram tokenizer cuts a word into the pieces with the highest sum of
scores.  Only the number of pieces is wanted here, so the search carries two
numbers for each position, the best score and its piece count, and keeps no
path.  An Aho-Corasick automaton finds all pieces of a word in one pass.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairprice.llm.arrow import pieces

SPACE = "▁"        # stands for a space in the vocabulary
BYTES = [f"<0x{b:02X}>" for b in range(256)]   # pieces that stand for single bytes
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")           # a word with all spaces before it
_UNKNOWN_PENALTY = 10.0
_LONGEST_HELD = 64
_WORDS_HELD = 400_000


class PieceCounter(dict):
    """Number of pieces by word; a word not held yet is counted when asked for.

    If the vocabulary has all ``BYTES``, a letter without a piece is spelled in
    them.  They match no text themselves.  With ``add_space`` a text that starts
    with a space gets one more before it, as SentencePiece does.
    """

    def __init__(self, pieces: dict[str, float], add_space: bool = False):
        super().__init__()
        self._add_space = add_space
        self._spells = pieces.keys() >= set(BYTES)
        if self._spells:
            pieces = {piece: pieces[piece] for piece in pieces.keys() - set(BYTES)}
        self._machine = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._machine.add_word(piece, (len(piece), score))
        if pieces:
            self._machine.make_automaton()
        self._unknown = min(pieces.values(), default=0.0) - _UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        count = self._count(word)
        if len(word) <= _LONGEST_HELD:
            if len(self) >= _WORDS_HELD:
                self.clear()
            self[word] = count
        return count

    def _count(self, word: str) -> int:
        """Pieces of the best path.

        An unknown letter costs its UTF-8 bytes if the vocabulary has byte
        pieces; else neighbouring unknown letters are one piece.
        Of paths with equal scores to a position, that with the longest last
        piece wins.  The automaton reports the pieces that end at a position
        from the longest to the shortest, so only a higher score replaces.
        """
        score, count, unknown = [0.0], [0], [False]
        matches = self._machine.iter(word) if len(self._machine) else iter(())
        match = next(matches, None)
        for end in range(len(word)):
            best, pieces_, single, odd = -math.inf, 0, False, False
            while match is not None and match[0] == end:
                size, own = match[1]
                start = end + 1 - size
                single = single or size == 1
                if own + score[start] > best:
                    best, pieces_ = own + score[start], count[start] + 1
                match = next(matches, None)
            if not single and self._unknown + score[end] > best:
                best, odd = self._unknown + score[end], True
                pieces_ = count[end] + (len(word[end].encode()) if self._spells else not unknown[end])
            score.append(best)
            count.append(pieces_)
            unknown.append(odd)
        return count[-1]

    def count_text(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        if self._add_space or not text.startswith(SPACE):
            text = SPACE + text
        return sum(map(self.__getitem__, _WORD.findall(text)))


def vocabulary_scores(path: str | None = None) -> dict[str, float]:
    """Pieces of a SentencePiece file with unigram scores.

    The file lists its pieces from the most to the least useful and has no
    probabilities, so a piece's score is the logarithm of its share under
    Zipf's law.  Control pieces are left out.  Byte pieces have no rank and score
    0, as in the file.  ``path`` is by default ``piece_bpe_32k.model`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (k + 1) for k in range(len(plain))))
    spelled = {model.id_to_piece(i): 0.0 for i in range(model.get_piece_size()) if model.is_byte(i)}
    return spelled | {model.id_to_piece(i): -math.log(k + 1) - total for k, i in enumerate(plain)}


def token_counts(docs: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_tokens`` of every row under the scored ``vocabulary``.

    Needs ``doc_id`` and ``text``.  A text gets a leading space.  Pieces may start
    with spaces or consist of them, but hold none after another character.  Null
    and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary, add_space=True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in pieces(batches):
            counts = [counter.count_text(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(counts, np.int64))], ["doc_id", "n_tokens"])
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "doc_id long, n_tokens long"))
