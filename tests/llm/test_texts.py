"""Text operators against brute-force versions and published tokenizers.

All texts are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fairprice.llm import bpe, leaks, quality, repeats, unigram

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Texts that share passages, with null, empty, repeated and long ones."""
    pick = random.Random(3)
    letters = ["a", "b", "é", "the", "of", "x1"]
    passages = [[pick.choice(letters) for _ in range(pick.randint(15, 60))] for _ in range(6)]
    out = [(0, None), (1, ""), (2, " \n\x0b")]
    for i in range(3, 200):
        words = []
        for _ in range(pick.randint(0, 5)):
            if pick.random() < .6:
                words += pick.choice(passages)[pick.randint(0, 5):]
            else:
                words += [pick.choice(letters) + str(pick.randint(0, 99)) for _ in range(pick.randint(1, 30))]
        out.append((i, pick.choice([" ", "\n", "\t "]).join(words) + pick.choice(["", " ", "#\n"])))
    out += [(200, out[10][1]), (201, " ".join(f"w{k}" for k in range(30_000)))]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns that clash with names used inside the operators."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({"n_words": F.lit("x"), "edge": F.lit(1), "kept": F.lit(2), "high": F.lit(3)})


def cut_by_hand(rows, window):
    seen, out = set(), {}
    for key, text in sorted(rows):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            if run in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        out[key] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    return out


@pytest.mark.parametrize("block_bytes", [1 << 23, 4000])
def test_repeats_are_cut_like_by_hand(docs, rows, block_bytes):
    found = repeats.drop_repeats(docs, 20, block_bytes).collect()
    want = cut_by_hand(rows, 20)
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in found} == want
    assert sum(n for _, n, _ in want.values()) > 1000


def test_text_without_repeats_is_unchanged(spark):
    text = " one\ttwo \n\n three " * 2
    df = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeats.drop_repeats(df).collect()} == {1: text, 2: None}


def test_quality_measures(docs, rows):
    def by_hand(text):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(runs)
        again = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(again))
    found = quality.judge(docs).collect()
    assert {r.doc_id: tuple(r.measures)[:5] for r in found} == {k: by_hand(t) for k, t in rows}
    failed = {k for k, t in rows for n, _, _, _, again in [by_hand(t)] if n < 10 or 100 * again > 20 * n}
    assert {r.doc_id for r in found if r.base_failed} == failed
    assert not any(r.kept for r in found if r.base_failed)


def test_filter_on_the_verdict_stays_above_the_measures(spark):
    prose = " ".join(f"{w} the" for w in map(str, range(100, 9000)))
    df = spark.createDataFrame([(1, prose), (2, "# " * 400)], "doc_id long, text string")
    assert [r.doc_id for r in quality.judge(df).where("kept").collect()] == [1]


def test_languages_without_stop_words_are_kept(spark):
    # Made-up words in Cyrillic and Latin letters, none of them a listed one.
    text = " ".join(f"слово{k}" for k in range(80))
    rows = [(1, text, "ru"), (2, text, None), (3, text, "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("_split", F.lit("kept"))
    found = quality.judge(df).collect()
    assert {r.doc_id: r.kept for r in found} == {1: True, 2: True, 3: False}
    assert {r._split for r in found} == {"kept"}
    assert all(r.kept for r in quality.judge(df.drop("lang")).collect())


def leaks_by_hand(texts, items, window):
    words_of = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                    re.sub("[A-Z]", lambda m: m[0].lower(), s or ""))
    patterns = collections.defaultdict(set)
    for name, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            patterns[tuple(words[k:k + window])].add(name)
    out = []
    for words in map(words_of, texts):
        hit, names = set(), set()
        for size in {len(p) for p in patterns}:
            for k in range(len(words) - size + 1):
                if (run := tuple(words[k:k + size])) in patterns:
                    hit.update(range(k, k + size))
                    names |= patterns[run]
        out.append((len(words), len(hit), sorted(names)))
    return out


@pytest.mark.parametrize("window", [3, 10])
def test_leaks_are_found_like_by_hand(spark, window):
    pick = random.Random(4)
    text = lambda n: pick.choice([" ", ", "]).join(pick.choice(["a", "B", "c", "é", "x1"]) for _ in range(n))
    texts = [None, ""] + [text(pick.randint(0, 900)) for _ in range(40)]
    items = [(str(i % 17), text(pick.randint(0, 14))) for i in range(40)] + [("99", None), ("z", texts[5][20:90])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id string, text string")
    found = leaks.benchmark_hits(df, tests, window).orderBy("doc_id").collect()
    want = leaks_by_hand(texts, items, window)
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == want
    kept = {r.doc_id for r in leaks.drop_leaks(df, tests, window).collect()}
    assert kept == {i for i, (_, hit, _) in enumerate(want) if not hit}


def test_empty_benchmark_has_no_leaks(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert leaks.benchmark_hits(df, none).first().n_hit == 0


def mixed_texts(n):
    pick = random.Random(2)
    parts = ["a", "B", "'s", "'LL", " ", "\n", "é", "é", "Σ", "ß", "İ", "1", "٣", "中", "😀", "\xa0", "\x85",
             "\x1c", "<|endoftext|>", "<|", "_", "!!", "ﬁ"]
    return ["".join(pick.choice(parts) for _ in range(pick.randint(0, 40))) for _ in range(n)]


def test_bpe_equals_the_library(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*mixed_texts(1500), "ab" * 3000, "中" * 2000, "x" * 201, ""]
    df = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in bpe.encode_texts(df).collect()}
    assert found[-1].token_ids == [] and found[-1].decoded == ""
    for key, want in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert found[key].token_ids == want.ids
        assert found[key].decoded == library.decode(want.ids, skip_special_tokens=False)


def test_unigram_counts_equal_the_library_on_ties():
    from tokenizers import Tokenizer, models, pre_tokenizers
    scores = {"a": -1., "b": -1., "ab": -2., "ba": -2., "aba": -3., "▁": -1., "▁a": -2., "bb": -1.5,
              "abab": -4., "c": -2., "bc": -3.}
    library = Tokenizer(models.Unigram([("<unk>", -4.), *scores.items()], 0, False))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    pick = random.Random(6)
    texts = ["".join(pick.choice("aabbc d") for _ in range(pick.randint(0, 14))) for _ in range(5000)]
    counter = unigram.PieceCounter(scores)
    assert [counter.count_text(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts)]


def test_letters_without_a_piece_cost_their_bytes():
    from tokenizers import Tokenizer, models, pre_tokenizers
    scores = {"a": -1., "b": -1., "ab": -1.5, "▁": -1., "▁a": -1.5, "éa": -2.} | dict.fromkeys(unigram.BYTES, 0.)
    library = Tokenizer(models.Unigram([("<unk>", 0.), *scores.items()], 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    pick = random.Random(7)
    texts = ["".join(pick.choice("aabé ไ😀\n") for _ in range(pick.randint(0, 14))) for _ in range(3000)]
    counter = unigram.PieceCounter(scores)
    assert [counter.count_text(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts)]
    assert counter.count_text("ภาษาไท") == 19


def test_vocabulary_file_spells_unknown_letters():
    counter = unigram.PieceCounter(unigram.vocabulary_scores())
    assert counter.count_text("\n\n\n") == 4
    assert counter.count_text("<0x0A>") > 2


def test_runs_of_spaces_are_counted_like_by_sentencepiece(spark):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb
    scores = {"a": -1., "b": -1., "ab": -1.5, "▁": -2., "▁a": -2.5, "▁▁": -2.25, "▁▁▁▁": -3.} | dict.fromkeys(unigram.BYTES, 0.)
    kind = pb.ModelProto.SentencePiece
    model = pb.ModelProto(pieces=[kind(piece="<unk>", score=0., type=kind.UNKNOWN), *(
        kind(piece=p, score=s, type=kind.BYTE if p in unigram.BYTES else kind.NORMAL) for p, s in scores.items())])
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = pb.TrainerSpec.UNIGRAM, True
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    pick = random.Random(10)
    texts = ["".join(pick.choice("aab    \nไ") for _ in range(pick.randint(0, 20))) for _ in range(3000)]
    found = unigram.token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), scores)
    assert [r.n_tokens for r in found.orderBy("doc_id").collect()] == [len(library.encode(t)) for t in texts]


def test_unigram_counts_of_odd_rows(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "aa"), (None, "a b")], "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in unigram.token_counts(df, {"a": -1., "▁": -1.}).collect()}
    assert found == {1: 0, 2: 0, 3: 3, None: 4}


def test_digest_of_kept_words(spark, tmp_path):
    from fairprice.llm.queries import cut_repeats
    spark.createDataFrame([(1, " a\n b\t"), (2, None)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.kept_sha256 for r in cut_repeats(spark, str(tmp_path)).collect()}
    assert found == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_words_of_slices():
    from fairprice.llm.words import find_words
    texts = pa.array(["x", "a b", None, "c", "", " d"])[1:]
    words = find_words(texts)
    assert words.counts().tolist() == [2, 0, 1, 0, 1]
