"""Quality rules for texts, compiled from a threshold table into one projection.

All measures are built-in Spark expressions over whole texts, so rows never
leave the JVM and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in a is that it for on was with as by at are be this from or an",
    "fr": "le la les de des du et un une que qui dans en est pour par au sur il avec",
    "es": "el los las del y por con se su al lo como no es para son",
    "de": "der die das und den von zu mit ist im nicht ein eine auf für des dem sich",
}


@dataclass(frozen=True)
class Rule:
    """``low <= part / whole <= high``, for texts of at least ``min_words``."""

    part: str
    whole: str
    low: float = 0.0
    high: float = float("inf")
    min_words: int = 1


# Short texts hold too few words or lines for some ratios to mean anything.
RULES = (
    Rule("word_chars", "n_words", low=2.5, high=12.0),
    Rule("n_symbols", "n_words", high=0.1),
    Rule("n_stop_words", "n_words", low=0.05, min_words=50),
    Rule("n_dup_lines", "n_lines", high=0.4),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_stop_words")


def _repeated_words(runs: Column, length: int) -> Column:
    """Words in runs found twice or more.  ``runs``: sorted (hash, start)."""
    again = F.filter(runs, lambda run, i: (run["hash"] == F.get(runs, i - 1)["hash"])
                     | (run["hash"] == F.get(runs, i + 1)["hash"]))
    starts = F.array_sort(F.transform(again, lambda run: run["start"]))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, start: F.struct(
            (start + length).alias("end"),
            (seen["n"] + start + length - F.greatest(start, seen["end"])).alias("n")),
        lambda seen: seen["n"])


def measure(docs: DataFrame, run: int = 5) -> DataFrame:
    """``docs`` with a struct ``measures`` of counts over the whole ``text``.

    ``n_stop_words`` is null where the column ``lang`` names no language of
    ``STOP_WORDS``, or is missing: such a text may well have none of these words.

    Words are runs of characters outside ``SPACES``.  A line counts if it has a
    word.  ``n_repeat_words`` are the words in ``run``-word windows that the
    text holds twice or more.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    stop = {w for line in STOP_WORDS.values() for w in line.split()}
    stop |= {w.capitalize() for w in stop}
    listed = F.lower("lang").isin(*STOP_WORDS) if "lang" in docs.columns else F.lit(False)
    # Longer than any name in ``docs``, so the columns made on the way are new.
    own = "_" * (1 + max(map(len, docs.columns)))
    # Each step reads the columns of the one before, so nothing is worked out twice.
    split = docs.select("*", F.struct(
        text.alias("text"),
        F.array_remove(F.split(text, f"[{SPACES}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
    ).alias(f"{own}split"))
    words = F.col(f"{own}split.words")
    heads = F.slice(words, 1, F.greatest(F.size(words) - (run - 1), F.lit(0)))
    hashes = F.transform(heads, lambda word, i: F.xxhash64(
        word, *[F.get(words, i + k) for k in range(1, run)]))
    hashed = split.withColumn(f"{own}hashes", hashes)
    hashes = F.col(f"{own}hashes")
    runs = F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.array_sort(
        F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))))
    ranked = hashed.withColumn(f"{own}runs", runs).drop(f"{own}hashes")
    text, lines = F.col(f"{own}split.text"), F.col(f"{own}split.lines")
    found = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(_repeated_words(F.col(f"{own}runs"), run), F.lit(0)),
        "n_lines": F.size(lines),
        "n_stop_words": F.when(listed, F.size(F.filter(words, lambda w: w.isin(*sorted(stop))))),
    }
    measures = F.struct(*[found[name].cast("long").alias(name) for name in MEASURES])
    # A filter on the measures would be pushed below these steps, and would
    # work out every word list again for each word.  The row id, which is never
    # negative, is not deterministic and so keeps filters above.
    return ranked.select(*docs.columns, F.when(F.monotonically_increasing_id() >= 0, measures).alias("measures"))


def base_failed(measures: str = "measures") -> Column:
    """Under ten words, or over a fifth of them in repeated windows."""
    n = F.col(f"{measures}.n_words")
    return (n < 10) | (F.col(f"{measures}.n_repeat_words") * 100 > n * 20)


def passes(rules: tuple[Rule, ...] = RULES, measures: str = "measures") -> Column:
    """One boolean expression for the whole threshold table.

    Bounds are compared by multiplication, so an empty text divides nothing.
    A rule about a missing measure is met.
    """
    verdict = F.lit(True)
    for rule in rules:
        part, whole = F.col(f"{measures}.{rule.part}"), F.col(f"{measures}.{rule.whole}")
        fits = part >= whole * rule.low
        if rule.high != float("inf"):
            fits &= part <= whole * rule.high
        verdict &= F.coalesce(fits, F.lit(True)) | (F.col(f"{measures}.n_words") < rule.min_words)
    return verdict


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed`` and ``kept``.

    Needs ``text``; input columns with these three names are replaced.
    """
    found = measure(docs.drop("measures", "base_failed", "kept"))
    return (found.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & passes(rules)))
