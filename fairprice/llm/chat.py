"""Conversations of different layouts in one chat format.

Chat data comes as prompt and completion, as instruction, input and output, or
as a list of messages, with or without a prompt beside it.  The layout of a row
shows in the paths of the fields that it fills.  Their hash picks a mapping from
``LAYOUTS`` that makes canonical turns (role and text).  Where a null text hides
the layout, the columns of the table tell it, if they are those of one layout.
Everything is built-in Spark expressions.

In the output a turn is ``<|role|>``, a new line, its text and ``<|end|>``.  A
text cannot hold such a mark: ``escape`` puts a backslash into each ``<|``,
and ``unescape`` takes it out again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TURN = r"(?s)<\|([^|]*)\|>\n(.*?)<\|end\|>\n"


def _said(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), text.alias("text"))


def _messages(role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform("messages", lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))


def _prompted(role: str, text: str) -> Callable[[], Column]:
    """The messages, after the prompt if none of them repeats it."""
    def turns() -> Column:
        said = F.coalesce(_messages(role, text)(), F.array().cast("array<struct<role:string,text:string>>"))
        held = F.exists(said, lambda m: m["text"].eqNullSafe(F.col("prompt")))
        return F.when(held, said).otherwise(F.concat(F.array(_said("user", F.col("prompt"))), said))
    return turns


@dataclass(frozen=True)
class Layout:
    """Field paths that a row of this layout fills, and its turns."""

    paths: tuple[str, ...]
    turns: Callable[[], Column]


LAYOUTS = (
    Layout(("completion", "prompt"), lambda: F.array(
        _said("user", F.col("prompt")), _said("assistant", F.col("completion")))),
    Layout(("instruction", "output"), lambda: F.array(
        _said("user", F.col("instruction")), _said("assistant", F.col("output")))),
    Layout(("input", "instruction", "output"), lambda: F.array(
        _said("user", F.concat_ws("\n\n", "instruction", "input")), _said("assistant", F.col("output")))),
    Layout(("messages.content", "messages.role"), _messages("role", "content")),
    Layout(("messages.role", "messages.text"), _messages("role", "text")),
    Layout(("messages.from", "messages.value"), _messages("from", "value")),
    Layout(("messages.content", "messages.role", "prompt"), _prompted("role", "content")),
    Layout(("messages.role", "messages.text", "prompt"), _prompted("role", "text")),
    Layout(("messages.from", "messages.value", "prompt"), _prompted("from", "value")),
)


def field_paths(name: str, kind: T.DataType) -> list[str]:
    """Paths of all leaf fields below a column, through arrays too."""
    while isinstance(kind, T.ArrayType):
        kind = kind.elementType
    if not isinstance(kind, T.StructType):
        return [name]
    return [p for field in kind for p in field_paths(f"{name}.{field.name}", field.dataType)]


def canonical_turns(rows: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Array of (role, text) for each row, null where no layout fits.

    Only columns that some layout names take part, so others may hold anything.
    """
    known = {p.split(".")[0] for layout in layouts for p in layout.paths}
    paths = {f.name: sorted(field_paths(f.name, f.dataType)) for f in rows.schema if f.name in known}
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(",".join(p)))
                                       for c, p in sorted(paths.items())]))
    fingerprint = F.xxhash64(F.array_join(filled, ","))
    there = {p for own in paths.values() for p in own}
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        if there == set(layout.paths):
            turns = F.when(F.size(filled) > 0, layout.turns())
    for layout in layouts:
        if there.issuperset(layout.paths):
            turns = F.when(fingerprint == F.xxhash64(F.lit(",".join(layout.paths))),
                           layout.turns()).otherwise(turns)
    return F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def render(turns: Column) -> Column:
    """The conversation as one training text."""
    role = lambda t: F.replace(F.replace(t["role"], F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<|"), role(t), F.lit("|>\n"), escape(t["text"]), F.lit("<|end|>\n"))), "")


def read_turns(formatted: Column) -> Column:
    """Turns of a training text, as they were before ``render``."""
    roles = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2))
    plain = lambda r: F.replace(F.replace(r, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))
    return F.zip_with(roles, texts, lambda r, t: F.struct(plain(r).alias("role"), unescape(t).alias("text")))


def loss_texts(formatted: Column) -> Column:
    """The parts of a training text that count for the loss: what the
    assistant says, without marks and without escapes."""
    said = F.regexp_extract_all(
        formatted, F.lit(_TURN.replace("([^|]*)", "(assistant)")), F.lit(2))
    return F.transform(said, unescape)


def gather(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its ``messages`` by ``turn``.

    A conversation becomes one text, so its turns meet in one row.  Repeated
    turns stay; those with equal numbers are ordered by role and text.
    """
    said = F.struct("turn", "role", "text")
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("sorted")).select(
        "conv_id", F.transform("sorted", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
        .alias("messages"))


def format_chats(rows: DataFrame) -> DataFrame:
    """``rows`` with ``formatted``, null where no layout fits.  An input column
    of that name is replaced; null roles and texts count as empty."""
    return rows.withColumn("formatted", render(canonical_turns(rows)))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format conversations given by turn, and sum up what the output holds.

    Turns and loss are read back from the training texts: ``turns_sha256``
    covers role and text of every turn, each followed by a new line, and
    ``loss_sha256`` the assistant's texts with nothing between.
    """
    chats = format_chats(gather(turns)).select("conv_id", "formatted")
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(loss_texts(F.col("formatted")), "").alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
