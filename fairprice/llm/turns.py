"""Repair of damaged conversations by the cheapest edits.

A sound conversation has one system turn at most, at the start, and then user
and assistant turns in pairs.  Rows may be kept, given another role or deleted,
and empty turns may be inserted.  The cheapest edits follow from a table of the
cost from each row and role state to the end.

That table is never stored whole.  It is worked out backwards and kept only at
checkpoints, about one for each root of the longest conversation's length.  The
walk forward works out one block at a time again and takes, step by step, the
first letter that stays on a cheapest path.  Blocks are rows of a table, so a very
long conversation is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairprice.llm.shards import number_rows
from fairprice.session import materialize

SPACES = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order that settles ties
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
UNFINISHED = 1  # for a row that stays though its text was cut short
NEVER = 1 << 40

# States: start, after the system turn, after a user turn, after an assistant.
# A conversation may end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_TURN = (USER, USER, ASSISTANT, USER)  # the only state a turn can add
LEAST_BLOCK = 1024

# A row is one letter: its role (s, u, a, or o for another), in upper case if
# its text was cut short; x if it must be deleted.
Vector = tuple[int, int, int, int]
END: Vector = (0, 4, 2, 0)


def _kept(state: int, row: str) -> int | None:
    """The state after keeping a row, if it may stand there."""
    if row == "s":
        return SYSTEM if state == START else None
    after = NEXT_TURN[state]
    return after if row == (" ", " ", "u", "a")[after] else None


def _costs(row: str, after: Sequence[int]) -> Vector:
    """Cheapest costs to the end from before a row, given those from after it."""
    costs = [COST[DELETE] + c for c in after]
    if row != "x":
        late = UNFINISHED * row.isupper()
        for state in range(4):
            costs[state] = min(costs[state], COST[REROLE] + late + after[NEXT_TURN[state]])
            if (to := _kept(state, row.lower())) is not None:
                costs[state] = min(costs[state], COST[KEEP] + late + after[to])
    user, assistant = costs[USER], costs[ASSISTANT]
    costs[USER] = min(user, COST[INSERT] + assistant)
    costs[ASSISTANT] = min(assistant, COST[INSERT] + user)
    return (min(costs[START], COST[INSERT] + costs[USER]), min(costs[SYSTEM], COST[INSERT] + costs[USER]),
            costs[USER], costs[ASSISTANT])


def block_costs(rows: str) -> list[int]:
    """Cheapest cost of a block from each state to each state, row by row."""
    ends = []
    for end in range(4):
        costs: Sequence[int] = [NEVER] * end + [0] + [NEVER] * (3 - end)
        for row in reversed(rows):
            costs = _costs(row, costs)
        ends.append(costs)
    return [ends[end][start] for start in range(4) for end in range(4)]


def checkpoints(blocks: Sequence[Sequence[int]]) -> list[Vector | None]:
    """Costs to the end of the conversation from the end of each block.

    There are none for the last block: what follows it is known.
    """
    vectors = [END]
    for costs in reversed(blocks[1:]):
        after = vectors[-1]
        vectors.append(tuple(min(costs[4 * start + end] + after[end] for end in range(4)) for start in range(4)))
    return [*vectors[:0:-1], None]


def walk(rows: str, after: Sequence[int] | None, state: int) -> tuple[list[tuple[str, int | None, str | None]], int, int]:
    """The first of the cheapest edits of a block, their cost to the end of the
    conversation, and the state they lead to.

    An edit is its letter, the place of its row in the block and the new role, if
    any.  ``after`` is the checkpoint behind the block, if it is not the last.
    Turns are inserted before the row that follows them.
    """
    table = [END if after is None else after]
    for row in reversed(rows):
        table.append(_costs(row, table[-1]))
    cost, edits, at = table[-1][state], [], 0
    while at < len(rows) or (after is None and END[state]):
        here, turn = table[len(rows) - at], NEXT_TURN[state]
        role = "user" if turn == USER else "assistant"
        if at == len(rows):
            edits.append((INSERT, None, role))
            state = turn
            continue
        row, then = rows[at], table[len(rows) - at - 1]
        kept, late = None if row == "x" else _kept(state, row.lower()), UNFINISHED * row.isupper()
        if here[state] == COST[DELETE] + then[state]:
            edits.append((DELETE, at, None))
        elif here[state] == COST[INSERT] + here[turn]:
            edits.append((INSERT, None, role))
            state = turn
            continue
        elif kept is not None and here[state] == COST[KEEP] + late + then[kept]:
            edits.append((KEEP, at, None))
            state = kept
        else:
            edits.append((REROLE, at, role))
            state = turn
        at += 1
    return edits, cost, state


def entries(ends: Sequence[Sequence[int]]) -> list[int]:
    """The state in which each block is entered, given where it leads from each."""
    states = [START]
    for end in ends[:-1]:
        states.append(int(end[states[-1]]))
    return states


_EDIT = T.StructType().add("edit", "string").add("at", "integer").add("role", "string")
_PLAN = T.StructType().add("edits", T.ArrayType(_EDIT)).add("cost", "long")


@F.pandas_udf(T.ArrayType(T.LongType()))
def _block_costs(rows: pd.Series) -> pd.Series:
    return rows.map(block_costs, na_action="ignore")


@F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
def _checkpoints(blocks: pd.Series) -> pd.Series:
    return blocks.map(checkpoints)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _ends(rows: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([[walk(r, a, state)[2] for state in range(4)] for r, a in zip(rows, after)])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _entries(ends: pd.Series) -> pd.Series:
    return ends.map(entries)


@F.pandas_udf(_PLAN)
def _edits(rows: pd.Series, after: pd.Series, state: pd.Series) -> pd.DataFrame:
    found = [walk(r, a, s)[:2] for r, a, s in zip(rows, after, state)]
    return pd.DataFrame({"edits": [[dict(zip(("edit", "at", "role"), e)) for e in edits] for edits, _ in found],
                         "cost": [cost for _, cost in found]})


def mark_faults(turns: DataFrame) -> DataFrame:
    """Rows in order, with ``row_number`` and their first ``fault``.

    ``blank`` rows have no text but white space, ``duplicate`` ones repeat the role
    and text of an earlier row, and ``truncated`` ones do not end in ``.``, ``!``
    or ``?``.  Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read.  Null roles and texts count as empty, rows without a turn come
    first, and rows of one turn are ordered by role and text hash.  Rows without
    a conversation form one of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.unhex(F.sha2(text, 256)).alias("digest"))
    numbered, _ = number_rows(rows, ["conv_id", "turn", "role", "digest"])
    # The first row of each text is found by counting, not by sorting, so that a
    # text repeated everywhere does not land in one task.
    first = numbered.groupBy("conv_id", "role", "digest").agg(F.min("row_number").alias("row_number")).select(
        "row_number", F.lit(True).alias("new"))
    end = F.rtrim("text", F.lit(SPACES))
    faults = (numbered.select("row_number", (end == "").alias("blank"), F.right(end, F.lit(1)).isin(*".!?").alias("whole"))
              .join(first, "row_number", "left")
              .select("row_number", F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate")
                      .when(~F.col("whole"), "truncated").alias("fault")))
    return materialize(numbered.drop("digest").join(faults, "row_number"), turns.sparkSession, "turns")


def _in_order(value: str | Column, place: str = "row_number") -> Column:
    listed = F.array_sort(F.collect_list(F.struct(F.col(place).alias("place"), (F.col(value) if isinstance(value, str) else value).alias("value"))))
    return listed["value"]


def _by_conversation(blocks: DataFrame, value: Column, function, name: str) -> DataFrame:
    """``function`` of the values of each long conversation's blocks, in order."""
    listed = blocks.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("first")).alias("first"), _in_order(value, "first").alias("values"))
    return (listed.where(F.size("first") > 1).withColumn("found", function("values"))
            .select(F.inline(F.arrays_zip("first", "found"))).withColumnRenamed("found", name))


def plan_edits(rows: DataFrame, block: int | None = None) -> DataFrame:
    """Cheapest edits of marked rows, one row for each block of a conversation.

    ``first`` is the block's first row number, ``edits`` lists the letters D, I, K
    and R with the place of the row and its new role, and ``cost`` is that from
    the block to the end.  Of equally cheap edits those whose letters come first
    in ASCII order are taken.
    """
    spark = rows.sparkSession
    if block is None:
        longest = rows.groupBy("conv_id").count().agg(F.max("count")).first()[0]
        block = max(LEAST_BLOCK, isqrt(longest or 0))
    role = F.left("role", F.lit(1))
    role = F.when(role.isin(*"sua"), role).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role))
              .otherwise(role))
    blocks = materialize(
        rows.groupBy("conv_id", F.expr(f"row_number div {block}"))
        .agg(F.min("row_number").alias("first"), F.array_join(_in_order(letter), "").alias("letters"),
             F.array_join(_in_order(role), "").alias("roles")).select("conv_id", "first", "letters", "roles"), spark, "turns")
    # Only blocks that begin at a multiple of the block's size can follow another.
    costs = _block_costs(F.when(F.col("first") % block == 0, F.col("letters")))
    after = materialize(_by_conversation(blocks.withColumn("costs", costs), F.col("costs"), _checkpoints, "after"), spark, "turns")
    ends = blocks.join(after, "first").withColumn("ends", _ends("letters", "after"))
    state = _by_conversation(ends, F.col("ends"), _entries, "state")
    planned = (blocks.join(after, "first", "left").join(state, "first", "left")
               .withColumn("plan", _edits("letters", "after", F.coalesce("state", F.lit(START)))))
    return materialize(planned.select("conv_id", "first", "roles", "plan.*"), spark, "turns")


def repaired_turns(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The conversations after their edits: ``conv_id``, ``place`` (only its order
    counts), ``role`` and ``text``; inserted turns have an empty text."""
    edits = plan.select("conv_id", "first", F.posexplode("edits").alias("step", "edit")).where(f"edit.edit != '{DELETE}'")
    edits = edits.select("conv_id", F.struct("first", "step").alias("place"), F.col("edit.role").alias("new_role"),
                         (F.col("first") + F.col("edit.at")).alias("row_number"))
    return edits.join(rows.select("row_number", "role", "text"), "row_number", "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_report(turns: DataFrame, block: int | None = None) -> DataFrame:
    """One row for each conversation: its faults, the edits and their result.

    ``gaps`` counts turn numbers that are missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the rows with that fault, and
    ``illegal`` the neighbours whose roles may not follow each other.  ``cost`` and
    ``audit`` are those of the cheapest edits, and ``repaired_sha256`` is the
    digest of the repaired turns, as ``role:text`` lines.  An empty table gives
    no rows.  See ``mark_faults`` for nulls and repeated turns.
    """
    rows = mark_faults(turns)
    plan = plan_edits(rows, block)
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    before = F.lag(F.right("roles", F.lit(1)), 1, "").over(Window.partitionBy("conv_id").orderBy("first"))
    roles = F.concat(before, "roles")
    edits = plan.withColumn("illegal", F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))).groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.min_by("cost", "first").alias("cost"),
        F.array_join(_in_order(F.array_join("edits.edit", ""), "first"), "").alias("audit"))
    line = F.concat("role", F.lit(":"), "text")
    result = repaired_turns(rows, plan).groupBy("conv_id").agg(
        F.sha2(F.array_join(_in_order(line, "place"), "\n"), 256).alias("repaired_sha256"))
    for other in (edits, result):
        other = other.withColumnRenamed("conv_id", "same")
        faults = faults.join(other, faults.conv_id.eqNullSafe(other.same), "left").drop("same")
    return faults.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
