"""A hash tree over a table, so that any single row can be proved unchanged.

Rows of one group (say, one source) are the leaves of one tree, in the order of
their keys.  Every run of up to 16 neighbours is hashed into the level above
until one node is left, and the trees' tops are the leaves of a last tree.

Only every second level is stored, as blocks of up to 256 neighbouring nodes.
The level between is worked out again from its block whenever a proof needs
it, and is dropped afterwards.  No task sees more than one block at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairprice.llm.shards import number_rows
from fairprice.session import materialize

RUN = 16
BLOCK = RUN * RUN
# One level of a proof: the run's other nodes, and the place between them.
PATH = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and itself.

    A null is a single dash, so it differs from an empty text.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, digest, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def _join(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _parents(nodes: Column) -> Column:
    """The level above a block's nodes."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int")),
                       lambda run: F.sha2(_join(F.slice(nodes, run * RUN + 1, RUN)), 256))


def _siblings(nodes: Column, place: Column) -> Column:
    """The nodes before and after ``place`` in its run."""
    within = place % RUN
    return F.struct(_join(F.slice(nodes, place - within + 1, within)).alias("before"),
                    _join(F.slice(nodes, place + 2, RUN - 1 - within)).alias("after"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree``, ``place``, ``total``, ``digest``, ``row``) as blocks."""
    in_order = F.array_sort(F.collect_list(F.struct("place", "digest", "row")),
                            lambda a, b: (a.place - b.place).cast("int"))
    return (nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"), "total").agg(in_order.alias("nodes"))
            .select("tree", "block", "total", F.col("nodes.digest").alias("low"), F.col("nodes.row").alias("rows")))


def _grow(leaves: DataFrame, spark: SparkSession) -> tuple[list[DataFrame], DataFrame]:
    """Stored levels of all trees, lowest first, and the trees' tops."""
    levels, tops = [], []
    low, high, total = F.col("low"), F.col("high"), F.col("total")
    while True:
        levels.append(materialize(_blocks(leaves), spark, "merkle"))
        blocks = levels[-1].withColumn("high", _parents(low))
        top = F.when(total == 1, low[0]).when(total <= RUN, high[0]).otherwise(F.sha2(_join(high), 256))
        tops.append(blocks.where(total <= BLOCK).select("tree", top.alias("digest"), F.lit(len(levels) - 1).alias("depth")))
        if levels[-1].where(total > BLOCK).isEmpty():
            return levels, reduce(DataFrame.unionByName, tops)
        leaves = blocks.where(total > BLOCK).select(
            "tree", F.col("block").alias("place"), F.ceil(total / BLOCK).alias("total"),
            F.sha2(_join(high), 256).alias("digest"), F.lit(None).cast("int").alias("row"))


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Digest, row and path of all leaves.

    ``tops`` holds the path ``above`` each tree's top, and in ``told`` what each
    of its leaves is to carry.  A tree is entered at ``depth``, the level at
    which it fits one block.
    """
    above = None
    total, none = F.col("total"), F.array().cast(PATH)

    def path(place: Column) -> Column:
        run = F.floor(place / RUN).cast("int")
        return F.concat(F.when(total > 1, F.array(_siblings(F.col("low"), place))).otherwise(none),
                        F.when(total > RUN, F.array(_siblings(F.col("high"), run))).otherwise(none), F.col("above"))

    for depth, level in reversed([*enumerate(levels)]):
        entered = tops.where(F.col("depth") == depth).select("tree", "told", "above", F.lit(0).cast("long").alias("block"))
        above = entered if above is None else above.unionByName(entered)
        nodes = (level.join(above, ["tree", "block"]).withColumn("high", _parents(F.col("low")))
                 .select("tree", "told", "block", F.explode(F.transform("rows", lambda row, i: F.struct(
                     i.alias("place"), F.col("low")[i].alias("digest"), row.alias("row"), path(i).alias("path")))).alias("node")))
        above = nodes.select("tree", "told", F.col("node.path").alias("above"),
                             (F.col("block") * BLOCK + F.col("node.place")).alias("block"))
    return nodes.select("tree", "told", "node.digest", "node.row", "node.path")


def prove_rows(rows: DataFrame, group: str, key: str, digest: str = "digest") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the proof of each row.

    ``digest`` names the column that holds each row's own hash, as made by
    ``row_digest``.  ``fold`` of that hash and ``path`` gives ``root``; so does no
    other row's.  Leaves stand in the order of ``key``; rows with equal or null
    keys are all kept, ordered by digest, nulls first.  Null groups form one
    tree, the first of all; the others follow in the byte order of their names.
    An empty table gives no rows.  Input columns named ``subroot``, ``root`` or
    ``path`` are replaced; all others come back unchanged.
    """
    spark = rows.sparkSession
    rows = rows.drop("subroot", "root", "path")
    slim = rows.select(F.col(group).cast("string").alias("name"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                       F.struct(*[F.col(c) for c in rows.columns]).alias("row"))
    numbered, _ = number_rows(slim, ["name", "key", "digest"])
    trees = materialize(numbered.groupBy("name").agg(F.min("row_number").alias("tree"), F.count("*").alias("total")),
                        spark, "merkle")
    same = numbered.name.eqNullSafe(trees.name)
    leaves = numbered.join(trees, same).select(
        "tree", (F.col("row_number") - F.col("tree")).alias("place"), "total", "digest", "row")
    levels, tops = _grow(leaves, spark)

    # The trees' tops are the leaves of the last tree, in the order of the trees.
    tops, count = number_rows(tops, ["tree"])
    tree = F.lit(0).cast("long").alias("tree")
    last_levels, root = _grow(tops.select(tree, F.col("row_number").alias("place"), F.lit(count).cast("long").alias("total"),
                                          "digest", F.struct("tree", "depth").alias("row")), spark)
    root = root.select("tree", "depth", F.col("digest").alias("told"), F.array().cast(PATH).alias("above"))
    subroots = _descend(last_levels, root).select(
        "row.*", F.struct(F.col("digest").alias("subroot"), F.col("told").alias("root")).alias("told"),
        F.col("path").alias("above"))
    return _descend(levels, materialize(subroots, spark, "merkle")).select("row.*", "told.subroot", "told.root", "path")


def audit(rows: DataFrame, group: str, key: str, digest: str, received: str) -> DataFrame:
    """Check rows that were received later against the tree of their old hashes.

    ``received`` names the column with the hash of each row as it is now.  The
    proof's hash and the root that follows from the received row are added, and
    ``verified``, which is true if that root is the tree's.  A null in
    ``received`` stands for a row that is missing now; it is not verified.
    """
    levels = F.transform("path", lambda level: F.concat(level.before, level.after))
    folded = prove_rows(rows, group, key, digest).select(
        *[c for c in rows.columns if c not in ("subroot", "root", "path")], "subroot", "root",
        F.sha2(_join(levels), 256).alias("proof_sha256"), fold(F.col(received), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
