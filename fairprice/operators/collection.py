"""Capped, cheapest-first training-set collection.

Strata are (league, category, rarity).  Within each (league, category) the
rarities are taken in a fixed order; each stratum looks at its ``2 * cap``
cheapest listings and takes the first ``cap`` whose id was not already taken
in that (league, category).

The look-at step is a two-level top-k with per-group limits: Spark pushes
each ``row_number <= 2 * cap`` limit below its shuffle
(``WindowGroupLimit``); the first level ranks id-hash slices of a stratum,
so a hot category is spread over many tasks, and the second level ranks at
most ``slices * 2 * cap`` rows.  The rarity-ordered de-duplication then
runs on that bounded candidate set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairprice.functions.text import slug
from fairprice.operators.listings import RARITIES
from fairprice.sources.sinks import write_table

DEFAULT_CAP = 5000
# Id-hash slices of the first top-k level.
SLICES = 64
GROUP = ["league", "category"]
STRATUM = ["league", "category", "rarity"]


def candidates(listings: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Rows looked at per stratum: the ``2 * cap`` cheapest (ties by id)."""
    rows = (listings.where(F.col("amount_in_base").isNotNull() & F.col("category").isNotNull())
            .select("id", "league", "category", F.lower("rarity").alias("rarity"),
                    "amount_in_base")
            .where(F.col("rarity").isin(*RARITIES)))
    order = [F.col("amount_in_base").asc(), F.col("id").asc()]
    # Two-level top-k: the cheapest rows of a stratum are among the cheapest
    # rows of its id-hash slices, so a hot stratum is first cut down in
    # SLICES tasks and the final ranking sees at most SLICES * 2 * cap rows.
    slice_ = F.pmod(F.xxhash64("id"), F.lit(SLICES))
    w1 = Window.partitionBy(*STRATUM, "_slice").orderBy(*order)
    first = (rows.withColumn("_slice", slice_).withColumn("_r", F.row_number().over(w1))
             .where(F.col("_r") <= 2 * cap).drop("_r", "_slice"))
    w = Window.partitionBy(*STRATUM).orderBy(*order)
    return first.withColumn("look", F.row_number().over(w)).where(F.col("look") <= 2 * cap)


def collect(listings: DataFrame, cap: int = DEFAULT_CAP) -> tuple[DataFrame, DataFrame]:
    """(taken rows, per-stratum audit).

    Taken rows: ``id, league, category, rarity, amount_in_base, rank``.
    Audit: ``raw, new, taken, dropped_seen, dropped_cap, dup_in_batch``.
    """
    cand = candidates(listings, cap)
    taken_parts, audit_parts = [], []
    taken_so_far = None
    for rarity in RARITIES:
        looked = cand.where(F.col("rarity") == rarity)
        if taken_so_far is None:
            new = looked.withColumn("_new", F.lit(True))
        else:
            seen = taken_so_far.select(*GROUP, "id").distinct().withColumn("_seen", F.lit(True))
            new = (looked.join(seen, [*GROUP, "id"], "left")
                   .withColumn("_new", F.col("_seen").isNull()).drop("_seen"))
        ranked = new.withColumn(
            "rank", F.when(F.col("_new"), F.row_number().over(
                Window.partitionBy(*STRATUM, "_new").orderBy(F.col("look").asc()))))
        took = ranked.where(F.col("_new") & (F.col("rank") <= cap))
        taken = took.select("id", "league", "category", "rarity", "amount_in_base",
                            F.col("rank").cast("int").alias("rank"))
        taken_parts.append(taken)
        taken_so_far = taken if taken_so_far is None else taken_so_far.unionByName(taken)
        audit_parts.append(
            new.groupBy(*STRATUM).agg(
                F.count("*").alias("raw"),
                F.count_if(F.col("_new")).alias("new"),
                F.count_distinct("id").alias("_distinct"))
            .select(*STRATUM, "raw", "new",
                    F.least(F.lit(cap).cast("bigint"), F.col("new")).alias("taken"),
                    (F.col("raw") - F.col("new")).alias("dropped_seen"),
                    (F.col("new") - F.least(F.lit(cap).cast("bigint"), F.col("new"))).alias("dropped_cap"),
                    (F.col("raw") - F.col("_distinct")).alias("dup_in_batch")))
    taken_all = taken_parts[0]
    for t in taken_parts[1:]:
        taken_all = taken_all.unionByName(t)
    audit = audit_parts[0]
    for a in audit_parts[1:]:
        audit = audit.unionByName(a)
    return taken_all, audit


def with_slugs(df: DataFrame) -> DataFrame:
    return (df.withColumn("league_slug", slug(F.col("league")))
            .withColumn("category_slug", slug(F.col("category"))))


def write_training_sets(taken: DataFrame, root: str) -> DataFrame:
    """Write one dataset per stratum and one de-duplicated dataset per
    (league, category); empty strata produce no folder.  Returns the
    manifest."""
    s = with_slugs(taken)
    s.write.partitionBy("league_slug", "category_slug", "rarity").parquet(f"{root}/by_stratum")
    overall = s.dropDuplicates(["league", "category", "id"])
    overall.write.partitionBy("league_slug", "category_slug").parquet(f"{root}/by_category")
    return manifest(taken, root)


def manifest(taken: DataFrame, root: str) -> DataFrame:
    """Row counts per stratum (``category_x_rarity``) and distinct ids per
    (league, category) (``overall``), with the dataset path of each."""
    s = with_slugs(taken)
    strata = s.groupBy("league", "category", "rarity", "league_slug", "category_slug").agg(
        F.count("*").alias("rows"))
    per_stratum = strata.select(
        F.lit("category_x_rarity").alias("phase"), "league", "category", "rarity", "rows",
        F.concat_ws("/", F.lit(f"{root}/by_stratum"), F.concat(F.lit("league_slug="), "league_slug"),
                    F.concat(F.lit("category_slug="), "category_slug"),
                    F.concat(F.lit("rarity="), "rarity")).alias("file"))
    cats = s.groupBy("league", "category", "league_slug", "category_slug").agg(
        F.count_distinct("id").alias("rows"))
    per_category = cats.select(
        F.lit("overall").alias("phase"), "league", "category",
        F.lit(None).cast("string").alias("rarity"), "rows",
        F.concat_ws("/", F.lit(f"{root}/by_category"), F.concat(F.lit("league_slug="), "league_slug"),
                    F.concat(F.lit("category_slug="), "category_slug")).alias("file"))
    return per_stratum.unionByName(per_category)


def combine_files(spark: SparkSession, files: list[str], out: str) -> DataFrame:
    """Write the rows of all ``files`` to ``out`` as one table and return it.

    Columns are matched by name; a file's rows hold null where it lacks a
    column.  No row is dropped or merged.  A missing file is an error.
    """
    tables = [spark.read.parquet(path) for path in files]
    write_table(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables), out)
    return spark.read.parquet(out)
