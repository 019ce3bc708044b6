"""Dense 1-based ranks over a whole DataFrame without a single-task window.

``Window.orderBy`` with no partition moves every row into one task.  Here the
rows are range-partitioned by the sort (as ``orderBy`` does), the sorted
partitions are checkpointed to shared storage so their order is fixed, and
each row's rank is its partition's starting offset plus its position inside
the partition.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairprice.session import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    counts = sorted_df.groupBy("_pid").count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["count"]
    if not offsets:
        return sorted_df.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("int"))
    off = spark.createDataFrame(offsets, "_pid int, _offset long")
    first_mid = F.col("_pid").cast("long") * F.lit(1 << 33)
    rank = (F.col("_offset") + (F.col("_mid") - first_mid) + 1).cast("int")
    return (sorted_df.join(F.broadcast(off), "_pid")
            .withColumn(name, rank).drop("_pid", "_mid", "_offset"))


def sorted_quantiles(df: DataFrame, col: str, probs: list[float]) -> DataFrame:
    """One row ``q``: exact quantiles of ``col`` (nulls ignored) at many
    probabilities, interpolated at rank ``p * (n - 1)``.  One distributed
    sort ranks the values; only the two order statistics around each
    probability (at most ``2 * len(probs)`` values) reach the driver."""
    import math
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ranked = global_rank(vals, [F.col("_v").asc()], "_r")
    n = ranked.count()
    if n == 0:
        return spark.createDataFrame([(None,)], "q array<double>")
    wanted = {}
    for p in probs:
        pos = p * (n - 1)
        wanted[p] = (math.floor(pos) + 1, math.ceil(pos) + 1, pos - math.floor(pos))
    ranks = sorted({r for lo, hi, _ in wanted.values() for r in (lo, hi)})
    at = {r["_r"]: r["_v"] for r in ranked.where(F.col("_r").isin(ranks)).collect()}
    q = [at[lo] + (at[hi] - at[lo]) * f for lo, hi, f in (wanted[p] for p in probs)]
    return spark.createDataFrame([(q,)], "q array<double>")
