"""Exact grouped quantiles without holding a group in one task.

Spark's exact ``percentile`` keeps every value of a group in one
aggregation buffer, so a hot group (one currency pair, one dominant item
category) would have to fit in a single task.  Here the exact
linearly-interpolated quantile (rank ``q * (n - 1)``, as ``percentile``
computes it) comes from two aggregation passes with bounded state:

1. per group, the count and ``percentile_approx`` brackets at ``q -/+ 2 /
   accuracy``.  Its rank error is at most ``n / accuracy``, so the two
   bracket values enclose the target ranks;
2. per group and quantile, the number of values below the lower bracket,
   and the distinct values inside the bracket with their counts.  That band
   holds about ``4 n / accuracy`` rows at most (fewer with ties), and a
   window over it gives cumulative counts, hence the exact order statistics.

Both passes are plain grouped aggregates (combined map-side), and the
bracket table (groups times quantiles) is broadcast back.  Groups under
``2 * accuracy`` rows take Spark's exact aggregate directly: their buffer is
bounded by that size, and for them the sketch's rank margin would be below
one rank.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairprice.sources.tables import small

DEFAULT_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, keys: list[str], value: Column | str, probs: list[float],
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``(keys..., q)`` where ``q`` is the array of exact quantiles of
    ``value`` (nulls ignored) at ``probs``, interpolated like
    ``percentile``.  Groups without values are absent."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    if not keys:
        # Whole-table quantiles: a constant key keeps every join an equi-join.
        out = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], v, probs, accuracy)
        return out.drop("_all")
    rows = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull())
    d = 2.0 / accuracy
    lo_p = [max(0.0, p - d) for p in probs]
    hi_p = [min(1.0, p + d) for p in probs]
    s1 = rows.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", lo_p, accuracy).alias("_lo"),
        F.percentile_approx("_v", hi_p, accuracy).alias("_hi"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    entries = [F.struct(F.lit(i).alias("i"), F.lit(p).alias("p"),
                        F.when(F.lit(lo_p[i]) <= 0, F.col("_min")).otherwise(F.col("_lo")[i]).alias("lo"),
                        F.when(F.lit(hi_p[i]) >= 1, F.col("_max")).otherwise(F.col("_hi")[i]).alias("hi"))
               for i, p in enumerate(probs)]
    br = s1.select(*keys, "_n", F.explode(F.array(*entries)).alias("_b")).select(
        *keys, "_n", F.col("_b.i").alias("_i"), F.col("_b.p").alias("_p"),
        F.col("_b.lo").alias("_blo"), F.col("_b.hi").alias("_bhi"))
    # Groups below ``2 * accuracy`` rows are small enough for the exact
    # aggregate (at most that many values in one buffer); for larger ones
    # the bracket spans at least four ranks, which covers rank rounding.
    limit = 2 * accuracy
    sizes = s1.select(*keys, "_n")
    sized = rows.join(small(sizes), keys)
    direct = (sized.where(F.col("_n") < limit).groupBy(*keys)
              .agg(F.percentile("_v", F.array(*[F.lit(p) for p in probs])).alias("q")))
    j = rows.join(small(br.where(F.col("_n") >= limit)), keys)
    below = j.groupBy(*keys, "_i").agg(F.count_if(F.col("_v") < F.col("_blo")).alias("_below"))
    band = (j.where((F.col("_v") >= F.col("_blo")) & (F.col("_v") <= F.col("_bhi")))
            .groupBy(*keys, "_i", "_v").agg(F.count("*").alias("_c")))
    w = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (band.join(below, [*keys, "_i"]).join(small(br), [*keys, "_i"])
              .withColumn("_upto", F.col("_below") + F.sum("_c").over(w)))
    pos = F.col("_p") * (F.col("_n") - 1)
    k_lo, k_hi = F.floor(pos), F.ceil(pos)
    per = ranked.groupBy(*keys, "_i").agg(
        F.min(F.when(F.col("_upto") > k_lo, F.col("_v"))).alias("_a"),
        F.min(F.when(F.col("_upto") > k_hi, F.col("_v"))).alias("_b"),
        F.first(pos - k_lo).alias("_f"))
    q = F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_f")
    bracketed = (per.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_i", q.alias("_q")))).alias("_qs"))
                 .select(*keys, F.transform("_qs", lambda e: e["_q"]).alias("q")))
    return direct.unionByName(bracketed)


def histogram_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles (as :func:`exact_quantiles`) for values with few
    distinct levels, such as counts: one aggregation pass builds the
    ``(keys, value) -> count`` histogram, and ranks are read from its
    cumulative counts.  The histogram is bounded by groups times levels."""
    hist = (df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
            .groupBy(*keys, "_v").agg(F.count("*").alias("_c")))
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = (hist.withColumn("_upto", F.sum("_c").over(w))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))
    out = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        out.append(F.struct(
            F.min(F.when(F.col("_upto") > F.floor(pos), F.col("_v"))).alias("a"),
            F.min(F.when(F.col("_upto") > F.ceil(pos), F.col("_v"))).alias("b"),
            F.first(pos - F.floor(pos)).alias("f")).alias(f"_q{i}"))
    per = cum.groupBy(*keys).agg(*out)
    return per.select(*keys, F.array(*[F.col(f"_q{i}.a") + (F.col(f"_q{i}.b") - F.col(f"_q{i}.a")) * F.col(f"_q{i}.f")
                                       for i in range(len(probs))]).alias("q"))


def column_quantiles(df: DataFrame, columns: list[str], prob: float,
                     accuracy: int = DEFAULT_ACCURACY) -> dict[str, float | None]:
    """The exact quantile of each column (nulls ignored), interpolated like
    ``percentile``; null for a column without values.

    The same two passes as :func:`exact_quantiles`, each over all columns at once.
    Only the values strictly between the ends of a bracket are gathered, at most
    ``6 n / accuracy`` of a column; those equal to an end are counted."""
    if not columns:
        return {}
    v = [F.col(c).cast("double") for c in columns]
    ends = [max(0.0, prob - 2.0 / accuracy), min(1.0, prob + 2.0 / accuracy)]
    first = df.agg(*[F.struct(F.count(x).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"),
                              F.percentile_approx(x, ends, accuracy).alias("ends")).alias(f"b{i}")
                     for i, x in enumerate(v)]).first()
    out: dict[str, float | None] = {}
    second = []
    for i, (c, x, b) in enumerate(zip(columns, v, first)):
        lo, hi = (b["min"] if ends[0] <= 0 else b["ends"][0], b["max"] if ends[1] >= 1 else b["ends"][1]) \
            if b["n"] else (None, None)
        if b["n"] and b["n"] < 2 * accuracy:
            second.append(F.percentile(x, prob).alias(f"q{i}"))
        elif lo == hi:
            out[c] = lo
        else:
            upto, pos = F.count_if(x <= lo), prob * (b["n"] - 1)
            inside = F.sort_array(F.collect_list(F.when((x > lo) & (x < hi), x)))
            ranked = lambda k: F.when(F.lit(k) < upto, F.lit(lo)).otherwise(
                F.coalesce(F.get(inside, (F.lit(k) - upto).cast("int")), F.lit(hi)))
            a, z = ranked(math.floor(pos)), ranked(math.ceil(pos))
            second.append((a + (z - a) * (pos - math.floor(pos))).alias(f"q{i}"))
    if second:
        found = df.agg(*second).first().asDict()
        out |= {columns[int(k[1:])]: q for k, q in found.items()}
    return out
