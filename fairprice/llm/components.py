"""Connected components of a link table, by star contraction.

Each round rewires every node to the smallest neighbour it sees: first the
larger neighbours (large star), then the smaller ones (small star).  The
links end as stars around the smallest id of each component.  Minima are
aggregated before they are joined back, so a hub with a third of all links is
spread over tasks.  Every round is written to shared storage; only a row count
and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairprice.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """``a`` is the larger end of every link."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id) of every node in ``links``.

    ``links`` has two integer columns, the ends of undirected links.  Repeated
    links, links of a node to itself and links with a null end do no harm.
    """
    spark = links.sparkSession
    first, second = links.columns
    named = links.select(F.col(first).alias("x"), F.col(second).alias("y")).dropna()
    links = named.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).where("a > b")
    links = materialize(links.distinct(), spark, "components")
    before = None
    while True:
        sums = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(sums) == before or not sums[0]:
            break
        before = tuple(sums)
        links = materialize(_small_star(_large_star(links)), spark, "components")
    centres = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(centres)
