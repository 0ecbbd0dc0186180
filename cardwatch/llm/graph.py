"""Connected components of a graph whose links do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where a lost executor takes nothing along."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _down(pairs: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller; loops go."""
    return (pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Alternates two steps until nothing changes: hang the larger neighbours of
    each node on its smallest neighbour, then the smaller ones. Chains shrink by
    half or more each time, so the number of rounds grows with the logarithm of
    the longest chain. Minima are aggregated before the shuffle; the joins are
    plain equi-joins that adaptive execution can split at a hot node. Links with
    a NULL end are ignored; no links give no rows.
    """
    pairs, before = saved(_down(links)), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("x"))
                 .select(F.col("x.b").alias("a"), F.col("x.least").alias("b")))
        pairs = saved(_down(small))
        now = pairs.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
