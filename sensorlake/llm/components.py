"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` but the smallest ones themselves.

    ``links`` has two columns of the same integer type; direction, repeats and
    self-links do not matter, and rows with a null are ignored.  Returns
    ``node``, ``component`` for each node that reaches a smaller one.

    Alternates two steps that re-attach neighbours to the smallest node seen
    (large star, small star) until nothing changes.  Links stay as many as
    nodes at most, minima combine before the shuffle, and the joins back are
    plain equi-joins, which adaptive execution splits where a node is hot.
    Each round is cut off with ``checkpoint()``, so a lost executor costs no
    earlier round.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    pairs = _oriented(links.select(a.alias("u"), b.alias("v"))).checkpoint()
    before = _signature(pairs)
    while before[0]:
        both = pairs.union(pairs.select("lo", "hi")).toDF("node", "other")
        low = both.groupBy("node").agg(F.min("other").alias("low"))
        low = low.select("node", F.least("node", "low").alias("low"))
        large = _oriented(both.join(low, "node").where("other > node").select("other", "low"))
        least = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = large.join(least, "hi").select("lo", "low").union(least.select("hi", "low"))
        pairs = _oriented(small).checkpoint()
        after = _signature(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _oriented(pairs: DataFrame) -> DataFrame:
    a, b = (F.col(c) for c in pairs.columns)
    return pairs.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi != lo").distinct()


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
