"""Which broker messages have landed: missing and repeated offsets per topic partition.

Offsets are cut into fixed blocks.  A block finds the gaps between its own
offsets; between blocks only their first and last offsets are compared, so a
busy topic partition is spread over its blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SOURCE = ["topic", "partition"]
BLOCK = 100_000


def offset_gaps(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per unbroken run of missing offsets between two landed ones: its first and last offset."""
    landed = messages.groupBy(*SOURCE, "offset").count().withColumn("block", F.floor(F.col("offset") / F.lit(block)))
    within = Window.partitionBy(*SOURCE, "block").orderBy("offset")
    inside = landed.select(*SOURCE, F.lag("offset").over(within).alias("before"), F.col("offset").alias("after"))
    edges = landed.groupBy(*SOURCE, "block").agg(F.min("offset").alias("after"), F.max("offset").alias("last"))
    between = edges.select(*SOURCE, F.lag("last").over(Window.partitionBy(*SOURCE).orderBy("block")).alias("before"), "after")
    return inside.union(between).where("after - before > 1").select(
        *SOURCE, (F.col("before") + 1).alias("first_missing"), (F.col("after") - 1).alias("last_missing")
    )


def offset_audit(messages: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per topic partition: landed range, rows, distinct and missing offsets, repeats, and its ``gaps`` in number and length."""
    landed = messages.groupBy(*SOURCE, "offset").agg(F.count(F.lit(1)).alias("n"))
    totals = landed.groupBy(*SOURCE).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_offsets")
    )
    length = F.col("last_missing") - F.col("first_missing") + 1
    per_source = gaps.groupBy(*SOURCE).agg(F.count(F.lit(1)).alias("n_gaps"), F.max(length).alias("longest_gap"))
    nothing = F.lit(0).cast("long")
    return totals.join(per_source, SOURCE, "left").select(
        *SOURCE, "first_offset", "last_offset", "n_rows", "n_offsets",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_offsets")).alias("n_missing"),
        (F.col("n_rows") - F.col("n_offsets")).alias("n_repeated"),
        F.coalesce("n_gaps", nothing).alias("n_gaps"),
        F.coalesce("longest_gap", nothing).alias("longest_gap"),
    )
