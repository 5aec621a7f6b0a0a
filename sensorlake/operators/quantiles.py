"""Exact per-group medians that stay distributed when one group is huge.

Spark's exact ``percentile`` and ``median`` keep every distinct value of a
group in one buffer, so a device that sends a third of all readings would be
sorted inside a single task.  Here an approximate percentile brackets the
middle of every group, and only the distinct values inside the bracket are
counted and ranked.  The number of passes is fixed, whatever the group sizes,
ties or extremes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank error of the bracket: it holds about one in 2,500 values of a group.
ACCURACY = 10_000


def exact_median(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = ACCURACY) -> DataFrame:
    """Median of ``value`` per ``keys`` (mean of the two middle values when the count is even).

    NULL values must be filtered by the caller; NaN is not supported (filter
    it), infinities are.  Keys must not be NULL.  Returns ``keys + [median, n]``.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value).cast("double").alias("_v"))
    # Approximate ranks are off by at most n / accuracy; twice that on either side holds the middle ranks.
    share = 2.0 / accuracy
    middle = F.percentile_approx("_v", [0.5 - share, 0.5 + share], accuracy)
    brackets = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), middle.alias("_m"))
    # All values below the bracket count as one; -1, 0 order them before those inside.
    below = F.col("_v") < F.col("_m")[0]
    counted = (
        values.join(brackets, keys)
        .where(F.col("_v") <= F.col("_m")[1])
        .groupBy(*keys, "n", F.when(below, -1).otherwise(0).alias("_side"), F.when(~below, F.col("_v")).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    order = Window.partitionBy(*keys).orderBy("_side", "_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_last", F.sum("_c").over(order)).withColumn("_first", F.col("_last") - F.col("_c") + 1)
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    held = ranked.where(lower.between(F.col("_first"), F.col("_last")) | upper.between(F.col("_first"), F.col("_last")))
    return held.groupBy(*keys, "n").agg(((F.min("_v") + F.max("_v")) / 2).alias("median")).select(*keys, "median", "n")
