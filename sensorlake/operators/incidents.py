"""Alert incidents: unbroken runs of a device's readings that breach a rule.

A device's readings are cut into time slices, and each slice finds its runs by
itself.  Only the first and the last run of a slice can go on in a neighbour,
so only those are put together per device.  However many readings a device
sends, they are spread over its slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import Thresholds

RUN_KEY = ["DeviceId", "alert_type"]


def _instants(readings: DataFrame, t: Thresholds) -> DataFrame:
    """Per device, rule and time: whether any reading breaches the rule, how many do and the worst values."""
    reading, battery, status = F.col("CurrentReading"), F.col("BatteryLevel"), F.col("Status")
    rules = [
        ("high_reading", reading.isNotNull(), reading > F.lit(t.high_reading), reading),
        ("critical_battery", battery.isNotNull(), battery < F.lit(t.critical_battery), battery),
        ("error_status", status.isNotNull(), status == "ERROR", F.lit(None).cast("float")),
    ]
    tested = F.array(*(F.when(given, F.struct(F.lit(name).alias("alert_type"), breach.alias("breach"), value.alias("value"))) for name, given, breach, value in rules))
    rows = readings.where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull())
    rows = rows.select("DeviceId", F.col("Timestamp").alias("at"), F.explode(F.filter(tested, lambda r: r.isNotNull())).alias("r")).select("DeviceId", "at", "r.*")
    broken = F.when(F.col("breach"), F.col("value"))
    return rows.groupBy(*RUN_KEY, "at").agg(F.count_if("breach").alias("n"), F.max(broken).alias("highest"), F.min(broken).alias("lowest")).withColumn("breach", F.col("n") > 0)


def alert_incidents(readings: DataFrame, thresholds: Thresholds = Thresholds(), slice_seconds: int = 3600) -> DataFrame:
    """One row per incident: the longest unbroken run of times at which a device breaches a rule.

    ``started_at`` and ``last_breach_at`` are its first and last time,
    ``cleared_at`` the device's next one with the tested field, NULL while the
    incident is open.  ``n_readings`` counts the readings in breach, and
    ``worst_value`` is the highest reading or lowest battery among them.
    Readings without a device, a time or the tested field do not count; late
    ones count at their own time.
    """
    sums = [F.sum("n").alias("n"), F.max("highest").alias("highest"), F.min("lowest").alias("lowest")]
    instants = _instants(readings, thresholds).withColumn("slice", F.floor(F.unix_seconds("at") / F.lit(slice_seconds)))
    in_slice = Window.partitionBy(*RUN_KEY, "slice").orderBy("at")
    turned = F.coalesce((F.col("breach") != F.lag("breach").over(in_slice)).cast("int"), F.lit(0))
    numbered = instants.withColumn("turned", turned).withColumn("run", F.sum("turned").over(in_slice)).withColumn("next_at", F.lead("at").over(in_slice))
    runs = numbered.groupBy(*RUN_KEY, "slice", "run", "breach").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("next_at", "at").alias("next_at"), *sums)
    inner = (F.col("run") > 0) & F.col("next_at").isNotNull()

    in_device = Window.partitionBy(*RUN_KEY).orderBy("first")
    before = lambda column: F.lag(column).over(in_device)
    joins = (before("breach") == F.col("breach")) & (before("slice") != F.col("slice"))
    edges = runs.where(~inner).withColumn("next_at", F.coalesce("next_at", F.lead("first").over(in_device))).withColumn("starts", (~F.coalesce(joins, F.lit(False))).cast("int"))
    edges = edges.withColumn("run", F.sum("starts").over(in_device)).where("breach")
    joined = edges.groupBy(*RUN_KEY, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max_by("next_at", "last").alias("next_at"), *sums)

    columns = [*RUN_KEY, "first", "last", "next_at", "n", "highest", "lowest"]
    return runs.where(inner & F.col("breach")).select(*columns).union(joined.select(*columns)).select(
        *RUN_KEY,
        F.col("first").alias("started_at"),
        F.col("last").alias("last_breach_at"),
        F.col("next_at").alias("cleared_at"),
        F.col("n").alias("n_readings"),
        F.when(F.col("alert_type") == "high_reading", F.col("highest")).otherwise(F.col("lowest")).alias("worst_value"),
    )
