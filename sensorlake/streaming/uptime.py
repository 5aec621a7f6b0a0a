"""Daily uptime of devices, from a stream, corrected whenever late readings arrive.

A reading keeps its device up for as long as the gap that ends a session.  The
job stores, per day, the periods during which each device was up.  Periods of a
new batch are joined to the stored ones they meet, so late readings lengthen,
join or add periods of days reported before, and a batch that runs twice
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.messages import parse_readings
from .job import JobLayout, Trigger
from .operators import ServingTable

DAY_SECONDS = 86_400


def up_periods(readings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Periods (``up_from``, ``up_to``) during which readings keep each device up, cut at midnight UTC; they may overlap.

    Readings less than one gap apart are always in one session, so those in
    one slice of that length shrink to one period before any shuffle.
    """
    micros, gap = F.unix_micros("Timestamp"), int(gap_seconds * 1_000_000)
    rows = readings.where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull())
    spans = rows.groupBy("DeviceId", F.floor(micros / F.lit(gap)).alias("slice")).agg(F.min(micros).alias("lo"), (F.max(micros) + gap).alias("hi"))
    midnight, day = lambda m: F.floor(m / F.lit(DAY_SECONDS * 1_000_000)), DAY_SECONDS * 1_000_000
    days = spans.select("DeviceId", "lo", "hi", F.explode(F.sequence(midnight(F.col("lo")), midnight(F.col("hi") - 1))).alias("d"))
    return days.select(
        "DeviceId",
        F.timestamp_micros(F.greatest("lo", F.col("d") * day)).alias("up_from"),
        F.timestamp_micros(F.least("hi", (F.col("d") + 1) * day)).alias("up_to"),
    )


def joined_periods(periods: DataFrame) -> DataFrame:
    """Overlapping and touching periods of a device made one; a period ends at midnight at the latest."""
    length = F.concat((F.unix_micros("up_to") - F.unix_micros("up_from")).cast("string"), F.lit(" microseconds"))
    joined = periods.groupBy("DeviceId", F.to_date("up_from").alias("day"), F.session_window("up_from", length).alias("w")).agg(F.max("up_to").alias("up_to"))
    return joined.select("DeviceId", F.col("w.start").alias("up_from"), "up_to")


class PeriodTable(ServingTable):
    """Stored periods, partitioned by day; merging joins those that meet."""

    def __init__(self, path: str):
        super().__init__(path, ["DeviceId", "up_from"], time_key="up_from")

    def current(self, rows: DataFrame) -> DataFrame:
        return joined_periods(rows).withColumn("day", F.to_date("up_from"))


def start_device_uptime(messages: DataFrame, layout: JobLayout, trigger: Trigger, gap_seconds: int = 1800) -> StreamingQuery:
    """Keep the periods of every device up to date; each trigger rewrites only the days that it has readings of."""
    readings = parse_readings(messages, fields=["DeviceId", "Timestamp"])
    table = PeriodTable(layout.table("device_up_periods"))
    return (
        readings.writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: table.merge(up_periods(batch, gap_seconds), batch_id))
        .option("checkpointLocation", layout.checkpoint("device_up_periods"))
        .trigger(**trigger.options)
        .start()
    )


def daily_uptime(periods: DataFrame) -> DataFrame:
    """Per device and day: seconds up, their share of the day and the number of sessions with time in it.

    Days between a device's first and last one are listed even if it was never up.
    """
    seconds = (F.unix_micros("up_to") - F.unix_micros("up_from")) / F.lit(1e6)
    days = periods.groupBy("DeviceId", F.to_date("up_from").alias("day")).agg(F.sum(seconds).alias("uptime_seconds"), F.count(F.lit(1)).alias("n_sessions"))
    following = F.lead("day").over(Window.partitionBy("DeviceId").orderBy("day"))
    idle = days.withColumn("next", following).where("datediff(next, day) > 1")
    idle = idle.select("DeviceId", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"), F.lit(0.0), F.lit(0).cast("long"))
    return days.union(idle).select("DeviceId", "day", "uptime_seconds", (F.col("uptime_seconds") / DAY_SECONDS).alias("uptime_share"), "n_sessions")


def read_device_uptime(spark: SparkSession, layout: JobLayout) -> DataFrame:
    return daily_uptime(PeriodTable(layout.table("device_up_periods")).read(spark))
