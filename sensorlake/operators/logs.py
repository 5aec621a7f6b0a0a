"""Device log files: parse entries and derive spike labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})"
LOG_LEVELS = ("INFO", "WARN", "CRIT", "ERROR")
# Signed change and its unit in a spike entry, e.g. "delta=-3.35°C".
SPIKE_PATTERN = r"delta=([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(\S*)"


def parse_sensor_log(log: DataFrame) -> DataFrame:
    """One row per entry: device, time, level and, for spike warnings, delta and unit."""
    first_line = F.split(F.col("line"), "\n", 2)[0]
    stamp = F.regexp_extract(first_line, LOG_TIME_PATTERN, 1)
    logged_at = F.when(stamp != "", F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss,SSS")))
    level_word = F.regexp_extract(first_line, LOG_TIME_PATTERN + r"\s+(\S+)", 2)
    level = F.when(level_word.isin(*LOG_LEVELS), level_word)
    is_spike = (level == "WARN") & first_line.rlike(r"\bspike\b") & first_line.rlike(SPIKE_PATTERN)
    delta = F.when(is_spike, F.regexp_extract(first_line, SPIKE_PATTERN, 1).try_cast("double"))
    unit = F.when(is_spike, F.regexp_extract(first_line, SPIKE_PATTERN, 2))
    device = F.regexp_extract("log_file", r"sensor_(.*?)\.log", 1)
    return log.select(
        "log_file",
        "line_no",
        F.when(device != "", device).alias("device_id"),
        logged_at.alias("logged_at"),
        level.alias("level"),
        delta.alias("delta"),
        F.when(unit != "", unit).alias("unit"),
    )


def spike_labels(parsed_log: DataFrame) -> DataFrame:
    """Distinct (device_id, logged_at) of injected spikes, with the largest |delta| logged there."""
    spikes = parsed_log.where((F.col("level") == "WARN") & F.col("delta").isNotNull())
    return spikes.groupBy("device_id", "logged_at").agg(F.max(F.abs("delta")).alias("abs_delta"))


def label_readings(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Mark readings that a spike entry names: same device, time equal to the millisecond."""
    lab = labels.select(
        F.col("device_id").alias("_lid"), F.col("logged_at").alias("_lat"), "abs_delta", F.lit(True).alias("_hit")
    )
    ms = F.timestamp_millis(F.floor(F.unix_micros("Timestamp") / 1000).cast("long"))
    joined = readings.withColumn("_ms", ms).join(
        lab, (F.col("DeviceId") == F.col("_lid")) & (F.col("_ms") == F.col("_lat")), "left"
    )
    return joined.withColumn("is_labelled", F.coalesce("_hit", F.lit(False))).drop("_lid", "_lat", "_hit", "_ms")
