"""Event-time window aggregations: the reading statistics, device health and
threshold alert tables, and their variants.

One helper, :func:`window_aggregate`, groups readings by an epoch-aligned
sliding window plus grouping keys and evaluates named measures.  The same
plan serves batch (no watermark) and streaming (watermark set).  Spark
expands each row into ``length / slide`` windows and aggregates partially
before the shuffle, so even the two hot device-type keys shuffle only one
partial row per task and window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.readings import clamped_reading, normalized_status
from ..schema import ALERT_METRICS, DEVICE_HEALTH, FUSED_METRICS, WINDOWED_METRICS
from ..settings import Thresholds, WindowSpec


def measure_catalog(t: Thresholds = Thresholds()) -> dict[str, Column]:
    """Every window measure by output name.  Counting predicates that are NULL count as false."""
    r = F.col("CurrentReading")
    b = F.col("BatteryLevel")
    is_error = F.col("Status") == F.lit("ERROR")
    return {
        "avg_reading": F.avg(r),
        "max_reading": F.max(r).cast("double"),
        "min_reading": F.min(r).cast("double"),
        "stddev_reading": F.stddev_samp(r),
        "avg_battery": F.avg(b),
        "number_of_readings": F.count(F.lit(1)),
        "error_count": F.count_if(is_error),
        "low_battery_count": F.count_if(b < F.lit(t.low_battery)),
        "high_temp_alerts": F.count_if(r > F.lit(t.high_reading)),
        "critical_battery_alerts": F.count_if(b < F.lit(t.critical_battery)),
        "error_alerts": F.count_if(is_error),
    }


def window_aggregate(
    readings: DataFrame,
    measures: Sequence[str] | dict[str, Column],
    keys: Sequence[str] = ("DeviceType",),
    spec: WindowSpec = WindowSpec(),
    thresholds: Thresholds = Thresholds(),
    time_col: str = "Timestamp",
    watermark: bool = False,
) -> DataFrame:
    """Aggregate readings per (window, keys).

    Rows with a NULL time fall in no window.  Output columns are
    ``window_start, window_end, *keys, *measures``.
    """
    if isinstance(measures, dict):
        named = dict(measures)
    else:
        catalog = measure_catalog(thresholds)
        named = {m: catalog[m] for m in measures}
    df = readings.withWatermark(time_col, spec.watermark) if watermark else readings
    win = F.window(time_col, spec.length, spec.slide)
    agg = df.groupBy(win.alias("window"), *keys).agg(*[c.alias(n) for n, c in named.items()])
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        *named.keys(),
    )


def windowed_metrics(readings: DataFrame, spec: WindowSpec = WindowSpec(), keys=("DeviceType",), watermark=False) -> DataFrame:
    return window_aggregate(readings, WINDOWED_METRICS, keys, spec, watermark=watermark)


def device_health(readings: DataFrame, spec: WindowSpec = WindowSpec(), thresholds: Thresholds = Thresholds(), watermark=False) -> DataFrame:
    return window_aggregate(readings, DEVICE_HEALTH, ("DeviceType",), spec, thresholds, watermark=watermark)


def alert_metrics(readings: DataFrame, spec: WindowSpec = WindowSpec(), thresholds: Thresholds = Thresholds(), watermark=False) -> DataFrame:
    return window_aggregate(readings, ALERT_METRICS, ("DeviceType",), spec, thresholds, watermark=watermark)


def fused_metrics(readings: DataFrame, spec: WindowSpec = WindowSpec(), thresholds: Thresholds = Thresholds(), watermark=False) -> DataFrame:
    """All twelve measures of the three tables from one scan and one shuffle."""
    return window_aggregate(readings, FUSED_METRICS, ("DeviceType",), spec, thresholds, watermark=watermark)


def split_fused(fused: DataFrame, group_key: str = "DeviceType") -> dict[str, DataFrame]:
    """Project a fused result onto the three metric tables."""
    base = ["window_start", "window_end", group_key]
    return {
        "windowed_metrics": fused.select(*base, *WINDOWED_METRICS),
        "device_health": fused.select(*base, *DEVICE_HEALTH),
        "alert_metrics": fused.select(*base, *ALERT_METRICS),
    }


def distinct_devices(readings: DataFrame, spec: WindowSpec = WindowSpec(), approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL DeviceId per window and type; approximate uses HyperLogLog++ sketches."""
    name = "approx_devices" if approximate else "n_devices"
    n_dev = F.approx_count_distinct("DeviceId", rsd) if approximate else F.count_distinct("DeviceId")
    return window_aggregate(readings, {name: n_dev, "n_readings": F.count(F.lit(1))}, spec=spec)


def clean_window_metrics(readings: DataFrame, spec: WindowSpec = WindowSpec(), thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Window statistics over cleaned readings (caller de-duplicates; here: filter, clamp, normalise)."""
    cleaned = readings.where(
        F.col("Timestamp").isNotNull() & F.col("DeviceType").isin("Temperature", "Humidity")
    ).select(
        "Timestamp",
        "DeviceType",
        "BatteryLevel",
        clamped_reading().alias("CurrentReading"),
        normalized_status("Status").alias("Status"),
    )
    r = F.col("CurrentReading")
    measures = {
        "number_of_readings": F.count(F.lit(1)),
        "avg_reading": F.avg(r),
        "max_reading": F.max(r).cast("double"),
        "min_reading": F.min(r).cast("double"),
        "stddev_reading": F.stddev_samp(r),
        "error_count": F.count_if(F.col("Status") == "ERROR"),
        "low_battery_count": F.count_if(F.col("BatteryLevel") < F.lit(thresholds.low_battery)),
        "high_reading_count": F.count_if((F.col("DeviceType") == "Temperature") & (r > F.lit(thresholds.high_reading))),
    }
    return window_aggregate(cleaned, measures, spec=spec)
