"""Hourly forecasts per device, learned from archived readings.

A device's model is one row: its type, its typical level without the daily and
annual cycles, and the noise to expect around it.  Forecasts add the cycles of
the coming hours back, so they need nothing but the stored model.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.readings import noise_sigma, seasonal_components
from .devices import adjusted_for_baseline

# Standard deviations that hold 90 % of normal noise, and the quartile distance of normal noise.
HALF_RANGE = 1.645
QUARTILES = 1.349


def learn_levels(archive: DataFrame) -> DataFrame:
    """The model: ``DeviceId, DeviceType, n, level, sigma``, one row per device with a finite reading.

    Levels are medians and the noise comes from quartiles, so spikes do not
    matter.  Noise is pooled per device type, as most devices have few
    readings.  A device that reported several types counts as its most
    frequent one (the first by name among equals).
    """
    finite = adjusted_for_baseline(archive).where(F.abs("adjusted") < float("inf"))
    devices = finite.groupBy("DeviceId", "DeviceType").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("adjusted", [0.25, 0.5, 0.75], 10_000).alias("q")
    )
    spread = (F.col("q")[2] - F.col("q")[0]) / QUARTILES
    # Quartiles of a few readings say little; a device needs enough of them to count here.
    pooled = devices.where("n >= 8").groupBy("DeviceType").agg((F.sum(F.col("n") * spread) / F.sum("n")).alias("pooled"))
    main = devices.groupBy("DeviceId").agg(F.min_by(F.struct("DeviceType", "n", F.col("q")[1].alias("level")), F.struct(-F.col("n"), "DeviceType")).alias("m"))
    return main.select("DeviceId", "m.*").join(pooled, "DeviceType", "left").select(
        "DeviceId", "DeviceType", "n", "level", F.greatest("pooled", noise_sigma()).alias("sigma")
    )


def forecast_hours(model: DataFrame, start: str, hours: int) -> DataFrame:
    """Expected reading of every device and hour, and the range that should hold 90 % of its readings.

    ``start`` is a UTC time, and the ``hours`` begin there.  The range covers the
    noise, the cycle's movement within the hour, and the doubt about the level
    of a device with few readings.
    """
    first = F.lit(start).cast("timestamp")
    hour = F.explode(F.sequence(first, first + F.expr(f"INTERVAL {int(hours) - 1} HOURS"), F.expr("INTERVAL 1 HOUR")))
    rows = model.withColumn("hour", hour)
    for minutes in (0, 30, 59):
        rows = rows.withColumn("at", F.col("hour") + F.expr(f"INTERVAL {minutes} MINUTES"))
        daily, annual = seasonal_components("at", "DeviceType")
        rows = rows.withColumn(f"cycle_{minutes}", daily + annual)
    # A steady movement spreads readings evenly: its variance is a twelfth of its square.
    moved = F.pow(F.col("cycle_59") - F.col("cycle_0"), 2) / 12
    doubt = 1 + F.lit(math.pi / 2) / F.col("n")
    half = HALF_RANGE * F.sqrt(F.pow("sigma", F.lit(2)) * doubt + moved)
    expected = F.col("level") + F.col("cycle_30")
    return rows.select("DeviceId", "hour", expected.alias("forecast"), (expected - half).alias("lower"), (expected + half).alias("upper"))


def forecast_quality(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """One row: how the forecasts fared against readings (median error, share inside the range, mean width of the range)."""
    finite = readings.where(F.abs("CurrentReading") < float("inf")).withColumn("hour", F.date_trunc("hour", "Timestamp"))
    # Forecasts look as small as the model that they unfold from, and would be broadcast, although every device has many hours.
    met = finite.select("DeviceId", "hour", F.col("CurrentReading").cast("double").alias("reading")).join(forecasts.hint("merge"), ["DeviceId", "hour"])
    return met.agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx(F.abs(F.col("reading") - F.col("forecast")), 0.5, 10_000).alias("median_error"),
        F.avg(F.col("reading").between(F.col("lower"), F.col("upper")).cast("double")).alias("share_inside"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"),
    )
