"""Per-device operators: catalogue enrichment, seasonal adjustment, anomalies,
battery depletion and latest state.

Per-device aggregates use combinable aggregates (``max`` over structs,
``count``) so the busiest device is pre-aggregated in every map task before
its single partial row is shuffled.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.readings import is_finite_reading, noise_sigma, normalized_status, seasonal_components
from ..settings import BATTERY_COST_PER_READING
from .quantiles import exact_median


def enrich_with_catalogue(readings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left-join the device catalogue on exact (type, model); unknown models keep their row."""
    cat = catalogue.select(
        F.col("device_type").alias("_ct"),
        F.col("device_model").alias("_cm"),
        "unit",
        F.lit(True).alias("in_catalogue"),
    )
    joined = readings.join(
        cat, (F.col("DeviceType") == F.col("_ct")) & (F.col("DeviceModel") == F.col("_cm")), "left"
    )
    return joined.withColumn("in_catalogue", F.coalesce("in_catalogue", F.lit(False))).drop("_ct", "_cm")


def seasonal_adjust(readings: DataFrame) -> DataFrame:
    daily, annual = seasonal_components()
    return readings.select(
        "DeviceId",
        "DeviceType",
        "Timestamp",
        "CurrentReading",
        daily.alias("daily"),
        annual.alias("annual"),
    ).withColumn("adjusted", F.col("CurrentReading").cast("double") - F.col("daily") - F.col("annual"))


def adjusted_for_baseline(readings: DataFrame) -> DataFrame:
    """Seasonally adjusted readings usable for a per-device baseline (finite, keyed)."""
    adj = seasonal_adjust(readings)
    return adj.where(F.col("DeviceId").isNotNull() & F.col("adjusted").isNotNull() & ~F.isnan("adjusted"))


def device_baseline(adjusted: DataFrame) -> DataFrame:
    """Per-device median adjusted value (exact, distributed even for the busiest device)."""
    return exact_median(adjusted, ["DeviceId"], "adjusted").select(
        "DeviceId", F.col("median").alias("baseline")
    )


def score_against_baseline(adjusted: DataFrame, baseline: DataFrame, k: float = 4.0) -> DataFrame:
    """Every reading with its device baseline, deviation and ``is_anomaly`` flag."""
    joined = adjusted.join(baseline, "DeviceId")
    deviation = F.col("adjusted") - F.col("baseline")
    return joined.withColumn("deviation", deviation).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("deviation")) > F.lit(k) * noise_sigma(), F.lit(False))
    )


def flag_anomalies(adjusted: DataFrame, baseline: DataFrame, k: float = 4.0) -> DataFrame:
    """Readings more than ``k`` noise deviations from their device's baseline."""
    return score_against_baseline(adjusted, baseline, k).where(F.col("is_anomaly")).drop("is_anomaly")


def reading_anomalies(readings: DataFrame, k: float = 4.0) -> DataFrame:
    # Read twice (baseline, then scoring): cache it rather than parse and adjust again.
    # Lost cache blocks are recomputed from lineage if an executor goes away.
    adj = adjusted_for_baseline(readings).persist(StorageLevel.MEMORY_AND_DISK)
    flagged = flag_anomalies(adj, device_baseline(adj), k)
    return flagged.select(
        "DeviceId",
        "DeviceType",
        "Timestamp",
        "CurrentReading",
        "adjusted",
        F.col("baseline").alias("median_adjusted"),
        "deviation",
    )


def battery_depletion(readings: DataFrame, cost: float = BATTERY_COST_PER_READING) -> DataFrame:
    """Latest battery per device (lowest level on a time tie), empty flag, readings left."""
    valid = readings.where(
        F.col("DeviceId").isNotNull()
        & F.col("Timestamp").isNotNull()
        & F.col("BatteryLevel").isNotNull()
        & ~F.isnan("BatteryLevel")
    )
    latest = F.max(F.struct(F.col("Timestamp").alias("t"), (-F.col("BatteryLevel").cast("double")).alias("nb")))
    per_device = valid.groupBy("DeviceId").agg(latest.alias("_l"))
    level = -F.col("_l.nb")
    return per_device.select(
        "DeviceId",
        F.col("_l.t").alias("last_seen"),
        level.alias("battery_level"),
        (level <= 0).alias("is_empty"),
        F.when(level <= 0, F.lit(0)).otherwise(F.ceil(level / F.lit(cost))).cast("long").alias("readings_left"),
    )


def device_latest_state(readings: DataFrame) -> DataFrame:
    """Latest reading per device by (Timestamp, broker_time, partition, offset); needs those columns."""
    valid = readings.where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull())
    order = F.struct("Timestamp", "broker_time", "partition", "offset")
    latest = F.max_by(F.struct("Timestamp", "CurrentReading", "BatteryLevel", "Status"), order)
    per_device = valid.groupBy("DeviceId").agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_readings"))
    return per_device.select(
        "DeviceId",
        F.col("_l.Timestamp").alias("last_seen"),
        F.col("_l.CurrentReading").alias("last_reading"),
        F.col("_l.BatteryLevel").alias("last_battery"),
        normalized_status(F.col("_l.Status")).alias("last_status"),
        "n_readings",
    )


def fit_daily_cycle(readings: DataFrame) -> DataFrame:
    """Per-device least squares of reading ~ intercept + a_sin sin(2 pi h/24) + a_cos cos(2 pi h/24).

    Readings are first combined per device and minute of the day, so even the
    busiest device has at most 1,440 rows from there on.  Three different
    minutes make the fit unique.  Angles count from the device's first minute
    and readings from their mean, which keeps fits exact when all readings
    lie within a few minutes.
    """
    valid = readings.where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull() & is_finite_reading())
    y = F.col("CurrentReading").cast("double")
    minute = F.hour("Timestamp") * 60 + F.minute("Timestamp")
    per_minute = valid.groupBy("DeviceId", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.var_pop(y).alias("variance")
    )
    device = Window.partitionBy("DeviceId")
    total = lambda c: F.sum(c).over(device)
    turn = F.lit(2 * math.pi / 1440)
    angle = turn * (F.col("minute") - F.col("first"))
    rows = (
        per_minute.withColumn("first", F.min("minute").over(device))
        .withColumn("level", total(F.col("n") * F.col("mean")) / total("n"))
        # 1 - cos, in a form that stays exact for small angles.
        .select("*", F.sin(angle).alias("s"), (2 * F.pow(F.sin(angle / 2), 2)).alias("c"), (F.col("mean") - F.col("level")).alias("y"))
    )
    for name in ("s", "c"):
        rows = rows.withColumn(name + "_mean", total(F.col("n") * F.col(name)) / total("n"))
    s, c, n = F.col("s") - F.col("s_mean"), F.col("c") - F.col("c_mean"), F.col("n")
    products = {"ss": s * s, "cc": c * c, "sc": s * c, "sy": s * F.col("y"), "cy": c * F.col("y")}
    rows = rows.select("*", *(total(n * product).alias(name) for name, product in products.items()), F.count("*").over(device).alias("minutes"))
    ss, cc, sc, sy, cy = map(F.col, products)
    det = ss * cc - sc * sc
    unique = F.col("minutes") >= 3
    rows = rows.withColumn("b_sin", F.when(unique, (sy * cc - cy * sc) / det)).withColumn("b_cos", F.when(unique, (cy * ss - sy * sc) / det))
    residual = F.col("y") - F.col("b_sin") * s - F.col("b_cos") * c
    fits = rows.groupBy("DeviceId").agg(
        F.sum("n").alias("n_rows"),
        F.sqrt(F.sum(n * (F.col("variance") + residual * residual)) / F.sum("n")).alias("rmse"),
        *(F.max(name).alias(name) for name in ("first", "level", "s_mean", "c_mean", "b_sin", "b_cos")),
    )
    # Back to angles from midnight.
    b_sin, b_cos, start = F.col("b_sin"), F.col("b_cos"), turn * F.col("first")
    return fits.select(
        "DeviceId",
        "n_rows",
        (F.col("level") + b_cos - b_sin * F.col("s_mean") - b_cos * F.col("c_mean")).alias("intercept"),
        (b_sin * F.cos(start) - b_cos * F.sin(start)).alias("a_sin"),
        (-b_sin * F.sin(start) - b_cos * F.cos(start)).alias("a_cos"),
        F.sqrt(b_sin * b_sin + b_cos * b_cos).alias("amplitude"),
        "rmse",
    )


def sensor_drift(archive: DataFrame, readings: DataFrame, current: DataFrame) -> DataFrame:
    """How far each device's typical adjusted reading moved from the archive to the messages.

    Devices without finite readings in one of the tables are left out;
    ``last_maintenance`` comes from the current device table.
    """
    keys = ["DeviceId", "DeviceType"]

    def levels(source: DataFrame, count: str, level: str) -> DataFrame:
        finite = adjusted_for_baseline(source).where(F.abs("adjusted") < float("inf"))
        return exact_median(finite, keys, "adjusted").select(*keys, F.col("n").alias(count), F.col("median").alias(level))

    moved = levels(archive, "n_archive", "archive_level").join(levels(readings, "n_messages", "message_level"), keys)
    moved = moved.withColumn("drift", F.col("message_level") - F.col("archive_level")).withColumn("drift_sigmas", F.col("drift") / noise_sigma())
    serviced = current.select(F.col("device_id").alias("_id"), "last_maintenance")
    return moved.join(serviced, F.lower("DeviceId") == F.col("_id"), "left").select(
        *keys, "n_archive", "n_messages", "archive_level", "message_level", "drift", "drift_sigmas", "last_maintenance"
    )
