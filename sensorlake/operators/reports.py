"""Fleet reports: daily and hourly summaries, percentiles, roll-ups, traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .messages import NON_NUMERIC_VALUE
from ..functions.readings import (
    clamped_reading,
    header_value,
    is_finite_reading,
    location_coordinates,
    normalized_status,
    parse_payload,
    payload_text,
)

# Rank accuracy of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def daily_type_summary(readings: DataFrame) -> DataFrame:
    r = readings.where(F.col("Timestamp").isNotNull())
    return r.groupBy(F.to_date("Timestamp").alias("day"), "DeviceType").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("DeviceId").alias("n_devices"),
        F.min("CurrentReading").cast("double").alias("min_reading"),
        F.max("CurrentReading").cast("double").alias("max_reading"),
        F.avg("CurrentReading").alias("avg_reading"),
        F.count_if(normalized_status("Status") == "ERROR").alias("n_errors"),
    )


def hourly_reading_profile(readings: DataFrame) -> DataFrame:
    r = readings.where(
        F.col("Timestamp").isNotNull() & F.col("DeviceType").isin("Temperature", "Humidity") & is_finite_reading()
    )
    return r.groupBy("DeviceType", F.hour("Timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("CurrentReading").alias("avg_reading"),
        F.stddev_samp("CurrentReading").alias("stddev_reading"),
    )


def reading_stats_rollup(readings: DataFrame) -> DataFrame:
    """Grouping sets (type, model), (type), (): level 2, 1, 0."""
    agg = readings.rollup("DeviceType", "DeviceModel").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("CurrentReading").isNull()).alias("n_null_reading"),
        F.avg("CurrentReading").alias("avg_reading"),
        F.min("CurrentReading").cast("double").alias("min_reading"),
        F.max("CurrentReading").cast("double").alias("max_reading"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return agg.select(
        level.cast("int").alias("level"),
        "DeviceType",
        "DeviceModel",
        "n_readings",
        "n_null_reading",
        "avg_reading",
        "min_reading",
        "max_reading",
    )


def top_devices_by_messages(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest message keys; a distributed top-k, share against a scalar total."""
    total = messages.select(F.count(F.lit(1))).scalar()
    counts = (
        messages.where(F.col("key").isNotNull())
        .groupBy(F.col("key").cast("string").alias("device_id"))
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )
    top = counts.orderBy(F.col("n_messages").desc(), F.col("device_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_messages").desc(), F.col("device_id").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "device_id",
        "n_messages",
        (F.col("n_messages") / total).alias("share"),
    )


def gateway_traffic_hourly(messages: DataFrame) -> DataFrame:
    gateway = header_value("headers", "source")
    empty = F.col("value").isNull() | (F.length("value") == 0)
    return messages.groupBy(
        F.date_trunc("hour", "broker_time").alias("hour"), "topic", gateway.alias("gateway")
    ).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("payload_bytes"),
        F.count_if(empty).alias("n_empty"),
    )


def error_rate_by_model(enriched: DataFrame) -> DataFrame:
    model = F.when(F.col("in_catalogue"), F.col("DeviceModel")).otherwise(F.lit("unknown"))
    status = normalized_status("Status")
    agg = enriched.groupBy("DeviceType", model.alias("model")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(status == "ERROR").alias("n_errors"),
        F.count_if(status.isNull()).alias("n_unknown_status"),
    )
    return agg.withColumn("error_rate", F.col("n_errors") / F.col("n_readings"))


def _cell(coord: Column, degrees: int) -> Column:
    return (F.floor(coord / degrees) * degrees).cast("int")


def location_grid_metrics(readings_text_location: DataFrame, cell_degrees: int = 10) -> DataFrame:
    lat, lon = location_coordinates("Location")
    r = readings_text_location.select("DeviceId", "DeviceType", "Timestamp", "CurrentReading", lat.alias("lat"), lon.alias("lon"))
    r = r.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("Timestamp").isNotNull())
    return r.groupBy(
        F.to_date("Timestamp").alias("day"),
        _cell(F.col("lat"), cell_degrees).alias("cell_lat"),
        _cell(F.col("lon"), cell_degrees).alias("cell_lon"),
        "DeviceType",
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("DeviceId").alias("n_devices"),
        F.avg("CurrentReading").alias("avg_reading"),
    )


def reading_percentiles_per_type_hour(readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    r = readings.where(F.col("Timestamp").isNotNull() & is_finite_reading())
    q = F.percentile_approx(F.col("CurrentReading").cast("double"), [0.5, 0.95, 0.99], accuracy)
    agg = r.groupBy(F.date_trunc("hour", "Timestamp").alias("hour"), "DeviceType").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("hour", "DeviceType", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def lag_percentiles_per_topic(lagged: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("lag", [0.5, 0.99, 0.999], accuracy)
    agg = lagged.groupBy("topic", F.to_date("broker_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("lag").alias("max_lag")
    )
    return agg.select(
        "topic", "day", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p99", "p999"])], "max_lag"
    )


def group_hourly_metrics(readings_with_group: DataFrame, high_reading: float = 30.0) -> DataFrame:
    return readings_with_group.groupBy(
        F.date_trunc("hour", "Timestamp").alias("hour"), "group_id", "DeviceType"
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct(F.lower("DeviceId")).alias("n_devices"),
        F.avg("CurrentReading").alias("avg_reading"),
        F.count_if(F.col("CurrentReading") > F.lit(high_reading)).alias("n_high"),
    )


def low_battery_by_group(battery_with_group: DataFrame, low: float = 20.0, critical: float = 15.0) -> DataFrame:
    b = F.col("battery_level")
    return battery_with_group.groupBy("group_id").agg(
        F.count(b).alias("n_devices"),
        F.count_if(b < low).alias("n_low"),
        F.count_if(b < critical).alias("n_critical"),
        F.count_if(b <= 0).alias("n_empty"),
        F.avg(b).alias("avg_level"),
    )


def lowest_level_first(col: str) -> list[Column]:
    """Struct fields that make ``max`` prefer the lowest number, then NaN, then NULL."""
    c = F.col(col)
    klass = F.when(c.isNull(), 0).when(F.isnan(c), 1).otherwise(2)
    return [klass.alias("_class"), F.when(klass == 2, -c).alias("_neg")]


def sensor_daily_report(enriched: DataFrame) -> DataFrame:
    """Per device and day; ``enriched`` carries unit (catalogue) and group_id (registry)."""
    r = enriched.where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull())
    clamped = clamped_reading()
    latest = F.max(
        F.struct(
            F.col("Timestamp").alias("t"),
            *lowest_level_first("BatteryLevel"),
            F.col("BatteryLevel").alias("b"),
            F.col("unit").alias("u"),
        )
    )
    agg = r.groupBy("DeviceId", F.to_date("Timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min(clamped).cast("double").alias("min_reading"),
        F.max(clamped).cast("double").alias("max_reading"),
        F.avg(clamped).alias("avg_reading"),
        F.count_if(normalized_status("Status") == "ERROR").alias("n_errors"),
        latest.alias("_l"),
        F.max("group_id").alias("group_id"),
    )
    return agg.select(
        "DeviceId",
        "day",
        "n_readings",
        "min_reading",
        "max_reading",
        "avg_reading",
        "n_errors",
        F.col("_l.b").alias("last_battery"),
        F.col("_l.u").alias("unit"),
        "group_id",
    )


def gateway_health_hourly(messages: DataFrame, late_after_seconds: float = 600.0) -> DataFrame:
    """Per gateway and broker hour: traffic, unparseable payloads and late readings.

    A gateway that forwards many broken or stale messages stands out by its
    shares; the payload is parsed for its Timestamp only.
    """
    text = payload_text("value")
    rows = messages.select(
        F.date_trunc("hour", "broker_time").alias("hour"),
        header_value("headers", "source").alias("gateway"),
        F.json_object_keys(F.regexp_replace(text, NON_NUMERIC_VALUE, ":null$1")).isNull().alias("unparseable"),
        parse_payload("value", fields=["Timestamp"])["Timestamp"].alias("ts"),
        "broker_time",
    )
    lag = (F.unix_micros("broker_time") - F.unix_micros("ts")) / F.lit(1e6)
    agg = rows.groupBy("hour", "gateway").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("unparseable").alias("n_unparseable"),
        F.count_if(lag > F.lit(late_after_seconds)).alias("n_late"),
        F.avg(lag).alias("avg_lag"),
    )
    return agg.withColumn("unparseable_share", F.col("n_unparseable") / F.col("n_messages")).withColumn(
        "late_share", F.col("n_late") / F.col("n_messages")
    )


# Time origin for battery regressions, so squared hours stay small in doubles.
BATTERY_EPOCH = "2024-01-01 00:00:00"


def battery_drain_rate(readings: DataFrame) -> DataFrame:
    """Per device: least-squares battery slope in percent per hour, and battery used per reading.

    Only sums of products are aggregated, so the busiest device reduces
    map-side like any other.  ``drain_per_reading`` spreads the fitted drop
    over the device's reading intervals, to compare with the nominal cost.
    """
    valid = readings.where(
        F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull() & F.col("BatteryLevel").isNotNull() & ~F.isnan("BatteryLevel")
    )
    t = (F.unix_micros("Timestamp") - F.unix_micros(F.to_timestamp(F.lit(BATTERY_EPOCH)))) / F.lit(3.6e9)
    x = valid.select("DeviceId", t.alias("t"), F.col("BatteryLevel").cast("double").alias("b"))
    s = x.groupBy("DeviceId").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("t").alias("st"),
        F.sum("b").alias("sb"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("b")).alias("stb"),
        F.min("t").alias("t0"),
        F.max("t").alias("t1"),
    )
    n = F.col("n_readings").cast("double")
    denom = n * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when((F.col("n_readings") >= 2) & (denom > 0), (n * F.col("stb") - F.col("st") * F.col("sb")) / denom)
    per_reading = F.when(F.col("n_readings") >= 2, -slope * (F.col("t1") - F.col("t0")) / (n - 1))
    return s.select(
        "DeviceId",
        "n_readings",
        slope.alias("slope_per_hour"),
        per_reading.alias("drain_per_reading"),
    )
