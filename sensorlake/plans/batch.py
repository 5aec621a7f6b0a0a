"""Batch jobs over a folder of landed tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds one Parquet table per name (``sensor_messages.parquet`` ...).
They compose the operators in :mod:`sensorlake.operators` and leave the
physical plan to Catalyst.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import devices, incidents, logs, messages, payloads, registry, reports, windows
from ..operators.quantiles import exact_median
from ..schema import READING_COLUMNS
from ..settings import HOURLY
from ..sources import tables


# Reading fields each family of queries parses (narrower parses skip unused conversions).
METRIC_FIELDS = ["DeviceType", "Status", "CurrentReading", "BatteryLevel", "Timestamp"]
DEVICE_FIELDS = ["DeviceId", "DeviceType", "Timestamp", "CurrentReading"]


def _readings(
    spark: SparkSession,
    root: str,
    keep: list[str] | None = None,
    location_as_text: bool = False,
    fields: list[str] | None = None,
) -> DataFrame:
    source = tables.message_values(spark, root, keep)
    return messages.parse_readings(source, keep=keep, location_as_text=location_as_text, fields=fields)


def _messages(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return tables.messages(spark, root).select(*columns)


ENVELOPE_COLUMNS = ["topic", "partition", "offset", "broker_time", "key", "value"]


# ---- messages -------------------------------------------------------------


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded and parsed into the eight declared reading columns; bad payloads give NULL rows, never dropped rows."""
    return _readings(spark, root)


def normalize_status(spark: SparkSession, root: str) -> DataFrame:
    """Raw status text next to its normalised name (ON, OFF, MAINTENANCE, ERROR or NULL)."""
    return messages.status_view(_messages(spark, root, ["value"]))


def recover_location(spark: SparkSession, root: str) -> DataFrame:
    """Latitude and longitude decoded from the location text each message carries, NULL when missing or out of range."""
    return messages.location_view(_messages(spark, root, ["value"]))


def clamp_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings clamped to their type's physical range, with a flag on the readings that changed."""
    return messages.clamp_view(_readings(spark, root, fields=DEVICE_FIELDS))


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per set of redelivered or re-sent copies (byte-equal key and value), the earliest delivered, with the copy count."""
    return messages.dedupe_messages(_messages(spark, root, ENVELOPE_COLUMNS))


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that fail validation, each with the first failed check, so they can be inspected or replayed."""
    _, quarantine = messages.split_valid_and_quarantine(_messages(spark, root, ENVELOPE_COLUMNS))
    return quarantine


def valid_readings(spark: SparkSession, root: str) -> DataFrame:
    """Parsed readings that pass every validation check (the complement of the quarantine)."""
    valid, _ = messages.split_valid_and_quarantine(_messages(spark, root, ENVELOPE_COLUMNS))
    return valid


def message_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose broker key and payload device id disagree or are missing."""
    return messages.key_mismatches(_messages(spark, root, ["topic", "partition", "offset", "key", "value"]))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Messages arriving more than the watermark delay behind the event time already seen: what a streaming window would drop."""
    return messages.late_arrivals(_messages(spark, root, ["topic", "partition", "offset", "broker_time", "value"]))


def event_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Delivery delay between event time and broker time, per topic and broker hour."""
    return messages.event_lag_stats(_messages(spark, root, ["topic", "broker_time", "value"]))


def lag_percentiles_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and tail delivery delay per topic and day (bounded rank error), with exact counts and maxima."""
    return reports.lag_percentiles_per_topic(messages.with_lag(_messages(spark, root, ["topic", "broker_time", "value"])))


def top_devices_by_messages(spark: SparkSession, root: str) -> DataFrame:
    """The busiest message keys and their share of all traffic (a distributed top-k)."""
    return reports.top_devices_by_messages(tables.messages(spark, root))


def gateway_traffic_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Messages and payload bytes per gateway (message header) and hour."""
    return reports.gateway_traffic_hourly(tables.messages(spark, root))


# ---- window metrics ---------------------------------------------------------


def windowed_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Reading statistics per device type in 5-minute windows sliding by 1 minute."""
    return windows.windowed_metrics(_readings(spark, root, fields=METRIC_FIELDS))


def device_health(spark: SparkSession, root: str) -> DataFrame:
    """Mean battery, error readings and low-battery readings per device type and sliding window."""
    return windows.device_health(_readings(spark, root, fields=METRIC_FIELDS))


def alert_metrics(spark: SparkSession, root: str) -> DataFrame:
    """High-reading, critical-battery and error alert counts per device type and sliding window."""
    return windows.alert_metrics(_readings(spark, root, fields=METRIC_FIELDS))


def fused_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All twelve measures of the three metric tables from one scan and one shuffle."""
    return windows.fused_metrics(_readings(spark, root, fields=METRIC_FIELDS))


def tumbling_hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Reading statistics per device type in non-overlapping hours."""
    return windows.windowed_metrics(_readings(spark, root, fields=METRIC_FIELDS), spec=HOURLY)


def device_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Reading statistics per individual device in sliding windows."""
    return windows.windowed_metrics(_readings(spark, root, fields=["DeviceId"] + METRIC_FIELDS), keys=("DeviceId",))


def distinct_devices_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reporting devices per device type and sliding window."""
    return windows.distinct_devices(_readings(spark, root, fields=["DeviceId", "DeviceType", "Timestamp"]))


def approx_distinct_devices_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reporting devices per window estimated with HyperLogLog++ sketches (about 1% error)."""
    return windows.distinct_devices(_readings(spark, root, fields=["DeviceId", "DeviceType", "Timestamp"]), approximate=True)


def clean_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Window statistics over cleaned readings: copies removed, status normalised, readings clamped, known types only."""
    source = _messages(spark, root, ["topic", "partition", "offset", "key", "value"])
    return windows.clean_window_metrics(messages.distinct_payload_readings(source, fields=METRIC_FIELDS))


def metric_invariants_check(spark: SparkSession, root: str) -> DataFrame:
    """Cross-check the three metric tables, computed separately, against each other."""
    readings = _readings(spark, root, fields=METRIC_FIELDS)
    wm = windows.windowed_metrics(readings)
    dh = windows.device_health(readings)
    am = windows.alert_metrics(readings)
    key = ["window_start", "DeviceType"]

    def keyed(df: DataFrame, tag: str, cols: list[str]) -> DataFrame:
        return df.select(
            "window_start", F.col("DeviceType").alias("_dt"), *[F.col(c).alias(f"{tag}_{c}") for c in cols], F.lit(True).alias(f"{tag}_present")
        )

    a = keyed(wm, "w", ["avg_battery", "number_of_readings"])
    b = keyed(dh, "h", ["avg_battery", "error_count", "low_battery_count"])
    c = keyed(am, "a", ["critical_battery_alerts", "error_alerts"])
    on_ab = (a["window_start"] == b["window_start"]) & a["_dt"].eqNullSafe(b["_dt"])
    ab = a.join(b, on_ab, "full_outer").select(
        F.coalesce(a["window_start"], b["window_start"]).alias("window_start"),
        F.coalesce(a["_dt"], b["_dt"]).alias("_dt"),
        *[x for x in a.columns + b.columns if x not in ("window_start", "_dt")],
    )
    on_abc = (ab["window_start"] == c["window_start"]) & ab["_dt"].eqNullSafe(c["_dt"])
    full = ab.join(c, on_abc, "full_outer").select(
        *[x for x in ab.columns if x not in ("window_start", "_dt")],
        *[x for x in c.columns if x not in ("window_start", "_dt")],
    )
    all_present = F.coalesce(F.col("w_present") & F.col("h_present") & F.col("a_present"), F.lit(False))
    same_battery = F.col("w_avg_battery").eqNullSafe(F.col("h_avg_battery"))
    n_ts = readings.where(F.col("Timestamp").isNotNull()).select(F.count(F.lit(1))).scalar()
    summary = full.agg(
        F.count_if(~all_present).alias("same_keys"),
        F.count_if(all_present & ~same_battery).alias("battery_equal"),
        F.count_if(all_present & ~F.col("h_error_count").eqNullSafe(F.col("a_error_alerts"))).alias("errors_equal"),
        F.count_if(all_present & (F.col("a_critical_battery_alerts") > F.col("h_low_battery_count"))).alias("critical_le_low"),
        F.when(F.coalesce(F.sum("w_number_of_readings"), F.lit(0)) == F.lit(5) * n_ts, 0).otherwise(1).alias("count_sum"),
    )
    checks = ["same_keys", "battery_equal", "errors_equal", "critical_le_low", "count_sum"]
    stacked = summary.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("violations")) for c in checks])).alias("_c")
    )
    return stacked.select("_c.check_name", "_c.violations", (F.col("_c.violations") == 0).alias("passed"))


# ---- reports ------------------------------------------------------------------


def daily_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily readings, active devices, reading range and errors per device type."""
    return reports.daily_type_summary(_readings(spark, root, fields=["DeviceId", "DeviceType", "Status", "CurrentReading", "Timestamp"]))


def hourly_reading_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean reading by hour of day per device type: the daily cycle across the fleet."""
    return reports.hourly_reading_profile(_readings(spark, root, fields=["DeviceType", "CurrentReading", "Timestamp"]))


def reading_stats_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Reading statistics per type and model with per-type subtotals and a grand total."""
    return reports.reading_stats_rollup(_readings(spark, root, fields=["DeviceType", "DeviceModel", "CurrentReading"]))


def reading_percentiles_per_type_hour(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of readings per device type and hour."""
    return reports.reading_percentiles_per_type_hour(_readings(spark, root, fields=["DeviceType", "CurrentReading", "Timestamp"]))


def location_grid_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily reading statistics per 10-degree cell of the coordinates recovered from messages."""
    return reports.location_grid_metrics(_readings(spark, root, location_as_text=True, fields=DEVICE_FIELDS + ["Location"]))


def enrich_with_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its unit from the device catalogue; readings of unknown models are kept."""
    enriched = devices.enrich_with_catalogue(_readings(spark, root, fields=DEVICE_FIELDS + ["DeviceModel"]), tables.catalogue(spark, root))
    return enriched.select("DeviceId", "DeviceType", "DeviceModel", "Timestamp", "CurrentReading", "unit", "in_catalogue")


def error_rate_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Share of error readings per device type and catalogue model."""
    readings = _readings(spark, root, fields=["DeviceType", "DeviceModel", "Status"])
    return reports.error_rate_by_model(devices.enrich_with_catalogue(readings, tables.catalogue(spark, root)))


# ---- devices --------------------------------------------------------------------


def seasonal_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the daily and annual cycles of the signal model removed."""
    return devices.seasonal_adjust(_readings(spark, root, fields=DEVICE_FIELDS))


def reading_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings far (k noise deviations) from their device's median seasonally adjusted value."""
    return devices.reading_anomalies(_readings(spark, root, fields=DEVICE_FIELDS))


def battery_depletion(spark: SparkSession, root: str) -> DataFrame:
    """Per device: latest battery level, whether it is empty, and how many readings it can still send."""
    return devices.battery_depletion(_readings(spark, root, fields=["DeviceId", "Timestamp", "BatteryLevel"]))


def device_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Per device: the latest reading, battery, normalised status and reading count."""
    return devices.device_latest_state(
        _readings(spark, root, keep=["broker_time", "partition", "offset"], fields=["DeviceId", "Timestamp", "CurrentReading", "BatteryLevel", "Status"])
    )


def fit_signal_model(spark: SparkSession, root: str) -> DataFrame:
    """Per device least-squares fit of base level and daily cycle to its archived readings."""
    return devices.fit_daily_cycle(tables.archive(spark, root))


def sensor_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each device's typical level in the messages has moved from its archive level, and its last maintenance."""
    current = registry.current_devices(tables.registry(spark, root))
    return devices.sensor_drift(tables.archive(spark, root), _readings(spark, root, fields=DEVICE_FIELDS), current)


def dedupe_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows stored twice by retried writes collapsed to one, with the copy count."""
    return tables.archive(spark, root).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# ---- registry ---------------------------------------------------------------------


def device_registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Every registry version with the period in which it was current."""
    return registry.history(tables.registry(spark, root))


def readings_with_registry_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the registry version current at its event time (an as-of join)."""
    readings = _readings(spark, root, fields=DEVICE_FIELDS).where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull())
    hist = registry.history(tables.registry(spark, root))
    out = registry.attach_as_of(readings.select("DeviceId", "Timestamp", "CurrentReading"), hist)
    return out.select(
        "DeviceId", "Timestamp", "CurrentReading", "matched", "group_id",
        F.col("registry_status").alias("status"), "latitude", "longitude",
    )


def unregistered_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices that send messages but have no registry record."""
    return registry.unregistered_devices(_readings(spark, root, fields=["DeviceId", "Timestamp"]), tables.registry(spark, root))


def silent_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices registered as switched on that sent no timestamped message, with their last archived reading."""
    return registry.silent_devices(_readings(spark, root, fields=["DeviceId", "Timestamp"]), tables.registry(spark, root), tables.archive(spark, root))


def low_battery_devices_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Devices with low, critical or empty batteries per registry group."""
    battery = devices.battery_depletion(_readings(spark, root, fields=["DeviceId", "Timestamp", "BatteryLevel"]))
    current = registry.current_devices(tables.registry(spark, root))
    return reports.low_battery_by_group(registry.with_current_group(battery, current))


def group_hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly reading statistics per registry group and device type."""
    readings = _readings(spark, root, fields=DEVICE_FIELDS).where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull())
    current = registry.current_devices(tables.registry(spark, root))
    return reports.group_hourly_metrics(registry.with_current_group(readings, current))


def sensor_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily report per device: clamped reading range, errors, last battery, unit and registry group."""
    fields = ["DeviceId", "DeviceModel", "DeviceType", "Status", "CurrentReading", "BatteryLevel", "Timestamp"]
    readings = _readings(spark, root, fields=fields).where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull())
    enriched = devices.enrich_with_catalogue(readings, tables.catalogue(spark, root))
    current = registry.current_devices(tables.registry(spark, root))
    return reports.sensor_daily_report(registry.with_current_group(enriched, current))


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Threshold breaches as incidents per device: when each began and cleared, and how bad it got."""
    return incidents.alert_incidents(_readings(spark, root, fields=["DeviceId", "Status", "CurrentReading", "BatteryLevel", "Timestamp"]))


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields that devices really send, with type, frequency and first and last sighting, against the declared schema."""
    return payloads.payload_fields(_messages(spark, root, ["topic", "broker_time", "value"]))


# ---- device logs and the anomaly rule -----------------------------------------------


def parse_sensor_log(spark: SparkSession, root: str) -> DataFrame:
    """Device log entries parsed into device, time, level and, for spike warnings, the injected change."""
    return logs.parse_sensor_log(tables.sensor_log(spark, root))


def anomaly_rule_quality(spark: SparkSession, root: str, k: float = 4.0) -> DataFrame:
    """Precision and recall of the median-and-deviation rule against logged spikes."""
    adj = devices.adjusted_for_baseline(tables.archive(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    scored = devices.score_against_baseline(adj, devices.device_baseline(adj), k)
    labels = logs.spike_labels(logs.parse_sensor_log(tables.sensor_log(spark, root)))
    rows = logs.label_readings(scored, labels)
    flagged = F.col("is_anomaly")
    agg = rows.groupBy("DeviceType").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(flagged).alias("n_flagged"),
        F.count_if(F.col("is_labelled")).alias("n_labelled"),
        F.count_if(flagged & F.col("is_labelled")).alias("n_both"),
    )
    return agg.select(
        "*",
        F.try_divide(F.col("n_both").cast("double"), F.col("n_flagged")).alias("precision"),
        F.try_divide(F.col("n_both").cast("double"), F.col("n_labelled")).alias("recall"),
    )


def device_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Per-device median adjusted reading of the archive (the streaming anomaly baseline)."""
    archive = tables.archive(spark, root).where(F.col("DeviceType").isin("Temperature", "Humidity"))
    adj = devices.adjusted_for_baseline(archive.where(F.col("Timestamp").isNotNull()))
    return exact_median(adj, ["DeviceId"], "adjusted").select("DeviceId", F.col("median").alias("baseline"))


def gateway_health_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway and hour: traffic with unparseable payloads and late readings, to locate faulty gateways."""
    return reports.gateway_health_hourly(_messages(spark, root, ["broker_time", "headers", "value"]))


def battery_drain_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per device battery slope per hour and battery used per reading, to compare with the nominal cost."""
    return reports.battery_drain_rate(_readings(spark, root, fields=["DeviceId", "Timestamp", "BatteryLevel"]))
