"""Schemas of the reading, the message envelope and the output tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The reading as devices declare it.  Location is declared FLOAT although
# devices send it as "(lat, lon)" text, so in the declared schema it is NULL;
# ``functions.readings.location_coordinates`` recovers it from the text.
READING_FIELDS: list[tuple[str, T.DataType]] = [
    ("DeviceId", T.StringType()),
    ("DeviceModel", T.StringType()),
    ("DeviceType", T.StringType()),
    ("Status", T.StringType()),
    ("CurrentReading", T.FloatType()),
    ("BatteryLevel", T.FloatType()),
    ("Location", T.FloatType()),
    ("Timestamp", T.TimestampType()),
]
READING_COLUMNS = [name for name, _ in READING_FIELDS]
READING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in READING_FIELDS])

# Same reading, with Location kept as the text the device sent.
READING_TEXT_LOCATION_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType() if n == "Location" else t, True) for n, t in READING_FIELDS]
)

# Message envelope as landed from the broker.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("broker_time", T.TimestampType(), False),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]
                )
            ),
            True,
        ),
    ]
)

WINDOW_KEY = ["window_start", "window_end"]

# Measures of each metric table, in table order.
WINDOWED_METRICS = [
    "avg_reading",
    "max_reading",
    "min_reading",
    "stddev_reading",
    "avg_battery",
    "number_of_readings",
]
DEVICE_HEALTH = ["avg_battery", "error_count", "low_battery_count"]
ALERT_METRICS = ["high_temp_alerts", "critical_battery_alerts", "error_alerts"]
FUSED_METRICS = WINDOWED_METRICS + ["error_count", "low_battery_count"] + ALERT_METRICS

METRIC_TABLES: dict[str, list[str]] = {
    "windowed_metrics": WINDOWED_METRICS,
    "device_health": DEVICE_HEALTH,
    "alert_metrics": ALERT_METRICS,
}


def metric_table_schema(table: str, group_key: str = "DeviceType") -> T.StructType:
    """Schema of an (empty) metric table, used to create or reset it."""
    fields = [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField(group_key, T.StringType()),
    ]
    for m in METRIC_TABLES[table]:
        is_count = m.endswith("_count") or m.endswith("_alerts") or m == "number_of_readings"
        fields.append(T.StructField(m, T.LongType() if is_count else T.DoubleType()))
    return T.StructType(fields)
