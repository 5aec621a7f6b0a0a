"""Builders for small message and reading tables used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schema import MESSAGE_SCHEMA, READING_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def messages(spark: SparkSession, payloads: list, topic: str = "temperature", start: str = "2024-01-01T00:00:00", keys=None) -> DataFrame:
    """Envelope rows around payloads (dicts are JSON-encoded, str/bytes/None used as is)."""
    t0 = ts(start)
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            value = json.dumps(p).encode()
        elif isinstance(p, str):
            value = p.encode()
        else:
            value = p
        key = keys[i] if keys else (p.get("DeviceId").encode() if isinstance(p, dict) and isinstance(p.get("DeviceId"), str) else None)
        rows.append((topic, 0, i, t0 + dt.timedelta(seconds=i), key, value, None))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def readings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Typed readings: (DeviceId, DeviceModel, DeviceType, Status, CurrentReading, BatteryLevel, Location, Timestamp)."""
    return spark.createDataFrame(rows, READING_SCHEMA)


def reading(device="d1", dtype="Temperature", status="ON", value=20.0, battery=50.0, when="2024-01-01T12:00:30", model="THERMISTOR"):
    return (device, model, dtype, status, value, battery, None, ts(when) if isinstance(when, str) else when)


def bag(rows) -> "Counter":
    """Rows as a multiset; NaN compares equal to NaN."""
    from collections import Counter
    import math

    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)
