"""Window metrics against their definitions, and on boundary cases."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from helpers import bag, reading, readings, ts
from sensorlake.operators import windows
from sensorlake.settings import HOURLY


# Values around every threshold, a tie, missing fields, and times on both sides of a window edge.
MIXED = [
    ("Temperature", "ERROR", 31.5, 14.0, "2024-05-06T07:03:59"),
    ("Temperature", "ON", -4.0, None, "2024-05-06T07:04:00"),
    ("Temperature", "ON", -4.0, 19.0, "2024-05-06T07:04:00"),
    ("Temperature", None, None, 60.0, "2024-05-06T07:08:59"),
    ("Humidity", "error", 44.0, 20.0, "2024-05-06T07:06:30"),
]


@pytest.fixture()
def mixed_rows(spark):
    return readings(spark, [reading(dtype=t, status=s, value=v, battery=b, when=w) for t, s, v, b, w in MIXED])


def by_key(df):
    return {(r["window_start"].replace(tzinfo=None), r["DeviceType"]): r for r in df.collect()}


def test_every_measure_in_every_window(mixed_rows):
    """Expected values follow from the definitions, window by window."""
    out = by_key(windows.fused_metrics(mixed_rows))
    expected = {}
    for minute in range(-5, 15):
        start = (ts("2024-05-06T07:00:00") + dt.timedelta(minutes=minute)).replace(tzinfo=None)
        for kind in ("Temperature", "Humidity"):
            inside = [r for r in MIXED if r[0] == kind and start <= dt.datetime.fromisoformat(r[4]) < start + dt.timedelta(minutes=5)]
            if inside:
                expected[start, kind] = inside
    assert out.keys() == expected.keys()
    for key, inside in expected.items():
        r = out[key]
        values, levels = [x[2] for x in inside if x[2] is not None], [x[3] for x in inside if x[3] is not None]
        errors = sum(x[1] == "ERROR" for x in inside)
        assert r["avg_reading"] == (pytest.approx(statistics.mean(values)) if values else None)
        assert (r["max_reading"], r["min_reading"]) == (max(values, default=None), min(values, default=None))
        assert r["stddev_reading"] == (pytest.approx(statistics.stdev(values)) if len(values) > 1 else None)
        assert r["avg_battery"] == (pytest.approx(statistics.mean(levels)) if levels else None)
        assert (r["number_of_readings"], r["error_count"], r["error_alerts"]) == (len(inside), errors, errors)
        assert r["low_battery_count"] == sum(b < 20 for b in levels) and r["critical_battery_alerts"] == sum(b < 15 for b in levels)
        assert r["high_temp_alerts"] == sum(v > 30 for v in values)


def test_separate_tables_equal_fused(mixed_rows):
    fused = windows.fused_metrics(mixed_rows)
    parts = windows.split_fused(fused)
    assert bag(parts["windowed_metrics"].collect()) == bag(windows.windowed_metrics(mixed_rows).collect())
    assert bag(parts["device_health"].collect()) == bag(windows.device_health(mixed_rows).collect())
    assert bag(parts["alert_metrics"].collect()) == bag(windows.alert_metrics(mixed_rows).collect())


@pytest.mark.parametrize(
    "value,battery,status,expected",
    [
        (30.0, 20.0, "ERROR", (0, 0, 0, 1)),
        (30.5, 19.5, "error", (1, 1, 0, 0)),
        (float("nan"), 15.0, "StatusType.ERROR", (1, 1, 0, 0)),
        (None, 14.5, None, (0, 1, 1, 0)),
        (10.0, float("nan"), "ERROR", (0, 0, 0, 1)),
    ],
)
def test_threshold_boundaries(spark, value, battery, status, expected):
    df = readings(spark, [reading(value=value, battery=battery, status=status)])
    r = windows.fused_metrics(df).where(F.col("window_start") == ts("2024-01-01T12:00:00")).first()
    assert (r["high_temp_alerts"], r["low_battery_count"], r["critical_battery_alerts"], r["error_count"]) == expected


def test_nan_is_largest(spark):
    df = readings(spark, [reading(value=float("nan")), reading(value=5.0), reading(value=None)])
    r = windows.windowed_metrics(df).first()
    assert math.isnan(r["max_reading"]) and math.isnan(r["avg_reading"]) and math.isnan(r["stddev_reading"])
    assert r["min_reading"] == 5.0 and r["number_of_readings"] == 3


def test_window_edges_and_null_time(spark):
    df = readings(
        spark,
        [
            reading(when="2024-01-01T00:04:59.999999"),
            reading(when="2024-01-01T00:05:00"),
            reading(when=None),
            reading(dtype=None, when="2024-01-01T00:05:00"),
            reading(dtype="Pressure", when="2024-01-01T00:05:00"),
        ],
    )
    out = by_key(windows.windowed_metrics(df))
    first = out[(ts("2024-01-01T00:00:00").replace(tzinfo=None), "Temperature")]
    assert first["number_of_readings"] == 1
    assert sum(r["number_of_readings"] for r in out.values()) == 5 * 4
    assert (ts("2024-01-01T00:05:00").replace(tzinfo=None), None) in out
    assert (ts("2024-01-01T00:05:00").replace(tzinfo=None), "Pressure") in out


def test_tumbling_hourly(spark):
    df = readings(spark, [reading(when="2024-01-01T00:59:59"), reading(when="2024-01-01T01:00:00")])
    out = windows.windowed_metrics(df, spec=HOURLY).collect()
    assert sorted(r["number_of_readings"] for r in out) == [1, 1]
