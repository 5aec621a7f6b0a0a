"""Incidents, landed offsets, payload fields and daily uptime on small built rows, also where runs cross slices."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import bag, messages, reading, readings, ts
from sensorlake.operators.incidents import alert_incidents
from sensorlake.operators.messages import parse_readings
from sensorlake.operators.offsets import offset_audit, offset_gaps
from sensorlake.operators.payloads import payload_fields
from sensorlake.sources.topics import folder_stream
from sensorlake.streaming import job as J
from sensorlake.streaming.uptime import read_device_uptime, start_device_uptime
from test_streaming import land


def naive(when):
    return when.replace(tzinfo=None)


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10**9])
def test_incidents_match_a_walk_through_each_device(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    start, rows = ts("2024-01-01T00:00:00"), []
    for device in ("a", "b", "c"):
        hot = False
        for k in range(150):
            hot ^= rng.random() < 0.2
            value = rng.choice([None, float("nan"), 31.0, 45.5]) if hot else rng.choice([20.0, 30.0])
            rows.append(reading(device, value=value, battery=80.0, when=start + dt.timedelta(seconds=37 * k)))
            if k % 9 == 0:
                rows.append(reading(device, value=33.0, battery=80.0, when=start + dt.timedelta(seconds=37 * k)))
    rows += [reading(None, value=99.0), reading("a", value=99.0, when=None), reading("d", status="ERROR", battery=3.0), reading("d", status="ERROR", battery=2.0)]
    times = defaultdict(lambda: defaultdict(list))
    for device, _, _, _, value, _, _, when in rows:
        if device in ("a", "b", "c") and when and value is not None:
            times[device][when].append(value)
    expected = []
    for device, by_time in times.items():
        run = None
        for when in sorted(by_time):
            broken = [v for v in by_time[when] if not v <= 30]
            if broken and run is None:
                run = [device, naive(when), None, None, 0, []]
            if broken:
                run[2], run[4] = naive(when), run[4] + len(broken)
                run[5] += broken
            elif run:
                expected.append((*run[:3], naive(when), run[4], run[5]))
                run = None
        if run:
            expected.append((*run[:5], run[5]))
    worst = lambda values: float("nan") if any(v != v for v in values) else max(values)
    found = alert_incidents(readings(spark, rows), slice_seconds=slice_seconds)
    high = found.where("alert_type = 'high_reading'").drop("alert_type").collect()
    assert bag(high) == bag([(*e[:5], worst(e[5])) for e in expected]) and len(high) > 20
    noon = dt.datetime(2024, 1, 1, 12, 0, 30)
    others = found.where("alert_type != 'high_reading'").collect()
    assert bag(others) == bag([("d", "critical_battery", noon, noon, None, 2, 2.0), ("d", "error_status", noon, noon, None, 2, None)])
    assert alert_incidents(readings(spark, [])).collect() == []


@pytest.mark.parametrize("block", [3, 100_000])
def test_gaps_within_and_between_blocks(spark, block):
    landed = {("t", 0): [0, 1, 1, 2, 7, 8, 20, 21, 21, 21], ("t", 1): [5], ("h", 0): [3, 4, 5, 9]}
    rows = spark.createDataFrame([(*key, o) for key, offsets in landed.items() for o in offsets], "topic string, partition int, offset long")
    gaps = offset_gaps(rows, block)
    assert bag(gaps.collect()) == bag([("t", 0, 3, 6), ("t", 0, 9, 19), ("h", 0, 6, 8)])
    assert bag(offset_audit(rows, gaps).collect()) == bag(
        [("t", 0, 0, 21, 10, 7, 15, 3, 2, 11), ("t", 1, 5, 5, 1, 1, 0, 0, 0, 0), ("h", 0, 3, 9, 4, 4, 3, 0, 1, 3)]
    )


def test_fields_as_sent(spark):
    sent = [
        '{"DeviceId": "a", "CurrentReading": NaN, "Note": [NaN, 1], " x ": {"deep": 1}}',
        '{"DeviceId": "b", "DeviceId": "c", "DeviceId": 7, "CurrentReading": "21"}',
        '{"DeviceId": "a", "CurrentReading": 1.5, "Timestamp": null}', '{"cut": ', "[1]", None, '{"Unit": true} more',
    ]
    found = {(r.field, r.json_type): (r.n_messages, r.n_devices, r.declared, r.type_fits) for r in payload_fields(messages(spark, sent)).collect()}
    assert found == {
        ("DeviceId", "string"): (3, 1, True, True), ("DeviceId", "number"): (1, 0, True, False),
        ("CurrentReading", "number"): (2, 1, True, True), ("CurrentReading", "string"): (1, 0, True, False),
        ("Note", "array"): (1, 1, False, None), (" x ", "object"): (1, 1, False, None), ("Timestamp", "null"): (1, 1, True, True),
    }


def expected_uptime(landed, gap=1800):
    times = defaultdict(set)
    for r in parse_readings(landed).collect():
        if r.DeviceId and r.Timestamp:
            times[r.DeviceId].add(r.Timestamp)
    rows = {}
    for device, seen in times.items():
        sessions = []
        for at in sorted(seen):
            if sessions and (at - sessions[-1][1]).total_seconds() <= gap:
                sessions[-1][1] = at
            else:
                sessions.append([at, at])
        per_day = defaultdict(list)
        for first, last in sessions:
            end, at = last + dt.timedelta(seconds=gap), first
            while at < end:
                midnight = dt.datetime.combine(at.date() + dt.timedelta(days=1), dt.time())
                per_day[at.date()].append((min(end, midnight) - at).total_seconds())
                at = midnight
        for k in range((max(per_day) - min(per_day)).days + 1):
            day = min(per_day) + dt.timedelta(days=k)
            rows[device, day] = (pytest.approx(sum(per_day[day])), pytest.approx(sum(per_day[day]) / 86_400), len(per_day[day]))
    return rows


def test_late_readings_correct_reported_days(spark, scratch):
    at = lambda when, device="a": {"DeviceId": device, "Timestamp": when}
    batches = [
        [at("2024-01-01T10:00:00"), at("2024-01-01T10:45:00.5"), at("2024-01-01T23:50:00"), at("2024-01-04T08:00:00", "b")],
        [at("2024-01-03T12:00:00"), at("2024-01-01T08:00:00", "b")],
        # Late: joins two sessions, repeats one reading, stands exactly one gap after another.
        [at("2024-01-01T10:20:00"), at("2024-01-01T10:00:00"), at("2024-01-01T11:15:00.5"), at(None), at("2024-01-02T00:10:00"), "{broken"],
    ]
    layout, now = J.JobLayout(f"{scratch}/out"), J.Trigger.available_now()
    land(spark, f"{scratch}/in", batches[:2])
    J.wait_all([start_device_uptime(folder_stream(spark, f"{scratch}/in", max_files_per_trigger=1), layout, now)])
    found = lambda: {(r.DeviceId, r.day): (r.uptime_seconds, r.uptime_share, r.n_sessions) for r in read_device_uptime(spark, layout).collect()}
    reported = found()
    assert reported == expected_uptime(spark.read.parquet(f"{scratch}/in")) and reported["a", dt.date(2024, 1, 1)][2] == 3
    land(spark, f"{scratch}/in", batches[2:], start_offset=6)
    J.wait_all([start_device_uptime(folder_stream(spark, f"{scratch}/in", max_files_per_trigger=1), layout, now)])
    corrected = found()
    assert corrected == expected_uptime(spark.read.parquet(f"{scratch}/in")) and corrected["a", dt.date(2024, 1, 1)][2] == 2
    assert corrected["a", dt.date(2024, 1, 2)][0] > reported["a", dt.date(2024, 1, 2)][0]
