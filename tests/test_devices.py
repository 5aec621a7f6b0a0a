"""Per-device operators against brute-force results on small made-up data."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import reading, readings, ts
from sensorlake.operators import devices, registry
from sensorlake.operators.quantiles import exact_median
from sensorlake.operators.reports import reading_percentiles_per_type_hour
from sensorlake.operators.windows import distinct_devices


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_exact_median_matches_numpy(spark, accuracy):
    rng = random.Random(7)
    # One hot key with many values (more than the bracket holds), small keys, ties and a constant key.
    rows = [("hot", rng.gauss(0, 1)) for _ in range(5001)]
    rows += [("even", v) for v in [1.0, 2.0, 3.0, 10.0]]
    rows += [("ties", v) for v in [5.0] * 7 + [6.0] * 3]
    rows += [("same", 2.5)] * 50
    rows += [("one", -1.0)]
    rows += [("halves", v) for v in [1.0, 2.0] * 3000]
    rows += [("infinite", v) for v in [float("inf"), *map(float, range(400))]]
    rows += [("outlier", v) for v in [1e38, *map(float, range(401))]]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in exact_median(df, ["k"], "v", accuracy=accuracy).collect()}
    for key in {k for k, _ in rows}:
        assert got[key] == pytest.approx(float(np.median([v for k, v in rows if k == key])), abs=0, rel=1e-12)


def test_battery_depletion_latest_and_ties(spark):
    df = readings(
        spark,
        [
            reading("a", battery=40.0, when="2024-01-01T00:00:00"),
            reading("a", battery=30.0, when="2024-01-01T01:00:00"),
            reading("a", battery=35.0, when="2024-01-01T01:00:00"),
            reading("b", battery=0.0, when="2024-01-01T01:00:00"),
            reading("c", battery=0.75, when="2024-01-01T01:00:00"),
            reading("c", battery=float("nan"), when="2024-01-01T02:00:00"),
        ],
    )
    got = {r["DeviceId"]: (r["battery_level"], r["is_empty"], r["readings_left"]) for r in devices.battery_depletion(df).collect()}
    assert got == {"a": (30.0, False, 60), "b": (0.0, True, 0), "c": (0.75, False, 2)}


def test_fit_daily_cycle_matches_lstsq(spark):
    rng = random.Random(3)
    rows, device = [], []
    start = ts("2024-02-11T00:00:00")
    for i in range(200):
        t = start + dt.timedelta(minutes=37 * i)
        h = t.hour + t.minute / 60
        y = 20 + 3 * math.sin(2 * math.pi * h / 24) - 2 * math.cos(2 * math.pi * h / 24) + rng.gauss(0, 0.5)
        rows.append(reading("dev", value=y, when=t))
        device.append((h, y))
    rows += [reading("few", value=1.0), reading("few", value=2.0, when="2024-01-01T13:00:00")]
    out = {r["DeviceId"]: r for r in devices.fit_daily_cycle(readings(spark, rows)).collect()}
    X = np.array([[1, math.sin(2 * math.pi * h / 24), math.cos(2 * math.pi * h / 24)] for h, _ in device])
    y = np.array([np.float32(v) for _, v in device], dtype=float)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    r = out["dev"]
    assert (r["intercept"], r["a_sin"], r["a_cos"]) == pytest.approx(tuple(beta), rel=1e-6)
    assert r["rmse"] == pytest.approx(math.sqrt(np.mean((y - X @ beta) ** 2)), rel=1e-5)
    assert out["few"]["intercept"] is None and out["few"]["n_rows"] == 2


def registry_rows(spark):
    t = ts
    rows = [
        ("AAAA", "RTDS", "Temperature", 1.0, 2.0, 3, t("2023-01-01T00:00:00"), None, "ON", t("2023-01-01T00:00:00")),
        ("aaaa", "RTDS", "Temperature", 1.0, 2.0, 4, t("2023-01-01T00:00:00"), None, "OFF", t("2023-06-01T00:00:00")),
        ("aaaa", "RTDS", "Temperature", 1.0, 2.0, 4, t("2023-01-01T00:00:00"), None, "OFF", t("2023-06-01T00:00:00")),
        ("bbbb", None, "Humidity", None, None, 7, t("2023-01-01T00:00:00"), None, "ON", t("2023-02-01T00:00:00")),
    ]
    return spark.createDataFrame(
        rows,
        "device_id string, device_model string, device_type string, latitude double, longitude double, group_id int, "
        "installed_at timestamp, last_maintenance timestamp, status string, updated_at timestamp",
    )


def test_device_table_is_order_free_and_rewrites_only_touched_buckets(spark, scratch):
    import os

    from sensorlake.streaming.device_table import DeviceTable

    reg = registry_rows(spark)
    direct = sorted(map(tuple, registry.current_devices(reg).collect()))
    newest, rest = reg.where("status = 'OFF'"), reg.where("status = 'ON'")
    table = DeviceTable(f"{scratch}/devices", buckets=64)
    for k, batch in enumerate([newest, rest, reg]):
        table.upsert(batch, k)
    assert sorted(map(tuple, table.read(spark).collect())) == direct
    cur = {r["device_id"]: r for r in table.read(spark).collect()}
    assert cur["aaaa"]["status"] == "OFF" and cur["aaaa"]["n_versions"] == 2

    files = lambda: {f"{folder}/{f}" for folder, _, names in os.walk(table.path) for f in names if f.endswith(".parquet")}
    before = files()
    table.upsert(reg.where("device_id = 'bbbb'"), 3)
    assert len(before - files()) == 1 and len(before & files()) == 1


def test_fit_is_unique_with_three_minutes_of_the_day(spark):
    times = ["09:00", "09:05", "09:10"]
    rows = [reading("near", value=v, when=f"2024-01-01T{t}:20") for t, v in zip(times, (20.0, 21.0, 23.0))]
    rows += [reading("two", value=v, when=f"2024-01-0{d}T{t}:00") for d, t, v in [(1, "09:00", 1.0), (2, "09:00", 2.0), (3, "10:00", 3.0)]]
    out = {r["DeviceId"]: r for r in devices.fit_daily_cycle(readings(spark, rows)).collect()}
    angles = [2 * math.pi * (9 + m / 60) / 24 for m in (0, 5, 10)]
    exact = np.linalg.solve([[1, math.sin(a), math.cos(a)] for a in angles], [20.0, 21.0, 23.0])
    near = out["near"]
    assert (near["intercept"], near["a_sin"], near["a_cos"]) == pytest.approx(tuple(exact), rel=1e-6)
    assert near["rmse"] == pytest.approx(0, abs=1e-6)
    assert out["two"]["n_rows"] == 3 and out["two"]["intercept"] is None and out["two"]["rmse"] is None


def test_history_and_as_of(spark):
    hist = registry.history(registry_rows(spark))
    periods = {(r["device_id"], r["valid_from"]): r for r in hist.collect()}
    assert periods[("aaaa", dt.datetime(2023, 1, 1))]["valid_to"] == dt.datetime(2023, 6, 1)
    df = readings(spark, [reading("AAAA", when="2023-03-01T00:00:00"), reading("aaaa", when="2023-07-01T00:00:00"), reading("aaaa", when="2022-01-01T00:00:00"), reading("zzzz")])
    out = registry.attach_as_of(df.select("DeviceId", "Timestamp", "CurrentReading"), hist).orderBy("Timestamp").collect()
    assert [(r["matched"], r["group_id"]) for r in out] == [(False, None), (True, 3), (True, 4), (False, None)]


def test_approx_distinct_error_bound(spark):
    rows = [reading(f"d{i % 500}", when=ts("2024-01-01T00:00:00") + dt.timedelta(seconds=i % 240)) for i in range(3000)]
    df = readings(spark, rows)
    exact = {r["window_start"]: r["n_devices"] for r in distinct_devices(df).collect()}
    for r in distinct_devices(df, approximate=True).collect():
        e = exact[r["window_start"]]
        assert abs(r["approx_devices"] - e) <= max(1, 0.05 * e)


def test_percentile_rank_error(spark):
    rng = random.Random(11)
    vals = [rng.uniform(0, 100) for _ in range(2000)]
    df = readings(spark, [reading(value=v, when="2024-01-01T05:30:00") for v in vals])
    r = reading_percentiles_per_type_hour(df).first()
    s = sorted(float(np.float32(v)) for v in vals)
    for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
        rank = s.index(r[col]) + 1
        assert abs(rank - math.ceil(q * len(s))) <= max(1, 0.01 * len(s))


def test_lag_percentiles_rank_error(spark):
    from sensorlake.operators.messages import with_lag
    from sensorlake.operators.reports import lag_percentiles_per_topic

    from helpers import messages as build_messages

    rng = random.Random(5)
    lags = [rng.expovariate(1 / 30.0) for _ in range(1500)]
    base = ts("2024-01-01T10:00:00")
    payloads = [{"DeviceId": "d", "Timestamp": (base - dt.timedelta(seconds=lag)).isoformat()} for lag in lags]
    msgs = build_messages(spark, payloads, start="2024-01-01T10:00:00").withColumn("broker_time", F.lit(base))
    r = lag_percentiles_per_topic(with_lag(msgs)).first()
    s = sorted(round(lag, 6) for lag in lags)
    assert r["n"] == len(s) and r["max_lag"] == pytest.approx(s[-1], abs=1e-6)
    for q, col in [(0.5, "p50"), (0.99, "p99"), (0.999, "p999")]:
        rank = min(range(len(s)), key=lambda i: abs(s[i] - r[col])) + 1
        assert abs(rank - math.ceil(q * len(s))) <= max(1, 0.01 * len(s))
