"""Parsing, cleaning and de-duplication of messages (payloads are made up for the tests)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from helpers import messages, ts
from sensorlake.operators import messages as M


def parse_one(spark, payload):
    return M.parse_readings(messages(spark, [payload])).first()


def test_declared_schema_keeps_other_fields(spark):
    r = parse_one(spark, '{"DeviceId": "a", "CurrentReading": 21.5, "Location": "(48.5, -2.25)", "Timestamp": "2024-01-01T12:00:30.123456"}')
    assert r["DeviceId"] == "a" and r["CurrentReading"] == 21.5 and r["Location"] is None
    assert r["Timestamp"] == dt.datetime(2024, 1, 1, 12, 0, 30, 123456)


def test_field_edge_cases(spark):
    assert parse_one(spark, '{"CurrentReading": "21.5"}')["CurrentReading"] is None
    assert math.isnan(parse_one(spark, '{"CurrentReading": NaN}')["CurrentReading"])
    assert parse_one(spark, '{"currentreading": 1.0}')["CurrentReading"] is None
    assert parse_one(spark, '{"deviceType": "Temperature"}')["DeviceType"] is None
    assert parse_one(spark, '{"Unit": "C", "DeviceId": "x"}')["DeviceId"] == "x"
    assert parse_one(spark, '{"Timestamp": "2024-01-01T12:00:30+01:00"}')["Timestamp"] == dt.datetime(2024, 1, 1, 11, 0, 30)
    assert parse_one(spark, '{"Timestamp": 1704110430}')["Timestamp"] == dt.datetime(2024, 1, 1, 12, 0, 30)
    assert parse_one(spark, '{"Timestamp": "not a time"}')["Timestamp"] is None


def test_text_and_times_must_be_sent_as_such(spark):
    for sent in ("123", "true", '{"x": 1}', "[1]", "1.5", "null"):
        r = parse_one(spark, f'{{"DeviceId": {sent}, "Status": {sent}, "CurrentReading": 1.0}}')
        assert (r["DeviceId"], r["Status"], r["CurrentReading"]) == (None, None, 1.0)
    times = ['"12:30"', '"2024"', '"2024-01"', '"1704110430"', "1704110430.5", "true", '" "', "99999999999999999", '"2024-13-01T00:00:00"']
    rows = M.parse_readings(messages(spark, [f'{{"DeviceId": "a", "Timestamp": {t}}}' for t in times])).collect()
    assert [(r["DeviceId"], r["Timestamp"]) for r in rows] == [("a", None)] * len(times)
    assert parse_one(spark, '{"Timestamp": "2024-01-01T12:00:30.5Z"}')["Timestamp"] == dt.datetime(2024, 1, 1, 12, 0, 30, 500000)


def test_location_must_be_text(spark):
    df = messages(spark, ['{"Location": [1,2]}', '{"Location": 48.5}', '{"Location": "(1, 2)"}'])
    assert [tuple(r)[2:] for r in M.location_view(df).collect()] == [(None, None, None), (None, None, None), ("(1, 2)", 1.0, 2.0)]


def test_bad_payloads_keep_their_row(spark):
    whole = '{"DeviceId": "a"}'
    payloads = ['{"DeviceId": "a", "Curr', "", None, "[1, 2]", '"text"', "{'DeviceId': 'a'}", whole + " x", whole + whole, whole + "," + whole, whole + "]"]
    rows = M.parse_readings(messages(spark, payloads)).collect()
    assert len(rows) == len(payloads)
    assert all(all(v is None for v in r) for r in rows)


def test_status_normalisation(spark):
    statuses = ["StatusType.ON", "ON", " on ", "StatusType.ERROR", "error", "StatusType.O", "BROKEN", None, "xStatusType.ON"]
    df = messages(spark, [{"DeviceId": "a", "Status": s} for s in statuses])
    got = [r["status"] for r in M.status_view(df).collect()]
    assert got == ["ON", "ON", "ON", "ERROR", "ERROR", None, None, None, None]


def test_location_recovery(spark):
    texts = ["(1e-05, -180.0)", "( 48.5 ,-2.25 )", "(91, 0)", "n/a", "", "[1, 2]", "(90, 180)", None]
    df = messages(spark, [{"DeviceId": "a", "Location": t} for t in texts])
    got = [(r["latitude"], r["longitude"]) for r in M.location_view(df).collect()]
    assert got == [(1e-05, -180.0), (48.5, -2.25), (None, None), (None, None), (None, None), (None, None), (90.0, 180.0), (None, None)]


def test_clamp(spark):
    rows = [("Temperature", -60.0), ("Temperature", 70.0), ("Temperature", None), ("Humidity", 101.0), ("Pressure", 500.0), ("Temperature", float("nan"))]
    df = messages(spark, [{"DeviceId": "a", "DeviceType": t, "CurrentReading": v} for t, v in rows])
    got = M.clamp_view(M.parse_readings(df)).collect()
    assert [r["clamped_reading"] for r in got][:5] == [-50.0, 60.0, None, 100.0, 500.0]
    assert math.isnan(got[5]["clamped_reading"])
    assert [r["was_clamped"] for r in got] == [True, True, False, True, False, False]


def test_dedupe_messages(spark):
    df = messages(spark, [{"DeviceId": "a", "v": 1}, {"DeviceId": "a", "v": 1}, {"DeviceId": "a", "v": 2}, None, None, ""])
    # Redelivery: the same message again at the same offset.
    df = df.unionByName(df.where(F.col("offset") == 3))
    out = {r["offset"]: r["copies"] for r in M.dedupe_messages(df).collect()}
    assert out == {0: 2, 2: 1, 3: 2, 4: 1, 5: 1}


def test_quarantine_partitions_input(spark):
    payloads = [
        {"DeviceId": "a", "DeviceType": "Temperature", "CurrentReading": 1.0, "Timestamp": "2024-01-01T00:00:00"},
        "{broken", {"DeviceType": "Temperature"}, {"DeviceId": "a"},
        {"DeviceId": "a", "Timestamp": "2024-01-01T00:00:00", "DeviceType": "Pressure"},
        {"DeviceId": "a", "Timestamp": "2024-01-01T00:00:00", "DeviceType": "Humidity", "CurrentReading": None},
    ]
    df = messages(spark, payloads)
    valid, quarantine = M.split_valid_and_quarantine(df)
    assert valid.count() == 1
    assert [r["reason"] for r in quarantine.orderBy("offset").collect()] == ["unparseable", "no_device", "no_time", "bad_type", "bad_reading"]


def test_key_mismatch(spark):
    df = messages(spark, [{"DeviceId": "a"}, {"DeviceId": "b"}, {"x": 1}, {"DeviceId": "c"}], keys=[b"a", b"x", None, None])
    got = [r["problem"] for r in M.key_mismatches(df).orderBy("offset").collect()]
    assert got == ["differs", "both_missing", "no_key"]


def test_seen_max_matches_brute_force(spark):
    # Event times with a late one; broker times one second apart, two sharing a second.
    base = ts("2024-01-01T01:00:00")
    rows = [(base + dt.timedelta(seconds=s), base + dt.timedelta(minutes=m)) for s, m in [(0, 0), (1, 30), (1, 31), (2, 5), (3, 40), (3, 10)]]
    df = spark.createDataFrame(rows, "broker_time timestamp, Timestamp timestamp")
    got = sorted((r["broker_time"], r["Timestamp"], r["seen_max"]) for r in M.with_seen_max(df).collect())
    expect = []
    for bt, t in rows:
        earlier = [t2 for bt2, t2 in rows if bt2 < bt]
        expect.append((bt.replace(tzinfo=None), t.replace(tzinfo=None), max(earlier).replace(tzinfo=None) if earlier else None))
    assert got == sorted(expect)


def test_valid_readings_are_parsed_once(spark, capsys):
    good = {"DeviceId": "a", "DeviceType": "Humidity", "CurrentReading": 1.5, "Timestamp": "2024-01-01T00:00:00"}
    valid, rejected = M.split_valid_and_quarantine(messages(spark, [good, {**good, "CurrentReading": None}, "{"]))
    assert [(r["DeviceId"], r["CurrentReading"]) for r in valid.collect()] == [("a", 1.5)]
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_reading", "unparseable"]
    valid.explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_a_filter_on_parsed_fields_does_not_parse_again(spark, capsys):
    rows = messages(spark, [{"DeviceId": "a", "Timestamp": "2024-01-01T00:00:00"}, {"DeviceId": "b"}, "{"])
    assert M.parse_readings(rows).count() == 3
    timed = M.parse_readings(rows, fields=["DeviceId", "Timestamp"]).where("Timestamp IS NOT NULL AND DeviceId IS NOT NULL")
    assert [r["DeviceId"] for r in timed.collect()] == ["a"]
    timed.explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_location_is_a_number_only_if_sent_as_one(spark):
    sent = ["12.1", "-7", "1e-3", "NaN", '"NaN"', '"-INF"', '"12.5"', '"(1.5, 2.5)"', "true", "null", "[1]"]
    got = [parse_one(spark, '{"DeviceId": "a", "Location": %s}' % text)["Location"] for text in sent]
    assert [str(v) for v in got] == [str(v) for v in [12.100000381469727, -7.0, 0.0010000000474974513, float("nan"), float("nan"), float("-inf")] + [None] * 5]
