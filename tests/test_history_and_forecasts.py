"""The merged reading history and the hourly forecasts."""

import pytest
from pyspark.sql import functions as F

from helpers import reading, readings
from sensorlake.operators import forecasts, history
from sensorlake.sources import tables


def test_history_keeps_days_without_new_rows(spark, scratch):
    text_location = lambda rows: readings(spark, rows).withColumn("Location", F.lit("(1.5, 2)"))
    catalogue = spark.createDataFrame([("Temperature", "THERMISTOR", "OHM")], "device_type string, device_model string, unit string")
    old, new = reading(when="2024-01-01T12:00:00", battery=float("nan")), reading(when="2024-01-02T12:00:00", status="StatusType.ON")
    history.write_history(text_location([old, old]), text_location([old]), catalogue, scratch)
    history.write_history(text_location([new]), text_location([reading(value=None)]), catalogue, scratch)
    got = {r["Timestamp"].day: r for r in history.read_history(spark, scratch).collect()}
    assert {d: (r["n_archive"], r["n_messages"]) for d, r in got.items()} == {1: (2, 1), 2: (1, 0)}
    assert (got[2]["status"], got[2]["latitude"], got[2]["longitude"], got[2]["unit"]) == ("ON", 1.5, 2.0, "OHM")
    assert [r["reason"] for r in spark.read.parquet(f"{scratch}/rejected").collect()] == ["no reading"]


def test_a_device_of_two_types_has_one_model(spark):
    rows = [reading("a", "Humidity", value=50.0), reading("a", value=20.0), reading("a", value=21.0), reading("b", value=float("inf")), reading("c", "Pressure")]
    model = forecasts.learn_levels(readings(spark, rows)).collect()
    assert [(r["DeviceId"], r["DeviceType"], r["n"], r["sigma"]) for r in model] == [("a", "Temperature", 2, 0.5)]


def test_forecasts_of_a_large_fleet_are_not_broadcast(spark, scratch, capsys):
    forecasts.learn_levels(readings(spark, [reading("a", value=20.0)])).write.parquet(scratch + "/model")
    expected = forecasts.forecast_hours(spark.read.parquet(scratch + "/model"), "2024-01-01 00:00:00", 24)
    met = readings(spark, [reading("a", value=20.0, when="2024-01-01T12:00:00"), reading("b", value=20.0, when="2024-01-01T12:00:00")])
    quality = forecasts.forecast_quality(expected, met)
    assert quality.first()["n_readings"] == 1
    quality.explain()
    assert "Broadcast" not in capsys.readouterr().out
