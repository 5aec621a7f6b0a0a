"""Streaming jobs over small landed message files, one file per micro-batch."""

import time

from pyspark.sql import functions as F

from helpers import bag, messages
from sensorlake.operators import windows
from sensorlake.operators.messages import parse_readings
from sensorlake.sources.topics import folder_stream
from sensorlake.streaming import job as J
from sensorlake.streaming import ordered
from sensorlake.streaming.sinks import BatchTable

NOW = J.Trigger.available_now()


def land(spark, folder, batches, start_offset=0):
    """Write each batch of payloads as one file, oldest first (made-up readings)."""
    offset = start_offset
    for payloads in batches:
        df = messages(spark, payloads).withColumn("offset", F.col("offset") + F.lit(offset))
        df = df.withColumn("broker_time", F.timestamp_seconds(F.unix_seconds("broker_time") + F.lit(offset)))
        df.coalesce(1).write.mode("append").parquet(folder)
        offset += len(payloads)
        time.sleep(0.05)


def temp(t):
    return {"DeviceId": "d1", "DeviceType": "Temperature", "Status": "ON", "CurrentReading": 20.0, "BatteryLevel": 50.0, "Timestamp": t}


def test_job_equals_batch_and_survives_restart(spark, scratch):
    first = [[temp(f"2024-01-01T00:0{i}:00") for i in range(5)], [temp("2024-01-01T00:06:30")]]
    second = [[temp("2024-01-01T00:07:10"), dict(temp("2024-01-01T00:07:20"), DeviceType="Humidity")], ["{broken"]]
    land(spark, f"{scratch}/in", first)
    layout = J.JobLayout(f"{scratch}/out")
    J.wait_all(J.start_telemetry_job(folder_stream(spark, f"{scratch}/in", max_files_per_trigger=1), layout, archive_trigger=NOW, metrics_trigger=NOW))
    land(spark, f"{scratch}/in", second, start_offset=6)
    J.wait_all(J.start_telemetry_job(folder_stream(spark, f"{scratch}/in", max_files_per_trigger=1), layout, archive_trigger=NOW, metrics_trigger=NOW))
    everything = spark.read.parquet(f"{scratch}/in")
    assert bag(J.read_archive(spark, layout).collect()) == bag(parse_readings(everything).collect())
    expected = bag(windows.fused_metrics(parse_readings(everything)).collect())
    assert bag(J.read_fused_latest(spark, layout).collect()) == expected


def test_retried_batch_is_stored_once(spark, scratch):
    table = BatchTable(f"{scratch}/t")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    table.write(df, 0)
    table.write(df, 1)
    table.write(df, 1)
    assert table.read(spark).count() == 2


def test_status_changes_in_event_order(spark, scratch):
    def st(t, s):
        return {"DeviceId": "d1", "Status": s, "Timestamp": t}

    batches = [
        [st("2024-01-01T00:00:00", "ON"), st("2024-01-01T00:02:00", "OFF")],
        [st("2024-01-01T00:01:00", "StatusType.OFF"), st("2024-01-01T00:30:00", "ON")],
        [st("2024-01-01T00:45:00", "ERROR"), st("2024-01-01T00:46:00", "error")],
    ]
    land(spark, f"{scratch}/in", batches)
    layout = J.JobLayout(f"{scratch}/out")
    J.wait_all([ordered.start_status_changes(folder_stream(spark, f"{scratch}/in", max_files_per_trigger=1), layout, NOW)])
    got = sorted((r["Timestamp"].strftime("%H:%M"), r["from_status"], r["to_status"]) for r in ordered.read_status_changes(spark, layout).collect())
    assert got == [("00:01", "ON", "OFF"), ("00:30", "OFF", "ON"), ("00:45", "ON", "ERROR")]


def test_sessions_and_gaps(spark, scratch):
    def r(t, v):
        return {"DeviceId": "d1", "CurrentReading": v, "Timestamp": t}

    batches = [
        [r("2024-01-01T00:00:00", 1.0), r("2024-01-01T00:30:00", 3.0)],
        [r("2024-01-01T01:00:01", 5.0), r("2024-01-01T01:10:00", None)],
    ]
    land(spark, f"{scratch}/in", batches)
    layout = J.JobLayout(f"{scratch}/out")
    J.wait_all([ordered.start_activity(folder_stream(spark, f"{scratch}/in", max_files_per_trigger=1), layout, NOW)])
    sessions = sorted((s["session_start"].strftime("%H:%M:%S"), s["n_readings"], s["avg_reading"]) for s in ordered.read_sessions(spark, layout).collect())
    assert sessions == [("00:00:00", 2, 2.0), ("01:00:01", 2, 5.0)]
    gaps = [(g["gap_start"].strftime("%H:%M:%S"), g["gap_end"].strftime("%H:%M:%S")) for g in ordered.read_gaps(spark, layout).collect()]
    assert gaps == [("00:30:00", "01:00:01")]


def test_job_stops_when_any_output_fails(spark, scratch):
    import pytest

    land(spark, f"{scratch}/in", [[temp("2024-01-01T00:00:00")]])
    source = folder_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    healthy = source.writeStream.format("noop").option("checkpointLocation", f"{scratch}/ck1").trigger(processingTime="1 second").start()

    def broken(batch, batch_id):
        raise ValueError("sink unavailable")

    failing = source.writeStream.foreachBatch(broken).option("checkpointLocation", f"{scratch}/ck2").start()
    with pytest.raises(Exception):
        J.run_until_any_stops(spark, [healthy, failing])
    assert not healthy.isActive and not failing.isActive


def test_devices_share_their_state(spark, scratch):
    rows = [{"DeviceId": f"d{i}", "CurrentReading": 1.0, "Timestamp": "2024-01-01T00:00:00"} for i in range(300)]
    messages(spark, rows).coalesce(1).write.parquet(f"{scratch}/in")
    layout = J.JobLayout(f"{scratch}/out")
    query = ordered.start_activity(folder_stream(spark, f"{scratch}/in"), layout, NOW)
    J.wait_all([query])
    assert ordered.read_sessions(spark, layout).count() == 300
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= ordered.DEVICE_GROUPS
