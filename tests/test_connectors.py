"""Database and topic round trips (readings are made up for the tests)."""

import math

from pyspark.sql import functions as F

from helpers import bag, reading, readings, ts
from sensorlake.schema import READING_TEXT_LOCATION_SCHEMA
from sensorlake.sources import topics

ROWS = [
    ("a", "RTDS", "Temperature", "StatusType.ON", 21.5, 99.0, "(1.0, 2.0)", ts("2024-01-01T12:00:30.123456")),
    ("a", "RTDS", "Temperature", "StatusType.ON", 21.5, 99.0, "(1.0, 2.0)", ts("2024-01-01T12:00:30.123456")),
    ("b", None, "Humidity", None, float("nan"), None, None, None),
    (None, "X", "Pressure", "ON", 1.0, 1.0, "n/a", ts("2024-01-01T00:00:00")),
    ("c", "Thermal", "Humidity", "ON", None, float("nan"), "", ts("2024-01-01T00:00:00")),
]


def norm(rows):
    return bag(rows)


def test_publish_and_read_back_topics(spark, scratch):
    df = spark.createDataFrame(ROWS, READING_TEXT_LOCATION_SCHEMA)
    encoded = topics.encode_messages(df)
    topics.publish_folder(encoded, f"{scratch}/topics")
    back = topics.folder_batch(spark, f"{scratch}/topics")
    parsed = back.select("topic", F.from_json(F.col("value").cast("string"), READING_TEXT_LOCATION_SCHEMA).alias("r")).select("topic", "r.*")
    known = [r for r in df.collect() if r["DeviceType"] in ("Temperature", "Humidity")]
    assert norm([tuple(r)[1:] for r in parsed.collect()]) == norm(known)
    assert {(r["topic"], r["DeviceType"]) for r in parsed.collect()} == {("temperature", "Temperature"), ("humidity", "Humidity")}
    keys = sorted((r["key"] or b"").decode() for r in back.collect())
    assert keys == ["a", "a", "b", "c"]


def test_reading_helper_is_typed(spark):
    assert reading()[7].tzinfo is not None


def test_kafka_source_options():
    opts = topics.KafkaTopics("broker:9092", starting_offsets="earliest", max_offsets_per_trigger=1000).reader_options()
    assert opts["subscribe"] == "temperature,humidity"
    assert opts["includeHeaders"] == "true" and opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_encoded_values_are_plain_json_for_python(spark):
    import json as pyjson

    df = spark.createDataFrame(ROWS, READING_TEXT_LOCATION_SCHEMA)
    values = [pyjson.loads(r["value"].decode()) for r in topics.encode_messages(df).collect()]
    by_id = {v["DeviceId"]: v for v in values}
    assert math.isnan(by_id["b"]["CurrentReading"]) and by_id["b"]["BatteryLevel"] is None
    assert by_id["c"]["CurrentReading"] is None and math.isnan(by_id["c"]["BatteryLevel"])
    assert by_id["a"]["Timestamp"] == "2024-01-01T12:00:30.123456"


def test_stream_publish_to_folder_topics(spark, scratch):
    df = spark.createDataFrame(ROWS, READING_TEXT_LOCATION_SCHEMA)
    df.write.parquet(f"{scratch}/readings")
    stream = spark.readStream.schema(READING_TEXT_LOCATION_SCHEMA).parquet(f"{scratch}/readings")
    q = topics.publish_folder_stream(topics.encode_messages(stream), f"{scratch}/topics", f"{scratch}/ck", {"availableNow": True})
    q.awaitTermination()
    back = spark.read.parquet(f"{scratch}/topics")
    assert sorted(r["topic"] for r in back.collect()) == ["humidity", "humidity", "temperature", "temperature"]


def test_command_line_runs_a_job(data_dir, scratch):
    import os
    import subprocess
    import sys

    import pyarrow.parquet as pq

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    out = f"{scratch}/wm"
    cmd = [sys.executable, "-m", "sensorlake", "run", "tumbling_hourly_metrics", "--tables", f"{data_dir}/sf0.001", "--out", out]
    subprocess.run(cmd, check=True, env=env, cwd=scratch, timeout=600, capture_output=True)
    table = pq.read_table(out)
    assert table.num_rows > 0 and "number_of_readings" in table.column_names


def test_command_line_streams_a_folder(data_dir, scratch):
    import os
    import subprocess
    import sys

    import pyarrow.parquet as pq

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    messages = pq.read_table(f"{data_dir}/sf0.001/sensor_messages.parquet")
    pq.write_table(messages, f"{landing}/part-0.parquet")
    cmd = [sys.executable, "-m", "sensorlake", "stream", "--folder", landing, "--root", f"{scratch}/job", "--once"]
    subprocess.run(cmd, check=True, env=env, cwd=scratch, timeout=900, capture_output=True)
    archived = pq.read_table(f"{scratch}/job/tables/data", columns=["DeviceId"])
    assert archived.num_rows == messages.num_rows
    assert os.path.isdir(f"{scratch}/job/tables/windowed_metrics")
