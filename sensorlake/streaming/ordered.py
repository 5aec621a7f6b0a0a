"""Ordered per-device transitions on a stream: status changes, sessions and gaps.

Readings of one device can arrive out of event-time order (within the
watermark delay), so a change can only be decided once no earlier reading
can still come.  The state of each device holds its last finalised reading
(the anchor) and a buffer of readings not yet behind the watermark.  Each
micro-batch:

* finalises buffered readings with Timestamp < watermark, in
  (Timestamp, broker_time, partition, offset) order, and emits a ``change``
  row whenever the status differs from the previous reading's;
* emits a ``pending`` snapshot of the remaining buffer (plus an ``anchor``
  row), so a reader can complete the sequence when the stream stops before
  the watermark passes the last readings.

Devices are dealt to a fixed number of groups, and one call handles all the
devices of a group together, as a call for each device would cost more than its
few readings.  An event-time timeout fires when the watermark passes the oldest
buffered reading of a group, so quiet devices still flush.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.readings import normalized_status
from ..operators.messages import parse_readings
from .job import JobLayout, Trigger
from .sinks import BatchTable, fan_out

OUT_SCHEMA = T.StructType(
    [
        T.StructField("DeviceId", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("Timestamp", T.TimestampType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("from_status", T.StringType()),
        T.StructField("to_status", T.StringType()),
    ]
)
# Groups of devices; each has one state, so there should be several for every state partition.
DEVICE_GROUPS = 128
# The readings that a group of devices still needs, as an Arrow stream.
STATE_SCHEMA = T.StructType([T.StructField("rows", T.BinaryType())])


def _over_groups(step: Callable):
    """Build the state function of a group of devices around ``step``.

    ``step`` takes the group's rows (``kind`` is ``new`` for those that just
    arrived) and the watermark in microseconds, and returns the rows to emit and
    those to keep, where readings still to be decided are ``pending`` since
    ``t1``.  All of it is defined inside functions, so it is shipped to the
    Python workers by value and does not need this package installed there.
    """

    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        import pyarrow as pa

        parts = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
        if not state.hasTimedOut:
            parts.extend(pdf.assign(kind="new") for pdf in pdfs)
        watermark_ms = state.getCurrentWatermarkMs()
        out, kept = step(pd.concat(parts, ignore_index=True), watermark_ms * 1000)
        table = pa.Table.from_pandas(kept, preserve_index=False)
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, table.schema) as writer:
            writer.write_table(table)
        state.update((stream.getvalue().to_pybytes(),))
        pending = kept["t1"][kept["kind"] == "pending"]
        if len(pending):
            state.setTimeoutTimestamp(max(int(pending.min()) // 1000 + 1, watermark_ms + 1))
        if len(out):
            yield out

    return fn


def _by_device_group(rows: DataFrame, watermark: str, step: Callable, schema: str) -> DataFrame:
    """Run ``step`` over the stream ``rows``, which has ``DeviceId`` and ``Timestamp``."""
    rows = rows.withColumn("device_group", F.pmod(F.xxhash64("DeviceId"), F.lit(DEVICE_GROUPS))).withWatermark("Timestamp", watermark)
    return rows.groupBy("device_group").applyInPandasWithState(_over_groups(step), schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def _status_step():
    columns = ["DeviceId", "kind", "t1", "broker_micros", "partition", "offset", "status"]

    def step(rows: pd.DataFrame, watermark: int) -> tuple[pd.DataFrame, pd.DataFrame]:
        rows = rows.assign(later=rows["kind"] != "anchor")
        rows = rows.sort_values(["DeviceId", "later", "t1", "broker_micros", "partition", "offset"], ignore_index=True)
        final = ~rows["later"] | (rows["t1"] < watermark)
        follows = rows["DeviceId"] == rows["DeviceId"].shift()
        rows["from_status"] = rows["status"].shift()
        changes = rows[final & follows & (rows["from_status"] != rows["status"])].assign(kind="change")
        anchor = final & ~(follows & final).shift(-1, fill_value=False)
        moved = rows["DeviceId"][(rows["kind"] == "new") | (rows["later"] & final)]
        kept = rows.assign(kind=np.where(anchor, "anchor", "pending"), from_status=None)[anchor | ~final]
        out = pd.concat([changes, kept[kept["DeviceId"].isin(moved)]])
        return out[[*columns, "from_status"]], kept[columns]

    return step


def start_status_changes(messages: DataFrame, layout: JobLayout, trigger: Trigger, watermark: str = "10 minutes") -> StreamingQuery:
    readings = parse_readings(messages, keep=["broker_time", "partition", "offset"], fields=["DeviceId", "Status", "Timestamp"])
    rows = readings.select(
        "DeviceId", "Timestamp", F.unix_micros("Timestamp").alias("t1"), F.unix_micros("broker_time").alias("broker_micros"),
        "partition", "offset", normalized_status("Status").alias("status"),
    ).where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull() & F.col("status").isNotNull())
    schema = "DeviceId string, kind string, t1 long, broker_micros long, partition int, offset long, status string, from_status string"
    out = _by_device_group(rows, watermark, _status_step(), schema).select(
        "DeviceId", "kind", F.timestamp_micros("t1").alias("Timestamp"), F.timestamp_micros("broker_micros").alias("broker_time"),
        "partition", "offset", "from_status", F.col("status").alias("to_status"),
    )
    return (
        out.writeStream.outputMode("append")
        .foreachBatch(fan_out({"status_changes": (layout.batch_table("status_changes"), lambda d: d)}))
        .option("checkpointLocation", layout.checkpoint("status_changes"))
        .trigger(**trigger.options)
        .start()
    )


def read_status_changes(spark: SparkSession, layout: JobLayout) -> DataFrame:
    """Emitted changes plus the changes inside each device's last pending snapshot."""
    log = BatchTable(layout.table("status_changes"), OUT_SCHEMA).read(spark)
    final = log.where(F.col("kind") == "change").select("DeviceId", "Timestamp", "from_status", "to_status")
    snap = log.where(F.col("kind").isin("anchor", "pending"))
    last_batch = snap.groupBy("DeviceId").agg(F.max("batch_id").alias("_lb"))
    latest = snap.join(last_batch, "DeviceId").where(F.col("batch_id") == F.col("_lb"))
    # Rows of one snapshot are bounded by the watermark delay, so this window stays small.
    w = Window.partitionBy("DeviceId").orderBy(
        F.when(F.col("kind") == "anchor", 0).otherwise(1), "Timestamp", "broker_time", "partition", "offset"
    )
    seq = latest.select("DeviceId", "kind", "Timestamp", "to_status", F.lag("to_status").over(w).alias("prev"))
    tail = seq.where((F.col("kind") == "pending") & F.col("prev").isNotNull() & (F.col("prev") != F.col("to_status")))
    return final.unionByName(tail.select("DeviceId", "Timestamp", F.col("prev").alias("from_status"), "to_status"))


# ---- activity sessions and connectivity gaps ----------------------------------------

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("DeviceId", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("t1", T.TimestampType()),
        T.StructField("t2", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("sum_r", T.DoubleType()),
        T.StructField("cnt_r", T.LongType()),
        T.StructField("nan_r", T.BooleanType()),
    ]
)


def _activity_step(gap_us: int):
    """Extend or close the open session of each device with the readings behind the watermark."""
    columns = ["DeviceId", "kind", "t1", "t2", "n", "sum_r", "cnt_r", "nan_r"]

    def step(rows: pd.DataFrame, watermark: int) -> tuple[pd.DataFrame, pd.DataFrame]:
        # A reading is a session of its own until it is joined to the one before.
        later = rows["kind"] != "open"
        final = ~later | (rows["t1"] < watermark)
        moved = rows["DeviceId"][(rows["kind"] == "new") | (later & final)]
        pending = rows[~final].assign(kind="pending")
        ready = rows[final].assign(later=later[final]).sort_values(["DeviceId", "later", "t1"], ignore_index=True)
        if ready.empty:
            return pending[columns], pending[columns]
        last = ready.groupby("DeviceId", sort=False)["t2"].cummax().shift(fill_value=0)
        begins = (ready["DeviceId"] != ready["DeviceId"].shift()) | (ready["t1"] - last > gap_us)
        at = np.flatnonzero(begins)
        sessions = ready.loc[at, ["DeviceId", "t1"]].reset_index(drop=True)
        for column, join in {"t2": np.maximum, "n": np.add, "sum_r": np.add, "cnt_r": np.add, "nan_r": np.logical_or}.items():
            sessions[column] = join.reduceat(ready[column].to_numpy(), at)
        closed = sessions["DeviceId"] == sessions["DeviceId"].shift(-1)
        sessions["kind"] = np.where(closed, "session", "open")
        gaps = sessions.assign(kind="gap", t1=sessions["t2"], t2=sessions["t1"].shift(-1, fill_value=0))[closed]
        kept = pd.concat([sessions[~closed], pending])
        out = pd.concat([sessions[closed], gaps, kept[kept["DeviceId"].isin(moved)]])
        return out[columns], kept[columns]

    return step


def start_activity(messages: DataFrame, layout: JobLayout, trigger: Trigger, gap_minutes: float = 30.0, watermark: str = "10 minutes") -> StreamingQuery:
    """Sessions and silences per device, decided once the watermark passes each reading."""
    reading = F.col("CurrentReading").cast("double")
    number = reading.isNotNull() & ~F.isnan(reading)
    rows = parse_readings(messages, fields=["DeviceId", "CurrentReading", "Timestamp"]).select(
        "DeviceId",
        "Timestamp",
        F.unix_micros("Timestamp").alias("t1"),
        F.unix_micros("Timestamp").alias("t2"),
        F.lit(1).cast("long").alias("n"),
        F.when(number, reading).otherwise(0.0).alias("sum_r"),
        number.cast("long").alias("cnt_r"),
        (reading.isNotNull() & F.isnan(reading)).alias("nan_r"),
    ).where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull())
    gap_us = int(gap_minutes * 60 * 1_000_000)
    schema = "DeviceId string, kind string, t1 long, t2 long, n long, sum_r double, cnt_r long, nan_r boolean"
    out = _by_device_group(rows, watermark, _activity_step(gap_us), schema)
    out = out.withColumns({c: F.timestamp_micros(c) for c in ("t1", "t2")})
    return (
        out.writeStream.outputMode("append")
        .foreachBatch(fan_out({"activity": (layout.batch_table("activity"), lambda d: d)}))
        .option("checkpointLocation", layout.checkpoint("activity"))
        .trigger(**trigger.options)
        .start()
    )


def _activity_tail(spark: SparkSession, layout: JobLayout, gap_minutes: float) -> DataFrame:
    """Sessions rebuilt from each device's last snapshot: the open session plus pending readings."""
    log = BatchTable(layout.table("activity"), ACTIVITY_SCHEMA).read(spark)
    snap = log.where(F.col("kind").isin("open", "pending"))
    last_batch = snap.groupBy("DeviceId").agg(F.max("batch_id").alias("_lb"))
    latest = snap.join(last_batch, "DeviceId").where(F.col("batch_id") == F.col("_lb"))
    gap_us = int(gap_minutes * 60 * 1_000_000)
    # A snapshot holds at most the watermark delay of readings, so the window stays small.
    w = Window.partitionBy("DeviceId").orderBy(F.when(F.col("kind") == "open", 0).otherwise(1), "t1")
    last_ts = F.when(F.col("kind") == "open", F.col("t2")).otherwise(F.col("t1"))
    seq = latest.withColumn("_last", last_ts).withColumn("_prev", F.lag("_last").over(w))
    seq = seq.withColumn(
        "_new", F.when(F.col("_prev").isNull() | (F.unix_micros("t1") - F.unix_micros("_prev") > F.lit(gap_us)), 1).otherwise(0)
    ).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = seq.groupBy("DeviceId", "_sid").agg(
        F.min("t1").alias("t1"), F.max("_last").alias("t2"), F.sum("n").alias("n"),
        F.sum("sum_r").alias("sum_r"), F.sum("cnt_r").alias("cnt_r"), F.max("nan_r").alias("nan_r"),
    )
    gaps = seq.where((F.col("_new") == 1) & F.col("_prev").isNotNull()).select(
        "DeviceId", F.col("_prev").alias("t1"), F.col("t1").alias("t2")
    )
    return sessions.drop("_sid"), gaps


def _session_columns(df: DataFrame, gap_minutes: float) -> DataFrame:
    gap_us = int(gap_minutes * 60 * 1_000_000)
    avg = F.when(F.col("nan_r"), F.lit(float("nan"))).when(F.col("cnt_r") > 0, F.col("sum_r") / F.col("cnt_r"))
    return df.select(
        "DeviceId",
        F.col("t1").alias("session_start"),
        F.timestamp_micros(F.unix_micros("t2") + F.lit(gap_us)).alias("session_end"),
        F.col("n").cast("long").alias("n_readings"),
        avg.alias("avg_reading"),
    )


def read_sessions(spark: SparkSession, layout: JobLayout, gap_minutes: float = 30.0) -> DataFrame:
    """Closed sessions plus those rebuilt from each device's last snapshot."""
    log = BatchTable(layout.table("activity"), ACTIVITY_SCHEMA).read(spark)
    closed = log.where(F.col("kind") == "session").select("DeviceId", "t1", "t2", "n", "sum_r", "cnt_r", "nan_r")
    tail, _ = _activity_tail(spark, layout, gap_minutes)
    return _session_columns(closed.unionByName(tail.select(*closed.columns)), gap_minutes)


def read_gaps(spark: SparkSession, layout: JobLayout, gap_minutes: float = 30.0) -> DataFrame:
    """Silences longer than the gap: emitted ones plus those inside each device's last snapshot."""
    log = BatchTable(layout.table("activity"), ACTIVITY_SCHEMA).read(spark)
    emitted = log.where(F.col("kind") == "gap").select("DeviceId", "t1", "t2")
    _, tail = _activity_tail(spark, layout, gap_minutes)
    gaps = emitted.unionByName(tail)
    return gaps.select(
        "DeviceId",
        F.col("t1").alias("gap_start"),
        F.col("t2").alias("gap_end"),
        ((F.unix_micros("t2") - F.unix_micros("t1")) / F.lit(60_000_000.0)).alias("gap_minutes"),
    )
