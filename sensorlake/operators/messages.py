"""Operators over the raw message envelope: decode, parse, validate, de-duplicate.

Every function takes and returns DataFrames and works the same on a static
table and (where noted) on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.readings import (
    clamped_reading,
    location_coordinates,
    normalized_status,
    parse_payload,
    payload_text,
    was_clamped,
)
from ..schema import READING_COLUMNS

ENVELOPE = ["topic", "partition", "offset", "broker_time"]


def parse_readings(
    messages: DataFrame,
    keep: list[str] | None = None,
    location_as_text: bool = False,
    fields: list[str] | None = None,
) -> DataFrame:
    """Parse every message value into reading columns, keeping every row.

    ``keep`` lists envelope columns to carry along (for example ``broker_time``
    for lateness or ``offset`` for tie-breaks); ``fields`` narrows the parse
    to the reading columns the caller uses (default: all eight).  Works on
    streams.
    """
    keep = keep or []
    cols = [c for c in READING_COLUMNS if fields is None or c in fields]
    # Filters on parsed fields stay behind the inlined row; below the parse they would each repeat it.
    parsed = messages.select(*keep, F.inline(F.array(parse_payload("value", location_as_text, cols))))
    return parsed.select(*keep, *cols)


def with_status(readings: DataFrame, raw: str = "Status", out: str = "status") -> DataFrame:
    return readings.withColumn(out, normalized_status(raw))


def status_view(messages: DataFrame) -> DataFrame:
    r = parse_readings(messages, fields=["DeviceId", "Timestamp", "Status"])
    return r.select("DeviceId", "Timestamp", F.col("Status").alias("raw_status"), normalized_status("Status").alias("status"))


def location_view(messages: DataFrame) -> DataFrame:
    r = parse_readings(messages, location_as_text=True, fields=["DeviceId", "Timestamp", "Location"])
    lat, lon = location_coordinates("Location")
    return r.select(
        "DeviceId",
        "Timestamp",
        F.col("Location").alias("location_text"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    )


def clamp_view(readings: DataFrame) -> DataFrame:
    return readings.select(
        "DeviceId",
        "DeviceType",
        "Timestamp",
        "CurrentReading",
        clamped_reading().alias("clamped_reading"),
        was_clamped().alias("was_clamped"),
    )


def _is_empty_value() -> Column:
    return F.col("value").isNull() | (F.length("value") == 0)


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per set of copies (byte-equal key and value), the earliest delivered.

    Copies of a reading are spread over devices, so grouping by (key, value)
    is a fine-grained shuffle: even the busiest device's rows split into
    groups of a handful of copies.  Empty or NULL payloads carry no identity,
    so those messages are only collapsed with their own redeliveries.
    """
    empty = _is_empty_value()
    grouped = messages.select(
        *ENVELOPE,
        "key",
        "value",
        F.when(empty, F.struct("topic", "partition", "offset")).alias("_msg"),
    )
    best = F.min_by(
        F.struct(*ENVELOPE, "key", "value"),
        F.struct("broker_time", "partition", "offset"),
    )
    out = grouped.groupBy("key", "value", "_msg").agg(best.alias("_b"), F.count(F.lit(1)).alias("copies"))
    return out.select(*[F.col("_b")[c].alias(c) for c in ENVELOPE + ["key", "value"]], "copies")


# A bare NaN/Infinity value, which the permissive parse accepts but a strict
# JSON validity check does not; it is blanked before checking the structure.
NON_NUMERIC_VALUE = r":\s*[+-]?(?:NaN|Infinity|INF)\s*([,}])"


def distinct_payload_readings(messages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Parsed readings with redelivered and re-sent copies removed.

    Copies carry byte-identical payloads, so they parse to identical
    readings and any one of them stands for the set.  Each message is
    parsed where it lies and only the parsed fields plus the message
    identity (key and the SHA-256 of the payload; for NULL or empty
    payloads, the topic, partition and offset) are shuffled, never the
    multi-kilobyte payloads themselves.  A SHA-256 collision between
    different payloads is cryptographically negligible.
    """
    empty = _is_empty_value()
    ident = messages.select(
        "key",
        F.sha2(F.coalesce(F.col("value"), F.lit(b"")), 256).alias("_vh"),
        F.when(empty, F.struct("topic", "partition", "offset")).alias("_msg"),
        "value",
    )
    parsed = parse_readings(ident, keep=["key", "_vh", "_msg"], fields=fields)
    return parsed.dropDuplicates(["key", "_vh", "_msg"]).drop("key", "_vh", "_msg")


QUARANTINE_REASONS = ("unparseable", "no_device", "no_time", "bad_type", "bad_reading")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse each message and attach the first failed check (NULL when valid)."""
    text = payload_text("value")
    parsed = messages.select(
        *ENVELOPE,
        text.alias("raw_value"),
        F.json_object_keys(F.regexp_replace(text, NON_NUMERIC_VALUE, ":null$1")).isNull().alias("_unparseable"),
        parse_payload("value").alias("_r"),
    ).select(
        *ENVELOPE,
        "raw_value",
        "_unparseable",
        *[F.col("_r")[c].alias(c) for c in READING_COLUMNS],
    )
    reason = (
        F.when(F.col("_unparseable"), "unparseable")
        .when(F.col("DeviceId").isNull(), "no_device")
        .when(F.col("Timestamp").isNull(), "no_time")
        .when(~F.coalesce(F.col("DeviceType").isin("Temperature", "Humidity"), F.lit(False)), "bad_type")
        .when(F.col("CurrentReading").isNull() | F.isnan("CurrentReading"), "bad_reading")
    )
    return parsed.withColumn("reason", reason).drop("_unparseable")


def split_valid_and_quarantine(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid readings, quarantine) from one classification of the messages."""
    classified = classify_messages(messages)
    # A filter on the parsed fields would parse the message again for each field it names; the array holds it parsed.
    row = F.array(F.struct("reason", *READING_COLUMNS))
    valid = classified.select(F.inline(F.filter(row, lambda r: r["reason"].isNull()))).select(*READING_COLUMNS)
    quarantine = classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "raw_value"
    )
    return valid, quarantine


def key_mismatches(messages: DataFrame) -> DataFrame:
    r = parse_readings(messages, keep=["topic", "partition", "offset", "key"], fields=["DeviceId"])
    key_text = F.col("key").cast("string")
    d = F.col("DeviceId")
    problem = (
        F.when(key_text.isNull() & d.isNull(), "both_missing")
        .when(key_text.isNull(), "no_key")
        .when(d.isNull(), "no_device")
        .when(key_text != d, "differs")
    )
    return r.select(
        "topic", "partition", "offset", key_text.alias("key_text"), "DeviceId", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def _micros(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def with_seen_max(readings: DataFrame, slice_seconds: int = 1) -> DataFrame:
    """Attach ``seen_max``: the largest Timestamp among rows with a strictly earlier broker_time.

    A global running maximum in arrival order would put every row in one
    task.  Instead arrival time is cut into fixed slices: the maximum of each
    slice is computed in parallel, a prefix maximum runs over the slice
    table (its size depends on the time span, not on the data volume), and
    only the rows of one slice are ordered together for the in-slice part.
    """
    slice_micros = int(slice_seconds * 1_000_000)
    rows = readings.withColumn("_bt", _micros("broker_time")).withColumn(
        "_slice", F.floor(F.col("_bt") / F.lit(slice_micros))
    )
    per_slice = rows.groupBy("_slice").agg(F.max("Timestamp").alias("_slice_max"))
    prefix = per_slice.select(
        "_slice",
        F.max("_slice_max")
        .over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_slice"),
    )
    in_slice = Window.partitionBy("_slice").orderBy("_bt").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.max("Timestamp").over(in_slice))
    joined = rows.join(prefix, "_slice", "left")
    seen = F.greatest(F.col("_before_slice"), F.col("_within"))
    return joined.withColumn("seen_max", seen).drop("_bt", "_slice", "_within", "_before_slice")


def late_arrivals(messages: DataFrame, delay_seconds: int = 600, slice_seconds: int = 1) -> DataFrame:
    r = parse_readings(messages, keep=["topic", "partition", "offset", "broker_time"], fields=["DeviceId", "Timestamp"]).where(
        F.col("Timestamp").isNotNull()
    )
    seen = with_seen_max(r.select("topic", "partition", "offset", "broker_time", "DeviceId", "Timestamp"), slice_seconds)
    late = seen.where(_micros("Timestamp") < _micros("seen_max") - F.lit(int(delay_seconds * 1_000_000)))
    return late.select(
        "topic",
        "partition",
        "offset",
        "DeviceId",
        "Timestamp",
        "broker_time",
        "seen_max",
        ((_micros("seen_max") - _micros("Timestamp")) / F.lit(1e6)).alias("lateness_seconds"),
    )


def with_lag(messages: DataFrame) -> DataFrame:
    """Parsed rows with non-NULL Timestamp and ``lag`` = broker_time - Timestamp in seconds."""
    r = parse_readings(messages, keep=["topic", "broker_time"], fields=["Timestamp"]).where(F.col("Timestamp").isNotNull())
    return r.withColumn("lag", (_micros("broker_time") - _micros("Timestamp")) / F.lit(1e6))


def event_lag_stats(messages: DataFrame, late_after_seconds: float = 600.0) -> DataFrame:
    lagged = with_lag(messages)
    return lagged.groupBy("topic", F.date_trunc("hour", "broker_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
        F.count_if(F.col("lag") > late_after_seconds).alias("n_late"),
        F.count_if(F.col("lag") < 0).alias("n_ahead"),
    )
