"""The telemetry streaming job: raw archive plus the three sliding-window
metric tables, with one checkpoint per query.

The message stream may come from Kafka (:func:`sensorlake.sources.topics.kafka_stream`)
or from a landed-message folder (:func:`sensorlake.sources.topics.folder_stream`);
everything after the source is the same plan as the batch jobs.

Two outputs run concurrently:

* ``data``: every parsed message, appended by Spark's Parquet file sink,
  whose commit log makes the output exactly-once across restarts;
* the metric tables: one streaming aggregation with all twelve measures
  (update mode, watermarked), fanned out to ``windowed_metrics``,
  ``device_health`` and ``alert_metrics`` per micro-batch.  Fusing reads and
  parses each message once for all three tables and keeps one state store
  instead of three.  ``fused=False`` runs the three aggregations as separate
  queries instead, one checkpoint each.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.messages import parse_readings
from ..operators.windows import fused_metrics, split_fused, window_aggregate
from ..schema import FUSED_METRICS, METRIC_TABLES, READING_SCHEMA, metric_table_schema
from ..sources import jdbc
from ..settings import StreamSettings
from .sinks import BatchTable, DatabaseTable, append_to_database, fan_out, latest_revision

METRIC_KEY = ["window_start", "window_end", "DeviceType"]
# Revisions per trigger are bounded by (open windows x device types): one file each.
METRIC_FILES_PER_BATCH = 1


@dataclass(frozen=True)
class JobLayout:
    """Where a job keeps its tables and checkpoints (a shared file system on a cluster)."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def batch_table(self, name: str, files_per_batch: int | None = None) -> BatchTable:
        return BatchTable(self.table(name), files_per_batch=files_per_batch)


@dataclass(frozen=True)
class Trigger:
    """Trigger settings passed to ``DataStreamWriter.trigger``."""

    options: dict = field(default_factory=lambda: {"processingTime": "1 minute"})

    @staticmethod
    def every(interval: str) -> "Trigger":
        return Trigger({"processingTime": interval})

    @staticmethod
    def available_now() -> "Trigger":
        return Trigger({"availableNow": True})


def start_raw_archive(
    messages: DataFrame, layout: JobLayout, trigger: Trigger, name: str = "data", database: jdbc.JdbcTarget | None = None
) -> StreamingQuery:
    """Append every parsed message, malformed and late ones included, to ``data``, in files or in a database."""
    parsed = parse_readings(messages)
    if database is not None:
        table = DatabaseTable(database, name, READING_SCHEMA, batch_ids=False)
        return (
            parsed.writeStream.outputMode("append")
            .foreachBatch(append_to_database({name: (table, lambda df: df)}))
            .option("checkpointLocation", layout.checkpoint(name))
            .trigger(**trigger.options)
            .start()
        )
    return (
        parsed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", layout.table(name))
        .option("checkpointLocation", layout.checkpoint(name))
        .trigger(**trigger.options)
        .start()
    )


def metric_sinks(layout: JobLayout, target: jdbc.JdbcTarget | None = None, batch_ids: bool = True) -> dict:
    """Where the metric tables go: Parquet batch tables under the layout, or database tables."""
    if target is None:
        return {name: layout.batch_table(name, METRIC_FILES_PER_BATCH) for name in METRIC_TABLES}
    return {name: DatabaseTable(target, name, metric_table_schema(name), batch_ids) for name in METRIC_TABLES}


def _writer(tables: dict):
    """The ``foreachBatch`` function for tables that are all files or all in one database."""
    in_database = any(isinstance(table, DatabaseTable) for table, _ in tables.values())
    return append_to_database(tables) if in_database else fan_out(tables)


def start_metrics(
    messages: DataFrame,
    layout: JobLayout,
    trigger: Trigger,
    settings: StreamSettings = StreamSettings(),
    fused: bool = True,
    sinks: dict | None = None,
) -> list[StreamingQuery]:
    """Keep the three metric tables up to date in update mode; revisions are appended per batch.

    ``sinks`` maps each table name to its sink (see :func:`metric_sinks`);
    checkpoints always live under the layout.
    """
    sinks = sinks or metric_sinks(layout)
    readings = parse_readings(messages, fields=["DeviceType", "Status", "CurrentReading", "BatteryLevel", "Timestamp"])
    if fused:
        agg = fused_metrics(readings, settings.window, settings.thresholds, watermark=True)
        tables = {name: (sinks[name], (lambda df, n=name: split_fused(df)[n])) for name in METRIC_TABLES}
        q = (
            agg.writeStream.outputMode("update")
            .foreachBatch(_writer(tables))
            .option("checkpointLocation", layout.checkpoint("metrics"))
            .trigger(**trigger.options)
            .start()
        )
        return [q]
    queries = []
    for name, measures in METRIC_TABLES.items():
        agg = window_aggregate(readings, measures, ("DeviceType",), settings.window, settings.thresholds, watermark=True)
        q = (
            agg.writeStream.outputMode("update")
            .foreachBatch(_writer({name: (sinks[name], lambda df: df)}))
            .option("checkpointLocation", layout.checkpoint(name))
            .trigger(**trigger.options)
            .start()
        )
        queries.append(q)
    return queries


def start_telemetry_job(
    messages: DataFrame,
    layout: JobLayout,
    settings: StreamSettings = StreamSettings(),
    fused: bool = True,
    archive_trigger: Trigger | None = None,
    metrics_trigger: Trigger | None = None,
    database: jdbc.JdbcTarget | None = None,
    batch_ids: bool = True,
) -> list[StreamingQuery]:
    """Start the raw archive and the metric queries; they run concurrently.

    With ``database`` all four tables are kept there instead of in files, and
    missing ones are created.  Revisions of a window are appended; without
    ``batch_ids`` the metric tables have no column that tells them apart.
    """
    archive_trigger = archive_trigger or Trigger.every(settings.triggers.raw_archive)
    metrics_trigger = metrics_trigger or Trigger.every(settings.triggers.metrics)
    sinks = metric_sinks(layout, database, batch_ids)
    if database is not None:
        spark = messages.sparkSession
        jdbc.prepare_commits(spark, database)
        jdbc.ensure_table(spark, database, "data", READING_SCHEMA)
        for table in sinks.values():
            jdbc.ensure_table(spark, database, table.name, table.stored_schema())
    return [start_raw_archive(messages, layout, archive_trigger, database=database)] + start_metrics(
        messages, layout, metrics_trigger, settings, fused, sinks
    )


def _watch(queries: list[StreamingQuery], stop_with_first: bool) -> None:
    """Wait for these queries only; when one fails the others stop and its error is raised."""
    try:
        while any(q.isActive for q in queries):
            ended = [q for q in queries if not q.isActive]
            if any(q.exception() is not None for q in ended) or (ended and stop_with_first):
                break
            next(q for q in queries if q.isActive).awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def run_until_any_stops(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until one of ``queries`` ends or fails, then stop the others and surface the failure."""
    _watch(queries, stop_with_first=True)


def wait_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish (for ``availableNow`` runs); the first failure stops the others."""
    _watch(queries, stop_with_first=False)


# ---- reading the outputs -------------------------------------------------------


def read_archive(spark: SparkSession, layout: JobLayout, name: str = "data") -> DataFrame:
    return spark.read.schema(READING_SCHEMA).parquet(layout.table(name))


def read_changelog(spark: SparkSession, layout: JobLayout, table: str, sinks: dict | None = None) -> DataFrame:
    """Every revision written to a metric table, with its ``batch_id``."""
    sink = (sinks or {}).get(table) or layout.batch_table(table)
    return sink.read(spark)


def read_latest(spark: SparkSession, layout: JobLayout, table: str, sinks: dict | None = None) -> DataFrame:
    """The latest revision of each (window, device type) in a metric table."""
    log = read_changelog(spark, layout, table, sinks)
    latest = latest_revision(log, ["window_start", "DeviceType"])
    return latest.select("window_start", "window_end", "DeviceType", *METRIC_TABLES[table])


def read_fused_latest(spark: SparkSession, layout: JobLayout, sinks: dict | None = None) -> DataFrame:
    """The three tables' latest revisions side by side (they come from the same batches)."""
    parts = [read_latest(spark, layout, t, sinks) for t in METRIC_TABLES]
    out = parts[0]
    for p in parts[1:]:
        p = p.withColumnRenamed("window_start", "_ws").withColumnRenamed("DeviceType", "_dt").drop("window_end")
        p = p.drop(*[c for c in p.columns if c in out.columns])
        cond = (out["window_start"] == p["_ws"]) & out["DeviceType"].eqNullSafe(p["_dt"])
        out = out.join(p, cond, "full_outer").drop("_ws", "_dt")
    return out.select(*METRIC_KEY, *FUSED_METRICS)


def metric_changelog_with_batch(spark: SparkSession, layout: JobLayout, table: str = "windowed_metrics") -> DataFrame:
    log = read_changelog(spark, layout, table)
    return log.select("window_start", "window_end", "DeviceType", *METRIC_TABLES[table], F.col("batch_id").cast("long"))
