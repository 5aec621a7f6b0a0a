"""Device registry: current table (upsert), version history, as-of lookups.

Device ids are UUID text compared without regard to case; every output uses
the lower-case id.  The registry grows with the fleet, so nothing here is
broadcast: joins to readings are shuffle joins on the device id, and
adaptive execution splits the busiest device's partition (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REGISTRY_COLUMNS = [
    "device_id",
    "device_model",
    "device_type",
    "latitude",
    "longitude",
    "group_id",
    "installed_at",
    "last_maintenance",
    "status",
    "updated_at",
]
_VALUE_COLUMNS = [c for c in REGISTRY_COLUMNS if c not in ("device_id", "updated_at")]


def _lower_ids(registry: DataFrame) -> DataFrame:
    return registry.select(F.lower("device_id").alias("device_id"), *REGISTRY_COLUMNS[1:])


def versions(registry: DataFrame) -> DataFrame:
    """One row per distinct (device_id, updated_at); identical copies collapse.

    Should two differently stored rows share a device and time, the larger
    row wins, so the choice does not depend on input order.
    """
    reg = _lower_ids(registry)
    pick = F.max(F.struct(*_VALUE_COLUMNS))
    return reg.groupBy("device_id", "updated_at").agg(pick.alias("_v")).select(
        "device_id", *[F.col("_v")[c].alias(c) for c in _VALUE_COLUMNS], "updated_at"
    ).select(*REGISTRY_COLUMNS)


def current_devices(registry: DataFrame) -> DataFrame:
    """One row per device: its latest version, with the number of distinct versions."""
    reg = _lower_ids(registry)
    latest = F.max(F.struct("updated_at", *_VALUE_COLUMNS))
    out = reg.groupBy("device_id").agg(
        latest.alias("_v"), F.count_distinct("updated_at").alias("n_versions")
    )
    return out.select(
        "device_id",
        *[F.col("_v")[c].alias(c) for c in _VALUE_COLUMNS],
        F.col("_v.updated_at").alias("updated_at"),
        "n_versions",
    ).select(*REGISTRY_COLUMNS, "n_versions")


def history(registry: DataFrame) -> DataFrame:
    """Each version with the period it was current: [valid_from, valid_to)."""
    v = versions(registry)
    w = Window.partitionBy("device_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return v.select(
        "device_id",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "status",
        "group_id",
        "latitude",
        "longitude",
        "last_maintenance",
    )


def attach_as_of(readings: DataFrame, hist: DataFrame) -> DataFrame:
    """Left as-of join: the version current at each reading's Timestamp (or NULLs)."""
    h = hist.select(
        F.col("device_id").alias("_rid"),
        "valid_from",
        "valid_to",
        "group_id",
        F.col("status").alias("registry_status"),
        "latitude",
        "longitude",
    )
    cond = (
        (F.lower(F.col("DeviceId")) == F.col("_rid"))
        & (F.col("valid_from") <= F.col("Timestamp"))
        & (F.col("valid_to").isNull() | (F.col("Timestamp") < F.col("valid_to")))
    )
    joined = readings.join(h, cond, "left")
    return joined.withColumn("matched", F.col("_rid").isNotNull()).drop("_rid", "valid_from", "valid_to")


def with_current_group(readings: DataFrame, current: DataFrame, id_col: str = "DeviceId") -> DataFrame:
    """Attach the current registry group_id by case-insensitive id; NULL when unregistered."""
    cur = current.select(F.col("device_id").alias("_rid"), "group_id")
    return readings.join(cur, F.lower(F.col(id_col)) == F.col("_rid"), "left").drop("_rid")


def unregistered_devices(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Devices that report but have no registry row; aggregated before the anti join."""
    per_device = (
        readings.where(F.col("DeviceId").isNotNull())
        .groupBy(F.lower("DeviceId").alias("DeviceId"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("Timestamp").alias("first_seen"),
            F.max("Timestamp").alias("last_seen"),
        )
    )
    known = registry.select(F.lower("device_id").alias("DeviceId")).distinct()
    return per_device.join(known, "DeviceId", "left_anti")


def silent_devices(readings: DataFrame, registry: DataFrame, archive: DataFrame) -> DataFrame:
    """Devices currently ON with no timestamped message; last archive reading attached."""
    current = current_devices(registry).where(F.col("status") == "ON")
    heard = (
        readings.where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull())
        .select(F.lower("DeviceId").alias("device_id"))
        .distinct()
    )
    last_archive = (
        archive.where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull())
        .groupBy(F.lower("DeviceId").alias("device_id"))
        .agg(F.max("Timestamp").alias("last_archive_reading"))
    )
    silent = current.join(heard, "device_id", "left_anti")
    return silent.join(last_archive, "device_id", "left").select(
        "device_id", "group_id", "updated_at", "last_archive_reading"
    )
