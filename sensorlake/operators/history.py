"""One clean reading history from the earlier archive and the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.readings import is_finite_reading, known_type, location_coordinates, normalized_status
from .devices import enrich_with_catalogue

READING_KEY = [
    "DeviceId", "DeviceModel", "DeviceType", "Timestamp", "CurrentReading", "BatteryLevel", "status", "latitude", "longitude", "unit",
]


def with_rejection(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """The rows of both tables with their ``source`` and the ``reason`` that keeps a row out (NULL: none).

    Both come as readings with their location as text.
    """
    both = archive.withColumn("source", F.lit("archive")).unionByName(messages.withColumn("source", F.lit("messages")))
    reason = (
        F.when(F.col("DeviceId").isNull(), "no device")
        .when(F.col("Timestamp").isNull(), "no time")
        .when(~F.coalesce(known_type(), F.lit(False)), "unknown type")
        .when(~is_finite_reading(), "no reading")
    )
    return both.withColumn("reason", reason)


def distinct_readings(accepted: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each reading once, with the number of rows that either source has of it.

    Rows are one reading if they agree in all of ``READING_KEY``; NULL equals
    NULL and NaN equals NaN.  Copies are counted before they are shuffled, and
    the catalogue and location work is done on what is left.
    """
    sent = ["DeviceId", "DeviceModel", "DeviceType", "Timestamp", "CurrentReading", "BatteryLevel"]
    latitude, longitude = location_coordinates("Location")
    rows = accepted.select(*sent, normalized_status("Status").alias("status"), latitude.alias("latitude"), longitude.alias("longitude"), "source")
    once = rows.groupBy(*[c for c in READING_KEY if c != "unit"]).agg(
        F.count_if(F.col("source") == "archive").alias("n_archive"), F.count_if(F.col("source") == "messages").alias("n_messages")
    )
    return enrich_with_catalogue(once, catalogue).select(*READING_KEY, "n_archive", "n_messages")


def write_history(archive: DataFrame, messages: DataFrame, catalogue: DataFrame, folder: str) -> None:
    """Write the tables ``history`` (by UTC day) and ``rejected`` (by source, with the reason).

    A run replaces the days that its input has and leaves the others, so a
    rerun stores nothing twice.  Give it whole days of both sources.
    """
    rows = with_rejection(archive, messages)
    history = distinct_readings(rows.where("reason IS NULL"), catalogue).withColumn("day", F.to_date("Timestamp"))
    # Few files a day, and a busy day still shared by several tasks.
    history.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/history")
    rows.where("reason IS NOT NULL").write.mode("overwrite").partitionBy("source").parquet(f"{folder}/rejected")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/history").drop("day")
