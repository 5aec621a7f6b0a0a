"""Batch readers for the landed tables.

Tables are Parquet, one folder (or file) per table under a root folder.
Readers return plain DataFrames so Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sensor_messages",
    "reading_archive",
    "device_registry",
    "sensor_models",
    "sensor_log",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; the session is pinned to UTC first.

    Device times are UTC instants and zoneless payload timestamps mean UTC,
    so hour and day buckets are only right in a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(root, name))


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_messages")


def message_values(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """The message columns that a parse needs."""
    return messages(spark, root).select(*(keep or []), "value")


def archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reading_archive")


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_registry")


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_models")


def sensor_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_log")
