"""The current device table: one stored row per device, kept up to date by merging registry versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.registry import REGISTRY_COLUMNS
from .operators import ServingTable

BUCKETS = 256


class DeviceTable(ServingTable):
    """One row per device, partitioned into ``buckets`` by device id; a merge rewrites only the buckets it touches.

    Each row keeps the times of all versions seen of its device.  Merging is a
    maximum over versions and a union of those times, so any split of the
    versions into batches, in any order and repeatedly, gives the same table.
    The number of buckets is fixed when the table is first written.
    """

    part, part_type = "bucket", T.IntegerType()

    def __init__(self, path: str, buckets: int = BUCKETS):
        super().__init__(path, ["device_id"])
        self.buckets = buckets

    def part_of_row(self) -> Column:
        return F.pmod(F.xxhash64("device_id"), F.lit(self.buckets)).cast("int")

    def current(self, rows: DataFrame) -> DataFrame:
        values = [c for c in REGISTRY_COLUMNS if c not in ("device_id", "updated_at")]
        latest = rows.groupBy("device_id", self.part).agg(
            F.max(F.struct("updated_at", *values)).alias("v"), F.array_distinct(F.flatten(F.collect_list("versions"))).alias("versions")
        )
        return latest.select("device_id", *[F.col("v")[c].alias(c) for c in REGISTRY_COLUMNS[1:]], "versions", self.part)

    def upsert(self, registry: DataFrame, batch_id: int) -> None:
        """Merge registry rows; a device's own versions are combined first, so that copies do not travel."""
        values = [c for c in REGISTRY_COLUMNS if c not in ("device_id", "updated_at")]
        devices = registry.groupBy(F.lower("device_id").alias("device_id")).agg(
            F.max(F.struct("updated_at", *values)).alias("v"), F.collect_set("updated_at").alias("versions")
        )
        self.merge(devices.select("device_id", *[F.col("v")[c].alias(c) for c in REGISTRY_COLUMNS[1:]], "versions"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return super().read(spark).select(*REGISTRY_COLUMNS, F.size("versions").cast("long").alias("n_versions"))
