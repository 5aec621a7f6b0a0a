"""Idempotent micro-batch sinks.

``foreachBatch`` is at-least-once: after a failure Spark re-runs the last
uncommitted batch with the same id.  :class:`BatchTable` writes each batch
into its own ``batch_id=<id>`` folder with overwrite, so a retried batch
replaces its own earlier attempt and is never stored twice.  Readers see one
table with a ``batch_id`` column, which orders revisions of the same key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import jdbc


class BatchTable:
    """A Parquet table of micro-batch outputs, partitioned by batch id.

    ``files_per_batch`` caps the files one batch writes; set it for outputs
    whose size per batch is bounded by the key space (for example window
    metrics per device type, a few rows per trigger) so the table does not
    fill up with one tiny file per state partition.
    """

    def __init__(self, path: str, schema: T.StructType | None = None, files_per_batch: int | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.files_per_batch = files_per_batch

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.files_per_batch:
            # Behind a shuffle, so that the aggregation before it keeps a task per state partition.
            df = df.repartition(self.files_per_batch)
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read
        if self.schema is not None:
            reader = reader.schema(T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())]))
        return reader.option("basePath", self.path).parquet(self.path)


@dataclass(frozen=True)
class DatabaseTable:
    """A database table that a stream appends to; with ``batch_ids`` a column orders the revisions of a key."""

    target: jdbc.JdbcTarget
    name: str
    schema: T.StructType
    batch_ids: bool = True

    def stored_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())] * self.batch_ids)

    def rows(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).select(*self.stored_schema().names)

    def read(self, spark: SparkSession) -> DataFrame:
        return jdbc.read_table(spark, self.target, self.name, self.stored_schema())


def append_to_database(tables: dict[str, tuple[DatabaseTable, Callable[[DataFrame], DataFrame]]]):
    """A ``foreachBatch`` function that appends one micro-batch to database tables, all of them once.

    Tasks write the rows next to their tables; one transaction then moves them
    in and notes the batch.  A crash before it leaves the tables as they were,
    and a batch that is run again after it finds itself noted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        items = list(tables.values())
        with _computed_once(batch, len(items)), ThreadPoolExecutor(max_workers=len(items)) as pool:
            staged = [pool.submit(jdbc.stage_batch, table.rows(project(batch), batch_id), table.target, table.name) for table, project in items]
            for s in staged:
                s.result()
        jdbc.commit_batch(spark, items[0][0].target, {table.name: table.stored_schema().names for table, _ in items}, stream, batch_id)

    return write


def latest_revision(changelog: DataFrame, keys: Sequence[str], order: str = "batch_id") -> DataFrame:
    """The newest revision of each key; retried copies of one batch are identical and collapse.

    Keys may be NULL (a NULL device type is its own group), so the latest
    revision is taken with a null-safe grouping rather than a join.
    """
    keys = list(keys)
    others = [c for c in changelog.columns if c not in keys]
    newest = F.max_by(F.struct(*others), F.col(order))
    out = changelog.groupBy(*keys).agg(newest.alias("_r"))
    return out.select(*keys, *[F.col("_r")[c].alias(c) for c in others])


@contextmanager
def _computed_once(batch: DataFrame, uses: int) -> Iterator[None]:
    """Keep a batch that several writes read, so that the stateful plan behind it runs once."""
    if uses == 1:
        yield
        return
    batch.persist()
    try:
        batch.count()
        yield
    finally:
        batch.unpersist()


def fan_out(tables: dict[str, tuple[BatchTable, Callable[[DataFrame], DataFrame]]]):
    """A ``foreachBatch`` function writing one micro-batch to several tables.

    With more than one table the batch is persisted once, so the aggregation
    is not recomputed per table, and the writes are submitted as concurrent
    Spark jobs.  The writes are not atomic together; each is idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        items = list(tables.values())
        with _computed_once(batch, len(items)), ThreadPoolExecutor(max_workers=len(items)) as pool:
            futures = [pool.submit(table.write, project(batch), batch_id) for table, project in items]
            for f in futures:
                f.result()

    return write


def keep_first(changelog: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (a combinable aggregate, safe for hot keys)."""
    keys = list(keys)
    others = [c for c in changelog.columns if c not in keys]
    first = F.min_by(F.struct(*others), F.struct(*order))
    out = changelog.groupBy(*keys).agg(first.alias("_r"))
    return out.select(*keys, *[F.col("_r")[c].alias(c) for c in others])
