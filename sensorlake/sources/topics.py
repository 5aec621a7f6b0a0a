"""Message topics: Kafka when a broker is configured, Parquet folders otherwise.

The Kafka paths build the standard ``kafka`` source and sink options; they
need the Kafka connector on the classpath.  The folder form keeps the same
envelope columns (topic, partition, offset, broker_time, key, value,
headers): each appended micro-batch is a set of Parquet files, and a file
stream over the folder replays them in arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.readings import known_type, topic_of_type
from ..schema import MESSAGE_SCHEMA, READING_COLUMNS


@dataclass(frozen=True)
class KafkaTopics:
    bootstrap_servers: str
    topics: tuple[str, ...] = ("temperature", "humidity")
    starting_offsets: str = "latest"
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    fail_on_data_loss: bool = True

    def reader_options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": self.starting_offsets,
            "includeHeaders": "true",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        if self.min_partitions:
            opts["minPartitions"] = str(self.min_partitions)
        return opts


def kafka_stream(spark: SparkSession, topics: KafkaTopics) -> DataFrame:
    """Both topics as one stream (an implicit union), with headers."""
    df = spark.readStream.format("kafka").options(**topics.reader_options()).load()
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        "key",
        "value",
        "headers",
    )


def folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed-message folder as a stream; one file per trigger replays arrival order."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def folder_batch(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(path)


# Timestamps are written zoneless, to the microsecond, as devices send them.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


# Spark writes non-finite floats as quoted strings; devices send them bare, as
# most JSON readers that accept them expect (e.g. "CurrentReading": NaN).
_QUOTED_NON_FINITE = r'"(CurrentReading|BatteryLevel)":"(NaN|Infinity|-Infinity)"'


def encode_value(readings: DataFrame) -> Column:
    """The eight reading fields as one UTF-8 JSON object; NULL fields written as null."""
    fields = []
    for c in READING_COLUMNS:
        col = F.col(c)
        if c == "Timestamp":
            col = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        fields.append(col.alias(c))
    text = F.to_json(F.struct(*fields), JSON_OPTIONS)
    return F.regexp_replace(text, _QUOTED_NON_FINITE, '"$1":$2').cast("binary")


def encode_messages(readings: DataFrame) -> DataFrame:
    """(topic, key, value) per reading of a known type; readings of other types are dropped."""
    routed = readings.where(known_type())
    return routed.select(
        topic_of_type().alias("topic"),
        F.col("DeviceId").cast("binary").alias("key"),
        encode_value(routed).alias("value"),
    )


def publish_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Batch publish (topic, key, value) rows; each row goes to its own topic."""
    messages.select("topic", "key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()


def publish_kafka_stream(messages: DataFrame, bootstrap_servers: str, checkpoint: str, trigger: dict | None = None):
    """Continuously publish a stream of (topic, key, value) rows; each row goes to its own topic."""
    writer = (
        messages.select("topic", "key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def publish_folder_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Continuously publish (topic, key, value) rows into a topic folder.

    Each micro-batch is appended as in :func:`publish_folder`, with offsets
    that start at ``batch_id << 33`` so they stay unique across batches.
    Like a producer without idempotence, a retried batch may be appended
    again (at least once).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_folder(batch, path, first_offset=int(batch_id) << 33)

    writer = messages.select("topic", "key", "value").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def publish_folder(messages: DataFrame, path: str, first_offset: int = 0) -> None:
    """Append (topic, key, value) rows under ``path``, one sub-folder per topic.

    Reading ``path`` gives all topics as one table or stream (the topic
    comes back from the folder name).  A folder assigns no offsets, so
    ``partition``/``offset`` are Spark's partition id and a per-partition
    sequence: the envelope keeps its shape and every message stays
    addressable.
    """
    with_env = messages.select(
        "topic",
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + F.lit(first_offset)).alias("offset"),
        F.current_timestamp().alias("broker_time"),
        "key",
        "value",
        F.lit(None).cast(MESSAGE_SCHEMA["headers"].dataType).alias("headers"),
    )
    with_env.write.mode("append").partitionBy("topic").parquet(path)
