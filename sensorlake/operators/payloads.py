"""What devices really send: the fields of their payloads, found in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.readings import json_kind, one_object, parse_payload, payload_text
from ..schema import READING_SCHEMA

# How each declared type may be sent.
FITTING = {"string": ["string"], "float": ["number"], "timestamp": ["string", "number"]}


def payload_fields(messages: DataFrame) -> DataFrame:
    """Every field of every complete JSON object, by topic and JSON type, against the declared schema.

    ``n_messages`` counts the messages that have the field with that type,
    ``n_devices`` their distinct devices, ``first_seen`` and ``last_seen`` are
    their earliest and latest broker times.  ``type_fits`` tells whether a
    declared field was sent as it should be (null always is); it is NULL for
    fields that are not declared.  Fields inside objects and lists don't count.
    """
    fields = F.map_entries(one_object(payload_text(), "map<string, variant>"))
    seen = F.array_distinct(F.transform(fields, lambda f: F.struct(f["key"].alias("field"), json_kind(f["value"]).alias("json_type"))))
    rows = messages.select("topic", "broker_time", parse_payload(fields=["DeviceId"])["DeviceId"].alias("device"), F.explode(seen).alias("f"))
    # Per device first: the count of distinct devices then needs no second pass over the messages.
    key = ["topic", "field", "json_type"]
    per_device = rows.select("topic", "f.*", "device", "broker_time").groupBy(*key, "device").agg(
        F.count(F.lit(1)).alias("n"), F.min("broker_time").alias("first"), F.max("broker_time").alias("last")
    )
    found = per_device.groupBy(*key).agg(F.sum("n").alias("n_messages"), F.count("device").alias("n_devices"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    fits = F.lit(None).cast("boolean")
    for f in READING_SCHEMA:
        fits = F.when(F.col("field") == f.name, F.col("json_type").isin("null", *FITTING[f.dataType.simpleString()])).otherwise(fits)
    return found.withColumn("declared", F.col("field").isin(*READING_SCHEMA.names)).withColumn("type_fits", fits)
