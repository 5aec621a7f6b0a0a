"""Column expressions over readings.

All of these are built-in Spark expressions, so they compile into whole-stage
code and run on the executors; none calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import READING_SCHEMA, READING_TEXT_LOCATION_SCHEMA
from ..settings import NOISE_SIGMA, PHYSICAL_RANGES, STATUS_NAMES, TOPIC_OF_TYPE


def payload_text(value: str | Column = "value") -> Column:
    """Message value bytes decoded as UTF-8 text."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def reading_schema(fields=None, location_as_text: bool = False):
    """The declared reading schema, optionally narrowed to ``fields``.

    Parsing only the fields a query reads skips converting the others; in
    particular the Location text, which the declared FLOAT type rejects on
    every producer-style message, is then never converted at all.
    """
    base = READING_TEXT_LOCATION_SCHEMA if location_as_text else READING_SCHEMA
    if fields is None:
        return base
    wanted = set(fields)
    return T.StructType([f for f in base.fields if f.name in wanted])


# A date and a time of day, with an optional fraction and an optional offset from UTC.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
# Seconds since 1970 of the years 1 to 9999.
_SECONDS = (-62_135_596_800, 253_402_300_799)


def one_object(text: Column, item: str) -> Column:
    """The one JSON object that ``text`` consists of, parsed as type ``item``; NULL for anything else.

    The object is read as the only item of a list, because a parse of the bare
    text would stop at the end of its first object and ignore what follows.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{item}>", {"allowSingleQuotes": "false"})
    complete = F.endswith(F.rtrim(text, F.lit(" \t\r\n")), F.lit("}"))
    return F.when(complete, F.get(F.transform(F.array(items), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0)))), F.lit(0)))


def json_kind(value: Column) -> Column:
    """What a JSON value was sent as: string, number, boolean, null, array or object."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}
    return F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in names.items() for x in pair)), kind), F.lit("number"))


def _sent_text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _sent_time(value: Column) -> Column:
    text, seconds = F.try_variant_get(value, "$", "string"), F.try_variant_get(value, "$", "long")
    kind = F.schema_of_variant(value)
    return F.when(kind == "STRING", F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))).when(
        (kind == "BIGINT") & seconds.between(*_SECONDS), F.timestamp_seconds(seconds)
    )


# Text that stands for a number which JSON cannot write.
_NON_FINITE = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")


def _sent_number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    return F.when(kind == "STRING", F.when(text.isin(*_NON_FINITE), text.try_cast("float"))).when(kind != "BOOLEAN", F.try_variant_get(value, "$", "float"))


def parse_payload(value: str | Column = "value", location_as_text: bool = False, fields=None) -> Column:
    """Permissive JSON parse of a message value into the reading struct.

    Field names match exactly; a field of the wrong type is NULL on its own;
    a value that is not one complete JSON object (NULL, empty, cut off, with
    single quotes or with more text behind it) gives an all-NULL reading.
    Timestamps without an offset are UTC (the session zone), offsets are
    converted, integers are epoch seconds.
    """
    kinds = {f.name: f.dataType.simpleString() for f in reading_schema(fields, location_as_text)}
    # Text and times are told from other types by how they were sent.
    by_kind = {"string": _sent_text, "timestamp": _sent_time}
    as_sent = {name: by_kind[kind] for name, kind in kinds.items() if kind in by_kind}
    if kinds.get("Location") == "float":
        # Devices send it as text; a parse as a number would raise and catch an error for each message.
        as_sent["Location"] = _sent_number
    item = ", ".join(f"{name}: {'variant' if name in as_sent else kind}" for name, kind in kinds.items())
    convert = lambda r: F.named_struct(*(x for name in kinds for x in (F.lit(name), as_sent.get(name, lambda v: v)(r[name]))))
    return F.get(F.transform(F.array(one_object(payload_text(value), f"struct<{item}>")), convert), F.lit(0))


def normalized_status(raw: str | Column = "Status") -> Column:
    """``StatusType.ON``, ``ON`` and `` on `` all become ``ON``; unknown names become NULL."""
    col = F.col(raw) if isinstance(raw, str) else raw
    bare = F.upper(F.regexp_replace(F.regexp_replace(col, r"^StatusType\.", ""), r"^\s+|\s+$", ""))
    return F.when(bare.isin(*STATUS_NAMES), bare)


# "(lat, lon)": two decimal numbers with optional sign and exponent, spaces allowed.
_NUMBER = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
LOCATION_PATTERN = r"^\s*\(\s*" + _NUMBER + r"\s*,\s*" + _NUMBER + r"\s*\)\s*$"


def location_coordinates(text: str | Column = "Location") -> tuple[Column, Column]:
    """(latitude, longitude) as DOUBLE from location text; both NULL unless valid and in range."""
    col = F.col(text) if isinstance(text, str) else text
    matches = col.rlike(LOCATION_PATTERN)
    lat = F.regexp_extract(col, LOCATION_PATTERN, 1).try_cast("double")
    lon = F.regexp_extract(col, LOCATION_PATTERN, 2).try_cast("double")
    ok = matches & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return F.when(ok, lat), F.when(ok, lon)


def clamped_reading(reading: str = "CurrentReading", device_type: str = "DeviceType") -> Column:
    """Reading clamped to its type's physical range; NULL stays NULL and NaN stays NaN."""
    r = F.col(reading)
    out = r
    for dtype, rng in PHYSICAL_RANGES.items():
        is_type = F.col(device_type) == dtype
        # Spark orders NaN above every number, so NaN must be kept out of the upper clamp.
        out = (
            F.when(is_type & (r < F.lit(rng.low)), F.lit(rng.low).cast("float"))
            .when(is_type & (r > F.lit(rng.high)) & ~F.isnan(r), F.lit(rng.high).cast("float"))
            .otherwise(out)
        )
    return out


def was_clamped(reading: str = "CurrentReading", device_type: str = "DeviceType") -> Column:
    r = F.col(reading)
    changed = F.lit(False)
    for dtype, rng in PHYSICAL_RANGES.items():
        changed = changed | (
            (F.col(device_type) == dtype)
            & ((r < F.lit(rng.low)) | ((r > F.lit(rng.high)) & ~F.isnan(r)))
        )
    return F.coalesce(changed, F.lit(False))


def _hour_fraction(ts: Column) -> Column:
    """Hour of day plus minutes as a fraction; seconds are ignored."""
    return F.hour(ts) + F.minute(ts) / F.lit(60.0)


# Phase of the daily and annual cycles of each device type's signal:
# daily = 10 sin(2 pi (h + daily_shift) / 24), annual = 5 sin(2 pi (d - peak_day_shift) / 365).
SEASONAL_TERMS: dict[str, dict[str, float]] = {
    "Temperature": {"daily_amplitude": 10.0, "daily_shift": -6.0, "annual_amplitude": 5.0, "annual_shift": -172.0},
    "Humidity": {"daily_amplitude": 10.0, "daily_shift": 4.0, "annual_amplitude": 5.0, "annual_shift": -355.0},
}


def seasonal_components(ts: str = "Timestamp", device_type: str = "DeviceType") -> tuple[Column, Column]:
    """Daily and annual cycle of the signal at each reading's time; NULL for other types."""
    t = F.col(ts)
    h = _hour_fraction(t)
    d = F.dayofyear(t)
    daily = F.lit(None).cast("double")
    annual = F.lit(None).cast("double")
    for dtype, p in SEASONAL_TERMS.items():
        is_type = F.col(device_type) == dtype
        daily = F.when(
            is_type,
            F.lit(p["daily_amplitude"]) * F.sin(F.lit(2 * math.pi) * (h + F.lit(p["daily_shift"])) / 24.0),
        ).otherwise(daily)
        annual = F.when(
            is_type,
            F.lit(p["annual_amplitude"]) * F.sin(F.lit(2 * math.pi) * (d + F.lit(p["annual_shift"])) / 365.0),
        ).otherwise(annual)
    return daily, annual


def noise_sigma(device_type: str = "DeviceType") -> Column:
    out = F.lit(None).cast("double")
    for dtype, sigma in NOISE_SIGMA.items():
        out = F.when(F.col(device_type) == dtype, F.lit(sigma)).otherwise(out)
    return out


def topic_of_type(device_type: str = "DeviceType") -> Column:
    out = F.lit(None).cast("string")
    for dtype, topic in TOPIC_OF_TYPE.items():
        out = F.when(F.col(device_type) == dtype, F.lit(topic)).otherwise(out)
    return out


def known_type(device_type: str = "DeviceType") -> Column:
    return F.col(device_type).isin(*PHYSICAL_RANGES.keys())


def is_finite_reading(reading: str = "CurrentReading") -> Column:
    return F.col(reading).isNotNull() & ~F.isnan(F.col(reading))


def header_value(headers: str, key: str) -> Column:
    """Value (as UTF-8 text) of the first header with this exact key, else NULL."""
    matching = F.filter(F.col(headers), lambda h: h["key"] == F.lit(key))
    return F.get(matching, 0)["value"].cast("string")
