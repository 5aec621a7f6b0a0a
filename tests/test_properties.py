"""Property checks of column functions against plain-Python statements of the same rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.functions.readings import location_coordinates, normalized_status

NUMBER = re.compile(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?")


def python_location(text):
    if text is None:
        return (None, None)
    m = re.fullmatch(r"\s*\(\s*(\S+?)\s*,\s*(\S+?)\s*\)\s*", text)
    if not m or not NUMBER.fullmatch(m.group(1)) or not NUMBER.fullmatch(m.group(2)):
        return (None, None)
    lat, lon = float(m.group(1)), float(m.group(2))
    if -90 <= lat <= 90 and -180 <= lon <= 180:
        return (lat, lon)
    return (None, None)


def python_status(raw):
    if raw is None:
        return None
    bare = raw[len("StatusType."):] if raw.startswith("StatusType.") else raw
    bare = bare.strip(" \t\n\r\f\v").upper()
    return bare if bare in ("ON", "OFF", "MAINTENANCE", "ERROR") else None


numbers = st.one_of(
    st.floats(min_value=-200, max_value=200, allow_nan=False).map(repr),
    st.integers(min_value=-200, max_value=200).map(str),
    st.sampled_from(["1e1", "-9.5E+1", ".5", "5.", "+3", "1e-05", "abc", "", "--1", "1,2"]),
)
spaces = st.sampled_from(["", " ", "  ", "\t"])
locations = st.one_of(
    st.builds(lambda a, b, s1, s2, s3: f"{s1}({s2}{a}{s3},{s1}{b}{s2}){s3}", numbers, numbers, spaces, spaces, spaces),
    st.sampled_from(["n/a", "", "[1, 2]", "(1 2)", "(1,2,3)", None]),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(locations, min_size=1, max_size=25))
def test_location_decoding(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "Location string")
    lat, lon = location_coordinates("Location")
    got = [(r[0], r[1]) for r in df.select(lat, lon).collect()]
    assert got == [python_location(t) for t in texts]


statuses = st.one_of(
    st.builds(lambda p, n, s: f"{s}{p}{n}{s}", st.sampled_from(["", "StatusType.", "statustype.", "x"]),
              st.sampled_from(["ON", "on", "Off", "MAINTENANCE", "ERROR", "error", "BROKEN", ""]), st.sampled_from(["", " ", "\t"])),
    st.none(),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(statuses, min_size=1, max_size=25))
def test_status_normalisation(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "Status string")
    got = [r[0] for r in df.select(normalized_status("Status")).collect()]
    assert got == [python_status(r) for r in raws]


def test_functions_module_uses_builtin_expressions(spark):
    plan = spark.range(1).select(F.lit("(1, 2)").alias("Location")).select(*location_coordinates("Location"))._jdf.queryExecution().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
