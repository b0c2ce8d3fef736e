"""Reports on the use of the app and the fields of its logs, and finding what belongs to a device."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from devpulse.operators import topics
from devpulse.operators.erasure import belongs_to


def test_field_kinds_of_unusual_logs(spark):
    """Made-up logs with nested repeated keys, odd key names and values that look like other kinds."""
    logs = ['{"a":{"b":1,"b":2}, " ":null,"":"1","t\\u0073": -5,"x":[ {} ],"y": true}'] * 2
    logs += ['{"a":1.5e400,"A":"null"}', '{"a":1,"a":2}', '{"a":NaN}', "[1]", '{"a":1} x', "{}", None]
    df = spark.createDataFrame([("t", v) for v in logs], "topic string, value string").withColumn("kafka_ts", F.timestamp_seconds(F.lit(0)))
    got = {(r.key, r.kind): r.records for r in topics.field_profile(df).collect()}
    kinds = {"a": "object", " ": "null", "": "string", "ts": "number", "x": "array", "y": "boolean"}
    assert got == {(key, kind): 2 for key, kind in kinds.items()} | {("a", "number"): 1, ("A", "string"): 1}


def test_devices_are_found_in_any_text(spark):
    """Made-up bodies, some of them broken."""
    bodies = ['logString={"mid":"m1"}', "logString=%7B%22mid%22%3A%22m1%22", "x=%zz%22m1%22", '"a"m1"b"', 'x="m10"&y="M1"', "m1", '"m1', None, ""]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(belongs_to("log_uploads", ["zz", "m1"])).collect()] == [True] * 4 + [False] * 5
    quoted = df.select(belongs_to("log_uploads", ['a"m1']))
    assert [i for i, r in enumerate(quoted.collect()) if r[0]] == [3]
