"""Schemas of the tables and logs. Every read passes one of these, so nothing is
inferred from data (partition values such as ``log_hour = '07'`` stay strings)."""

from __future__ import annotations

from pyspark.sql import types as T

LOG_UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_time", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The serving table of active device-days, in its column order.
ACTIVE_COLUMNS = [
    "mid",
    "uid",
    "appid",
    "area",
    "os",
    "ch",
    "log_type",
    "vs",
    "log_date",
    "log_hour",
    "ts",
]
ACTIVE_DEVICES = T.StructType(
    [T.StructField(c, T.LongType() if c == "ts" else T.StringType()) for c in ACTIVE_COLUMNS]
)

SEEN_SETS = T.StructType(
    [T.StructField("set_key", T.StringType()), T.StructField("mid", T.StringType())]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("date_param", T.StringType()),
    ]
)

TABLES = {
    "log_uploads": LOG_UPLOADS,
    "topic_records": TOPIC_RECORDS,
    "active_devices": ACTIVE_DEVICES,
    "seen_sets": SEEN_SETS,
    "report_requests": REPORT_REQUESTS,
}

# Topic names.
STARTUP_TOPIC = "app_startup"
EVENT_TOPIC = "app_event"

# Text fields of a startup log and of an event log, besides type, mid and ts.
STARTUP_TEXT_FIELDS = ["uid", "appid", "area", "os", "ch", "vs"]
EVENT_TEXT_FIELDS = ["uid", "appid", "area", "os", "evid"]
EVENT_INT_FIELDS = ["pgid", "npgid", "itemid"]

# Every key that the logs of each topic are defined to carry.
KNOWN_FIELDS = {
    STARTUP_TOPIC: ["type", "mid", "ts", *STARTUP_TEXT_FIELDS],
    EVENT_TOPIC: ["type", "mid", "ts", *EVENT_TEXT_FIELDS, *EVENT_INT_FIELDS],
}

# Prefix of a seen-set key: "dau:" followed by the date.
DAY_KEY_PREFIX = "dau:"
