"""Topic records to typed log rows.

A record is valid when its value is a JSON object whose ``mid`` is a non-empty
JSON string and whose ``ts`` is a JSON integer (epoch ms). Others are rejected
with the first failing reason. Each value's known members are parsed once, each as a VARIANT with its JSON type, so a number in a
text field keeps its digits and a quoted ``ts`` is caught.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions import jsonlog, timefmt
from devpulse.schemas import EVENT_INT_FIELDS, EVENT_TEXT_FIELDS, STARTUP_TEXT_FIELDS

RECORD_ID = ["kafka_partition", "kafka_offset"]


def parsed(records: DataFrame, value: str = "value", names=jsonlog.LOG_MEMBERS) -> DataFrame:
    """Add ``log``: the struct of members of a valid JSON object, else NULL."""
    return records.withColumn("log", jsonlog.members(F.col(value), names))


def check(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``log`` (the parsed value) and ``reason`` (NULL for a valid record)."""
    return parsed(records, value).withColumn("reason", jsonlog.reject_reason(F.col("log")))


def _valid(records: DataFrame) -> DataFrame:
    checked = check(records)
    return checked.where(F.col("reason").isNull()).withColumn(
        "mid", F.variant_get(jsonlog.field(F.col("log"), "mid"), "$", "string")
    ).withColumn("ts", F.try_variant_get(jsonlog.field(F.col("log"), "ts"), "$", "bigint"))


def _text(name: str) -> Column:
    return jsonlog.member_text(F.col("log"), name).alias(name)


def with_date_hour(df: DataFrame, tz: str = "UTC", ms: str = "ts") -> DataFrame:
    """Add ``log_date`` and ``log_hour`` of the epoch-ms column on the clock of ``tz``."""
    return df.withColumn("log_date", timefmt.local_date(F.col(ms), tz)).withColumn(
        "log_hour", timefmt.local_hour(F.col(ms), tz)
    )


def valid_startups(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Valid startup records, decoded, with their date and hour.

    Columns: ``kafka_partition, kafka_offset, kafka_ts, log_type, mid, uid, appid,
    area, os, ch, vs, ts, log_date, log_hour``. ``records`` should hold the
    startup topic only; redelivered copies each give a row.
    """
    df = _valid(records).select(
        *RECORD_ID,
        "kafka_ts",
        _text("type").alias("log_type"),
        "mid",
        *[_text(c) for c in STARTUP_TEXT_FIELDS],
        "ts",
    )
    return with_date_hour(df, tz)


def _checked(records: DataFrame, texts: list[str], ints: list[str], tz: str) -> DataFrame:
    """Every record with its reject ``reason`` (NULL when valid), its ``value``, and its
    members (NULL for rejects): one parse feeds both the rejects and the valid rows. A ``ts``
    outside the years 1 to 9999 has no date to be stored under and is rejected too."""
    checked = check(records)
    ok, log = F.col("reason").isNull(), F.col("log")
    df = checked.select(
        "topic",
        *RECORD_ID,
        "kafka_ts",
        "value",
        "reason",
        F.when(ok, _text("type")).alias("log_type"),
        F.when(ok, F.variant_get(jsonlog.field(log, "mid"), "$", "string")).alias("mid"),
        *[F.when(ok, _text(c)).alias(c) for c in texts],
        *[F.when(ok, jsonlog.integer(jsonlog.field(log, c), "int")).alias(c) for c in ints],
        F.when(ok, F.try_variant_get(jsonlog.field(log, "ts"), "$", "bigint")).alias("ts"),
    )
    undatable = F.col("reason").isNull() & F.col("log_date").isNull()
    return with_date_hour(df, tz).withColumn("reason", F.when(undatable, jsonlog.UNDATABLE_TS).otherwise(F.col("reason")))


def checked_startups(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Startup records, valid or with a ``reason``, with the columns of ``valid_startups``."""
    return _checked(records, STARTUP_TEXT_FIELDS, [], tz)


def checked_events(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Event records, valid or with a ``reason``, with the columns of ``event_rows``, date and hour."""
    return _checked(records, EVENT_TEXT_FIELDS, EVENT_INT_FIELDS, tz)


def startup_rows(records: DataFrame) -> DataFrame:
    """Typed startup rows as the startup decoder emits them."""
    return valid_startups(records).select(
        *RECORD_ID, "log_type", "mid", *STARTUP_TEXT_FIELDS, "ts"
    )


def event_rows(records: DataFrame, *more: Column) -> DataFrame:
    """Typed event rows: text fields, and page and item numbers that fit in 32 bits; then ``more``
    columns made from those of ``records``."""
    log = F.col("log")
    ints = [jsonlog.integer(jsonlog.field(log, c), "int").alias(c) for c in EVENT_INT_FIELDS]
    return _valid(records).select(
        *RECORD_ID,
        _text("type").alias("log_type"),
        "mid",
        *[_text(c) for c in EVENT_TEXT_FIELDS],
        *ints,
        "ts",
        *more,
    )


def rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded: ``topic, kafka_partition, kafka_offset, reason, value``."""
    return check(records).where(F.col("reason").isNotNull()).select(
        "topic", *RECORD_ID, "reason", "value"
    )


def extract_fields(records: DataFrame, keys: list[str]) -> DataFrame:
    """Named top-level keys of each value as text, without a schema.

    A string as is, a number as its JSON text, true/false, objects and arrays as
    JSON text; NULL for JSON null, a missing key or a value that is not an object.
    """
    log = jsonlog.members(F.col("value"), keys, typed=())
    return records.withColumn("log", log).select(
        "topic", *RECORD_ID, *[jsonlog.field(F.col("log"), k).alias(k) for k in keys]
    )


def encode_startups(startups: DataFrame) -> DataFrame:
    """Startup rows back to one-line JSON logs keyed as the collector's logs are.

    ``type, mid, uid, os, appid, area, ch, vs`` as strings and ``ts`` as an
    integer; NULL members are left out (``to_json`` drops NULL struct fields).
    """
    body = F.struct(
        F.col("log_type").alias("type"),
        "mid",
        "uid",
        "os",
        "appid",
        "area",
        "ch",
        "vs",
        "ts",
    )
    return startups.select(*RECORD_ID, F.to_json(body).alias("json"))
