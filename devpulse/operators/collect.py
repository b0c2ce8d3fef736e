"""The collector's data work over captured uploads.

An upload is a form body with its receive time. Its log is the URL-decoded
``logString`` parameter; a log is accepted when it is a JSON object with no
repeated top-level key. Accepted logs are stamped with ``ts`` = receive time in epoch
milliseconds and routed to the startup topic when ``type`` is exactly
``"startup"``, otherwise to the event topic. Every step is a narrow projection,
so collecting never shuffles; only "count each upload once" needs a shuffle on
``upload_id``, and aggregates avoid even that by counting distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions import form, jsonlog, timefmt
from devpulse.schemas import EVENT_TOPIC, STARTUP_TEXT_FIELDS, STARTUP_TOPIC

# Outcomes of an upload. The last three are reject reasons, tested in this order.
STARTUP = "startup"
EVENT = "event"
NO_LOG_PARAM = "no_log_param"
BAD_ENCODING = "bad_encoding"
BAD_JSON = "bad_json"


def one_per_upload(uploads: DataFrame) -> DataFrame:
    """Drop exact copies of an upload.

    Rows sharing ``upload_id`` are whole copies, so a plain ``distinct`` over
    the columns the collector reads is exact; it runs as a hash aggregate with
    map-side combining, where ``dropDuplicates(["upload_id"])`` would sort
    every body to keep the first one.
    """
    return uploads.select("upload_id", "received_at", "body").distinct()


def extract_payload(uploads: DataFrame) -> DataFrame:
    """Add ``payload``: the decoded ``logString`` value, NULL if absent or badly encoded,
    and ``has_param``."""
    df = uploads.withColumn("_raw", jsonlog.pinned(form.log_param(F.col("body"))))
    raw = F.col("_raw")
    return df.withColumn("has_param", raw.isNotNull()).withColumn("payload", form.url_decode(raw)).drop("_raw")


def classify(uploads: DataFrame) -> DataFrame:
    """Add the parsed log and the upload's outcome.

    Adds ``keys`` (top-level keys), ``log`` (struct of known members as
    VARIANTs, NULL unless the log is accepted), ``outcome`` (``startup``, ``event`` or a
    reject reason), ``log_type`` (the type as text), ``topic`` for accepted logs,
    ``ts`` (receive time in epoch ms) and ``log_date`` (its UTC date).
    """
    df = extract_payload(uploads).withColumn("keys", jsonlog.object_keys(F.col("payload")))
    ts = timefmt.epoch_ms(F.col("received_at"))
    df = df.withColumn("log", F.when(jsonlog.no_repeats(F.col("keys")), jsonlog.members(F.col("payload"))))
    log_type = jsonlog.member_text(F.col("log"), "type")
    # Only a JSON string reads as the text "startup"; numbers, objects and
    # booleans never do, so comparing the text is exact.
    is_startup = F.coalesce(log_type == "startup", F.lit(False))
    outcome = (
        F.when(~F.col("has_param"), F.lit(NO_LOG_PARAM))
        .when(F.col("payload").isNull(), F.lit(BAD_ENCODING))
        .when(F.col("log").isNull(), F.lit(BAD_JSON))
        .when(is_startup, F.lit(STARTUP))
        .otherwise(F.lit(EVENT))
    )
    return (
        df.withColumn("outcome", outcome)
        .withColumn("log_type", log_type)
        .withColumn(
            "topic",
            F.when(F.col("outcome") == STARTUP, F.lit(STARTUP_TOPIC)).when(
                F.col("outcome") == EVENT, F.lit(EVENT_TOPIC)
            ),
        )
        .withColumn("ts", ts)
        .withColumn("log_date", timefmt.utc_date(ts))
    )


def from_archive(archived: DataFrame) -> DataFrame:
    """Archived logs (``upload_id, log_date, line``) with the columns of ``classify`` and ``stamp`` that later steps use."""
    df = archived.withColumn("log", jsonlog.members(F.col("line")))
    log_type = jsonlog.member_text(F.col("log"), "type")
    is_startup = F.coalesce(log_type == "startup", F.lit(False))
    return df.select(
        "upload_id",
        "log_date",
        F.col("line").alias("value"),
        "log",
        F.when(is_startup, STARTUP).otherwise(EVENT).alias("outcome"),
        F.when(is_startup, STARTUP_TOPIC).otherwise(EVENT_TOPIC).alias("topic"),
        log_type.alias("log_type"),
        jsonlog.integer(jsonlog.field(F.col("log"), "ts")).alias("ts"),
    )


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("topic").isNotNull())


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected uploads: ``upload_id, reason, body``."""
    return classified.where(F.col("topic").isNull()).select(
        "upload_id", F.col("outcome").alias("reason"), "body"
    )


def stamp(classified: DataFrame) -> DataFrame:
    """Add ``value``: the accepted log with ``ts`` set to the receive time.

    Every other key keeps its value, type and nesting; a client ``ts`` is replaced.
    """
    return classified.withColumn(
        "value", jsonlog.with_member(F.col("payload"), F.col("keys"), "ts", F.col("ts").cast("string"))
    )


def collect(uploads: DataFrame) -> DataFrame:
    """Accepted uploads as stamped, routed logs:
    ``upload_id, topic, log_date, log_type, ts, value``."""
    return stamp(accepted(classify(uploads))).select(
        "upload_id", "topic", "log_date", "log_type", "ts", "value"
    )


def startup_rows(classified: DataFrame) -> DataFrame:
    """Accepted startups with a non-empty string ``mid`` as serving-table rows,
    dated by receive time; ``kafka_partition``/``kafka_offset`` stand in as the
    upload id for tie-breaks."""
    log = F.col("log")
    mid = jsonlog.string_or_null(jsonlog.field(log, "mid"))
    rows = classified.where(F.col("outcome") == STARTUP).select(
        mid.alias("mid"),
        *[jsonlog.member_text(log, c).alias(c) for c in STARTUP_TEXT_FIELDS],
        "log_type",
        "ts",
        "log_date",
        timefmt.utc_hour(F.col("ts")).alias("log_hour"),
        F.lit(0).alias("kafka_partition"),
        F.col("upload_id").alias("kafka_offset"),
    )
    return rows.where(F.col("mid").isNotNull() & (F.col("mid") != ""))


def audit(classified: DataFrame) -> DataFrame:
    """Uploads per UTC day and outcome, each ``upload_id`` counted once.

    Copies of an upload share every column, so counting distinct ids per
    (day, outcome) reconciles with the distinct ids of the input; the shuffle
    carries only the three small columns, pre-aggregated on the map side.
    """
    return classified.groupBy("log_date", "outcome").agg(
        F.count_distinct("upload_id").alias("uploads")
    )
