"""Collector jobs over captured uploads (``log_uploads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions import jsonlog
from devpulse.operators import collect as ops
from devpulse.operators import metrics
from devpulse.operators.dedup import DEVICE_DAY
from devpulse.session import work_dir
from devpulse.sources import stores
from devpulse.sources.tables import read_log_uploads


def classify_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.classify(ops.one_per_upload(read_log_uploads(spark, tables_dir)))


def extract_upload_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    uploads = ops.one_per_upload(read_log_uploads(spark, tables_dir))
    return ops.extract_payload(uploads).select("upload_id", "payload")


def upload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rejected(classify_uploads(spark, tables_dir))


def stamp_receive_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    stamped = ops.collect(ops.one_per_upload(read_log_uploads(spark, tables_dir)))
    return stamped.select("upload_id", "ts", "value")


def route_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``upload_id, log_type, topic`` of accepted uploads; copies are dropped after the long bodies are."""
    accepted = ops.accepted(ops.classify(read_log_uploads(spark, tables_dir).select("upload_id", "received_at", "body")))
    return accepted.select("upload_id", "log_type", "topic").distinct()


def collect_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads per UTC day and outcome; copies are counted once without a
    separate deduplication shuffle."""
    classified = ops.classify(read_log_uploads(spark, tables_dir).select("upload_id", "received_at", "body"))
    return ops.audit(classified).select("log_date", "outcome", "uploads")


def run_collect(
    uploads: DataFrame, archive_path: str, topics_path: str, quarantine_path: str, load: str | None = None
) -> None:
    """Stamp, archive and route captured uploads; quarantine bad ones.

    The classified uploads are checkpointed once, then feed the three sinks
    without being recomputed. ``load`` names the input, by default after the upload ids that it holds.
    A rerun of a load replaces or completes what it wrote, whatever it had reached; other loads of the
    same days stay, and uploads that they have brought already are left out.
    """
    spark = uploads.sparkSession
    classified = ops.classify(ops.one_per_upload(uploads))
    staged = ops.stamp(classified).select(
        "upload_id", F.col("outcome").alias("reason"), "topic", "log_date", "value", "body"
    ).checkpoint(eager=True)
    if load is None:
        count, total = staged.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("upload_id"), F.lit(1 << 40)))).first()
        load = f"{count}-{total or 0:x}"
    dates = [date for (date,) in staged.select("log_date").distinct().collect()]
    others = stores.collected_elsewhere(spark, topics_path, quarantine_path, dates, load)
    staged = staged.join(others, ["log_date", "upload_id"], "left_anti").checkpoint(eager=True)
    logs = staged.where(F.col("topic").isNotNull())
    stores.archive_logs(logs, archive_path, load)
    stores.append_topic_files(logs, topics_path, load)
    bad = staged.where(F.col("topic").isNull()).select("upload_id", "reason", "body", "log_date", F.lit(load).alias("load"))
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date", "load").parquet(
        quarantine_path
    )


def collect_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector into fresh stores and read the topics back:
    ``upload_id, topic, log_date, value``."""
    root = work_dir(spark, "collect")
    run_collect(read_log_uploads(spark, tables_dir), f"{root}/archive", f"{root}/topics", f"{root}/quarantine")
    return stores.read_topic_files(spark, f"{root}/topics").select("upload_id", "topic", "log_date", "value")


def write_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish stamped logs to topic files and read back ``upload_id, topic, value``."""
    path = work_dir(spark, "topics")
    stores.append_topic_files(stamped_logs(spark, tables_dir).checkpoint(eager=True), path)
    return stores.read_topic_files(spark, path).select("upload_id", "topic", "value")


def stamped_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``upload_id, topic, log_date, value`` of every accepted upload."""
    logs = ops.collect(ops.one_per_upload(read_log_uploads(spark, tables_dir)))
    return logs.select("upload_id", "topic", "log_date", "value")


def archive_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive stamped logs by UTC day and read the archive back as ``upload_id, log_date, line``."""
    path = work_dir(spark, "archive")
    stores.archive_logs(stamped_logs(spark, tables_dir), path)
    return stores.read_archive(spark, path)


def dau_from_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active and new devices straight from uploads.

    A startup is an accepted upload whose type is exactly ``startup`` and whose
    ``mid`` is a non-empty string, dated by its receive time. Copies and client
    retries collapse in the distinct (log_date, mid) aggregate.
    """
    classified = ops.classify(read_log_uploads(spark, tables_dir).select("upload_id", "received_at", "body"))
    mid = jsonlog.field(F.col("log"), "mid")
    starts = classified.where(F.col("outcome") == ops.STARTUP).select(
        "log_date", jsonlog.string_or_null(mid).alias("mid")
    )
    starts = starts.where(F.col("mid").isNotNull() & (F.col("mid") != ""))
    return metrics.dau_and_new_by_date(starts.select(*DEVICE_DAY)).select("log_date", "dau", "new_devices")


# DuckDB statements of the same results, for the jobs above whose output is
# plain text and numbers, over the tables as views named after them. Tests compare each job
# with its statement.

# Every distinct upload with its payload, parsed log, outcome, type and UTC date.
CLASSIFIED_UPLOADS_SQL = """
WITH u AS (SELECT DISTINCT upload_id, received_at, body FROM log_uploads),
p AS (
  SELECT upload_id, received_at, body,
         CASE WHEN regexp_extract(body, '(?:^|&)logString(=[^&]*)?(?:&|$)', 0) <> ''
              THEN substr(regexp_extract(body, '(?:^|&)logString(=[^&]*)?(?:&|$)', 1), 2) END AS raw
  FROM u
),
d AS (
  SELECT *,
         CASE WHEN raw IS NOT NULL
               AND NOT regexp_matches(raw, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
              THEN url_decode(replace(raw, '+', ' ')) END AS payload
  FROM p
),
j AS (
  SELECT *,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
               AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
              THEN payload::JSON END AS log
  FROM d
)
SELECT upload_id, body, payload, log, epoch_us(received_at) // 1000 AS ts,
       CASE WHEN raw IS NULL THEN 'no_log_param'
            WHEN payload IS NULL THEN 'bad_encoding'
            WHEN log IS NULL THEN 'bad_json'
            WHEN json_type(log, '$.type') = 'VARCHAR' AND json_extract_string(log, '$.type') = 'startup'
              THEN 'startup'
            ELSE 'event' END AS outcome,
       json_extract_string(log, '$.type') AS log_type,
       strftime(make_timestamp((epoch_us(received_at) // 1000) * 1000), '%Y-%m-%d') AS log_date
FROM j
"""

EXTRACT_UPLOAD_PAYLOAD_SQL = f"SELECT upload_id, payload FROM ({CLASSIFIED_UPLOADS_SQL})"

UPLOAD_REJECTS_SQL = f"""
SELECT upload_id, outcome AS reason, body FROM ({CLASSIFIED_UPLOADS_SQL})
WHERE outcome NOT IN ('startup', 'event')
"""

ROUTE_BY_TYPE_SQL = f"""
SELECT upload_id, log_type, CASE outcome WHEN 'startup' THEN 'app_startup' ELSE 'app_event' END AS topic
FROM ({CLASSIFIED_UPLOADS_SQL}) WHERE outcome IN ('startup', 'event')
"""

COLLECT_AUDIT_SQL = f"""
SELECT log_date, outcome, count(DISTINCT upload_id) AS uploads FROM ({CLASSIFIED_UPLOADS_SQL})
GROUP BY log_date, outcome
"""

DAU_FROM_UPLOADS_SQL = f"""
WITH s AS (
  SELECT DISTINCT log_date, json_extract_string(log, '$.mid') AS mid FROM ({CLASSIFIED_UPLOADS_SQL})
  WHERE outcome = 'startup' AND json_type(log, '$.mid') = 'VARCHAR' AND json_extract_string(log, '$.mid') <> ''
),
f AS (SELECT mid, min(log_date) AS first_date FROM s GROUP BY mid)
SELECT s.log_date, count(*) AS dau, count(*) FILTER (WHERE s.log_date = f.first_date) AS new_devices
FROM s JOIN f USING (mid) GROUP BY s.log_date
"""
