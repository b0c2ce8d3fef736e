"""Jobs over the log topics (``topic_records``) and the seen sets.

Startup jobs filter the startup topic first, so the topic predicate reaches the
Parquet scan, then parse each value once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import decode, dedup, topics
from devpulse.schemas import ACTIVE_COLUMNS, EVENT_TOPIC, STARTUP_TOPIC
from devpulse.sources.tables import read_seen_sets, read_topic_records
from devpulse.sources.topics import topic_values

DEFAULT_SEEN_DATES = ("2024-01-01", "2024-01-02")


def startups(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Valid, decoded startup records with their date and hour in ``tz``."""
    return decode.valid_startups(read_topic_records(spark, tables_dir, STARTUP_TOPIC), tz)


def read_topic_values(spark: SparkSession, tables_dir: str, topic: str = STARTUP_TOPIC) -> DataFrame:
    return topic_values(read_topic_records(spark, tables_dir), topic)


def decode_startup_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.startup_rows(read_topic_records(spark, tables_dir, STARTUP_TOPIC))


def decode_event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.event_rows(read_topic_records(spark, tables_dir, EVENT_TOPIC))


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.rejects(read_topic_records(spark, tables_dir))


def extract_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.extract_fields(read_topic_records(spark, tables_dir), ["type", "mid", "uid", "ts"])


def encode_log_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.encode_startups(startups(spark, tables_dir))


def startup_date_hour(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    return startups(spark, tables_dir, tz).select(
        *decode.RECORD_ID, "mid", "ts", "log_date", "log_hour"
    )


def day_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = startups(spark, tables_dir)
    return s.select(*decode.RECORD_ID, "mid", dedup.day_key(F.col("log_date")).alias("day_key"))


def serving_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded startups as rows of the serving table, in its column order."""
    return startups(spark, tables_dir).select(*ACTIVE_COLUMNS)


def first_startup_per_device_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = dedup.first_startups(startups(spark, tables_dir))
    return first.select("log_date", "mid", "ts", *decode.RECORD_ID)


def read_seen_devices(
    spark: SparkSession, tables_dir: str, dates: tuple[str, ...] = DEFAULT_SEEN_DATES
) -> DataFrame:
    return dedup.read_seen(read_seen_sets(spark, tables_dir), list(dates))


def drop_seen_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    seen = dedup.seen_pairs(read_seen_sets(spark, tables_dir))
    kept = dedup.drop_seen(startups(spark, tables_dir), seen)
    return kept.select(*decode.RECORD_ID, "log_date", "mid", "ts")


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    seen = dedup.seen_pairs(read_seen_sets(spark, tables_dir))
    return dedup.filter_audit(startups(spark, tables_dir), seen)


def late_startups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.late_startups(startups(spark, tables_dir))


def replayed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.replayed_deliveries(read_topic_records(spark, tables_dir))


def startup_dau_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.exact_dau_by_date(startups(spark, tables_dir))


def events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.events_by_type(decode.event_rows(read_topic_records(spark, tables_dir, EVENT_TOPIC)))


def profile_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which keys the open logs carry each day, and with what kinds of values."""
    return topics.field_profile(read_topic_records(spark, tables_dir))


def approx_dau_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.approx_dau_by_date(startups(spark, tables_dir))


def approx_dau_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.approx_devices_by_hour(startups(spark, tables_dir))


# DuckDB statements of the same results as the jobs above, over the tables as views named after
# them. Tests compare each job with its statement.

_PARSED_SQL = """
SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
FROM topic_records {where}
"""

_REASON_SQL = """
CASE WHEN j IS NULL THEN 'bad_json'
     WHEN coalesce(json_type(j, '$.mid') <> 'VARCHAR' OR json_extract_string(j, '$.mid') = '', true) THEN 'no_mid'
     WHEN coalesce(json_type(j, '$.ts') NOT IN ('BIGINT', 'UBIGINT'), true)
          OR TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) IS NULL THEN 'bad_ts'
END
"""

# Valid startup records, decoded, with their UTC date and hour.
VALID_STARTUPS_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts, value,
       json_extract_string(j, '$.type') AS log_type,
       json_extract_string(j, '$.mid') AS mid,
       json_extract_string(j, '$.uid') AS uid,
       json_extract_string(j, '$.appid') AS appid,
       json_extract_string(j, '$.area') AS area,
       json_extract_string(j, '$.os') AS os,
       json_extract_string(j, '$.ch') AS ch,
       json_extract_string(j, '$.vs') AS vs,
       CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts,
       strftime(make_timestamp(CAST(json_extract_string(j, '$.ts') AS BIGINT) * 1000), '%Y-%m-%d') AS log_date,
       strftime(make_timestamp(CAST(json_extract_string(j, '$.ts') AS BIGINT) * 1000), '%H') AS log_hour
FROM ({_PARSED_SQL.format(where="WHERE topic = 'app_startup'")})
WHERE ({_REASON_SQL}) IS NULL
"""

_SEEN_PAIRS_SQL = """
SELECT substr(set_key, 5) AS log_date, mid FROM seen_sets WHERE starts_with(set_key, 'dau:')
"""

READ_TOPIC_VALUES_SQL = """
SELECT kafka_partition, kafka_offset, kafka_ts, value FROM topic_records WHERE topic = 'app_startup'
"""

DECODE_STARTUP_LOGS_SQL = f"""
SELECT kafka_partition, kafka_offset, log_type, mid, uid, appid, area, os, ch, vs, ts FROM ({VALID_STARTUPS_SQL})
"""


def _event_int(key: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{key}') AS INTEGER) END AS {key}"
    )


# Valid event records, decoded.
VALID_EVENTS_SQL = f"""
SELECT kafka_partition, kafka_offset, value,
       json_extract_string(j, '$.type') AS log_type,
       json_extract_string(j, '$.mid') AS mid,
       json_extract_string(j, '$.uid') AS uid,
       json_extract_string(j, '$.appid') AS appid,
       json_extract_string(j, '$.area') AS area,
       json_extract_string(j, '$.os') AS os,
       json_extract_string(j, '$.evid') AS evid,
       {_event_int("pgid")}, {_event_int("npgid")}, {_event_int("itemid")},
       CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts
FROM ({_PARSED_SQL.format(where="WHERE topic = 'app_event'")})
WHERE ({_REASON_SQL}) IS NULL
"""

DECODE_EVENT_LOGS_SQL = f"SELECT * EXCLUDE (value) FROM ({VALID_EVENTS_SQL})"

DECODE_REJECTS_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, reason, value FROM (
  SELECT *, {_REASON_SQL} AS reason FROM ({_PARSED_SQL.format(where="")})
) WHERE reason IS NOT NULL
"""

EXTRACT_LOG_FIELDS_SQL = f"""
SELECT topic, kafka_partition, kafka_offset,
       json_extract_string(j, '$.type') AS type, json_extract_string(j, '$.mid') AS mid,
       json_extract_string(j, '$.uid') AS uid, json_extract_string(j, '$.ts') AS ts
FROM ({_PARSED_SQL.format(where="")})
"""

STARTUP_DATE_HOUR_SQL = f"""
SELECT kafka_partition, kafka_offset, mid, ts, log_date, log_hour FROM ({VALID_STARTUPS_SQL})
"""

DAY_KEYS_SQL = f"""
SELECT kafka_partition, kafka_offset, mid, 'dau:' || log_date AS day_key FROM ({VALID_STARTUPS_SQL})
"""

SERVING_PROJECTION_SQL = f"""
SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts FROM ({VALID_STARTUPS_SQL})
"""

FIRST_STARTUP_PER_DEVICE_DAY_SQL = f"""
SELECT log_date, mid, ts, kafka_partition, kafka_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, kafka_partition, kafka_offset) AS rn
  FROM ({VALID_STARTUPS_SQL})
) WHERE rn = 1
"""

READ_SEEN_DEVICES_SQL = """
SELECT substr(set_key, 5) AS log_date, mid FROM seen_sets WHERE set_key IN ('dau:2024-01-01', 'dau:2024-01-02')
"""

DROP_SEEN_DEVICES_SQL = f"""
SELECT s.kafka_partition, s.kafka_offset, s.log_date, s.mid, s.ts FROM ({VALID_STARTUPS_SQL}) s
ANTI JOIN ({_SEEN_PAIRS_SQL}) p ON p.log_date = s.log_date AND p.mid = s.mid
"""

FILTER_AUDIT_SQL = f"""
SELECT s.log_date, count(*) AS before, count(*) FILTER (WHERE p.mid IS NULL) AS after
FROM ({VALID_STARTUPS_SQL}) s LEFT JOIN ({_SEEN_PAIRS_SQL}) p ON p.log_date = s.log_date AND p.mid = s.mid
GROUP BY s.log_date
"""

LATE_STARTUPS_SQL = f"""
SELECT kafka_partition, kafka_offset, mid, log_date,
       strftime(make_timestamp((epoch_us(kafka_ts) // 1000) * 1000), '%Y-%m-%d') AS arrival_date,
       epoch_us(kafka_ts) // 1000 - ts AS delay_ms
FROM ({VALID_STARTUPS_SQL})
WHERE log_date < strftime(make_timestamp((epoch_us(kafka_ts) // 1000) * 1000), '%Y-%m-%d')
"""

REPLAYED_DELIVERIES_SQL = """
SELECT topic, value, copies, first_partition, first_offset FROM (
  SELECT topic, value, kafka_partition AS first_partition, kafka_offset AS first_offset,
         count(*) OVER (PARTITION BY topic, value) AS copies,
         row_number() OVER (PARTITION BY topic, value ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
  FROM topic_records WHERE value IS NOT NULL
) WHERE rn = 1 AND copies >= 2
"""

STARTUP_DAU_BY_DATE_SQL = f"""
SELECT log_date, count(DISTINCT mid) AS dau FROM ({VALID_STARTUPS_SQL}) GROUP BY log_date
"""

# The sketches are exact below 16,384 devices per group, so the exact count is the expected estimate.
APPROX_DAU_BY_DATE_SQL = f"""
SELECT log_date, count(DISTINCT mid) AS dau_estimate FROM ({VALID_STARTUPS_SQL}) GROUP BY log_date
"""

APPROX_DAU_BY_HOUR_SQL = f"""
SELECT log_date, log_hour, count(DISTINCT mid) AS devices_estimate FROM ({VALID_STARTUPS_SQL})
GROUP BY log_date, log_hour
"""

EVENTS_BY_TYPE_SQL = f"""
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date, evid,
       count(*) AS events, count(DISTINCT mid) AS devices
FROM ({DECODE_EVENT_LOGS_SQL}) GROUP BY ALL
"""

PROFILE_LOG_FIELDS_SQL = f"""
WITH logs AS (
  SELECT topic, strftime(make_timestamp((epoch_us(kafka_ts) // 1000) * 1000), '%Y-%m-%d') AS log_date, j
  FROM ({_PARSED_SQL.format(where="")}) WHERE j IS NOT NULL AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
), fields AS (
  SELECT topic, log_date, e.key, CASE WHEN e.type = 'VARCHAR' THEN 'string' WHEN e.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
                                      THEN lower(e.type) ELSE 'number' END AS kind
  FROM logs, json_each(logs.j) e
)
SELECT topic, log_date, key, kind,
       key IN ('type', 'mid', 'uid', 'os', 'appid', 'area', 'ts') OR (topic = 'app_startup' AND key IN ('ch', 'vs'))
         OR (topic = 'app_event' AND key IN ('evid', 'pgid', 'npgid', 'itemid')) AS known,
       count(*) AS records
FROM fields GROUP BY ALL
"""
