"""Report jobs over the serving table (``active_devices``) and the report log.

Each job takes a session and a folder of tables and returns a lazy DataFrame.
``date`` arguments are compared with the stored ``log_date`` exactly, as the
report service receives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.dates import is_calendar_date
from devpulse.operators import bitmaps, metrics, reports
from devpulse.session import checkpoint_root, work_dir
from devpulse.sources import activity
from devpulse.sources.tables import read_active_devices, read_report_requests

DEFAULT_DATE = "2023-12-19"


def active_rows_on_date(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Every stored row of one date, repeats included."""
    return metrics.on_date(read_active_devices(spark, tables_dir), date)


def scan_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table as stored, with its declared column types."""
    return read_active_devices(spark, tables_dir)


def dau_total(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    return metrics.dau_total(read_active_devices(spark, tables_dir), date)


def dau_total_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.dau_total_by_date(read_active_devices(spark, tables_dir))


def dau_by_hour(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    return metrics.dau_by_hour(read_active_devices(spark, tables_dir), date)


def dau_hour_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.dau_hour_map(read_active_devices(spark, tables_dir))


def dau_hour_report(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    return metrics.dau_hour_report(read_active_devices(spark, tables_dir), date)


def dau_hour_map_json(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    report = metrics.dau_hour_report(read_active_devices(spark, tables_dir), date)
    return report.select("log_date", metrics.hours_json(report["hours"]).alias("json"))


def active_table_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: active devices, new devices and the hourly split."""
    return metrics.table_report(read_active_devices(spark, tables_dir))


def dau_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.dau_by_dims(read_active_devices(spark, tables_dir), ["area"])


def dau_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.dau_by_dims(read_active_devices(spark, tables_dir), ["ch"])


def dau_by_os_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.dau_by_dims(read_active_devices(spark, tables_dir), ["os", "vs"])


def new_devices(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    return metrics.new_devices(read_active_devices(spark, tables_dir), date)


def new_devices_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = metrics.dau_and_new_by_date(read_active_devices(spark, tables_dir))
    return counts.select("log_date", "new_devices")


def returning_devices_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.dau_and_new_by_date(read_active_devices(spark, tables_dir))


def device_first_active_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.device_history(read_active_devices(spark, tables_dir))


def realtime_total(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    return metrics.realtime_total(read_active_devices(spark, tables_dir), date)


def realtime_total_report(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """The metric list in publication order (``dau`` then ``new_mid``)."""
    return realtime_total(spark, tables_dir, date).orderBy("position").select("id", "name", "value")


def realtime_total_json(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    return metrics.realtime_total_json(read_active_devices(spark, tables_dir), date)


def next_day_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.next_day_retention(read_active_devices(spark, tables_dir))


def rolling_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``log_date, dau, wau, mau``: devices active on each date, and in the 7 and 30 days that end with it."""
    checkpoint_root(spark)
    days = read_active_devices(spark, tables_dir).where(is_calendar_date(F.col("log_date")))
    path = work_dir(spark, "activity")
    activity.index_days(days, path)
    return bitmaps.active_in_spans(activity.read_day_bitmaps(spark, path), {"dau": 1, "wau": 7, "mau": 30})


def validate_report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.validate_dates(read_report_requests(spark, tables_dir))


def answer_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    actives = read_active_devices(spark, tables_dir)
    return reports.answer(read_report_requests(spark, tables_dir), actives)


# DuckDB statements of the same results as the jobs above, over the tables as views named after
# them, with the default date. Tests compare each job with its statement.

_KEPT_HOURS_SQL = """
WITH kept AS (
  SELECT log_date, mid, log_hour,
         row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, log_hour) AS rn
  FROM active_devices {where}
)
SELECT log_date, log_hour, count(*) AS dau FROM kept WHERE rn = 1 GROUP BY log_date, log_hour
"""

ACTIVE_ROWS_ON_DATE_SQL = """
SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts
FROM active_devices WHERE log_date = '2023-12-19'
"""

SCAN_ACTIVE_DEVICES_SQL = """
SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts FROM active_devices
"""

DAU_TOTAL_SQL = """
SELECT '2023-12-19' AS log_date, count(DISTINCT mid) AS dau
FROM active_devices WHERE log_date = '2023-12-19'
"""

DAU_TOTAL_BY_DATE_SQL = """
SELECT log_date, count(DISTINCT mid) AS dau FROM active_devices GROUP BY log_date
"""

DAU_BY_HOUR_SQL = (
    "SELECT log_hour, dau FROM ("
    + _KEPT_HOURS_SQL.format(where="WHERE log_date = '2023-12-19'")
    + ")"
)

DAU_HOUR_MAP_SQL = (
    "SELECT log_date, map_from_entries(list(struct_pack(key := log_hour, value := dau) ORDER BY log_hour)) AS hours"
    " FROM (" + _KEPT_HOURS_SQL.format(where="") + ") GROUP BY log_date"
)

DAU_HOUR_MAP_JSON_SQL = (
    "SELECT '2023-12-19' AS log_date,"
    " '{' || coalesce(string_agg('\"' || log_hour || '\":' || dau, ',' ORDER BY log_hour), '') || '}' AS json"
    " FROM (" + _KEPT_HOURS_SQL.format(where="WHERE log_date = '2023-12-19'") + ")"
)


def _by_dims_sql(dims: list[str]) -> str:
    cols = ", ".join(dims)
    order = ", ".join(f"{d} NULLS LAST" for d in dims)
    return f"""
WITH kept AS (
  SELECT log_date, mid, {cols},
         row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, {order}) AS rn
  FROM active_devices
)
SELECT log_date, {cols}, count(*) AS dau FROM kept WHERE rn = 1 GROUP BY log_date, {cols}
"""


DAU_BY_AREA_SQL = _by_dims_sql(["area"])
DAU_BY_CHANNEL_SQL = _by_dims_sql(["ch"])
DAU_BY_OS_VERSION_SQL = _by_dims_sql(["os", "vs"])

_FIRSTS_SQL = "SELECT mid, min(log_date) AS first_date FROM active_devices GROUP BY mid"

NEW_DEVICES_SQL = f"""
SELECT '2023-12-19' AS log_date, count(*) AS new_devices
FROM ({_FIRSTS_SQL}) WHERE first_date = '2023-12-19'
"""

RETURNING_DEVICES_BY_DATE_SQL = f"""
WITH days AS (SELECT log_date, count(DISTINCT mid) AS dau FROM active_devices GROUP BY log_date),
     news AS (SELECT first_date AS log_date, count(*) AS n FROM ({_FIRSTS_SQL}) GROUP BY first_date)
SELECT d.log_date, d.dau, coalesce(n.n, 0) AS new_devices, d.dau - coalesce(n.n, 0) AS returning
FROM days d LEFT JOIN news n USING (log_date)
"""

NEW_DEVICES_BY_DATE_SQL = (
    "SELECT log_date, new_devices FROM (" + RETURNING_DEVICES_BY_DATE_SQL + ")"
)

DEVICE_FIRST_ACTIVE_DATE_SQL = """
SELECT mid, min(log_date) AS first_date, max(log_date) AS last_date, count(DISTINCT log_date) AS active_days
FROM active_devices GROUP BY mid
"""

_TOTALS_SQL = f"""
SELECT (SELECT count(DISTINCT mid) FROM active_devices WHERE log_date = '2023-12-19') AS dau,
       (SELECT count(*) FROM ({_FIRSTS_SQL}) WHERE first_date = '2023-12-19') AS new_mid
"""

REALTIME_TOTAL_SQL = f"""
SELECT 1 AS position, 'dau' AS id, '新增日活' AS name, dau AS value FROM ({_TOTALS_SQL})
UNION ALL
SELECT 2, 'new_mid', '新增设备', new_mid FROM ({_TOTALS_SQL})
"""

REALTIME_TOTAL_REPORT_SQL = "SELECT id, name, value FROM (" + REALTIME_TOTAL_SQL + ") ORDER BY position"

REALTIME_TOTAL_JSON_SQL = f"""
SELECT '2023-12-19' AS log_date,
       '[{{"id":"dau","name":"新增日活","value":' || dau || '}},'
       || '{{"id":"new_mid","name":"新增设备","value":' || new_mid || '}}]' AS json
FROM ({_TOTALS_SQL})
"""

VALIDATE_REPORT_DATES_SQL = """
SELECT request_id, endpoint, date_param,
       coalesce(regexp_full_match(date_param, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND substr(date_param, 1, 4) <> '0000'
                AND try_strptime(date_param, '%Y-%m-%d') IS NOT NULL, false) AS valid
FROM report_requests
"""

ANSWER_REPORT_REQUESTS_SQL = f"""
WITH firsts AS ({_FIRSTS_SQL}),
days AS (SELECT log_date, count(DISTINCT mid) AS dau FROM active_devices GROUP BY log_date),
news AS (SELECT first_date AS log_date, count(*) AS n FROM firsts GROUP BY first_date),
hours AS ({_KEPT_HOURS_SQL.format(where="")}),
hour_json AS (
  SELECT log_date, '{{' || string_agg('"' || log_hour || '":' || dau, ',' ORDER BY log_hour) || '}}' AS j
  FROM hours GROUP BY log_date
)
SELECT r.request_id, r.endpoint,
  CASE
    WHEN r.date_param IS NULL THEN NULL
    WHEN r.endpoint = '/realtime/total' THEN
      '[{{"id":"dau","name":"新增日活","value":' || coalesce(d.dau, 0) || '}},'
      || '{{"id":"new_mid","name":"新增设备","value":' || coalesce(n.n, 0) || '}}]'
    WHEN r.endpoint = '/realtime/hour' THEN coalesce(h.j, '{{}}')
  END AS response
FROM report_requests r
LEFT JOIN days d ON d.log_date = r.date_param
LEFT JOIN news n ON n.log_date = r.date_param
LEFT JOIN hour_json h ON h.log_date = r.date_param
"""

DAU_HOUR_REPORT_SQL = (
    "SELECT '2023-12-19' AS log_date,"
    " coalesce(map_from_entries(list(struct_pack(key := log_hour, value := dau) ORDER BY log_hour)),"
    " MAP {}::MAP(VARCHAR, BIGINT)) AS hours"
    " FROM (" + _KEPT_HOURS_SQL.format(where="WHERE log_date = '2023-12-19'") + ")"
)

NEXT_DAY_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT log_date, mid FROM active_devices)
SELECT d.log_date, count(*) AS dau, count(n.mid) AS retained
FROM days d
LEFT JOIN days n
  ON n.mid = d.mid
 AND n.log_date = strftime(CAST(try_strptime(d.log_date, '%Y-%m-%d') AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d')
GROUP BY d.log_date
"""

ACTIVE_TABLE_REPORT_SQL = """
WITH days AS (
  SELECT log_date, mid, arg_min(log_hour, (ts, log_hour)) AS log_hour,
         log_date = min(log_date) OVER (PARTITION BY mid) AS is_new
  FROM active_devices GROUP BY log_date, mid
), hours AS (
  SELECT log_date, log_hour, count(*) AS dau, count(*) FILTER (WHERE is_new) AS new_devices FROM days GROUP BY ALL
)
SELECT log_date, sum(dau)::BIGINT AS dau, sum(new_devices)::BIGINT AS new_devices, map(list(log_hour), list(dau)) AS hours
FROM hours GROUP BY log_date
"""

ROLLING_ACTIVE_DEVICES_SQL = """
WITH days AS (
  SELECT DISTINCT CAST(log_date AS DATE) AS d, mid FROM active_devices
  WHERE regexp_full_match(log_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(log_date AS DATE) IS NOT NULL
)
SELECT strftime(t.d, '%Y-%m-%d') AS log_date, count(DISTINCT s.mid) FILTER (WHERE s.d = t.d) AS dau,
       count(DISTINCT s.mid) FILTER (WHERE s.d > t.d - 7) AS wau, count(DISTINCT s.mid) AS mau
FROM (SELECT DISTINCT d FROM days) t JOIN days s ON s.d BETWEEN t.d - 29 AND t.d GROUP BY t.d
"""
