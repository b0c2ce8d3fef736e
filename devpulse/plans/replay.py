"""Rebuilding days from the raw archive.

The archive is written before everything else and holds every accepted log, so the topics,
the serving table and the seen sets of any day can be made from it again. Days are rebuilt a few at a time and
noted when they are finished. A run that was stopped goes on with the rest; the days that it was at are
rebuilt again, to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import collect as ops
from devpulse.operators import dedup
from devpulse.plans.collect import CLASSIFIED_UPLOADS_SQL, stamped_logs
from devpulse.plans.maintenance import load_actives_store, load_seen_store
from devpulse.schemas import ACTIVE_COLUMNS
from devpulse.session import checkpoint_root, work_dir
from devpulse.sources import stores

#: Days rebuilt by one set of Spark jobs. More are faster, fewer lose less when a run stops.
DAYS_AT_ONCE = 7


def replay_days(
    spark: SparkSession,
    archive: str,
    topics: str,
    actives: str,
    seen: str,
    progress: str,
    dates: list[str] | None = None,
    days_at_once: int = DAYS_AT_ONCE,
) -> list[str]:
    """Rebuild ``dates`` (default: all in the archive) in the stores at ``topics``, ``actives`` and ``seen``.

    Records that a topic lacks are added to it. A day's serving rows and seen set give way to one row for each device
    with a startup in the archive, its earliest, and to these devices. Dates that the archive lacks are skipped.
    ``progress`` is a folder for the finished days of this run; a new run needs a new one. Returns the days rebuilt.
    """
    checkpoint_root(spark)
    done = {row["value"] for row in stores.read_lines(spark, progress).collect()}
    wanted = [d for d in stores.archived_dates(spark, archive) if (dates is None or d in dates) and d not in done]
    for at in range(0, len(wanted), days_at_once):
        days = wanted[at : at + days_at_once]
        logs = ops.from_archive(stores.read_archive(spark, archive, days).distinct()).checkpoint(eager=True)
        stores.append_topic_files(logs.select("upload_id", "topic", "log_date", "value"), topics)
        firsts = dedup.first_startups(ops.startup_rows(logs)).select(*ACTIVE_COLUMNS).checkpoint(eager=True)
        stores.replace_partitions(firsts, actives, "log_date", days)
        sets = firsts.select("mid", F.lit(None).cast("long").alias("added_by"), dedup.day_key(F.col("log_date")).alias("set_key"))
        stores.replace_partitions(sets, seen, "set_key", [dedup.DAY_KEY_PREFIX + d for d in days])
        spark.createDataFrame([(d,) for d in days], "value string").coalesce(1).write.mode("append").text(progress)
    return wanted


def replay_archive(spark: SparkSession, tables_dir: str, dates: list[str] | None = None) -> DataFrame:
    """Archive all uploads, rebuild ``dates`` of the stored tables from the archive, and return the serving table."""
    root = work_dir(spark, "replay")
    archive, actives, seen = f"{root}/archive", f"{root}/actives", f"{root}/seen"
    stores.archive_logs(stamped_logs(spark, tables_dir), archive)
    load_actives_store(spark, tables_dir, actives)
    load_seen_store(spark, tables_dir, seen)
    replay_days(spark, archive, f"{root}/topics", actives, seen, f"{root}/progress", dates)
    return stores.read_actives(spark, actives)


# A DuckDB statement of the same result, over the tables as views named after them. A test compares the two.
REPLAY_ARCHIVE_SQL = f"""
WITH archived AS (SELECT * FROM ({CLASSIFIED_UPLOADS_SQL}) WHERE outcome IN ('startup', 'event')),
     startups AS (
  SELECT json_extract_string(log, '$.mid') AS mid, json_extract_string(log, '$.uid') AS uid,
         json_extract_string(log, '$.appid') AS appid, json_extract_string(log, '$.area') AS area,
         json_extract_string(log, '$.os') AS os, json_extract_string(log, '$.ch') AS ch, log_type,
         json_extract_string(log, '$.vs') AS vs, log_date,
         strftime(make_timestamp(ts * 1000), '%H') AS log_hour, ts, upload_id
  FROM archived WHERE outcome = 'startup' AND json_type(log, '$.mid') = 'VARCHAR'
)
SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts FROM active_devices
WHERE log_date NOT IN (SELECT log_date FROM archived)
UNION ALL
SELECT * EXCLUDE (upload_id, place) FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, upload_id) AS place FROM startups WHERE mid <> ''
) WHERE place = 1
"""
