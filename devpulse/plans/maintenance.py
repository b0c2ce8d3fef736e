"""Jobs that load, merge and repair the serving table and the seen sets.

Jobs that write run against stores in a fresh folder under the session's
checkpoint folder: the given tables are loaded into partitioned stores first,
the job writes there, and the stores are read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import dedup, repair
from devpulse.plans.topics import VALID_STARTUPS_SQL, startups
from devpulse.schemas import ACTIVE_COLUMNS
from devpulse.session import work_dir
from devpulse.sources import stores
from devpulse.sources.tables import read_active_devices, read_seen_sets


def first_startup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (log_date, mid)'s earliest valid startup as a serving-table row."""
    return dedup.first_startups(dated_startups(spark, tables_dir)).select(*ACTIVE_COLUMNS)


def dated_startups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid startups but for those whose ``ts`` gives no date to store them under."""
    return startups(spark, tables_dir).where(F.col("log_date").isNotNull())


def dedupe_active_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.dedupe_actives(read_active_devices(spark, tables_dir))


def fill_missing_log_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.fill_log_type(read_active_devices(spark, tables_dir))


def misdated_active_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.misdated(read_active_devices(spark, tables_dir))


def seen_active_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.reconcile(read_seen_sets(spark, tables_dir), read_active_devices(spark, tables_dir))


def load_actives_store(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Load the ``active_devices`` table into a serving store partitioned by date."""
    stores.save_actives(read_active_devices(spark, tables_dir), path)


def load_seen_store(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Load the ``seen_sets`` table into a seen store partitioned by date."""
    stores.save_seen(read_seen_sets(spark, tables_dir), path)


def upsert_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each device-day's earliest startup from the topic into the serving
    table and return the table."""
    path = work_dir(spark, "actives")
    load_actives_store(spark, tables_dir, path)
    new_rows = first_startup_rows(spark, tables_dir)
    stores.upsert_actives(new_rows, path)
    return stores.read_actives(spark, path)


def mark_seen_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add every startup's device to its date's seen set and return the seen sets."""
    path = work_dir(spark, "seen")
    load_seen_store(spark, tables_dir, path)
    pairs = dedup.new_members(dated_startups(spark, tables_dir))
    stores.mark_seen(pairs, path)
    return stores.read_seen_store(spark, path)


def rebuild_seen_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the seen sets of every stored date with the table's device-days."""
    path = work_dir(spark, "seen")
    load_seen_store(spark, tables_dir, path)
    rebuilt = repair.seen_sets_from_actives(read_active_devices(spark, tables_dir))
    stores.save_seen(rebuilt, path)
    dates = read_active_devices(spark, tables_dir).select("log_date").distinct()
    return stores.read_seen_store(spark, path).join(
        dates.select(dedup.day_key(F.col("log_date")).alias("set_key")), "set_key", "left_semi"
    )


def repair_serving_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the stored serving table and seen sets after crashes and wrong clocks, and return the table.

    The repaired stores are a new version; a crash on the way leaves the old one in use.
    """
    root = work_dir(spark, "repair")
    actives, seen = f"{root}/actives", f"{root}/seen"
    load_actives_store(spark, tables_dir, actives)
    load_seen_store(spark, tables_dir, seen)
    stored = stores.read_actives(spark, actives)
    repaired = repair.repaired(stored, stores.read_seen_store(spark, seen), first_startup_rows(spark, tables_dir))
    return stores.read_actives(spark, f"{stores.publish_version(repaired, root)}/{stores.ACTIVES}")


def run_backfill(startup_rows: DataFrame, actives_path: str, seen_path: str) -> DataFrame:
    """Load startups into the serving table, one row per device-day, skipping
    pairs already in the seen sets; then add the loaded pairs to the seen sets.

    The table is written before the seen sets, and both writes are idempotent,
    so a rerun after a crash between them completes the load without doubles.
    Returns the rows this run selected (checkpointed, so both sinks see the
    same rows even after the seen sets change).
    """
    spark = startup_rows.sparkSession
    seen = stores.seen_store_pairs(spark, seen_path)
    # Earliest startup per device-day first: the anti join then meets one row
    # per pair, however many records a hot device sent.
    fresh = dedup.drop_seen(dedup.first_startups(startup_rows), seen).select(*ACTIVE_COLUMNS)
    fresh = fresh.checkpoint(eager=True)
    stores.upsert_actives(fresh, actives_path, materialized=True)
    stores.mark_seen(fresh.select(*dedup.DEVICE_DAY), seen_path)
    return fresh


def backfill_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-load the whole startup topic; returns the rows added to the table."""
    root = work_dir(spark, "backfill")
    load_actives_store(spark, tables_dir, f"{root}/actives")
    load_seen_store(spark, tables_dir, f"{root}/seen")
    added = run_backfill(dated_startups(spark, tables_dir), f"{root}/actives", f"{root}/seen")
    return added


# DuckDB statements of the same results as the jobs above, over the tables as views named after
# them. Tests compare each job with its statement.

_ACTIVE_SELECT = "mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts"

DEDUPE_ACTIVE_TABLE_SQL = f"""
SELECT {_ACTIVE_SELECT} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY log_date, mid
    ORDER BY ts, uid NULLS LAST, appid NULLS LAST, area NULLS LAST, os NULLS LAST, ch NULLS LAST,
             log_type NULLS LAST, vs NULLS LAST, log_hour NULLS LAST) AS rn
  FROM active_devices
) WHERE rn = 1
"""

FILL_MISSING_LOG_TYPE_SQL = """
SELECT mid, uid, appid, area, os, ch, coalesce(log_type, 'startup') AS log_type, vs, log_date, log_hour, ts
FROM active_devices
"""

MISDATED_ACTIVE_ROWS_SQL = """
SELECT * FROM (
  SELECT mid, log_date, log_hour, ts,
         strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS utc_date,
         strftime(make_timestamp(ts * 1000), '%H') AS utc_hour
  FROM active_devices
) WHERE log_date IS DISTINCT FROM utc_date OR log_hour IS DISTINCT FROM utc_hour
"""

SEEN_ACTIVE_RECONCILE_SQL = """
WITH s AS (SELECT DISTINCT substr(set_key, 5) AS log_date, mid FROM seen_sets WHERE starts_with(set_key, 'dau:')),
     t AS (SELECT DISTINCT log_date, mid FROM active_devices)
SELECT log_date, mid, 'set_only' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM t)
UNION ALL
SELECT log_date, mid, 'table_only' AS side FROM (SELECT * FROM t EXCEPT SELECT * FROM s)
"""

REBUILD_SEEN_SETS_SQL = "SELECT DISTINCT 'dau:' || log_date AS set_key, mid FROM active_devices"


def _first_startups_sql() -> str:
    return f"""
SELECT {_ACTIVE_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, kafka_partition, kafka_offset) AS rn
  FROM ({VALID_STARTUPS_SQL})
) WHERE rn = 1
"""


UPSERT_ACTIVE_DEVICES_SQL = f"""
WITH n AS ({_first_startups_sql()})
SELECT a.* FROM active_devices a ANTI JOIN n ON n.log_date = a.log_date AND n.mid = a.mid
UNION ALL
SELECT * FROM n
"""

MARK_SEEN_DEVICES_SQL = f"""
SELECT DISTINCT set_key, mid FROM (
  SELECT set_key, mid FROM seen_sets
  UNION ALL
  SELECT 'dau:' || log_date, mid FROM ({_first_startups_sql()})
)
"""

BACKFILL_ACTIVE_DEVICES_SQL = f"""
SELECT n.* FROM ({_first_startups_sql()}) n
ANTI JOIN (SELECT substr(set_key, 5) AS log_date, mid FROM seen_sets WHERE starts_with(set_key, 'dau:')) s
  ON s.log_date = n.log_date AND s.mid = n.mid
"""

REPAIR_SERVING_STORE_SQL = f"""
WITH stored AS (
  SELECT * REPLACE (coalesce(log_type, 'startup') AS log_type,
                    strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date,
                    strftime(make_timestamp(ts * 1000), '%H') AS log_hour)
  FROM active_devices
), lost AS (
  SELECT n.* FROM ({_first_startups_sql()}) n
  SEMI JOIN seen_sets s ON s.set_key = 'dau:' || n.log_date AND s.mid = n.mid
  ANTI JOIN stored a ON a.log_date = n.log_date AND a.mid = n.mid
)
{DEDUPE_ACTIVE_TABLE_SQL.replace("FROM active_devices", f"FROM (SELECT {_ACTIVE_SELECT} FROM stored UNION ALL SELECT * FROM lost)")}
"""
