"""Erasing devices whose owners ask for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse.operators.erasure import belongs_to
from devpulse.session import work_dir
from devpulse.sources.tables import read_table, table_path

#: Every table that holds data of single devices.
ERASED_FROM = ("log_uploads", "topic_records", "active_devices", "seen_sets")


def erase(spark: SparkSession, tables_dir: str, out_dir: str, ids: list[str]) -> DataFrame:
    """Write the tables without the rows of the devices ``ids`` to ``out_dir``: ``store, erased, kept`` for each.

    All other rows stay as they are. Fails if a written table still holds one of the devices.
    """
    report = []
    for name in ERASED_FROM:
        rows, gone = read_table(spark, tables_dir, name), belongs_to(name, ids)
        rows.where(~gone).write.parquet(table_path(out_dir, name))
        left = read_table(spark, out_dir, name)
        if not left.where(gone).isEmpty():
            raise RuntimeError(f"{name} still holds an erased device")
        kept = left.count()
        report.append((name, rows.count() - kept, kept))
    return spark.createDataFrame(report, "store string, erased long, kept long")


def erase_devices(spark: SparkSession, tables_dir: str, ids: tuple[str, ...] = ("mid_1",)) -> DataFrame:
    return erase(spark, tables_dir, work_dir(spark, "erased"), list(ids))


# A DuckDB statement of the same result, over the tables as views named after them. A test compares the two.
ERASE_DEVICES_SQL = """
WITH marked AS (
  SELECT 'log_uploads' AS store, coalesce(contains(body, '"mid_1"') OR contains(url_decode(replace(
    regexp_replace(body, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)', '%25\\1', 'g'), '+', ' ')), '"mid_1"'), false) AS gone
  FROM log_uploads
  UNION ALL SELECT 'topic_records', coalesce(contains(value, '"mid_1"'), false) FROM topic_records
  UNION ALL SELECT 'active_devices', mid = 'mid_1' FROM active_devices
  UNION ALL SELECT 'seen_sets', mid = 'mid_1' FROM seen_sets
)
SELECT store, count(*) FILTER (WHERE gone) AS erased, count(*) FILTER (WHERE NOT gone) AS kept FROM marked GROUP BY store
"""
