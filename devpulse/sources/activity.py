"""The activity index: numbered devices, and the bitmaps of each day's active devices.

A day is indexed once, when it is over, or again after a repair. Reports on any range of days then read a few
bitmaps a day instead of device ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse.operators import bitmaps
from devpulse.sources.stores import folder_numbers, read_partitions

NUMBERS = "mid string, device_group int, number long"
BITMAPS = "device_group int, block long, devices binary, log_date string"


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def index_days(days: DataFrame, path: str) -> None:
    """Index the dates in ``days`` (log_date, mid) in place of what was indexed for them.

    New devices are numbered and stored before the bitmaps that use their numbers, so a run that was stopped can be repeated.
    """
    spark = days.sparkSession
    days = days.select("log_date", "mid").distinct().checkpoint(eager=True)
    # The first load settles how many groups there are, with room to grow.
    groups = folder_numbers(spark, f"{path}/devices", "groups") or [4 * bitmaps.groups_for(days.select("mid").distinct().count()) - 3]
    at = f"{path}/devices/groups={groups[0]}"
    known = spark.read.schema(NUMBERS).parquet(at) if folder_numbers(spark, f"{path}/devices", "groups") else None
    bitmaps.numbered(days, groups[0], known).write.mode("append").parquet(at)
    marked = bitmaps.day_bitmaps(days, spark.read.schema(NUMBERS).parquet(at)).hint("rebalance", "log_date")
    marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(f"{path}/days")


def read_day_bitmaps(spark: SparkSession, path: str, dates: list[str] | None = None) -> DataFrame:
    """``log_date, device_group, block, devices`` of all indexed days, or of ``dates`` only."""
    schema = _empty(spark, BITMAPS).schema
    if dates is None:
        return spark.read.schema(schema).parquet(f"{path}/days")
    return read_partitions(spark, f"{path}/days", schema, ["log_date"], [(d,) for d in dates])
