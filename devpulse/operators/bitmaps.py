"""Exact distinct devices of any range of days, from one set of bitmaps a day.

Every device has a number, and a day's bitmaps hold a bit for each number. The devices of
several days are the bits of their bitmaps together, so a week or a month is counted without going back to the
device ids. Devices are dealt by hash into groups and numbered densely within their group. New devices are
numbered after those known, so bitmaps of earlier days stay valid.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Devices of one group, which one task numbers.
GROUP_DEVICES = 1_000_000


def groups_for(devices: int) -> int:
    """How many groups to deal so many devices into; a numbering keeps its groups for good, so plan for growth."""
    return max(1, ceil(devices / GROUP_DEVICES))


def numbered(days: DataFrame, groups: int, known: DataFrame | None = None) -> DataFrame:
    """``mid, device_group, number`` of the devices in ``days`` that ``known``, an earlier result, lacks."""
    devices = days.select("mid").distinct()
    if known is not None:
        devices = devices.join(known.select("mid"), "mid", "left_anti")
    devices = devices.withColumn("device_group", F.pmod(F.xxhash64("mid"), F.lit(groups)).cast("int"))
    place = F.row_number().over(Window.partitionBy("device_group").orderBy("mid")) - 1
    if known is None:
        return devices.select("mid", "device_group", place.cast("long").alias("number"))
    taken = known.groupBy("device_group").agg((F.max("number") + 1).alias("taken"))
    devices = devices.withColumn("place", place).join(taken, "device_group", "left")
    return devices.select("mid", "device_group", (F.col("place") + F.coalesce("taken", F.lit(0))).cast("long").alias("number"))


def day_bitmaps(days: DataFrame, numbers: DataFrame) -> DataFrame:
    """``log_date, device_group, block, devices``: the bitmaps of each date in ``days`` (log_date, mid).

    A block spans 32,768 numbers, and only blocks with a device are there.
    """
    marked = days.select("log_date", "mid").distinct().join(numbers, "mid")
    # Numbers start at 0, the function's blocks at 1.
    block = F.bitmap_bucket_number(F.col("number") + 1)
    return marked.groupBy("log_date", "device_group", block.alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("number") + 1)).alias("devices")
    )


def active_in_spans(bitmaps: DataFrame, spans: dict[str, int]) -> DataFrame:
    """``log_date`` and a count for each of ``spans``: the devices of the so many days that end with the date.

    There is a row for each date with a device. Dates must be calendar dates as ``yyyy-MM-dd``.
    """
    day = F.to_date("log_date", "yyyy-MM-dd")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(1, *spans.values()) - 1))).alias("ahead")
    spread = bitmaps.select(F.unix_date(day).alias("day"), "device_group", "block", "devices", ahead)
    spread = spread.withColumn("day", F.col("day") + F.col("ahead"))
    within = lambda days: F.bitmap_count(F.bitmap_or_agg(F.when(F.col("ahead") < days, F.col("devices"))))
    counts = spread.groupBy("day", "device_group", "block").agg(
        F.count_if(F.col("ahead") == 0).alias("own"), *(within(days).alias(name) for name, days in spans.items())
    )
    totals = counts.groupBy("day").agg(F.sum("own").alias("own"), *(F.sum(name).alias(name) for name in spans))
    return totals.where("own > 0").select(F.date_from_unix_date("day").cast("string").alias("log_date"), *spans)
