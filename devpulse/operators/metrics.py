"""Reports over the serving table of active device-days.

The table is meant to hold one row per (log_date, mid) but may hold replays and
copies, so every report counts distinct devices. A device's hour, region,
channel or version on a date is taken from its kept row: the row with the
smallest ``ts`` (ties broken as each report states). Per-date results are
tiny (one row per date or per date and hour), so they never need more than a
shuffle on the grouping keys, each pre-aggregated on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.operators.dedup import DEVICE_DAY, first_per_key

# Metric list of the report service: ids and display names, in list order.
DAU_METRIC = ("dau", "新增日活")  # daily active devices
NEW_MID_METRIC = ("new_mid", "新增设备")  # new devices


def on_date(actives: DataFrame, date: str) -> DataFrame:
    """Rows whose stored ``log_date`` equals ``date`` exactly (prunes partitions)."""
    return actives.where(F.col("log_date") == F.lit(date))


def device_days(actives: DataFrame) -> DataFrame:
    """Distinct ``(log_date, mid)``."""
    return actives.select(*DEVICE_DAY).distinct()


def kept_rows(actives: DataFrame, tie_break: Sequence[Column | str] = ("log_hour",)) -> DataFrame:
    """Each device-day's row with the smallest ``ts``, then ``tie_break``."""
    return first_per_key(actives, DEVICE_DAY, ["ts", *tie_break])


def dau_total(actives: DataFrame, date: str) -> DataFrame:
    """``log_date, dau``: distinct devices on ``date``; one row, 0 when none."""
    return on_date(actives, date).agg(F.count_distinct("mid").alias("dau")).select(
        F.lit(date).alias("log_date"), "dau"
    )


def dau_total_by_date(actives: DataFrame) -> DataFrame:
    """``log_date, dau`` for every stored date."""
    return actives.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def dau_by_dims(actives: DataFrame, dims: Sequence[str]) -> DataFrame:
    """``log_date, *dims, dau``: each device-day counted once, under the values of
    its smallest-``ts`` row (ties: smallest values, NULLs last). NULLs form groups."""
    kept = kept_rows(actives, [F.col(d).asc_nulls_last() for d in dims])
    return kept.groupBy("log_date", *dims).agg(F.count(F.lit(1)).alias("dau"))


def hourly(actives: DataFrame) -> DataFrame:
    """``log_date, log_hour, dau``: devices counted once per date, in the hour of
    their smallest-``ts`` row (ties: smallest hour)."""
    return dau_by_dims(actives, ["log_hour"])


def dau_by_hour(actives: DataFrame, date: str) -> DataFrame:
    """``log_hour, dau`` for one date; hours sum to the date's total."""
    return hourly(on_date(actives, date)).select("log_hour", "dau")


def _hours_map() -> Column:
    # At most one entry per distinct hour value of a date, so the list is tiny.
    entries = F.sort_array(F.collect_list(F.struct("log_hour", "dau")))
    return F.map_from_entries(entries)


def dau_hour_map(actives: DataFrame) -> DataFrame:
    """``log_date, hours``: per date, a map from hour to device count, keys ascending."""
    return hourly(actives).groupBy("log_date").agg(_hours_map().alias("hours"))


def dau_hour_report(actives: DataFrame, date: str) -> DataFrame:
    """``log_date, hours`` for one date; an empty map when the date has no rows."""
    counts = hourly(on_date(actives, date))
    return counts.agg(
        F.coalesce(_hours_map(), F.create_map().cast("map<string,bigint>")).alias("hours")
    ).select(F.lit(date).alias("log_date"), "hours")


def hours_json(hours: Column) -> Column:
    """A hour map as the report service's JSON object, e.g. ``{"00":2,"07":1}``."""
    return F.to_json(hours)


def first_dates(actives: DataFrame) -> DataFrame:
    """``mid, first_date``: each device's smallest stored ``log_date`` (as text).

    Device-days are deduplicated first with a hash aggregate, so the
    per-device minimum sorts at most one row per device and day.
    """
    return device_days(actives).groupBy("mid").agg(F.min("log_date").alias("first_date"))


def new_devices(actives: DataFrame, date: str) -> DataFrame:
    """``log_date, new_devices``: devices whose first date is ``date``; one row."""
    # Later rows can't change whether a device is new on the date.
    firsts = first_dates(actives.where(F.col("log_date") <= date)).where(F.col("first_date") == F.lit(date))
    return firsts.agg(F.count(F.lit(1)).alias("new_devices")).select(
        F.lit(date).alias("log_date"), "new_devices"
    )


def device_history(actives: DataFrame) -> DataFrame:
    """``mid, first_date, last_date, active_days``."""
    days = device_days(actives)
    return days.groupBy("mid").agg(
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
    )


def dau_and_new_by_date(actives: DataFrame) -> DataFrame:
    """``log_date, dau, new_devices, returning`` for every stored date.

    Device-days are deduplicated first (the partial aggregate collapses a hot
    device's repeats), then each device's first date comes from a window over
    its own few device-days, and one more aggregate counts per date.
    """
    days = device_days(actives)
    first = F.min("log_date").over(Window.partitionBy("mid"))
    flagged = days.withColumn("_is_new", F.col("log_date") == first)
    out = flagged.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("dau"), F.count_if("_is_new").alias("new_devices")
    )
    return out.withColumn("returning", F.col("dau") - F.col("new_devices"))


def table_report(actives: DataFrame) -> DataFrame:
    """``log_date, dau, new_devices, hours`` for every stored date: its devices, those first
    active on it, and a map from hour to devices that sums to ``dau``. A device counts in the
    hour of its smallest ``ts`` (ties: smallest hour)."""
    days = actives.groupBy("log_date", "mid").agg(F.min(F.struct("ts", "log_hour")).alias("_first"))
    is_new = F.col("log_date") == F.min("log_date").over(Window.partitionBy("mid"))
    hours = days.select("log_date", F.col("_first.log_hour").alias("log_hour"), is_new.alias("_is_new"))
    hours = hours.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"), F.count_if("_is_new").alias("_new"))
    return hours.groupBy("log_date").agg(
        F.sum("dau").alias("dau"), F.sum("_new").alias("new_devices"), _hours_map().alias("hours")
    )


def _both_metrics(actives: DataFrame, date: str) -> DataFrame:
    """``dau`` and ``new_devices`` of one date, from one scan of the dates up to it; one row."""
    days = actives.where(F.col("log_date") <= date).groupBy("mid").agg(
        F.min("log_date").alias("first"), F.max("log_date").alias("last")
    )
    known = days.where(F.col("mid").isNotNull())
    return known.agg(F.count_if(F.col("last") == date).alias("dau"), F.count_if(F.col("first") == date).alias("new_devices"))


def realtime_total(actives: DataFrame, date: str) -> DataFrame:
    """``position, id, name, value``: the metric list for one date, stacked."""
    metric = lambda place, names, value: F.struct(
        F.lit(place).alias("position"), F.lit(names[0]).alias("id"), F.lit(names[1]).alias("name"), F.col(value).alias("value")
    )
    listed = F.array(metric(1, DAU_METRIC, "dau"), metric(2, NEW_MID_METRIC, "new_devices"))
    return _both_metrics(actives, date).select(F.inline(listed))


def metric_list_json(dau: Column, new: Column) -> Column:
    """The metric list as the report service's JSON array, keys ``id, name, value``."""
    items = [
        F.struct(F.lit(i).alias("id"), F.lit(n).alias("name"), v.cast("bigint").alias("value"))
        for i, n, v in [(*DAU_METRIC, dau), (*NEW_MID_METRIC, new)]
    ]
    return F.to_json(F.array(*items))


def realtime_total_json(actives: DataFrame, date: str) -> DataFrame:
    """``log_date, json``: one date's metric list serialised."""
    both = _both_metrics(actives, date)
    return both.select(F.lit(date).alias("log_date"), metric_list_json(F.col("dau"), F.col("new_devices")).alias("json"))


def next_day_retention(actives: DataFrame) -> DataFrame:
    """``log_date, dau, retained``: per stored date, its distinct devices and how
    many of them are active again on the next calendar date.

    Device-days are deduplicated once; a device's next one follows it in the order of dates.
    """
    days = device_days(actives)
    following = F.lead("log_date").over(Window.partitionBy("mid").orderBy("log_date"))
    next_day = F.date_add(F.try_to_date(F.col("log_date"), "yyyy-MM-dd"), 1).cast("string")
    joined = days.withColumn("_back", F.when(following == next_day, True))
    return joined.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("dau"), F.count_if(F.col("_back").isNotNull()).alias("retained")
    )
