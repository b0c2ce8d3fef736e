"""One startup per device and day, and the seen-set filter.

``first_per_key`` is the per-key top-1 written as ``row_number() == 1``: Spark
plans it with a partial ``WindowGroupLimit`` ahead of the shuffle, so each map
task sends at most one row per key and a hot device (one device can send a tenth
of all logs) cannot swamp its reducer. ``drop_seen`` is a plain anti equi-join;
the seen sets grow all day, so the join strategy is left to the optimizer and
AQE instead of a forced broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.schemas import DAY_KEY_PREFIX

DEVICE_DAY = ["log_date", "mid"]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key by ``order``, whole."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_startups(startups: DataFrame) -> DataFrame:
    """Each (log_date, mid)'s earliest startup; ties go to the smallest partition,
    then offset. A batch spanning midnight keeps one row for each date."""
    return first_per_key(startups, DEVICE_DAY, ["ts", "kafka_partition", "kafka_offset"])


def day_key(date: Column) -> Column:
    """Seen-set key ``dau:<date>``."""
    return F.concat(F.lit(DAY_KEY_PREFIX), date)


def seen_pairs(seen_sets: DataFrame) -> DataFrame:
    """Seen sets as ``(log_date, mid)``; keys without the ``dau:`` prefix are not day sets."""
    return seen_sets.where(F.col("set_key").startswith(DAY_KEY_PREFIX)).select(
        F.substring("set_key", len(DAY_KEY_PREFIX) + 1, 1 << 30).alias("log_date"), "mid"
    )


def read_seen(seen_sets: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Members of the sets of ``dates``: ``log_date, mid``. A date with no set gives no rows."""
    keys = [DAY_KEY_PREFIX + d for d in dates]
    return seen_pairs(seen_sets.where(F.col("set_key").isin(*keys)))


def drop_seen(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Startups whose device is not yet in the seen set of the startup's own date.

    ``seen`` is ``(log_date, mid)``. The record date is used on both sides, so a
    late startup is checked against its own day.
    """
    return startups.join(seen.select(*DEVICE_DAY), DEVICE_DAY, "left_anti")


def filter_audit(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Per date, startups before and after the seen-set filter.

    Startups are counted per (log_date, mid) first, on the map side, so a hot
    device reaches the join as one row per day, not as all its records.
    ``seen`` must hold each pair once (the seen sets do).
    """
    per_pair = startups.groupBy(*DEVICE_DAY).agg(F.count(F.lit(1)).alias("_n"))
    marked = seen.select(*DEVICE_DAY, F.lit(True).alias("_seen"))
    joined = per_pair.join(marked, DEVICE_DAY, "left")
    return joined.groupBy("log_date").agg(
        F.sum("_n").alias("before"),
        F.sum(F.when(F.col("_seen").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("after"),
    )


def first_startups_counted(startups: DataFrame, columns: list[str]) -> DataFrame:
    """Each (log_date, mid)'s earliest startup (``columns`` of it) plus ``_n``,
    its number of records, in one aggregate.

    ``min_by`` over (ts, partition, offset) keeps the same row as
    ``first_startups``; its partial aggregate collapses a hot device to one row
    per day and map task before the shuffle.
    """
    order = F.struct("ts", "kafka_partition", "kafka_offset")
    row = F.min_by(F.struct(*[c for c in columns if c not in DEVICE_DAY]), order)
    agg = startups.groupBy(*DEVICE_DAY).agg(row.alias("_row"), F.count(F.lit(1)).alias("_n"))
    return agg.select(*DEVICE_DAY, "_row.*", "_n").select(*columns, "_n")


def new_members(startups: DataFrame) -> DataFrame:
    """Distinct ``(log_date, mid)`` of startups, the members a batch adds."""
    return startups.select(*DEVICE_DAY).distinct()
