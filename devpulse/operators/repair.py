"""Checks and repairs of the serving table and the seen sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions import timefmt
from devpulse.operators.dedup import DEVICE_DAY, day_key, first_per_key, seen_pairs
from devpulse.schemas import ACTIVE_COLUMNS


def dedupe_actives(actives: DataFrame) -> DataFrame:
    """One stored row per (log_date, mid): the one with the smallest ``ts``, whole.

    Exact copies collapse; rows tying on ``ts`` resolve by the remaining columns
    so reruns keep the same row.
    """
    rest = [c for c in ACTIVE_COLUMNS if c not in ("log_date", "mid", "ts")]
    return first_per_key(actives, DEVICE_DAY, ["ts", *[F.col(c).asc_nulls_last() for c in rest]])


def fill_log_type(actives: DataFrame) -> DataFrame:
    """Rows unchanged except that a NULL ``log_type`` (older writes) becomes ``startup``."""
    return actives.withColumn("log_type", F.coalesce(F.col("log_type"), F.lit("startup"))).select(
        *ACTIVE_COLUMNS
    )


def redated(actives: DataFrame) -> DataFrame:
    """Rows with the UTC date and hour of their ``ts``; those of a ``ts`` without a date are kept."""
    day = timefmt.utc_date(F.col("ts"))
    return actives.withColumns(
        {
            "log_date": F.coalesce(day, "log_date"),
            "log_hour": F.when(day.isNull(), F.col("log_hour")).otherwise(timefmt.utc_hour(F.col("ts"))),
        }
    )


def repaired(actives: DataFrame, seen_sets: DataFrame, first_startups: DataFrame) -> DataFrame:
    """The serving table as it should be: dated by ``ts``, with log types, one row per device-day,
    and with the device-days that only the seen sets still know.

    ``first_startups`` has a table row for each device-day of the topic; lost ones return from it.
    """
    stored = fill_log_type(redated(actives))
    lost = first_startups.join(seen_pairs(seen_sets), DEVICE_DAY, "left_semi").join(stored, DEVICE_DAY, "left_anti")
    return dedupe_actives(stored.unionByName(lost)).select(*ACTIVE_COLUMNS)


def misdated(actives: DataFrame) -> DataFrame:
    """Rows whose stored date or hour disagrees with their ``ts`` in UTC."""
    df = actives.select(
        "mid",
        "log_date",
        "log_hour",
        "ts",
        timefmt.utc_date(F.col("ts")).alias("utc_date"),
        timefmt.utc_hour(F.col("ts")).alias("utc_hour"),
    )
    return df.where(
        ~F.col("log_date").eqNullSafe(F.col("utc_date")) | ~F.col("log_hour").eqNullSafe(F.col("utc_hour"))
    )


def reconcile(seen_sets: DataFrame, actives: DataFrame) -> DataFrame:
    """Device-days in exactly one of the seen sets and the table, with the side.

    A union and one aggregate instead of a full outer join: both inputs shuffle
    once on (log_date, mid), pre-aggregated on the map side.
    """
    sets = seen_pairs(seen_sets).select(*DEVICE_DAY, F.lit(1).alias("in_set"), F.lit(0).alias("in_table"))
    table = actives.select(*DEVICE_DAY, F.lit(0).alias("in_set"), F.lit(1).alias("in_table"))
    both = sets.unionByName(table).groupBy(*DEVICE_DAY).agg(
        F.max("in_set").alias("in_set"), F.max("in_table").alias("in_table")
    )
    side = F.when(F.col("in_table") == 0, F.lit("set_only")).when(F.col("in_set") == 0, F.lit("table_only"))
    return both.select(*DEVICE_DAY, side.alias("side")).where(F.col("side").isNotNull())


def seen_sets_from_actives(actives: DataFrame) -> DataFrame:
    """Seen sets rebuilt from the table: ``set_key, mid``, each pair once."""
    return actives.select(*DEVICE_DAY).distinct().select(day_key(F.col("log_date")).alias("set_key"), "mid")
