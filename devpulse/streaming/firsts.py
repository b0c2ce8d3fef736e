"""Each device's first startup and install channel, kept up to date from the startup stream.

The table has a row for each device, not for each of its days, so new devices are counted without
rereading the history. A batch adds the earliest startups that it holds; the table keeps the earliest of all. So a
late startup moves a device's first day back, however late it comes, and repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from devpulse.functions import timefmt
from devpulse.operators import decode
from devpulse.schemas import STARTUP_TOPIC
from devpulse.streaming.common import start
from devpulse.streaming.merged import MergedTable

FIRSTS = T.StructType().add("mid", "string").add("first_ts", "long").add("ch", "string")


def first_of_each(startups: DataFrame) -> DataFrame:
    """``mid, first_ts, ch``: each device's smallest ``first_ts`` and, of the channels at that instant, the smallest that isn't null."""
    first = F.min(F.struct("first_ts", F.col("ch").isNull().alias("unknown"), "ch")).alias("first")
    return startups.groupBy("mid").agg(first).select("mid", "first.first_ts", "first.ch")


def _datable(startups: DataFrame) -> DataFrame:
    rows = startups.select("mid", timefmt.datable(F.col("ts")).alias("first_ts"), "ch")
    return rows.where(F.col("first_ts").isNotNull())


def first_startups_table(root: str, every: int = 100) -> MergedTable:
    return MergedTable(f"{root}/first-startups", FIRSTS, first_of_each, every)


def run_first_startups(
    records: DataFrame, root: str, known: DataFrame | None = None, trigger: dict | None = None, every: int = 100
) -> StreamingQuery:
    """Keep the table under ``root`` from a stream of topic records.

    ``known`` are startups from before the stream (``mid, ts, ch``), which the table starts with.
    """
    table = first_startups_table(root, every)
    if known is not None:
        table.seed(_datable(known))

    def each(batch: DataFrame, batch_id: int) -> None:
        startups = decode.valid_startups(batch.where(F.col("topic") == STARTUP_TOPIC))
        table.add(first_of_each(_datable(startups)), batch_id)

    return start(records, f"{root}/checkpoint", trigger, foreach_batch=each)


def read_first_startups(spark: SparkSession, root: str) -> DataFrame:
    """``mid, first_ts, first_date, ch`` of every device that the table knows."""
    firsts = first_startups_table(root).read(spark)
    return firsts.select("mid", "first_ts", timefmt.utc_date(F.col("first_ts")).alias("first_date"), "ch")


def new_devices_by_date(spark: SparkSession, root: str) -> DataFrame:
    """``log_date, new_devices``: how many devices had their first startup on each date."""
    dates = read_first_startups(spark, root).groupBy(F.col("first_date").alias("log_date"))
    return dates.agg(F.count("*").alias("new_devices"))
