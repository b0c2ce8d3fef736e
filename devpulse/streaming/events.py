"""Tables kept from the event stream: the events themselves, and the items most used in each hour.

Both jobs keep what they have seen by date or hour, and compare a batch with those that it
touches only. So repeats are found however late they come, without state that grows in
memory. Each write is keyed by batch, date or hour, so a batch replayed after a failure
replaces its own output.

The ranking is kept by difference: a batch adds the devices that are new to an item in an hour, and an
hour's counts are the sums of these, so devices are never counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from devpulse.operators import decode, usage
from devpulse.schemas import EVENT_INT_FIELDS, EVENT_TOPIC
from devpulse.streaming.common import staged, start, write_batch
from devpulse.streaming.dau import REJECTS
from devpulse.streaming.merged import PartitionedTable

EVENT_COLUMNS = ["log_type", "mid", "uid", "os", "appid", "area", "evid", *EVENT_INT_FIELDS, "log_date", "log_hour", "ts"]
TYPES = {"ts": T.LongType(), "digest": T.BinaryType()} | dict.fromkeys(EVENT_INT_FIELDS, T.IntegerType())


def _schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(name, TYPES.get(name, T.StringType())) for name in names])


STORED_EVENTS = _schema([*EVENT_COLUMNS, "digest"])
HOUR = ["log_date", "log_hour"]
USES = _schema([*HOUR, "itemid", "mid"])
ADDED = _schema([*HOUR, "itemid"]).add("devices", "long")


def events_table(root: str, every: int = 100) -> PartitionedTable:
    return PartitionedTable(f"{root}/events", STORED_EVENTS, ["log_date"], every)


def _add_new(rows: DataFrame, key: list[str], table: PartitionedTable, batch_id: int) -> list[tuple]:
    """Add those of ``rows`` whose ``key`` no earlier batch has added; returns the partitions of ``rows``."""
    values = [tuple(row) for row in rows.select(*table.parts).distinct().collect()]
    earlier = table.read(rows.sparkSession, values, before=batch_id)
    table.add(rows.dropDuplicates(key).join(earlier.select(*key), key, "left_anti"), values, batch_id)
    return values


def run_event_table(records: DataFrame, root: str, trigger: dict | None = None, every: int = 100) -> StreamingQuery:
    """Keep each valid event once, by date, under ``root``/events; others go to ``root``/rejects with a reason.

    Events are the same if their texts are. A date's files are merged after ``every`` batches with events of it.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        checked = staged(decode.checked_events(batch.where(F.col("topic") == EVENT_TOPIC)), f"{root}/staging")
        write_batch(checked.where("reason is not null").select(*REJECTS.names), batch_id, f"{root}/rejects")
        rows = checked.where("reason is null").withColumn("digest", F.unhex(F.sha2("value", 256)))
        _add_new(rows, ["log_date", "digest"], events_table(root, every), batch_id)

    return start(records, f"{root}/checkpoint", trigger, foreach_batch=each)


def read_events(spark: SparkSession, root: str) -> DataFrame:
    table = events_table(root)
    return table.read(spark, table.all_values(spark)).select(*EVENT_COLUMNS)


def run_hot_items(
    records: DataFrame, root: str, k: int = 10, trigger: dict | None = None, every: int = 100
) -> StreamingQuery:
    """Keep the ``k`` items with most devices in each hour under ``root``/ranking, up to date after each trigger.

    An hour's files are merged after ``every`` batches with events of it.
    """
    used = PartitionedTable(f"{root}/uses", USES, HOUR, every)
    devices = PartitionedTable(f"{root}/added", ADDED, HOUR, every)

    def each(batch: DataFrame, batch_id: int) -> None:
        spark, checked = batch.sparkSession, decode.checked_events(batch.where(F.col("topic") == EVENT_TOPIC))
        # Filtered only once stored: a filter on decoded members would decode them again for each time it names them.
        stored = staged(checked.select("reason", *USES.names), f"{root}/staging")
        uses = stored.where("reason is null and itemid is not null").select(*USES.names)
        hours = _add_new(uses, USES.names, used, batch_id)
        added = used.read_batch(spark, hours, batch_id).groupBy(*HOUR, "itemid").agg(F.count(F.lit(1)).alias("devices"))
        devices.add(added, hours, batch_id)
        counts = devices.read(spark, hours).groupBy(*HOUR, "itemid").agg(F.sum("devices").alias("devices"))
        ranking = usage.ranked_items(counts, k).hint("rebalance", *HOUR).write.mode("overwrite")
        ranking.option("partitionOverwriteMode", "dynamic").partitionBy(*HOUR).parquet(f"{root}/ranking")

    return start(records, f"{root}/checkpoint", trigger, foreach_batch=each)


def read_hot_items(spark: SparkSession, root: str) -> DataFrame:
    """``log_date, log_hour, position, itemid, devices``, as ranked after the last trigger."""
    schema = "position int, itemid int, devices long, log_date string, log_hour string"
    return spark.read.schema(schema).parquet(f"{root}/ranking").select("log_date", "log_hour", "position", "itemid", "devices")
