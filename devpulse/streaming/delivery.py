"""Consuming the log topics so that every upload counts once, however often it was published.

The collector publishes a batch again after a crash, and sends each log's upload id beside it. The
consumer keeps the logs whose id it hasn't stored yet. A log has the same ``ts`` in every delivery, so
ids are stored by its date and looked up on the dates of a batch only: repeats are found however late they
come, with neither state in memory nor a search through all ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from devpulse.functions import jsonlog, timefmt
from devpulse.sources.stores import read_partitions
from devpulse.streaming.common import read_batches, staged, start, write_batch

DELIVERED = T.StructType().add("upload_id", "long").add("topic", "string").add("value", "string").add("log_date", "string")
KEY = ["log_date", "upload_id"]
#: In place of a date for logs whose ``ts`` gives none.
UNDATED = "undated"


def dated(records: DataFrame) -> DataFrame:
    """``records`` with ``log_date``, the UTC date of their ``ts``; each log is parsed once, in a step of its own."""
    parsed = records.select("upload_id", "topic", "value", jsonlog.members(F.col("value"), ["ts"]).alias("log"))
    timed = parsed.withColumn("ts", jsonlog.integer(jsonlog.field(F.col("log"), "ts")))
    return timed.select("upload_id", "topic", "value", F.coalesce(timefmt.utc_date(F.col("ts")), F.lit(UNDATED)).alias("log_date"))


def run_delivery(records: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each upload of the stream ``records`` (upload_id, topic, value) once, under ``root``/delivered.

    Records without an upload id come from other producers; they can't be told apart and are all kept.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        # The dates are noted while the batch is stored, which saves reading it for them.
        seen = Observation()
        rows = staged(dated(batch).observe(seen, F.collect_set("log_date").alias("dates")), f"{root}/staging")
        dates = [(date,) for date in seen.get["dates"]]
        stored = T.StructType([*DELIVERED.fields, T.StructField("batch_id", T.LongType())])
        earlier = read_partitions(batch.sparkSession, f"{root}/delivered", stored, ["log_date"], dates)
        earlier = earlier.where(F.col("batch_id") < batch_id).select(*KEY)
        fresh = rows.where("upload_id is not null").dropDuplicates(KEY).join(earlier, KEY, "left_anti")
        fresh = fresh.select(*DELIVERED.names).unionByName(rows.where("upload_id is null"))
        write_batch(fresh, batch_id, f"{root}/delivered", ["log_date"])

    return start(records, f"{root}/checkpoint", trigger, foreach_batch=each)


def read_delivered(spark: SparkSession, root: str) -> DataFrame:
    """``upload_id, topic, value`` of every upload that was kept."""
    return read_batches(spark, f"{root}/delivered", DELIVERED).select("upload_id", "topic", "value")
