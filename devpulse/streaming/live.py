"""Running daily-active figures from the startup stream, with Spark-managed state.

``dedup_daily`` emits each device once per UTC day, in two steps. The first deals a
device's records over several tasks and lets each pass one on, so that a device that sends
much of the stream doesn't fill one task; the second keeps one of those few.

State is evicted once the event-time watermark, which trails the largest event time seen by
``delay``, passes a key's time: it stays bounded however long the stream runs. Records behind the
watermark are dropped, so the delay must exceed the longest day plus the usual delivery lag
(26 hours). A record's event time is its ``ts``, but never later than its arrival at the broker:
one wrong clock that is years ahead would otherwise push the watermark past all later records.

The live counts chain a streaming aggregation onto the deduplicated stream
and emit updated counts every trigger. ``approx_dau`` keeps one theta sketch
per date instead of the device keys: exact below 16,384 devices, within about
1% above, and unchanged by redeliveries; it drops nothing for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions import timefmt
from devpulse.operators import decode, topics
from devpulse.operators.dedup import DEVICE_DAY

DEDUP_DELAY = "26 hours"
#: Tasks that a device's records of one day are dealt over.
SALTS = 16


def valid_startup_stream(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Decoded valid startups of a record stream, with ``event_time``: ``ts`` or the arrival, whichever is earlier."""
    # A filter on log_date would make each date twice: once to test it, once to keep it.
    startups = decode.valid_startups(records, tz).where(timefmt.has_local_date(F.col("ts"), tz))
    return startups.withColumn("event_time", F.least(F.timestamp_millis(timefmt.datable(F.col("ts"))), F.col("kafka_ts")))


def dedup_daily(startups: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """Each (log_date, mid) once, from one of its first records to arrive.

    ``dropDuplicatesWithinWatermark`` evicts a key once the watermark passes its
    event time; plain ``dropDuplicates`` would keep every key forever because
    the event time is not part of the key. A date that lies in the future of all its records
    can be emitted again when more of them follow after its key was evicted.
    """
    salted = startups.withColumn("_salt", F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(SALTS)))
    some = salted.withWatermark("event_time", delay).dropDuplicatesWithinWatermark([*DEVICE_DAY, "_salt"])
    return some.dropDuplicatesWithinWatermark(DEVICE_DAY).drop("_salt")


def live_day_counts(startups: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """``log_date, dau``: running distinct devices per UTC day (update mode)."""
    return dedup_daily(startups, delay).groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def live_hour_counts(startups: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """``log_date, log_hour, dau``: newly active devices per date and hour of the
    emitted record (update mode); hours sum to the day counts."""
    return dedup_daily(startups, delay).groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))


def approx_dau(startups: DataFrame) -> DataFrame:
    """``log_date, dau_estimate``: running sketch estimates per date (update mode)."""
    return topics.approx_dau_by_date(startups)
