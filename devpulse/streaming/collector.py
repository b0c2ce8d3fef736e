"""The collector as a stream over captured uploads.

Each micro-batch is stamped and routed once, into a staging folder that it overwrites.
Copies of an upload (same ``upload_id``, same receive time, so the same UTC
day) are dropped exactly, without streaming state and without dropping late
rows: copies inside the batch collapse with ``distinct``, and uploads already
written by an earlier batch are found by an anti join with the upload ids of
the topic files and quarantine, read only for the days the batch touches. The
remaining uploads are written, keyed by batch, to the raw archive (text by UTC
day), the topic files and the quarantine, so a replayed batch rewrites its own
output only and sees the stores as they stood when it first ran.

``run_uploads_to_active`` continues each batch's accepted startups into the
daily-active job (seen-set filter, earliest startup per device-day, serving
table upsert, seen-set add) in the same trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from devpulse.functions import timefmt
from devpulse.operators import collect as ops
from devpulse.operators import dedup
from devpulse.schemas import ACTIVE_COLUMNS, ACTIVE_DEVICES, EVENT_TOPIC, STARTUP_TOPIC
from devpulse.session import checkpoint_root
from devpulse.sources import stores
from devpulse.streaming.common import read_batch, staged, start, write_batch
from devpulse.streaming.dau import DauPaths

_IDS = (
    T.StructType().add("upload_id", "long").add("topic", "string").add("log_date", "string").add("batch_id", "long")
)


def stage_batch(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Classify and stamp one batch once, keep only uploads no earlier batch has
    written, write them to the staging folder and read it back, so
    every sink reads the same written rows.
    """
    spark = batch.sparkSession
    # The days a batch touches are few; earlier batches' ids are read for those only.
    days = batch.select(timefmt.utc_date(timefmt.epoch_ms(F.col("received_at")))).distinct()
    dates = [r[0] for r in days.collect()]
    topics = [(topic, date) for topic in (STARTUP_TOPIC, EVENT_TOPIC) for date in dates]
    cols = ["upload_id", "log_date", "batch_id"]
    written = (
        stores.read_partitions(spark, f"{root}/topics", _IDS, ["topic", "log_date"], topics).select(*cols)
        .unionByName(
            stores.read_partitions(spark, f"{root}/quarantine", _IDS, ["log_date"], [(d,) for d in dates]).select(*cols)
        )
        .where(F.col("batch_id") < batch_id)
    )
    classified = ops.stamp(ops.classify(ops.one_per_upload(batch))).drop("has_param", "payload", "keys")
    fresh = classified.join(written.select("log_date", "upload_id"), ["log_date", "upload_id"], "left_anti")
    return staged(fresh, f"{root}/staging")


def write_collected(classified: DataFrame, batch_id: int, root: str) -> None:
    """Write one batch of stamped, classified uploads to archive, topics and quarantine."""
    logs = ops.accepted(classified)
    lines = logs.select(stores.archive_line(F.col("upload_id"), F.col("value")).alias("value"), "log_date")
    write_batch(lines, batch_id, f"{root}/archive", ["log_date"], fmt="text")
    write_batch(
        logs.select("upload_id", F.lit(None).cast("binary").alias("key"), "value", "topic", "log_date"),
        batch_id,
        f"{root}/topics",
        ["topic", "log_date"],
    )
    bad = classified.where(F.col("topic").isNull()).select(
        "upload_id", F.col("outcome").alias("reason"), "body", "log_date"
    )
    write_batch(bad, batch_id, f"{root}/quarantine", ["log_date"])


def run_collect(
    uploads: DataFrame,
    root: str,
    trigger: dict | None = None,
    publish: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start the collector over a stream of uploads (``log_uploads`` columns).

    ``publish`` gets each batch's accepted logs (``upload_id, topic, value``) once they
    are stored. A batch replayed after a failure is published again.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = stage_batch(batch, batch_id, root)
        write_collected(classified, batch_id, root)
        if publish is not None:
            publish(ops.accepted(classified).select("upload_id", "topic", "value"))

    checkpoint_root(uploads.sparkSession)
    return start(uploads, f"{root}/checkpoint", trigger, foreach_batch=each)


def run_uploads_to_active(uploads: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start collector and daily-active job as one stream; stores under ``root``
    (``DauPaths(root)`` for the serving table and seen sets)."""
    checkpoint_root(uploads.sparkSession)
    paths = DauPaths(root)

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = stage_batch(batch, batch_id, root)
        write_collected(classified, batch_id, root)
        startups = ops.startup_rows(classified)
        dates = [r[0] for r in startups.select("log_date").distinct().collect()]
        seen = stores.seen_store_pairs(spark, paths.seen, dates, before_batch=batch_id)
        fresh = dedup.drop_seen(dedup.first_startups(startups), seen).select(*ACTIVE_COLUMNS)
        write_batch(fresh, batch_id, paths.added)
        added = read_batch(spark, paths.added, ACTIVE_DEVICES, batch_id).select(*ACTIVE_COLUMNS)
        stores.upsert_actives(added, paths.actives, materialized=True, dates=dates)
        stores.mark_seen(added.select(*dedup.DEVICE_DAY), paths.seen, batch_id, dates=dates)

    return start(uploads, paths.checkpoint, trigger, foreach_batch=each)
