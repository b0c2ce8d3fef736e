"""The daily-active stream job.

Every trigger takes the new startup-topic records and:

1. decodes them once with an explicit check into a staging folder that each batch
   overwrites, and keeps bad records with their reason (``rejects``);
2. drops startups whose device is already in the seen set of the startup's own
   date (the record date on both sides, so late records have no age limit),
   reading the seen sets of the batch's dates only;
3. keeps each remaining device-day's earliest startup of the batch;
4. upserts those rows into the serving table, then adds their devices to the
   seen sets.

The batch's before/after filter counts ride along as observed metrics of the
same pass. Selected rows are first written to a per-batch staging partition,
so both sinks read the same rows although the seen sets change in between.
Each write is keyed by batch or by (log_date, mid), so replaying a batch after
a failure (for example between the table write and the seen-set write)
changes nothing. Progress lives in the query checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from devpulse.operators import decode, dedup
from devpulse.schemas import ACTIVE_COLUMNS, ACTIVE_DEVICES, STARTUP_TOPIC
from devpulse.session import checkpoint_root
from devpulse.sources import stores
from devpulse.streaming.common import read_batch, read_batches, staged, start, write_batch


REJECTS = (
    T.StructType()
    .add("topic", "string")
    .add("kafka_partition", "integer")
    .add("kafka_offset", "long")
    .add("reason", "string")
    .add("value", "string")
)


@dataclass(frozen=True)
class DauPaths:
    """Where the job keeps its stores, all under one shared folder."""

    root: str

    @property
    def actives(self) -> str:
        """The serving table, named so that reports can take ``root`` as their tables folder."""
        return f"{self.root}/active_devices.parquet"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def staging(self) -> str:
        """Decoded records of the current batch."""
        return f"{self.root}/staging"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def added(self) -> str:
        return f"{self.root}/added"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def process_batch(
    batch: DataFrame,
    batch_id: int,
    paths: DauPaths,
    tz: str = "UTC",
    after_table_write: Callable[[int], None] | None = None,
) -> None:
    """One micro-batch of the job (also usable on a plain DataFrame of records)."""
    spark = batch.sparkSession
    records = batch.where(F.col("topic") == STARTUP_TOPIC)
    checked = decode.checked_startups(records, tz)
    decoded = staged(checked, paths.staging)
    write_batch(decoded.where(F.col("reason").isNotNull()).select(*REJECTS.names), batch_id, paths.rejects)

    startups = decoded.where(F.col("reason").isNull())
    # The days a batch touches are few; the seen sets are read for those only.
    dates = [r[0] for r in startups.select("log_date").distinct().collect()]
    seen = stores.seen_store_pairs(spark, paths.seen, dates, before_batch=batch_id)
    seen = seen.select(*dedup.DEVICE_DAY, F.lit(True).alias("_seen"))
    # One row per device-day (its earliest startup and record count) meets the
    # seen sets, so a hot device never crowds one task of the join.
    firsts = dedup.first_startups_counted(startups, ACTIVE_COLUMNS)
    flagged = firsts.join(seen, dedup.DEVICE_DAY, "left")
    audit = Observation(f"filter_audit_{batch_id}")
    flagged = flagged.observe(
        audit,
        F.sum("_n").alias("before"),
        F.sum(F.when(F.col("_seen").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("after"),
    )
    fresh = flagged.where(F.col("_seen").isNull()).select(*ACTIVE_COLUMNS)
    write_batch(fresh, batch_id, paths.added)

    counts = audit.get
    if (counts.get("before") or 0) > 0:
        audit_row = spark.createDataFrame(
            [(int(counts["before"]), int(counts["after"]))], "before long, after long"
        )
        write_batch(audit_row, batch_id, paths.audit)

    added = read_batch(spark, paths.added, ACTIVE_DEVICES, batch_id).select(*ACTIVE_COLUMNS)
    stores.upsert_actives(added, paths.actives, materialized=True, dates=dates)
    if after_table_write is not None:
        after_table_write(batch_id)
    stores.mark_seen(added.select(*dedup.DEVICE_DAY), paths.seen, batch_id, dates=dates)


def run_dau(
    records: DataFrame,
    paths: DauPaths,
    trigger: dict | None = None,
    tz: str = "UTC",
    after_table_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the job over a stream of startup-topic records (``topic_records`` columns)."""
    checkpoint_root(records.sparkSession)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, paths, tz, after_table_write)

    return start(records, paths.checkpoint, trigger, foreach_batch=each)


def read_rejects(spark, paths: DauPaths) -> DataFrame:
    """Records the job could not decode: ``topic, kafka_partition, kafka_offset,
    reason, value, batch_id``."""
    return read_batches(spark, paths.rejects, REJECTS)
