"""Stateless stream taps: watch the event topic, quarantine bad records, and
subscribe from the latest position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.operators import decode
from devpulse.schemas import EVENT_TOPIC
from devpulse.streaming.common import start

TAP_TRIGGER = {"processingTime": "5 seconds"}


def event_payloads(records: DataFrame) -> DataFrame:
    """Every event-topic record's value, byte for byte, with its position."""
    return records.where(F.col("topic") == EVENT_TOPIC).select("kafka_partition", "kafka_offset", "value")


def run_payload_tap(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the event payloads as Parquet files (exactly once, through the file
    sink's commit log)."""
    return start(event_payloads(records), checkpoint, trigger or TAP_TRIGGER, fmt="parquet", path=path)


def run_quarantine(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Divert undecodable records (with their reason) to a Parquet quarantine table."""
    return start(decode.rejects(records), checkpoint, trigger, fmt="parquet", path=path)


def since(records: DataFrame, started_at) -> DataFrame:
    """Records of a file-backed topic written after ``started_at``: the offline
    equivalent of a new consumer starting at the latest offset."""
    return records.where(F.col("_metadata.file_modification_time") > F.lit(started_at))
