"""Pieces shared by the streaming jobs.

Stores written from ``foreachBatch`` keep one partition per micro-batch
(``batch_id=<n>``) and rewrite it with dynamic partition overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from devpulse.sources.stores import read_partitions

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing a replay's.

    Rows are gathered by partition first, so that each gets few files.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    out = out.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .format(fmt)
        .save(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch``, with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], full)


def staged(df: DataFrame, path: str) -> DataFrame:
    """One micro-batch's rows written to ``path``, in place of the last batch's, and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows that ``write_batch`` wrote for one batch; no other batch's files are listed."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return read_partitions(spark, path, full, ["batch_id"], [(batch_id,)]).drop("batch_id")


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its latest batch (update-mode output folded to a table)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return updates.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", "batch_id")


def start(
    stream: DataFrame,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    fmt: str | None = None,
    path: str | None = None,
    query_name: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Start ``stream`` with a checkpoint, into a ``foreachBatch`` function or a sink format."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if query_name:
        writer = writer.queryName(query_name)
    for key, value in options.items():
        writer = writer.option(key, value)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif fmt is not None:
        writer = writer.format(fmt)
    if path is not None:
        return writer.start(path)
    return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
