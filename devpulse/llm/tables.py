"""Reading input tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.session import work_dir

#: Up to so many groups' totals are sent to all tasks (some 50 MB); more are joined by shuffle.
BROADCAST_GROUPS = 1_000_000
#: Tasks that share the rows of one group in such a shuffle.
SALTS = 64


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read again, so that later steps
    neither compute it twice nor depend on the executors that made it."""
    return stored(df, work_dir(df.sparkSession, name))


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same job wrote with ``stored``, once nothing reads it any more."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)


def with_group_total(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows``, a stored table, with the sum of ``value`` over all rows with the same ``key`` as ``name``.

    Nulls are one group. One group may hold most rows: it is summed before the shuffle, and its rows
    stay where they are or are dealt over several tasks.
    """
    totals = written(rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(name)), "group-totals")
    if totals.count() <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(totals), F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)))
    totals = totals.withColumn("_of", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_salt") == F.col("_of"))
    return rows.join(totals, same).drop("_key", "_salt", "_of")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of at most ``rows``, which bounds what a worker makes of texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
