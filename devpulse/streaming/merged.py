"""Tables that a stream adds to, kept in few files however many batches it has.

Each batch writes its rows to a folder of its own. After every so many batches, all rows so far are
merged into a new base, and readers take the last finished base and the batches after it. So the
files to list stay bounded, and a merge that stops halfway leaves the base before it in use. A
batch that is replayed sees the table as it stood before it, even when its rows were merged already.

A table by date or hour merges each partition on its own, so a merge rewrites what its batches added to
and not the history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.sources.stores import folder_names, folder_numbers, partition_folder, read_partitions
from devpulse.streaming.common import write_batch


@dataclass(frozen=True)
class MergedTable:
    path: str
    schema: T.StructType
    #: Makes the table's rows of those of its base and of later batches; applied to its own result, it changes nothing.
    merge: Callable[[DataFrame], DataFrame]
    #: Batches between two merges.
    every: int = 100

    def _bases(self, spark: SparkSession) -> list[int]:
        return folder_numbers(spark, f"{self.path}/base", "run", finished=True)

    def seed(self, rows: DataFrame) -> None:
        """Let the table start with ``rows``, unless it holds something already."""
        spark = rows.sparkSession
        if not self._bases(spark) and not folder_numbers(spark, f"{self.path}/batches", "run"):
            self._save(self.merge(rows), -1)

    def _save(self, rows: DataFrame, run: int) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/base/run={run}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table's rows, or those that it had ``before`` a batch."""
        last = None if before is None else before // self.every
        base = max((run for run in self._bases(spark) if last is None or run < last), default=None)
        runs = [run for run in folder_numbers(spark, f"{self.path}/batches", "run") if base is None or run > base]
        full = T.StructType([*self.schema.fields, T.StructField("run", T.LongType()), T.StructField("batch_id", T.LongType())])
        rows = read_partitions(spark, f"{self.path}/batches", full, ["run"], [(run,) for run in runs])
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        rows = rows.select(*self.schema.names)
        if base is not None:
            rows = rows.unionByName(spark.read.schema(self.schema).parquet(f"{self.path}/base/run={base}"))
        return self.merge(rows)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's rows, in place of those of an earlier try, and merge if it is time to."""
        spark, run = rows.sparkSession, batch_id // self.every
        write_batch(rows.select(*self.schema.names, F.lit(run).cast("long").alias("run")), batch_id, f"{self.path}/batches", ["run"])
        if (batch_id + 1) % self.every == 0:
            self._save(self.read(spark, before=batch_id + 1), run)


@dataclass(frozen=True)
class PartitionedTable:
    """Rows that batches add to partitions; a partition with ``every`` batches since its last merge is merged.

    The batches' folders are at ``path``, and the merged ones beside it, named by the last batch in them.
    """

    path: str
    schema: T.StructType
    parts: list[str]
    every: int = 100

    @property
    def _merged(self) -> str:
        return f"{self.path}-merged"

    def _folders(self, spark: SparkSession, value: tuple, before: int | None) -> tuple[int | None, list[int]]:
        """The last merge of a partition, and the batches since."""
        numbers = lambda path, name: folder_numbers(spark, partition_folder(path, self.parts, value), name)
        earlier = lambda found: [n for n in found if before is None or n < before]
        merge = max(earlier(numbers(self._merged, "upto")), default=None)
        return merge, [batch for batch in earlier(numbers(self.path, "batch_id")) if merge is None or batch > merge]

    def read(self, spark: SparkSession, values: list[tuple], before: int | None = None) -> DataFrame:
        """The rows of the partitions ``values``, or those that they had ``before`` a batch."""
        merges, batches = [], []
        for value in values:
            merge, since = self._folders(spark, value, before)
            merges += [] if merge is None else [(*value, merge)]
            batches += [(*value, batch) for batch in since]
        stored = lambda path, name, found: read_partitions(
            spark, path, T.StructType([*self.schema.fields, T.StructField(name, T.LongType())]), [*self.parts, name], found
        ).select(*self.schema.names)
        return stored(self._merged, "upto", merges).unionByName(stored(self.path, "batch_id", batches))

    def read_batch(self, spark: SparkSession, values: list[tuple], batch_id: int) -> DataFrame:
        """The rows that one batch added to the partitions ``values``."""
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        found = read_partitions(spark, self.path, full, [*self.parts, "batch_id"], [(*value, batch_id) for value in values])
        return found.select(*self.schema.names)

    def add(self, rows: DataFrame, values: list[tuple], batch_id: int) -> None:
        """Add a batch's rows, all of the partitions ``values``, in place of those of an earlier try."""
        spark = rows.sparkSession
        write_batch(rows.select(*self.schema.names), batch_id, self.path, self.parts)
        # A merge that an earlier try of this batch made, whole or not, doesn't count: it is made again.
        full = [value for value in values if len(self._folders(spark, value, batch_id)[1]) + 1 >= self.every]
        if full:
            whole = self.read(spark, full, batch_id).unionByName(self.read_batch(spark, full, batch_id))
            whole = whole.hint("rebalance", *self.parts).withColumn("upto", F.lit(batch_id).cast("long"))
            out = whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            out.partitionBy(*self.parts, "upto").parquet(self._merged)

    def all_values(self, spark: SparkSession) -> list[tuple]:
        """Every partition of a table with one partition column."""
        (part,) = self.parts
        names = [name.removeprefix(f"{part}=") for name in folder_names(spark, self.path) if name.startswith(f"{part}=")]
        return [(None if name == "__HIVE_DEFAULT_PARTITION__" else name,) for name in names]
