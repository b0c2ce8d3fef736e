"""Token files: a corpus as wavelet matrices, one per shard, in document order.

A shard is one row of a Parquet file: its documents' ids and lengths, and the wavelet
matrix of all their tokens. Spark's own writer stores it, so any file system
works and a lost executor's shard is written again before the files are committed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.llm.tables import BROADCAST_GROUPS, small_batches, table, written
from devpulse.llm.tokens import encode, vocabulary_path
from devpulse.llm.wavelet import WaveletMatrix
from devpulse.session import work_dir

#: ``part`` and ``shard`` give the shards' order.
SHARD = "part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, matrix binary"
SHARD_TOKENS = 1 << 20


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenize ``doc_id`` and ``text`` and write shards of about ``shard_tokens`` tokens.

    Null and empty texts hold the end id alone. A document stays whole in its shard,
    however long. Rows with one ``doc_id`` stand side by side, in order of their text.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, size, shard = [], [], 0, 0
        for batch in small_batches(batches):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids.append(doc_id)
                parts.append(encode(text, vocabulary))
                size += len(parts[-1]) // 4
                if size >= shard_tokens:
                    yield _shard(shard, ids, parts)
                    ids, parts, size, shard = [], [], 0, shard + 1
        if ids:
            yield _shard(shard, ids, parts)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD).write.option("compression", "zstd").parquet(folder)


def _shard(shard: int, ids: list[int], parts: list[bytes]) -> pa.RecordBatch:
    tokens = np.frombuffer(b"".join(parts), "<u4")
    return pa.RecordBatch.from_arrays(
        [
            pa.array([TaskContext.get().partitionId()], pa.int32()),
            pa.array([shard], pa.int32()),
            pa.array([len(tokens)], pa.int64()),
            pa.array([ids], pa.list_(pa.int64())),
            pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64())),
            pa.array([WaveletMatrix.build(tokens).to_bytes()], pa.binary()),
        ],
        ["part", "shard", "n_tokens", "doc_ids", "doc_tokens", "matrix"],
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the files at ``folder``: ``doc_id``, ``start`` (tokens of all
    documents before it) and ``ids`` (little-endian unsigned 32-bit integers)."""
    files = spark.read.schema(SHARD).parquet(folder)
    starts = written(_starts(files.select("part", "shard", "n_tokens")), "shard-starts")
    if starts.count() <= BROADCAST_GROUPS:
        starts = F.broadcast(starts)
    # Joined while a shard is one row, so that the ids made from it needn't move.
    shards = files.drop("n_tokens").join(starts, ["part", "shard"])
    return shards.select("start", "doc_ids", "doc_tokens", "matrix").mapInArrow(_documents, "doc_id long, start long, ids binary")


def _starts(shards: DataFrame) -> DataFrame:
    """``part``, ``shard`` and ``start``: the tokens in all shards before it. Only the parts' sums meet in one task."""
    before = lambda window, total: F.coalesce(F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", before(Window.orderBy("part"), "total").alias("part_start"))
    within = before(Window.partitionBy("part").orderBy("shard"), "n_tokens").alias("within")
    return shards.select("part", "shard", within).join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("within")).alias("start"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, doc_ids, doc_tokens = (c[row].as_py() for c in batch.columns[:3])
            data = WaveletMatrix.from_bytes(batch.column(3)[row].as_buffer()).ids().tobytes()
            ends = np.cumsum([0, *doc_tokens])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids, pa.int64()),
                    pa.array(start + ends[:-1]),
                    pa.array([data[4 * a : 4 * b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary()),
                ],
                ["doc_id", "start", "ids"],
            )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and report, from the files, where each
    document starts, how many tokens it has and their checksum."""
    folder = work_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), folder, vocabulary_path("word_bpe_49k.json"))
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
