"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Each table projects the normalised vectors on a few random directions and cuts every
projection into cells of one width; a vector's cells name its bucket. A query visits
buckets in the order of the chance that a neighbour lies there, which follows
from the query's own projections, until these chances add up to a wanted share. What the
tables find is merged and ranked by exact cosine.

Only the smallest ids of equal vectors can be among a query's nearest, so equal vectors
are kept once, with those ids. Buckets are searched in blocks, however large they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest
from math import ceil, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.llm.tables import table, written

TABLES = 2
DIRECTIONS = 3
CELL = 1.5
#: Cells end here on both sides; the few projections beyond count to the last cell.
CELLS = 4
#: Neighbours are expected to be at least this similar; closer ones are found more often.
SIMILARITY = 0.4
#: The chances of the buckets that a query visits in one table add up to this.
COVERED = 0.75
#: Scores are rounded to so many digits, so that equal cosines tie whatever the vectors' lengths.
DIGITS = 12
#: More than products in bulk can differ from the scores.
ROUNDING = 1e-9
BLOCK_VECTORS = 100_000
BLOCK_QUERIES = 20_000

_normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))))


def _projections(vectors: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors' places along the directions of one table, and the cells' offsets."""
    random = np.random.default_rng([number, vectors.shape[1]])
    directions = random.standard_normal((vectors.shape[1], DIRECTIONS))
    return vectors @ directions, random.uniform(0, CELL, DIRECTIONS)


def buckets(vectors: np.ndarray, number: int) -> np.ndarray:
    """The bucket of each normalised vector in table ``number``."""
    places, offsets = _projections(vectors, number)
    cells = np.floor((places + offsets) / CELL).astype(np.int64).clip(-CELLS, CELLS - 1) + CELLS
    return cells @ (2 * CELLS) ** np.arange(DIRECTIONS)


def probes(vectors: np.ndarray, number: int) -> list[np.ndarray]:
    """The buckets that each query visits in table ``number``, the likeliest first.

    Along a direction, a neighbour of cosine s lies around s times the query's place,
    normally distributed with variance 1 - s².
    """
    places, offsets = _projections(vectors, number)
    edges = np.arange(-CELLS, CELLS + 1) * CELL
    edges[[0, -1]] = -np.inf, np.inf
    shifted = edges - offsets[:, None] - SIMILARITY * places[:, :, None]
    below = _normal(shifted / sqrt(1 - SIMILARITY**2))
    chances = np.diff(below, axis=2)
    found = []
    for own in chances:
        joint = own[0]
        for cells in own[1:]:
            joint = (cells[:, None] * joint[None, :]).ravel()
        order = np.argsort(-joint, kind="stable")
        found.append(order[: np.searchsorted(np.cumsum(joint[order]), COVERED) + 1])
    return found


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _placed(vectors: DataFrame, visit: bool) -> DataFrame:
    """``vectors`` (id, embedding) once for each bucket they lie in, or that they ``visit`` as queries."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(1).value_lengths())
            for length in np.unique(lengths):
                of = np.flatnonzero(lengths == length)
                unit = _unit(_matrix(batch.column(1).take(pa.array(of))))
                for number in range(TABLES):
                    found = probes(unit, number) if visit else buckets(unit, number)[:, None]
                    row = np.repeat(of, [len(f) for f in found])
                    slot = np.concatenate(found) + ((int(length) * TABLES + number) << 16)
                    out = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*out.columns, pa.array(slot)], [*out.schema.names, "slot"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "embedding").mapInArrow(rows, f"id {kind}, embedding array<float>, slot long")


def _nearest(index: DataFrame, queries: DataFrame, blocks: tuple[int, int], nearest: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the nearest vectors of each slot for each query there."""

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if found.num_rows and asked.num_rows:
            vectors, own = (_matrix(t["embedding"].combine_chunks()) for t in (found, asked))
            ids, names = found["id"].to_pylist(), asked["id"].to_pylist()
            least = max(0, len(ids) - nearest - 1)  # one more, since the query's own vector may be among them
            unit, unit_own = _unit(vectors), _unit(own)
            for at in range(0, len(names), 256):
                rough = unit_own[at : at + 256] @ unit.T
                reached = np.partition(rough, least, axis=1)[:, least] - ROUNDING
                for query, name, row, bound in zip(own[at : at + 256], names[at : at + 256], rough, reached, strict=True):
                    near = np.flatnonzero(row >= bound)  # with all ties, however many
                    near_vectors = vectors[near]
                    lengths = np.sqrt((near_vectors * near_vectors).sum(axis=1)) * np.sqrt((query * query).sum())
                    scores = np.round((near_vectors * query).sum(axis=1) / lengths, DIGITS)
                    ranked = nsmallest(nearest, ((-s, i) for s, k in zip(scores, near, strict=True) for i in ids[k] if i != name))
                    out += [(name, i, -s) for s, i in ranked]
        columns = zip(*out, strict=True) if out else [[]] * 3
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    index = index.withColumn("block", part(blocks[0])).withColumn("asked", every(blocks[1]))
    queries = queries.withColumn("asked", part(blocks[1])).withColumn("block", every(blocks[0]))
    keys = ["slot", "block", "asked"]
    found = index.groupBy(keys).cogroup(queries.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest vectors.

    Both tables hold ``vec_id`` and ``embedding``; a query's own vec_id is no candidate. Ties go to the
    smaller vec_id. Vectors that are null, all zero or hold a null or non-finite number take no
    part, and vectors are compared with those of their length only. Queries for which
    the buckets hold too few vectors are compared with all.
    """
    usable = lambda df: df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<float>")).where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    same = Window.partitionBy("embedding").orderBy("id")
    index = usable(vectors).withColumn("place", F.row_number().over(same)).where(F.col("place") <= nearest + 1)
    index = written(index.groupBy("embedding").agg(F.collect_list("id").alias("id")), "vectors")
    asked = written(usable(queries), "queries")
    blocks = max(1, ceil(index.count() / BLOCK_VECTORS)), max(1, ceil(asked.count() / BLOCK_QUERIES))
    found = written(_nearest(_placed(index, False), _placed(asked, True), blocks, nearest), "neighbours")

    full = found.where(F.col("rank") == nearest).select(F.col("query_id").alias("id"))
    rest = written(asked.join(full, "id", "left_anti"), "queries-left")
    if not rest.isEmpty():
        slot = F.size("embedding").cast("long")
        more = _nearest(index.withColumn("slot", slot), rest.withColumn("slot", slot), blocks, nearest)
        found = found.join(rest.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(more)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
