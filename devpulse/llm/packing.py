"""Packing documents into training sequences of one fixed length, with little padding.

Documents are cut into pieces of at most a window. Pieces are dealt into shards of
bounded size, and each shard is planned on its own: all combinations of up to three
lengths that fill a window are listed, non-negative least squares finds how
often to use each so that together they use up the shard's length histogram, and the
pieces left over after rounding go where they fit most tightly.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.llm.shingles import mix
from devpulse.llm.tables import small_batches, table, written
from devpulse.llm.tokens import encode, vocabulary_path

WINDOW = 2048
#: Lengths are planned in steps of a 128th of the window; pieces are placed by exact length.
STEPS = 128
SHARD_PIECES = 50_000
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Tokenize ``doc_id`` and ``text`` and cut each document into pieces of ``window``
    tokens and a rest. Null and empty texts are a piece with the end id alone."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encode(text, vocabulary)
                for at in range(0, len(ids), 4 * window):
                    part = ids[at : at + 4 * window]
                    rows.append((doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in PIECE.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE)


def pack(pieces: DataFrame, window: int = WINDOW, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (its place there) to each row of ``pieces``.

    ``length`` must lie between 1 and ``window``. Rows are dealt by ``doc_id`` and ``start``, and a shard's
    order depends on its rows alone, so a repeated task packs alike. Copies of a piece are kept apart where
    others of about its length are left. ``pieces`` is read twice and should be a stored table.
    """
    shards = max(1, -(-pieces.count() // shard_pieces))
    schema = T.StructType([*pieces.schema.fields, *T._parse_datatype_string("sequence_id long, offset long").fields])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        rows = rows.take(pa.array(spread(*(rows[c].to_numpy() for c in ("length", "doc_id", "start", "ids_crc32")), window)))
        sequence, offset = place(rows["length"].to_numpy(), window)
        sequence += TaskContext.get().partitionId() << 32
        yield from rows.append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset)
        ).to_batches(max_chunksize=10_000)

    return pieces.repartition(shards, "doc_id", "start").mapInArrow(packed, schema)


def spread(lengths: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, checksums: np.ndarray, window: int) -> np.ndarray:
    """An order from the longest step of lengths to the shortest; in each, first one copy of every piece, then the next copies."""
    same = np.lexsort((starts, doc_ids, checksums, lengths))
    columns = np.stack([c[same] for c in (lengths, doc_ids, starts, checksums)])
    first = np.concatenate([[True], (columns[:, 1:] != columns[:, :-1]).any(axis=0)])
    at = np.arange(len(same))
    copy = np.empty_like(at)
    copy[same] = at - np.maximum.accumulate(np.where(first, at, 0))
    steps = -(-lengths // -(-window // STEPS))
    return np.lexsort((starts, doc_ids, mix(doc_ids.view(np.uint64) + checksums.view(np.uint64)), copy, -steps))


def place(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` in descending order, at least by steps."""
    step = -(-window // STEPS)
    bins = -(-lengths // step)
    plan = combinations(-(-window // step))
    free = np.bincount(bins, minlength=plan.shape[0] + 1)[1:]
    repeats = np.rint(non_negative_least_squares(plan.astype(float), free.astype(float))).astype(int)
    # Bins descend with the lengths, so each bin's pieces are a run that is taken from its start.
    first = len(bins) - np.searchsorted(bins[::-1], np.arange(1, len(free) + 1), side="right")
    sequence, offset, room = np.full(len(lengths), -1), np.zeros(len(lengths), np.int64), []
    for column in np.argsort(-repeats, kind="stable"):
        used = np.flatnonzero(plan[:, column])
        for _ in range(min(repeats[column], *(free[b] // plan[b, column] for b in used)) if len(used) else 0):
            at = 0
            for b in used[::-1]:
                for _ in range(plan[b, column]):
                    sequence[first[b]], offset[first[b]] = len(room), at
                    at += lengths[first[b]]
                    first[b] += 1
                free[b] -= plan[b, column]
            room.append(window - at)
    gaps = sorted((r, s) for s, r in enumerate(room) if r)
    left_over = np.flatnonzero(sequence < 0)
    for piece in left_over[np.argsort(-lengths[left_over], kind="stable")]:
        size = int(lengths[piece])
        k = bisect_left(gaps, (size, -1))
        left, s = gaps.pop(k) if k < len(gaps) else (window, len(room))
        if s == len(room):
            room.append(window)
        sequence[piece], offset[piece] = s, window - left
        if left > size:
            insort(gaps, (left - size, s))
    return sequence, offset


@lru_cache(maxsize=4)
def combinations(total: int) -> np.ndarray:
    """A column for each way to write ``total`` as up to three whole numbers; row k counts k + 1."""
    ways = [(total,)] + [(a, total - a) for a in range(1, total // 2 + 1)]
    ways += [(a, b, total - a - b) for a in range(1, total // 3 + 1) for b in range(a, (total - a) // 2 + 1)]
    plan = np.zeros((total, len(ways)), np.int64)
    for k, way in enumerate(ways):
        np.add.at(plan[:, k], np.array(way) - 1, 1)
    return plan


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by the active-set method: columns that still
    lower the error join the fit one at a time, and those driven below zero leave."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= tolerance * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            fit = np.zeros_like(x)
            fit[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (fit <= tolerance)
            if not below.any():
                break
            share = (x[below] / np.maximum(x[below] - fit[below], 1e-300)).min()
            x += share * (fit - x)
            active &= x > tolerance
        x = fit
    return x


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2,048 tokens."""
    return packed_corpus(table(spark, tables_dir, "documents"))


def packed_corpus(docs: DataFrame) -> DataFrame:
    return pack(written(cut_documents(docs, vocabulary_path("word_bpe_49k.json")), "pieces"))
