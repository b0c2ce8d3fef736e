"""Vectors as short codes: each part of a vector becomes the number of a similar stored part.

Vectors are cut into equal parts, and every part position has a codebook of a few entries.
Codebooks are fitted by Lloyd's method on whole numbers, so results are exact and don't depend
on how the rows are spread. An entry that no longer moves is dear to compare again: a part whose
entry stayed where it was keeps its distance, and only the moved entries can beat that. Only
parts whose own entry moved are compared with all.

Each round reads the table of the round before and writes a new one. Every task adds the sums of
its parts as one more row, so a round takes a single pass, and the driver gets one number for each
component of the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.tables import delete_folder, stored, table, with_group_total
from devpulse.session import work_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Whole numbers beyond this on either side count as it, so that squared distances fit in 64 bits.
LARGEST = 1 << 27


class Compressed(NamedTuple):
    #: ``vec_id``, ``label``, ``codes`` (an entry's number for each part) and ``error`` (squared distance).
    codes: DataFrame
    #: Entries by part, entry and component, as whole numbers.
    codebooks: np.ndarray


def whole_vectors(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``whole`` (its components as whole numbers) of the vectors that take part."""
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("of")).where(
        ~F.exists("of", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (F.size("of") > 0)
    )
    whole = lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    return usable.where(F.size("of") % parts == 0).select("vec_id", "label", F.transform("of", whole).alias("whole"))


def reassigned(
    values: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and its squared distance for each row of ``values``, given those before some entries moved.

    Ties go to the lower entry.
    """
    codes, distances, lost = codes.copy(), distances.copy(), moved[codes]
    distances[lost] = np.iinfo(np.int64).max
    for rows, among in ((np.flatnonzero(lost), range(len(entries))), (np.flatnonzero(~lost), np.flatnonzero(moved))):
        own, code, distance = values[rows], codes[rows], distances[rows]
        for entry in among:
            found = ((own - entries[entry]) ** 2).sum(axis=1)
            nearer = (found < distance) | ((found == distance) & (entry < code))
            code[nearer], distance[nearer] = entry, found[nearer]
        codes[rows], distances[rows] = code, distance
    return codes, distances


def _assigned(rows: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` with their new ``codes`` and ``distances``, and a row of ``sums`` from each task."""
    parts, entries, width = codebooks.shape
    names = rows.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)  # components, then how many parts
        for batch in batches:
            batch = batch.filter(batch["whole"].is_valid())
            n = batch.num_rows
            if not n:
                continue
            values, codes, distances = (
                batch[c].flatten().to_numpy().astype(np.int64).reshape(n, parts, -1) for c in ("whole", "codes", "distances")
            )
            codes, distances = codes[:, :, 0], distances[:, :, 0]
            for part in range(parts):
                codes[:, part], distances[:, part] = reassigned(
                    values[:, part], codes[:, part], distances[:, part], codebooks[part], moved[part]
                )
                np.add.at(sums[part, :, :width], codes[:, part], values[:, part])
                sums[part, :, width] += np.bincount(codes[:, part], minlength=entries)
            ends = pa.array(np.arange(0, n * parts + 1, parts, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.select(["vec_id", "label", "whole"]).columns,
                    pa.ListArray.from_arrays(ends, pa.array(codes.ravel().astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(distances.ravel())),
                    pa.nulls(n, pa.list_(pa.int64())),
                ],
                names,
            )
        if sums.any():
            last = [pa.array([None], field.type) for field in batch.schema][:5]
            yield pa.RecordBatch.from_arrays([*last, pa.array([sums.ravel()], pa.list_(pa.int64()))], names)

    return rows.mapInArrow(assign, rows.schema)


def compressed(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> Compressed:
    """Codes of ``vectors`` (vec_id, embedding, label), and the codebooks that give them meaning.

    Codebooks start as the parts of the vectors with the smallest vec_ids, and are fewer than ``entries`` if
    there are fewer vectors. Each round gives every part its nearest entry, then moves each entry to its parts'
    mean, rounded down; entries without parts stay. Vectors that are null, empty or hold a null or non-finite
    number take no part, nor do those whose length isn't the most common one or can't be cut evenly.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "vector-codes")
    whole = whole_vectors(vectors, parts, scale)
    none = [F.array_repeat(F.lit(0).cast(kind), parts).alias(name) for name, kind in (("codes", "int"), ("distances", "long"))]
    state = stored(whole.select("*", *none, F.lit(None).cast("array<long>").alias("sums")), f"{folder}/start")
    common = state.groupBy(F.size("whole").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return Compressed(state.select("vec_id", "label", "codes", F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64))
    state = state.where(F.size("whole") == common["length"])
    first = state.select("vec_id", "whole").orderBy("vec_id", "whole").limit(entries).collect()
    codebooks = np.array([row["whole"] for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)

    moved, at = np.ones(codebooks.shape[:2], bool), f"{folder}/start"
    for number in range(rounds + 1):
        state = stored(_assigned(state, codebooks, moved), f"{folder}/{number}")
        delete_folder(spark, at)
        at = f"{folder}/{number}"
        if number == rounds:
            break
        fitted = _means(state, codebooks)
        moved, codebooks = (fitted != codebooks).any(axis=2), fitted
        if not moved.any():
            break
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    return Compressed(state.where("whole is not null").select("vec_id", "label", "codes", error.alias("error")), codebooks)


def _means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of its parts."""
    parts, entries, width = codebooks.shape
    sums = state.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    totals = np.array([total for _, total in sums], np.int64).reshape(parts, entries, width + 1)
    count = totals[:, :, width:]
    return np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), codebooks)


def restored(codes: DataFrame, codebooks: np.ndarray, scale: int = SCALE) -> DataFrame:
    """``codes`` with ``embedding``: the vector that they stand for, in the middle of the steps that were rounded down."""
    entries = F.from_json(F.lit(str(((codebooks + 0.5) / scale).tolist())), "array<array<array<double>>>")
    part = lambda code, i: F.get(F.get(entries, i), code)
    return codes.withColumn("embedding", F.flatten(F.transform("codes", part)))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors' codes as hexadecimal text, with errors by vector and by label, and a digest of the codebooks."""
    codes, codebooks = compressed(table(spark, tables_dir, "embeddings"))
    text = F.array_join(F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return with_group_total(codes, "label", "error", "label_error").select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
