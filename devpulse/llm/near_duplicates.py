"""Groups of documents whose shingle sets are similar, found without comparing all pairs.

Documents with equal sets form one class. For two classes to reach the wanted Jaccard
similarity, their sets may differ in a limited number of elements, d. Elements are
dealt by hash into more than d segments, so the parity sketches of at least one segment must
agree, and equal segments are found by a join. How many segments there are depends on
the sets' size, so classes meet in bands of similar size.

Only groups are asked for, not all pairs. Therefore each class that shares a segment
is first compared with the smallest such class. Where that leaves one segment's
classes in different groups, those of different groups are compared with each other by
short sketches, and each is tried with its likeliest partner. Segments that the same classes share give the
same comparisons, so only one of them is used. Classes that have a likely
partner and still lie in different groups are then compared by their sets, and only the
links found are kept. No link that could join two groups is missed. A segment's classes
are compared in pairs of blocks, each of bounded size, however many share it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.components import components
from devpulse.llm.shingles import folded, mix, parity_sketch, shingle_sets
from devpulse.llm.tables import small_batches, table, written

#: Each band's sizes reach up to this multiple of its smallest.
BAND = 1.55
#: Extra segments, so that the emptiest, which many unrelated sets share, can be left out.
SPARE = 0.25
#: Up to so many ids are sent to all tasks (16 MB); more are joined by shuffle.
BROADCAST_IDS = 1_000_000
#: A segment with more classes, or with more shingles in them, is cut into blocks of about this size.
BLOCK_CLASSES = 4096
BLOCK_SHINGLES = 1 << 21
#: Pairs of classes whose sizes and groups are compared at a time.
COMPARED_PAIRS = 1 << 20
#: Words of sketches that are compared at a time: 8 MB.
COMPARED_WORDS = 1 << 20

SETS = "doc_id long, n_shingles long, class long, bits array<long>"


def most_different(a: float, b: float, percent: int) -> int:
    """In how many elements sets of ``a`` and ``b`` elements can differ at that similarity."""
    return int((100 - percent) * (a + b) / (100 + percent) + 1e-9)


def segment_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """A key for each segment in each band where a set can meet similar ones.

    Pairs meet in the band of their smaller set.
    """
    n, keys = len(elements), []
    band = int(np.log(n) / np.log(BAND) + 1e-9)
    while band >= 0 and (largest := np.ceil(BAND ** (band + 1))) * 100 >= n * percent:
        needed = most_different(largest, largest * 100 / percent, percent) + 1
        segments = int(needed * (1 + SPARE)) if needed > 1 else 1
        # Elements ascend, so those of one segment stand together.
        of = ((elements >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        sizes = np.bincount(of, minlength=segments)
        filled = np.flatnonzero(sizes)
        parity = np.zeros(segments, np.uint64)
        parity[filled] = np.bitwise_xor.reduceat(mix(elements), np.cumsum(sizes)[filled] - sizes[filled])
        # Of as many segments as are needed, one agrees. Sets that must fall back on emptier ones still
        # have the fuller ones too, so a pair meets whichever of these choices its sets make.
        chosen = next(c for least in (2, 1, 0) if len(c := np.flatnonzero(sizes >= least)) >= needed)
        keys.append(mix(parity[chosen] + mix((chosen + (band << 40)).astype(np.uint64))))
        band -= 1
    return np.concatenate(keys)


def shingle_classes(docs: DataFrame, size: int, bits: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """A row of ``SETS`` for each of ``docs``; ``class`` is null without a word.

    Only the first document of a class in each task carries ``bits``, made from its set.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in small_batches(batches):
            out: list[tuple] = []
            for elements in shingle_sets((t.as_py() for t in batch.column(1)), size):
                if not len(elements):
                    out.append((0, None, None))
                    continue
                places = np.arange(len(elements), dtype=np.uint64)
                same = int(mix(mix(elements) + places).sum(dtype=np.uint64).view(np.int64))
                new = same not in seen
                seen.add(same)
                out.append((len(elements), same, bits(elements).view(np.int64) if new else None))
            if out:
                n, same, made = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n), pa.array(same, pa.int64()), pa.array(made, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "class", "bits"],
                )

    return docs.select(docs.doc_id.cast("long"), "text").mapInArrow(rows, SETS)


def _shared_segments(sets: DataFrame) -> DataFrame:
    """``key``, ``a`` (the smallest class with it) and ``b`` (each other class with it).

    The keys outweigh the texts they come from, so they are shuffled without being stored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros(3, np.int64)  # key, smallest class and class of the row before
        started = False
        for batch in batches:
            if not batch.num_rows:
                continue
            key, own = (c.to_numpy() for c in batch.columns)
            new = np.diff(key, prepend=last[0]) != 0
            new[0] |= not started
            start = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            least = np.where(start < 0, last[1], own[start])
            other = ~new & (own != np.concatenate([last[2:], own[:-1]]))
            last, started = np.array([key[-1], least[-1], own[-1]]), True
            yield pa.RecordBatch.from_arrays([pa.array(c[other]) for c in (key, least, own)], ["key", "a", "b"])

    exploded = sets.where("bits is not null").select(F.explode("bits").alias("key"), "class")
    return exploded.repartition("key").sortWithinPartitions("key", "class").mapInArrow(rows, "key long, a long, b long")


def _small(ids: DataFrame) -> DataFrame:
    """``ids``, a stored table, marked for broadcast if it is small enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _likely(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of pairs (a, b, both sizes, both sketches), those that the sketches can't rule out."""
    for batch in batches:
        most = (batch.column(2).to_numpy() + batch.column(3).to_numpy()) * (100 - percent)
        words = np.stack([c.value_lengths().to_numpy() for c in batch.columns[4:]], axis=1)
        likely = np.zeros(batch.num_rows, bool)
        for lengths in np.unique(words, axis=0):
            of = np.flatnonzero((words == lengths).all(axis=1))
            a, b = (
                folded(c.take(pa.array(of)).flatten().to_numpy().reshape(len(of), -1), lengths.min()) for c in batch.columns[4:]
            )
            likely[of] = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) * (100 + percent) <= most[of]
        yield batch.select(["a", "b"]).filter(pa.array(likely))


def _sets(needed: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``class`` and ``elements`` (its set) of the classes in ``needed``."""
    needed = needed.distinct().join(classes, "class")
    needed = written(needed.select("class", F.col("doc_id").alias("of")), "needed-documents")
    texts = docs.select("doc_id", "text").join(_small(needed), F.col("doc_id") == F.col("of")).select("class", "text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [e.view(np.int64) for e in shingle_sets((t.as_py() for t in batch.column(1)), size)]
            if found and batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["class", "elements"]
                )

    return written(texts.mapInArrow(rows, "class long, elements array<long>"), "needed-sets")


def _links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of classes (a, b) whose sets are similar enough."""
    side = lambda name: classes.select(
        F.col("class").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"of_{name}")
    )
    close = F.abs(F.col("n_a") - F.col("n_b")) * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(close).select("a", "b", "n_a", "n_b", "of_a", "of_b")
    likely = written(both.mapInArrow(lambda batches: _likely(batches, percent), "a long, b long"), "likely-pairs")

    sets = _sets(likely.select(F.explode(F.array("a", "b")).alias("class")), classes, docs, size)
    both = likely.join(sets.select(F.col("class").alias("a"), F.col("elements").alias("of_a")), "a").join(
        sets.select(F.col("class").alias("b"), F.col("elements").alias("of_b")), "b"
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - shared
    return written(both.where(shared * 100 >= either * percent).select("a", "b"), "links")


def _apart(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """``key``, ``class`` and ``group`` of the classes of each segment that has them in different groups."""
    group = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
    rows = shared.join(group("a"), "a", "left").join(group("b"), "b", "left")
    rows = rows.withColumns({f"group_{x}": F.coalesce(f"group_{x}", x) for x in "ab"})
    split = rows.where("group_a != group_b").select("key").distinct()
    rows = written(rows.join(split, "key"), "split-segments")
    return rows.select("key", F.col("b").alias("class"), F.col("group_b").alias("group")).unionByName(
        rows.select("key", F.col("a").alias("class"), F.col("group_a").alias("group")).distinct()
    )


def unlike_segments(members: DataFrame) -> DataFrame:
    """``members`` (key, class and others) of one segment for each list of classes that segments share.

    Documents with a passage in common share many segments. Lists are told apart by their length and 128 bits of hashes.
    """
    alike = members.groupBy("key").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("class")).alias("one"), F.bit_xor(F.xxhash64(F.lit("two"), "class")).alias("two")
    )
    kept = written(alike.groupBy("n", "one", "two").agg(F.min("key").alias("key")).select("key"), "unlike-segments")
    return members.join(_small(kept), "key", "left_semi")


def in_blocks(members: DataFrame) -> DataFrame:
    """``members`` (key, class, n_shingles and others) with ``block``, once for each pair of blocks with theirs.

    A segment's classes are dealt by hash into blocks. ``low`` and ``high`` name the pair, and any
    two blocks, or a block and itself, are one.
    """
    count = F.count("*")
    blocks = F.greatest(count / BLOCK_CLASSES, F.least(count, F.sum("n_shingles") / BLOCK_SHINGLES))
    large = members.groupBy("key").agg(F.ceil(blocks).alias("blocks")).where("blocks > 1")
    members = members.join(_small(written(large, "large-segments")), "key", "left")
    blocks = F.coalesce("blocks", F.lit(1))
    members = members.withColumn("block", F.pmod(F.xxhash64("class"), blocks))
    members = members.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return members.withColumns({"low": F.least("block", "met"), "high": F.greatest("block", "met")}).drop("blocks", "met")


def _compared(members: DataFrame, data: str, compare: Callable, schema: str) -> DataFrame:
    """What ``compare`` makes of each pair of blocks; ``data`` is the column with sketches or sets."""
    pair = ["key", "low", "high"]
    placed = in_blocks(members).select(*pair, "block", "class", "group", "n_shingles", data)
    return placed.repartition(*pair).sortWithinPartitions(*pair, "block", "class").mapInArrow(compare, schema)


def _by_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair of blocks (key, low, high), block, class, group, size and data of the rows of each pair, which stand together."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        pairs = np.stack([c.to_numpy() for c in batch.columns[:3]], axis=1)
        columns = [pairs, *(c.to_numpy() for c in batch.columns[3:7]), batch.column(7).to_numpy(zero_copy_only=False)]
        starts = [0, *np.flatnonzero((pairs[1:] != pairs[:-1]).any(axis=1)) + 1, len(pairs)]
        for first, last in zip(starts, starts[1:], strict=False):
            if held and (pairs[first] != held[0][0][0]).any():
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held = []
            held.append(tuple(c[first:last] for c in columns))
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _likely_between(
    pair: np.ndarray, block: np.ndarray, group: np.ndarray, n: np.ndarray, sketches: list[np.ndarray], percent: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows i < j of different groups, one from each block, that the sketches can't rule out, and in how many bits these differ.

    i ascends. Changes to ``group`` between the parts count.
    """
    words = min(map(len, sketches))
    sketch = np.concatenate([folded(s[None], words) for s in sketches])
    low, high = (np.flatnonzero(block == b) for b in pair[0, 1:])
    rows, step = max(1, COMPARED_PAIRS // max(1, len(high))), max(1, COMPARED_WORDS // words)
    for at in range(0, len(low), rows):
        part = low[at : at + rows, None]
        near = np.abs(n[part] - n[high]) * (100 + percent) <= (n[part] + n[high]) * (100 - percent)
        i, j = np.nonzero(near & (group[part] != group[high]) & (part < high))
        i, j = low[at + i], high[j]
        differing = np.empty(len(i), np.int64)
        for k in range(0, len(i), step):
            differing[k : k + step] = np.bitwise_count(sketch[i[k : k + step]] ^ sketch[j[k : k + step]]).sum(axis=1)
        likely = differing * (100 + percent) <= (n[i] + n[j]) * (100 - percent)
        yield i[likely], j[likely], differing[likely]


def _likeliest_partners(members: DataFrame, percent: int) -> DataFrame:
    """``key``, ``class`` and ``partner``, the likeliest of another group, for each class that has a likely one there."""
    none = np.iinfo(np.int64).max

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, block, own, group, n, sketches in _by_blocks(batches):
            best = np.full(len(own), none)  # differing bits, then the partner's row
            for i, j, differing in _likely_between(pair, block, group, n, sketches, percent):
                np.minimum.at(best, i, differing * len(own) + j)
                np.minimum.at(best, j, differing * len(own) + i)
            found = np.flatnonzero(best != none)
            differing, partner = np.divmod(best[found], len(own))
            columns = [pair[found, 0], own[found], differing, own[partner]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "class", "differing", "partner"])

    found = _compared(members, "sketch", compare, "key long, class long, differing long, partner long")
    best = found.groupBy("key", "class").agg(F.min(F.struct("differing", "partner")).alias("best"))
    return best.select("key", "class", "best.partner")


def _links_between_groups(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes (a, b) whose sets are similar enough, as many as join all groups that such pairs join."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, block, own, group, n, sets in _by_blocks(batches):
            sketches = [parity_sketch(s.view(np.uint64)) for s in sets]
            numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
            marked = np.zeros(len(numbers), bool)
            elements = np.split(numbers, np.cumsum(n)[:-1])
            links: list[tuple[int, int]] = []
            for i, j, _ in _likely_between(pair, block, group, n, sketches, percent):
                rows, starts = np.unique(i, return_index=True)
                for row, others in zip(rows, np.split(j, starts[1:]), strict=False):
                    others = others[group[others] != group[row]]
                    marked[elements[row]] = True
                    shared = np.array([np.count_nonzero(marked[elements[k]]) for k in others], np.int64)
                    marked[elements[row]] = False
                    similar = others[shared * 100 >= (n[row] + n[others] - shared) * percent]
                    joined, first = np.unique(group[similar], return_index=True)
                    links += [(own[row], own[k]) for k in similar[first]]
                    if len(joined):
                        group[np.isin(group, joined)] = group[row]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], ["a", "b"])

    return written(_compared(members, "elements", compare, "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Documents are linked if at least ``percent`` of the shingles of ``size`` words that either has
    are in both. ``component_id`` is the smallest doc_id that links lead to, directly or over
    other documents. Null texts and those without a word are linked with nothing.
    """
    sets = written(shingle_classes(docs, size, parity_sketch), "shingle-classes")
    classes = sets.where("bits is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("sketch")
    )
    classes = written(classes, "classes")
    keyed = shingle_classes(docs, size, lambda elements: segment_keys(elements, percent))
    shared = written(_shared_segments(keyed), "shared-segments")
    links = _links(shared.select("a", "b").distinct(), classes, docs, size, percent)
    groups = components(links)
    members = unlike_segments(_apart(shared, groups)).join(classes.select("class", "n_shingles", "sketch"), "class")
    partners = written(_likeliest_partners(members, percent), "likeliest-partners")
    pairs = partners.select(F.least("class", "partner").alias("a"), F.greatest("class", "partner").alias("b")).distinct()
    links = links.unionByName(_links(pairs, classes, docs, size, percent))
    groups = components(links)

    likely = shared.join(partners.select("key", F.col("class").alias("b")), ["key", "b"], "left_semi")
    members = written(_apart(likely, groups), "classes-apart")
    elements = _sets(members.select("class"), classes, docs, size)
    members = members.join(elements.withColumn("n_shingles", F.size("elements").cast("long")), "class")
    groups = components(links.unionByName(_links_between_groups(members, percent)))
    groups = groups.withColumnRenamed("node", "class")

    first = sets.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first"))
    first = first.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(smallest, "component").select("class", "component_id")
    return sets.select("doc_id", "n_shingles", "class").join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group. Rows that share a doc_id stay or go together."""
    groups = near_duplicate_groups(docs, size, percent)
    dropped = written(groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped")), "dropped")
    return docs.join(_small(dropped), docs["doc_id"] == dropped["dropped"], "left_anti")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents that share 85 % of their four-word shingles."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), size=4, percent=85)
