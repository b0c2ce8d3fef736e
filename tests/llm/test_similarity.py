"""Near-duplicate groups, components and nearest neighbours against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from devpulse.llm import near_duplicates, neighbours
from devpulse.llm.components import components
from devpulse.llm.near_duplicates import most_different, near_duplicate_groups, segment_keys, without_near_duplicates
from devpulse.llm.neighbours import nearest_neighbours
from devpulse.llm.shingles import folded, parity_sketch, shingle_sets

WHITE = " \t\n\v\f\r"


def word_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    """The definition, word by word."""
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in WHITE:
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def groups_by_all_pairs(docs: list[tuple], size: int, percent: int) -> dict[int, int]:
    sets = {doc_id: word_shingles(text, size) for doc_id, text in docs}
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return group


def invented_documents(seed: int) -> list[tuple[int, str | None]]:
    """Random words with families of near copies, a passage that many share, and odd texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(rng.randint(0, 60))
    passage = [word() for _ in range(60)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "one two", "a b c", "A  b\nc", "É b c", "é b c", "a\x1cb c d e", "a b c d e"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([5, 8, 20, 60, 200, 700]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice(" \n").join(copy))
    texts += [" ".join(passage + [word() for _ in range(rng.randint(5, 60))]) for _ in range(60)]
    rng.shuffle(texts)
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    docs = invented_documents(size)
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), size, percent).collect()
    want = groups_by_all_pairs(docs, size, percent)
    assert {r.doc_id: r.component_id for r in found} == want
    assert {r.doc_id: r.n_shingles for r in found} == {d: len(word_shingles(t, size)) for d, t in docs}
    assert len(set(want.values())) < len(docs) - 30


def test_many_texts_that_are_just_not_similar_stay_apart(spark):
    shared = " ".join(f"s{i}" for i in range(300))
    docs = [(d, shared + "".join(f" {d}w{i}" for i in range(38))) for d in range(40)]
    docs += [(100 + d, docs[d][1] + " more") for d in range(0, 40, 8)]
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_all_pairs(docs, 5, 80) == {d: d % 100 for d, _ in docs}


def test_classes_of_a_common_segment_meet_in_blocks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 20)
    members = spark.createDataFrame([(k, c, 9) for k, n in ((1, 200), (2, 5)) for c in range(n)], "key long, class long, n_shingles long")
    tasks: dict[tuple, list] = {}
    for r in near_duplicates.in_blocks(members).collect():
        tasks.setdefault((r.key, r.low, r.high), []).append((r["class"], r.block))
    assert max(map(len, tasks.values())) <= 80
    met = [
        (key, *sorted((a, b)))
        for (key, low, high), rows in tasks.items()
        for (a, of_a), (b, of_b) in combinations(rows, 2)
        if {of_a, of_b} == {low, high}
    ]
    assert sorted(met) == sorted((k, *pair) for k, n in ((1, 200), (2, 5)) for pair in combinations(range(n), 2))


def test_groups_do_not_depend_on_blocks_and_few_rows_are_written(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 16)
    stored = {}

    def written(df, name, write=near_duplicates.written):
        out = write(df, name)
        stored[name] = max(stored.get(name, 0), out.count())
        return out

    monkeypatch.setattr(near_duplicates, "written", written)
    shared = " ".join(f"s{i}" for i in range(300))
    docs = [(d, shared + "".join(f" {d}w{i}" for i in range(38))) for d in range(120)]  # 79.6 % alike
    docs += [(200 + d, docs[d][1] + " more") for d in range(0, 120, 8)]
    docs += [(1000 + d, text) for d, text in invented_documents(7)]
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_all_pairs(docs, 5, 80)
    assert stored["likely-pairs"] < 3 * len(docs)


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    docs = spark.createDataFrame(
        [(2, "a b c d e f", "x", 1), (1, "A b c d e f", "y", 2), (3, None, "z", 3), (4, None, None, 4)],
        "doc_id long, text string, dropped string, class int",
    )
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "A b c d e f", "y", 2), (3, None, "z", 3), (4, None, None, 4)]
    assert without_near_duplicates(docs.limit(0)).collect() == []


def test_sketches_bound_the_difference_and_similar_sets_share_a_segment():
    rng = np.random.default_rng(1)
    for n in [1, 2, 6, 7, 30, 300, 3000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
            changed = rng.integers(0, most_different(len(a), len(a), 85) // 2 + 1)
            b = np.unique(np.concatenate([a[changed:], rng.integers(0, 1 << 63, changed).astype(np.uint64)]))
            sketches = [parity_sketch(x) for x in (a, b)]
            words = min(map(len, sketches))
            differing = np.bitwise_count(np.bitwise_xor(*(folded(s[None], words) for s in sketches))).sum()
            assert differing <= len(np.setxor1d(a, b))
            assert len(np.intersect1d(segment_keys(a, 85), segment_keys(b, 85)))


def test_shingles_of_one_text_do_not_depend_on_its_neighbours():
    texts = ["a b c d e f", None, "x", "a b c d e f " * 50, ""]
    together = list(shingle_sets(iter(texts), 4))
    assert all((s == next(shingle_sets(iter([t]), 4))).all() for s, t in zip(together, texts, strict=True))


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)] + [(200, 7), (200, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def brute_force(vectors: dict[int, np.ndarray], query: int, nearest: int) -> list[int]:
    own = vectors[query].astype(float)
    cosine = {i: float((v.astype(float) @ own) / np.linalg.norm(v.astype(float)) / np.linalg.norm(own)) for i, v in vectors.items() if i != query}
    return sorted(cosine, key=lambda i: (-round(cosine[i], 12), i))[:nearest]


def test_neighbours_reach_the_recall_and_rank_exactly(spark):
    rng = np.random.default_rng(5)
    vectors = {i: v.astype(np.float32) for i, v in enumerate(rng.standard_normal((3000, 32)))}
    vectors |= {i: vectors[0] for i in range(3000, 3020)}  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    odd = [(9000, None), (9001, [0.0] * 32), (9002, [float("nan")] * 32), (9003, [None] * 32), (9004, []), (9005, [float("inf")] * 32)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list[int]] = {}
    for row in nearest_neighbours(df, df.where("vec_id % 30 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    want = {q: brute_force(vectors, q, 5) for q in vectors if q % 30 == 0}
    assert found.keys() == want.keys() and all(len(f) == 5 for f in found.values())
    assert found[0] == want[0] == [3000, 3001, 3002, 3003, 3004]
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)


def test_many_ties_of_unequal_vectors_go_to_the_smaller_ids(spark):
    rng = np.random.default_rng(3)
    vectors = {i: v * rng.integers(1, 4) for i, v in enumerate(rng.choice([-1.0, 1.0], (600, 12)))}
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], "id long, embedding array<float>, slot long")
    found: dict[int, list[int]] = {}
    index = df.withColumn("id", F.array("id"))  # one slot holds all, so that only the ranking counts
    for row in neighbours._nearest(index, df.where("id % 20 = 0"), (2, 1), 5).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert found == {q: brute_force(vectors, q, 5) for q in range(0, 600, 20)}


def test_few_vectors_are_all_returned(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [-1.0, 0.1]), (3, [1.0, 0.0, 0.0])], "vec_id long, embedding array<float>")
    found = [(r.query_id, r["rank"], r.vec_id) for r in nearest_neighbours(df, df).collect()]
    assert sorted(found) == [(1, 1, 2), (2, 1, 1)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).collect() == []
