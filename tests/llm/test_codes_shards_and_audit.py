"""Vector codes, shards and the filter audit against plain Python versions, on small tables made here."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from devpulse.llm import filter_audit, shards, vector_codes
from devpulse.llm.tables import SALTS, with_group_total

VECTORS = "vec_id long, embedding array<float>, label int, codes string"


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int, scale: int):
    """Every part compared with every entry in every round."""
    whole = {i: [math.floor(float(np.float32(x)) * scale) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(rounds):
        codes = {i: [nearest(part, books[p]) for p, part in enumerate(v)] for i, v in cut.items()}
        for p, book in enumerate(books):
            for e in range(len(book)):
                own = [cut[i][p] for i in cut if codes[i][p] == e]
                book[e] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else book[e]
    codes = {i: [nearest(part, books[p]) for p, part in enumerate(v)] for i, v in cut.items()}
    return {i: (c, sum(distance(cut[i][p], books[p][e]) for p, e in enumerate(c))) for i, c in codes.items()}, books


@pytest.mark.parametrize(("count", "scale"), [(90, 4096), (200, 3), (5, 4096)])
def test_codes_equal_those_of_full_comparisons(spark, count, scale):
    rng = random.Random(count)
    vectors = {3 * i: [rng.uniform(-1, 1) for _ in range(8)] for i in range(count)}
    vectors[3] = vectors[0]  # equal entries: ties go to the lower one
    odd = [(1, None), (2, [None] * 8), (4, [float("nan")] * 8), (5, [float("inf")] * 8), (7, []), (8, [0.5] * 4), (10, [0.5] * 7)]
    rows = [(i, v, None if i % 2 else i % 5, "x") for i, v in [*vectors.items(), *odd]]
    codes, books = vector_codes.compressed(spark.createDataFrame(rows, VECTORS).repartition(5), 4, 6, 4, scale)
    want, want_books = plain_codes(vectors, 4, 6, 4, scale)
    assert {r.vec_id: (r.codes, r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books
    near = {r.vec_id: r.embedding for r in vector_codes.restored(codes, books, scale).collect()}
    for i, (_, error) in want.items():
        off = np.subtract(near[i], vectors[i]) * scale
        assert (off**2).sum() == pytest.approx(error, abs=8 + 6 * math.sqrt(error))


def test_no_usable_vector_gives_no_codes(spark):
    codes, books = vector_codes.compressed(spark.createDataFrame([(1, None, None, None), (2, [], 1, None)], VECTORS))
    assert codes.collect() == [] and books.size == 0


def test_group_totals_by_broadcast_and_by_shuffle(spark, monkeypatch):
    rows = spark.createDataFrame([(i, None if i % 3 else i % 2, i) for i in range(300)], "id long, label int, error long")
    want = Counter()
    for r in rows.collect():
        want[r.label] += r.error
    for limit in (100, 0):
        monkeypatch.setattr("devpulse.llm.tables.BROADCAST_GROUPS", limit)
        got = with_group_total(rows, "label", "error", "total")
        assert got.columns == ["id", "label", "error", "total"] and got.count() == 300 and SALTS > 1
        assert all(r.total == want[r.label] for r in got.collect())


def shard_map(spark, tree, n=6000):
    return {r.id: r.shard for r in spark.range(n).withColumn("shard", shards.shard_of(F.col("id"), tree)).collect()}


def test_only_subtrees_whose_weights_change_gain_or_lose_rows(spark):
    tree = shards.even_tree(24)
    before = shard_map(spark, tree)
    assert set(before.values()) == set(range(24)) and max(Counter(before.values()).values()) < 1.4 * 250
    grown = shard_map(spark, shards.with_shard(tree, 24))
    moved = [i for i in before if before[i] != grown[i]]
    assert all(grown[i] == 24 for i in moved) and 150 < len(moved) < 350

    heavier = {region: {rack: dict(own) for rack, own in racks.items()} for region, racks in tree.items()}
    heavier["region-1"]["rack-2"][9] = 3.0  # region 1 holds shards 8 to 15, its rack 2 shards 8 to 11
    after = shard_map(spark, heavier)
    assert all(8 <= after[i] <= 15 for i in before if before[i] != after[i])
    assert all(after[i] == 9 or not 8 <= before[i] <= 11 for i in before if before[i] != after[i])
    assert Counter(after.values())[9] == pytest.approx(6000 * 3 / 26, rel=0.15)

    heavier["region-1"]["rack-2"][9] = 0.0
    assert 9 not in shard_map(spark, heavier).values()
    with pytest.raises(ValueError, match="no shard"):
        shards.shard_of(F.col("id"), {"r": {"k": {0: 0.0}}})


def test_shards_return_every_row_whole_with_slots_without_gaps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shards, "NUMBERED_TOGETHER", 10)
    rows = [(i // 2, None if i % 7 == 0 else "é" * (i % 5), i, "s", "p") for i in range(400)] + [(None, "x", 1, "s", "p")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, shard string, part string")
    shards.write_shards(docs, shards.even_tree(6), str(tmp_path / "out"))
    got = shards.read_shards(spark, str(tmp_path / "out"), docs.schema).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r.doc) for r in got), key=key) == sorted(rows, key=key)
    for shard in range(6):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots and slots == list(range(len(slots)))
    shards.write_shards(docs.limit(0), shards.even_tree(6), str(tmp_path / "empty"))
    assert shards.read_shards(spark, str(tmp_path / "empty"), docs.schema).count() == 0


def test_report_on_sharded_documents(spark, tmp_path):
    texts = [None, "", "é", "same", "same"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in shards.sharded_documents(spark, str(tmp_path)).collect()}
    assert [(got[i].size, got[i].text_crc32) for i in range(5)] == [(16 + len(b), zlib.crc32(b)) for b in ((t or "").encode() for t in texts)]
    assert all(r.grown_shard in (r.shard, 40) and 0 <= r.shard < 40 for r in got.values())


def plain_failures(docs):
    """The filters each document fails, by its id."""
    out = {}
    for doc_id, _, text in docs:
        text = text or ""
        words = text.encode().split()
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words)}
        fails["C"] = 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text)
        fails["D"] = any(c in "#$%&*|" for c in text)
        fails["E"] = any(other < doc_id and (copy or "") == text for other, _, copy in docs)
        out[doc_id] = {name for name, failed in fails.items() if failed}
    return out


def test_audit_equals_filters_applied_one_after_the_other(spark, tmp_path):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["ÄÖÜ", "a b", "x "]
    texts = [None, "", "", "SHOUT " * 120, " \t\n "]
    for _ in range(60):
        text = " ".join(rng.sample(words, rng.choice([20, 110, 130])) if rng.random() < 0.7 else rng.choices(words[:60], k=140))
        texts.append(text + rng.choice(["", "", " #", " $5 *"]) + rng.choice(["", " " + "ABCDE" * 40]))
    texts += rng.choices(texts, k=30)
    docs = [(i, rng.choice(["en", "de", None, ""]), t) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(docs), 2)]
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, lang string, text string, fails string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    fails, label = plain_failures(docs), {i: (q, t) for i, q, t in labels}
    want, shares = {}, Counter()
    for part in ("en", "de", ""):
        for order in permutations("ABCDE"):
            left = [i for i, lang, _ in docs if (lang or "") == part]
            everyone = list(left)
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                shares[part, name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(name in fails[i] for i in everyone) - len(gone),
                    sum(fails[i] == {name} for i in everyone),
                    sum(label.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(label.get(i, (0, 0))[1] == 1 for i in gone),
                ]
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.audited_documents(spark, str(tmp_path)).collect()}
    assert got == {key: [*row, shares[key[0], key[1][key[2] - 1]]] for key, row in want.items()}


def test_audit_of_two_filters_and_of_nothing(spark):
    judged = spark.createDataFrame([("p", 3, True, None)] * 2 + [("p", 1, False, True), ("p", 0, None, None)], "part string, fails int, good boolean, toxic boolean")
    rows = {(r.filter_order, r.step): r for r in filter_audit.audited(judged, "xy").collect()}
    assert [tuple(rows[key][3:]) for key in (("xy", 1), ("xy", 2), ("yx", 1), ("yx", 2))] == [
        (1, 3, 0, 1, 2, 1, 4), (1, 0, 2, 0, 0, 0, 2), (2, 2, 0, 0, 2, 0, 2), (1, 1, 2, 1, 0, 1, 4)
    ]
    assert filter_audit.audited(judged.limit(0), "xy").collect() == []
    with pytest.raises(ValueError, match="between 1 and"):
        filter_audit.audited(judged, "")
