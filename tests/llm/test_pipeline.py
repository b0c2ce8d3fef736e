"""The whole pipeline, and stages that have to work together. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from devpulse.llm.packing import pack

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def text(rng: random.Random, sentences: int) -> str:
    return "\n".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) + "." for _ in range(sentences))


def test_run_cleans_deduplicates_mixes_and_packs(spark, tmp_path):
    rng = random.Random(1)
    texts = [text(rng, rng.randint(6, 40)) for _ in range(150)]
    copies = [t + "\nRead more." for t in texts[:20]] + texts[20:30]
    rows = [(i, t, "en", "big" if i % 9 else "small", 0) for i, t in enumerate([*texts, *copies, None, "", "too short."])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {p.doc_id for p in pieces}
    assert found <= set(range(150)) and len(found) > 75  # no copy, no rejected text; the mix leaves some out
    ends: dict[int, list] = {}
    for p in pieces:
        ends.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in ends.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


def test_copies_that_a_mix_makes_lie_in_different_sequences(spark):
    rng = random.Random(2)
    lengths = [rng.randint(30, 2048) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, 0, n, i, n) for i, n in enumerate(lengths)], PIECE)
    packed = pack(pieces.withColumn("copy", F.explode(F.array(*map(F.lit, range(3))))).select("doc_id", "start", "length", "ids_crc32", "doc_tokens").cache(), shard_pieces=9000)
    rows = packed.collect()
    together = sum(n - 1 for n in Counter((r.sequence_id, r.doc_id) for r in rows).values())
    assert len(rows) == 9000 and together <= 0.01 * len(rows)
    assert sum(r.length for r in rows) >= 0.97 * 2048 * len({r.sequence_id for r in rows})
