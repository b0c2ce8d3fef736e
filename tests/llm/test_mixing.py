"""Mixing sources to shares that are asked for."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from devpulse.llm.mixing import mixed, source_rates


def test_mix_reaches_the_shares_asked_for(spark):
    docs = spark.createDataFrame([(i, "x" * 10, [None, "a", "b", "c"][i % 4]) for i in range(20_000)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 6.0), (None, 3.0), ("b", 1.0), ("absent", 0.0)], "source string, weight double")
    counts = {r.source: r["count"] for r in mixed(docs, weights=weights).groupBy("source").count().collect()}
    assert counts == {"a": pytest.approx(12_000, rel=0.06), None: pytest.approx(6000, rel=0.06), "b": pytest.approx(2000, rel=0.1)}


def test_counts_follow_the_distribution_at_small_and_large_means(spark):
    """A document with half of all weight is repeated as often as all others together, and means stay exact."""
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"), F.when(F.col("id") == 0, "one").otherwise("rest").alias("source"))
    weights = spark.createDataFrame([("one", 1.0), ("rest", 1.0)], "source string, weight double")
    counts = {r.doc_id: r["count"] for r in mixed(docs, weights=weights).groupBy("doc_id").count().collect()}
    assert abs(counts.pop(0) - 30_000) < 6 * 30_000**0.5
    # The others have a mean of a half: compare how many have 0, 1, 2 ... copies.
    mean = 30_000 / 59_999
    times = Counter(counts.values()) | {0: 59_999 - len(counts)}
    for k in range(5):
        chance = math.exp(-mean) * mean**k / math.factorial(k)
        assert abs(times[k] - 59_999 * chance) < 6 * (59_999 * chance) ** 0.5 + 1


def test_draws_equal_a_plain_inversion(spark):
    rates = source_rates(spark.createDataFrame([(1, "x" * 1000, "a"), (2, "x", "b")], "doc_id long, text string, source string"), power=0.0).collect()
    for row in rates:
        mean, chance, reached = row.rate / row.draws, math.exp(-row.rate / row.draws), 0.0
        assert mean <= 100 and row.draws == max(1, math.ceil(row.rate / 100))
        for k, found in enumerate(row.reached):
            reached += chance
            assert abs(found - reached) < 1e-9
            chance *= mean / (k + 1)
        assert reached > 1 - 1e-12
