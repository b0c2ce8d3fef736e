"""Distinct devices of any days from stored bitmaps, against sets of device ids made for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from devpulse.operators import bitmaps
from devpulse.sources import activity

SPANS = {"one": 1, "week": 7, "most": 40}


def expected(days: dict[str, set[str]]) -> dict[str, tuple[int, ...]]:
    dates = {dt.date.fromisoformat(d): own for d, own in days.items()}
    span = lambda end, n: len(set().union(*(own for d, own in dates.items() if end - dt.timedelta(n) < d <= end)))
    return {str(end): tuple(span(end, n) for n in SPANS.values()) for end in dates}


def test_counts_equal_sets_while_days_are_added_and_repaired(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bitmaps, "GROUP_DEVICES", 40_000)
    rng, path = random.Random(3), str(tmp_path / "index")
    draw = lambda n: {f"m{rng.randrange(200_000)}" for _ in range(n)}
    days = {"2023-12-31": draw(3000), "2024-02-28": draw(10), "2024-03-01": draw(4000), "2024-03-05": {"m1"}, "9999-12-31": {"m1", "new"}}
    loads = [["2024-02-28", "2024-03-01"], ["2023-12-31"], ["2024-03-01", "2024-03-05", "9999-12-31"]]
    for load in loads:
        rows = [(d, m) for d in load for m in days[d]] * 2
        activity.index_days(spark.createDataFrame(rows, "log_date string, mid string"), path)
    got = bitmaps.active_in_spans(activity.read_day_bitmaps(spark, path), SPANS)
    assert {r.log_date: tuple(r[1:]) for r in got.collect()} == expected(days)
    devices = spark.read.parquet(f"{path}/devices")
    assert devices.count() == devices.select("mid").distinct().count() == len(set().union(*days.values()))
    some = activity.read_day_bitmaps(spark, path, ["2024-02-28", "2030-01-01"])
    assert some.agg(F.sum(F.bitmap_count("devices"))).first()[0] == len(days["2024-02-28"])


def test_many_devices_of_a_group_fill_several_blocks(spark):
    days = spark.range(100_000).select(F.lit("2024-01-01").alias("log_date"), F.col("id").cast("string").alias("mid"))
    numbers = bitmaps.numbered(days, 1)
    marked = bitmaps.day_bitmaps(days, numbers)
    assert marked.count() == 4 and marked.agg(F.sum(F.bitmap_count("devices"))).first()[0] == 100_000
