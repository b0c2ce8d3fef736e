"""Loads of the same day, and days rebuilt from the raw archive. All uploads are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.plans import replay
from devpulse.plans.collect import run_collect
from devpulse.sources import stores

DAY_1, DAY_2, DAY_3 = 1_704_153_600_000, 1_704_240_000_000, 1_704_326_400_000  # 2024-01-02 to 04


def uploads(spark, logs: list[tuple[int, int, dict | str]]):
    rows = [(i, at, "logString=" + (log if isinstance(log, str) else json.dumps(log))) for i, at, log in logs]
    df = spark.createDataFrame(rows, "upload_id long, at long, body string")
    return df.select("upload_id", F.timestamp_millis("at").alias("received_at"), "body")


def start(mid: str) -> dict:
    return {"type": "startup", "mid": mid}


def paths(root) -> tuple[str, str, str]:
    return tuple(str(root / name) for name in ("archive", "topics", "quarantine"))


def archived(spark, root) -> list[int]:
    return sorted(r.upload_id for r in stores.read_archive(spark, str(root / "archive")).collect())


def test_loads_of_one_day_stay_side_by_side(spark, tmp_path):
    first = uploads(spark, [(1, DAY_1, start("a")), (2, DAY_1, "{bad"), (3, DAY_2, start("a"))])
    second = uploads(spark, [(3, DAY_2, start("a")), (4, DAY_1, start("b")), (5, DAY_1, "[1]"), (2, DAY_1, "{bad")])
    for load in (first, second, first, second):
        run_collect(load, *paths(tmp_path))
        # Reruns of either load change nothing, although uploads 2 and 3 are in both.
    assert archived(spark, tmp_path) == [1, 3, 4]
    assert sorted(r.upload_id for r in stores.read_topic_files(spark, str(tmp_path / "topics")).collect()) == [1, 3, 4]
    assert sorted(r.upload_id for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()) == [2, 5]


def test_a_load_that_stopped_before_the_topics_is_completed(spark, tmp_path, monkeypatch):
    load = uploads(spark, [(1, DAY_1, start("a")), (2, DAY_1, start("b"))])
    with monkeypatch.context() as patch:
        patch.setattr(stores, "append_topic_files", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_collect(load, *paths(tmp_path))
    run_collect(load, *paths(tmp_path))
    assert archived(spark, tmp_path) == [1, 2]
    assert stores.read_topic_files(spark, str(tmp_path / "topics")).count() == 2


def test_days_are_rebuilt_after_a_stop_halfway(spark, tmp_path, monkeypatch):
    logs = [(5, DAY_1, start("a")), (2, DAY_1, start("a") | {"ch": 7}), (3, DAY_1 + 1, start("b")), (4, DAY_2, {"type": "event", "mid": "a"})]
    run_collect(uploads(spark, [*logs, (6, DAY_3, start("c"))]), *paths(tmp_path))
    stores.append_topic_files(spark.createDataFrame([(2, "app_startup", "2024-01-02", "x")], "upload_id long, topic string, log_date string, value string"), str(tmp_path / "new"))

    names = schemas.ACTIVE_COLUMNS
    stored = spark.createDataFrame([("old", d) for d in ("2024-01-01", "2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04")], "mid string, log_date string")
    stored = stored.withColumns({f.name: F.lit(None).cast(f.dataType) for f in schemas.ACTIVE_DEVICES if f.name not in stored.columns})
    actives, seen, progress = (str(tmp_path / name) for name in ("actives", "seen", "progress"))
    stores.save_actives(stored.select(*names), actives)
    stores.save_seen(stored.select(F.concat(F.lit("dau:"), "log_date").alias("set_key"), "mid"), seen)

    run = lambda: replay.replay_days(spark, str(tmp_path / "archive"), str(tmp_path / "new"), actives, seen, progress, ["2024-01-02", "2024-01-03", "2030-01-01"], 1)
    write, calls = stores.replace_partitions, []

    def stops_at_the_fourth(*args):
        calls.append(args)
        if len(calls) == 4:
            raise RuntimeError("stopped between the table and the seen sets of the second day")
        write(*args)

    monkeypatch.setattr(stores, "replace_partitions", stops_at_the_fourth)
    with pytest.raises(RuntimeError, match="second day"):
        run()
    assert run() == ["2024-01-03"] and run() == []
    rows = sorted((r.log_date, r.mid, r.ch, r.ts) for r in stores.read_actives(spark, actives).collect())
    assert rows == [("2024-01-01", "old", None, None)] * 2 + [("2024-01-02", "a", "7", DAY_1), ("2024-01-02", "b", None, DAY_1 + 1), ("2024-01-04", "old", None, None)]
    pairs = sorted(tuple(r) for r in stores.seen_store_pairs(spark, seen).collect())
    assert pairs == [("2024-01-01", "old"), ("2024-01-02", "a"), ("2024-01-02", "b"), ("2024-01-04", "old")]
    assert sorted(r.upload_id for r in stores.read_topic_files(spark, str(tmp_path / "new")).collect()) == [2, 3, 4, 5]
