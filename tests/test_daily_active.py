"""The daily-active rules on a small multi-batch scenario of startups.

Devices a to f start the app in January 2024 (UTC), over seven batches that
cover a repeat inside a batch, an earlier row arriving later, a batch spanning
midnight, yesterday's repeat, a late first startup of a device already active
today, and a record behind the watermark. All records are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from pyspark.sql.types import LongType, StructField, StructType

from devpulse.operators import decode, dedup, metrics
from devpulse.schemas import ACTIVE_COLUMNS, ACTIVE_DEVICES, TOPIC_RECORDS
from devpulse.sources import stores
from devpulse.streaming import dau, live
from devpulse.streaming.common import read_batches, run_to_end, start

BATCHES = [
    [("a", "01 09:00:05"), ("a", "01 09:00:01"), ("b", "01 10:00:00")],
    [("a", "01 11:00:00"), ("b", "01 08:00:00"), ("c", "01 23:59:58"), ("c", "02 00:00:01")],
    [("a", "01 23:59:59"), ("d", "02 00:00:05")],
    [("d", "01 22:00:00"), ("a", "02 07:00:00")],
    [("e", "06 12:00:00")],
    [("e", "06 13:00:00")],
    [("f", "01 12:00:00")],
]


def _ms(day_time: str) -> int:
    t = dt.datetime.strptime("2024-01-" + day_time, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def _batch(spark, i):
    rows = []
    for j, (mid, when) in enumerate(BATCHES[i]):
        value = json.dumps({"type": "startup", "mid": mid, "uid": "1", "ts": _ms(when)})
        rows.append(("app_startup", i, j, dt.datetime(2024, 1, 7), value))
    return spark.createDataFrame(rows, TOPIC_RECORDS)


def _all(spark):
    df = _batch(spark, 0)
    for i in range(1, len(BATCHES)):
        df = df.unionByName(_batch(spark, i))
    return df


def test_earliest_startup_per_device_day_all_at_once(spark):
    kept = dedup.first_startups(decode.valid_startups(_all(spark)))
    got = sorted((r["log_date"], r["mid"], r["ts"]) for r in kept.collect())
    assert got == sorted(
        [
            ("2024-01-01", "a", _ms("01 09:00:01")),
            ("2024-01-01", "b", _ms("01 08:00:00")),
            ("2024-01-01", "c", _ms("01 23:59:58")),
            ("2024-01-01", "d", _ms("01 22:00:00")),
            ("2024-01-01", "f", _ms("01 12:00:00")),
            ("2024-01-02", "a", _ms("02 07:00:00")),
            ("2024-01-02", "c", _ms("02 00:00:01")),
            ("2024-01-02", "d", _ms("02 00:00:05")),
            ("2024-01-06", "e", _ms("06 12:00:00")),
        ]
    )


@pytest.fixture(scope="module")
def job_paths(spark):
    paths = dau.DauPaths(tempfile.mkdtemp(prefix="dau-job-"))
    for i in range(len(BATCHES)):
        dau.process_batch(_batch(spark, i), i, paths)
    return paths


def test_batch_job_keeps_the_first_batch_row(spark, job_paths):
    table = stores.read_actives(spark, job_paths.actives)
    got = sorted((r["log_date"], r["mid"], r["ts"]) for r in table.collect())
    assert got == sorted(
        [
            ("2024-01-01", "a", _ms("01 09:00:01")),
            ("2024-01-01", "b", _ms("01 10:00:00")),
            ("2024-01-01", "c", _ms("01 23:59:58")),
            ("2024-01-01", "d", _ms("01 22:00:00")),
            ("2024-01-01", "f", _ms("01 12:00:00")),
            ("2024-01-02", "a", _ms("02 07:00:00")),
            ("2024-01-02", "c", _ms("02 00:00:01")),
            ("2024-01-02", "d", _ms("02 00:00:05")),
            ("2024-01-06", "e", _ms("06 12:00:00")),
        ]
    )


def test_reports_over_the_job_table(spark, job_paths):
    table = stores.read_actives(spark, job_paths.actives)
    expected = {
        "2024-01-01": (5, 5, {"09": 1, "10": 1, "12": 1, "22": 1, "23": 1}),
        "2024-01-02": (3, 0, {"00": 2, "07": 1}),
        "2024-01-03": (0, 0, {}),
        "2024-01-06": (1, 1, {"12": 1}),
    }
    for date, (a1, a4, a3) in expected.items():
        assert metrics.dau_total(table, date).first()["dau"] == a1
        assert metrics.new_devices(table, date).first()["new_devices"] == a4
        assert metrics.dau_hour_report(table, date).first()["hours"] == a3
        hours_json = metrics.dau_hour_report(table, date).select(metrics.hours_json("hours").alias("j")).first()["j"]
        assert json.loads(hours_json) == a3
        total = metrics.realtime_total(table, date).orderBy("position").collect()
        assert [(r["id"], r["value"]) for r in total] == [("dau", a1), ("new_mid", a4)]


def test_replaying_a_batch_changes_nothing(spark, job_paths):
    before = sorted(tuple(r) for r in stores.read_actives(spark, job_paths.actives).collect())
    seen_before = stores.read_seen_store(spark, job_paths.seen).count()
    dau.process_batch(_batch(spark, 3), 3, job_paths)
    after = sorted(tuple(r) for r in stores.read_actives(spark, job_paths.actives).collect())
    assert after == before
    assert stores.read_seen_store(spark, job_paths.seen).count() == seen_before


def test_audit_counts_per_batch(spark, job_paths):
    audit = read_batches(spark, job_paths.audit, StructType([StructField("before", LongType()), StructField("after", LongType())]))
    got = {r["batch_id"]: (r["before"], r["after"]) for r in audit.collect()}
    assert got == {0: (3, 3), 1: (4, 2), 2: (2, 1), 3: (2, 2), 4: (1, 1), 5: (1, 0), 6: (1, 1)}


def test_upsert_and_mark_seen_are_idempotent(spark):
    root = tempfile.mkdtemp(prefix="stores-")
    rows = dedup.first_startups(decode.valid_startups(_all(spark))).select(*ACTIVE_COLUMNS)
    stores.upsert_actives(rows, f"{root}/actives")
    stores.upsert_actives(rows, f"{root}/actives")
    assert stores.read_actives(spark, f"{root}/actives").count() == 9
    pairs = rows.select(*dedup.DEVICE_DAY)
    stores.mark_seen(pairs, f"{root}/seen")
    stores.mark_seen(pairs, f"{root}/seen")
    assert stores.read_seen_store(spark, f"{root}/seen").count() == 9


def test_stream_dedup_evicts_and_drops_late_records(spark):
    root = tempfile.mkdtemp(prefix="dedup-stream-")
    for i in range(len(BATCHES)):
        _batch(spark, i).coalesce(1).write.mode("append").parquet(f"{root}/input")
    stream = spark.readStream.schema(TOPIC_RECORDS).option("maxFilesPerTrigger", "1").parquet(f"{root}/input")
    emitted = live.dedup_daily(live.valid_startup_stream(stream)).select("log_date", "mid")
    run_to_end(start(emitted, f"{root}/checkpoint", {"availableNow": True}, fmt="parquet", path=f"{root}/out"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == sorted(
        [
            ("2024-01-01", "a"),
            ("2024-01-01", "b"),
            ("2024-01-01", "c"),
            ("2024-01-01", "d"),
            ("2024-01-02", "a"),
            ("2024-01-02", "c"),
            ("2024-01-02", "d"),
            ("2024-01-06", "e"),
        ]
    )


def test_seen_filter_uses_the_record_date(spark):
    startups = decode.valid_startups(_all(spark))
    seen = spark.createDataFrame([("2024-01-02", "d")], "log_date string, mid string")
    kept = dedup.drop_seen(startups, seen)
    got = sorted((r["log_date"], r["mid"]) for r in kept.where("mid = 'd'").collect())
    assert got == [("2024-01-01", "d")]
    assert set(ACTIVE_DEVICES.fieldNames()) == set(ACTIVE_COLUMNS)


def test_compaction_keeps_every_row(spark, job_paths):
    before = sorted(tuple(r) for r in stores.read_actives(spark, job_paths.actives).collect())
    stores.compact_actives(spark, job_paths.actives, ["2024-01-01", "2024-01-02"])
    after = sorted(tuple(r) for r in stores.read_actives(spark, job_paths.actives).collect())
    assert after == before


def test_stream_restart_from_checkpoint_equals_one_run(spark, tmp_path):
    from devpulse.sources.topics import read_topic_folder

    source = str(tmp_path / "in")
    for i in range(4):
        _batch(spark, i).coalesce(1).write.mode("append").parquet(source)

    def stream():
        return read_topic_folder(spark, source, topic="app_startup", max_files=1)

    fired = []

    def crash_once(batch_id: int) -> None:
        if batch_id == 2 and not fired:
            fired.append(batch_id)
            raise RuntimeError("stopped between the table write and the seen-set write")

    paths = dau.DauPaths(str(tmp_path / "job"))
    query = dau.run_dau(stream(), paths, {"availableNow": True}, after_table_write=crash_once)
    with pytest.raises(Exception):
        query.awaitTermination()
    assert fired
    run_to_end(dau.run_dau(stream(), paths, {"availableNow": True}))
    for i in range(4, len(BATCHES)):
        _batch(spark, i).coalesce(1).write.mode("append").parquet(source)
    run_to_end(dau.run_dau(stream(), paths, {"availableNow": True}))

    once = dau.DauPaths(str(tmp_path / "once"))
    for i in range(len(BATCHES)):
        dau.process_batch(_batch(spark, i), i, once)
    restarted = sorted(tuple(r) for r in stores.read_actives(spark, paths.actives).collect())
    uninterrupted = sorted(tuple(r) for r in stores.read_actives(spark, once.actives).collect())
    assert restarted == uninterrupted
    assert len(restarted) == len({(r[8], r[0]) for r in restarted})
