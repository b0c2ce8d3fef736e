"""Inputs that clients may send but rarely do, and how the stores are laid out.

All logs here are made up for the tests; some are deliberately broken.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions import form, jsonlog, timefmt
from devpulse.operators import collect, decode
from devpulse.plans import collect as collect_jobs
from devpulse.plans import reports
from devpulse.sources import stores
from devpulse.streaming.common import read_batch, staged, write_batch
from devpulse.streaming.dau import DauPaths, process_batch, read_rejects

GOOD_TS = 1_704_200_000_000
NANOSECONDS = GOOD_TS * 1_000_000


def records(spark, values: list[str]):
    rows = [("app_startup", 0, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string")
    return df.withColumn("kafka_ts", F.timestamp_seconds(F.lit(GOOD_TS // 1000)))


def uploads(spark, logs: list[str]):
    df = spark.createDataFrame([(i, f"logString={log}") for i, log in enumerate(logs)], "upload_id long, body string")
    return df.withColumn("received_at", F.timestamp_millis(F.lit(GOOD_TS)))


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        ('{"mid":"m","ts":1}', None),
        (' {"mid":"m","ts":1} ', None),
        ('{"mid":"m","ts":1,"x":{"a":1,"a":2}}', None),
        ('{"x":1,"x":2,"mid":"m","ts":1}', None),
        ("{'mid':'m','ts':1}", "bad_json"),
        ('{"mid":"m","ts":1} junk', "bad_json"),
        ('{"mid":"m","ts":1},"w":1', "bad_json"),
        ('{"mid":"m","ts":1},{"mid":"m"}', "bad_json"),
        ('{"mid":"m","ts":1}] {"a":1}', "bad_json"),
        ('{"mid":"a\tb","ts":1}', "bad_json"),
        ('[{"mid":"m","ts":1}]', "bad_json"),
        ("null", "bad_json"),
        ("", "bad_json"),
        (None, "bad_json"),
        ('{"ts":1}', "no_mid"),
        ('{"mid":"m","ts":"1"}', "bad_ts"),
    ],
)
def test_topic_records_are_json_objects(spark, value, reason):
    assert decode.check(records(spark, [value])).first().reason == reason


def test_uploads_follow_the_same_rule_and_refuse_repeated_keys(spark):
    logs = ['{"mid":"m"}', "{'mid':'m'}", '{"mid":"m"} junk', '{"mid":"a\tb"}', '{"mid":"m","mid":"n"}', '{"x":{"a":1,"a":2}}']
    rows = collect.classify(uploads(spark, logs)).orderBy("upload_id").collect()
    assert [r.outcome for r in rows] == ["event", "bad_json", "bad_json", "bad_json", "bad_json", "event"]


def test_signs_are_no_hexadecimal_digits(spark):
    df = spark.createDataFrame([("a%+1",), ("a%-1",), ("%41+b",), ("%4",)], "raw string")
    assert [r[0] for r in df.select(form.url_decode(F.col("raw"))).collect()] == [None, None, "A b", None]


@pytest.mark.parametrize(
    ("log", "stamped"),
    [
        ('{"a":1.50,\n"b":1e5}', '{"ts":7,"a":1.50, "b":1e5}'),
        ('{"ts":"12, }","n":123456789012345678901234567890123456789012345}', '{"ts":7,"n":123456789012345678901234567890123456789012345}'),
        ('{"x":{"a":1,"a":2},"ts" : 5}', '{"x":{"a":1,"a":2},"ts" : 7}'),
        ("{}", '{"ts":7}'),
    ],
)
def test_stamping_changes_nothing_else(spark, log, stamped):
    df = spark.createDataFrame([(log,)], "log string").withColumn("keys", jsonlog.object_keys(F.col("log")))
    assert df.select(jsonlog.with_member(F.col("log"), F.col("keys"), "ts", F.lit("7"))).first()[0] == stamped


def test_only_the_outer_ts_is_stamped(spark):
    df = spark.createDataFrame([('{"x":{"ts":1},"ts":2}',), ('{"ts":[1,2]}',)], "log string")
    df = df.withColumn("keys", jsonlog.object_keys(F.col("log")))
    rows = df.select(jsonlog.with_member(F.col("log"), F.col("keys"), "ts", F.lit("7"))).collect()
    assert [json.loads(r[0]) for r in rows] == [{"x": {"ts": 1}, "ts": 7}, {"ts": 7}]


def test_every_64_bit_ts_is_safe(spark):
    df = spark.createDataFrame([(v,) for v in (GOOD_TS, NANOSECONDS, 2**63 - 1, -(2**63), -1)], "ts long")
    for tz in ("UTC", "Asia/Shanghai"):
        rows = df.select(timefmt.local_date(F.col("ts"), tz).alias("d"), timefmt.local_hour(F.col("ts"), tz)).collect()
        assert [r.d for r in rows] == ["2024-01-02", None, None, None, "1969-12-31" if tz == "UTC" else "1970-01-01"]


def test_a_bad_ts_does_not_stop_the_stream_job(spark, tmp_path):
    paths = DauPaths(str(tmp_path))
    values = [f'{{"type":"startup","mid":"{m}","ts":{ts}}}' for m, ts in [("a", GOOD_TS), ("b", NANOSECONDS), ("c", GOOD_TS)]]
    process_batch(records(spark, values), 0, paths)
    assert {r.mid for r in stores.read_actives(spark, paths.actives).collect()} == {"a", "c"}
    assert [(r.reason, r.value) for r in read_rejects(spark, paths).collect()] == [("undatable_ts", values[1])]


def test_archive_and_topics_hold_every_accepted_upload(spark, tmp_path):
    logs = ['{"type":"startup",\n"mid":"m"}', '{"mid":"n","ts":3}', '{"mid":"n","ts":3}', "{bad"]
    uploads(spark, logs).withColumn("client_time", F.lit("0")).write.parquet(str(tmp_path / "log_uploads.parquet"))
    stamped = {0: f'{{"ts":{GOOD_TS},"type":"startup", "mid":"m"}}'} | {i: f'{{"mid":"n","ts":{GOOD_TS}}}' for i in (1, 2)}
    topics = {i: "app_event" if i else "app_startup" for i in stamped}
    assert {r.upload_id: r.line for r in collect_jobs.archive_raw_logs(spark, str(tmp_path)).collect()} == stamped
    for job in (collect_jobs.write_topic_records, collect_jobs.collect_uploads):
        rows = job(spark, str(tmp_path)).collect()
        assert {r.upload_id: r.value for r in rows} == stamped and {r.upload_id: r.topic for r in rows} == topics


def test_repeated_writes_change_nothing(spark, tmp_path):
    logs = spark.createDataFrame([(1, "t", "2024-01-02", "x"), (2, "t", "2024-01-03", "y")], "upload_id long, topic string, log_date string, value string")
    pairs = logs.select("log_date", F.col("value").alias("mid"))
    for _ in range(2):
        stores.append_topic_files(logs, str(tmp_path / "topics"))
        stores.archive_logs(logs, str(tmp_path / "archive"))
        stores.mark_seen(pairs, str(tmp_path / "seen"))
    for df in (stores.read_topic_files(spark, str(tmp_path / "topics")), stores.read_archive(spark, str(tmp_path / "archive")), stores.read_seen_store(spark, str(tmp_path / "seen"))):
        assert df.count() == 2


def test_seen_sets_with_any_key_survive_a_load(spark, tmp_path):
    sets = spark.createDataFrame([("dau:2024-01-02", "a"), ("vip/x", "b"), ("c", "c")], "set_key string, mid string")
    stores.save_seen(sets, str(tmp_path / "seen"))
    assert sorted(map(tuple, stores.read_seen_store(spark, str(tmp_path / "seen")).collect())) == sorted(map(tuple, sets.collect()))
    assert stores.seen_store_pairs(spark, str(tmp_path / "seen"), ["2024-01-02", "2024-01-09"]).collect() == [("2024-01-02", "a")]


def actives(spark, dates: int, devices: int):
    rows = spark.range(dates * devices).select(
        F.concat(F.lit("m"), F.col("id")).alias("mid"), F.format_string("2024-01-%02d", F.col("id") % dates + 1).alias("log_date")
    )
    missing = [f for f in schemas.ACTIVE_DEVICES if f.name not in rows.columns]
    return rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}).select(*schemas.ACTIVE_COLUMNS)


def test_reading_a_date_or_a_batch_lists_only_its_files(spark, tmp_path):
    path = str(tmp_path / "actives")
    stores.save_actives(actives(spark, 9, 20), path)
    files = stores.read_partitions(spark, path, schemas.ACTIVE_DEVICES, ["log_date"], [("2024-01-03",), ("2025-01-01",)]).inputFiles()
    assert files and all("log_date=2024-01-03" in f for f in files)
    df = spark.range(3)
    for batch in range(4):
        write_batch(df, batch, str(tmp_path / "batches"))
        staged(df, str(tmp_path / "staging"))
    assert all("batch_id=2" in f for f in read_batch(spark, str(tmp_path / "batches"), df.schema, 2).inputFiles())
    assert spark.read.parquet(str(tmp_path / "staging")).count() == 3


def test_compaction_spreads_a_date_over_the_files_asked_for(spark, tmp_path):
    path = str(tmp_path / "actives")
    rows = actives(spark, 1, 4000)
    for _ in range(3):
        stores._write(rows.repartition(4), path, ["log_date"], "append")
    stores.compact_actives(spark, path, ["2024-01-01"], files_per_date=4)
    files = [f for f in os.listdir(f"{path}/log_date=2024-01-01") if f.endswith(".parquet")]
    assert 3 <= len(files) <= 5 and stores.read_actives(spark, path).count() == 12_000


def test_reports_read_only_the_dates_that_matter(spark, tmp_path):
    actives(spark, 3, 5).write.parquet(str(tmp_path / "active_devices.parquet"))
    plan = reports.realtime_total_json(spark, str(tmp_path), "2024-01-02")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "LessThanOrEqual(log_date,2024-01-02)" in plan


@pytest.mark.parametrize("number", ["NaN", "-Infinity", "Infinity", "01"])
def test_only_json_numbers_count(spark, number):
    assert decode.check(records(spark, [f'{{"mid":"m","ts":1,"x":{number}}}'])).first().reason == "bad_json"
    assert collect.classify(uploads(spark, [f'{{"mid":"m","x":{number}}}'])).first().outcome == "bad_json"


LONG = "1234567890" * 5


@pytest.mark.parametrize(
    ("log", "stamped"),
    [
        (f'{{"x":{{"ts":1}},"n":{LONG},"ts":2}}', f'{{"x":{{"ts":1}},"n":{LONG},"ts":7}}'),
        (f'{{"x":{{"ts":1,"ts":3}},"n":{LONG},"ts":[{{"ts":","}},2],"s":"\\"ts\\":1"}}', f'{{"x":{{"ts":1,"ts":3}},"n":{LONG},"ts":7,"s":"\\"ts\\":1"}}'),
        ('{"a":"ts","\\u0074s":null}', '{"a":"ts","\\u0074s":7}'),
        ('{"ts":{"a":[1,{}]},"e":{},"z":[]}', '{"ts":7,"e":{},"z":[]}'),
        ('{"ts":"' + "\\\\é" * 20_000 + '","k":1}', '{"ts":7,"k":1}'),
    ],
)
def test_stamping_finds_the_outer_value_among_any_others(spark, log, stamped):
    row = collect.collect(uploads(spark, [log])).select(F.regexp_replace("value", str(GOOD_TS), "7")).collect()
    assert [r[0] for r in row] == [stamped]


def test_first_and_last_day_have_dates(spark):
    first, last = timefmt.FIRST_MS, timefmt.LAST_MS
    df = spark.createDataFrame([(first - 1,), (first,), (last,), (last + 1,)], "ts long")
    rows = df.select(timefmt.local_date(F.col("ts")), timefmt.utc_hour(F.col("ts")), timefmt.local_date(F.col("ts"), "Asia/Tokyo")).collect()
    assert [r[0] for r in rows] == [None, "0001-01-01", "9999-12-31", None]
    assert [r[1] for r in rows[1:3]] == ["00", "23"] and all(r[2] is None for r in rows)
