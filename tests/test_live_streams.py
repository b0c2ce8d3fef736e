"""Running counts and stored tables of the streams. All records are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions import timefmt
from devpulse.sources import stores
from devpulse.sources.topics import PUBLISHED, read_published_files, read_topic_folder, upload_id, write_published_files
from devpulse.streaming import delivery, events, firsts, live, merged
from devpulse.streaming.common import latest_per_key, read_batches, run_to_end, staged, start, write_batch

NOON = 1_704_196_800_000  # 2024-01-02 12:00 UTC
HOUR = 3_600_000
NOW = {"availableNow": True}


def arrive(spark, folder: str, logs: list[tuple[int, dict]], offset: int = 0, topic: str = schemas.STARTUP_TOPIC) -> None:
    """Write one file of records; each log comes with its arrival in milliseconds."""
    rows = [(topic, 0, offset + i, at, json.dumps(log)) for i, (at, log) in enumerate(logs)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, at long, value string")
    df = df.withColumn("kafka_ts", F.timestamp_millis("at")).select(*schemas.TOPIC_RECORDS.names)
    df.coalesce(1).write.mode("append").parquet(folder)


def startup(mid: str, ts: int, **more) -> dict:
    return {"type": "startup", "mid": mid, "ts": ts, **more}


def test_a_clock_years_ahead_drops_no_later_device(spark, tmp_path):
    source, future = str(tmp_path / "in"), NOON + 3 * 365 * 24 * HOUR
    batches = [
        [(NOON, startup("hot", NOON))] * 300 + [(NOON, startup("a", future)), (NOON, startup("b", NOON))],
        [(NOON + HOUR, startup("hot", NOON + i)) for i in range(300)] + [(NOON + HOUR, startup("c", NOON + HOUR))],
        [(NOON + 24 * HOUR, startup(mid, NOON + 24 * HOUR)) for mid in ("hot", "b", "b")] + [(NOON + 24 * HOUR, startup("d", NOON))],
    ]

    def each(batch, batch_id):
        write_batch(batch, batch_id, str(tmp_path / "updates"))

    for i, logs in enumerate(batches):
        arrive(spark, source, logs, offset=1000 * i)
        counts = live.live_day_counts(live.valid_startup_stream(read_topic_folder(spark, source)))
        run_to_end(start(counts, str(tmp_path / "checkpoint"), NOW, output_mode="update", foreach_batch=each))
    updates = read_batches(spark, str(tmp_path / "updates"), spark.createDataFrame([], "log_date string, dau long").schema)
    got = {r.log_date: r.dau for r in latest_per_key(updates, ["log_date"]).collect()}
    assert got == {"2024-01-02": 4, "2024-01-03": 2, "2027-01-01": 1}


@pytest.mark.parametrize("tz, edge", [("UTC", 0), ("Asia/Tokyo", 24 * HOUR)])
def test_startups_that_have_no_date_are_left_out_and_the_others_are_dated_once(spark, tz, edge):
    first, last = timefmt.FIRST_MS + edge, timefmt.LAST_MS - edge
    logs = [startup("a", ts) for ts in (first - 1, first, NOON, NOON, last, last + 1, 2**62)]
    logs += [startup("", NOON), {"mid": "b"}, {"mid": None, "ts": None}]
    rows = [(schemas.STARTUP_TOPIC, 0, i, None, json.dumps(log)) for i, log in enumerate(logs)] + [(schemas.STARTUP_TOPIC, 0, 99, None, None)]
    startups = live.valid_startup_stream(spark.createDataFrame(rows, schemas.TOPIC_RECORDS), tz)
    assert sorted(r.ts for r in startups.where("log_date is not null").select("ts").collect()) == [first, NOON, NOON, last]
    assert startups.count() == 4
    plan = startups.select("log_date", "mid")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("date_from_unix_date(" if tz == "UTC" else "convert_timezone(") == 1


def test_first_startups_move_back_and_survive_merges_and_restarts(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "job")
    known = spark.createDataFrame([("old", NOON - 50 * 24 * HOUR, "x"), ("a", NOON, "z"), ("far", 2**62, "x")], "mid string, ts long, ch string")
    steps = [
        [startup("a", NOON, ch="m"), startup("a", NOON), startup("b", NOON, ch=5), startup("", NOON), startup("c", 2**62)],
        [startup("b", NOON, ch=5), startup("old", NOON, ch="y"), {"mid": "d", "ts": "5"}],
        [startup("b", NOON - 24 * HOUR), startup("a", NOON + HOUR, ch="a")],
        [startup("e", NOON, ch="q")],
        [startup("e", NOON - 30 * 24 * HOUR, ch="r")],
    ]
    for i, logs in enumerate(steps):
        arrive(spark, source, [(NOON, log) for log in logs], offset=10 * i)
        run_to_end(firsts.run_first_startups(read_topic_folder(spark, source), root, known, NOW, every=2))
    got = {r.mid: (r.first_ts, r.first_date, r.ch) for r in firsts.read_first_startups(spark, root).collect()}
    assert got == {
        "old": (NOON - 50 * 24 * HOUR, "2023-11-13", "x"),
        "a": (NOON, "2024-01-02", "m"),
        "b": (NOON - 24 * HOUR, "2024-01-01", None),
        "e": (NOON - 30 * 24 * HOUR, "2023-12-03", "r"),
    }
    counts = {r.log_date: r.new_devices for r in firsts.new_devices_by_date(spark, root).collect()}
    assert counts == {date: 1 for _, date, _ in got.values()}


def total(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_merged_tables_list_few_files_and_show_a_replay_what_was_before_it(spark, tmp_path, monkeypatch):
    schema = spark.createDataFrame([], "k string, n long").schema
    table = merged.MergedTable(str(tmp_path / "t"), schema, total, every=5)
    table.seed(spark.createDataFrame([("a", 1000)], schema))
    for batch in range(23):
        table.add(spark.createDataFrame([("a", 1 << batch % 8)], schema).coalesce(1), batch)
    sums = lambda upto: 1000 + sum(1 << b % 8 for b in range(upto))
    value = lambda before=None: table.read(spark, before).first().n
    assert value() == sums(23) and len(table.read(spark).inputFiles()) <= 5
    # Batch 19 ended a run and is merged; a replay of it still finds the table as it was.
    assert [value(batch) for batch in (0, 19, 20, 22)] == [sums(0), sums(19), sums(20), sums(22)]
    table.add(spark.createDataFrame([("a", 1 << 19 % 8)], schema).coalesce(1), 19)
    assert value() == sums(23)
    # A merge that was stopped has no marker, so its folder counts for nothing.
    (tmp_path / "t/base/run=3/_SUCCESS").unlink()
    assert value() == sums(23)


def test_partitions_are_merged_apart_and_show_a_replay_what_was_before_it(spark, tmp_path):
    schema = spark.createDataFrame([], "n long, day string").schema
    table = merged.PartitionedTable(str(tmp_path / "t"), schema, ["day"], every=4)

    def add(batch: int) -> None:
        days = ["a", "b"] if batch % 3 == 0 else ["a"]
        table.add(spark.createDataFrame([(batch, day) for day in days], schema).coalesce(1), [(day,) for day in days], batch)

    for batch in range(14):
        add(batch)
    rows = lambda before=None: sorted((r.day, r.n) for r in table.read(spark, table.all_values(spark), before).collect())
    want = lambda upto: [("a", n) for n in range(upto)] + [("b", n) for n in range(0, upto, 3)]
    assert rows() == want(14) and len(table.read(spark, [("a",)]).inputFiles()) <= 4
    assert {p.parent.name for p in (tmp_path / "t-merged").glob("*/upto=*")} == {"day=a", "day=b"}
    # Batch 11 completed a merge of one day. A replay finds that day as it was before, and changes nothing.
    table = merged.PartitionedTable(table.path, schema, ["day"], every=4)
    assert (tmp_path / "t-merged/day=a/upto=11").exists() and rows(11) == want(11)
    add(13)
    assert rows() == want(14)


def test_events_are_kept_once_however_often_their_date_is_merged(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "job")
    event = lambda item, ts=NOON: {"type": "event", "mid": "a", "itemid": item, "ts": ts}
    for i, items in enumerate([[1, 2], [2, 3], [1, 4], [3, 5]]):
        arrive(spark, source, [(NOON, event(item)) for item in items] + [(NOON, event(9, NOON + 24 * HOUR))], 10 * i, schemas.EVENT_TOPIC)
        run_to_end(events.run_event_table(read_topic_folder(spark, source), root, NOW, every=2))
    got = sorted((r.log_date, r.itemid) for r in events.read_events(spark, root).collect())
    assert got == [("2024-01-02", item) for item in range(1, 6)] + [("2024-01-03", 9)]


def test_a_failed_repair_leaves_the_old_version_in_use(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("a", "2024-01-02"), ("b", "2024-01-03")], "mid string, log_date string")
    rows = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in schemas.ACTIVE_DEVICES if f.name not in rows.columns})
    root = str(tmp_path / "stores")
    assert stores.current_version(spark, root) is None
    first = stores.publish_version(rows, root)
    old = stores.read_actives(spark, f"{first}/{stores.ACTIVES}")
    with monkeypatch.context() as patch:
        patch.setattr(stores, "read_actives", lambda *_: 1 / 0)  # fails between the table and the seen sets
        with pytest.raises(ZeroDivisionError):
            stores.publish_version(old.where("mid = 'a'"), root)
    assert stores.current_version(spark, root) == first and old.count() == 2
    second = stores.publish_version(old.where("mid = 'a'"), root)
    assert stores.current_version(spark, root) == second != first
    assert stores.seen_store_pairs(spark, f"{second}/{stores.SEEN}").collect() == [("2024-01-02", "a")]


def test_uploads_published_again_are_delivered_once(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "job")
    log = lambda ts: json.dumps(startup("a", ts))
    batches = [
        [(1, log(NOON)), (2, log(NOON)), (2, log(NOON)), (None, log(NOON))],
        [(3, log(NOON + 24 * HOUR)), (4, "{bad"), (1, log(NOON))],
        [(1, log(NOON)), (2, log(NOON)), (3, log(NOON + 24 * HOUR)), (4, "{bad"), (None, log(NOON))],
    ]
    for rows in batches:
        write_published_files(spark.createDataFrame([(i, "app_startup", v) for i, v in rows], PUBLISHED), source)
        run_to_end(delivery.run_delivery(read_published_files(spark, source), root, NOW))
    got = delivery.read_delivered(spark, root).collect()
    assert sorted(r.upload_id or 0 for r in got) == [0, 0, 1, 2, 3, 4]


def test_a_delivered_batch_is_not_read_again_for_its_dates(spark, tmp_path, monkeypatch):
    source, root = str(tmp_path / "in"), str(tmp_path / "job")
    rows = [(1, json.dumps(startup("a", NOON))), (2, json.dumps(startup("a", NOON - 24 * HOUR))), (3, None), (None, None)]

    def collected(df):
        raise AssertionError("the batch is read for its dates")

    with monkeypatch.context() as patched:
        patched.setattr(type(spark.range(1)), "collect", collected)
        for part in (rows, rows + rows, []):
            write_published_files(spark.createDataFrame([(i, "app_startup", v) for i, v in part], PUBLISHED), source)
            run_to_end(delivery.run_delivery(read_published_files(spark, source), root, NOW))
    got = [r.upload_id or 0 for r in delivery.read_delivered(spark, root).collect()]
    assert sorted(got) == [0, 0, 0, 1, 2, 3]


def test_a_delivered_log_is_parsed_once_to_date_it(spark):
    logs = [json.dumps(startup("a", NOON)), '{"ts": "1"}', "{bad", None]
    records = spark.createDataFrame([(i, "app_startup", v) for i, v in enumerate(logs)], PUBLISHED)
    dated = delivery.dated(records)
    assert [r.log_date for r in dated.orderBy("upload_id").collect()] == ["2024-01-02"] + 3 * [delivery.UNDATED]
    assert dated._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_upload_ids_are_read_from_record_headers(spark):
    headers = [[("x", b"1"), ("upload_id", b"42")], [("upload_id", b"no")], [], None]
    df = spark.createDataFrame([(h,) for h in headers], "headers array<struct<key: string, value: binary>>")
    assert [r[0] for r in df.select(upload_id(F.col("headers"))).collect()] == [42, None, None, None]


@pytest.mark.parametrize("every", [1, 2, 100])
def test_hot_items_add_up_over_batches_and_a_replay(spark, tmp_path, every):
    source, root = str(tmp_path / "in"), str(tmp_path / "job")
    event = lambda mid, item, ts=NOON: {"type": "event", "mid": mid, "itemid": item, "ts": ts}
    steps = [
        [event("a", 1), event("a", 1, NOON + 1), event("b", 1), event("a", 2)],
        [event("a", 1), event("c", 2), event("d", 2), event("a", 3, NOON + HOUR)],
        [event("b", 2), event("x", None)],
    ]
    run = lambda: events.run_hot_items(read_topic_folder(spark, source), root, k=2, trigger=NOW, every=every)
    for i, logs in enumerate(steps):
        arrive(spark, source, [(NOON, log) for log in logs], offset=10 * i, topic=schemas.EVENT_TOPIC)
        run_to_end(run())
    want = [("12", 1, 2, 4), ("12", 2, 1, 2), ("13", 1, 3, 1)]
    ranking = lambda: sorted(tuple(r[1:]) for r in events.read_hot_items(spark, root).collect())
    assert ranking() == want
    # Without its record of completion, the last batch runs again.
    for name in ("2", ".2.crc"):
        (tmp_path / "job/checkpoint/commits" / name).unlink()
    run_to_end(run())
    assert ranking() == want


def test_hot_items_decode_each_event_once_and_skip_unfit_ones(spark, tmp_path, monkeypatch):
    source, root, plans = str(tmp_path / "in"), str(tmp_path / "job"), []

    def watched(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return staged(df, path)

    monkeypatch.setattr(events, "staged", watched)
    good = {"mid": "a", "itemid": 1, "ts": NOON}
    unfit = [{"mid": None}, {"mid": ""}, {"itemid": None}, {"itemid": "1"}, {"itemid": 2**40}, {"ts": None}, {"ts": 2**62}]
    logs = [good, good, good | {"mid": "b"}, None, [], *(good | {"mid": "c"} | change for change in unfit)]
    for offset in (0, 100):
        arrive(spark, source, [(NOON, log) for log in logs], offset, schemas.EVENT_TOPIC)
        run_to_end(events.run_hot_items(read_topic_folder(spark, source), root, trigger=NOW))
    # Of the members, only ts and itemid are read as numbers.
    assert [plan.count("try_variant_get(") for plan in plans] == [2, 2]
    assert [tuple(row) for row in events.read_hot_items(spark, root).collect()] == [("2024-01-02", "12", 1, 1, 2)]
