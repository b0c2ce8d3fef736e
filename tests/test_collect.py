"""Collector edge cases: form bodies, URL encoding, JSON checks, stamping, routing.

Every body below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from devpulse.operators import collect as ops

RECEIVED = dt.datetime(2024, 1, 1, 9, 0, 0, 123456)
RECEIVED_MS = 1704099600123


def _classify(spark, bodies):
    rows = [(i, RECEIVED, None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "upload_id long, received_at timestamp, client_time string, body string")
    out = ops.classify(df).select("upload_id", "payload", "outcome", "topic", "log_type", "ts", "log_date")
    return {r["upload_id"]: r for r in out.collect()}


def test_payload_extraction_and_decoding(spark):
    got = _classify(
        spark,
        [
            'logString={"a":"b=c"}',
            "x=1&logString=%7B%22a%22%3A%22b+c%22%7D",
            "logString=%zz",
            "x=1",
            "logStringX=1&logString={}",
            'logString={"a":1}&logString={"b":2}',
            "logString=caf%C3%A9",
            "logString=%C3%28",
            "logString",
        ],
    )
    assert got[0]["payload"] == '{"a":"b=c"}'
    assert got[1]["payload"] == '{"a":"b c"}'
    assert got[2]["payload"] is None and got[2]["outcome"] == "bad_encoding"
    assert got[3]["outcome"] == "no_log_param"
    assert got[4]["payload"] == "{}"
    assert got[5]["payload"] == '{"a":1}'
    assert got[6]["payload"] == "café"
    assert got[7]["outcome"] == "bad_encoding"
    assert got[8]["payload"] == "" and got[8]["outcome"] == "bad_json"


def test_json_checks_and_routing(spark):
    got = _classify(
        spark,
        [
            "logString={bad",
            "logString=[1]",
            "logString=null",
            "logString=",
            'logString={"a":1,"a":2}',
            'logString={"type":"startup"}',
            'logString={"type":"Startup"}',
            'logString={"type":"other"}',
            "logString={}",
            'logString={"type":null}',
            'logString={"type":7}',
        ],
    )
    for i in range(5):
        assert got[i]["outcome"] == "bad_json" and got[i]["topic"] is None
    assert (got[5]["outcome"], got[5]["topic"], got[5]["log_type"]) == ("startup", "app_startup", "startup")
    assert got[6]["topic"] == "app_event" and got[6]["log_type"] == "Startup"
    assert got[7]["topic"] == "app_event"
    assert got[8]["topic"] == "app_event" and got[8]["log_type"] is None
    assert got[9]["topic"] == "app_event" and got[9]["log_type"] is None
    assert got[10]["topic"] == "app_event" and got[10]["log_type"] == "7"
    assert got[5]["ts"] == RECEIVED_MS and got[5]["log_date"] == "2024-01-01"


def test_stamp_replaces_client_ts_and_keeps_the_rest(spark):
    bodies = [
        'logString={"type":"startup","mid":"m1","ts":5}',
        'logString={"type":"event","pgid":3,"x":{"a":[1,true]},"n":null,"s":"caf\\u00e9 "}',
    ]
    rows = [(i, RECEIVED, None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "upload_id long, received_at timestamp, client_time string, body string")
    out = {r["upload_id"]: r for r in ops.collect(df).collect()}
    first = json.loads(out[0]["value"])
    assert first == {"type": "startup", "mid": "m1", "ts": RECEIVED_MS}
    second = json.loads(out[1]["value"])
    assert second == {"type": "event", "pgid": 3, "x": {"a": [1, True]}, "n": None, "s": "café ", "ts": RECEIVED_MS}


def test_copies_count_once_in_the_audit(spark):
    bodies = ['logString={"type":"startup","mid":"m1"}', "x=1", 'logString={"type":"event"}']
    rows = [(i, RECEIVED, None, b) for i, b in enumerate(bodies)] + [(0, RECEIVED, None, bodies[0])]
    df = spark.createDataFrame(rows, "upload_id long, received_at timestamp, client_time string, body string")
    audit = {(r["outcome"]): r["uploads"] for r in ops.audit(ops.classify(df)).collect()}
    assert audit == {"startup": 1, "no_log_param": 1, "event": 1}
    assert ops.one_per_upload(df).count() == 3


def test_stream_collector_writes_each_upload_once(spark, tmp_path):
    from devpulse.schemas import LOG_UPLOADS
    from devpulse.sources import stores
    from devpulse.streaming import collector
    from devpulse.streaming.common import run_to_end

    first = [(1, RECEIVED, None, 'logString={"type":"startup","mid":"m1"}'), (2, RECEIVED, None, "x=1")]
    # The second file repeats upload 1 (a copy delivered late) next to a new upload.
    second = [(1, RECEIVED, None, first[0][3]), (3, RECEIVED, None, 'logString={"type":"event","mid":"m1"}')]
    for rows in (first, second):
        spark.createDataFrame(rows, LOG_UPLOADS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(LOG_UPLOADS).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "in"))
    root = str(tmp_path / "out")
    run_to_end(collector.run_collect(stream, root, {"availableNow": True}))
    topics = sorted((r["upload_id"], r["topic"]) for r in stores.read_topic_files(spark, f"{root}/topics").collect())
    assert topics == [(1, "app_startup"), (3, "app_event")]
    lines = spark.read.text(f"{root}/archive").count()
    assert lines == 2
    # Replaying the second batch rewrites its own output and adds nothing.
    batch = spark.createDataFrame(second, LOG_UPLOADS)
    collector.write_collected(collector.stage_batch(batch, 1, root), 1, root)
    assert stores.read_topic_files(spark, f"{root}/topics").count() == 2
