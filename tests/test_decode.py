"""Topic-record decoding, reject reasons, field extraction, time zones and dates.

Every record below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from devpulse.functions import dates, timefmt
from devpulse.operators import decode

KAFKA_TS = dt.datetime(2024, 1, 1, 10, 0, 0)


def _records(spark, values, topic="app_startup"):
    rows = [(topic, 0, i, KAFKA_TS, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
    )


def test_reject_reasons_in_order(spark):
    values = [
        None,
        "{bad",
        "[1]",
        '{"ts":5}',
        '{"mid":"","ts":5}',
        '{"mid":7,"ts":5}',
        '{"mid":null,"ts":5}',
        '{"mid":"m2","ts":"123"}',
        '{"mid":"m2"}',
        '{"mid":"m2","ts":1.5}',
        '{"mid":"m2","ts":5}',
    ]
    got = {r["kafka_offset"]: r["reason"] for r in decode.rejects(_records(spark, values)).collect()}
    assert got == {
        0: "bad_json",
        1: "bad_json",
        2: "bad_json",
        3: "no_mid",
        4: "no_mid",
        5: "no_mid",
        6: "no_mid",
        7: "bad_ts",
        8: "bad_ts",
        9: "bad_ts",
    }


def test_startup_fields_keep_json_text(spark):
    values = ['{"type":"startup","mid":"m1","uid":7,"ts":5,"os":" iOS ","ch":null,"net":"4g"}']
    row = decode.startup_rows(_records(spark, values)).first()
    assert row["uid"] == "7" and row["log_type"] == "startup" and row["os"] == " iOS "
    assert row["ch"] is None and row["vs"] is None and row["ts"] == 5


def test_event_integers_fit_32_bits(spark):
    values = ['{"type":"event","mid":"m","ts":1,"pgid":3,"npgid":"4","itemid":3000000000}']
    row = decode.event_rows(_records(spark, values, "app_event")).first()
    assert (row["pgid"], row["npgid"], row["itemid"]) == (3, None, None)


def test_extract_fields_without_schema(spark):
    values = ['{"type":true,"mid":{"a":1},"uid":12,"ts":"x"}', "[1]", None]
    rows = {r["kafka_offset"]: r for r in decode.extract_fields(_records(spark, values), ["type", "mid", "uid", "ts"]).collect()}
    assert (rows[0]["type"], rows[0]["mid"], rows[0]["uid"], rows[0]["ts"]) == ("true", '{"a":1}', "12", "x")
    assert rows[1]["type"] is None and rows[2]["mid"] is None


def test_encode_omits_missing_members(spark):
    values = ['{"type":"startup","mid":"m1","uid":7,"ts":5,"net":"4g"}']
    startups = decode.valid_startups(_records(spark, values))
    out = json.loads(decode.encode_startups(startups).first()["json"])
    assert out == {"type": "startup", "mid": "m1", "uid": "7", "ts": 5}


def test_local_date_and_hour_ignore_the_session_zone(spark):
    cases = [(1704124799999, "Asia/Shanghai", "2024-01-01", "23"), (1704124800000, "Asia/Shanghai", "2024-01-02", "00")]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for ms, tz, date, hour in cases:
            row = spark.range(1).select(
                timefmt.local_date(F.lit(ms), tz).alias("d"), timefmt.local_hour(F.lit(ms), tz).alias("h")
            ).first()
            assert (row["d"], row["h"]) == (date, hour)
        row = spark.range(1).select(
            timefmt.local_date(F.lit(1710037800000), "UTC").alias("d"), timefmt.local_hour(F.lit(1710037800000), "UTC").alias("h")
        ).first()
        assert (row["d"], row["h"]) == ("2024-03-10", "02")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_utc_date_before_1970(spark):
    row = spark.range(1).select(timefmt.utc_date(F.lit(-1)).alias("d"), timefmt.utc_hour(F.lit(-1)).alias("h")).first()
    assert (row["d"], row["h"]) == ("1969-12-31", "23")


def test_calendar_dates(spark):
    cases = {
        "2024-01-05": True,
        "2024-02-29": True,
        "2024-02-30": False,
        "2023-02-29": False,
        "2024-1-5": False,
        "20240105": False,
        " 2024-01-05": False,
        "2024-01-05 ": False,
        "": False,
        None: False,
        "0000-01-01": False,
        "2024-13-01": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", dates.is_calendar_date(F.col("s")).alias("v")).collect()}
    assert got == cases
