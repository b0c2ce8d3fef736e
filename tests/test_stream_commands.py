"""The stream jobs as started from the shell, and reports on the table they keep.

All logs here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from devpulse.plans import reports
from devpulse.schemas import TABLES
from devpulse.streaming.__main__ import main
from devpulse.streaming.collector import run_collect
from devpulse.streaming.common import run_to_end

NEW_YEAR = 1_704_067_200_000


def test_reports_read_the_table_that_the_stream_keeps(spark, tmp_path):
    files, root = str(tmp_path / "topic"), str(tmp_path / "active")
    startups = [("a", 0), ("a", 1), ("b", 2), ("a", 86_400_000)]
    for offset, (mid, after) in enumerate(startups):
        value = f'{{"mid":"{mid}","type":"startup","ts":{NEW_YEAR + after}}}'
        row = spark.createDataFrame([("app_startup", 0, offset, value)], "topic string, kafka_partition int, kafka_offset long, value string")
        row.withColumn("kafka_ts", F.timestamp_millis(F.lit(NEW_YEAR))).write.mode("append").parquet(files)
        if offset in (1, 3):
            main(["active", root, "--files", files, "--once"])
    found = reports.dau_total_by_date(spark, root).orderBy("log_date").collect()
    assert [tuple(r)[:2] for r in found] == [("2024-01-01", 2), ("2024-01-02", 1)]


def test_collector_publishes_each_accepted_log_once(spark, tmp_path):
    files, published = str(tmp_path / "uploads"), str(tmp_path / "published")
    bodies = ['logString={"mid":"a","type":"startup"}', 'logString={"mid":"a","type":"event"}', "logString=broken"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)] + [(0, bodies[0])], "upload_id long, body string")
    rows.withColumn("received_at", F.timestamp_millis(F.lit(NEW_YEAR))).write.parquet(files)
    stream = spark.readStream.schema(TABLES["log_uploads"]).parquet(files)
    publish = lambda logs: logs.write.mode("append").parquet(published)
    run_to_end(run_collect(stream, str(tmp_path / "collected"), {"availableNow": True}, publish))
    found = spark.read.parquet(published).orderBy("upload_id").collect()
    assert [(r.upload_id, r.topic) for r in found] == [(0, "app_startup"), (1, "app_event")]


@pytest.mark.parametrize("argv", [["active", "x"], ["collect", "x", "--brokers", "h:1"], ["active", "x", "--files", "f", "--brokers", "h:1"]])
def test_a_job_without_one_clear_input_is_refused(argv):
    with pytest.raises(SystemExit):
        main(argv)
