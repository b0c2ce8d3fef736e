"""Physical plans: pushdown, pruning, partial top-1 before the shuffle, no Python."""

from __future__ import annotations

import tempfile

import pytest

from devpulse.operators import metrics
from devpulse.plans import collect, maintenance, reports, topics
from devpulse.sources import stores
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf():
    return data_dir("sf0.01")


def test_startup_scan_pushes_the_topic_and_prunes_columns(spark, sf):
    plan = _plan(topics.decode_startup_logs(spark, sf))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,app_startup)]" in plan
    assert "ReadSchema: struct<topic:string,kafka_partition:int,kafka_offset:bigint,value:string>" in plan


def test_top1_is_limited_before_the_shuffle(spark, sf):
    lines = _plan(topics.first_startup_per_device_day(spark, sf)).splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(log_date" in line]
    # The plan prints top-down: the partial limit sits below (after) the shuffle.
    assert partial and exchange and partial[0] > exchange[0]


@pytest.mark.parametrize(
    "job",
    [
        topics.decode_event_logs,
        topics.replayed_deliveries,
        collect.stamp_receive_time,
        collect.dau_from_uploads,
        reports.answer_report_requests,
        maintenance.seen_active_reconcile,
    ],
)
def test_no_python_evaluation(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_parse_runs_once_per_record(spark, sf):
    plan = _plan(collect.stamp_receive_time(spark, sf))
    assert plan.count("jsonObjectKeys(payload") == 1


def test_date_report_prunes_store_partitions(spark, sf):
    path = f"{tempfile.mkdtemp(prefix='store-')}/actives"
    maintenance.load_actives_store(spark, sf, path)
    df = metrics.dau_total(stores.read_actives(spark, path), "2023-12-19")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(log_date" in plan and "(log_date#" in plan
    assert df.first()["dau"] == reports.dau_total(spark, sf).first()["dau"]
