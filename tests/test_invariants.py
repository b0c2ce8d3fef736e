"""Invariants that tie the jobs together, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from devpulse.plans import collect, maintenance, reports, topics
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]


@pytest.fixture(scope="module", params=DATASETS)
def sf(request):
    return data_dir(request.param)


def test_hours_sum_to_the_day_total(spark, sf):
    totals = {r["log_date"]: r["dau"] for r in reports.dau_total_by_date(spark, sf).collect()}
    for row in reports.dau_hour_map(spark, sf).collect():
        assert sum(row["hours"].values()) == totals[row["log_date"]]


def test_dimension_counts_sum_to_the_day_total(spark, sf):
    totals = {r["log_date"]: r["dau"] for r in reports.dau_total_by_date(spark, sf).collect()}
    for job in (reports.dau_by_area, reports.dau_by_channel, reports.dau_by_os_version):
        sums = {r[0]: r[1] for r in job(spark, sf).groupBy("log_date").agg(F.sum("dau")).collect()}
        assert sums == totals


def test_new_devices_sum_to_all_devices(spark, sf):
    new_total = reports.new_devices_by_date(spark, sf).agg(F.sum("new_devices")).first()[0]
    devices = reports.device_first_active_date(spark, sf).count()
    assert new_total == devices


def test_collector_outcomes_reconcile_with_the_input(spark, sf):
    uploads = spark.read.parquet(f"{sf}/log_uploads.parquet").select("upload_id").distinct().count()
    audited = collect.collect_audit(spark, sf).agg(F.sum("uploads")).first()[0]
    accepted = collect.route_by_type(spark, sf).count()
    rejected = collect.upload_rejects(spark, sf).count()
    assert audited == uploads == accepted + rejected


def test_decoded_and_rejected_records_cover_the_topics(spark, sf):
    records = spark.read.parquet(f"{sf}/topic_records.parquet").count()
    decoded = topics.decode_startup_logs(spark, sf).count() + topics.decode_event_logs(spark, sf).count()
    assert decoded + topics.decode_rejects(spark, sf).count() == records


def test_first_startups_are_unique_and_reach_the_topic_count(spark, sf):
    first = topics.first_startup_per_device_day(spark, sf)
    assert first.count() == first.select("log_date", "mid").distinct().count()
    per_date = {r["log_date"]: r["dau"] for r in topics.startup_dau_by_date(spark, sf).collect()}
    counted = {r[0]: r[1] for r in first.groupBy("log_date").count().collect()}
    assert counted == per_date


def test_repaired_table_has_one_row_per_device_day(spark, sf):
    repaired = maintenance.dedupe_active_table(spark, sf)
    assert repaired.count() == repaired.select("log_date", "mid").distinct().count()
    assert repaired.count() == reports.dau_total_by_date(spark, sf).agg(F.sum("dau")).first()[0]


def test_backfill_plus_seen_sets_cover_every_startup_pair(spark, sf):
    added = maintenance.backfill_active_devices(spark, sf).select("log_date", "mid")
    pairs = topics.first_startup_per_device_day(spark, sf).select("log_date", "mid")
    seen = topics.read_seen_devices(spark, sf, dates=tuple(r[0] for r in pairs.select("log_date").distinct().collect()))
    covered = added.unionByName(seen.join(pairs, ["log_date", "mid"], "left_semi")).distinct()
    assert covered.count() == pairs.count()
