"""Health and counts read straight from the log topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions import jsonlog, timefmt
from devpulse.operators.decode import RECORD_ID
from devpulse.schemas import KNOWN_FIELDS

# Nominal entries of the theta sketches: counts below this are exact, and above
# it the relative standard error is about 1/sqrt(2**14) = 0.8%.
SKETCH_LG_ENTRIES = 14


def late_startups(startups: DataFrame) -> DataFrame:
    """Startups that reached the topic on a later UTC day than their own ``ts``.

    ``startups`` are decoded startups (with ``kafka_ts``); each copy counts.
    """
    arrival_ms = timefmt.epoch_ms(F.col("kafka_ts"))
    df = startups.select(
        *RECORD_ID,
        "mid",
        "log_date",
        timefmt.utc_day_number(F.col("ts")).alias("_day"),
        timefmt.utc_day_number(arrival_ms).alias("_arrival_day"),
        timefmt.utc_date(arrival_ms).alias("arrival_date"),
        (arrival_ms - F.col("ts")).alias("delay_ms"),
    )
    return df.where(F.col("_day") < F.col("_arrival_day")).drop("_day", "_arrival_day")


def replayed_deliveries(records: DataFrame) -> DataFrame:
    """``topic, value, copies, first_partition, first_offset`` for every value
    delivered two or more times to a topic.

    First a cheap pass groups (topic, 64-bit hash of value) and keeps hashes seen
    twice, so the shuffle carries a hash and three numbers instead of the whole
    value. Only records with such a hash, a small share, are then grouped on
    the exact value text, which settles hash collisions.
    """
    hashed = records.where(F.col("value").isNotNull()).withColumn("_h", F.xxhash64("value"))
    repeated = hashed.groupBy("topic", "_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    candidates = hashed.join(repeated.select("topic", "_h"), ["topic", "_h"], "left_semi")
    first = F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset"))
    grouped = candidates.groupBy("topic", "_h", "value").agg(
        F.count(F.lit(1)).alias("copies"), first.alias("_first")
    )
    return grouped.where(F.col("copies") >= 2).select(
        "topic",
        "value",
        "copies",
        F.col("_first.kafka_partition").alias("first_partition"),
        F.col("_first.kafka_offset").alias("first_offset"),
    )


def exact_dau_by_date(startups: DataFrame) -> DataFrame:
    """``log_date, dau``: distinct devices per UTC date; copies count once."""
    return startups.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def distinct_estimate(col: str, lg_entries: int = SKETCH_LG_ENTRIES):
    """Estimated distinct count of ``col`` from a theta sketch: exact below
    ``2**lg_entries`` values, mergeable, and unchanged by repeated values."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_entries)).cast("bigint")


def approx_dau_by_date(startups: DataFrame) -> DataFrame:
    """``log_date, dau_estimate`` with small per-date state (a sketch)."""
    return startups.groupBy("log_date").agg(distinct_estimate("mid").alias("dau_estimate"))


def approx_devices_by_hour(startups: DataFrame) -> DataFrame:
    """``log_date, log_hour, devices_estimate``: distinct devices starting in each hour."""
    return startups.groupBy("log_date", "log_hour").agg(distinct_estimate("mid").alias("devices_estimate"))


def events_by_type(events: DataFrame) -> DataFrame:
    """``log_date, evid, events, devices``: per UTC date of ``ts`` and event id,
    the events and the distinct devices sending them. ``events`` are decoded
    event rows; a NULL ``evid`` forms its own group."""
    dated = events.withColumn("log_date", timefmt.utc_date(F.col("ts")))
    return dated.groupBy("log_date", "evid").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("mid").alias("devices")
    )


def field_profile(records: DataFrame) -> DataFrame:
    """``topic, log_date, key, kind, known, records``: how many logs of each UTC arrival date carry a key with a
    value of that kind, and whether it is one of the project's own keys.

    Only JSON objects without repeated top-level keys count. Most logs of a day look alike, so they
    are counted by all their keys and kinds together before these are taken apart.
    """
    keys = records.select("topic", "kafka_ts", "value", jsonlog.object_keys(F.col("value")).alias("keys"))
    valid = jsonlog.no_repeats(F.col("keys")) & jsonlog.members(F.col("value"), ["type"], typed=()).isNotNull()
    fields = F.when(valid, F.array_sort(jsonlog.member_kinds(F.col("value"), F.col("keys"))))
    rows = keys.select("topic", timefmt.utc_date(timefmt.epoch_ms(F.col("kafka_ts"))).alias("log_date"), fields.alias("fields"))
    alike = rows.groupBy("topic", "log_date", "fields").agg(F.count(F.lit(1)).alias("records"))
    each = alike.select("topic", "log_date", F.inline("fields"), "records")
    counts = each.groupBy("topic", "log_date", "key", "kind").agg(F.sum("records").alias("records"))
    known = F.lit(False)
    for topic, names in KNOWN_FIELDS.items():
        known = known | ((F.col("topic") == topic) & F.col("key").isin(names))
    return counts.select("topic", "log_date", "key", "kind", known.alias("known"), "records")
