"""The report service's answers, computed as one batch over logged requests.

Every request asks for one date. Answers depend only on the date, so they are
computed once per stored date (a small table: one row per date) and joined to
the requests on the raw date parameter, which is used exactly as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions import dates
from devpulse.operators import metrics

TOTAL_ENDPOINT = "/realtime/total"
HOUR_ENDPOINT = "/realtime/hour"


def validate_dates(requests: DataFrame) -> DataFrame:
    """``request_id, endpoint, date_param, valid``."""
    return requests.select(
        "request_id", "endpoint", "date_param", dates.is_calendar_date(F.col("date_param")).alias("valid")
    )


def answers_by_date(actives: DataFrame) -> DataFrame:
    """``log_date, total_json, hour_json`` for every stored date."""
    counts = metrics.dau_and_new_by_date(actives)
    hours = metrics.dau_hour_map(actives)
    per_date = counts.join(hours, "log_date", "left")
    return per_date.select(
        "log_date",
        metrics.metric_list_json(F.col("dau"), F.col("new_devices")).alias("total_json"),
        metrics.hours_json(F.col("hours")).alias("hour_json"),
    )


def answer(requests: DataFrame, actives: DataFrame) -> DataFrame:
    """``request_id, endpoint, response`` for every request.

    Unknown dates answer zeros or ``{}``; a NULL date answers NULL; an endpoint
    the service does not serve answers NULL.
    """
    per_date = answers_by_date(actives)
    joined = requests.join(per_date, requests["date_param"] == per_date["log_date"], "left")
    empty_total = metrics.metric_list_json(F.lit(0), F.lit(0))
    response = (
        F.when(F.col("date_param").isNull(), F.lit(None).cast("string"))
        .when(F.col("endpoint") == TOTAL_ENDPOINT, F.coalesce(F.col("total_json"), empty_total))
        .when(F.col("endpoint") == HOUR_ENDPOINT, F.coalesce(F.col("hour_json"), F.lit("{}")))
    )
    return joined.select("request_id", "endpoint", response.alias("response"))
