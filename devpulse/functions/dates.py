"""Date parameters of report requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_calendar_date(s: Column) -> Column:
    """True only for exactly ``yyyy-MM-dd`` naming a real Gregorian date.

    No trimming: spaces, missing zero padding, missing dashes, impossible days
    (2024-02-30), year 0000, empty and NULL give false.
    """
    shaped = s.rlike(_ISO_DATE_RE) & (F.substring(s, 1, 4) != "0000")
    real = F.try_to_date(s, "yyyy-MM-dd").isNotNull()
    return F.coalesce(shaped & real, F.lit(False))
