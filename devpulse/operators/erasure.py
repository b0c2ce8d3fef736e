"""Finding everything that belongs to chosen devices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _names(text: Column, ids: list[str]) -> Column:
    """Whether ``text`` holds one of ``ids`` between double quotes. It is cut once, however many ids there are."""
    pieces = F.split(text, '"', -1)
    inner = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 2, F.lit(0)))
    found = F.arrays_overlap(inner, F.lit(ids))
    for quoted in (i for i in ids if '"' in i):
        found = found | text.contains(f'"{quoted}"')
    return F.coalesce(found, F.lit(False))


def _decoded(body: Column) -> Column:
    """``body`` URL-decoded, with invalid escapes as they are."""
    return F.try_url_decode(F.regexp_replace(body, "%(?![0-9A-Fa-f]{2})", "%25"))


def belongs_to(table: str, ids: list[str]) -> Column:
    """Whether a row of ``table`` belongs to one of the devices ``ids``.

    Tables of devices are matched by ``mid``. Logs are searched as text, so broken ones are found too.
    """
    if table == "topic_records":
        return _names(F.col("value"), ids)
    if table == "log_uploads":
        return _names(F.col("body"), ids) | _names(_decoded(F.col("body")), ids)
    return F.coalesce(F.col("mid").isin(ids), F.lit(False))
