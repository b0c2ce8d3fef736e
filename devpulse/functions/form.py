"""Collector form bodies.

Clients post ``logString=<json>``, sometimes URL-encoded and sometimes next to
other parameters. Parameters are split on ``&`` and each into name and value on
its first ``=``; the log is the value of the first parameter named exactly
``logString``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_PARAM = "logString"

# First parameter named exactly LOG_PARAM; group 1 is "=value", or empty when
# the parameter has no "=".
_PARAM_RE = rf"(?:^|&){LOG_PARAM}(=[^&]*)?(?:&|$)"

_REPLACEMENT = "\ufffd"
# A percent-encoded U+FFFD: the only escape run that decodes to U+FFFD legitimately.
_ESCAPED_REPLACEMENT_RE = "(?i)%EF%BF%BD"


def has_log_param(body: Column) -> Column:
    """True when some parameter of the body is named exactly ``logString``."""
    return F.coalesce(F.regexp_extract(body, _PARAM_RE, 0) != "", F.lit(False))


def log_param(body: Column) -> Column:
    """Raw (still encoded) value of the first ``logString`` parameter.

    An empty string for a bare ``logString`` without ``=``; NULL when there is
    no such parameter.
    """
    eq_value = F.regexp_extract(body, _PARAM_RE, 1)
    return F.when(has_log_param(body), F.substring(eq_value, 2, 1 << 30))


def _count(s: Column, sub: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(sub), F.lit("")))


def url_decode(raw: Column) -> Column:
    """URL-decode as UTF-8 with ``+`` as space; NULL for an invalid ``%`` escape
    or for escaped bytes that are not valid UTF-8.

    ``try_url_decode`` turns invalid UTF-8 into U+FFFD, so a decoded text with
    more U+FFFD than the raw text holds literally or as ``%EF%BF%BD`` had
    invalid bytes.
    """
    # The decoder takes a sign for a hexadecimal digit.
    decoded = F.when(~raw.rlike("%(?![0-9A-Fa-f]{2})"), F.try_url_decode(raw))
    legit = _count(raw, _REPLACEMENT) + F.regexp_count(raw, F.lit(_ESCAPED_REPLACEMENT_RE))
    clean = F.instr(decoded, _REPLACEMENT) == 0
    return F.when(clean | (_count(decoded, _REPLACEMENT) <= legit), decoded)
