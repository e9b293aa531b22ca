"""Timestamp expressions. All timestamps are ``TIMESTAMP_NTZ`` in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time

from studyframe.functions import json_text
from studyframe.functions.quoting import literal

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?"
_OFFSET = "Z|[+-](?:(?:0[0-9]|1[0-7])(?::?[0-5][0-9])?|18(?::?00)?)"

# Range of Spark's 64-bit microsecond timestamps, in seconds either side of the epoch, rounded down to whole days.
_MAX_EPOCH_SECONDS = 2**63 // 86_400_000_000 * 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_iso_token(token: str) -> str:
    """Parse a JSON string token containing an ISO date or datetime as a UTC timestamp; null for anything else.

    The format is validated first because a plain cast also accepts ``2024`` and ``10:00:00``.
    """
    return json_text.evaluate_once(
        json_text.normalize_escapes(token), _from_normalized_iso_token
    )


def _from_normalized_iso_token(token: str) -> str:
    naive_pattern = f"""'^"{_DATE}(?:{_TIME})?"$'"""
    offset_pattern = f"""'^"({_DATE}{_TIME})({_OFFSET})"$'"""
    return (
        f"CASE WHEN {token} RLIKE {naive_pattern}"
        f" THEN try_cast(substring({token}, 2, length({token}) - 2) AS TIMESTAMP_NTZ)"
        f" WHEN {token} RLIKE {offset_pattern}"
        f" THEN convert_timezone(regexp_extract({token}, {offset_pattern}, 2), 'UTC',"
        f" try_cast(regexp_extract({token}, {offset_pattern}, 1) AS TIMESTAMP_NTZ)) END"
    )


def from_epoch_seconds(seconds: str) -> str:
    """Convert non-null epoch seconds to a timestamp, clamped to Spark's range of about +/-292,000 years."""
    clamped = f"greatest(least({seconds}, {_MAX_EPOCH_SECONDS}), -{_MAX_EPOCH_SECONDS})"
    return f"{_EPOCH} + CAST(CAST({clamped} AS DECIMAL(19, 6)) AS INTERVAL SECOND)"


def to_iso(timestamp: str) -> str:
    """Format a timestamp as ISO 8601, e.g. ``2024-01-31T08:00:00Z``, with six fractional digits unless all are zero."""
    iso_text = f"replace(CAST({timestamp} AS STRING), ' ', 'T')"
    return f"concat(IF(contains({iso_text}, '.'), rpad({iso_text}, instr({iso_text}, '.') + 6, '0'), {iso_text}), 'Z')"


def within_days(timestamp: str, start_date: date | None, end_date: date | None) -> str:
    """Build an inclusive date range filter on a timestamp, in a form that supports predicate pushdown."""
    bounds = ((">=", start_date, time.min), ("<=", end_date, time.max))
    predicates = [
        f"{timestamp} {op} {literal(datetime.combine(day, day_time))}"
        for op, day, day_time in bounds
        if day
    ]
    return " AND ".join(predicates) or "TRUE"


def seconds_between(start: str, end: str) -> str:
    """Return the exact number of seconds from ``start`` to ``end``, as a decimal."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def hours_between(start: str, end: str) -> str:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return f"CAST({seconds_between(start, end)} AS DOUBLE) / 3600"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return the index of the fixed-width bucket containing a timestamp. The index never decreases with time."""
    return f"CAST(floor({seconds_between(_EPOCH, timestamp)} / {seconds:d}) AS BIGINT)"
