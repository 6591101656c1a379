"""Timestamp parsing and arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default raw log formats, tried in order: ISO with space, ISO with T (optional Z),
# month-first slash dates with or without seconds, and day-month-name-year.
LOG_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "M/d/yyyy H:mm:ss",
    "M/d/yyyy H:mm",
    "d-MMM-yyyy HH:mm",
)

MICROS_PER_HOUR = 3_600_000_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(instant: Column | str) -> Column:
    """The UTC wall-clock time (``timestamp_ntz``) of an instant (``timestamp``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _epoch_ntz())


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts))


def parse_timestamp(c: Column | str, formats: Sequence[str] = LOG_TIMESTAMP_FORMATS) -> Column:
    """Parse text in any of ``formats`` (first match wins) to a wall-clock ``timestamp_ntz``.

    Values matching no format, impossible dates (month 13, 30 February) and null give
    null. Each value is parsed as UTC, so the session time zone plays no part.
    """
    text = F.concat(_col(c), F.lit(" +0000"))
    # Text with digits and signs removed; compared with each all-numeric format's literals so
    # that a value is only handed to the formats it could match (a failed parse is costly).
    shape = F.lower(F.translate(_col(c), "0123456789+-", ""))
    parsed = []
    for f in formats:
        attempt = F.try_to_timestamp(text, F.lit(f + " Z"))
        literals = format_literals(f)
        parsed.append(attempt if literals is None else F.when(shape == F.lit(literals.lower()), attempt))
    return utc_wall_clock(F.coalesce(*parsed))


# Pattern letters that only ever parse digits (month only when written M or MM).
_NUMERIC_LETTERS = set("yuMdHhkKmsSD")


def format_literals(fmt: str) -> str | None:
    """The literal characters of an all-numeric datetime pattern, without ``-``, in order.

    Any text the pattern parses, with its digits and signs removed, equals this string
    (letters compared case-insensitively), so a mismatch means the parse would fail.
    Patterns with text fields (month names, zones, am/pm) or optional sections give None.
    """
    out, i, n = [], 0, len(fmt)
    while i < n:
        ch = fmt[i]
        if ch == "'":
            j = fmt.find("'", i + 1)
            if j < 0:
                return None
            out.append("'" if j == i + 1 else fmt[i + 1:j])
            i = j + 1
        elif ch.isalpha():
            j = i
            while j < n and fmt[j] == ch:
                j += 1
            if ch not in _NUMERIC_LETTERS or (ch == "M" and j - i > 2):
                return None
            i = j
        elif ch in "[]{}#":
            return None
        else:
            out.append(ch)
            i += 1
    return "".join(out).replace("-", "").replace("+", "")


def parse_iso_wall_clock(c: Column | str) -> Column:
    """ISO text ``date[T or space]time[.fraction][Z]`` as wall clock; the Z and digits beyond microseconds are dropped."""
    text = _col(c)
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$")
    norm = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ")
    fmts = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss.SSSSSS"]
    padded = F.when(
        norm.contains("."), F.rpad(norm, 26, "0")
    ).otherwise(norm)
    return F.when(ok, parse_timestamp(padded, fmts))


def hour_start(ts: Column | str) -> Column:
    """The wall-clock hour a ``timestamp_ntz`` falls in, by exact microsecond arithmetic
    (no session time zone, so daylight-saving changes play no part)."""
    hour = F.lit(MICROS_PER_HOUR)
    return F.timestamp_add("MICROSECOND", F.floor(ntz_micros(ts) / hour) * hour, _epoch_ntz())


def wall_clock(at: dt.datetime) -> Column:
    """A wall-clock instant as a literal that doesn't pass through any machine's time zone."""
    return F.lit(at.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(float(MICROS_PER_HOUR))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")
