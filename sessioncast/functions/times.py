"""Time parsing that does not depend on the session time zone.

Play times arrive as text. A valid time is ISO-8601: ``yyyy-MM-dd``, then ``T``
or one space, ``HH:mm:ss``, an optional fraction of a second, then ``Z``, an
offset ``+HH:mm``/``-HH:mm`` or nothing (read as UTC). Anything else, including
impossible calendar dates, is invalid and parses to null.

Every function here is a built-in Spark expression, so it stays inside
whole-stage code generation, and none reads the session time zone: days and
hours are computed from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 date, 2 separator, 3 clock time, 4 fraction with its dot, 5 zone.
ISO_INSTANT_PATTERN = r"^(\d{4}-\d{2}-\d{2})([T ])(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

SECONDS_PER_DAY = 86400


def _group(text: Column, index: int) -> Column:
    return F.regexp_extract(text, ISO_INSTANT_PATTERN, index)


def parse_iso_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text to a ``TimestampType`` instant, or null when invalid.

    The accepted shape is checked with one regular expression; text without a
    zone gets ``Z`` so it reads as UTC whatever the session time zone; then
    Spark's own timestamp cast (a hand-written parser, much cheaper than a
    pattern formatter) turns it into an instant. ``try_cast`` gives null for
    impossible dates such as June 31 or hour 24 instead of raising under ANSI
    mode. Fractions beyond microseconds are truncated.
    """
    text = F.col(text) if isinstance(text, str) else text
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def time_text_format(text: Column | str) -> Column:
    """Classify time text: null, utc, utc_fraction, offset, no_zone or invalid.

    Only text that parses to a real instant gets a format class; the rest,
    including empty text and impossible dates, is ``invalid``.
    """
    text = F.col(text) if isinstance(text, str) else text
    zone = _group(text, 5)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(parse_iso_instant(text).isNull(), F.lit("invalid"))
        .when(zone == "", F.lit("no_zone"))
        .when(zone != "Z", F.lit("offset"))
        .when(_group(text, 2) != "T", F.lit("invalid"))
        .when(_group(text, 4) == "", F.lit("utc"))
        .otherwise(F.lit("utc_fraction"))
    )


def epoch_seconds_of_ntz(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a ``TIMESTAMP_NTZ`` wall time read as UTC.

    ``unix_seconds`` does not accept wall times, and casting to an instant would
    apply the session time zone; a difference of wall times does neither.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a ``TimestampType`` instant (fraction dropped)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(ts)


def utc_date_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar day of an epoch-second count."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))
