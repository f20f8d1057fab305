"""The play log: schema, validity and the split into clean and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from sessioncast.functions.lines import PLAY_FIELDS
from sessioncast.functions.times import epoch_seconds, epoch_seconds_of_ntz, parse_iso_instant, utc_date_of_seconds

# Six nullable strings, bound by position, as a headerless log is read.
PLAY_SCHEMA = StructType([StructField(name, StringType(), True) for name in PLAY_FIELDS])


def with_play_time(plays: DataFrame, time_text: str = "timestamp") -> DataFrame:
    """Add ``ts`` (UTC instant, null when the text is not a valid ISO-8601 time) and ``sec``."""
    return plays.withColumn("ts", parse_iso_instant(time_text)).withColumn("sec", epoch_seconds("ts"))


def valid_plays(plays: DataFrame, user: str = "user_id", time_text: str = "timestamp", keep: tuple[str, ...] = ()) -> DataFrame:
    """Plays with a user and a valid time: ``user, ts, sec`` plus the columns in ``keep``.

    Only the needed columns are selected first, so a Parquet scan reads just them.
    """
    narrowed = plays.select(user, time_text, *keep)
    return (
        with_play_time(narrowed, time_text)
        .where(F.col(user).isNotNull() & F.col("ts").isNotNull())
        .select(user, "ts", "sec", *keep)
    )


def with_play_day(plays: DataFrame) -> DataFrame:
    """Valid plays with the UTC ``day`` on which they were heard."""
    return plays.withColumn("day", utc_date_of_seconds(epoch_seconds(parse_iso_instant("timestamp"))))


def invalid_reason(user: str = "user_id", time_text: str = "timestamp") -> F.Column:
    """Why a play row is not valid: null_user, null_time, bad_time, or null when valid."""
    return (
        F.when(F.col(user).isNull(), F.lit("null_user"))
        .when(F.col(time_text).isNull(), F.lit("null_time"))
        .when(parse_iso_instant(time_text).isNull(), F.lit("bad_time"))
    )


def split_valid_invalid(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with their six fields, invalid rows with the six fields and ``reason``)."""
    tagged = plays.select(*PLAY_FIELDS, invalid_reason().alias("reason"))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    invalid = tagged.where(F.col("reason").isNotNull())
    return valid, invalid


def events_as_plays(events: DataFrame, user: str = "user_id", time: str = "ts") -> DataFrame:
    """Event rows as clean plays: ``user, sec, date``.

    Wall times (``TIMESTAMP_NTZ``) are read as UTC; instants (``TIMESTAMP``)
    are used as they are. Neither depends on the session time zone.
    """
    is_wall_time = isinstance(events.schema[time].dataType, TimestampNTZType)
    sec = epoch_seconds_of_ntz(time) if is_wall_time else epoch_seconds(time)
    return (
        events.select(user, time)
        .where(F.col(user).isNotNull() & F.col(time).isNotNull())
        .select(user, sec.alias("sec"))
        .withColumn("date", utc_date_of_seconds("sec"))
    )
