"""What a listening service reports about its audience: charts, retention and peak load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.functions.times import utc_date_of_seconds

WEEKS_PER_BITMAP = 64


def monday(seconds: str = "sec") -> Column:
    """The Monday of the UTC week of an epoch-second count."""
    return F.trunc(utc_date_of_seconds(seconds), "week").alias("week")


def artist(artist_id: str = "artist_id", artist_name: str = "artist_name") -> Column:
    """The artist's id or, without one, the name in lower case without outer spaces; null if that is empty too."""
    return F.coalesce(artist_id, F.nullif(F.lower(F.trim(artist_name)), F.lit(""))).alias("artist")


def weekly_charts(plays: DataFrame, k: int = 10) -> DataFrame:
    """``week, artist, artist_name, listeners, rank``: the ``k`` artists with the most listeners, ties kept.

    ``plays`` has ``user_id, sec, artist_id, artist_name``. Each listener's plays of an artist in a week
    become one row before the exchange, so neither a busy listener nor a famous artist fills one task. Of
    the ranked table only the first ``k`` ranks of each week leave a task.
    """
    heard = plays.select(monday(), artist(), "user_id", "artist_name").where("artist is not null")
    once = heard.groupBy("week", "artist", "user_id").agg(F.max("artist_name").alias("artist_name"))
    counted = once.groupBy("week", "artist").agg(F.max("artist_name").alias("artist_name"), F.count("*").alias("listeners"))
    rank = F.rank().over(Window.partitionBy("week").orderBy(F.desc("listeners")))
    return counted.withColumn("rank", rank).where(F.col("rank") <= k)


def weekly_retention(plays: DataFrame) -> DataFrame:
    """``cohort_week, weeks_later, cohort_size, active_listeners, retention`` of listeners by their first week.

    ``plays`` has ``user_id, sec``. A listener's active weeks are the bits of one number for every 64 weeks,
    so the log is exchanged once and no pairs of weeks are joined.
    """
    week = F.floor((F.floor(F.col("sec") / 86400) + 3) / 7)  # 0 is the week of Monday, 29 December 1969
    bit = F.expr(f"shiftleft(1L, cast(pmod(week, {WEEKS_PER_BITMAP}) as int))")
    weeks = plays.select("user_id", week.alias("week")).groupBy("user_id", F.floor(F.col("week") / WEEKS_PER_BITMAP).alias("block"))
    active = weeks.agg(F.bit_or(bit).alias("bits"), F.min("week").alias("first"))
    listeners = active.groupBy("user_id").agg(F.min("first").alias("first"), F.collect_list(F.struct("block", "bits")).alias("blocks"))
    spread = listeners.select("first", F.explode("blocks").alias("b")).groupBy("first", "b.block", "b.bits").agg(F.count("*").alias("listeners"))
    each = spread.select("*", F.explode(F.sequence(F.lit(0), F.lit(WEEKS_PER_BITMAP - 1))).alias("at")).where(F.expr("getbit(bits, at) = 1"))
    later = (F.col("block") * WEEKS_PER_BITMAP + F.col("at") - F.col("first")).cast("int")
    counted = each.groupBy("first", later.alias("weeks_later")).agg(F.sum("listeners").alias("active_listeners"))
    cohort = F.first("active_listeners").over(Window.partitionBy("first").orderBy("weeks_later"))  # all are active in week 0
    sized = counted.withColumn("cohort_size", cohort)
    cohort_week = F.date_from_unix_date((F.col("first") * 7 - 3).cast("int"))
    return sized.select(cohort_week.alias("cohort_week"), "weeks_later", "cohort_size", "active_listeners", (F.col("active_listeners") / F.col("cohort_size")).alias("retention"))


def peak_load(sessions: DataFrame) -> DataFrame:
    """``date, peak_listeners, peak_at``: the most sessions open at one instant of each UTC day, and the first such instant.

    ``sessions`` has ``session_start`` and ``session_end``; both instants belong to the session. Sessions are
    cut at midnight, so that days do not depend on each other. Within a day, counts are carried from
    minute to minute first, and instants are only ordered within their minute.
    """
    day = 86_400_000_000
    spans = sessions.select(F.unix_micros("session_start").alias("a"), F.unix_micros("session_end").alias("b"))
    daily = spans.select("a", "b", F.explode(F.sequence(F.floor(F.col("a") / day), F.floor(F.col("b") / day))).alias("day"))
    opens = F.struct(F.greatest("a", F.col("day") * day).alias("at"), F.lit(1).alias("change"))
    closes = F.struct((F.col("b") + 1).alias("at"), F.lit(-1).alias("change"))
    changes = daily.select("day", F.explode(F.array(opens, closes)).alias("c")).where(F.floor(F.col("c.at") / day) == F.col("day"))
    instants = changes.groupBy("day", F.floor(F.col("c.at") / 60_000_000).alias("minute"), F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy("day", "minute").agg(F.sum("change").alias("total")).select("day", "minute", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    now = F.col("before") + F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at"))
    found = instants.join(minutes, ["day", "minute"]).select("day", "at", now.alias("open"))
    peak = found.groupBy("day").agg(F.min(F.struct((-F.col("open")).alias("fewer"), "at")).alias("peak"))
    return peak.select(F.date_from_unix_date(F.col("day").cast("int")).alias("date"), (-F.col("peak.fewer")).alias("peak_listeners"), F.timestamp_micros("peak.at").alias("peak_at"))
