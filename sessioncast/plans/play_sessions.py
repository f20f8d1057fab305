"""Jobs over the play log's listening sessions.

All of them start from the same plan: valid plays (non-null user, valid
ISO-8601 time) cut into sessions at gaps of more than 20 minutes, summarised
as session fragments (see ``sessioncast.operators.sessions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.functions.times import utc_date_of_seconds
from sessioncast.operators import series as S
from sessioncast.operators import sessions as SS
from sessioncast.sources.plays import valid_plays
from sessioncast.sources.tables import checkpointed, read_table

KEY = "user_id"


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plays")


def listener_hot_keys(plays: DataFrame) -> DataFrame:
    """Listeners with at least 0.1% of the log's rows (at most 1000), from the user column alone."""
    return SS.hot_keys(plays.select(KEY), KEY)


def play_fragments(plays: DataFrame, gap_seconds: int = SS.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Session fragments of the valid plays, with first and last play instants."""
    return SS.session_fragments(
        valid_plays(plays), KEY, "sec", gap_seconds=gap_seconds, time="ts", hot=listener_hot_keys(plays)
    )


def sessionize_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid play with its UTC instant, UTC date and per-user session id."""
    raw = _plays(spark, tables_dir)
    plays = valid_plays(raw)
    return SS.assign_session_ids(plays, KEY, "sec", hot=listener_hot_keys(raw), time="ts").select(
        KEY, "ts", utc_date_of_seconds("sec").alias("date"), "session_id"
    )


def session_totals_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of sessions of each listener over the whole log."""
    return SS.session_totals(play_fragments(_plays(spark, tables_dir)), KEY)


def top_users_with_ties(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` listeners with the most sessions, everyone tied at the cut included."""
    totals = SS.session_totals(play_fragments(_plays(spark, tables_dir)), KEY)
    return SS.top_by_rank(totals, "total_sessions", k).select(KEY, "total_sessions", "rank")


def daily_sessions_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener and active day, the sessions with a play that day."""
    daily = SS.daily_session_counts(play_fragments(_plays(spark, tables_dir)), KEY)
    return daily.select(KEY, "date", "number_of_sessions")


def _checkpointed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily session counts of all listeners, materialised in the checkpoint folder.

    Gap filling reads the daily table three times (keys, calendar ends, values);
    the table is far smaller than the log, so writing it once is cheaper than
    scanning and sessionizing the log again for each read.
    """
    daily = SS.daily_session_counts(play_fragments(_plays(spark, tables_dir)), KEY)
    return checkpointed(daily.select(KEY, "date", "number_of_sessions"))


def dense_daily_sessions_shared_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sessions of every listener over the log's whole calendar, idle days as 0."""
    daily = _checkpointed_daily(spark, tables_dir)
    return S.densify(daily, KEY, "date", "number_of_sessions", bounds="global")


def dense_daily_sessions_per_user_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sessions of every listener from their own first to last active day, idle days as 0."""
    daily = _checkpointed_daily(spark, tables_dir)
    return S.densify(daily, KEY, "date", "number_of_sessions", bounds="per_key")


def daily_active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: listeners with a play, plays and sessions active."""
    daily = SS.daily_session_counts(play_fragments(_plays(spark, tables_dir)), KEY)
    return daily.groupBy("date").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.sum("plays").cast("long").alias("plays"),
        F.sum("number_of_sessions").cast("long").alias("sessions_active"),
    )


def listener_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per listener: first and last play, plays, sessions and active days."""
    frags = play_fragments(_plays(spark, tables_dir))
    per_day = frags.groupBy(KEY, "date").agg(
        F.min("start_time").alias("_first"),
        F.max("end_time").alias("_last"),
        F.sum("plays").alias("_plays"),
        F.max("session_id").alias("_sessions"),
    )
    return per_day.groupBy(KEY).agg(
        F.min("_first").alias("first_play"),
        F.max("_last").alias("last_play"),
        F.sum("_plays").cast("long").alias("plays"),
        F.max("_sessions").cast("long").alias("sessions"),
        F.count(F.lit(1)).alias("active_days"),
    )


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session: start, end, plays and length in whole seconds."""
    sess = SS.sessions(play_fragments(_plays(spark, tables_dir)), KEY)
    return sess.select(
        KEY,
        "session_id",
        "session_start",
        "session_end",
        "play_count",
        (F.col("end_sec") - F.col("start_sec")).cast("long").alias("duration_seconds"),
    )


def sessions_crossing_midnight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with plays on two or more UTC days."""
    sess = SS.sessions(play_fragments(_plays(spark, tables_dir)), KEY)
    return sess.where(F.col("days_active") > 1).select(
        KEY, "session_id", "first_date", "last_date", F.col("days_active").cast("int")
    )


def session_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions have each number of plays."""
    sess = SS.sessions(play_fragments(_plays(spark, tables_dir)), KEY)
    return sess.groupBy("play_count").agg(F.count(F.lit(1)).alias("sessions"))


def session_gap_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sessions in the log under inactivity limits of 5, 10, 20, 30 and 60 minutes."""
    raw = _plays(spark, tables_dir)
    return SS.session_counts_for_gaps(valid_plays(raw), KEY, [300, 600, 1200, 1800, 3600], hot=listener_hot_keys(raw))


def hourly_session_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions by the UTC hour of day of their first play."""
    sess = SS.sessions(play_fragments(_plays(spark, tables_dir)), KEY)
    hour = F.floor(F.pmod(F.col("start_sec"), F.lit(86400)) / 3600).cast("int")
    return sess.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("sessions"))
