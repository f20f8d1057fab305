"""The most active listener's gap-free daily series: build, validate, export.

The job keeps every listener tied at the maximum number of sessions, builds
their daily session counts over one calendar (first to last day on which any
kept listener played, idle days as 0), reports duplicate dates and date
continuity without stopping, and writes the series as a tab-separated file
with header ``date, number_of_sessions``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators import series as S
from sessioncast.operators import sessions as SS
from sessioncast.plans.play_sessions import KEY, play_fragments
from sessioncast.sources.exports import write_series_tsv
from sessioncast.sources.plays import events_as_plays
from sessioncast.sources.tables import checkpointed, job_dir, read_table


def top_daily_series(frags: DataFrame, key: str) -> DataFrame:
    """Dense daily session counts of the keys tied at the most sessions, on a shared calendar.

    The kept keys' sparse daily rows are no larger than the dense result, so
    they are checkpointed once; the calendar bounds and the fill then read
    that small table instead of sessionizing the log again.
    """
    daily = SS.daily_session_counts(frags, key)
    kept = SS.top_by_rank(SS.totals_from_daily(daily, key), "total_sessions", 1).select(key)
    kept_daily = checkpointed(daily.join(kept, key, "left_semi").select(key, "date", "number_of_sessions"))
    return S.densify(kept_daily, key, "date", "number_of_sessions", bounds="global")


def export_validation(series: DataFrame) -> DataFrame:
    """Continuity verdict of the exported series, which holds dates only (tied users repeat dates)."""
    report = S.continuity_report(series.select("date"), None, "date")
    return report.select(
        "duplicate_dates", "first_date", "last_date", "row_count", "expected_days", "shortfall", "missing_days", "passed"
    )


def top_user_daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top listener(s) daily series from the play log; validated, then exported as TSV."""
    # The kept listeners' rows are checkpointed inside top_daily_series, so the
    # validation, the export and the caller each rebuild only the cheap gap fill.
    series = top_daily_series(play_fragments(read_table(spark, tables_dir, "plays")), KEY)
    export_validation(series).show(truncate=False)
    out = posixpath.join(job_dir(spark, "top_user_daily_sessions"), "processed_data")
    write_series_tsv(series.select("date", "number_of_sessions"), out, ("date",))
    return series


def top_user_series_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate-date and continuity verdict of the exported top-listener series, printed as well."""
    verdict = checkpointed(export_validation(top_daily_series(play_fragments(read_table(spark, tables_dir, "plays")), KEY)))
    verdict.show(truncate=False)
    return verdict


def events_top_user_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top user(s) daily session counts on the shared event table (wall times read as UTC)."""
    events = read_table(spark, tables_dir, "events")
    hot = SS.hot_keys(events.select("user_id"), "user_id")
    frags = SS.session_fragments(events_as_plays(events), "user_id", "sec", hot=hot)
    return top_daily_series(frags, "user_id").select(
        "user_id", "date", F.col("number_of_sessions").cast("long")
    )
