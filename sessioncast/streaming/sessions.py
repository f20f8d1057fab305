"""Incrementally maintained listening sessions over a stream of log lines.

State is kept per listener by ``applyInPandasWithState``: the listener's
sessions as time intervals (first and last whole second, first and last
instant in microseconds, plays). A batch's new plays for a listener are merged
with those intervals in NumPy: sorted by start, a new session begins where the
start is more than the gap after every earlier end. Late plays can bridge two
sessions or fall between them; the result equals sessionizing all plays seen
so far, whatever the batching. State grows with the number of sessions (at
most one per gap of the time span), not with the number of plays.

Each batch emits, per touched listener, only what changed: the sessions from
the first one that differs from the stored state (plus earlier sessions that
share its first day, so that day's count can be recomputed), the listener's
new total, and the first day whose daily count may have changed. Typical new
plays extend the last session, so a heavy listener costs one row per batch,
not its whole history. ``foreachBatch`` stores sessions, daily counts and
totals under ``batch_id=<n>`` folders, overwriting a folder when a batch is
retried, so replays are idempotent. The current view is the latest version of
each row (sessions beyond a listener's latest total are gone).
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sessioncast.functions.times import parse_iso_instant, utc_date_of_seconds
from sessioncast.operators.sessions import DEFAULT_GAP_SECONDS
from sessioncast.sources.play_lines import parse_play_lines

SESSION_SCHEMA = (
    "user_id string, session_id long, start_sec long, end_sec long, start_us long, end_us long, play_count long, "
    "total_sessions long, changed_from_sec long"
)
INTERVAL_SCHEMA = "user_id string, start_sec long, end_sec long, start_us long, end_us long, plays long"
STATE_SCHEMA = (
    "start_sec array<long>, end_sec array<long>, start_us array<long>, end_us array<long>, plays array<long>"
)
TABLES = ("sessions", "daily", "totals")

# The state-update function runs in Python workers. Shipping this module's
# code with the function lets workers run it even where the package is not
# installed (deployments can also pass the package with --py-files).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_sessions(
    start_sec: np.ndarray, end_sec: np.ndarray, start_us: np.ndarray, end_us: np.ndarray, plays: np.ndarray, gap: int
) -> tuple[np.ndarray, ...]:
    """Merge time intervals into sessions; returns the merged five arrays, in time order."""
    order = np.lexsort((end_sec, start_sec))
    s, e, su, eu, p = (a[order] for a in (start_sec, end_sec, start_us, end_us, plays))
    reach = np.maximum.accumulate(e)
    opens = np.ones(len(s), dtype=bool)
    opens[1:] = s[1:] - reach[:-1] > gap
    group = np.cumsum(opens) - 1
    n = int(group[-1]) + 1 if len(group) else 0
    out_s = np.full(n, np.iinfo(np.int64).max, dtype=np.int64)
    out_e = np.full(n, np.iinfo(np.int64).min, dtype=np.int64)
    out_su = np.full(n, np.iinfo(np.int64).max, dtype=np.int64)
    out_eu = np.full(n, np.iinfo(np.int64).min, dtype=np.int64)
    out_p = np.zeros(n, dtype=np.int64)
    np.minimum.at(out_s, group, s)
    np.maximum.at(out_e, group, e)
    np.minimum.at(out_su, group, su)
    np.maximum.at(out_eu, group, eu)
    np.add.at(out_p, group, p)
    return out_s, out_e, out_su, out_eu, out_p


def first_change(old: tuple[np.ndarray, ...] | None, new: tuple[np.ndarray, ...]) -> int:
    """Index of the first session that differs between the stored and the merged lists."""
    if old is None:
        return 0
    n = min(len(old[0]), len(new[0]))
    differs = np.zeros(n, dtype=bool)
    for a, b in zip(old, new):
        differs |= a[:n] != b[:n]
    hits = np.flatnonzero(differs)
    return int(hits[0]) if len(hits) else n


def changed_suffix(old: tuple[np.ndarray, ...] | None, merged: tuple[np.ndarray, ...]) -> tuple[int, int]:
    """(index of the first session to re-emit, first UTC day number whose count may change).

    Sessions before the first changed one that end on its first day are
    re-emitted too, so that day's count can be recomputed from emitted rows.
    """
    s, e = merged[0], merged[1]
    k = min(first_change(old, merged), len(s) - 1)
    first_day = int(s[k] // 86400)
    return int(np.searchsorted(e // 86400, first_day, side="left")), first_day


def _update(gap: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (user,) = key
        new = pd.concat(list(batches))
        parts = [tuple(new[c].to_numpy(dtype=np.int64) for c in ("start_sec", "end_sec", "start_us", "end_us", "plays"))]
        old = None
        if state.exists:
            old = tuple(np.asarray(state.get[i], dtype=np.int64) for i in range(5))
            parts.append(old)
        arrays = [np.concatenate([p[i] for p in parts]) for i in range(5)]
        merged = merge_sessions(*arrays, gap=gap)
        state.update(tuple(a.tolist() for a in merged))
        s, e, su, eu, p = merged
        j, first_day = changed_suffix(old, merged)
        yield pd.DataFrame(
            {
                "user_id": user,
                "session_id": np.arange(j + 1, len(s) + 1, dtype=np.int64),
                "start_sec": s[j:],
                "end_sec": e[j:],
                "start_us": su[j:],
                "end_us": eu[j:],
                "play_count": p[j:],
                "total_sessions": np.int64(len(s)),
                "changed_from_sec": np.int64(first_day * 86400),
            }
        )

    return update


def stream_plays(lines: DataFrame) -> DataFrame:
    """Valid plays of a line stream: ``user_id, sec, us`` (whole seconds and microseconds)."""
    parsed = parse_play_lines(lines)
    ts = parse_iso_instant("timestamp")
    return (
        parsed.select("user_id", ts.alias("ts"))
        .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", F.unix_seconds("ts").alias("sec"), F.unix_micros("ts").alias("us"))
    )


def _partial_intervals(gap: int):
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for user, rows in pdf.groupby("user_id", sort=False):
                sec = rows["sec"].to_numpy(dtype=np.int64)
                us = rows["us"].to_numpy(dtype=np.int64)
                s, e, su, eu, p = merge_sessions(sec, sec, us, us, np.ones(len(sec), dtype=np.int64), gap=gap)
                out.append(pd.DataFrame({"user_id": user, "start_sec": s, "end_sec": e, "start_us": su, "end_us": eu, "plays": p}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return reduce


def session_updates(lines: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per micro-batch, the changed sessions of every listener with new plays.

    Plays are first merged into session intervals inside each input batch
    (a map-side combine, like a partial aggregation): merging is associative,
    so the state update then receives a few intervals per listener instead of
    every play, and a listener with a large share of the stream does not put
    that share of each micro-batch into one task.
    """
    intervals = stream_plays(lines).mapInPandas(_partial_intervals(gap_seconds), INTERVAL_SCHEMA)
    return intervals.groupBy("user_id").applyInPandasWithState(
        _update(gap_seconds), SESSION_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def _write_versions(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds three writes; keep it once instead of re-running the state update.
        batch = batch.persist()
        sessions = batch.withColumn("first_date", utc_date_of_seconds("start_sec")).withColumn(
            "last_date", utc_date_of_seconds("end_sec")
        )
        # A session has a play on every day from its first to its last (gaps are shorter than a day);
        # only days from the first changed day on are recounted.
        days = sessions.select(
            "user_id", "changed_from_sec", F.explode(F.sequence("first_date", "last_date")).alias("date")
        ).where(F.col("date") >= utc_date_of_seconds("changed_from_sec"))
        daily = days.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("number_of_sessions"))
        totals = batch.groupBy("user_id").agg(F.max("total_sessions").alias("total_sessions"))
        tables = (sessions.drop("total_sessions", "changed_from_sec"), daily, totals)
        for name, table in zip(TABLES, tables):
            table.write.mode("overwrite").parquet(posixpath.join(out_dir, name, f"batch_id={batch_id}"))
        batch.unpersist()

    return write


def start_sessions(lines: DataFrame, out_dir: str, checkpoint_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS,
                   available_now: bool = True) -> StreamingQuery:
    """Start maintaining session, daily-count and total tables from a line stream."""
    writer = (
        session_updates(lines, gap_seconds)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_versions(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def current_view(spark: SparkSession, out_dir: str, table: str, keys: tuple[str, ...]) -> DataFrame:
    """Latest version of every row of ``table``, identified by ``keys``."""
    versions = spark.read.parquet(posixpath.join(out_dir, table))
    latest = versions.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return versions.join(latest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current session total per listener."""
    return current_view(spark, out_dir, "totals", ("user_id",)).select(
        "user_id", F.col("total_sessions").cast("long")
    )


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current sessions: ``user_id, session_id, session_start, session_end, play_count``.

    Ids beyond a listener's current total belong to sessions merged away later.
    """
    sessions = current_view(spark, out_dir, "sessions", ("user_id", "session_id"))
    live = sessions.join(current_totals(spark, out_dir), "user_id", "inner").where(
        F.col("session_id") <= F.col("total_sessions")
    )
    return live.select(
        "user_id",
        "session_id",
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        "play_count",
    )


def current_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily session counts per listener."""
    return current_view(spark, out_dir, "daily", ("user_id", "date")).select(
        "user_id", "date", F.col("number_of_sessions").cast("long")
    )


def current_top_listeners(spark: SparkSession, out_dir: str) -> DataFrame:
    """Listeners whose current session total is the maximum, ties kept."""
    totals = current_totals(spark, out_dir)
    top = totals.select(F.max("total_sessions")).scalar()
    return totals.where(F.col("total_sessions") == top)


