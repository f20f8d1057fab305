"""Gap-based sessionization that stays balanced when one user owns much of the log.

A play opens a session when it is the user's first, or when its time in whole
seconds is more than ``gap_seconds`` after the user's previous play. Plays in
the same second never open a session (their gap is 0), so session ids depend
only on whole seconds and ties share an id. Ids run 1, 2, ... per user.

The usual plan - one window per user ordered by time - sorts each user's whole
history in a single task, which fails when one account holds a large share of
the rows. Here the work is split in two levels:

1. Rows are hash-partitioned by ``(user, time bucket)`` (an hour by default) and
   ordered by time inside each bucket. A ``lag`` finds breaks inside the
   bucket, and a running sum numbers the bucket's *fragments*: maximal runs of
   plays with no break between them. A hot user's rows spread over as many
   tasks as it has active buckets.
2. Fragments are aggregated per bucket (start, end, plays) with no further
   shuffle, then stitched per user: a fragment opens a session when the
   previous fragment of the same user ended more than ``gap_seconds`` before it
   started. A user has at most one fragment per session per bucket, so this
   per-user step is bounded by the time span covered, not by the row count.

Daily counts, totals, session summaries and per-row ids all derive from the
fragment table, which is far smaller than the log. Buckets divide a UTC day,
so every fragment lies on one UTC date.

Keys that hold a large share of all rows (``hot_keys``) get finer buckets
(a minute by default), so even an account with a third of the log is split
into small tasks; their fragment count is still bounded by the time span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.functions.times import SECONDS_PER_DAY, utc_date_of_seconds

DEFAULT_GAP_SECONDS = 1200
DEFAULT_BUCKET_SECONDS = 3600
HOT_BUCKET_SECONDS = 60
HOT_KEY_SHARE = 0.001

_BUCKET = "_bucket"
_FRAG = "_frag"


def _check_bucket(bucket_seconds: int) -> None:
    if bucket_seconds <= 0 or SECONDS_PER_DAY % bucket_seconds:
        raise ValueError("bucket widths must divide a day (86400 s)")


def hot_keys(keys: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of all non-null keys' rows.

    At most ``1 / share`` keys can qualify, so the result has a proven size
    bound and may be broadcast. Pass a projection of the raw table's key
    column: the count is a combinable aggregate over one narrow column.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    present = keys.select(key).where(F.col(key).isNotNull())
    counts = present.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = present.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") >= F.lit(share) * total).select(key)


def with_buckets(
    plays: DataFrame,
    key: str,
    seconds: str = "sec",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    hot: DataFrame | None = None,
    hot_bucket_seconds: int = HOT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``_bucket``: the first second of the row's time bucket (finer for ``hot`` keys).

    ``hot`` must be small (as returned by ``hot_keys``); it is broadcast, so the
    rows are tagged without a shuffle.
    """
    _check_bucket(bucket_seconds)
    _check_bucket(hot_bucket_seconds)
    width = F.lit(bucket_seconds)
    if hot is not None:
        tags = hot.select(key).distinct().withColumn("_hot", F.lit(True))
        plays = plays.join(F.broadcast(tags), key, "left")
        width = F.when(F.col("_hot"), F.lit(hot_bucket_seconds)).otherwise(width)
    sec = F.col(seconds)
    return plays.withColumn(_BUCKET, sec - F.pmod(sec, width)).drop("_hot")


def mark_fragments(
    plays: DataFrame,
    key: str,
    seconds: str = "sec",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add ``_bucket`` and ``_frag`` (0-based fragment number inside the bucket) to every row.

    Rows with a null key or null seconds must already be removed.
    """
    sec = F.col(seconds)
    # The explicit not-null filter matches what a later join on (key, _bucket)
    # would infer, so every consumer of the marked rows shares one exchange.
    bucketed = with_buckets(plays, key, seconds, bucket_seconds, hot).where(
        F.col(key).isNotNull() & F.col(_BUCKET).isNotNull()
    )
    in_bucket = Window.partitionBy(key, _BUCKET).orderBy(seconds)
    prev = F.lag(sec).over(in_bucket)
    breaks = F.when(prev.isNotNull() & (sec - prev > F.lit(gap_seconds)), 1).otherwise(0)
    # RANGE frame: plays in the same second get the same fragment number.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return bucketed.withColumn("_break", breaks).withColumn(_FRAG, F.sum("_break").over(running)).drop("_break")


def fragments(
    marked: DataFrame,
    key: str,
    seconds: str = "sec",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    time: str | None = None,
) -> DataFrame:
    """Aggregate marked rows into fragments and give each its session id.

    Returns one row per ``(key, _bucket, _frag)`` with ``start_sec``, ``end_sec``,
    ``plays``, ``date`` (the fragment's UTC day) and ``session_id``; with
    ``time`` also ``start_time`` and ``end_time`` (earliest and latest value of
    that column).
    """
    aggs: list[Column] = [
        F.min(seconds).alias("start_sec"),
        F.max(seconds).alias("end_sec"),
        F.count(F.lit(1)).alias("plays"),
    ]
    if time is not None:
        aggs += [F.min(time).alias("start_time"), F.max(time).alias("end_time")]
    # Same grouping keys as the window partitioning: no new shuffle.
    frags = marked.groupBy(key, _BUCKET, _FRAG).agg(*aggs)
    per_user = Window.partitionBy(key).orderBy(_BUCKET, _FRAG)
    prev_end = F.lag("end_sec").over(per_user)
    opens = F.when(prev_end.isNull() | (F.col("start_sec") - prev_end > F.lit(gap_seconds)), 1).otherwise(0)
    return (
        frags.withColumn("_opens", opens)
        .withColumn(
            "session_id",
            F.sum("_opens").over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"),
        )
        .withColumn("date", utc_date_of_seconds(_BUCKET))
        .drop("_opens")
    )


def session_fragments(
    plays: DataFrame,
    key: str,
    seconds: str = "sec",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    time: str | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Fragments with session ids straight from clean plays (``mark_fragments`` + ``fragments``)."""
    marked = mark_fragments(plays, key, seconds, gap_seconds, bucket_seconds, hot)
    return fragments(marked, key, seconds, gap_seconds, time)


def assign_session_ids(
    plays: DataFrame,
    key: str,
    seconds: str = "sec",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    hot: DataFrame | None = None,
    time: str | None = None,
) -> DataFrame:
    """Every input row with its ``session_id`` (a ``bigint``); no row is dropped or added.

    Fragment 0 of a bucket carries the bucket's base id; later fragments in the
    bucket always open new sessions, so a row's id is base + fragment number.
    The join is on ``(key, _bucket)``, the partitioning the window already
    produced, so the row side is not shuffled again.

    When the rows carry a ``time`` column, the fragment side keeps it too (the
    join also checks that a row is not earlier than its bucket's first play,
    which always holds). Both sides then read the same columns, and Spark
    shuffles the rows once and reuses that exchange for both sides.
    """
    marked = mark_fragments(plays, key, seconds, gap_seconds, bucket_seconds, hot)
    frags = fragments(marked, key, seconds, gap_seconds, time)
    base_cols = [key, _BUCKET, F.col("session_id").alias("_base")]
    condition = [key, _BUCKET]
    if time is not None:
        base_cols.append(F.col("start_time").alias("_first_time"))
    base = frags.where(F.col(_FRAG) == 0).select(*base_cols)
    joined = marked.join(base, condition, "inner")
    if time is not None:
        joined = joined.where(F.col(time) >= F.col("_first_time")).drop("_first_time")
    return joined.withColumn("session_id", (F.col("_base") + F.col(_FRAG)).cast("long")).drop(
        _BUCKET, _FRAG, "_base"
    )


def sessions(frags: DataFrame, key: str) -> DataFrame:
    """One row per session: start/end seconds, plays, first/last date, active days.

    Includes ``session_start``/``session_end`` when the fragments carry times.
    """
    aggs: list[Column] = [
        F.min("start_sec").alias("start_sec"),
        F.max("end_sec").alias("end_sec"),
        F.sum("plays").cast("long").alias("play_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days_active"),
    ]
    if "start_time" in frags.columns:
        aggs += [F.min("start_time").alias("session_start"), F.max("end_time").alias("session_end")]
    return frags.groupBy(key, "session_id").agg(*aggs)


def daily_session_counts(frags: DataFrame, key: str, value: str = "number_of_sessions") -> DataFrame:
    """Sessions with a play on each ``(key, date)``.

    Sessions are time intervals numbered in order, so the sessions touching one
    day are a consecutive id range: the count is ``max - min + 1`` and needs no
    distinct aggregation.
    """
    return frags.groupBy(key, "date").agg(
        (F.max("session_id") - F.min("session_id") + 1).cast("long").alias(value),
        F.sum("plays").cast("long").alias("plays"),
        F.max("session_id").alias("last_session_id"),
    )


def session_totals(frags: DataFrame, key: str) -> DataFrame:
    """Total sessions per key: the largest session id."""
    return frags.groupBy(key).agg(F.max("session_id").cast("long").alias("total_sessions"))


def totals_from_daily(daily: DataFrame, key: str) -> DataFrame:
    """Total sessions per key from ``daily_session_counts`` output (its largest session id).

    Jobs that need both daily counts and totals derive both from one daily
    table, so the fragments are computed once.
    """
    return daily.groupBy(key).agg(F.max("last_session_id").cast("long").alias("total_sessions"))


def top_by_rank(totals: DataFrame, value: str, k: int = 1) -> DataFrame:
    """Rows whose rank by ``value`` (descending, ties share a rank) is at most ``k``.

    ``rank`` is 1 plus the number of rows with a larger value. Instead of one
    global window over every row, ranks are computed on the histogram of
    distinct values, which is bounded by the value range, and only the at most
    ``k`` qualifying values are broadcast back.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    hist = totals.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    by_value = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("rank", (F.coalesce(F.sum("_n").over(by_value), F.lit(0)) + 1).cast("int"))
    cut = ranked.where(F.col("rank") <= k).select(value, "rank")
    return totals.join(F.broadcast(cut), value, "inner")


def session_counts_for_gaps(
    plays: DataFrame,
    key: str,
    gaps: Sequence[int],
    seconds: str = "sec",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Total sessions over all keys for several inactivity limits, in one pass.

    Sessions under limit ``g`` = number of keys + number of consecutive play
    pairs (per key, in time order) more than ``g`` seconds apart. Gaps inside a
    bucket come from a ``lag``; gaps across buckets from the bucket summaries.
    """
    sec = F.col(seconds)
    bucketed = with_buckets(plays, key, seconds, bucket_seconds, hot)
    in_bucket = Window.partitionBy(key, _BUCKET).orderBy(seconds)
    with_gap = bucketed.withColumn("_gap", sec - F.lag(sec).over(in_bucket))
    summary = with_gap.groupBy(key, _BUCKET).agg(
        F.min(seconds).alias("_first"),
        F.max(seconds).alias("_last"),
        *[F.count_if(F.col("_gap") > g).alias(f"_in_{i}") for i, g in enumerate(gaps)],
    )
    per_user = Window.partitionBy(key).orderBy(_BUCKET)
    edge = F.col("_first") - F.lag("_last").over(per_user)
    stitched = summary.select(
        *[
            (F.col(f"_in_{i}") + F.when(edge.isNull() | (edge > g), 1).otherwise(0)).alias(f"_n_{i}")
            for i, g in enumerate(gaps)
        ]
    )
    totals = stitched.agg(*[F.sum(f"_n_{i}").cast("long").alias(f"_t_{i}") for i in range(len(gaps))])
    pairs = ", ".join(f"{int(g)}, _t_{i}" for i, g in enumerate(gaps))
    return totals.selectExpr(f"stack({len(gaps)}, {pairs}) AS (gap_seconds, total_sessions)").select(
        F.col("gap_seconds").cast("int"), F.coalesce(F.col("total_sessions"), F.lit(0)).cast("long").alias("total_sessions")
    )
