"""Approximate jobs over the play log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.functions.times import utc_date_of_seconds
from sessioncast.operators import sessions as SS
from sessioncast.operators import sketches as K
from sessioncast.plans.play_sessions import KEY, play_fragments
from sessioncast.sources.plays import valid_plays
from sessioncast.sources.tables import read_table


def approx_daily_distinct_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listeners per UTC day (within 5% relative)."""
    plays = valid_plays(read_table(spark, tables_dir, "plays"))
    return plays.groupBy(utc_date_of_seconds("sec").alias("date")).agg(K.approx_distinct(KEY).alias("listeners"))


def approx_session_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of plays per session (rank error at most 1%)."""
    sess = SS.sessions(play_fragments(read_table(spark, tables_dir, "plays")), KEY)
    return K.approx_quantiles(sess, "play_count", [0.5, 0.9, 0.99])


def approx_distinct_tracks_per_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null tracks per listener (within 5% relative)."""
    plays = valid_plays(read_table(spark, tables_dir, "plays"), keep=("track_id",))
    return plays.groupBy(KEY).agg(K.approx_distinct("track_id").alias("distinct_tracks"))


def approx_heavy_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners with at least 1% of all valid plays, with their play counts."""
    plays = valid_plays(read_table(spark, tables_dir, "plays"))
    return K.heavy_hitters(plays, KEY, 0.01).select(KEY, F.col("plays").cast("long"))
