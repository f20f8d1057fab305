"""Jobs that report on the audience of the play log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessioncast.operators import audience
from sessioncast.operators import sessions as SS
from sessioncast.plans.play_sessions import KEY, play_fragments
from sessioncast.sources.plays import valid_plays
from sessioncast.sources.tables import read_table


def weekly_artist_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artists with the most listeners of each week, ties kept."""
    return audience.weekly_charts(valid_plays(read_table(spark, tables_dir, "plays"), keep=("artist_id", "artist_name")))


def weekly_listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the listeners who first played in a week, how many play again in each later week."""
    return audience.weekly_retention(valid_plays(read_table(spark, tables_dir, "plays")))


def peak_concurrent_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest number of listeners in a session at the same moment of each day, and when that was."""
    return audience.peak_load(SS.sessions(play_fragments(read_table(spark, tables_dir, "plays")), KEY))
