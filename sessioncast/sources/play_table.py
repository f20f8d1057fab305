"""A standing table of plays, stored by day and changed in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.functions.lines import PLAY_FIELDS
from sessioncast.sources.tables import checkpointed

DAY = "day"


def days_of(plays: DataFrame) -> list:
    """The days in ``plays``: one value for each calendar day."""
    return [row[DAY] for row in plays.select(DAY).distinct().collect()]


def write_days(plays: DataFrame, path: str) -> None:
    """Stores plays by ``day``; of the days already there, only those in ``plays`` are replaced."""
    plays.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def replace_plays(repaired: DataFrame, path: str, key: str = "line_id") -> list:
    """Puts ``repaired`` rows in place of the stored ones with the same ``day`` and ``key``; all others stay.

    Returns the days that were rewritten. Files of days without a changed row are not touched, so the
    same repair again writes nothing.
    """
    table = repaired.sparkSession.read.parquet(path)
    repaired = checkpointed(repaired.select(table.columns))
    fields = F.struct(*PLAY_FIELDS)
    both = table.select(DAY, key, fields.alias("old")).join(repaired.select(DAY, key, fields.alias("new")), [DAY, key])
    days = days_of(both.where(~F.col("old").eqNullSafe(F.col("new"))))
    if days:
        touched = F.col(DAY).isin(days)
        kept = table.where(touched).join(repaired.select(DAY, key), [DAY, key], "left_anti")
        write_days(kept.select(table.columns).union(repaired.where(touched)), path)
    return days


def add_plays(new: DataFrame, path: str) -> None:
    """Appends those plays (``day`` and six fields) that the table does not hold yet, each once.

    Only days with new plays are read. Adding the same plays again appends nothing.
    """
    new = checkpointed(new.select(DAY, *PLAY_FIELDS).distinct())
    table = new.sparkSession.read.parquet(path)
    there = table.where(F.col(DAY).isin(days_of(new))).select(*(F.col(name).alias(f"_{name}") for name in (DAY, *PLAY_FIELDS)))
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in (DAY, *PLAY_FIELDS)]
    missing = checkpointed(new.join(there, same, "left_anti"))
    if not missing.isEmpty():
        missing.write.mode("append").partitionBy(DAY).parquet(path)
