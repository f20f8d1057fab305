"""A standing table of daily series, stored by month and updated in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.sources.tables import checkpointed


def write_months(rows: DataFrame, table_dir: str) -> None:
    """Store daily rows; of the months already there, only those in ``rows`` are replaced."""
    by_month = rows.withColumn("month", F.trunc("date", "month")).hint("rebalance", "month")
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table_dir)


def upsert_daily_counts(stored: DataFrame, fresh: DataFrame, key: str, value: str) -> DataFrame:
    """All days of both, fresh ones in place of stored ones: a union and one grouped ``max_by`` on the source."""
    both = stored.select(key, "date", value, F.lit(0).alias("_src")).unionByName(fresh.select(key, "date", value, F.lit(1).alias("_src")))
    return both.groupBy(key, "date").agg(F.max_by(value, "_src").cast("long").alias(value))


def merge_daily_counts(fresh: DataFrame, table_dir: str, key: str, value: str) -> None:
    """Merge fresh daily counts into the table: fresh days replace stored ones, all others stay.

    Only months with a new or changed day are rewritten, so merging the same rows again writes nothing.
    ``fresh`` holds at most one row per key and date.
    """
    stored = fresh.sparkSession.read.parquet(table_dir)
    fresh = checkpointed(fresh.select(key, "date", F.col(value).cast("long").alias(value), F.trunc("date", "month").alias("month")))
    old = stored.select(F.col(key).alias("_key"), F.col("date").alias("_date"), F.col(value).alias("_old"), F.lit(True).alias("_stored"))
    same_day = fresh[key].eqNullSafe(old["_key"]) & (fresh["date"] == old["_date"])
    changed = fresh.join(old, same_day, "left").where(F.col("_stored").isNull() | ~F.col(value).eqNullSafe(F.col("_old")))
    months = [row["month"] for row in changed.select("month").distinct().collect()]  # calendar months
    if months:
        touched = F.col("month").isin(months)
        write_months(upsert_daily_counts(stored.where(touched), fresh.where(touched), key, value), table_dir)
