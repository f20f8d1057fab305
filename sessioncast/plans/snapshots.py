"""Jobs over listed snapshot files of exported daily series."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.sources.snapshots import FILE_KEY, parse_snapshot_rows, snapshot_files, snapshot_lines
from sessioncast.sources.tables import job_dir, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_lines(read_table(spark, tables_dir, "series_files"))


def series_snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot file with its data line count and whether it is its folder's newest."""
    return snapshot_files(_lines(spark, tables_dir)).select(*FILE_KEY, "modified_at", "data_lines", "newest")


def latest_series_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-input rows (item, day, target) from each folder's newest snapshot only."""
    lines = _lines(spark, tables_dir)
    newest = snapshot_files(lines).where("newest").select(*FILE_KEY)
    rows = parse_snapshot_rows(lines.join(newest, list(FILE_KEY), "left_semi"))
    return rows.select(F.col("folder").alias("item_id"), F.col("date").alias("timestamp"), "target")


def merge_snapshots(rows: DataFrame) -> DataFrame:
    """Per folder and date, the value of the latest snapshot holding that date (by time, then name)."""
    latest = F.max(F.struct("modified_at", "file_name", "target")).alias("_pick")
    return rows.groupBy("folder", "date").agg(latest).select(
        F.col("folder").alias("item_id"),
        F.col("date").alias("timestamp"),
        F.col("_pick.target").alias("target"),
        F.col("_pick.file_name").alias("file_name"),
    )


def merge_series_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All snapshots of each folder merged into one series, newest snapshot first; stored by item and day."""
    merged = merge_snapshots(parse_snapshot_rows(_lines(spark, tables_dir)))
    out = posixpath.join(job_dir(spark, "merge_series_snapshots"), "series")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
