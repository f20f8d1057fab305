"""Exported series snapshot files, listed one row per line.

An export folder holds snapshot files named ``part-...csv``: a tab-separated
header ``date<TAB>number_of_sessions`` and one line per day. Only files whose
name ends in ``.csv`` count. Lines lose one trailing carriage return; line 1
is the header and empty lines are skipped. Columns are bound by the header's
names, not by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.functions.lines import strip_trailing_cr
from sessioncast.functions.numbers import parse_count

FILE_KEY = ("folder", "file_name")


def snapshot_lines(listing: DataFrame) -> DataFrame:
    """Lines of ``.csv`` snapshot files with the CR dropped (empty files keep a null line)."""
    return listing.where(F.col("file_name").endswith(".csv")).select(
        *FILE_KEY, "modified_at", "line_no", strip_trailing_cr("line").alias("text")
    )


def snapshot_files(lines: DataFrame) -> DataFrame:
    """One row per snapshot file: modification time, data lines and whether it is its folder's newest.

    The newest file has the latest ``modified_at``, ties going to the greatest name.
    """
    data = (F.col("line_no") > 1) & F.col("text").isNotNull() & (F.col("text") != "")
    files = lines.groupBy(*FILE_KEY).agg(
        F.max("modified_at").alias("modified_at"), F.count_if(data).cast("long").alias("data_lines")
    )
    per_folder = Window.partitionBy("folder").orderBy(F.col("modified_at").desc(), F.col("file_name").desc())
    return files.withColumn("newest", F.row_number().over(per_folder) == 1)


def parse_snapshot_rows(lines: DataFrame) -> DataFrame:
    """Data rows of snapshot files: ``folder, file_name, modified_at, date, target``.

    The header (line 1) of each file names the columns; its ``date`` and
    ``number_of_sessions`` positions are used for that file's lines.
    """
    header = lines.where(F.col("line_no") == 1).select(
        *FILE_KEY, F.split("text", "\t").alias("_names")
    ).select(
        *FILE_KEY,
        F.array_position("_names", "date").cast("int").alias("_date_pos"),
        F.array_position("_names", "number_of_sessions").cast("int").alias("_count_pos"),
    )
    data = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    joined = data.join(header, list(FILE_KEY), "left")
    parts = F.split("text", "\t")
    date_pos = F.coalesce(F.nullif(F.col("_date_pos"), F.lit(0)), F.lit(1))
    count_pos = F.coalesce(F.nullif(F.col("_count_pos"), F.lit(0)), F.lit(2))
    return joined.select(
        *FILE_KEY,
        "modified_at",
        F.try_to_date(F.try_element_at(parts, date_pos), "yyyy-MM-dd").alias("date"),
        parse_count(F.try_element_at(parts, count_pos)).alias("target"),
    )
