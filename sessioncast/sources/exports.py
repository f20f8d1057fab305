"""Writers for exported series and reports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_series_tsv(series: DataFrame, path: str, order_by: tuple[str, ...] = ("date",)) -> None:
    """Write a daily series as tab-separated text with a header, replacing earlier output.

    Rows are range-partitioned on ``order_by`` so the part files, read in name
    order, hold the rows in order, without funnelling them through one task.
    """
    (
        series.orderBy(*order_by)
        .write.mode("overwrite")
        .option("sep", "\t")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Exported daily series: tab-separated with a header, bound by name.
SERIES_TSV_SCHEMA = "date date, number_of_sessions bigint"


def read_series_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported daily series back with its declared schema."""
    return spark.read.csv(path, schema=SERIES_TSV_SCHEMA, sep="\t", header=True, enforceSchema=False)


def _literal(path: str) -> str:
    """``path`` with the characters escaped that Spark would read as a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def read_newest_series(spark: SparkSession, folder: str) -> DataFrame:
    """The series in the most recently modified ``*.csv`` file of an export folder; other files are not read.

    Spark lists the folder: only paths and times are looked at. Of files with the same time the one with
    the greatest name counts. A folder without such a file raises FileNotFoundError.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(_literal(folder))
    newest = files.agg(F.max_by("path", F.struct("modificationTime", "path"))).first()[0]
    if newest is None:
        raise FileNotFoundError(f"No CSV file in {folder}")
    return read_series_tsv(spark, _literal(newest))
