"""Jobs over stored daily session series (one series per listener).

Raw history is first collapsed - rows without a date dropped, exact repeats
counted once, counts of one date added (null adds 0) - and then filled to a
gap-free series from each series' first to last day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators import series as S
from sessioncast.sources.tables import read_table

KEY = "series_id"
VALUE = "number_of_sessions"
HORIZON = 90


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "session_series")


def dense_history(history: DataFrame, keep_span: bool = False) -> DataFrame:
    """Collapsed and gap-filled series: ``series_id, date, number_of_sessions``.

    Each series' span comes straight from its dated rows (a partial aggregate
    over two columns), so the collapsed values are shuffled once.
    """
    collapsed = S.collapse_history(history, KEY, "date", VALUE)
    spans = S.key_spans(history.where(F.col("date").isNotNull()), KEY, "date")
    return S.densify(collapsed, KEY, "date", VALUE, bounds="per_key", keep_span=keep_span, spans=spans)


def densify_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored series made gap-free over its own span, absent days as 0."""
    return dense_history(_history(spark, tables_dir))


def series_continuity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: duplicate dates, span, row count, shortfall, true missing days and verdict."""
    return S.continuity_report(_history(spark, tables_dir), KEY, "date")


def duplicate_series_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series dates stored in more than one row, with distinct and null count tallies."""
    return S.duplicate_dates(_history(spark, tables_dir), KEY, "date", VALUE)


def series_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, total, mean, spread, maximum, zero days and longest zero run per series."""
    return S.summary_stats(dense_history(_history(spark, tables_dir)), KEY, "date", VALUE)


def series_yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily sessions per series and calendar year."""
    return S.yearly_means(dense_history(_history(spark, tables_dir)), KEY, "date", VALUE)


def forecast_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 90 days after each series' last stored date."""
    calendar = S.future_calendar(_history(spark, tables_dir), KEY, "date", HORIZON)
    return calendar.select(F.col(KEY).alias("item_id"), "step", "timestamp")


def backtest_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series longer than 90 days, with its last 90 days marked ``validation``."""
    dense = dense_history(_history(spark, tables_dir), keep_span=True)
    days = F.datediff("last_date", "first_date") + 1
    from_end = F.datediff("last_date", "date")
    return dense.where(days > HORIZON).select(
        F.col(KEY).alias("item_id"),
        F.col("date").alias("timestamp"),
        F.col(VALUE).cast("double").alias("target"),
        F.when(from_end < HORIZON, F.lit("validation")).otherwise(F.lit("train")).alias("split"),
    )


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily sessions per series and ISO weekday (1 = Monday .. 7 = Sunday) over its gap-free history."""
    dense = dense_history(_history(spark, tables_dir))
    return dense.groupBy(KEY, (F.weekday("date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.col(VALUE).cast("double")).alias("mean")
    )
