"""Daily series: collapsing raw history, gap filling, validation and description.

A series is identified by a key column and holds one value per calendar day.
Gap filling builds each key's calendar with ``explode(sequence(first, last))``
and left-joins the observed days onto it, so all series are filled in one
distributed plan rather than one pass per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collapse_history(df: DataFrame, key: str = "series_id", date: str = "date", value: str = "number_of_sessions") -> DataFrame:
    """One row per ``(key, date)``: rows with a null date dropped, exact repeats counted once,
    the remaining values of one date added (a null adds 0)."""
    # Exact repeats share their value, so "repeats once, the rest added, null adds 0"
    # is a sum of the distinct values with null read as 0. Rows are hash-partitioned
    # on (key, date) once; the de-duplication and the sum both reuse that layout.
    return (
        df.select(key, date, value)
        .where(F.col(date).isNotNull())
        .repartition(key, date)
        .groupBy(key, date)
        .agg(F.sum_distinct(F.coalesce(F.col(value), F.lit(0))).cast("long").alias(value))
    )


def key_spans(df: DataFrame, key: str, date: str = "date") -> DataFrame:
    """First and last date of each key."""
    return df.groupBy(key).agg(F.min(date).alias("first_date"), F.max(date).alias("last_date"))


def _calendar_rows(spans: DataFrame, key: str, date: str) -> DataFrame:
    return spans.select(
        key, "first_date", "last_date", F.explode(F.sequence("first_date", "last_date")).alias(date)
    )


def day_bounds(df: DataFrame, date: str = "date") -> DataFrame:
    """One row: ``first_date`` and ``last_date`` of ``df``."""
    return df.agg(F.min(date).alias("first_date"), F.max(date).alias("last_date"))


def densify(
    df: DataFrame,
    key: str,
    date: str = "date",
    value: str = "number_of_sessions",
    bounds: str | DataFrame = "per_key",
    fill: Column | int | float = 0,
    keep_span: bool = False,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Gap-free series: every day of each key's calendar, absent days as ``fill``.

    ``bounds="per_key"`` spans each key's own first to last date.
    ``bounds="global"`` gives every key the calendar of the whole input.
    A one-row DataFrame with ``first_date``/``last_date`` (see ``day_bounds``)
    gives every key that calendar; pass one computed from a cheap source when
    ``df`` itself is expensive, since the bounds are a separate (scalar)
    subquery. ``df`` must hold at most one row per ``(key, date)``. ``spans``
    (``key, first_date, last_date``) may be passed when a cheaper source has them.
    """
    if spans is not None:
        pass
    elif isinstance(bounds, DataFrame) or bounds == "global":
        source = day_bounds(df, date) if isinstance(bounds, str) else bounds
        # One struct-valued scalar subquery, evaluated once for both ends.
        both = source.select(F.struct("first_date", "last_date")).scalar()
        spans = df.select(key).distinct().select(
            key, both["first_date"].alias("first_date"), both["last_date"].alias("last_date")
        )
    elif bounds == "per_key":
        spans = key_spans(df, key, date)
    else:
        raise ValueError("bounds must be 'per_key', 'global' or a one-row DataFrame")
    fill_col = fill if isinstance(fill, Column) else F.lit(fill)
    calendar = _calendar_rows(spans, key, date)
    out = calendar.join(df.select(key, date, value), [key, date], "left").withColumn(
        value, F.coalesce(F.col(value), fill_col.cast(df.schema[value].dataType))
    )
    cols = [key, date, value] + (["first_date", "last_date"] if keep_span else [])
    return out.select(*cols)


def continuity_report(df: DataFrame, key: str | None, date: str = "date") -> DataFrame:
    """Duplicate dates, span, row count, shortfall and true missing days, per key (or overall).

    ``shortfall`` compares the span with the row count, so repeated dates can
    hide a gap (and make it negative); ``missing_days`` counts days of the span
    with no row at all. Nothing is raised: the verdict is a column.
    """
    keys = [key] if key else []
    dated = df.where(F.col(date).isNotNull())
    per_date = dated.groupBy(*keys, date).agg(F.count(F.lit(1)).alias("_rows"))
    report = per_date.groupBy(*keys).agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.sum("_rows").cast("long").alias("row_count"),
        F.count_if(F.col("_rows") > 1).cast("long").alias("duplicate_dates"),
        F.count(F.lit(1)).alias("_distinct_days"),
    )
    expected = (F.datediff("last_date", "first_date") + 1).cast("int")
    return report.select(
        *keys,
        "first_date",
        "last_date",
        "row_count",
        expected.alias("expected_days"),
        (expected - F.col("row_count")).cast("long").alias("shortfall"),
        "duplicate_dates",
        (expected - F.col("_distinct_days")).cast("long").alias("missing_days"),
        ((F.col("duplicate_dates") == 0) & (expected == F.col("_distinct_days"))).alias("passed"),
    )


def duplicate_dates(df: DataFrame, key: str, date: str = "date", value: str = "number_of_sessions") -> DataFrame:
    """Every ``(key, date)`` found in two or more rows, with distinct and null value counts."""
    return (
        df.where(F.col(date).isNotNull())
        .groupBy(key, date)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(value).alias("distinct_values"),
            F.count_if(F.col(value).isNull()).cast("long").alias("null_values"),
        )
        .where(F.col("rows") > 1)
    )


def summary_stats(dense: DataFrame, key: str, date: str = "date", value: str = "number_of_sessions") -> DataFrame:
    """Length, total, mean, sample spread, maximum, zero days and longest zero run per series.

    Zero runs are islands of consecutive zero days: among zero days,
    ``date - row_number`` is constant within a run. The window is per series,
    whose length is bounded by its calendar span.
    """
    zeros = dense.where(F.col(value) == 0)
    ordered = Window.partitionBy(key).orderBy(date)
    islands = zeros.withColumn("_island", F.date_sub(F.col(date), F.row_number().over(ordered)))
    runs = islands.groupBy(key, "_island").agg(F.count(F.lit(1)).alias("_run"))
    longest = runs.groupBy(key).agg(F.max("_run").alias("longest_zero_run"))
    stats = dense.groupBy(key).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(value).cast("long").alias("total"),
        F.avg(F.col(value).cast("double")).alias("mean"),
        F.stddev_samp(F.col(value).cast("double")).alias("stddev"),
        F.max(value).cast("long").alias("max"),
        F.count_if(F.col(value) == 0).cast("long").alias("zero_days"),
    )
    return stats.join(longest, key, "left").select(
        key,
        "days",
        "total",
        "mean",
        "stddev",
        "max",
        "zero_days",
        F.coalesce(F.col("longest_zero_run"), F.lit(0)).cast("long").alias("longest_zero_run"),
    )


def yearly_means(dense: DataFrame, key: str, date: str = "date", value: str = "number_of_sessions") -> DataFrame:
    """Days and mean value per series and calendar year."""
    return dense.groupBy(key, F.year(date).alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.col(value).cast("double")).alias("mean")
    )


def future_calendar(df: DataFrame, key: str, date: str = "date", horizon: int = 90) -> DataFrame:
    """``horizon`` future days per key, starting the day after its last date."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    last = df.where(F.col(date).isNotNull()).groupBy(key).agg(F.max(date).alias("_last"))
    return last.select(
        key, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "_last"
    ).select(key, F.col("step").cast("int"), F.date_add("_last", F.col("step")).alias("timestamp"))
