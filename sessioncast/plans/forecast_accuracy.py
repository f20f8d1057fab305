"""Measures stored forecasts against what happened since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators import series as S
from sessioncast.plans.play_sessions import daily_sessions_all_users
from sessioncast.sources.tables import checkpointed, read_table


def _finite(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) != float("inf"))


def accuracy(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """``item_id, days, rmse, share_p30, share_p50, share_p90`` of forecasts for days with known actuals.

    ``actuals`` (user_id, date, number_of_sessions) are known between its first and last date; a listener
    without a row had no session. Repeated forecast rows count once. Cells that are not finite are left
    out of their measure, which is null if none is left.
    """
    known = S.day_bounds(actuals).select(F.struct("first_date", "last_date")).scalar()
    passed = forecasts.where(F.col("timestamp").between(known["first_date"], known["last_date"])).dropDuplicates()
    shown = actuals.select(F.col("user_id").alias("item_id"), F.col("date").alias("timestamp"), F.col("number_of_sessions").cast("double").alias("n"))
    both = passed.join(shown, ["item_id", "timestamp"], "left").withColumn("actual", F.coalesce("n", F.lit(0.0)))
    squared = F.pow(F.col("actual") - F.col("mean"), 2)
    shares = [F.avg(F.when(_finite(f"q{p}"), (F.col("actual") <= F.col(f"q{p}")).cast("double"))).alias(f"share_p{p}") for p in (30, 50, 90)]
    return both.groupBy("item_id").agg(F.count_distinct("timestamp").alias("days"), F.sqrt(F.avg(F.when(_finite("mean"), squared))).alias("rmse"), *shares)


def forecast_accuracy_on_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error and quantile shares of every listener's stored forecast on the days that the play log covers."""
    actuals = checkpointed(daily_sessions_all_users(spark, tables_dir))  # read for its dates and its counts
    return accuracy(read_table(spark, tables_dir, "raw_forecasts"), actuals)
