"""Daily order counts per order priority, as long series for forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators import series as S
from sessioncast.sources.tables import read_table


def order_priority_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per priority and UTC day on one shared calendar, absent days as 0.0."""
    orders = read_table(spark, tables_dir, "orders").select("o_orderpriority", "o_orderdate")
    kept = orders.where(F.col("o_orderpriority").isNotNull() & F.col("o_orderdate").isNotNull())
    daily = kept.groupBy(
        F.col("o_orderpriority").alias("item_id"), F.col("o_orderdate").cast("date").alias("timestamp")
    ).agg(F.count(F.lit(1)).cast("double").alias("target"))
    return S.densify(daily, "item_id", "timestamp", "target", bounds="global", fill=0.0)
