"""The published forecast report: three quantiles, rounded up to whole sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report columns and the raw quantile column each one comes from.
REPORT_COLUMNS = (("p_30", "q30"), ("forecast(p_50)", "q50"), ("p_90", "q90"))


def ceil_keep_double(c: Column) -> Column:
    """Round up, staying a double: NaN, infinities and null pass through; -0.0 becomes 0.0."""
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, F.ceil(c).cast("double")).otherwise(c)


def quantile_report(forecasts: DataFrame, key: str = "item_id", time: str = "timestamp") -> DataFrame:
    """``key, timestamp, p_30, forecast(p_50), p_90`` from raw quantile forecasts, rounded up."""
    return forecasts.select(key, time, *[ceil_keep_double(F.col(src)).alias(name) for name, src in REPORT_COLUMNS])
