"""Aggregates for the estimate-style jobs, each with a guaranteed error bound.

* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``) with
  accuracy 10 000: a deterministic rank error of at most 1/10 000 of the count;
* distinct counts use HyperLogLog sketches with 2^14 registers. Small groups
  are kept as lists of hashes, so their counts are exact; the standard error of
  large ones is below 1%.

All of these merge partially on the map side, so a hot key never gathers its
values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str) -> Column:
    """Distinct non-null count from a sketch, 0 for groups without values."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_BITS)), F.lit(0)).cast("long")


def approx_quantiles(df: DataFrame, col: str, levels: Sequence[float]) -> DataFrame:
    """One row per level with the approximate quantile of ``col``."""
    values = F.percentile_approx(col, list(levels), QUANTILE_ACCURACY)
    pairs = F.arrays_zip(F.array(*[F.lit(float(l)) for l in levels]).alias("level"), values.alias("v"))
    return df.agg(pairs.alias("_p")).select(F.explode("_p").alias("_x")).select(
        F.col("_x.level").alias("level"), F.col("_x.v").cast("long").alias(col)
    )


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counting is exact: the per-key count is a combinable aggregate, reduced on
    the map side, and the total is a scalar subquery, so no key's rows are
    gathered anywhere.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("plays"))
    return counts.where(F.col("plays") >= F.lit(share) * total)
