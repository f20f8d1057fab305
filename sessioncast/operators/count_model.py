"""Forecasts daily counts as whole numbers, with one Poisson regression learned from all series.

The expected count of a future day depends on the series' level over the last week, month, quarter and
whole history, on the weekday and on how far ahead the day is. To learn this, each series is cut into
stretches of one horizon, and every stretch is forecast from the days before it. Days with similar
expected counts, from all series, then show how actual counts spread around them; the quantiles are
taken from there, so they are possible counts and fit counts that vary more than a Poisson variable.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.operators.forecast import LEVELS, level_column
from sessioncast.sources.tables import checkpointed

SPANS = {"week": 7, "month": 28, "quarter": 90, "history": 1_000_000}  # days of history behind each level
BANDS = 12  # groups of days with similar expected counts
FEATURES = (*SPANS, "ahead", *(f"weekday{d}" for d in range(2, 8)))


def _features(levels: dict[str, Column], step: Column, date: Column, horizon: int) -> list[Column]:
    logs = [F.log(level + 0.1).alias(name) for name, level in levels.items()]
    return [*logs, (step / horizon).alias("ahead"), *[(F.dayofweek(date) == d).cast("double").alias(f"weekday{d}") for d in range(2, 8)]]


def learning_rows(series: DataFrame, horizon: int, window: int) -> DataFrame:
    """Days of the training part with ``y`` and features known at the start of their stretch."""
    ordered = Window.partitionBy("item_id").orderBy("idx")
    levels = {name: F.avg("y").over(ordered.rowsBetween(-days, -1)) for name, days in SPANS.items()}
    left = F.col("n") - window * horizon - F.col("idx")  # 1 on the last training day
    known = series.where(left >= 1).select("item_id", "date", "y", "idx", F.floor((left - 1) / horizon).alias("stretch"), *[level.alias(name) for name, level in levels.items()])
    stretch = Window.partitionBy("item_id", "stretch").orderBy("idx")
    at_start = {name: F.first(name).over(stretch) for name in SPANS}
    rows = known.select("y", F.row_number().over(stretch).alias("step"), "date", F.count("*").over(Window.partitionBy("item_id", "stretch")).alias("days"), *[level.alias(name) for name, level in at_start.items()])
    whole = rows.where((F.col("days") == horizon) & F.col("history").isNotNull())
    return whole.select("y", *_features({name: F.col(name) for name in SPANS}, F.col("step"), F.col("date"), horizon))


def future_rows(series: DataFrame, horizon: int, window: int) -> DataFrame:
    """``item_id``, ``timestamp``, the whole history's ``level`` and the features of the days after the training part."""
    cut = F.col("n") - window * horizon
    state = series.where(F.col("idx") < cut).groupBy("item_id").agg(
        F.max("date").alias("last"), *[F.avg(F.when(F.col("idx") >= cut - days, F.col("y"))).alias(f"_{name}") for name, days in SPANS.items()]
    )
    steps = state.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).withColumn("timestamp", F.date_add("last", F.col("step")))
    return steps.select("item_id", "timestamp", F.col("_history").alias("level"), *_features({name: F.col(f"_{name}") for name in SPANS}, F.col("step"), F.col("timestamp"), horizon))


def expected(rows: DataFrame, model: GeneralizedLinearRegressionModel) -> DataFrame:
    return model.transform(VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(rows))


def forecast_counts(series: DataFrame, horizon: int, window: int = 0, levels: Sequence[float] = LEVELS) -> DataFrame:
    """``item_id, timestamp, mean, q10..q90`` for the days after each series' training part.

    ``series`` is ``indexed_series`` output; the last ``window`` horizons of each series are not looked
    at. Quantiles are whole, not negative and never fall as the level rises. If no series is longer than
    the horizon, nothing can be learned; forecasts are then Poisson counts around each series' mean.
    """
    learned = checkpointed(learning_rows(series, horizon, window))
    ahead = future_rows(series, horizon, window)
    scores = F.array(*[F.lit(NormalDist().inv_cdf(level)) for level in levels])
    if learned.where("y > 0").isEmpty():
        found = ahead.withColumn("mean", F.col("level")).withColumn("values", F.transform(scores, lambda z: F.col("mean") + z * F.sqrt("mean")))
    else:
        regression = GeneralizedLinearRegression(family="poisson", link="log", featuresCol="features", labelCol="y", predictionCol="mean", regParam=1e-3, maxIter=25)
        model = regression.fit(VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(learned))
        fitted = checkpointed(expected(learned, model).select("y", "mean"))
        cuts = sorted(set(fitted.agg(F.percentile_approx("mean", [i / BANDS for i in range(1, BANDS)], 10_000)).first()[0]))
        band = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("mean"))).alias("band")
        spread = fitted.groupBy(band).agg(F.percentile_approx("y", [*levels], 10_000).alias("counts"), F.avg("mean").alias("usual"))
        scaled = F.transform("counts", lambda count: count * F.col("mean") / F.col("usual"))
        found = expected(ahead, model).select("*", band).join(F.broadcast(spread), "band", "left").withColumn("values", scaled)
    quantiles = [F.greatest(F.round(F.col("values")[i]), F.lit(0.0)).alias(level_column(level)) for i, level in enumerate(levels)]
    return found.select("item_id", "timestamp", "mean", *quantiles)
