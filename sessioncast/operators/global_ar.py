"""One autoregressive model shared by all series, fitted with MLlib.

Each series is divided by one plus its training mean, so series of different
size share coefficients. Features for day ``t`` are the seven previous scaled
values and a weekday indicator; the target is the scaled value. The pooled
least-squares fit (a small ridge penalty keeps it stable) runs as one MLlib
``LinearRegression`` over every series' training rows; only the fourteen
coefficients come back to the driver.

Forecasts are recursive: each step's prediction becomes a lag of the next.
The recursion is a SQL ``aggregate`` over ``sequence(1, horizon)`` per series,
so it runs inside the JVM with no Python. Quantiles add the empirical quantiles
of the scaled errors that the same recursion made on the last ``horizon`` days
of the training part, pooled over all series and over thirty steps at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.operators.forecast import LEVELS, level_column

LAGS = 7
RIDGE = 1e-3
STEPS_PER_BAND = 30


def _lag_names() -> list[str]:
    return [f"lag{k}" for k in range(1, LAGS + 1)]


def _weekday_names() -> list[str]:
    return [f"wd{d}" for d in range(1, 8)]


def training_rows(series: DataFrame, windows: Sequence[int], horizon: int) -> DataFrame:
    """Scaled feature rows of each series' training part, per window.

    ``series`` is ``indexed_series`` output. Returns ``item_id, window, idx,
    date, z`` (scaled value), ``scale``, lag and weekday columns; only rows whose
    seven lags lie inside the training part are kept.
    """
    ordered = Window.partitionBy("item_id").orderBy("date")
    with_lags = series.select(
        "item_id", "date", "y", "idx", "n", *[F.lag("y", k).over(ordered).alias(f"_y{k}") for k in range(1, LAGS + 1)]
    )
    wins = F.array(*[F.lit(int(w)) for w in windows])
    rows = (
        with_lags.select("*", F.explode(wins).alias("window"))
        .where(F.col("idx") < F.col("n") - F.col("window") * horizon)
        .withColumn("cut", F.col("n") - F.col("window") * horizon)
    )
    per_window = Window.partitionBy("item_id", "window")
    scale = 1 + F.avg("y").over(per_window)
    scaled = rows.withColumn("scale", scale).withColumn("z", F.col("y") / F.col("scale"))
    for k in range(1, LAGS + 1):
        scaled = scaled.withColumn(f"lag{k}", F.col(f"_y{k}") / F.col("scale"))
    weekday = F.dayofweek("date")
    for d in range(1, 8):
        scaled = scaled.withColumn(f"wd{d}", (weekday == d).cast("double"))
    return scaled.where(F.col("idx") >= LAGS).drop(*[f"_y{k}" for k in range(1, LAGS + 1)])


def fit(rows: DataFrame) -> tuple[list[float], list[float]]:
    """Pooled least squares: (seven lag coefficients, seven weekday effects)."""
    assembled = VectorAssembler(inputCols=_lag_names() + _weekday_names(), outputCol="features").transform(rows)
    model = LinearRegression(
        featuresCol="features", labelCol="z", fitIntercept=False, regParam=RIDGE, elasticNetParam=0.0,
        standardization=False, solver="normal",
    ).fit(assembled)
    coef = [float(c) for c in model.coefficients]
    return coef[:LAGS], coef[LAGS:]


def _one_step(phi: Sequence[float], gamma: Sequence[float]) -> Column:
    lags = sum((F.lit(p) * F.col(f"lag{k}") for k, p in enumerate(phi, start=1)), F.lit(0.0))
    weekday = F.element_at(F.array(*[F.lit(g) for g in gamma]), F.dayofweek("date"))
    return lags + weekday


def step_errors(
    series: DataFrame, phi: Sequence[float], gamma: Sequence[float], horizon: int, window: int = 0, levels: Sequence[float] = LEVELS
) -> DataFrame:
    """Quantiles ``r`` (in level order) of the scaled forecast errors per ``band`` of steps.

    The forecasts start ``horizon`` days before the end of each series' training
    part. Without any series that long there are no rows.
    """
    paths = forecast_paths(series, phi, gamma, horizon, window + 1)
    actual = series.select("item_id", F.col("date").alias("timestamp"), "y")
    error = F.col("y") / F.col("scale") - F.col("z")
    return paths.join(actual, ["item_id", "timestamp"]).groupBy("band").agg(F.percentile_approx(error, list(levels), 10_000).alias("r"))


def forecast_paths(series: DataFrame, phi: Sequence[float], gamma: Sequence[float], horizon: int, window: int = 0) -> DataFrame:
    """Scaled recursive forecasts ``z`` for the ``horizon`` days after each series' training part.

    Series with fewer than seven training days are skipped.
    """
    cut = F.col("n") - F.lit(window * horizon)
    train = series.where(F.col("idx") < cut)
    state = train.groupBy("item_id").agg(
        (1 + F.avg("y")).alias("scale"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("T"),
        *[F.max(F.when(F.col("idx") == cut - LAGS + k, F.col("y"))).alias(f"h{k}") for k in range(LAGS)],
    )
    state = state.where(F.col("T") >= LAGS)
    history = F.array(*[F.col(f"h{k}") / F.col("scale") for k in range(LAGS)])
    gammas = F.array(*[F.lit(g) for g in gamma])

    def step(acc: Column, h: Column) -> Column:
        lag_sum = sum((F.lit(p) * F.element_at(acc, -k) for k, p in enumerate(phi, start=1)), F.lit(0.0))
        wd = F.element_at(gammas, F.dayofweek(F.date_add(F.col("last_date"), h)))
        return F.concat(acc, F.array(lag_sum + wd))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), history, step)
    steps = state.select("item_id", "scale", "last_date", F.posexplode(F.slice(path, LAGS + 1, horizon)).alias("i", "z"))
    return steps.select(
        "item_id", "scale", "z", F.date_add("last_date", F.col("i") + 1).alias("timestamp"), F.floor(F.col("i") / STEPS_PER_BAND).alias("band")
    )


def model_rows(series: DataFrame, phi: Sequence[float], gamma: Sequence[float], horizon: int, window: int = 0) -> DataFrame:
    """The shared model as a storable row per series (see ``sessioncast.operators.recursive``).

    ``sigma`` is the size of the series' own one-step errors. Series with fewer than seven training days
    have no row.
    """
    cut = F.col("n") - F.lit(window * horizon)
    state = series.where(F.col("idx") < cut).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.max("date").alias("trained_through"),
        (1 + F.avg("y")).alias("scale"),
        F.array(*[F.max(F.when(F.col("idx") == cut - LAGS + k, F.col("y"))) for k in range(LAGS)]).alias("latest"),
    )
    error = F.col("z") - _one_step(phi, gamma)
    errors = training_rows(series, [window], horizon).groupBy("item_id").agg((F.sqrt(F.avg(error * error)) * F.max("scale")).alias("sigma"))
    weekdays = F.transform(F.array(*[F.lit(g) for g in gamma]), lambda g: g * F.col("scale"))
    params = F.concat(F.array(F.lit(float(LAGS))), weekdays, F.array(*[F.lit(p) for p in phi]), F.col("latest"))
    return state.where(F.col("n_obs") >= LAGS).join(errors, "item_id", "left").select(
        "item_id", F.lit("global").alias("model"), "n_obs", "trained_through", params.alias("params"), F.coalesce("sigma", F.lit(0.0)).alias("sigma")
    )


def forecast(
    series: DataFrame,
    phi: Sequence[float],
    gamma: Sequence[float],
    errors: DataFrame,
    horizon: int,
    window: int = 0,
    levels: Sequence[float] = LEVELS,
) -> DataFrame:
    """Mean and quantile forecasts for the ``horizon`` days after each series' training part."""
    mean = F.col("z") * F.col("scale")
    paths = forecast_paths(series, phi, gamma, horizon, window).join(errors, "band", "left")
    return paths.select(
        "item_id",
        "timestamp",
        mean.alias("mean"),
        *[(mean + F.coalesce(F.col("r")[j], F.lit(0.0)) * F.col("scale")).alias(level_column(l)) for j, l in enumerate(levels)],
    )
