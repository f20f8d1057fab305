"""Automatic ARIMA per series, with moving-average terms and a weekly season, as one grouped Spark job.

Each series (one group; its length is bounded by its calendar span) is handled by a small NumPy
routine inside ``applyInPandas``:

* a weekly difference is taken where the weekday explains most of what the trend leaves over, and an
  ordinary one where the KPSS statistic rejects a stable level;
* the errors of a long autoregression stand in for the unknown errors, so that every order is one least
  squares fit (Hannan and Rissanen). All orders, with and without a lag or an error of one week, are
  fitted on the same days;
* the orders with the lowest Bayesian information criterion are refined by Gauss-Newton steps on the
  true one-step errors, and the lowest criterion then wins. It finds the true order of a long series,
  where Akaike's criterion adds terms by chance;
* fits that explode, or whose errors cannot be recovered from the data, are rejected.

Series too short for any fit get their mean.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.operators.forecast import LEVELS
from sessioncast.operators.recursive import SEASON, Recursion, forecast_recursive, spread_out

MAX_P, MAX_MIXED_P, MAX_Q = 7, 3, 2
REFINED = 4  # orders
KPSS_CRITICAL_5PCT = 0.463
SEASONAL_STRENGTH = 0.64
EPOCH = dt.date(1970, 1, 1).toordinal()
# Workers need this module's code; ship it with the grouped function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Order:
    """Lags of values and errors in the differenced series, and the differences taken."""

    lags: tuple[int, ...]
    errors: tuple[int, ...]
    d: int
    weekly: int

    def __str__(self) -> str:
        p, q = (sum(lag < SEASON or len(lags) == SEASON for lag in lags) for lags in (self.lags, self.errors))
        return f"ARIMA({p},{self.d},{q})({len(self.lags) - p},{self.weekly},{len(self.errors) - q})[7]"


def kpss_statistic(y: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Newey-West long-run variance."""
    n = len(y)
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(np.floor(4 * (n / 100) ** 0.25))
    lrv = e @ e / n
    for k in range(1, min(lags, n - 1) + 1):
        lrv += 2 * (1 - k / (lags + 1)) * (e[k:] @ e[:-k]) / n
    if lrv <= 0:
        return 0.0
    return float(s @ s / (n * n * lrv))


def seasonal_strength(y: np.ndarray) -> float:
    """Share of the variation around the trend (a centred weekly mean) that the weekday explains, 0 to 1."""
    if len(y) < 4 * SEASON:
        return 0.0
    around = y[3:-3] - np.convolve(y, np.full(SEASON, 1 / SEASON), "valid")
    weekday = np.arange(len(around)) % SEASON
    left = around - (np.bincount(weekday, around) / np.bincount(weekday))[weekday]
    return float(1 - left.var() / around.var()) if around.var() > 1e-12 else 0.0


def lagged(x: np.ndarray, lags: Sequence[int], start: int) -> np.ndarray:
    return np.column_stack([x[start - lag : len(x) - lag] for lag in lags]) if lags else np.zeros((len(x) - start, 0))


def polynomial(lags: Sequence[int], weights: Sequence[float], sign: int) -> np.ndarray:
    """1 plus ``sign`` times each weight at its lag."""
    out = np.zeros(max(lags, default=0) + 1)
    out[0] = 1
    out[list(lags)] += sign * np.asarray(weights)
    return out


def stable(lags: Sequence[int], weights: Sequence[float], sign: int) -> bool:
    """Whether all roots are inside the unit circle, by taking the polynomial down one degree at a time."""
    terms = (polynomial(lags, weights, sign) / 0.9999 ** np.arange(max(lags, default=0) + 1)).tolist()
    while len(terms) > 1:
        last = terms[-1]
        if not abs(last) < 1:
            return False
        terms = [(a - last * b) / (1 - last * last) for a, b in zip(terms[:-1], terms[:0:-1], strict=True)]
    return True


def effects(lags: Sequence[int], weights: Sequence[float], n: int) -> np.ndarray:
    """What one row still does to the rows after it, as ``filtered`` removes it.

    Known effects give as many further ones at once: what reaches past them acts like new rows there.
    """
    terms, reach = list(zip(lags, np.asarray(weights).tolist(), strict=True)), max(lags)
    effect = [1.0]
    for t in range(1, min(n, reach + 1)):
        effect.append(-sum(weight * effect[t - lag] for lag, weight in terms if t >= lag))
    found = np.zeros(n)
    found[: len(effect)] = effect
    known = len(effect)
    while known < n:
        more, before = min(known, n - known), found[known - reach : known].tolist()
        for ahead in range(min(reach, more)):
            entering = -sum(weight * before[ahead - lag] for lag, weight in terms if lag > ahead)
            found[known + ahead : known + more] += entering * found[: more - ahead]
        known += more
    return found


def filtered(columns: np.ndarray, lags: Sequence[int], weights: Sequence[float]) -> np.ndarray:
    """Removes from each row the weighted rows before it, row by row: a convolution with the effect of one row."""
    if not lags:
        return columns
    n = len(columns)
    effect = effects(lags, weights, n)
    size = 1 << (2 * n - 1).bit_length()
    return np.fft.irfft(np.fft.rfft(columns, size, axis=0) * np.fft.rfft(effect, size)[:, None], size, axis=0)[:n]


def refine(x: np.ndarray, order: Order, coef: np.ndarray, start: int) -> tuple[np.ndarray, float]:
    """Gauss-Newton steps on the one-step errors; coefficients and the errors' size."""
    design = np.column_stack([np.ones(len(x) - start), lagged(x, order.lags, start)])
    k = design.shape[1]

    def errors(coef: np.ndarray) -> np.ndarray:
        return filtered((x[start:] - design @ coef[:k])[:, None], order.errors, coef[k:])[:, 0]

    e = errors(coef)
    for _ in range(15 if order.errors else 0):
        before = np.concatenate([np.zeros(max(order.errors)), e])
        slopes = filtered(np.column_stack([design, lagged(before, order.errors, max(order.errors))]), order.errors, coef[k:])
        step, *_ = np.linalg.lstsq(slopes, e, rcond=None)
        for _ in range(8):
            tried = coef + step
            if stable(order.lags, tried[1:k], -1) and stable(order.errors, tried[k:], 1):
                now = errors(tried)
                if now @ now < e @ e:
                    break
            step = step / 2
        else:
            break
        gained = 1 - (now @ now) / (e @ e)
        coef, e = tried, now
        if gained < 1e-7:
            break
    return coef, float(np.sqrt(e @ e / len(e)))


def choose(y: np.ndarray) -> tuple[Order, np.ndarray, float]:
    """Order, coefficients (constant, lags, errors) and error size for one series."""
    weekly = int(seasonal_strength(y) > SEASONAL_STRENGTH)
    x = y[SEASON:] - y[:-SEASON] if weekly else y
    d = int(len(x) > 10 and kpss_statistic(x) > KPSS_CRITICAL_5PCT)
    x = np.diff(x, d)
    long = min(3 * SEASON, len(x) // 10)
    start = min(SEASON, len(x) // 4) + (long if long > SEASON else 0)
    guessed = np.zeros(len(x))
    if long > SEASON:  # else too short to tell errors from values
        design = np.column_stack([np.ones(len(x) - long), lagged(x, range(1, long + 1), long)])
        guessed[long:] = x[long:] - design @ np.linalg.lstsq(design, x[long:], rcond=None)[0]
    n = len(x) - start
    least = 1e-12 * max(float(y.var()), 1e-12)

    def criterion(variance: float, order: Order) -> float:
        return n * np.log(max(variance, least)) + np.log(n) * (len(order.lags) + len(order.errors))

    orders = [Order(tuple(range(1, p + 1)), (), d, weekly) for p in range(MAX_P + 1)]
    if long > SEASON:
        mixed = [(tuple(range(1, p + 1)), tuple(range(1, q + 1))) for p in range(MAX_MIXED_P + 1) for q in range(MAX_Q + 1)]
        extra = [((), ()), ((SEASON,), ()), ((), (SEASON,)), ((SEASON,), (SEASON,))]
        orders += [Order(lags + more_lags, errors + more_errors, d, weekly) for more_lags, more_errors in extra for lags, errors in mixed if errors or more_lags or more_errors]
    found = []
    for order in orders:
        if n - len(order.lags) - len(order.errors) - 3 <= 0 or max(order.lags, default=0) > start:
            continue
        design = np.column_stack([np.ones(n), lagged(x, order.lags, start), lagged(guessed, order.errors, start)])
        coef, *_ = np.linalg.lstsq(design, x[start:], rcond=None)
        k = len(order.lags) + 1
        if stable(order.lags, coef[1:k], -1) and stable(order.errors, coef[k:], 1):
            left = x[start:] - design @ coef
            found.append((criterion(float(left @ left / n), order), len(found), order, coef))
    if not found:
        return Order((), (), 0, 0), np.array([y.mean()]), float(y.std())
    refined = []
    for _, place, order, coef in sorted(found, key=lambda of: (round(of[0], 6), of[1]))[:REFINED]:
        coef, sigma = refine(x, order, coef, start)
        refined.append((round(criterion(sigma**2, order), 6), place, order, coef, sigma))
    return min(refined, key=lambda of: of[:2])[2:]


def fit_series(y: np.ndarray, first_day: int) -> tuple[Order, Recursion, float]:
    """The chosen model in terms of the series itself, after its last day."""
    order, coef, sigma = choose(y)
    k = len(order.lags) + 1
    values = polynomial(order.lags, coef[1:k], -1)
    for lag in [1] * order.d + [SEASON] * order.weekly:
        values = np.convolve(values, polynomial([lag], [1], -1))
    model = Recursion(np.full(SEASON, coef[0]), -values[1:], polynomial(order.errors, coef[k:], 1)[1:])
    return order, model.after(y, first_day), sigma


def fit_arima(series: DataFrame) -> DataFrame:
    """Model rows (``item_id, model, n_obs, trained_through, params, sigma, orders``) of all series.

    ``series`` has ``item_id, date, y`` (gap-free). Only those three columns are shuffled.
    """

    def run(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        first = EPOCH + int(days["day"].iloc[0])
        order, model, sigma = fit_series(days["y"].to_numpy(dtype=float), first)
        return pd.DataFrame([(key[0], "arima", len(days), dt.date.fromordinal(EPOCH + int(days["day"].iloc[-1])), model.to_params(), sigma, str(order))])

    schema = "item_id string, model string, n_obs bigint, trained_through date, params array<double>, sigma double, orders string"
    return spread_out(series.select("item_id", F.unix_date("date").alias("day"), "y")).groupBy("item_id").applyInPandas(run, schema)


def auto_arima_forecast(series: DataFrame, horizon: int, levels: Sequence[float] = LEVELS) -> DataFrame:
    """Per-series automatic ARIMA forecasts: ``item_id, model, timestamp, mean, q10..q90``; ``model`` names the orders."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    models = fit_arima(series)
    return forecast_recursive(models.drop("model").withColumnRenamed("orders", "model"), horizon, levels)
