"""Seasonal autoregressive forecasts per series on the zero-filled hourly grid.

Two candidates are fitted per series by conditional least squares, in their
additive (subset) form, and the one with the smaller in-sample residual
scale is kept (recorded in ``spec``):

* ``ARIMA(p,0,0)(P,0,0)[s]``: ``y_t = c + sum_i phi_i y_{t-i} + sum_j Phi_j y_{t-js} + e_t``;
* ``ARIMA(p,0,0)(P,1,0)[s]``: the same, without constant, on the seasonal
  difference ``w_t = y_t - y_{t-s}``.

Repeating the last season, ``ARIMA(0,0,0)(0,1,0)[s]``, takes their place where it
predicts the last ``horizon`` hours better than they do when fitted on the hours before:
a partner that has fallen silent is then no longer given its old level.

All are written as an autoregression on ``y`` for forecasting.  Forecasts
are recursive; the interval uses the impulse response (psi weights).  Each
series (at most one row per hour of its span) is fitted on the executors,
many series per Python call (``fitting.map_series``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .fitting import map_series
from .scoring import Z_70


@dataclass(frozen=True)
class ArimaConfig:
    p: int = 2
    seasonal_p: int = 1
    season: int = 168
    horizon: int = 500
    z: float = Z_70

    @property
    def lags(self) -> list[int]:
        return list(range(1, self.p + 1)) + [j * self.season for j in range(1, self.seasonal_p + 1)]

    def spec(self, d_seasonal: int, fitted: Sequence[int]) -> str:
        """The orders of a model with the ``fitted`` lags, which a short series has fewer of."""
        p = sum(lag <= self.p for lag in fitted)
        return f"ARIMA({p},0,0)({len(fitted) - p},{d_seasonal},0)[{self.season}]"


def fit_ar(y: np.ndarray, lags: Sequence[int], constant: bool = True) -> tuple[np.ndarray, float, list[int]]:
    """Conditional least squares: ``(coefficients, constant first, sigma, lags used)``.

    Lags longer than the series allows are dropped.  Without ``constant`` the
    first coefficient is 0.
    """
    n = len(y)
    usable = [lag for lag in lags if n - lag >= max(2 * (len(lags) + 1), 10)]
    if not usable:
        level = float(np.mean(y)) if (n and constant) else 0.0
        return np.array([level]), float(np.std(y)) if n else 0.0, []
    m = max(usable)
    cols = ([np.ones(n - m)] if constant else []) + [y[m - lag:n - lag] for lag in usable]
    X = np.column_stack(cols)
    target = y[m:]
    coef, *_ = np.linalg.lstsq(X, target, rcond=None)
    resid = target - X @ coef
    sigma = float(np.sqrt(np.mean(resid ** 2)))
    if not constant:
        coef = np.concatenate([[0.0], coef])
    return coef, sigma, usable


def fit_seasonal(y: np.ndarray, cfg: "ArimaConfig"):
    """Fit both candidates; return ``(coef, sigma, lags, D, phi, fitted)`` of the better one.

    ``coef``/``lags`` describe the model as an autoregression on ``y``;
    ``phi`` are the coefficients of the chosen candidate (no constant) and ``fitted`` its own lags.
    """
    coef0, s0, lags0 = fit_ar(y, cfg.lags)
    best = (coef0, s0, lags0, 0, list(coef0[1:]), lags0)
    s = cfg.season
    if len(y) > s + 10:
        w = y[s:] - y[:-s]
        coef1, s1, lags1 = fit_ar(w, cfg.lags, constant=False)
        if lags1 and s1 < s0:
            # (y_t - y_{t-s}) = sum_l a_l (y_{t-l} - y_{t-l-s})  as lags on y
            poly: dict[int, float] = {s: 1.0}
            for a, lag in zip(coef1[1:], lags1):
                poly[lag] = poly.get(lag, 0.0) + a
                poly[lag + s] = poly.get(lag + s, 0.0) - a
            lags = sorted(poly)
            best = (np.array([0.0] + [poly[lag] for lag in lags]), s1, lags, 1, list(coef1[1:]), lags1)
    return best


def forecast_ar(y: np.ndarray, coef: np.ndarray, lags: Sequence[int], steps: int, sigma: float, z: float):
    """Recursive point forecasts and symmetric interval half-widths."""
    hist = list(y)
    out = []
    for _ in range(steps):
        v = coef[0] + sum(c * hist[-lag] for c, lag in zip(coef[1:], lags))
        hist.append(v)
        out.append(v)
    # psi weights of the AR polynomial: response to a unit shock
    psi = np.zeros(steps)
    psi[0] = 1.0
    for h in range(1, steps):
        psi[h] = sum(c * psi[h - lag] for c, lag in zip(coef[1:], lags) if h - lag >= 0)
    width = z * sigma * np.sqrt(np.cumsum(psi ** 2))
    return np.asarray(out), width


def choose_model(y: np.ndarray, cfg: ArimaConfig):
    """As ``fit_seasonal``, or repeating the last season where that would have served better of late."""
    s, known = cfg.season, y[:-cfg.horizon]
    if len(known) >= s:
        coef, sigma, lags, *_ = fit_seasonal(known, cfg)
        fitted, _ = forecast_ar(known, coef, lags, cfg.horizon, sigma, cfg.z)
        actual = y[-cfg.horizon:]
        if np.sum((actual - np.resize(known[-s:], cfg.horizon)) ** 2) < np.sum((actual - fitted) ** 2):
            return np.array([0.0, 1.0]), float(np.sqrt(np.mean((y[s:] - y[:-s]) ** 2))), [s], 1, [], []
    return fit_seasonal(y, cfg)


def _series_rows(keys, cfg: ArimaConfig):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf["y"].to_numpy(dtype=float)
        coef, sigma, used, d_seasonal, phi, fitted = choose_model(y, cfg)
        yhat, w = forecast_ar(y, coef, used, cfg.horizon, sigma, cfg.z)
        last = pd.Timestamp(pdf["ds"].iloc[-1])
        out = pd.DataFrame({
            "ds": last + pd.to_timedelta(np.arange(1, cfg.horizon + 1), unit="h"),
            "yhat": yhat, "yhat_lower": yhat - w, "yhat_upper": yhat + w,
            "spec": cfg.spec(d_seasonal, fitted)})
        out["phi"] = [list(map(float, phi))] * len(out)
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out
    return fn


def arima_forecast(dense: DataFrame, keys: Sequence[str] = ("tp_code",), cfg: ArimaConfig = ArimaConfig(),
                   tasks: int | None = None) -> DataFrame:
    """Forecast ``cfg.horizon`` hours past each series of a dense (gap-filled) hourly frame.

    Returns ``keys, ds, yhat, yhat_lower, yhat_upper, spec, phi`` (the fitted
    autoregressive coefficients of the chosen candidate, constant excluded).
    """
    keys = list(keys)
    types = {f.name: f.dataType for f in dense.schema.fields}
    schema = T.StructType([T.StructField(k, types[k]) for k in keys] + [
        T.StructField("ds", T.TimestampNTZType()), T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()), T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("spec", T.StringType()), T.StructField("phi", T.ArrayType(T.DoubleType()))])
    rows = dense.select(*keys, "ds", F.col("y").cast("double").alias("y"))
    return map_series(rows, keys, _series_rows(keys, cfg), schema, tasks)
