"""Alternative forecasters and backtests on planted series (generated with a fixed seed)."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from ordercast.forecast.arima import ArimaConfig, arima_forecast, choose_model, fit_ar, fit_seasonal, forecast_ar
from ordercast.forecast.calendar import calendar_forecast


def ar1(n=5000, phi=0.7, seed=11):
    rng = np.random.default_rng(seed)
    y = np.zeros(n)
    for i in range(1, n):
        y[i] = 10 + phi * (y[i - 1] - 10) + rng.normal()
    return y


def test_arima_recovers_a_planted_ar1(spark):
    y = ar1()
    coef, sigma, lags = fit_ar(y, [1])
    assert abs(coef[1] - 0.7) < 0.05
    start = datetime(2022, 1, 1)
    df = spark.createDataFrame([("P", start + timedelta(hours=i), float(v)) for i, v in enumerate(y)],
                               "tp_code string, ds timestamp_ntz, y double")
    out = arima_forecast(df, cfg=ArimaConfig(p=1, seasonal_p=0, horizon=48)).collect()
    assert len(out) == 48 and abs(out[0].phi[0] - 0.7) < 0.05
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in out)
    assert out[-1].yhat == pytest.approx(10.0, abs=0.5)          # reverts to the mean


def test_a_series_that_fell_silent_stays_silent():
    cfg = ArimaConfig(horizon=500)
    silent = np.concatenate([ar1(3000), np.zeros(1000)])
    coef, sigma, lags, d_seasonal, phi, fitted = choose_model(silent, cfg)
    yhat, width = forecast_ar(silent, coef, lags, cfg.horizon, sigma, cfg.z)
    assert cfg.spec(d_seasonal, fitted) == "ARIMA(0,0,0)(0,1,0)[168]" and phi == []
    assert (yhat == 0).all() and (width > 0).all()
    # without such a change, or with too little history to judge by, the fitted model stays
    for y in (ar1(4000), ar1(600)):
        assert choose_model(y, cfg)[1:4] == fit_seasonal(y, cfg)[1:4]


def seasonal(spark, n_hours=24 * 7 * 12, seed=5):
    rng = np.random.default_rng(seed)
    h = np.arange(n_hours)
    y = 20 + 8 * np.sin(2 * np.pi * h / 24) + 4 * np.cos(2 * np.pi * h / 168) + rng.normal(0, 2, n_hours)
    start = datetime(2022, 1, 3)
    return spark.createDataFrame([("P", start + timedelta(hours=int(i)), float(max(v, 0))) for i, v in zip(h, y)],
                                 "tp_code string, ds timestamp_ntz, y double")


def test_arima_beats_repeating_last_week(spark):
    df = seasonal(spark).cache()
    last = df.agg(F.max("ds")).first()[0]
    cut = last - timedelta(hours=500)
    train, test = df.where(F.col("ds") <= cut), df.where(F.col("ds") > cut)
    fc = arima_forecast(train, cfg=ArimaConfig(horizon=500)).select("ds", "yhat")
    j = test.join(fc, "ds")
    rmse = j.agg(F.sqrt(F.avg((F.col("y") - F.col("yhat")) ** 2))).first()[0]
    week = train.where(F.col("ds") > cut - timedelta(hours=168)).select(
        F.hour("ds").alias("h"), F.dayofweek("ds").alias("d"), F.col("y").alias("naive"))
    naive = test.join(week, (F.hour(test["ds"]) == week["h"]) & (F.dayofweek(test["ds"]) == week["d"]))
    rmse_naive = naive.agg(F.sqrt(F.avg((F.col("y") - F.col("naive")) ** 2))).first()[0]
    assert rmse <= rmse_naive


def test_calendar_forecast_falls_back_to_the_series_mean(spark):
    df = spark.createDataFrame([("P", datetime(2024, 1, 1, 9), 2.0), ("P", datetime(2024, 1, 8, 9), 4.0),
                                ("P", datetime(2024, 1, 2, 10), 6.0)], "tp_code string, ds timestamp_ntz, y double")
    frame = spark.createDataFrame([("P", datetime(2024, 1, 15, 9)), ("P", datetime(2024, 1, 15, 11))],
                                  "tp_code string, ds timestamp_ntz")
    got = {r.ds.hour: (r.yhat, r.yhat_sd, r.y) for r in calendar_forecast(df, frame).collect()}
    assert got[9] == (3.0, 1.0, None)
    assert got[11][0] == pytest.approx(4.0) and got[11][1] == pytest.approx((8 / 3) ** 0.5)
