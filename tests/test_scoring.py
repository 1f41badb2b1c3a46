"""Scoring model rows: a fixed-coefficient model, saved-model averaging and components."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ordercast.forecast import scoring as SC
from ordercast.sources.tables import SAVED_MODELS_SCHEMA


def model_row(model_id=1, tp="P", fitted=datetime(2024, 2, 1), draw=None, k=0.2, m=0.5, sigma=0.05,
              delta=(0.1,), beta=(0.0, 0.2), period=1.0, names=("daily_sin_1", "daily_cos_1")):
    return (model_id, tp, fitted, draw, datetime(2024, 1, 1), 10 * 86400, 100.0, k, m, sigma, [0.5],
            list(delta), list(beta), list(names), [("daily", period, 1)])


EXPECTED = {  # ds: (yhat, half-width)
    datetime(2024, 1, 1, 0): (60.0, 5.1822),
    datetime(2024, 1, 1, 12): (40.8, 5.1822),
    datetime(2024, 1, 11, 0): (90.0, 5.1822),
    datetime(2024, 1, 21, 0): (126.0, 11.4008),
}


def test_fixed_coefficient_model(spark):
    models = spark.createDataFrame([model_row()], SAVED_MODELS_SCHEMA)
    frame = spark.createDataFrame([("P", d) for d in EXPECTED], "tp_code string, ds timestamp_ntz")
    out = {r.ds: r for r in SC.score(frame, models).collect()}
    for ds, (yhat, w) in EXPECTED.items():
        assert out[ds].yhat == pytest.approx(yhat, abs=1e-6)
        assert out[ds].yhat_upper - out[ds].yhat == pytest.approx(w, abs=1e-4)
        assert out[ds].yhat - out[ds].yhat_lower == pytest.approx(w, abs=1e-4)


def test_sums_equal_adding_term_by_term(spark):
    """Waves, slope changes and holidays of one model, of one with a level only, and of one that lacks a period."""
    names = [f"{s}_{f}_{n}" for s in ("daily", "weekly") for n in (1, 2, 3) for f in ("sin", "cos")] + ["holiday_Christmas Day"]
    beta = [0.1 * (-1) ** k / (k + 1) for k in range(len(names))]
    full = list(model_row(beta=beta, names=names))
    full[10:12] = [0.2, 0.4, 0.9], [0.3, -0.2, 0.1]
    full[14] = [("daily", 1.0, 3), ("weekly", 7.0, 3)]
    level = model_row(2, tp="Q", k=0.0, delta=(0.0,), beta=(0.0, 0.0))
    broken = list(model_row(3, tp="R"))
    broken[14] = []
    hours = [datetime(2023, 12, 24, 5) + timedelta(hours=7 * k) for k in range(60)]
    frame = spark.createDataFrame([(tp, ds) for tp in "PQR" for ds in hours], "tp_code string, ds timestamp_ntz")
    found = {(r.tp_code, r.ds): r.yhat for r in SC.score(frame, spark.createDataFrame([full, level, broken], SAVED_MODELS_SCHEMA)).collect()}
    assert len(found) == 180
    for ds in hours:
        days, t = (ds - datetime(1970, 1, 1)) / timedelta(days=1), (ds - datetime(2024, 1, 1)) / timedelta(days=10)
        effect = beta[-1] if (ds.month, ds.day) == (12, 25) else 0.0
        for name, b in zip(names[:-1], beta, strict=False):
            season, wave, n = name.split("_")
            effect += b * getattr(math, wave)(2 * math.pi * int(n) * days / (1 if season == "daily" else 7))
        trend = 0.2 * t + 0.5 + sum(d * max(t - c, 0) for c, d in zip(full[10], full[11], strict=True))
        assert found["P", ds] == pytest.approx(100 * trend * (1 + effect), abs=1e-7)
        assert found["Q", ds] == 50 and found["R", ds] is None


def test_components_add_up_to_yhat(spark):
    models = spark.createDataFrame([model_row()], SAVED_MODELS_SCHEMA)
    yhat = {r.ds: r.yhat for r in SC.score_history_and_horizon(models, periods=24).collect()}
    comps = SC.components_history_and_horizon(models, periods=24).collect()
    assert len(comps) == len(yhat) == 10 * 24 + 1 + 24
    for r in comps:
        assert r.monthly is None and r.weekly is None and r.yearly is None
        assert r.trend + r.daily + r.holidays == pytest.approx(yhat[r.ds], abs=1e-9)


def test_latest_fit_averages_usable_draws(spark):
    rows = [
        model_row(1, fitted=datetime(2024, 1, 1), k=9.0),                      # older fit: ignored
        model_row(2, draw=0, k=0.1, m=0.4, delta=(0.1,), beta=(0.0, 0.2)),
        model_row(3, draw=1, k=0.3, m=0.6, delta=(0.3,), beta=(0.2, 0.4)),
        model_row(3, draw=1, k=0.3, m=0.6, delta=(0.3,), beta=(0.2, 0.4)),     # saved twice
        model_row(4, draw=2, k=5.0, beta=(1.0,)),                              # shape mismatch
        model_row(5, draw=3, k=0.2, m=0.5, sigma=None, delta=(0.2,), beta=(0.1, 0.3)),
    ]
    saved = spark.createDataFrame(rows, SAVED_MODELS_SCHEMA)
    r = SC.latest_models(saved).first()
    assert r.n_draws == 3
    assert r.k == pytest.approx(0.2) and r.m == pytest.approx(0.5)
    assert r.sigma_obs == pytest.approx(0.05)
    assert r.delta == pytest.approx([0.2]) and r.beta == pytest.approx([0.1, 0.3])


def test_fit_with_no_usable_draw_gives_no_rows(spark):
    saved = spark.createDataFrame([model_row(1, fitted=datetime(2024, 1, 1)),
                                   model_row(2, beta=(1.0,))], SAVED_MODELS_SCHEMA)
    assert SC.latest_models(saved).count() == 0


def test_significant_changepoints(spark):
    saved = spark.createDataFrame([model_row(delta=(0.1,)), model_row(2, tp="Q", delta=(0.001,))],
                                  SAVED_MODELS_SCHEMA)
    out = SC.significant_changepoints(saved).collect()
    assert [(r.tp_code, r.ds, r.delta) for r in out] == [("P", datetime(2024, 1, 6), 0.1)]


def test_saturating_trend_stays_below_cap(spark):
    models = spark.createDataFrame([model_row()], SAVED_MODELS_SCHEMA).withColumn(
        "cap", F.lit(1.0)).withColumn("floor", F.lit(0.0))
    out = SC.score_history_and_horizon(models, periods=500).collect()
    assert all(0.0 <= r.yhat <= 100.0 * 1.2 + 1e-9 for r in out)


def test_models_that_fell_behind_are_to_be_refitted(spark):
    start = datetime(2023, 1, 2)
    shared = {"t_start": "timestamp_ntz'2023-01-02'", "t_span_seconds": "36000L", "y_scale": "1d", "k": "0d", "sigma_obs": "0.1d",
              **{name: "cast(array() as array<double>)" for name in ("changepoints", "delta", "beta")},
              "feature_names": "cast(array() as array<string>)",
              "seasons": "cast(array() as array<struct<name:string,period_days:double,fourier_order:int>>)"}
    models = spark.createDataFrame([("good", 4.0), ("behind", -1.0), ("quiet", 1.0), ("late", 1.0)], "tp_code string, m double")
    # hours up to 10 are training, later ones are new
    hours = {"good": {1: 1, 5: 3, 11: 4, 12: 4}, "behind": {1: 2, 10: 4, 11: 4, 12: 2}, "quiet": {3: 1}, "late": {20: 1}, "new": {1: 7}}
    rows = [(code, start + timedelta(hours=h), float(y)) for code, own in hours.items() for h, y in own.items()]
    found = {r["tp_code"]: (r["n_since"], r["rmse_model"], r["rmse_mean"], r["needs_refit"]) for r in SC.models_to_refit(
        spark.createDataFrame(rows, "tp_code string, ds timestamp_ntz, y double"), models.withColumns({k: F.expr(v) for k, v in shared.items()})).collect()}
    assert found == {"good": (2, 0, 2, False), "behind": (2, pytest.approx(10 ** 0.5), 1, True), "quiet": (0, None, None, False),
                     "late": (1, 0, None, True), "new": (1, None, None, True)}
