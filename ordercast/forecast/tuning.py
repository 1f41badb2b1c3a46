"""Search for the settings that forecast each series' held-out hours best."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.holidays import with_holidays
from ..operators.series import time_split
from .fitting import map_series
from .model import ModelConfig, design, fit_series, predict_series

CHANGEPOINT_SCALES = (0.001, 0.01, 0.1)
SEASONALITY_SCALES = (0.03, 0.3, 3.0)
#: Errors this close, relative to the smallest, count as equal.
TIE = 1e-9


def best_setting(errors: dict[tuple[float, float], float], usual: tuple[float, float]) -> tuple[float, float]:
    """The pair with the smallest error; among ties the usual one, else the smallest scales."""
    least = min(errors.values())
    tied = [pair for pair, error in errors.items() if error <= least * (1 + TIE)]
    return usual if usual in tied else min(tied)


def _search(keys: Sequence[str], configs: dict[tuple[float, float], ModelConfig], usual: tuple[float, float]):
    def search(rows: pd.DataFrame) -> list[dict]:
        test = rows["is_test"].to_numpy(bool)
        if test.all():
            return []
        ds, y = rows["ds"].to_numpy("datetime64[ns]").astype(np.int64), rows["y"].to_numpy(float)
        # the features do not depend on the prior scales: one matrix serves all settings
        features = design(ds, list(rows["holidays"]), configs[usual])
        errors = {}
        for pair, cfg in configs.items():
            fitted = fit_series(ds[~test], y[~test], None, cfg, features=features[~test])
            found = np.maximum(predict_series(fitted, ds[test], features[test]), 0.0)
            errors[pair] = float(np.sqrt(np.mean((y[test] - found) ** 2)))
        best = best_setting(errors, usual)
        own = {key: rows[key].iloc[0] for key in keys}
        return [{**own, "changepoint_scale": pair[0], "seasonality_scale": pair[1], "n_test": int(test.sum()), "rmse": error,
                 "is_best": pair == best} for pair, error in errors.items()]

    return search


def tune_settings(series: DataFrame, keys: Sequence[str] = ("tp_code",), changepoint_scales: Sequence[float] = CHANGEPOINT_SCALES,
                  seasonality_scales: Sequence[float] = SEASONALITY_SCALES, cfg: ModelConfig = ModelConfig(),
                  test_size: float = 0.2) -> DataFrame:
    """Held-out error of every pair of prior scales, per series of ``series`` (``keys..., ds, y``).

    Each series is fitted on its earlier hours and scored on the last ``test_size`` of them, with
    negative forecasts set to 0.  Series are searched in parallel; all pairs of one share its
    design matrix.  Returns ``keys..., changepoint_scale, seasonality_scale, n_test, rmse,
    is_best``; one pair per series is best.  A series with a single hour has no rows.
    """
    keys = list(keys)
    usual = (cfg.changepoint_prior_scale, cfg.seasonality_prior_scale)
    configs = {pair: replace(cfg, changepoint_prior_scale=pair[0], seasonality_prior_scale=pair[1])
               for pair in product(changepoint_scales, seasonality_scales)}
    configs.setdefault(usual, cfg)
    rows = time_split(series.select(*keys, "ds", F.col("y").cast("double").alias("y")), keys, test_size=test_size)
    rows = with_holidays(rows.select(*keys, "ds", "y", (F.col("split") == "test").alias("is_test")), "ds", out="holidays")
    schema = T.StructType([series.schema[key] for key in keys] + [
        T.StructField("changepoint_scale", T.DoubleType()), T.StructField("seasonality_scale", T.DoubleType()),
        T.StructField("n_test", T.LongType()), T.StructField("rmse", T.DoubleType()), T.StructField("is_best", T.BooleanType())])
    return map_series(rows, keys, _search(keys, configs, usual), schema)
