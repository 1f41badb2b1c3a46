"""Forecasting jobs: fits, forecasts, backtests and alternative forecasters.

Fitted model rows and forecasts are written to the shared folder and read
back, so each model is fitted once however many consumers read it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..forecast import backtest as BT
from ..forecast import scoring as SC
from ..forecast.arima import ArimaConfig, arima_forecast as _arima
from ..forecast.calendar import calendar_forecast as _calendar
from ..forecast.fitting import fit_models, forecast
from ..forecast.global_model import global_forecast as _global
from ..forecast.model import ModelConfig
from ..forecast.tuning import tune_settings
from ..functions import metrics as M
from ..operators import series as S
from ..operators import transactions as TX
from ..operators.evaluation import clip_nonnegative
from ..session import materialize
from .context import Tables

MODEL_COLUMNS = ["t_start", "t_span_seconds", "y_scale", "k", "m", "sigma_obs", "changepoints",
                 "delta", "beta", "feature_names", "status"]
BAND = ["yhat", "yhat_lower", "yhat_upper"]


def _fit_and_forecast(series: DataFrame, keys, cfg: ModelConfig = ModelConfig(), job: str = "forecast"):
    models = materialize(fit_models(series, keys, cfg), f"{job}_models")
    fc = forecast(series, models, keys)
    return models, materialize(fc.select(*keys, "ds", *BAND), job)


def fit_partner_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seasonal trend model row per partner, fitted in parallel and stored."""
    series = Tables(spark, data_dir).partner_series()
    models = materialize(fit_models(series, ["tp_code"]), "partner_models")
    return models.select("tp_code", *MODEL_COLUMNS)


def forecast_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner: fitted values over observed hours and 500 hours ahead, clipped at 0."""
    series = Tables(spark, data_dir).stored_partner_series()
    return _fit_and_forecast(series, ["tp_code"], job="partner_forecast")[1]


def forecast_partners_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner forecast learned from a history in which hours without documents count as zero."""
    series = materialize(S.gap_fill(Tables(spark, data_dir).partner_series()), "partner_dense")
    return _fit_and_forecast(series, ["tp_code"], job="partner_forecast_dense")[1]


def forecast_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same model per sender id: thousands of independent series."""
    counts = materialize(TX.hourly_counts(Tables(spark, data_dir).txn()).withColumnRenamed("orders", "y"), "sender_series")
    return _fit_and_forecast(counts, ["sender"], job="sender_forecast")[1]


def forecast_pair_doc_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same model per (sender, receiver, document type) series."""
    counts = (TX.pair_doc_hourly_counts(Tables(spark, data_dir).txn())
              .where(F.col("receiver").isNotNull() & F.col("doc_code").isNotNull())
              .withColumnRenamed("docs", "y"))
    keys = ["sender", "receiver", "doc_code"]
    return _fit_and_forecast(materialize(counts, "pair_doc_series"), keys, job="pair_doc_forecast")[1]


def tune_forecast_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of nine trend and seasonality settings per partner, and which one is best."""
    return materialize(tune_settings(Tables(spark, data_dir).partner_series()), "forecast_settings")


CAPPED = ModelConfig(growth="logistic", cap_headroom=1000.0, floor=0.0)


def capped_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with a saturating trend between 0 and the partner's maximum plus 1,000.

    Values are kept within [0, cap], each column on its own.
    """
    series = Tables(spark, data_dir).stored_partner_series()
    models, fc = _fit_and_forecast(series, ["tp_code"], CAPPED, job="capped_forecast")
    cap = models.select("tp_code", (F.col("cap") * F.col("y_scale")).alias("_cap"))
    j = fc.join(cap, "tp_code")
    return j.select("tp_code", "ds", *[F.least(F.col(c), F.col("_cap")).alias(c) for c in BAND])


def refit_from_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each partner on its full history, starting from its latest saved fit.

    The saved parameters are used when the fit's feature names and changepoint
    count equal those this fit uses for the series; otherwise (or without a
    saved fit) the fit starts cold.
    """
    t = Tables(spark, data_dir)
    series = t.stored_partner_series()
    return refit(series, SC.latest_models(t.saved_models()), "refit_models").select(
        "tp_code", "warm", "k", "m", "sigma_obs", "changepoints", "delta", "beta", "feature_names", "status")


def warm_starts(series: DataFrame, previous: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Previous parameters usable as starting values: same feature names and the
    changepoint count this fit gives the series."""
    n = series.groupBy("tp_code").agg(F.count(F.lit(1)).alias("_n"))
    h = F.floor(F.lit(cfg.changepoint_range) * F.col("_n"))
    expected = F.greatest(F.least(F.lit(cfg.n_changepoints), h - 1), F.lit(0))
    names = F.array(*[F.lit(x) for x in cfg.feature_names])
    return (previous.join(n, "tp_code")
            .where((F.col("feature_names") == names) & (F.size("changepoints") == expected))
            .select("tp_code", "k", "m", "sigma_obs", "delta", "beta"))


def refit(series: DataFrame, previous: DataFrame, job: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Fit every series, warm-started where ``previous`` has usable parameters; adds ``warm``."""
    warm = warm_starts(series, previous, cfg)
    models = materialize(fit_models(series, ["tp_code"], cfg, warm_start=warm), job)
    flagged = models.join(warm.select("tp_code", F.lit(True).alias("warm")), "tp_code", "left")
    return flagged.withColumn("warm", F.coalesce("warm", F.lit(False)))


def backtest_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin cutoffs per partner (365 days initial, 30 apart, 90-day horizon)."""
    return BT.cutoffs(Tables(spark, data_dir).partner_series())


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of every fold with the size of its training history."""
    series = Tables(spark, data_dir).stored_partner_series()
    return BT.folds(series, BT.cutoffs(series))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit at every cutoff (all folds in parallel) and predict each fold's horizon."""
    series = Tables(spark, data_dir).stored_partner_series()
    return materialize(BT.cross_validate(series), "cross_validate")


def cross_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and interval coverage by horizon day, over all folds."""
    return BT.metrics_by_horizon(cross_validate(spark, data_dir))


def backtest_calendar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy by horizon day of the calendar-average forecaster."""
    series = Tables(spark, data_dir).stored_partner_series()
    pred = BT.calendar_mean_forecast(series, BT.folds(series, BT.cutoffs(series)))
    return BT.metrics_by_horizon(pred, coverage=False)


def calendar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected orders per partner hour from the same weekday, month and hour in its history."""
    series = Tables(spark, data_dir).stored_partner_series()
    frame = S.future_frame(series, periods=500)
    return _calendar(series, frame)


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal autoregressive forecast per partner, 500 hours past its last hour."""
    dense = S.gap_fill(Tables(spark, data_dir).partner_series())
    return _arima(dense).drop("phi")


def global_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lag-and-calendar regression shared by all partners, 500 hours ahead."""
    dense = S.gap_fill(Tables(spark, data_dir).partner_series())
    return _global(dense, ["tp_code"], 500)


def _holdout(series: DataFrame, hours: int) -> DataFrame:
    """Add ``cut``: each series' last ``hours`` calendar hours, or last fifth if shorter, come after it."""
    span = series.groupBy("tp_code").agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    held = F.least(F.lit(hours), F.floor(F.timestamp_diff("HOUR", F.col("_first"), F.col("_last")) / 5)).cast("int")
    return series.join(span.select("tp_code", F.timestamp_add("HOUR", -held, F.col("_last")).alias("cut")), "tp_code")


def select_best_model(spark: SparkSession, data_dir: str, holdout_hours: int = 500) -> DataFrame:
    """Per partner, the method with the lowest RMSE on the observed hours among its last calendar hours.

    Candidates: the seasonal trend model, the seasonal autoregression, the global regression and
    the calendar average, each trained without the held-out hours, of which all cover the same.
    Returns every candidate's score and marks the best.  A partner whose history is too short to
    hold anything out has one row: the calendar average, marked best, without an error.
    """
    series = materialize(_holdout(Tables(spark, data_dir).partner_series(), holdout_hours), "best_model_series")
    test = series.where("ds > cut").select("tp_code", "ds", "y")
    tested = series.join(test.select("tp_code").distinct(), "tp_code", "left_semi")
    train = tested.where("ds <= cut").select("tp_code", "ds", "y")
    # the hours up to the cut are known, if only to be empty, so forecasts begin right after it
    ends = tested.select("tp_code", F.col("cut").alias("ds"), F.lit(0).alias("y")).distinct()
    known = train.unionByName(ends).groupBy("tp_code", "ds").agg(F.sum("y").alias("y"))
    dense = materialize(S.gap_fill(known), "best_model_dense")
    predictions = {
        "seasonal_trend": clip_nonnegative(SC.score(test, fit_models(train, ["tp_code"]), ["tp_code"])),
        "arima": _arima(dense, cfg=replace(ArimaConfig(), horizon=holdout_hours)),
        "global": _global(dense, ["tp_code"], holdout_hours),
        "calendar_average": _calendar(train, test.select("tp_code", "ds"))}
    scores = None
    for name, predicted in predictions.items():
        matched = test.join(predicted.select("tp_code", "ds", "yhat"), ["tp_code", "ds"], "left")
        own = (matched.groupBy("tp_code").agg(M.rmse().alias("rmse"), F.count(F.lit(1)).alias("n_test"),
                                              F.count("yhat").alias("n_scored"))
               .where("n_scored = n_test").select("tp_code", F.lit(name).alias("method"), "rmse", "n_test"))
        scores = own if scores is None else scores.unionByName(own)
    order = Window.partitionBy("tp_code").orderBy(F.col("rmse").asc_nulls_last(), "method")
    scores = materialize(scores.withColumn("best", F.row_number().over(order) == 1), "best_model_scores")
    untested = series.select("tp_code").distinct().join(scores, "tp_code", "left_anti").select(
        "tp_code", F.lit("calendar_average").alias("method"), F.lit(None).cast("double").alias("rmse"),
        F.lit(0).cast("long").alias("n_test"), F.lit(True).alias("best"))
    return scores.unionByName(untested)
