"""Scoring model rows against a frame of (series, ds) rows.

A model row carries ``t_start, t_span_seconds, y_scale, k, m, sigma_obs``,
the arrays ``changepoints, delta, beta, feature_names`` and ``seasons``.
Feature names are ``<season>_<sin|cos>_<n>`` or ``holiday_<name>``; the
season's period comes from ``seasons``.  Each model is first compiled into
arrays of waves (period, harmonic, sin or cos, coefficient) and of holiday
effects.  The waves and slope changes, over 100 for each hour of a full model,
are summed in Arrow batches, the rest are Spark expressions; rows of models
that have neither never reach a Python worker.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.holidays import with_holidays
from ..functions.timecols import add_hours, epoch_days, hour_sequence, seconds_between

# Two-sided normal quantile for a 70% interval: Phi^-1(0.85).
Z_70 = 1.036433

SEASON_NAMES = ("daily", "monthly", "weekly", "yearly")

_NAME_RE = r"^(.*)_(sin|cos)_([0-9]+)$"


def compile_features(models: DataFrame) -> DataFrame:
    """Add ``_feat``: one struct per feature with everything needed to evaluate it.

    It is NULL for a model whose coefficients are all 0, as most small series have.
    """
    def spec(name, b):
        is_hol = name.startswith("holiday_")
        season = F.regexp_extract(name, _NAME_RE, 1)
        period = F.get(F.filter("seasons", lambda s: s["name"] == season), 0)["period_days"]
        return F.struct(
            F.when(is_hol, F.lit(None)).otherwise(season).alias("season"),
            F.when(is_hol, F.lit(None)).otherwise(period).alias("period"),
            F.when(is_hol, F.lit(None)).otherwise(
                F.regexp_extract(name, _NAME_RE, 3).cast("double")).alias("n"),
            (F.regexp_extract(name, _NAME_RE, 2) == "sin").alias("is_sin"),
            F.when(is_hol, F.substring(name, 9, 10_000)).alias("holiday"),
            b.alias("beta"))
    return models.withColumn("_feat", F.when(_any("beta"), F.zip_with("feature_names", "beta", spec)))


def _any(numbers: str) -> Column:
    """Whether an array column has a number other than 0."""
    return F.coalesce(F.exists(numbers, lambda x: x != 0), F.lit(False))


def _waves(season: str | None = None) -> Column:
    """The sines and cosines among the compiled features, of one season or of all."""
    def wanted(f):
        return f["holiday"].isNull() if season is None else f["season"] == F.lit(season)

    return F.transform(F.filter("_feat", wanted),
                       lambda f: F.struct(f["period"].alias("period"), f["n"].alias("n"),
                                          f["is_sin"].alias("is_sin"), f["beta"].alias("beta")))


@F.arrow_udf(T.DoubleType())
def wave_sum(days: pa.Array, waves: pa.Array) -> pa.Array:
    """Sum of each row's ``waves`` at its time in epoch days; NULL if a wave lacks its period or coefficient."""
    sizes = waves.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    terms = waves.flatten()
    period, n, is_sin, beta = (terms.field(k).to_numpy(zero_copy_only=False) for k in range(4))
    row = np.repeat(np.arange(len(days)), sizes)
    angle = 2.0 * math.pi * n * days.to_numpy(zero_copy_only=False)[row] / period
    is_sin = is_sin.astype(bool)
    value = np.sin(angle, where=is_sin, out=np.empty(len(angle)))
    np.cos(angle, where=~is_sin, out=value)
    return pa.array(np.bincount(row, beta * value, len(days)), from_pandas=True)


@F.arrow_udf(T.DoubleType())
def bend_sum(t: pa.Array, changepoints: pa.Array, delta: pa.Array) -> pa.Array:
    """What the slope changes before each row's scaled time ``t`` have added to its trend by then."""
    sizes = delta.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(t)), sizes)
    since = t.to_numpy(zero_copy_only=False)[row] - changepoints.flatten().to_numpy(zero_copy_only=False)
    added = delta.flatten().to_numpy(zero_copy_only=False) * np.maximum(since, 0.0)
    return pa.array(np.bincount(row, added, len(t)), from_pandas=True)


def holiday_sum() -> Column:
    """Sum of the coefficients of the row's holidays; most days have none."""
    total = F.aggregate(
        "_holiday_betas", F.lit(0.0),
        lambda acc, f: acc + F.when(F.array_contains("_holidays", f["holiday"]), f["beta"]).otherwise(F.lit(0.0)))
    return F.when(F.col("_holiday_betas").isNull() | (F.size("_holidays") == 0), F.lit(0.0)).otherwise(total)


def trend() -> Column:
    """``g(t)`` for the frame row's ``_t``.

    With a saturating trend (``cap`` set, in scaled units) the result is
    ``floor + (cap - floor) * sigmoid(g)``.
    """
    g = F.col("k") * F.col("_t") + F.col("m") + F.col("_bends")
    logistic = F.col("floor") + (F.col("cap") - F.col("floor")) / (F.lit(1.0) + F.exp(-g))
    return F.when(F.col("cap").isNull(), g).otherwise(logistic)


def half_width(z: float = Z_70) -> Column:
    """Interval half-width: observation noise plus trend uncertainty past history."""
    h = F.greatest(F.col("_t") - F.lit(1.0), F.lit(0.0))
    var = (F.pow(F.col("sigma_obs"), 2)
           + F.pow(F.lit(1.0) + F.col("_xb"), 2) * F.lit(2.0) * F.col("_S") * F.pow(F.col("_b"), 2)
           * F.pow(h, 3) / F.lit(3.0))
    return F.lit(z) * F.col("y_scale") * F.sqrt(var)


def _named(season: str):
    return lambda x: x["name"] == F.lit(season)


MODEL_SCORING_COLUMNS = ["t_start", "t_span_seconds", "y_scale", "k", "m", "sigma_obs",
                         "changepoints", "delta", "cap", "floor"]


def model_side(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The model columns scoring needs, compiled once per model row."""
    keys = list(keys)
    for c in ("cap", "floor"):
        if c not in models.columns:
            models = models.withColumn(c, F.lit(None).cast("double"))
    mod = compile_features(models)
    has = [F.exists("seasons", _named(s)).alias(f"_has_{s}") for s in SEASON_NAMES]
    n_cp = F.size("changepoints").cast("double")
    mean_abs_delta = F.try_divide(F.aggregate("delta", F.lit(0.0), lambda acc, x: acc + F.abs(x)), n_cp)
    per_model = [
        n_cp.alias("_S"),
        F.coalesce(mean_abs_delta, F.lit(0.0)).alias("_b"),
    ]
    last = (F.col("t_last") if "t_last" in models.columns
            else F.timestamp_add("SECOND", F.col("t_span_seconds"), F.col("t_start")))
    # arrays travel with every scored hour: models without slope changes or
    # coefficients (most small series) send NULLs instead, keeping rows narrow
    any_beta, any_delta = _any("beta"), _any("delta")
    scalars = [c for c in MODEL_SCORING_COLUMNS if c not in ("changepoints", "delta")]
    return mod.select(*keys, *scalars,
                      F.when(any_delta, F.col("changepoints")).alias("changepoints"),
                      F.when(any_delta, F.col("delta")).alias("delta"),
                      F.when(any_beta, _waves()).alias("_waves"),
                      *(F.when(any_beta, _waves(s)).alias(f"_waves_{s}") for s in SEASON_NAMES),
                      F.when(any_beta, F.filter("_feat", lambda f: f["holiday"].isNotNull())).alias("_holiday_betas"),
                      (any_beta | any_delta).alias("_any_terms"), *has, *per_model, last.alias("_last"))


def _decorate(rows: DataFrame, waves: Sequence[str]) -> DataFrame:
    """Add scaled time ``_t``, unless the rows have it, and the sums ``_bends``, ``_holiday_sum`` and, under its own name, of each of the ``waves``.

    Only rows of models with coefficients or slope changes need the sums; the
    others skip the calendar join and the Python workers.
    """
    if "_t" not in rows.columns:
        rows = rows.withColumn("_t", seconds_between("t_start", "ds") / F.col("t_span_seconds").cast("double"))
    need = with_holidays(rows.where("_any_terms"), "ds", out="_holidays")
    sums = {w: wave_sum(epoch_days("ds"), F.col(w)) for w in waves}
    sums |= {"_bends": bend_sum("_t", "changepoints", "delta"), "_holiday_sum": holiday_sum()}
    need = need.withColumns(sums).drop("_holidays")
    rest = rows.where("not _any_terms").withColumns({w: F.lit(0.0) for w in [*waves, "_bends", "_holiday_sum"]})
    return need.unionByName(rest)


def prepare(frame: DataFrame, models: DataFrame, keys: Sequence[str], waves: Sequence[str]) -> DataFrame:
    """Join frame rows to their model and add what ``_decorate`` adds.

    The join is on the series keys; Catalyst broadcasts the model table when
    its measured size allows and shuffles it otherwise.
    """
    return _decorate(frame.join(model_side(models, keys), list(keys), "inner"), waves)


def _horizon_rows(models: DataFrame, keys: Sequence[str], periods: int, waves: Sequence[str]) -> DataFrame:
    """Model rows expanded in place to every hour they cover (no join).

    The model table is small, so adaptive execution would pack it into one
    partition; it is spread over an explicit number of partitions first, so
    the expansion and scoring run in parallel.
    """
    end = add_hours(F.timestamp_add("SECOND", F.col("t_span_seconds"), F.col("t_start")), periods)
    rows = _spread(models, keys).withColumn("ds", F.explode(hour_sequence("t_start", end)))
    return _decorate(rows, waves)


def _spread(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The model table over an explicit number of partitions.

    It is small, so adaptive execution would pack it into one partition;
    rows generated from it (one per scored hour) would then all be scored
    by one task.
    """
    spark = models.sparkSession
    return model_side(models, keys).repartition(max(2 * spark.sparkContext.defaultParallelism, 1), *keys)


def score_after_last(models: DataFrame, keys: Sequence[str] = ("tp_code",), periods: int = 500,
                     z: float = Z_70) -> DataFrame:
    """Score the ``periods`` hours after each model's last observed hour.

    The hours are generated in place from the model rows (no join, no
    shuffle of the scored rows).
    """
    keys = list(keys)
    hours = F.sequence(F.timestamp_add("HOUR", F.lit(1), F.col("_last")),
                       F.timestamp_add("HOUR", F.lit(periods), F.col("_last")), F.expr("INTERVAL 1 HOUR"))
    # the time since the start is taken once per model and counted on from there: cheaper than a difference per hour
    rows = (_spread(models, keys).withColumn("_known", F.timestamp_diff("MICROSECOND", "t_start", "_last"))
            .select("*", F.posexplode(hours).alias("_hour", "ds"))
            .withColumn("_t", (F.col("_known") + (F.col("_hour") + 1) * F.lit(3_600_000_000)) / F.lit(1_000_000.0)
                        / F.col("t_span_seconds").cast("double")))
    return _score_rows(_decorate(rows, ["_waves"]), keys, [], z)


def _score_rows(j: DataFrame, keys: list[str], extra: list[str], z: float) -> DataFrame:
    j = j.withColumn("_g", trend()).withColumn("_xb", F.col("_waves") + F.col("_holiday_sum"))
    yhat = F.col("y_scale") * F.col("_g") * (F.lit(1.0) + F.col("_xb"))
    j = j.withColumn("yhat", yhat).withColumn("_w", half_width(z))
    return j.select(*keys, "ds", *extra, "yhat",
                    (F.col("yhat") - F.col("_w")).alias("yhat_lower"),
                    (F.col("yhat") + F.col("_w")).alias("yhat_upper"))


def score(frame: DataFrame, models: DataFrame, keys: Sequence[str] = ("tp_code",),
          z: float = Z_70) -> DataFrame:
    """Point forecast and interval for each frame row: ``keys, ds, yhat, yhat_lower, yhat_upper``.

    Extra frame columns are kept.  No clipping; NULL ``sigma_obs`` gives NULL bounds.
    """
    keys = list(keys)
    extra = [c for c in frame.columns if c not in keys + ["ds"]]
    return _score_rows(prepare(frame, models, keys, ["_waves"]), keys, extra, z)


def score_history_and_horizon(models: DataFrame, keys: Sequence[str] = ("tp_code",), periods: int = 500,
                              z: float = Z_70) -> DataFrame:
    """Score every hour from ``t_start`` to ``t_start + t_span + periods`` hours of each model."""
    keys = list(keys)
    return _score_rows(_horizon_rows(models, keys, periods, ["_waves"]), keys, [], z)


def _season_waves(seasons: Sequence[str]) -> list[str]:
    return [f"_waves_{s}" for s in seasons]


def _component_rows(j: DataFrame, keys: list[str], seasons: Sequence[str]) -> DataFrame:
    j = j.withColumn("_g", trend())
    scale = F.col("y_scale") * F.col("_g")
    cols = [scale.alias("trend")]
    for s in seasons:
        cols.append(F.when(F.col(f"_has_{s}"), scale * F.col(f"_waves_{s}")).alias(s))
    cols.append((scale * F.col("_holiday_sum")).alias("holidays"))
    return j.select(*keys, "ds", *cols)


def components(frame: DataFrame, models: DataFrame, keys: Sequence[str] = ("tp_code",),
               seasons: Sequence[str] = SEASON_NAMES) -> DataFrame:
    """Trend, per-season and holiday contributions; they add up to ``yhat``.

    A season the model does not have is NULL.
    """
    keys = list(keys)
    return _component_rows(prepare(frame, models, keys, _season_waves(seasons)), keys, seasons)


def components_history_and_horizon(models: DataFrame, keys: Sequence[str] = ("tp_code",),
                                   periods: int = 500, seasons: Sequence[str] = SEASON_NAMES) -> DataFrame:
    """Components over every hour each model covers plus ``periods`` hours."""
    keys = list(keys)
    return _component_rows(_horizon_rows(models, keys, periods, _season_waves(seasons)), keys, seasons)


def history_and_horizon(models: DataFrame, keys: Sequence[str] = ("tp_code",),
                        periods: int = 500) -> DataFrame:
    """Every hour from each model's ``t_start`` to ``t_start + t_span + periods`` hours."""
    keys = list(keys)
    end = add_hours(F.timestamp_add("SECOND", F.col("t_span_seconds"), F.col("t_start")), periods)
    return models.select(*keys, F.explode(hour_sequence("t_start", end)).alias("ds"))


def dedupe_models(saved: DataFrame) -> DataFrame:
    """Saved model rows with repeated ``model_id`` counted once."""
    return saved.dropDuplicates(["model_id"])


def _usable(df: DataFrame) -> Column:
    return F.size("beta") == F.size("feature_names")


def _mean_array(rows: DataFrame, group: list[str], col: str) -> DataFrame:
    """Position-wise mean of an array column per group, in position order.

    Exploded to (group, position) and averaged there, so the work is spread
    over tasks; only one value per position is gathered back.
    """
    ex = rows.select(*group, F.posexplode(col).alias("_pos", "_val"))
    avg = ex.groupBy(*group, "_pos").agg(F.avg("_val").alias("_val"))
    packed = avg.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("_pos", "_val"))).alias("_a"))
    return packed.select(*group, F.transform("_a", lambda x: x["_val"]).alias(col))


def average_draws(saved: DataFrame, group: Sequence[str] = ("tp_code", "fitted_at")) -> DataFrame:
    """Per fit: usable draws, mean k, m, sigma_obs, and position-wise mean delta and beta.

    Rows with the same ``model_id`` count once; a draw whose ``beta`` length
    differs from ``feature_names`` is unusable.  A single-row fit keeps its values.
    The other model columns (time scale, arrays of names) come from the fit's
    first usable row; they are shared by its draws.
    """
    group = list(group)
    rows = dedupe_models(saved).where(_usable(saved))
    scal = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_draws"), F.avg("k").alias("k"), F.avg("m").alias("m"),
        F.avg("sigma_obs").alias("sigma_obs"),
        F.min_by(F.struct("t_start", "t_span_seconds", "y_scale", "changepoints",
                          "feature_names", "seasons"), "model_id").alias("_shared"))
    delta = _mean_array(rows, group, "delta")
    beta = _mean_array(rows, group, "beta")
    empty = F.array().cast("array<double>")
    return (scal.join(delta, group, "left").join(beta, group, "left")
            .withColumn("delta", F.coalesce("delta", empty)).withColumn("beta", F.coalesce("beta", empty))
            .select(*group, "n_draws", "k", "m", "sigma_obs", "delta", "beta",
                    "_shared.t_start", "_shared.t_span_seconds", "_shared.y_scale",
                    "_shared.changepoints", "_shared.feature_names", "_shared.seasons"))


def latest_models(saved: DataFrame, key: str = "tp_code") -> DataFrame:
    """Per series, its latest fit averaged over usable draws (no row if none is usable)."""
    latest = saved.groupBy(key).agg(F.max("fitted_at").alias("fitted_at"))
    fits = saved.join(latest, [key, "fitted_at"], "left_semi")
    return average_draws(fits, (key, "fitted_at"))


def significant_changepoints(models: DataFrame, keys: Sequence[str] = ("tp_code",),
                             threshold: float = 0.01) -> DataFrame:
    """Changepoints whose slope change is at least ``threshold``, as whole-second times."""
    keys = list(keys)
    ex = models.select(*keys, "t_start", "t_span_seconds",
                       F.explode(F.arrays_zip("changepoints", "delta")).alias("_c"))
    secs = (F.col("_c.changepoints") * F.col("t_span_seconds")).cast("long")
    return (ex.where(F.abs(F.col("_c.delta")) >= threshold)
            .select(*keys, F.timestamp_add("SECOND", secs, F.col("t_start")).alias("ds"),
                    F.col("_c.delta").alias("delta")))


def models_to_refit(series: DataFrame, models: DataFrame, key: str = "tp_code") -> DataFrame:
    """Which series have a model that no longer predicts what came in since it was trained.

    ``series`` has ``key, ds, y``; ``models`` one row per modelled series.  Over the hours after
    ``trained_to``, the model's error (``rmse_model``, negative forecasts being 0) is held against
    that of always predicting the mean of the hours up to then (``rmse_mean``).  ``needs_refit``
    also holds for series without a model, or with later hours but no earlier ones; without later
    hours (``n_since`` is 0) there is nothing to judge.
    """
    trained = F.timestamp_add("SECOND", F.col("t_span_seconds"), F.col("t_start")).alias("trained_to")
    rows = series.select(key, "ds", "y").join(models.select(key, trained), key, "left")
    later = F.col("trained_to").isNull() | (F.col("ds") > F.col("trained_to"))
    known = rows.groupBy(key).agg(F.first("trained_to").alias("trained_to"), F.count_if(later).alias("n_since"),
                                  F.avg(F.when(~later, F.col("y"))).alias("_mean"))
    scored = score(rows.where(F.col("ds") > F.col("trained_to")).select(key, "ds", "y"), models, [key])
    errors = (scored.join(known.select(key, "_mean"), key).groupBy(key)
              .agg(F.sqrt(F.avg((F.col("y") - F.greatest("yhat", F.lit(0.0))) ** 2)).alias("rmse_model"),
                   F.sqrt(F.avg((F.col("y") - F.col("_mean")) ** 2)).alias("rmse_mean")))
    worse = F.coalesce(F.col("rmse_model") > F.col("rmse_mean") * (1 + 1e-9), F.lit(True))
    return (known.join(errors, key, "left")
            .select(key, "trained_to", "n_since", "rmse_model", "rmse_mean", ((F.col("n_since") > 0) & worse).alias("needs_refit")))
