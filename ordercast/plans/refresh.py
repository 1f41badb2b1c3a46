"""The periodic refresh: ingest, refit, republish — resumable after a failed run.

A run is named after the latest source time it covers, so rerunning after a
failure continues the same run.  Each step writes its output under the run's
folder and is skipped when that output is already committed (Spark writes
``_SUCCESS`` last), so a resumed run redoes only the unfinished steps.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..forecast import scoring as SC
from ..forecast.fitting import forecast
from ..operators import evaluation as E
from ..operators import ingest as I
from ..operators.partners import label_series
from ..session import stable_path
from ..sources import sinks
from .context import Tables
from .forecasting import refit


def _committed(spark: SparkSession, path: str) -> bool:
    return I.path_exists(spark, f"{path}/_SUCCESS")


def _step(spark: SparkSession, path: str, build) -> DataFrame:
    if not _committed(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scheduled_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """One refresh run; returns per partner the model status, warm flag and in-sample metrics.

    1. bring the stored hourly rollup up to date (incremental, rerun-safe);
    2. label it with partners (training series);
    3. refit every partner, warm-started from the previous run's models or,
       on the first run, from the latest saved models;
    4. forecast 500 hours ahead and score the fit in-sample;
    5. publish the forecast and metrics as the current ones.
    """
    t = Tables(spark, data_dir)
    # state is kept per source folder, so two sources never share a rollup or a run
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    state = state_dir or stable_path(spark, f"refresh/{digest}")
    source = t.txn()
    # late rows and rows of the same second make a new run too
    latest, rows = source.agg(F.date_format(F.max("source_insert_date"), "yyyyMMdd'T'HHmmssSSSSSS"), F.count("*")).first()
    run = f"{latest or 'empty'}-{rows}"
    run_dir = f"{state}/runs/{run}"
    rollup = f"{state}/rollup"
    if not _committed(spark, f"{run_dir}/series"):
        if not I.path_exists(spark, rollup):
            I.create_rollup(t.stats(), rollup)
        I.sync_hourly_rollup(spark, source, rollup)
    series = _step(spark, f"{run_dir}/series",
                   lambda: label_series(I.read_rollup(spark, rollup), t.lookup(), "orders", "y"))
    current_models = f"{state}/current/models"
    previous = (spark.read.parquet(current_models) if _committed(spark, current_models)
                else SC.latest_models(t.saved_models()))
    models = _step(spark, f"{run_dir}/models", lambda: refit(series, previous, "refresh_models"))
    fc = _step(spark, f"{run_dir}/forecast", lambda: forecast(series, models, ["tp_code"]))
    metrics = _step(spark, f"{run_dir}/metrics",
                    lambda: E.fit_metrics(E.evaluation_table(series, fc))
                    .join(models.select("tp_code", "status", "warm"), "tp_code", "right"))
    sinks.collection_overwrite(models, current_models)
    sinks.collection_overwrite(fc, f"{state}/current/forecast")
    return metrics.withColumn("run", F.lit(run))
