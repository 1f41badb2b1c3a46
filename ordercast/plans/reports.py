"""Jobs over saved models and the evaluation of forecasts against actuals."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..forecast import scoring as SC
from ..forecast.store import load_models, save_models
from ..functions.timecols import add_days
from ..operators import evaluation as E
from ..operators import segments as SG
from ..session import stable_path
from ..sources import sinks
from ..sources.jdbc import jdbc_publish, jdbc_scan
from ..sources.tables import SAVED_MODELS_SCHEMA
from .context import Tables


def warm_start_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved fit: usable draws and the mean of each parameter."""
    fits = SC.average_draws(Tables(spark, data_dir).saved_models())
    return fits.select("tp_code", "fitted_at", "n_draws", "k", "m", "sigma_obs", "delta", "beta")


def _latest(spark, data_dir):
    return SC.latest_models(Tables(spark, data_dir).saved_models())


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly forecast with a 70% interval from each partner's latest saved model."""
    return SC.score_history_and_horizon(_latest(spark, data_dir))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, season and holiday parts of each saved-model forecast."""
    return SC.components_history_and_horizon(_latest(spark, data_dir))


def significant_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times where a partner's saved trend changes slope by at least 0.01."""
    return SC.significant_changepoints(_latest(spark, data_dir))


def models_to_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners whose latest saved model predicts the orders since its training worse than a plain mean."""
    return SC.models_to_refit(Tables(spark, data_dir).stored_partner_series(), _latest(spark, data_dir))


def evaluation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual hourly counts matched to clipped saved-model forecasts, with absolute error.

    Only observed hours inside a model's scored span (its history plus 500
    hours) are scored: the inner join would drop every other hour anyway.
    """
    t = Tables(spark, data_dir)
    series = t.stored_partner_series()
    models = _latest(spark, data_dir)
    span = models.select("tp_code", F.col("t_start").alias("_lo"),
                         F.timestamp_add("HOUR", F.lit(500), F.timestamp_add(
                             "SECOND", F.col("t_span_seconds"), F.col("t_start"))).alias("_hi"))
    hours = (series.select("tp_code", "ds").join(span, "tp_code")
             .where(F.col("ds").between(F.col("_lo"), F.col("_hi")) &
                    (F.timestamp_diff("SECOND", F.col("_lo"), F.col("ds")) % 3600 == 0))
             .select("tp_code", "ds"))
    return E.evaluation_table(series, SC.score(hours, models))


def partner_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample RMSE, MAE and R-squared per partner."""
    return E.fit_metrics(evaluation_table(spark, data_dir))


def recent_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner's 24 most recent evaluated hours."""
    return E.recent_comparison(evaluation_table(spark, data_dir))


def forecast_timeline(spark: SparkSession, data_dir: str, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """Chart rows within 100 days of ``as_of``: forecast, actuals and band."""
    now = F.lit(as_of).cast("timestamp_ntz")
    # a day more on both sides keeps the hours at the edges whole
    actuals = Tables(spark, data_dir).partner_series(add_days(now, -101), add_days(now, 101))
    return E.forecast_timeline(score_saved_models(spark, data_dir), actuals, as_of)


def publish_predictions(spark: SparkSession, data_dir: str, table_path: str | None = None,
                        csv_path: str | None = None) -> DataFrame:
    """Replace the predictions table and CSV export with the newest 1,000 evaluation rows."""
    table_path = table_path or stable_path(spark, "predictions")
    csv_path = csv_path or stable_path(spark, "predictions_csv")
    top = E.latest_predictions(evaluation_table(spark, data_dir), 1000)
    sinks.collection_overwrite(top, table_path)
    published = spark.read.parquet(table_path)
    sinks.csv_export(published, csv_path, single_file=True)
    return published


DEFAULT_DB = {"url": "jdbc:derby:memory:ordercast;create=true",
              "driver": "org.apache.derby.jdbc.EmbeddedDriver"}

EVALUATION_DB_TYPES = ("TP_CODE VARCHAR(64), DS TIMESTAMP, Y DOUBLE, YHAT DOUBLE, "
                       "YHAT_UPPER DOUBLE, YHAT_LOWER DOUBLE, ERROR DOUBLE")


def publish_to_database(spark: SparkSession, data_dir: str, conn: dict | None = None,
                        table: str = "FORECAST_EVALUATION") -> DataFrame:
    """Write the evaluation table to a relational table (replacing it) and read it back.

    Without ``conn`` an in-process Derby database is used.
    """
    conn = conn or DEFAULT_DB
    ev = evaluation_table(spark, data_dir)
    out = ev.select(*[F.col(c).alias(c.upper()) for c in ev.columns])
    out = out.withColumn("DS", F.col("DS").cast("timestamp"))
    jdbc_publish(out, conn, table, "overwrite", EVALUATION_DB_TYPES)
    back = jdbc_scan(spark, conn, table)
    return back.select(*[F.col(c.upper()).alias(c) for c in ev.columns]).withColumn(
        "ds", F.col("ds").cast("timestamp_ntz"))


def save_and_load_models(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the model rows as JSON files and read them back with the declared schema."""
    path = path or stable_path(spark, "models_json")
    save_models(Tables(spark, data_dir).saved_models(), path)
    return load_models(spark, path, SAVED_MODELS_SCHEMA)


def store_history_tables(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store the hourly counts in a catalog table partitioned by day; read it back by name.

    Without ``table`` the name is derived from the source folder, so two
    sources never write into one history table.
    """
    from ..operators.transactions import hourly_counts
    if table is None:
        table = "ordercast_hourly_history_" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    counts = hourly_counts(Tables(spark, data_dir).txn()).withColumn("day", F.to_date("ds"))
    return sinks.catalog_store(counts, table, ["day"], stable_path(spark, table))


AS_OF = "2024-01-01 00:00:00"


def _order_history(spark, data_dir):
    t = Tables(spark, data_dir)
    return SG.order_history(t.txn(with_row_order=True), t.doc_codes(), t.lookup())


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per ordering partner, scored 1 to 5."""
    return SG.rfm_scores(_order_history(spark, data_dir), AS_OF)


def partner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ordering partner labelled churned, new, loyal or regular."""
    return SG.segment_partners(_order_history(spark, data_dir), AS_OF)


def partner_pair_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trading pair of sender and receiver labelled churned, new, loyal or regular."""
    t = Tables(spark, data_dir)
    history = SG.pair_history(t.txn(with_row_order=True), t.doc_codes())
    return SG.segment_partners(history, AS_OF, keys=("sender", "receiver"))


def failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of each partner's documents whose current status is FAILED."""
    t = Tables(spark, data_dir)
    return SG.failure_rates(t.txn(with_row_order=True), t.lookup())
