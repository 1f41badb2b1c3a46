"""Interrupted and emptied rollup months, streams over part files, and precision of stored values."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F
from ordercast.forecast.arima import ArimaConfig, fit_seasonal
from ordercast.functions.text import is_digits
from ordercast.operators import ingest as I
from ordercast.plans import forecasting, reports, streams, volume
from ordercast.session import new_work_path
from ordercast.sources.tables import EDI_TXN_SCHEMA

STATS = "sender string, ds timestamp_ntz, orders long"


def rollup(spark, path):
    return {(row["sender"], row["ds"]): row["orders"] for row in I.read_rollup(spark, path).collect()}


def test_month_that_became_empty_is_removed(spark):
    path = new_work_path(spark, "test_rollup")
    kept, gone = datetime(2022, 1, 5, 3), datetime(2022, 2, 1, 0)
    I.create_rollup(spark.createDataFrame([("1", kept, 2), ("1", gone, 1)], STATS), path)
    I.sync_hourly_rollup(spark, spark.createDataFrame([], EDI_TXN_SCHEMA), path)
    assert rollup(spark, path) == {("1", kept): 2}


def test_interrupted_load_is_finished_by_the_next_run(spark, monkeypatch):
    path, write = new_work_path(spark, "test_rollup"), I.write_partitions
    months = [(("1", datetime(2022, month, 1, 3), month)) for month in (1, 2, 3)]

    def stop_after_the_last_month(df, to):
        write(df.where("ds >= '2022-03-01'"), to)
        raise RuntimeError("stopped")

    monkeypatch.setattr(I, "write_partitions", stop_after_the_last_month)
    try:
        I.create_rollup(spark.createDataFrame(months, STATS), path)
    except RuntimeError:
        pass
    monkeypatch.setattr(I, "write_partitions", write)
    assert len(rollup(spark, path)) == 1
    I.finish_interrupted(spark, path)
    assert rollup(spark, path) == {(sender, ds): n for sender, ds, n in months}


def test_streams_read_a_folder_of_part_files(spark, sf0001):
    folder = new_work_path(spark, "test_stream")
    spark.read.parquet(f"{sf0001}/edi_txn.parquet").repartition(3).write.parquet(f"{folder}/edi_txn.parquet")
    for job in (streams.stream_hourly_stats, streams.stream_mirror_raw):
        one, many = job(spark, sf0001), job(spark, folder)
        assert one.count() == many.count() > 0 and one.exceptAll(many).count() == 0


def test_best_model_answers_for_every_partner(spark, sf0001):
    found = forecasting.select_best_model(spark, sf0001).toPandas()
    partners = {row["tp_code"] for row in volume.series_keys(spark, sf0001).collect()}
    assert set(found[found["best"]]["tp_code"]) == partners and found["best"].sum() == len(partners)
    assert (found[found["n_test"] > 0].groupby("tp_code").size() == 4).all()


def test_pair_segments_count_every_order_once(spark, sf0001):
    txn = spark.read.parquet(f"{sf0001}/edi_txn.parquet")
    codes = spark.read.parquet(f"{sf0001}/doc_codes.parquet").where("is_order").select("doc_code")
    orders = (txn.where("source_insert_date is not null and receiver is not null")
              .withColumn("doc_code", F.trim("doc_code")).join(codes, "doc_code", "left_semi"))
    pairs = reports.partner_pair_segments(spark, sf0001)
    assert pairs.agg(F.sum("orders")).first()[0] == orders.select("txn_id").distinct().count()
    assert pairs.count() == pairs.select("sender", "receiver").distinct().count()


def test_digits_end_with_the_text(spark):
    rows = spark.createDataFrame([("123",), ("123\n",), ("",)], "x string").select(is_digits("x")).collect()
    assert [row[0] for row in rows] == [True, False, False]


def test_short_series_name_only_fitted_terms():
    import numpy as np

    cfg = ArimaConfig()
    assert cfg.spec(0, fit_seasonal(np.ones(1), cfg)[5]) == "ARIMA(0,0,0)(0,0,0)[168]"
    assert cfg.spec(0, cfg.lags) == "ARIMA(2,0,0)(1,0,0)[168]"
