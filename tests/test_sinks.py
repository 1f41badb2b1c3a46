"""Sinks and sources: JSON model round trip, catalog table replace, CSV export, JDBC (in-process Derby)."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime

from pyspark.sql import functions as F

from ordercast.sources import sinks
from ordercast.sources.tables import SAVED_MODELS_SCHEMA, read_table

DERBY = {"url": "jdbc:derby:memory:ordercast_tests;create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_model_rows_survive_a_json_round_trip(spark, data_root):
    saved = read_table(spark, os.path.join(data_root, "odd"), "saved_models")
    path = tempfile.mkdtemp(prefix="ordercast-json-") + "/models"
    saved.write.json(path)
    back = spark.read.schema(SAVED_MODELS_SCHEMA).json(path)
    assert back.count() == saved.count()
    assert back.exceptAll(saved).count() == 0 and saved.exceptAll(back).count() == 0


def test_catalog_table_replaces_only_written_partitions(spark, scratch):
    name = "t_" + uuid.uuid4().hex[:8]
    loc = os.path.join(scratch, "tables", name)
    rows = [("A", datetime(2024, 1, 1, 9), 1), ("A", datetime(2024, 1, 2, 9), 2)]
    df = spark.createDataFrame(rows, "sender string, ds timestamp_ntz, orders bigint").withColumn("day", F.to_date("ds"))
    sinks.catalog_store(df, name, ["day"], loc)
    sinks.catalog_store(df, name, ["day"], loc)
    assert spark.table(name).count() == 2
    newer = df.where("orders = 2").withColumn("orders", F.lit(5).cast("bigint"))
    out = sinks.catalog_store(newer, name, ["day"], loc)
    assert sorted(r.orders for r in out.collect()) == [1, 5]


def test_csv_export_has_a_header_and_no_index(spark):
    path = tempfile.mkdtemp(prefix="ordercast-csv-") + "/out"
    df = spark.createDataFrame([("P", 1.0)], "tp_code string, yhat double")
    sinks.csv_export(df, path, single_file=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        assert fh.read().splitlines() == ["tp_code,yhat", "P,1.0"]
