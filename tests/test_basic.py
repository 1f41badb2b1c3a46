"""Small building blocks: shaping, windows, masks, unions, text times and parameterised SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from ordercast.operators import basic as B


def frame(spark):
    rows = [("P", datetime(2023, 9, 22, 23), 1.0, 5.0), ("P", datetime(2023, 9, 23, 0), 0.0, 6.0),
            ("P", datetime(2024, 4, 10, 0), 2.0, 7.0), ("P", datetime(2024, 4, 11, 0), 0.0, 8.0)]
    return spark.createDataFrame(rows, "tp_code string, ds timestamp_ntz, y double, yhat_upper double")


def test_time_window_is_inclusive(spark):
    got = [r.ds for r in B.filter_time_window(frame(spark), "2024-01-01 00:00:00", 100).orderBy("ds").collect()]
    assert got == [datetime(2023, 9, 23, 0), datetime(2024, 4, 10, 0)]


def test_band_is_masked_where_observed(spark):
    got = [r.yhat_upper for r in B.mask_observed_band(frame(spark)).orderBy("ds").collect()]
    assert got == [0.0, 6.0, 0.0, 8.0]


def test_union_keeps_repeats_and_sort_is_total(spark):
    f = frame(spark)
    u = B.union_forecasts(f, f.select(*reversed(f.columns)))
    assert u.count() == 8
    ordered = B.sort_by_time(u, ascending=False).collect()
    assert ordered[0].ds == datetime(2024, 4, 11) and B.preview(u, 3).count() == 3


def test_shaping_and_fill(spark):
    df = spark.createDataFrame([("A", datetime(2024, 1, 1, 9), 3), ("B", datetime(2024, 1, 1, 9), None)],
                               "sender string, hour timestamp_ntz, orders bigint")
    s = B.to_series(df, ["sender"], "hour", "orders")
    assert s.schema["y"].dataType.simpleString() == "double"
    filled = B.fill_missing(s, ["y"])
    assert sorted(r.y for r in filled.collect()) == [0.0, 3.0]
    labelled = B.label_constant(df, "P")
    assert {r.tp_code for r in labelled.collect()} == {"P"} and "sender" not in labelled.columns
    assert B.filter_series(labelled.withColumn("k", F.lit(1)), "k", 1).count() == 2


def test_text_times_keep_their_century(spark):
    df = spark.createDataFrame([("1995-03-01 10:00:00",), ("bad",)], "t string")
    got = df.select(B.parse_timestamp("t", "yyyy-MM-dd HH:mm:ss").alias("ts")).collect()
    assert got[0].ts == datetime(1995, 3, 1, 10) and got[1].ts is None
    out = df.limit(1).select(B.parse_timestamp("t", "yyyy-MM-dd HH:mm:ss").alias("ts"))
    assert out.select(B.format_timestamp("ts", "yy-MMM-dd HH").alias("s")).first().s == "95-Mar-01 10"
