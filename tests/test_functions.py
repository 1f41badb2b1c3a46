"""Calendar columns, hour labels, US holidays and error metrics on small hand-built rows."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ordercast.functions import metrics as M
from ordercast.functions.holidays import holiday_calendar
from ordercast.functions.timecols import LONG_LABEL_PATTERN, SHORT_LABEL_PATTERN, hour_start, week_start
from ordercast.operators.series import calendar_features


def test_calendar_features(spark):
    rows = [(datetime(2024, 1, 7, 0, 0, 0),), (datetime(2024, 2, 29, 23, 59, 59),), (datetime(2022, 1, 1, 12, 30),)]
    df = spark.createDataFrame(rows, "ds timestamp_ntz")
    out = calendar_features(df).orderBy("ds").collect()
    got = [(r.year, r.day_in_week, r.day_in_mon, r.mon, r.hour, r.day) for r in out]
    assert got == [(2022, 7, 1, 1, 12, "Saturday"), (2024, 1, 7, 1, 0, "Sunday"), (2024, 5, 29, 2, 23, "Thursday")]


def test_hour_start_and_labels_keep_the_century(spark):
    rows = [(datetime(1995, 3, 1, 10, 59, 59, 999999),), (datetime(2022, 3, 1, 10, 0),), (datetime(2101, 12, 31, 23, 5),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz").select(hour_start("ts").alias("ds"))
    long_label = F.date_format("ds", LONG_LABEL_PATTERN)
    out = df.select("ds", long_label.alias("l"), F.date_format("ds", SHORT_LABEL_PATTERN).alias("s"),
                    F.to_timestamp_ntz(long_label, F.lit(LONG_LABEL_PATTERN)).alias("p")).orderBy("ds").collect()
    assert [r.ds for r in out] == [datetime(1995, 3, 1, 10), datetime(2022, 3, 1, 10), datetime(2101, 12, 31, 23)]
    assert out[1].l == "2022-03-01 10:00:00" and out[1].s == "22-Mar-01 10"
    assert all(r.p == r.ds for r in out)


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(date(2024, 1, 7),), (date(2024, 1, 8),), (date(2024, 1, 14),)], "d date")
    assert [r.w for r in df.select(week_start("d").alias("w")).collect()] == [
        date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 8)]


def test_us_federal_holidays_2024_and_observed_days(spark):
    cal = holiday_calendar(spark, 2021, 2024)
    got = {(r.date, r.holiday) for r in cal.collect()}
    expected_2024 = {
        ("New Year's Day", date(2024, 1, 1)), ("Martin Luther King Jr. Day", date(2024, 1, 15)),
        ("Washington's Birthday", date(2024, 2, 19)), ("Memorial Day", date(2024, 5, 27)),
        ("Juneteenth", date(2024, 6, 19)), ("Independence Day", date(2024, 7, 4)),
        ("Labor Day", date(2024, 9, 2)), ("Columbus Day", date(2024, 10, 14)),
        ("Veterans Day", date(2024, 11, 11)), ("Thanksgiving", date(2024, 11, 28)),
        ("Christmas Day", date(2024, 12, 25)),
    }
    in_2024 = {(h, d) for d, h in got if d.year == 2024}
    assert in_2024 == expected_2024
    assert (date(2021, 7, 5), "Independence Day") in got          # Sunday, observed Monday
    assert (date(2021, 12, 31), "New Year's Day") in got          # Saturday 2022-01-01, observed Friday
    assert not any(h == "Juneteenth" and d.year < 2021 for d, h in holiday_calendar(spark, 2019, 2020)
                   .select("date", "holiday").collect())


def test_r2_is_not_the_regression_r2(spark):
    df = spark.createDataFrame([(1.0, 11.0), (2.0, 12.0), (3.0, 13.0)], "y double, yhat double")
    r = df.agg(M.r2().alias("r2"), F.regr_r2("y", "yhat").alias("regr")).first()
    assert r.r2 == pytest.approx(-149.0)
    assert r.regr == pytest.approx(1.0)
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "y double, yhat double")
    assert const.agg(M.r2().alias("r2")).first().r2 is None


def test_exact_median_of_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert df.agg(M.exact_median(F.col("v")).alias("m")).first().m == pytest.approx(2.5)
    assert not math.isnan(df.agg(M.exact_median(F.col("v"))).first()[0])
