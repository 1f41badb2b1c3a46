"""Operators on keyed hourly series in long format (``keys..., ds, y``).

Per-key work (gap filling, future frames, splits, changepoints) is bounded by
the series' time span, not by the data volume: a series holds at most one row
per hour, however many documents the hot partner sends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import (add_hours, hour_sequence, month_start, seconds_between,
                                  week_start)


def series_keys(series: DataFrame, keys: Sequence[str] = ("tp_code",), ts: str = "ds") -> DataFrame:
    """One row per series: first and last time and number of rows."""
    return (series.groupBy(*keys)
            .agg(F.min(ts).alias("first_ds"), F.max(ts).alias("last_ds"),
                 F.count(F.lit(1)).alias("n_hours")))


def gap_fill(series: DataFrame, keys: Sequence[str] = ("tp_code",), ts: str = "ds",
             value: str = "y") -> DataFrame:
    """Dense hourly grid from each series' first to last hour; missing hours are 0.

    Adds ``is_observed``.  Each row is expanded up to the hour before the
    series' next row, so the input is read once and nothing is joined.
    """
    keys = list(keys)
    following = F.lead(ts).over(Window.partitionBy(*keys).orderBy(ts))
    until = F.greatest(F.col(ts), F.coalesce(add_hours(following, F.lit(-1)), F.col(ts)))
    rows = series.select(*keys, F.col(ts).alias("_from"), until.alias("_to"), F.col(value).alias("_v"))
    observed = (F.col(ts) == F.col("_from")) & F.col("_v").isNotNull()
    return (rows.select(*keys, "_from", "_v", F.explode(hour_sequence("_from", "_to")).alias(ts))
            .select(*keys, ts, F.when(observed, F.col("_v")).otherwise(F.lit(0.0)).cast("double").alias(value),
                    observed.alias("is_observed")))


_BUCKETS = {
    "day": (lambda c: F.to_date(c), "INTERVAL 1 DAY"),
    "week": (week_start, "INTERVAL 7 DAYS"),
    "month": (month_start, "INTERVAL 1 MONTH"),
    "year": (lambda c: F.trunc(F.to_date(c), "year"), "INTERVAL 1 YEAR"),
}


def resample(series: DataFrame, grain: str, keys: Sequence[str] = ("tp_code",), ts: str = "ds",
             value: str = "y") -> DataFrame:
    """Sum to day, week (Monday start), month or year; empty buckets are 0.

    Buckets are labelled by their first day (``bucket date``) and span each
    series from its first to its last bucket.
    """
    keys = list(keys)
    bucket_of, step = _BUCKETS[grain]
    sums = (series.select(*keys, bucket_of(F.col(ts)).alias("bucket"), value)
            .groupBy(*keys, "bucket").agg(F.sum(value).alias("_v")))
    # each bucket is expanded up to the day before the series' next one
    following = F.lead("bucket").over(Window.partitionBy(*keys).orderBy("bucket"))
    rows = sums.select(*keys, F.col("bucket").alias("_from"), "_v",
                       F.coalesce(F.date_sub(following, 1), F.col("bucket")).alias("_to"))
    filled = rows.select(*keys, "_from", "_v", F.explode(F.sequence("_from", "_to", F.expr(step))).alias("bucket"))
    total = F.when(F.col("bucket") == F.col("_from"), F.coalesce("_v", F.lit(0.0))).otherwise(F.lit(0.0))
    return filled.select(*keys, "bucket", total.cast("double").alias(value))


def future_frame(series: DataFrame, keys: Sequence[str] = ("tp_code",), ts: str = "ds",
                 periods: int = 500) -> DataFrame:
    """Observed times plus ``periods`` hours after each series' last one.

    Gaps inside the history are not filled.  Adds ``is_future``.
    """
    keys = list(keys)
    hist = series.select(*keys, ts).distinct().withColumn("is_future", F.lit(False))
    last = series.groupBy(*keys).agg(F.max(ts).alias("_last"))
    fut = last.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_h"), "_last")
    fut = fut.select(*keys, add_hours("_last", F.col("_h")).alias(ts), F.lit(True).alias("is_future"))
    return hist.unionByName(fut)


def time_split(series: DataFrame, keys: Sequence[str] = ("tp_code",), ts: str = "ds",
               test_size: float = 0.2, by: str = "time") -> DataFrame:
    """Label the last ``ceil(test_size * n)`` rows of each series 'test', the rest 'train'.

    ``by="random"`` instead puts a row in 'test' by a hash of its key and time
    (stable across runs, but it leaks the future into training).
    """
    keys = list(keys)
    if by == "random":
        u = (F.abs(F.xxhash64(*keys, ts)) % F.lit(1_000_000)) / F.lit(1_000_000.0)
        return series.withColumn("split", F.when(u < test_size, "test").otherwise("train"))
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    wn = Window.partitionBy(*keys)
    n_test = F.ceil(F.lit(test_size) * F.count(F.lit(1)).over(wn))
    return (series.withColumn("_rn_desc", F.row_number().over(w))
            .withColumn("split", F.when(F.col("_rn_desc") <= n_test, "test").otherwise("train"))
            .drop("_rn_desc"))


def trend_changepoints(series: DataFrame, keys: Sequence[str] = ("tp_code",), ts: str = "ds",
                       n_changepoints: int = 25, range_: float = 0.8) -> DataFrame:
    """Candidate changepoints placed evenly by row over the first 80% of history.

    With ``n`` rows, ``H = floor(0.8 n)`` and ``S = min(25, H - 1)``, the j-th
    changepoint (j = 1..S) is the row at 0-based position
    ``round_half_even(j (H - 1) / S)``.  ``t`` scales time to [0, 1].
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(ts)
    ranked = series.select(*keys, ts).withColumn("_pos", F.row_number().over(w) - 1)
    stats = (series.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_first"), F.max(ts).alias("_last"))
             .withColumn("_H", F.floor(F.lit(range_) * F.col("_n")).cast("int"))
             .withColumn("_S", F.least(F.lit(n_changepoints), F.col("_H") - 1))
             .where(F.col("_S") >= 1))
    picks = stats.select(*keys, "_first", "_last", "_H", "_S",
                         F.explode(F.sequence(F.lit(1), F.col("_S"))).alias("j"))
    picks = picks.withColumn(
        "_pos", F.bround((F.col("j") * (F.col("_H") - 1)).cast("double") / F.col("_S"), 0).cast("long"))
    span = seconds_between("_first", "_last")
    return (picks.join(ranked, keys + ["_pos"])
            .select(*keys, F.col("j").cast("int").alias("j"), ts,
                    (seconds_between("_first", ts) / span).alias("t")))


def calendar_profile(series: DataFrame, keys: Sequence[str] = ("tp_code",), ts: str = "ds",
                     value: str = "y") -> DataFrame:
    """Volume by weekday (1 = Sunday), month and hour of day: count, total, mean."""
    keys = list(keys)
    parts = F.array(
        F.struct(F.lit("day_in_week").alias("part"), F.dayofweek(ts).alias("value")),
        F.struct(F.lit("mon").alias("part"), F.month(ts).alias("value")),
        F.struct(F.lit("hour").alias("part"), F.hour(ts).alias("value")),
    )
    return (series.select(*keys, value, F.explode(parts).alias("_p"))
            .groupBy(*keys, F.col("_p.part").alias("part"), F.col("_p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_hours"), F.sum(value).cast("double").alias("total"))
            .withColumn("mean", F.col("total") / F.col("n_hours")))


def calendar_features(df: DataFrame, ts: str = "ds") -> DataFrame:
    """Add year, day_in_week (Sunday = 1), day_in_mon, mon, hour and the weekday name."""
    return df.select(
        "*",
        F.year(ts).alias("year"),
        F.dayofweek(ts).alias("day_in_week"),
        F.dayofmonth(ts).alias("day_in_mon"),
        F.month(ts).alias("mon"),
        F.hour(ts).alias("hour"),
        F.date_format(ts, "EEEE").alias("day"),
    )


def top_by_total(series: DataFrame, n: int = 20, key: str = "tp_code", value: str = "y",
                 out: str = "docs") -> DataFrame:
    """The ``n`` keys with the largest total, ranked 1..n (ties broken by key).

    A top-k: each task keeps its best ``n`` (``TakeOrderedAndProject``), so only
    ``n`` rows per task reach the final merge.
    """
    totals = series.groupBy(key).agg(F.sum(value).cast("long").alias(out))
    top = totals.orderBy(F.col(out).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(out).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, out)


def latest_n(df: DataFrame, n: int = 1000, ts: str = "ds", keys: Sequence[str] = ("tp_code",)) -> DataFrame:
    """The ``n`` newest rows over all series, ties on time broken by the keys."""
    return df.orderBy(F.col(ts).desc(), *[F.col(k).asc() for k in keys]).limit(n)


def latest_n_per_series(df: DataFrame, n: int = 24, keys: Sequence[str] = ("tp_code",),
                        ts: str = "ds") -> DataFrame:
    """The ``n`` newest rows of each series (planned as a per-key group limit)."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def unusual_days(series: DataFrame, keys: Sequence[str] = ("tp_code",), ts: str = "ds", value: str = "y",
                 weeks: int = 8, tolerance: int = 3) -> DataFrame:
    """Days far from what the same weekday had in the ``weeks`` weeks before.

    ``value`` holds whole numbers, such as counts.  Every series runs from its first day to the
    latest day of any, with 0 where it has no rows, so one that falls silent stays in view.
    ``expected`` and ``spread`` are the mean and population standard deviation of the earlier
    days; ``is_unusual`` means that the day is off by more than ``tolerance`` times the spread,
    or times 1 if that is larger.  Days with fewer weeks before them are left out.
    """
    keys = list(keys)
    daily = series.groupBy(*keys, F.to_date(ts).alias("day")).agg(F.sum(value).cast("long").alias("_y"))
    last = series.select(F.max(F.to_date(ts))).scalar()
    grid = (series.groupBy(*keys).agg(F.min(F.to_date(ts)).alias("_first"))
            .select(*keys, F.explode(F.sequence("_first", last)).alias("day")))
    filled = grid.join(daily, [*keys, "day"], "left").select(*keys, "day", F.coalesce("_y", F.lit(0)).alias("_y"))
    order = Window.partitionBy(*keys).orderBy("day")
    earlier = F.array(*[F.lag("_y", 7 * k).over(order) for k in range(1, weeks + 1)])
    # whole numbers throughout, so a day exactly at the limit is not taken for one beyond it
    total = F.aggregate("_earlier", F.lit(0).cast("long"), lambda a, x: a + x)
    squares = F.aggregate("_earlier", F.lit(0).cast("long"), lambda a, x: a + x * x)
    spread = F.lit(weeks) * squares - total * total
    off = F.lit(weeks) * F.col("_y") - total
    return (filled.withColumn("_earlier", earlier).where(F.element_at("_earlier", -1).isNotNull())
            .select(*keys, "day", F.col("_y").cast("double").alias(value), (total / weeks).alias("expected"),
                    (F.sqrt(spread) / weeks).alias("spread"),
                    (off * off > tolerance ** 2 * F.greatest(spread, F.lit(weeks ** 2))).alias("is_unusual")))
