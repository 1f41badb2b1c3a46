"""Small building blocks: shaping, filtering, ordering and combining series frames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import add_days


def to_series(df: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    """Select the keys, rename the time to ``ds`` and the value to ``y`` (as double)."""
    return df.select(*keys, F.col(ts).alias("ds"), F.col(value).cast("double").alias("y"))


def label_constant(df: DataFrame, label: str, key: str = "sender", out: str = "tp_code") -> DataFrame:
    """Replace the key column by one fixed series label."""
    return df.drop(key).withColumn(out, F.lit(label))


def filter_series(df: DataFrame, key: str, value) -> DataFrame:
    """Rows of one series."""
    return df.where(F.col(key) == F.lit(value))


def filter_time_window(df: DataFrame, as_of: str, days: int = 100, ts: str = "ds") -> DataFrame:
    """Rows within ``as_of`` +/- ``days`` days, both ends included."""
    asof = F.lit(as_of).cast("timestamp_ntz")
    return df.where(F.col(ts).between(add_days(asof, -days), add_days(asof, days)))


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace NULLs in ``cols`` by ``value``."""
    return df.na.fill(value, list(cols))


def mask_observed_band(df: DataFrame, y: str = "y", col: str = "yhat_upper") -> DataFrame:
    """Set the band's upper edge to 0 where an actual was observed (``y > 0``)."""
    return df.withColumn(col, F.when(F.col(y) > 0, F.lit(0.0)).otherwise(F.col(col)))


def sort_by_time(df: DataFrame, keys: Sequence[str] = ("tp_code",), ascending: bool = True,
                 ts: str = "ds") -> DataFrame:
    """Total order by time, the keys breaking ties."""
    t = F.col(ts).asc() if ascending else F.col(ts).desc()
    return df.orderBy(t, *[F.col(k).asc() for k in keys])


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows, in a given order when one is named."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def union_forecasts(*dfs: DataFrame) -> DataFrame:
    """Concatenate forecasts by column name, keeping repeated rows."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def absolute_error(y: str = "y", yhat: str = "yhat") -> Column:
    """``| |y| - yhat |`` per row."""
    return F.abs(F.abs(F.col(y)) - F.col(yhat))


def format_timestamp(ts: str, pattern: str) -> Column:
    """Timestamp to text with a Java datetime pattern (e.g. ``yyyy-MM-dd HH:mm:ss``)."""
    return F.date_format(ts, pattern)


def parse_timestamp(text: str, pattern: str, strict: bool = False) -> Column:
    """Text to a zone-less timestamp; malformed text gives NULL unless ``strict``."""
    if strict:
        return F.to_timestamp_ntz(F.col(text), F.lit(pattern))
    return F.try_to_timestamp(F.col(text), F.lit(pattern)).cast("timestamp_ntz")
