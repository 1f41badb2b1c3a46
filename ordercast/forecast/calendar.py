"""The calendar-average forecaster: mean of past hours with the same calendar cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_forecast(series: DataFrame, frame: DataFrame, keys: Sequence[str] = ("tp_code",)) -> DataFrame:
    """``yhat`` = mean and ``yhat_sd`` = population standard deviation of the series'
    rows in the (weekday, month, hour) cell of each frame row; a cell without rows
    falls back to the whole series.  ``y`` is the observed value (NULL in the future).
    """
    keys = list(keys)

    def cell(c):
        return [F.dayofweek(c).alias("_dow"), F.month(c).alias("_mon"), F.hour(c).alias("_h")]

    cells = (series.select(*keys, "y", *cell("ds")).groupBy(*keys, "_dow", "_mon", "_h")
             .agg(F.avg("y").alias("_cm"), F.stddev_pop("y").alias("_cs")))
    overall = series.groupBy(*keys).agg(F.avg("y").alias("_am"), F.stddev_pop("y").alias("_as"))
    fr = frame.select(*keys, "ds", *cell("ds"))
    obs = series.select(*keys, "ds", "y")
    j = (fr.join(cells, keys + ["_dow", "_mon", "_h"], "left").join(overall, keys, "left")
         .join(obs, keys + ["ds"], "left"))
    has = F.col("_cm").isNotNull()
    return j.select(*keys, "ds", "y", F.when(has, F.col("_cm")).otherwise(F.col("_am")).alias("yhat"),
                    F.when(has, F.col("_cs")).otherwise(F.col("_as")).alias("yhat_sd"))
