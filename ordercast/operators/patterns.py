"""Groups of series with similar calendar patterns, whatever their volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

GROUPS = 4
#: Clusterings that are tried from different first centres.
STARTS = 10


def calendar_pattern(series: DataFrame, keys: Sequence[str] = ("tp_code",), ts: str = "ds", value: str = "y") -> DataFrame:
    """Each series' ``pattern``: the shares of its total per weekday (7), calendar month (12) and hour of day (24)."""
    parts = [(F.weekday(ts), range(7)), (F.month(ts), range(1, 13)), (F.hour(ts), range(24))]
    sums = [F.sum(F.when(part == k, F.col(value)).otherwise(0.0)) for part, values in parts for k in values]
    return (series.groupBy(*keys).agg(F.array(*sums).alias("_sums"), F.sum(value).alias("_total"))
            .select(*keys, F.transform("_sums", lambda x: F.coalesce(F.try_divide(x, F.col("_total")), F.lit(0.0))).alias("pattern")))


def pattern_groups(series: DataFrame, keys: Sequence[str] = ("tp_code",), groups: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """Put series into ``groups`` groups of similar patterns.

    Equal patterns are counted and clustered once.  K-means only finds the best grouping near its
    first centres, so it is run from ``starts`` seeded ones and the closest grouping is kept.
    Returns ``keys..., group_id`` and ``distance``, how far the series' pattern is from the mean
    pattern of its group's members.  With no more patterns than
    ``groups`` each is a group of its own.
    """
    keys = list(keys)
    patterns = materialize(calendar_pattern(series, keys), "patterns")
    distinct = materialize(patterns.groupBy("pattern").agg(F.count("*").cast("double").alias("members"))
                           .withColumn("features", array_to_vector("pattern")), "patterns")
    if distinct.count() <= groups:
        numbers = F.row_number().over(Window.orderBy("pattern")) - 1
        return (patterns.join(F.broadcast(distinct.select("pattern", numbers.alias("group_id"))), "pattern")
                .select(*keys, "group_id", F.lit(0.0).alias("distance")))
    # random rows as first centres are always as many as asked for, as all patterns differ
    fits = [KMeans(k=groups, seed=seed, weightCol="members", initMode="random", maxIter=25, tol=1e-4).fit(distinct)
            for seed in range(starts)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    placed = materialize(best.transform(distinct).select("pattern", "members", F.col("prediction").alias("group_id")), "patterns")
    size = len(best.clusterCenters()[0])
    means = placed.groupBy("group_id").agg(F.array(*[
        F.sum(F.col("pattern")[k] * F.col("members")) / F.sum("members") for k in range(size)]).alias("mean"))
    square = F.aggregate(F.zip_with("pattern", "mean", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, x: a + x)
    # one row per group
    found = placed.join(F.broadcast(means), "group_id").select("pattern", "group_id", F.sqrt(square).alias("distance"))
    return patterns.join(found, "pattern").select(*keys, "group_id", "distance")
