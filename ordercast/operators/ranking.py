"""Exact "how many rows have a smaller value" without a single-partition window.

A global ``rank()`` window moves every row into one task.  Here the value
histogram (one row per distinct value) is split into about ``buckets`` ranges
by approximate cut points; each range's total is prefix-summed over the few
ranges, and the running count inside a range is a window partitioned by range.
The cut points only decide how work is split, so the counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_smaller(df: DataFrame, value: str, out: str, descending: bool = False,
                  buckets: int = 1000) -> DataFrame:
    """Add ``out`` = number of rows whose ``value`` is strictly smaller (larger
    when ``descending``).  Rows with NULL ``value`` get NULL."""
    v = F.col(value) if not descending else -F.col(value)
    keyed = df.withColumn("_v", v.cast("double"))
    hist = keyed.where(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    cuts = hist.agg(F.percentile_approx("_v", [i / buckets for i in range(1, buckets)], 10 * buckets)
                    .alias("_cuts"))
    hist = (hist.crossJoin(F.broadcast(cuts))
            .withColumn("_b", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))))
            .drop("_cuts"))
    totals = hist.groupBy("_b").agg(F.sum("_c").alias("_bt"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(before), F.lit(0))).drop("_bt")
    inside = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (hist.withColumn("_in", F.coalesce(F.sum("_c").over(inside), F.lit(0)))
              .join(offsets, "_b")
              .select("_v", (F.col("_off") + F.col("_in")).alias(out)))
    return keyed.join(ranked, "_v", "left").drop("_v")
