"""Small helpers for plans over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.session import materialize

BROADCAST_ROWS = 1_000_000
#: Rows without an id of their own are numbered from here on.
FIRST_NEW_ID = 1 << 62


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def broadcast_if_small(narrow: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table of a few fixed-width columns for broadcasting if it has at most ``max_rows`` rows.

    A larger one is returned as it is, and joins shuffle it.  The table should be cheap to count,
    such as one that is already stored.
    """
    return F.broadcast(narrow) if narrow.limit(max_rows + 1).count() <= max_rows else narrow


def numbered_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with a ``row_id`` that no other row has.

    That is ``doc_id`` where one row alone has it.  Rows without an id, and those that share one, are
    stored with new numbers, so that each later read of the result sees the same ones.
    """
    rows = docs.select(F.col("doc_id").alias("row_id"), F.struct(*[docs[name] for name in docs.columns]).alias("row"))
    odd = materialize(rows.groupBy("row_id").agg(F.count("*").alias("n")).where("n > 1 or row_id is null").select("row_id"), "rows")
    if odd.isEmpty():
        return rows
    shared = broadcast_if_small(odd.where("row_id is not null"))
    odd = rows.where("row_id is null").union(rows.join(shared, "row_id", "left_semi"))
    odd = materialize(odd.select((F.monotonically_increasing_id() + FIRST_NEW_ID).alias("row_id"), "row"), "rows")
    return rows.where("row_id is not null").join(shared, "row_id", "left_anti").union(odd)
