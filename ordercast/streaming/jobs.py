"""Streaming hourly counts and the streaming raw mirror.

The source is a folder of Parquet files read with the declared schema
(``pathGlobFilter`` selects one table's files when a folder holds several).
Queries run with ``trigger(availableNow=True)``: they process what has
arrived and stop, which suits scheduled runs; with a processing-time trigger
the same code runs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trimmed
from ..functions.timecols import hour_start
from ..operators.ingest import finish_interrupted, partition_of, path_exists, read_rollup, replace_months
from ..sources.tables import EDI_TXN_SCHEMA, TXN_COLUMNS


def read_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The transaction log as a stream of rows, with its declared schema."""
    r = spark.readStream.schema(EDI_TXN_SCHEMA)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def upsert_hours(batch: DataFrame, table_path: str) -> None:
    """Replace the changed hours in the month-partitioned rollup at ``table_path``.

    Only the months that the batch changes are read and replaced.  The batch carries absolute
    counts from the streaming state, so replaying it writes the same values again.  A batch that
    stopped between two months is finished first: what it had staged is recorded beside the table.
    """
    spark = batch.sparkSession
    finish_interrupted(spark, table_path)
    changed = batch.select("sender", "ds", "orders").persist()
    months = [row["month"] for row in changed.select(partition_of("ds").alias("month")).distinct().collect()]
    if months:
        merged = changed
        if path_exists(spark, table_path):
            current = read_rollup(spark, table_path, months=months)
            merged = current.join(changed.select("sender", "ds"), ["sender", "ds"], "left_anti").unionByName(changed)
        replace_months(merged, table_path)
    changed.unpersist()


def stream_hourly_counts(stream: DataFrame, table_path: str, checkpoint: str,
                         doc_code: str = "940", available_now: bool = True):
    """Keep distinct-document counts per trimmed sender and hour current in a table.

    Each document counts once however often it is re-delivered or updated
    (streaming de-duplication on sender, hour and ``txn_id``), and late rows count however late
    (no watermark: the hour's state stays open).  Changed hours are upserted
    into ``table_path`` by ``foreachBatch``; a restart after a stop at any point neither loses nor
    doubles an hour.  Returns the started query.
    """
    docs = (stream.where((trimmed("doc_code") == F.lit(doc_code)) & F.col("source_insert_date").isNotNull())
            .select(trimmed("sender").alias("sender"), hour_start("source_insert_date").alias("ds"), "txn_id")
            .dropDuplicates(["sender", "ds", "txn_id"]))
    counts = docs.groupBy("sender", "ds").agg(F.count(F.lit(1)).alias("orders"))
    w = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda df, _: upsert_hours(df, table_path))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def stream_watermarked_counts(stream: DataFrame, out_path: str, checkpoint: str,
                              lateness: str = "2 hours", doc_code: str = "940", available_now: bool = True):
    """Hourly counts that tolerate ``lateness`` and emit each hour once, when it closes.

    Rows later than the allowance are dropped; documents repeated within it
    count once.  Closed hours are appended to Parquet files at ``out_path``.
    """
    docs = (stream.where((trimmed("doc_code") == F.lit(doc_code)) & F.col("source_insert_date").isNotNull())
            .select(trimmed("sender").alias("sender"),
                    F.col("source_insert_date").cast("timestamp").alias("event_time"), "txn_id")
            .withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["sender", "txn_id"]))
    counts = (docs.groupBy(F.window("event_time", "1 hour"), "sender")
              .agg(F.count(F.lit(1)).alias("orders"))
              .select("sender", F.col("window.start").cast("timestamp_ntz").alias("ds"), "orders"))
    w = (counts.writeStream.outputMode("append").format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def stream_mirror(stream: DataFrame, mirror_path: str, checkpoint: str, available_now: bool = True):
    """Append every streamed row to the mirror folder, exactly once.

    The file sink commits each batch in its metadata log, so a restart after
    a stop neither loses nor repeats rows; copies in the source stay copies.
    """
    w = (stream.select(*TXN_COLUMNS).writeStream.format("parquet").option("path", mirror_path)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
