"""Streaming jobs over the transaction log folder; each returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.ingest import read_rollup
from ..session import configure, new_work_path
from ..sources.tables import TXN_COLUMNS
from ..streaming import jobs as J


def _txn_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as a stream; the pattern fits a single file as well as a folder of part files."""
    return J.read_stream(spark, f"{data_dir}/edi_txn.parquet*")


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into an hourly rollup table (upserted per batch) and return the table."""
    configure(spark)
    base = new_work_path(spark, "stream_hourly_stats")
    q = J.stream_hourly_counts(_txn_stream(spark, data_dir), f"{base}/rollup", f"{base}/checkpoint")
    q.awaitTermination()
    return read_rollup(spark, f"{base}/rollup")


def stream_hourly_stats_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream closed hours with a two-hour lateness allowance; return the emitted hours."""
    configure(spark)
    base = new_work_path(spark, "stream_watermarked")
    q = J.stream_watermarked_counts(_txn_stream(spark, data_dir), f"{base}/out",
                                    f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def stream_mirror_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a mirror folder; return the mirror's rows."""
    configure(spark)
    base = new_work_path(spark, "stream_mirror")
    q = J.stream_mirror(_txn_stream(spark, data_dir), f"{base}/mirror", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/mirror").select(*TXN_COLUMNS)
