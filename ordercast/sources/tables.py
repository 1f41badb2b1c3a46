"""Declared schemas of the stored tables and a reader that enforces them.

Every table the library owns or consumes has a ``StructType`` here, so a job
never depends on schema inference, and the row-order helpers that the
"latest version wins" rules need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the transaction log, in stored order.
TXN_COLUMNS = [
    "txn_id", "sender", "receiver", "doc_code", "source_insert_date", "direction",
    "status", "control_no", "file_name", "byte_size", "amount", "line_count",
]

EDI_TXN_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("sender", T.StringType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("doc_code", T.StringType()),
    T.StructField("source_insert_date", T.TimestampNTZType()),
    T.StructField("direction", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("control_no", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("line_count", T.IntegerType()),
])

TXN_MIRROR_SCHEMA = T.StructType(
    EDI_TXN_SCHEMA.fields + [T.StructField("copied_at", T.TimestampNTZType())])

TXN_STATS_SCHEMA = T.StructType([
    T.StructField("sender", T.StringType()),
    T.StructField("ds", T.TimestampNTZType()),
    T.StructField("orders", T.LongType()),
])

TRADING_PARTNERS_SCHEMA = T.StructType([
    T.StructField("tp_id", T.LongType()),
    T.StructField("tp_code", T.StringType()),
    T.StructField("tp_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("onboarded_on", T.DateType()),
    T.StructField("notes", T.StringType()),
])

PARTNER_IDS_SCHEMA = T.StructType([
    T.StructField("edi_id", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("tp_id", T.LongType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

DOC_CODES_SCHEMA = T.StructType([
    T.StructField("doc_code", T.StringType()),
    T.StructField("doc_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("is_order", T.BooleanType()),
])

SEASON_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("period_days", T.DoubleType()),
    T.StructField("fourier_order", T.IntegerType()),
])

SAVED_MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("tp_code", T.StringType()),
    T.StructField("fitted_at", T.TimestampNTZType()),
    T.StructField("draw", T.IntegerType()),
    T.StructField("t_start", T.TimestampNTZType()),
    T.StructField("t_span_seconds", T.LongType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("sigma_obs", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("delta", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("seasons", T.ArrayType(SEASON_TYPE)),
])

SCHEMAS = {
    "edi_txn": EDI_TXN_SCHEMA,
    "txn_mirror": TXN_MIRROR_SCHEMA,
    "txn_stats": TXN_STATS_SCHEMA,
    "trading_partners": TRADING_PARTNERS_SCHEMA,
    "partner_ids": PARTNER_IDS_SCHEMA,
    "doc_codes": DOC_CODES_SCHEMA,
    "saved_models": SAVED_MODELS_SCHEMA,
}

ROW_ORDER = "_row_order"


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               with_row_order: bool = False) -> DataFrame:
    """Read a stored Parquet table with its declared schema.

    ``with_row_order`` adds ``_row_order``, a struct of the file path and the
    row's position inside that file.  Ordering by it reproduces the table's
    stored (arrival) order, which decides which version of a repeated
    transaction is current.  It comes from Parquet's hidden file metadata, so
    it costs no shuffle and does not depend on how Spark splits the files.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if with_row_order:
        df = df.withColumn(ROW_ORDER, row_order_col())
    return df


def row_order_col() -> Column:
    """Struct ``(file_path, row_index)``: comparable, so ``max_by`` can use it."""
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("pos"))
