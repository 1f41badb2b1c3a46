"""Sinks: file collections, CSV exports and catalog tables.

A "collection" is a folder of Parquet or JSON files addressed by path; on a
cluster any shared file system or object store works.  Document-store
connectors plug in through ``fmt`` and ``options``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def collection_scan(spark: SparkSession, path: str, fmt: str = "parquet",
                    schema: T.StructType | None = None, **options) -> DataFrame:
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def collection_append(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    df.write.format(fmt).options(**options).mode("append").save(path)


def collection_overwrite(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    df.write.format(fmt).options(**options).mode("overwrite").save(path)


def csv_export(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header line and no index column.

    ``single_file`` coalesces to one part file; use it only for a bounded
    result such as a top-k publication.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def catalog_store(df: DataFrame, table: str, partition_by: Sequence[str], location: str) -> DataFrame:
    """Write ``df`` into a partitioned catalog table, replacing only its partitions.

    The table is created (external, at ``location``) when missing; later writes
    overwrite exactly the partitions present in ``df`` and keep the others.
    Returns the table read back by name.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        (df.limit(0).write.format("parquet").partitionBy(*partition_by)
         .option("path", location).mode("append").saveAsTable(table))
    cols = spark.table(table).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        # one task per partition value: each written partition gets one file
        df.select(*cols).repartition(*partition_by).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)
    spark.catalog.refreshTable(table)
    return spark.table(table)
