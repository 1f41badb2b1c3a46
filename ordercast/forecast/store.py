"""Persisting model rows: JSON files with the key as a column, read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources.tables import SAVED_MODELS_SCHEMA


#: Times with all six decimals of a second; the default layout would cut them to three.
TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def save_models(models: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON record per model row; arrays and structs keep their order and NULLs."""
    models.write.mode(mode).options(**TIMES).json(path)


def load_models(spark: SparkSession, path: str, schema: T.StructType = SAVED_MODELS_SCHEMA) -> DataFrame:
    """Model rows read back with a declared schema (no inference)."""
    return spark.read.schema(schema).options(**TIMES).json(path)
