"""The corpus pipeline: from raw documents to token files, one stored table per stage.

Documents without an id, or with one that several rows share, are judged row by row like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.llm import decontamination, divergence, jobs, mixing, neardup
from ordercast.llm.tables import broadcast_if_small, numbered_rows, read_table
from ordercast.session import materialize, new_work_path


#: Documents that Python workers are sent at once.  Ten thousand, Spark's default, can be gigabytes if they are long.
BATCH_ROWS = 1000
#: Words that a Python worker remembers in token files; earlier stages have left executors less room than that job has alone.
WORD_MEMORY = 200_000


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def _numbered(docs: DataFrame) -> DataFrame:
    _small_batches(docs.sparkSession)
    return numbered_rows(docs)


def _texts(rows: DataFrame) -> DataFrame:
    """What the operators read of numbered rows."""
    return rows.select(F.col("row_id").alias("doc_id"), "row.text", "row.lang", "row.source")


def _without(rows: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents of numbered rows, but for those that ``unwanted`` lists."""
    unwanted = materialize(unwanted.select(F.col("doc_id").alias("row_id")).distinct(), "corpus_pipeline")
    return rows.join(broadcast_if_small(unwanted), "row_id", "left_anti").select("row.*")


def passing_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    rows = _numbered(docs)
    return _without(rows, divergence.quality_rules(_texts(rows)).where("not kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, repeated rows included."""
    rows = _numbered(docs)
    return _without(rows, neardup.near_duplicates(_texts(rows)).where("not kept"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    rows = _numbered(docs)
    return _without(rows, decontamination.find_benchmark_items(_texts(rows), read_table(spark, data_dir, "benchmark")))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    rows = _numbered(docs)
    mix = mixing.mix_sources(_texts(rows), F.array("source"), jobs.SOURCE_WEIGHTS)
    copies = materialize(mix.documents.where("copies > 0").select(F.col("doc_id").alias("row_id"), "copies"), "corpus_pipeline")
    return (rows.join(broadcast_if_small(copies), "row_id")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return each document's place and checksum in them."""
    _small_batches(spark)
    return jobs.stored_tokens(spark, docs, WORD_MEMORY)


STAGES = [
    ("quality rules", passing_quality_rules),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("mixing", mixed_to_weights),
    ("token files", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each reads what the one before has written."""
    table = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, f"corpus_pipeline/{name.replace(' ', '_')}")
        stage(spark, table, data_dir).write.parquet(path)
        table = spark.read.parquet(path)
    return table
