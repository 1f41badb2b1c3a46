"""Incremental ingestion: high-water marks, the hourly rollup and the raw mirror.

Rules the jobs keep, whatever the order or timing of loads:

* The rollup's mark is its latest hour.  Hours from the mark on are recounted
  with ``>=`` on the raw time (pushed to the scan) and *replace* the stored
  hours, so an incremental load equals a full one and a rerun changes nothing.
* The mirror is compared with the source on the full row, not a time mark cut
  to seconds, so late rows and rows stamped exactly at the mark are not lost
  and nothing is copied twice.
* Intermediate results are written to the shared folder before a table is
  replaced, so no job reads a path it is overwriting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import trimmed
from ..functions.timecols import month_start
from ..session import materialize, new_work_path
from pyspark.sql import types as T

from ..sources.tables import ROW_ORDER, TXN_COLUMNS, TXN_STATS_SCHEMA
from .transactions import current_versions, hourly_counts

ROLLUP_COLUMNS = ["sender", "ds", "orders"]


def high_watermark(target: DataFrame, ts: str = "ds", out: str = "mark") -> DataFrame:
    """One row: the latest ``ts`` in ``target`` (NULL when empty, meaning a full load)."""
    return target.agg(F.max(ts).alias(out))


def mark_with_count(target: DataFrame, ts: str = "source_insert_date") -> DataFrame:
    """One row: the latest non-NULL ``ts`` at full precision and how many rows carry it."""
    mark = target.select(F.max(ts)).scalar()
    return target.agg(mark.alias("mark"), F.count_if(F.col(ts) == mark).alias("rows_at_mark"))


def normalize_rollup(rollup: DataFrame) -> DataFrame:
    """Trim senders and keep the largest count of repeated (sender, hour) rows.

    Earlier loads appended the then-open hour's partial count; the largest is
    the most complete.
    """
    return (rollup.select(trimmed("sender").alias("sender"), "ds", "orders")
            .groupBy("sender", "ds").agg(F.max("orders").alias("orders")))


def distinct_rows(df: DataFrame, cols: Sequence[str] = ROLLUP_COLUMNS) -> DataFrame:
    """Drop rows repeating another row exactly in ``cols``."""
    return df.select(*cols).distinct()


# The stored rollup is partitioned by month: one partition holds at most
# senders x 744 hours, so a sync rewrites little and files stay large.
PARTITION = "month"


def partition_of(ds) -> "F.Column":
    return month_start(ds)


def read_rollup(spark: SparkSession, path: str, since=None, months=None) -> DataFrame:
    """The stored rollup (``sender, ds, orders``) of a month-partitioned folder.

    With ``since`` only the months from that time's on are read, with ``months`` only those (first days).
    """
    schema = T.StructType(TXN_STATS_SCHEMA.fields + [T.StructField(PARTITION, T.DateType())])
    stored = spark.read.schema(schema).parquet(path)
    if since is not None:
        stored = stored.where(F.col(PARTITION) >= F.lit(since.date().replace(day=1)))
    if months is not None:
        stored = stored.where(F.col(PARTITION).isin(months))
    # a row without a count stands for a month that has become empty
    return stored.where(F.col("orders").isNotNull()).select(*ROLLUP_COLUMNS)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_partitions(df: DataFrame, path: str) -> None:
    """Replace exactly the months present in ``df`` (dynamic partition overwrite).

    Adaptive execution splits a large month over several tasks.
    """
    (df.withColumn(PARTITION, partition_of("ds")).select(*ROLLUP_COLUMNS, PARTITION)
     .hint("rebalance", PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))


def _record_path(path: str) -> str:
    return f"{path.rstrip('/')}_sync"


def _record(spark: SparkSession, path: str, stage: str) -> None:
    spark.createDataFrame([(stage,)], "stage string").coalesce(1).write.mode("overwrite").json(_record_path(path))


def finish_interrupted(spark: SparkSession, path: str) -> None:
    """Apply again what a run had staged but may not have written to all months."""
    if path_exists(spark, _record_path(path)):
        left = spark.read.schema("stage string").json(_record_path(path)).where("stage <> ''").first()
        if left:
            write_partitions(spark.read.parquet(left["stage"]), path)
            _record(spark, path, "")


def replace_months(changed: DataFrame, path: str) -> None:
    """Replace the months of ``changed`` so that an interrupted run can be finished.

    Months are replaced one by one.  The new content is staged first and recorded beside the
    table, and the record is cleared after the last month.
    """
    spark, stage = changed.sparkSession, new_work_path(changed.sparkSession, "rollup_stage")
    changed.write.parquet(stage)
    _record(spark, path, stage)
    write_partitions(spark.read.parquet(stage), path)
    _record(spark, path, "")


def create_rollup(rollup: DataFrame, path: str) -> None:
    """Store an existing rollup (for example one loaded elsewhere) as a month-partitioned table."""
    replace_months(normalize_rollup(rollup), path)


def sync_hourly_rollup(spark: SparkSession, source: DataFrame, path: str,
                       doc_code: str = "940", ts: str = "source_insert_date") -> DataFrame:
    """Bring the stored rollup at ``path`` up to date from ``source`` and return it.

    1. Read the mark (latest stored hour); only this one value reaches the driver.
    2. Recount distinct documents per trimmed sender and hour from source rows
       with ``ts >= mark`` (a pushed-down filter; rows before the mark are
       ignored even if they arrived late).
    3. The new content of every month from the mark's month on is the stored
       hours before the mark plus the recount; it is staged in the shared
       folder and then replaces exactly those months.  Older months are untouched.

    With no stored rollup every hour is counted.  Rerunning with an unchanged
    source reproduces the same table.  A run that stopped while it replaced
    months is finished first.
    """
    finish_interrupted(spark, path)
    exists = path_exists(spark, path)
    mark = None
    if exists:
        mark = read_rollup(spark, path).agg(F.max("ds")).first()[0]
    src = source
    if mark is not None:
        src = src.where(F.col(ts) >= F.lit(mark).cast("timestamp_ntz"))
    recount = hourly_counts(src, keys=("sender",), ts=ts, doc_code=doc_code)
    if mark is None:
        changed = recount
    else:
        mark_lit = F.lit(mark).cast("timestamp_ntz")
        kept = read_rollup(spark, path, since=mark).where(F.col("ds") < mark_lit)
        # keeps the mark's month among those replaced when none of its hours is left
        emptied = spark.range(1).select(F.lit("").alias("sender"), mark_lit.alias("ds"),
                                        F.lit(None).cast("long").alias("orders"))
        changed = kept.unionByName(recount).unionByName(emptied)
    replace_months(changed, path)
    return read_rollup(spark, path)


# Stored with each mirrored row: 128 bits that stand for all its columns.  Parquet reads them without the rest.
DIGEST = ["row_a", "row_b"]


def with_digest(df: DataFrame, cols: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """Add two 64-bit hashes over ``cols``; rows differ in them if they differ in any value."""
    # hashing skips nulls, so which columns are null is hashed as well
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return df.withColumns({name: F.xxhash64(F.lit(seed), nulls, *cols) for seed, name in enumerate(DIGEST)})


def create_mirror(rows: DataFrame, path: str, cols: Sequence[str] = TXN_COLUMNS) -> None:
    """Store an existing copy of the log (``cols`` and ``copied_at``) as a mirror, equal rows once."""
    with_digest(rows.select(*cols, "copied_at"), cols).dropDuplicates(DIGEST).write.parquet(path)


def missing_digests(source: DataFrame, target: DataFrame, cols: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """Digests of the rows of ``source`` with no equal row in ``target`` (NULL equals NULL), stored once.

    Only the digests of both sides are shuffled and compared, those that a mirror has stored as they are.
    """
    held = target if set(DIGEST) <= set(target.columns) else with_digest(target, cols)
    found = with_digest(source.select(*cols), cols).select(*DIGEST).distinct()
    return materialize(found.join(held.select(*DIGEST), DIGEST, "left_anti"), "missing_rows")


def rows_of(source: DataFrame, digests: DataFrame, cols: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """The rows of ``source`` that ``digests`` stand for, equal rows once, and their digests."""
    return with_digest(source.select(*cols), cols).join(digests, DIGEST, "left_semi").dropDuplicates(DIGEST)


def new_rows(source: DataFrame, target: DataFrame, cols: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """Distinct rows of ``source`` with no equal row in ``target`` (NULL equals NULL), and their digests."""
    return rows_of(source, missing_digests(source, target, cols), cols)


def sync_raw_mirror(spark: SparkSession, source: DataFrame, path: str,
                    cols: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """Append to the mirror at ``path`` every source row it does not hold yet, equal rows once.

    Late rows are found however old they are.  New rows are stamped with ``copied_at``.  Existing
    mirror rows are never rewritten; a rerun, or a restart after a failed run, copies only what is
    still missing, and writes nothing if that is nothing.  Returns the rows appended in this run,
    which their ``copied_at`` tells from all others.
    """
    now = spark.range(1).select(F.localtimestamp().cast("string")).first()[0]
    stamp = F.lit(now).cast("timestamp_ntz")
    if path_exists(spark, path):
        missing = missing_digests(source, spark.read.parquet(path), cols)
        fresh = None if missing.isEmpty() else rows_of(source, missing, cols)
    else:
        fresh = with_digest(source.select(*cols), cols).dropDuplicates(DIGEST)
    if fresh is not None:
        fresh.withColumn("copied_at", stamp).write.mode("append").parquet(path)
    schema = source.select(*cols, stamp.alias("copied_at")).schema
    return spark.read.schema(schema).parquet(path).where(F.col("copied_at") == stamp)


def missed_by_mark(source: DataFrame, mirror: DataFrame, ts: str = "source_insert_date") -> DataFrame:
    """Documents at or before the mirror's latest time that the mirror lacks.

    These are the late rows a copy job keyed on a time mark would lose.
    """
    mark = mirror.select(F.max(ts)).scalar()
    old = source.where(F.col(ts).isNotNull() & (F.col(ts) <= mark))
    ids = mirror.select("txn_id").distinct()
    return (old.join(ids, "txn_id", "left_anti")
            .groupBy("txn_id").agg(F.min(ts).alias(ts)))


def version_drift(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Documents whose current mirrored version differs from the source's in status or size.

    Both inputs must carry ``_row_order``; NULL compares equal to NULL.
    """
    cols = ["txn_id", "status", "byte_size"]
    src = current_versions(source, columns=cols)
    mir = current_versions(mirror, columns=cols)
    j = mir.alias("m").join(src.alias("s"), "txn_id")
    differs = ~F.col("m.status").eqNullSafe(F.col("s.status")) | \
        ~F.col("m.byte_size").eqNullSafe(F.col("s.byte_size"))
    return j.where(differs).select(
        "txn_id", F.col("m.status").alias("mirror_status"), F.col("s.status").alias("source_status"),
        F.col("m.byte_size").alias("mirror_byte_size"), F.col("s.byte_size").alias("source_byte_size"))


def reconcile_rollup(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """Stored against recounted hourly counts where both cover the same hours.

    Window: from the recount's first hour up to (excluding) the stored mark.
    Only senders present in the stored rollup are compared.  Returns the
    (sender, hour) pairs where the counts differ or one side is missing.
    """
    st = normalize_rollup(stored)
    lo = recount.select(F.min("ds")).scalar()
    hi = st.select(F.max("ds")).scalar()
    senders = st.select("sender").distinct()
    st_w = st.where((F.col("ds") >= lo) & (F.col("ds") < hi)).select(
        "sender", "ds", F.col("orders").alias("stored"))
    rc_w = (recount.join(senders, "sender", "left_semi")
            .where((F.col("ds") >= lo) & (F.col("ds") < hi))
            .select("sender", "ds", F.col("orders").alias("recounted")))
    j = st_w.join(rc_w, ["sender", "ds"], "full_outer")
    return j.where(~F.col("stored").eqNullSafe(F.col("recounted")))


def late_arrivals(txn: DataFrame, ts: str = "source_insert_date", threshold_seconds: int = 3600,
                  chunk_rows: int = 1 << 20) -> DataFrame:
    """Per day, rows that arrived more than ``threshold_seconds`` behind earlier rows.

    A row's lag is the latest time among all rows stored before it minus its
    own.  That running maximum is a prefix scan over stored order, computed in
    parallel: rows are cut into chunks of ``chunk_rows`` consecutive rows; the
    running maximum inside a chunk is a window partitioned by chunk, seeded
    with the maximum of all earlier chunks (a prefix over one row per chunk).
    ``txn`` must carry ``_row_order``.
    """
    rows = (txn.where(F.col(ts).isNotNull())
            .select(F.col(ts).alias("ts"), F.col(f"{ROW_ORDER}.file").alias("_f"),
                    F.col(f"{ROW_ORDER}.pos").alias("_p"))
            .withColumn("_c", F.floor(F.col("_p") / F.lit(chunk_rows))))
    chunk_max = rows.groupBy("_f", "_c").agg(F.max("ts").alias("_cmax"))
    earlier = Window.orderBy("_f", "_c").rowsBetween(Window.unboundedPreceding, -1)
    seeds = chunk_max.select("_f", "_c", F.max("_cmax").over(earlier).alias("_seed"))
    inside = Window.partitionBy("_f", "_c").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = (rows.withColumn("_inmax", F.max("ts").over(inside))
                 .join(seeds, ["_f", "_c"])
                 .withColumn("_prev", F.greatest("_inmax", "_seed")))
    lag = F.timestamp_diff("SECOND", F.col("ts"), F.col("_prev"))
    late = with_prev.withColumn("_lag", lag).where(F.col("_lag") > threshold_seconds)
    return (late.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max("_lag").alias("max_lag_seconds")))
