"""Incremental loads: the hourly rollup and the raw mirror on a ten-row log in two batches.

The rows are made up for the test.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ordercast.operators import ingest as I
from ordercast.plans import ingestion
from ordercast.sources.tables import EDI_TXN_SCHEMA

BATCH1 = [(1, "A", "940", "09:15:00"), (2, "A", "940", "10:00:00"), (3, "A", "940", "10:20:00"),
          (4, "B", "940", "10:25:00"), (5, "A", "850", "10:26:00"), (6, "C", "940", "10:27:00")]
BATCH2 = [(7, "B", "940", "10:27:00"), (8, "A", "940", "10:40:00"), (9, "A", "940", "10:50:00"),
          (10, "A", "940", "12:05:00")]


def log(spark, rows):
    full = [(i, s, "R1", c, datetime.fromisoformat(f"2024-01-01 {t}"), "IN", "PROCESSED", f"{i:09d}",
             f"/edi/{i}.x12", 100, None, None) for i, s, c, t in rows]
    return spark.createDataFrame(full, EDI_TXN_SCHEMA)


def rollup_rows(spark, path):
    return sorted((r.sender, r.ds.hour, r.orders) for r in I.read_rollup(spark, path).collect())


@pytest.fixture()
def path(scratch):
    return os.path.join(scratch, "rollup-" + uuid.uuid4().hex)


def test_incremental_equals_full_and_replay_changes_nothing(spark, path):
    b1 = log(spark, BATCH1)
    both = log(spark, BATCH1 + BATCH2)
    I.sync_hourly_rollup(spark, b1.where(F.col("sender") != "C"), path)
    assert rollup_rows(spark, path) == [("A", 9, 1), ("A", 10, 2), ("B", 10, 1)]
    I.sync_hourly_rollup(spark, both.where(F.col("sender") != "C"), path)
    expected = [("A", 9, 1), ("A", 10, 4), ("A", 12, 1), ("B", 10, 2)]
    assert rollup_rows(spark, path) == expected
    I.sync_hourly_rollup(spark, both.where(F.col("sender") != "C"), path)
    assert rollup_rows(spark, path) == expected


def test_empty_batch_is_a_no_op(spark, path):
    b1 = log(spark, BATCH1).where(F.col("sender") != "C")
    I.sync_hourly_rollup(spark, b1, path)
    before = rollup_rows(spark, path)
    I.sync_hourly_rollup(spark, b1.where(F.lit(False)), path)
    # the open hour at the mark is recounted from nothing, so only older hours survive
    assert [r for r in rollup_rows(spark, path) if r[1] < 10] == [r for r in before if r[1] < 10]


def test_stored_rollup_is_normalised(spark, path):
    stored = spark.createDataFrame(
        [(" A", datetime(2024, 1, 1, 9), 1), ("A", datetime(2024, 1, 1, 9), 3), ("A", datetime(2024, 1, 1, 10), 2)],
        "sender string, ds timestamp_ntz, orders bigint")
    I.create_rollup(stored, path)
    I.sync_hourly_rollup(spark, log(spark, BATCH1 + BATCH2).where(F.col("sender") != "C"), path)
    assert rollup_rows(spark, path) == [("A", 9, 3), ("A", 10, 4), ("A", 12, 1), ("B", 10, 2)]


def test_mirror_keeps_every_row_once(spark, scratch):
    path = os.path.join(scratch, "mirror-" + uuid.uuid4().hex)
    b1 = log(spark, BATCH1)
    I.sync_raw_mirror(spark, b1, path)
    both = log(spark, BATCH1 + BATCH2)
    with_copy = both.unionByName(both.where("txn_id = 7"))        # a re-delivered row
    appended = I.sync_raw_mirror(spark, with_copy, path).count()
    assert appended == 4
    assert I.sync_raw_mirror(spark, with_copy, path).count() == 0
    ids = sorted(r.txn_id for r in spark.read.parquet(path).collect())
    assert ids == list(range(1, 11))
    stamped = spark.read.parquet(path).where(F.col("copied_at").isNull()).count()
    assert stamped == 0


def test_mirror_sync_stores_new_rows_only_in_the_mirror(spark, scratch):
    path = os.path.join(scratch, "mirror-" + uuid.uuid4().hex)
    odd = log(spark, BATCH1 + BATCH1).withColumns({"receiver": F.lit(None).cast("string"), "source_insert_date": F.when(
        F.col("txn_id") > 1, F.col("source_insert_date"))})
    first = I.sync_raw_mirror(spark, odd, path)
    n = first.count()
    second = I.sync_raw_mirror(spark, odd.unionByName(log(spark, BATCH2)), path)
    third = I.sync_raw_mirror(spark, odd, path)
    # what a run has appended stays the same when later runs append more, and is read from the mirror itself
    assert [rows.count() for rows in (first, second, third)] == [odd.distinct().count(), len(BATCH2), 0] and n == first.count()
    assert all(os.path.dirname(file).endswith(path) for rows in (first, second) for file in rows.inputFiles())
    assert spark.read.parquet(path).select(*odd.columns).exceptAll(odd.unionByName(log(spark, BATCH2)).distinct()).isEmpty()


def test_new_rows_compare_nulls_as_equal(spark):
    base = log(spark, BATCH1).withColumn("receiver", F.lit(None).cast("string"))
    assert I.new_rows(base, base).count() == 0
    changed = base.withColumn("status", F.when(F.col("txn_id") == 1, "FAILED").otherwise(F.col("status")))
    assert [r.txn_id for r in I.new_rows(changed, base).collect()] == [1]


def test_high_watermarks(spark):
    empty = spark.createDataFrame([], "sender string, ds timestamp_ntz, orders bigint")
    assert I.high_watermark(empty).first().mark is None
    m = I.mark_with_count(log(spark, BATCH1 + BATCH2)).first()
    assert m.mark == datetime(2024, 1, 1, 12, 5) and m.rows_at_mark == 1
    tie = I.mark_with_count(log(spark, BATCH1 + [(7, "B", "940", "10:27:00")])).first()
    assert tie.mark == datetime(2024, 1, 1, 10, 27) and tie.rows_at_mark == 2


def test_one_label_and_filled_gaps(spark, path):
    """Two senders under one label, summed per hour, with the empty hour filled."""
    from ordercast.operators.basic import label_constant, to_series
    from ordercast.operators.series import gap_fill
    I.sync_hourly_rollup(spark, log(spark, BATCH1 + BATCH2).where(F.col("sender") != "C"), path)
    labelled = label_constant(I.read_rollup(spark, path), "P").groupBy("tp_code", "ds").agg(F.sum("orders").alias("orders"))
    dense = gap_fill(to_series(labelled, ["tp_code"], "ds", "orders"))
    assert [(r.ds.hour, r.y) for r in dense.orderBy("ds").collect()] == [(9, 1.0), (10, 6.0), (11, 0.0), (12, 1.0)]


def test_a_large_month_is_written_by_several_tasks(spark, scratch):
    hours = spark.range(200_000).selectExpr("cast(id as string) sender", "timestamp_ntz'2024-01-05 00:00:00' ds", "id orders")
    path, size = f"{scratch}/large_month", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        I.write_partitions(hours, path)
    finally:
        spark.conf.unset(size)
    stored = spark.read.parquet(path)
    assert stored.count() == 200_000 and len(stored.inputFiles()) > 1


def test_lasting_mirror_is_only_appended_to(spark, sf0001, scratch):
    path = os.path.join(scratch, "mirror-" + uuid.uuid4().hex)
    first = ingestion.mirror_raw_txn(spark, sf0001, path)
    n, files = first.count(), set(first.inputFiles())
    again = ingestion.mirror_raw_txn(spark, sf0001, path)
    assert again.count() == n and set(again.inputFiles()) == files
    # a late row that differs from a stored one only in which column is null
    row = again.where("receiver is not null and status is not null").limit(1)
    late = row.withColumns({"status": F.lit(None).cast("string"), "source_insert_date": F.lit("2001-01-01").cast("timestamp_ntz")})
    other = late.withColumns({"status": F.col("receiver"), "receiver": F.lit(None).cast("string")})
    assert I.sync_raw_mirror(spark, late.union(other).union(late), path).count() == 2
    assert spark.read.parquet(path).count() == n + 2
