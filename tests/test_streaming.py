"""Streams over a folder of log files equal the batch results, also across restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordercast.operators import ingest
from ordercast.operators.ingest import read_rollup
from ordercast.operators.transactions import hourly_counts
from ordercast.sources.tables import TXN_COLUMNS, read_table
from ordercast.streaming import jobs as J

from .compare import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def parts(data_root):
    """The odd log cut into three files, in stored order."""
    table = pq.read_table(os.path.join(data_root, "odd", "edi_txn.parquet"))
    folder = tempfile.mkdtemp(prefix="ordercast-stream-src-")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    paths = []
    for i in range(3):
        p = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), p)
        paths.append(p)
    return folder, paths, table


def _staged(paths, upto):
    folder = tempfile.mkdtemp(prefix="ordercast-stream-in-")
    for p in paths[:upto]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


def test_hourly_stream_equals_batch_across_a_restart(spark, parts, data_root):
    folder, paths, _ = parts
    inbox = _staged(paths, 1)
    base = tempfile.mkdtemp(prefix="ordercast-stream-out-")
    table, ckpt = f"{base}/rollup", f"{base}/ckpt"
    J.stream_hourly_counts(J.read_stream(spark, inbox, max_files_per_trigger=1), table, ckpt).awaitTermination()
    for p in paths[1:]:                      # more files arrive; the stream restarts from its checkpoint
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    J.stream_hourly_counts(J.read_stream(spark, inbox, max_files_per_trigger=1), table, ckpt).awaitTermination()
    J.stream_hourly_counts(J.read_stream(spark, inbox), table, ckpt).awaitTermination()   # nothing new
    expected = hourly_counts(read_table(spark, os.path.join(data_root, "odd"), "edi_txn"))
    assert_same_rows(rows_of_spark(read_rollup(spark, table)), rows_of_spark(expected))


def test_hourly_stream_finishes_a_batch_that_stopped_within_a_month(spark, parts, data_root, monkeypatch):
    _, paths, _ = parts
    inbox, base, write = _staged(paths, 1), tempfile.mkdtemp(prefix="ordercast-stream-out-"), ingest.write_partitions

    def run():
        J.stream_hourly_counts(J.read_stream(spark, inbox), f"{base}/rollup", f"{base}/ckpt").awaitTermination()

    def lose_hours(df, path):
        write(df.where("hour(ds) = 0"), path)
        raise OSError("stopped")

    run()
    os.link(paths[1], os.path.join(inbox, os.path.basename(paths[1])))
    monkeypatch.setattr(ingest, "write_partitions", lose_hours)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(ingest, "write_partitions", write)
    expected = hourly_counts(spark.read.parquet(*paths[:2]))
    assert read_rollup(spark, f"{base}/rollup").count() < expected.count()
    run()
    assert_same_rows(rows_of_spark(read_rollup(spark, f"{base}/rollup")), rows_of_spark(expected))


def test_mirror_stream_copies_every_row_once(spark, parts):
    folder, paths, table = parts
    inbox = _staged(paths, 2)
    base = tempfile.mkdtemp(prefix="ordercast-mirror-out-")
    mirror, ckpt = f"{base}/mirror", f"{base}/ckpt"
    J.stream_mirror(J.read_stream(spark, inbox), mirror, ckpt).awaitTermination()
    os.link(paths[2], os.path.join(inbox, os.path.basename(paths[2])))
    J.stream_mirror(J.read_stream(spark, inbox), mirror, ckpt).awaitTermination()
    J.stream_mirror(J.read_stream(spark, inbox), mirror, ckpt).awaitTermination()
    got = spark.read.parquet(mirror).select(*TXN_COLUMNS)
    src = spark.read.parquet(*paths).select(*TXN_COLUMNS)
    assert got.count() == table.num_rows
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_watermarked_stream_emits_closed_hours_only(spark, parts):
    folder, paths, _ = parts
    base = tempfile.mkdtemp(prefix="ordercast-wm-out-")
    q = J.stream_watermarked_counts(J.read_stream(spark, folder, max_files_per_trigger=1), f"{base}/out",
                                    f"{base}/ckpt")
    q.awaitTermination()
    out = spark.read.parquet(f"{base}/out")
    batch = hourly_counts(spark.read.parquet(*paths))
    # every emitted hour is a real hour of the log, never counted above the exact count
    joined = out.join(batch.withColumnRenamed("orders", "exact"), ["sender", "ds"], "left")
    assert joined.where("exact IS NULL OR orders > exact").count() == 0
    assert out.groupBy("sender", "ds").count().where("count > 1").count() == 0
