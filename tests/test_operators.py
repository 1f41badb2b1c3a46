"""Operators against brute-force versions, on the odd tables and on small hand-built rows."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ordercast.operators import ingest as I
from ordercast.operators import series as S
from ordercast.operators.ranking import count_smaller
from ordercast.operators.transactions import current_versions
from ordercast.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def stored_rows(path):
    return pq.read_table(path).to_pylist()


def test_current_version_is_last_in_stored_order(spark, odd):
    rows = stored_rows(os.path.join(odd, "edi_txn.parquet"))
    last = {}
    for r in rows:
        last[r["txn_id"]] = r
    got = {r.txn_id: r.asDict() for r in current_versions(read_table(spark, odd, "edi_txn", True)).collect()}
    assert set(got) == set(last)
    for k, r in last.items():
        assert got[k]["status"] == r["status"] and got[k]["byte_size"] == r["byte_size"]


def test_late_arrivals_match_a_sequential_scan(spark, odd):
    rows = [r for r in stored_rows(os.path.join(odd, "edi_txn.parquet")) if r["source_insert_date"] is not None]
    best = None
    expected = {}
    for r in rows:
        ts = r["source_insert_date"]
        if best is not None and best > ts:
            lag = (best - ts).days * 86400 + (best - ts).seconds
            if lag > 3600:
                d = ts.date()
                n, m = expected.get(d, (0, 0))
                expected[d] = (n + 1, max(m, lag))
        best = ts if best is None or ts > best else best
    txn = read_table(spark, odd, "edi_txn", True)
    got = {r.day: (r.late_rows, r.max_lag_seconds) for r in I.late_arrivals(txn, chunk_rows=1000).collect()}
    assert got == expected


def test_count_smaller_matches_brute_force(spark):
    random.seed(3)
    vals = [random.choice([None, 1.0, 2.0, 2.0, 3.5]) if i % 7 == 0 else float(random.randint(0, 50))
            for i in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    got = {r.id: (r.lt, r.gt) for r in count_smaller(count_smaller(df, "v", "lt", buckets=7), "v", "gt",
                                                    descending=True, buckets=5).collect()}
    present = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] == (None, None)
        else:
            assert got[i] == (sum(x < v for x in present), sum(x > v for x in present))


def hourly(spark, key, hours, values=None):
    start = datetime(2022, 1, 3)
    rows = [(key, start + timedelta(hours=h), float(values[i] if values else 1.0)) for i, h in enumerate(hours)]
    return spark.createDataFrame(rows, "tp_code string, ds timestamp_ntz, y double")


def test_gap_fill_and_resample_keep_totals(spark):
    df = hourly(spark, "P", [0, 5, 30, 24 * 40], [1, 2, 3, 4]).unionByName(hourly(spark, "Q", [7], [9]))
    dense = S.gap_fill(df)
    assert dense.where("tp_code = 'P'").count() == 24 * 40 + 1
    for grain, n_buckets in (("day", 41), ("week", 6), ("month", 2)):
        out = S.resample(df, grain).where("tp_code = 'P'")
        assert out.count() == n_buckets
        assert out.agg(F.sum("y")).first()[0] == 10.0
    assert dense.where("tp_code = 'Q'").count() == 1


def test_future_frame_and_time_split(spark):
    df = hourly(spark, "P", [0, 2, 3, 9, 10])
    fr = S.future_frame(df, periods=3).orderBy("ds").collect()
    assert [r.is_future for r in fr] == [False] * 5 + [True] * 3
    assert fr[-1].ds == datetime(2022, 1, 3, 13)
    split = {r.ds.hour: r.split for r in S.time_split(df).collect()}
    assert split == {0: "train", 2: "train", 3: "train", 9: "train", 10: "test"}


def test_stored_order_spans_files_named_in_arrival_order(spark, odd, tmp_path):
    table = pq.read_table(os.path.join(odd, "edi_txn.parquet"))
    folder = tmp_path / "edi_txn.parquet"
    folder.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), str(folder / "part-0001.parquet"))
    pq.write_table(table.slice(half), str(folder / "part-0002.parquet"))
    one = read_table(spark, odd, "edi_txn", True)
    two = read_table(spark, str(tmp_path), "edi_txn", True)
    a = {r.day: (r.late_rows, r.max_lag_seconds) for r in I.late_arrivals(one, chunk_rows=500).collect()}
    b = {r.day: (r.late_rows, r.max_lag_seconds) for r in I.late_arrivals(two, chunk_rows=500).collect()}
    assert a == b
    cur_a = {r.txn_id: r.status for r in current_versions(one).collect()}
    cur_b = {r.txn_id: r.status for r in current_versions(two).collect()}
    assert cur_a == cur_b
