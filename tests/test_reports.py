"""Report jobs on the sf0.01 tables, checked against exact or brute-force versions."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from ordercast.plans import ingestion, reports, volume
from ordercast.plans.reference_sql import reference_sql

from .compare import duck


def stored(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def test_approx_distinct_receivers_within_five_percent(spark, sf001):
    sql = """WITH {{partner_lookup}},
      d AS (SELECT trim(sender) AS sender, source_insert_date AS ts, trim(receiver) AS receiver FROM edi_txn
            WHERE source_insert_date IS NOT NULL)
      SELECT l.tp_code, CAST(date_trunc('month', d.ts) AS DATE) AS month, count(DISTINCT d.receiver) AS n
      FROM d JOIN partner_lookup l ON d.sender = l.edi_id AND l.valid_from <= CAST(d.ts AS DATE)
       AND (l.valid_to IS NULL OR CAST(d.ts AS DATE) < l.valid_to)
      GROUP BY 1, 2"""
    from ordercast.plans.reference_sql import BLOCKS
    _, rows = duck(sf001, sql.replace("{{partner_lookup}}", BLOCKS["partner_lookup"]))
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = {(r.tp_code, r.month): r.receivers for r in volume.approx_distinct_receivers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approx_percentiles_are_close_in_rank(spark, sf001):
    _, rows = duck(sf001, reference_sql("partner_hourly_series"))
    ys = defaultdict(list)
    for tp, _, y in rows:
        ys[tp].append(y)
    for r in volume.approx_hourly_percentiles(spark, sf001).collect():
        v = sorted(ys[r.tp_code])
        n = len(v)
        assert r.n_hours == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_failure_rates_match_a_sequential_scan(spark, sf001):
    rows = stored(sf001, "edi_txn")
    last, ts = {}, {}
    for r in rows:
        last[r["txn_id"]] = r
        if r["source_insert_date"] is not None:
            ts[r["txn_id"]] = r["source_insert_date"]
    lookup = duck(sf001, "SELECT DISTINCT i.edi_id, i.valid_from, i.valid_to, p.tp_code FROM partner_ids i "
                         "JOIN trading_partners p ON i.tp_id = p.tp_id")[1]
    by_id = defaultdict(list)
    for e, vf, vt, tp in lookup:
        by_id[e].append((vf, vt, tp))
    expected = defaultdict(lambda: [0, 0])
    for tid, t in ts.items():
        r = last[tid]
        sender = (r["sender"] or "").strip(" ")
        for vf, vt, tp in by_id.get(sender, []):
            if vf <= t.date() and (vt is None or t.date() < vt):
                key = (tp, t.date().replace(day=1))
                expected[key][0] += 1
                expected[key][1] += int((r["status"] or "").strip(" ").upper() == "FAILED")
    got = {(r.tp_code, r.month): (r.docs, r.failed) for r in reports.failure_rates(spark, sf001).collect()}
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_mirror_drift_matches_a_sequential_scan(spark, sf001):
    def current(name):
        out = {}
        for r in stored(sf001, name):
            out[r["txn_id"]] = (r["status"], r["byte_size"])
        return out
    src, mir = current("edi_txn"), current("txn_mirror")
    expected = {k for k in src.keys() & mir.keys() if src[k] != mir[k]}
    got = {r.txn_id for r in ingestion.mirror_drift(spark, sf001).collect()}
    assert got == expected


def test_validated_load_normalises_and_quarantines(spark, sf001):
    clean = ingestion.load_validated_txn(spark, sf001).collect()
    codes = {r["doc_code"] for r in stored(sf001, "doc_codes")}
    ids = [r.txn_id for r in clean]
    assert len(ids) == len(set(ids))
    for r in clean:
        assert r.sender.isdigit() and r.sender == r.sender.strip()
        assert r.doc_code in codes and r.source_insert_date is not None
        assert r.status is None or r.status == r.status.strip().upper()
    valid_ids = set()
    for r in stored(sf001, "edi_txn"):
        s = (r["sender"] or "").strip(" ")
        c = (r["doc_code"] or "").strip(" ")
        if r["source_insert_date"] is not None and s.isdigit() and s.isascii() and c in codes:
            valid_ids.add(r["txn_id"])
    assert set(ids) == valid_ids


def test_evaluation_reports(spark, sf001):
    ev = reports.evaluation_table(spark, sf001).cache()
    assert ev.where("yhat < 0 OR yhat_lower < 0 OR yhat_upper < 0").count() == 0
    assert ev.groupBy("tp_code", "ds").count().where("count > 1").count() == 0
    top = reports.publish_predictions(spark, sf001).collect()
    assert len(top) == min(1000, ev.count())
    newest = sorted(((r.ds, r.tp_code) for r in ev.collect()), key=lambda x: (-x[0].timestamp(), x[1]))[:1000]
    assert sorted((r.ds, r.tp_code) for r in top) == sorted(newest)
    recent = reports.recent_comparison(spark, sf001)
    assert recent.groupBy("tp_code").count().where("count > 24").count() == 0
    metrics = {r.tp_code: r for r in reports.partner_fit_metrics(spark, sf001).collect()}
    for tp, r in metrics.items():
        assert r.rmse >= r.mae - 1e-9


def test_forecast_timeline_window_and_band(spark, sf001):
    rows = reports.forecast_timeline(spark, sf001).collect()
    asof = datetime(2024, 1, 1)
    assert rows
    for r in rows:
        assert asof - timedelta(days=100) <= r.ds <= asof + timedelta(days=100)
        if r.y > 0:
            assert r.yhat_upper == 0.0
        assert r.is_observed == (r.y > 0) or r.is_observed


def test_published_csv_equals_the_table(spark, sf001, scratch):
    table = os.path.join(scratch, "pub-table")
    csv = os.path.join(scratch, "pub-csv")
    published = reports.publish_predictions(spark, sf001, table, csv)
    back = spark.read.option("header", True).schema(published.schema).csv(csv)
    assert back.count() == published.count()
    assert back.exceptAll(published).count() == 0
    n = published.count()
    again = reports.publish_predictions(spark, sf001, table, csv)        # replaced, not added to
    assert again.count() == n
    assert spark.read.option("header", True).csv(csv).count() == n


def test_refresh_resumes_the_same_run(spark, sf001, scratch):
    from ordercast.plans.refresh import scheduled_refresh
    state = os.path.join(scratch, "refresh-state")
    first = {r.tp_code: (r.status, r.warm, r.rmse) for r in scheduled_refresh(spark, sf001, state).collect()}
    runs = os.listdir(os.path.join(state, "runs"))
    assert len(runs) == 1
    for step in ("series", "models", "forecast", "metrics"):
        assert os.path.exists(os.path.join(state, "runs", runs[0], step, "_SUCCESS"))
    second = {r.tp_code: (r.status, r.warm, r.rmse) for r in scheduled_refresh(spark, sf001, state).collect()}
    assert first == second and os.listdir(os.path.join(state, "runs")) == runs
