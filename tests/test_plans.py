"""Physical plans: filters reach the scan, only needed columns are read, no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from ordercast.plans import forecasting, ingestion, volume


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_time_bound_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(ingestion.order_txn_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(source_insert_date), GreaterThan(source_insert_date," in plan


def test_hourly_counts_read_only_what_they_use(spark, sf001):
    plan = plan_of(volume.hourly_counts(spark, sf001))
    scan = [ln for ln in plan.splitlines() if "ReadSchema" in ln and "edi_txn" not in ln]
    assert scan, plan
    schema = scan[0]
    for col in ("txn_id", "sender", "doc_code", "source_insert_date"):
        assert col in schema
    for col in ("file_name", "receiver", "status", "amount"):
        assert col not in schema
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_partner_series_aggregates_before_joining(spark, sf001):
    plan = plan_of(volume.partner_hourly_series(spark, sf001))
    # partial aggregation happens on the scan side of the first exchange
    assert plan.count("HashAggregate") >= 4
    assert "BatchEvalPython" not in plan


def test_current_version_needs_no_global_sort(spark, sf001):
    plan = plan_of(ingestion.dedupe_txn(spark, sf001))
    # a partial aggregate per task, then one merge per txn_id: no window, no range partitioning
    assert "Window" not in plan and "rangepartitioning" not in plan
    assert plan.count("Aggregate") >= 2 and "hashpartitioning(txn_id" in plan


@pytest.mark.parametrize("job", [volume.gap_filled_hourly, volume.daily_volume_filled, volume.weekly_volume_filled,
                                 volume.monthly_volume_filled, forecasting.arima_forecast])
def test_filled_series_scan_the_log_once(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert sum("Location" in line and "edi_txn" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("job", [forecasting.calendar_forecast, forecasting.backtest_folds,
                                 forecasting.backtest_calendar_metrics])
def test_jobs_that_reuse_the_series_read_it_stored(spark, sf001, job):
    assert "edi_txn" not in plan_of(job(spark, sf001))
