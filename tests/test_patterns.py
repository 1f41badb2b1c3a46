"""Unusual days, pattern groups and the search for forecast settings."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from ordercast.forecast.tuning import best_setting
from ordercast.operators.patterns import calendar_pattern, pattern_groups
from ordercast.operators.series import time_split, unusual_days
from ordercast.plans import volume

SERIES = "tp_code string, ds timestamp_ntz, y double"
START = datetime(2022, 1, 3)


def test_unusual_days_of_a_partner_that_falls_silent(spark):
    levels = [10, 12, 10, 12, 10, 12, 10, 12]
    rows = [("a", START + timedelta(days=7 * week, hours=5), float(y)) for week, y in enumerate([*levels, 14, 15])]
    rows += [("b", START + timedelta(hours=9), 40.0)]
    found = {(row["tp_code"], (row["day"] - START.date()).days): row for row in
             unusual_days(spark.createDataFrame(rows, SERIES)).collect()}
    assert {code for code, _ in found} == {"a", "b"} and min(day for _, day in found) == 56
    first = found["a", 56]
    # the day is off by exactly three times the spread
    assert (first["y"], first["expected"], first["spread"], first["is_unusual"]) == (14, 11, 1, False)
    assert found["a", 63]["is_unusual"] is False and found["a", 57]["y"] == 0
    assert found["b", 56]["y"] == 0 and found["b", 56]["expected"] == 5
    assert unusual_days(spark.createDataFrame([], SERIES)).count() == 0


def test_silence_after_steady_volume_is_unusual(spark):
    rows = [("a", START + timedelta(days=day), 9.0) for day in range(70)] + [("b", START + timedelta(days=80), 1.0)]
    days = unusual_days(spark.createDataFrame(rows, SERIES)).where("tp_code = 'a' and is_unusual").toPandas()["day"]
    # the second silent week has one of its own kind behind it, which widens the spread beyond the gap
    assert sorted(days) == [(START + timedelta(days=day)).date() for day in range(70, 77)]


def brute_force_cost(points: np.ndarray, groups: int, starts: int = 200) -> float:
    """Smallest sum of squared distances that many random starts find."""
    random, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centres = points[random.choice(len(points), groups, replace=False)]
        for _ in range(100):
            own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            new = np.array([points[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(groups)])
            if np.allclose(new, centres):
                break
            centres = new
        best = min(best, ((points - centres[own]) ** 2).sum())
    return best


def test_partners_are_grouped_nearly_as_well_as_possible(spark, sf001):
    series = volume.partner_hourly_series(spark, sf001)
    patterns = np.array([list(row["pattern"]) for row in calendar_pattern(series).collect()])
    assert np.allclose(patterns[:, :7].sum(axis=1), 1) and np.allclose(patterns[:, 7:19].sum(axis=1), 1)
    found = pattern_groups(series).toPandas()
    assert len(found) == len(patterns) and found["group_id"].nunique() == 4
    assert (found["distance"] ** 2).sum() <= 1.1 * brute_force_cost(patterns, 4)


def test_equal_patterns_share_a_group(spark):
    rows = [(code, START + timedelta(days=day), y) for code, day, y in
            [("a", 0, 1.0), ("a", 1, 2.0), ("b", 0, 7.0), ("b", 1, 14.0), ("c", 3, 1.0)]]
    found = {row["tp_code"]: row for row in pattern_groups(spark.createDataFrame(rows, SERIES)).collect()}
    assert found["a"]["group_id"] == found["b"]["group_id"] != found["c"]["group_id"]
    assert all(row["distance"] < 1e-12 for row in found.values())
    assert pattern_groups(spark.createDataFrame([], SERIES)).count() == 0


def test_best_setting_prefers_the_usual_one_among_ties():
    assert best_setting({(0.1, 3.0): 1.0, (0.01, 0.3): 1.0 + 1e-10}, (0.01, 0.3)) == (0.01, 0.3)
    assert best_setting({(0.1, 3.0): 1.0, (0.001, 3.0): 1.0, (0.01, 0.3): 2.0}, (0.01, 0.3)) == (0.001, 3.0)
