"""Bars that daily loads missed, on hand-built rows."""

from __future__ import annotations

from barsmith.plans.repair import missed_bars
from helpers import bars, day


def test_missed_and_outdated_bars_are_found_with_one_staging_of_each_side(spark):
    stored = [("A", day(1), 10.0, 1), (None, day(1), 5.0, 1)]
    late = [("a", day(1), 11.0, 2), ("A", day(2), 12.0, 2), ("A", day(3), None, 2)]
    missed = missed_bars(bars(spark, stored), bars(spark, stored + late))
    found = sorted((r["ticker"], r["drift"], r["bar"]["ticker"], r["bar"]["close"]) for r in missed.collect())
    assert found == [("A", "missing", "A", 12.0), ("A", "outdated", "a", 11.0)]
    plan = missed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2 and plan.count("Join") == 1
