"""Rebuilds that stop midway, runs over a selection, and gaps around days without a session."""

from __future__ import annotations

import datetime as dt

import pytest
from barsmith.operators.calendar import missing_sessions
from barsmith.plans import jobs, models
from barsmith.session import new_work_root
from barsmith.sources.store import Warehouse
from helpers import bars, day

MASTER = "ticker string, security_name string, sector string"


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_own_check_stops_the_run_before_exposures(spark):
    wh = Warehouse(spark, new_work_root(spark, "test"))
    own = "SELECT 'own' AS check_name, false AS passed, 3L AS offending"
    with pytest.raises(jobs.GateFailed, match=r"own \(offending=3\)"):
        jobs.selected_run(wh, bars(spark, [("AA1", day(0), 10), ("AA1", day(1), 10)]),
                          spark.createDataFrame([], MASTER), own_checks=[lambda written: spark.sql(own)])
    assert wh.exists(models.FACT) and not wh.exists(models.EXPOSURE)


@pytest.mark.parametrize("present, gaps", [
    ([0, 4], [(1, 3, 3)]),             # Monday and Friday
    ([3, 5, 8], [(4, 7, 2)]),          # a row on Saturday does not split Friday from Monday
    ([5, 8], [(7, 7, 1)]),             # starts on Saturday
    ([4, 12, 13], [(7, 11, 5)]),       # ends on Sunday
    ([5], []), ([4, 7], []),
])
def test_gaps_around_weekends(spark, present, gaps):
    monday = dt.date(2024, 1, 1)
    stg = spark.createDataFrame([("AA1", monday + dt.timedelta(days=i)) for i in present],
                                "ticker string, trade_date date")
    found = missing_sessions(stg, spark.createDataFrame([], "holiday_date date")).collect()
    assert [((r[1] - monday).days, (r[2] - monday).days, r[3]) for r in found] == gaps
