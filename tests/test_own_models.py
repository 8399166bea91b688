"""Models and checks of one's own in the rebuild, the gate and the daily job; repair and exports."""

from __future__ import annotations

import pytest
from barsmith.operators.staging import stg_prices
from barsmith.plans import models
from barsmith.plans.repair import repair_missed_bars
from barsmith.session import new_work_root
from barsmith.sources.store import Warehouse
from helpers import bars, day

MASTER = "ticker string, security_name string, sector string"


def _bars(spark, closes=(10.0, 10.5, 11.0, 10.8)):
    return bars(spark, [(t, day(i + 1), c + k, 0, 1) for k, t in enumerate("AB") for i, c in enumerate(closes)])


def _names(order):
    return [m.name for m in order]


def test_repair_adds_what_is_missing_once(spark):
    wh = Warehouse(spark, new_work_root(spark, "test-repair"))
    late = bars(spark, [("A", day(2), 99.0, 900, 2), ("a", day(1), None, 900, 2), ("C", day(1), 3.0, 900, 2)])
    master = spark.createDataFrame([], MASTER)
    wh.raw.replace(_bars(spark))
    everything = _bars(spark).unionByName(late)
    added = repair_missed_bars(wh, everything, master)
    assert {(r["ticker"], r["drift"], r["close"]) for r in added.collect()} == {("A", "outdated", 99.0), ("C", "missing", 3.0)}
    assert wh.raw.read().count() == 10
    assert wh.read(models.STAGING).exceptAll(stg_prices(everything)).isEmpty()
    assert repair_missed_bars(wh, everything, master).isEmpty() and wh.raw.read().count() == 10
