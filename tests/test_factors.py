"""Factor model and correlations on hand-worked returns, and against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from barsmith.operators import factors

PANEL_DDL = "ticker string, trade_date date, daily_return double"


def _panel(spark, series):
    rows = []
    for t, values in series.items():
        for i, v in enumerate(values):
            if v is not None:
                rows.append((t, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(v)))
    return spark.createDataFrame(rows, PANEL_DDL)


WORKED = {"A": [0.01, -0.02, 0.04, 0.05], "B": [0.03, -0.04, 0.10, None],
          "C": [0.02, 0.03, -0.02, 0.01]}


def test_betas_average_one_and_sorted(spark):
    random.seed(3)
    series = {f"T{i}": [random.gauss(0, 0.02) for _ in range(40)] for i in range(7)}
    rows = factors.exposures_from_panel(_panel(spark, series)).collect()
    betas = [r["beta"] for r in rows]
    assert sum(betas) / len(betas) == pytest.approx(1.0, abs=2e-3)
    assert betas == sorted(betas, reverse=True)


def test_too_few_dates_give_null_estimates(spark):
    rows = factors.exposures_from_panel(_panel(spark, {"A": [0.1, None], "B": [0.2, 0.3]})).collect()
    assert sorted(r["ticker"] for r in rows) == ["A", "B"]
    assert all(r["beta"] is None and r["alpha_daily"] is None for r in rows)
    empty = spark.createDataFrame([], PANEL_DDL)
    assert factors.exposures_from_panel(empty).count() == 0


def _brute_corr(series):
    """Pearson correlation over shared dates, pair by pair."""
    names = sorted(series)
    out = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            pairs = [(x, y) for x, y in zip(series[a], series[b]) if x is not None and y is not None]
            if not pairs:
                continue
            n = len(pairs)
            if n < 2:
                out[(a, b)] = None
                continue
            mx = sum(p[0] for p in pairs) / n
            my = sum(p[1] for p in pairs) / n
            sxx = sum((p[0] - mx) ** 2 for p in pairs)
            syy = sum((p[1] - my) ** 2 for p in pairs)
            sxy = sum((p[0] - mx) * (p[1] - my) for p in pairs)
            out[(a, b)] = None if sxx == 0 or syy == 0 else sxy / math.sqrt(sxx * syy)
    return out
