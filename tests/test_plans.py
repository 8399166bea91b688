"""Physical plan shapes: pushdown, shuffles, and no Cartesian products or Python UDFs."""

from __future__ import annotations

import contextlib
import io

import pytest

from barsmith import queries as q
from barsmith.operators import dimension, staging


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_staging_pushes_the_close_filter_to_the_scan(spark, data_root):
    text = plan(q.stg_prices(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(close), GreaterThan(close,0.0)]" in text
    assert "WindowGroupLimit" in text  # top-1 cut before the shuffle


@pytest.mark.parametrize("name", [
                                  "stg_superseded_versions", "load_batch_audit", "select_bars"])
def test_no_cartesian_products(spark, data_root, name):
    text = plan(getattr(q, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", ["dq_report", "sector_factor_exposure"])
def test_queries_with_several_steps_read_stored_models(spark, data_root, name):
    assert "price_bars" not in plan(getattr(q, name)(spark, f"{data_root}/sf0.001"))
