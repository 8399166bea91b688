"""Each check seen passing and failing, the report order, and the gate."""

from __future__ import annotations

import datetime as dt

import pytest

from barsmith import queries
from barsmith.operators import quality
from barsmith.schemas import FACT_COLUMNS

FACT_DDL = ("security_id bigint, ticker string, trade_date date, close double, volume bigint, "
            "daily_return double, log_return double, sma_20 double, sma_50 double, "
            "ann_vol_20 double, rsi_14 double")
DIM_DDL = "security_id bigint, ticker string, security_name string, sector string"


def _fact(spark, rows):
    full = [(1, t, d, c, 1, r, None, None, None, None, None) for t, d, c, r in rows]
    return spark.createDataFrame(full, FACT_DDL).select(*FACT_COLUMNS)


def _dim(spark, tickers):
    return spark.createDataFrame([(i + 1, t, t, "X") for i, t in enumerate(tickers)], DIM_DDL)


D = dt.date(2024, 1, 2)


def _report(fct, dim):
    return {r["check_name"]: (r["passed"], r["offending"]) for r in quality.dq_report(fct, dim).collect()}


def test_faults_are_counted(spark):
    rows = [("A", D, None, None),                         # NULL close
            ("A", D + dt.timedelta(1), 0.0, 0.5),         # non-positive, return at the limit
            ("A", D + dt.timedelta(2), -1.0, -0.5),
            ("B", D, 1.0, 0.51),                          # out of range
            ("B", D + dt.timedelta(1), 1.0, None),
            ("C", D, 1.0, 0.0), ("C", D, 1.0, 0.0), ("C", D, 1.0, 0.0)]  # one key three times
    report = _report(_fact(spark, rows), _dim(spark, ["A", "B", "C", "ORPHAN"]))
    assert report == {"no_null_close": (False, 1), "positive_close": (False, 2),
                      "no_duplicate_grain": (False, 1), "returns_in_sane_range": (False, 1),
                      "every_security_has_rows": (False, 1)}


def test_empty_tables_pass_in_report_order(spark):
    fct = spark.createDataFrame([], FACT_DDL)
    dim = spark.createDataFrame([], DIM_DDL)
    rows = quality.dq_report(fct, dim).collect()
    assert [r["check_name"] for r in rows] == list(quality.CHECK_NAMES)
    assert all(r["passed"] and r["offending"] == 0 for r in rows)
    assert quality.dq_gate(quality.dq_report(fct, dim)) == []


def test_null_ticker_dimension_row_always_counts(spark):
    fct = _fact(spark, [(None, D, 1.0, None)])
    dim = spark.createDataFrame([(1, None, None, "Unknown")], DIM_DDL)
    assert _report(fct, dim)["every_security_has_rows"] == (False, 1)


def test_gate_lists_every_failed_check(spark):
    fct = _fact(spark, [("A", D, None, 0.9)])
    dim = _dim(spark, ["A", "Z"])
    with pytest.raises(quality.DataQualityError) as err:
        quality.dq_gate(quality.dq_report(fct, dim))
    assert err.value.failed == [("no_null_close", 1), ("returns_in_sane_range", 1),
                                ("every_security_has_rows", 1)]
    assert isinstance(err.value, AssertionError)
    assert "no_null_close (offending=1)" in str(err.value)
    failed = quality.failed_checks(quality.dq_report(fct, dim)).collect()
    assert [r["check_name"] for r in failed] == ["no_null_close", "returns_in_sane_range",
                                                 "every_security_has_rows"]


def test_extra_checks_share_the_scan(spark):
    from pyspark.sql import functions as F
    fct = _fact(spark, [("A", D, 5.0, 0.0), ("A", D + dt.timedelta(1), 500.0, 0.0)])
    report = quality.dq_report(fct, _dim(spark, ["A"]),
                               extra_checks=[("close_below_100", F.col("close") >= 100)])
    names = [r["check_name"] for r in report.collect()]
    assert names[-1] == "close_below_100"
    assert _report(fct, _dim(spark, ["A"])).keys() <= set(names)
