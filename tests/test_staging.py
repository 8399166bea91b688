"""Staging, dimension and quarantine on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from barsmith.operators import dimension, staging
from helpers import bars, day


def _kept(spark, rows):
    out = staging.stg_prices(bars(spark, rows)).collect()
    return sorted((r["ticker"], r["close"]) for r in out)


def test_latest_ingest_wins(spark):
    assert _kept(spark, [("A", day(1), 10.0, 1), ("A", day(1), 11.0, 2)]) == [("A", 11.0)]


def test_invalid_newer_rows_do_not_displace(spark):
    for bad in (None, float("nan"), 0.0, -1.0):
        assert _kept(spark, [("A", day(1), 10.0, 1), ("A", day(1), bad, 2)]) == [("A", 10.0)]


def test_case_folds_into_one_ticker(spark):
    assert _kept(spark, [("a", day(1), 10.0, 1), ("A", day(1), 12.0, 2)]) == [("A", 12.0)]


def test_ingest_ties_break_on_close(spark):
    assert _kept(spark, [("A", day(1), 10.0, 1), ("A", day(1), 13.0, 1)]) == [("A", 13.0)]


def test_spaces_are_kept_and_only_ascii_changes(spark):
    got = _kept(spark, [("abc1 ", day(1), 1.0), ("ßx", day(1), 2.0)])
    assert got == [("ABC1 ", 1.0), ("ßX", 2.0)]


def test_tickers_of_staging_are_found_without_staging(spark):
    rows = [("a", day(1), 10.0, 1), ("A", day(1), 11.0, 2), ("A ", day(1), 1.0), (None, day(1), 2.0),
            ("gone", day(1), None), ("gone", day(2), float("nan")), ("B", day(1), 0.0, 2), ("B", day(1), 3.0, 1)]
    tickers = staging.staged_tickers(bars(spark, rows))
    assert {r["ticker"] for r in tickers.collect()} == {"A", "A ", "B", None}
    assert tickers.count() == staging.stg_prices(bars(spark, rows)).select("ticker").distinct().count() == 4
    assert "Window" not in tickers._jdf.queryExecution().optimizedPlan().toString()


def test_rejected_superseded_and_kept_partition_the_raw_rows(spark):
    # Made-up rows covering repeats, a NULL ticker, invalid closes and versions.
    rows = [("A", day(1), 10.0, 1), ("A", day(1), 10.0, 1), ("A", day(1), 11.0, 2),
            (None, day(1), 5.0, 1), (None, day(1), 6.0, 2), ("A", day(2), None, 3),
            ("A", day(2), float("nan"), 3), ("B", day(2), -2.0, 3), ("b", day(2), 4.0, 1)]
    raw = bars(spark, rows)
    kept = staging.stg_prices(raw).count()
    rejected = staging.stg_rejected_bars(raw)
    superseded = staging.stg_superseded_versions(raw)
    assert kept + rejected.count() + superseded.count() == raw.count()
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["nan_close", "nonpositive_close", "null_close"]
    lost = sorted(((r["ticker"] or ""), r["close"], r["kept_batch_id"])
                  for r in superseded.collect())
    assert lost == [("", 5.0, 1), ("A", 10.0, 1), ("A", 10.0, 1)]


def test_dimension_ids_defaults_and_null_ticker(spark):
    stg = staging.stg_prices(bars(spark, [("MSFT", day(1), 1.0), ("AAPL", day(1), 1.0),
                                          (None, day(1), 1.0), ("ZZZ1", day(1), 1.0)]))
    master = spark.createDataFrame(
        [("AAPL", "Apple Inc.", "Technology"), ("MSFT", None, "Technology"),
         ("zzz1", "lower", "Energy")], "ticker string, security_name string, sector string")
    dim = dimension.dim_security(stg, master).orderBy("security_id").collect()
    assert [tuple(r) for r in dim] == [
        (1, "AAPL", "Apple Inc.", "Technology"), (2, "MSFT", "MSFT", "Technology"),
        (3, "ZZZ1", "ZZZ1", "Unknown"), (4, None, None, "Unknown")]
    missing = dimension.securities_without_master(dimension.dim_security(stg, master), master)
    assert sorted((r["security_id"], r["ticker"]) for r in missing.collect()) == [
        (3, "ZZZ1"), (4, None)]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    tickers = [(f"T{i:04d}", day(1), 1.0) for i in range(300)]
    stg = staging.stg_prices(bars(spark, tickers)).repartition(7)
    master = spark.createDataFrame([], "ticker string, security_name string, sector string")
    dim = dimension.dim_security(stg, master)
    rows = dim.orderBy("security_id").collect()
    assert [r["security_id"] for r in rows] == list(range(1, 301))
    assert [r["ticker"] for r in rows] == sorted(r[0] for r in tickers)
    assert dim.where(F.col("security_id").isNull()).count() == 0


def test_staging_moves_only_the_columns_that_decide(spark):
    plan = staging.stg_prices(bars(spark, [("A", day(1), 10.0)]))._jdf.queryExecution().optimizedPlan()
    window = next(line for line in plan.toString().splitlines() if "WindowGroupLimit" in line)
    assert "ingested_at" in window and "batch_id" not in window
    assert "batch_id" not in plan.toString().split("LogicalRDD")[0]
