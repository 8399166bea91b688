"""Raw loads: the incremental rule, replacement, delivery replay and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from barsmith.plans import replay
from barsmith.schemas import BATCH_SCHEMA, RAW_COLUMNS
from barsmith.session import new_work_root
from barsmith.sources.bars import ingest_bars
from barsmith.sources.store import RawBarStore
from helpers import STAMP, bars


def _rows(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.select(*RAW_COLUMNS).collect())


def test_replace_discards_history(spark):
    store = RawBarStore(spark, new_work_root(spark, "test-rep"))
    store.append_incremental(bars(spark, [("A", dt.datetime(2024, 1, 2), 1.0)]))
    store.replace(bars(spark, [("B", dt.datetime(2024, 1, 1), 2.0), ("B", dt.datetime(2024, 1, 1), 2.0)]))
    assert [r["ticker"] for r in store.read().collect()] == ["B", "B"]


def _deliveries(spark):
    """Made-up deliveries: a history, dailies, a late row, a correction and a refresh."""
    log = [(1, STAMP, "history", True), (2, STAMP + dt.timedelta(days=1), "daily", False),
           (3, STAMP + dt.timedelta(days=2), "listing", False),
           (4, STAMP + dt.timedelta(days=3), "correction", False),
           (5, STAMP + dt.timedelta(days=4), "daily", False)]
    batches = spark.createDataFrame([(b, t, k, f, f"feed-{b}", None) for b, t, k, f in log],
                                    BATCH_SCHEMA)
    d = lambda i: dt.datetime(2024, 1, i)  # noqa
    rows = [("A", d(1), 1.0, 0, 1), ("A", d(2), 1.1, 0, 1), ("B", d(1), 2.0, 0, 1),
            ("A", d(3), 1.2, 86400, 2), ("A", d(3), 1.2, 86400, 2), ("B", d(2), 2.1, 86400, 2),
            ("C", d(1), 3.0, 172800, 3), ("C", d(2), 3.1, 172800, 3), ("A", d(2), 9.9, 172800, 3),
            ("A", d(3), 1.25, 259200, 4), ("B", d(4), 2.3, 259200, 4), (None, d(4), 0.5, 259200, 4),
            ("A", d(4), 1.3, 345600, 5), ("C", d(2), 3.2, 345600, 5)]
    return bars(spark, rows), batches


def test_replay_matches_one_pass_plan_and_audit(spark):
    raw, batches = _deliveries(spark)
    store = RawBarStore(spark, new_work_root(spark, "test-replay"))
    results = replay.replay_deliveries(spark, raw, batches, store, chunk_size=2)
    assert [r.rows_appended for r in results] == [3, 3, 2, 2, 1]
    assert _rows(store.read()) == _rows(replay.replayed_rows(raw, batches))
    audit = {r["batch_id"]: (r["load_order"], r["rows_received"], r["rows_appended"], r["rows_dropped"])
             for r in replay.batch_audit(raw, batches).collect()}
    assert audit == {1: (1, 3, 3, 0), 2: (2, 3, 3, 0), 3: (3, 3, 2, 1), 4: (4, 3, 2, 1),
                     5: (5, 2, 1, 1)}
    again = replay.replay_deliveries(spark, raw, batches, store)
    assert again == []


def test_full_refresh_in_the_middle(spark):
    raw, batches = _deliveries(spark)
    batches = batches.withColumn("full_refresh", F.col("batch_id").isin(1, 3))
    store = RawBarStore(spark, new_work_root(spark, "test-refresh"))
    replay.replay_deliveries(spark, raw, batches, store)
    got = _rows(store.read())
    assert got == _rows(replay.replayed_rows(raw, batches))
    assert {r[8] for r in got} == {3, 4, 5}


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("chunk", [1, 2, 3])
def test_restart_after_a_stop_neither_loses_nor_doubles(spark, chunk):
    raw, batches = _deliveries(spark)
    store = RawBarStore(spark, new_work_root(spark, "test-restart"))
    calls = []

    def stop_second(seqs):
        calls.append(seqs)
        if len(calls) == 2:
            raise Stop()

    with pytest.raises(Stop):
        replay.replay_deliveries(spark, raw, batches, store, chunk, stop_second)
    replay.replay_deliveries(spark, raw, batches, store, chunk)
    assert _rows(store.read()) == _rows(replay.replayed_rows(raw, batches))
    assert [c["seq"] for c in store.commits()] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("refreshes", [(1,), (1, 3)])
def test_a_stop_after_any_delivery_resumes_at_the_next(spark, refreshes):
    raw, batches = _deliveries(spark)
    batches = batches.withColumn("full_refresh", F.col("batch_id").isin(*refreshes))
    for done in (0, 3):
        store = RawBarStore(spark, new_work_root(spark, "test-each"))

        def stop(seqs, done=done):
            if seqs == [done + 1]:
                raise Stop()

        with pytest.raises(Stop):
            replay.replay_deliveries(spark, raw, batches, store, before_commit=stop, commit_each=True)
        so_far = batches.where(F.col("batch_id") <= done)
        if done:
            assert _rows(store.read()) == _rows(replay.replayed_rows(raw, so_far))
        again = replay.replay_deliveries(spark, raw, batches, store, commit_each=True)
        assert [r.seq for r in again] == list(range(done + 1, 6))
        assert _rows(store.read()) == _rows(replay.replayed_rows(raw, batches))


def test_commits_of_many_deliveries_start_no_jobs_of_their_own(spark):
    # Made-up deliveries, one bar each; the third and the last bring nothing.
    log = [(b, STAMP + dt.timedelta(days=b), b == 1) for b in range(1, 41)]
    batches = spark.createDataFrame(log, "batch_id long, ingested_at timestamp, full_refresh boolean")
    raw = bars(spark, [("A", dt.datetime(2024, 1, 1) + dt.timedelta(days=b), 1.0, 0, b) for b in range(1, 40) if b != 3])
    store = RawBarStore(spark, new_work_root(spark, "test-many"))
    jobs = []

    def count_jobs(seqs):
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-deliveries")))

    spark.sparkContext.setJobGroup("many-deliveries", "commits of small deliveries")
    try:
        results = replay.replay_deliveries(spark, raw, batches, store, before_commit=count_jobs, commit_each=True)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(results) == len(jobs) == 40 and jobs[0] == jobs[-1] > 0
    assert [c["seq"] for c in store.commits()] == list(range(1, 41))
    assert _rows(store.read()) == _rows(raw)


def test_deliveries_written_together_share_files(spark):
    # Made-up deliveries, one bar each.
    log = [(b, STAMP + dt.timedelta(days=b), b == 1) for b in range(1, 61)]
    batches = spark.createDataFrame(log, "batch_id long, ingested_at timestamp, full_refresh boolean")
    raw = bars(spark, [("A", dt.datetime(2024, 1, 1) + dt.timedelta(days=b), 1.0, 0, b) for b in range(1, 61)])
    store = RawBarStore(spark, new_work_root(spark, "test-files"))
    replay.replay_deliveries(spark, raw, batches, store, commit_each=True)
    assert _rows(store.read()) == _rows(raw)
    assert len(store.read().inputFiles()) < 30


def test_deliveries_committed_one_by_one_share_a_ledger_file(spark):
    # Made-up deliveries, one bar each; the last repeats the first's bar, which is old by then.
    log = [(b, STAMP + dt.timedelta(days=b), b == 1) for b in range(1, 31)]
    batches = spark.createDataFrame(log, "batch_id long, ingested_at timestamp, full_refresh boolean")
    raw = bars(spark, [("A", dt.datetime(2024, 1, 1) + dt.timedelta(days=b % 29), 1.0, 0, b) for b in range(1, 31)])
    store, seen = RawBarStore(spark, new_work_root(spark, "test-ledger")), []

    def look(seqs):
        if seqs[0] in (1, 20):
            seen.append([c["seq"] for c in store.commits()])

    results = replay.replay_deliveries(spark, raw, batches, store, before_commit=look, commit_each=True)
    assert seen == [[], list(range(1, 20))]
    assert [(r.rows_received, r.rows_appended) for r in results] == [(1, 1)] * 28 + [(1, 0)] * 2
    assert len(spark.read.text(store.ledger_path).inputFiles()) == 1


def test_ingest_keeps_rows_and_fails_on_missing_columns(spark):
    raw = bars(spark, [("a ", dt.datetime(2024, 1, 1, 21), float("nan"))]).drop("ingested_at")
    out = ingest_bars(raw, ingested_at=STAMP).collect()
    assert out[0]["ticker"] == "a " and out[0]["ingested_at"] is not None
    assert "batch_id" not in ingest_bars(raw, STAMP).columns
    with pytest.raises(ValueError, match="close"):
        ingest_bars(raw.drop("close"))
