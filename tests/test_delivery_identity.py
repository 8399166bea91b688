"""Deliveries are known by their id: none is lost after a full refresh or with a partial log."""

from __future__ import annotations

import pytest

from barsmith.plans import jobs, replay
from barsmith.session import new_work_root
from barsmith.sources.store import RawBarStore, Warehouse
from barsmith.streaming import incremental
from helpers import STAMP, bars, day


def _log(spark, ids):
    rows = [(b, STAMP.replace(day=b), "daily", False) for b in ids]
    return spark.createDataFrame(rows, "batch_id long, ingested_at timestamp, kind string, full_refresh boolean")


def _bars(spark, ids):
    return bars(spark, [(t, day(b), 10.0, 0, b) for b in ids for t in ("A", "B")])


def test_new_deliveries_load_after_a_full_refresh(spark):
    wh = Warehouse(spark, new_work_root(spark, "test-identity"))
    replay.replay_deliveries(spark, _bars(spark, [1, 2]), _log(spark, [1, 2]), wh.raw)
    jobs._replace_raw(wh, _bars(spark, [1, 2, 3]))
    replay.replay_deliveries(spark, _bars(spark, [1, 2, 3, 4]), _log(spark, [1, 2, 3, 4]), wh.raw)
    assert wh.raw.read().count() == 8
    # The new day's log alone is enough.
    replay.replay_deliveries(spark, _bars(spark, [5]), _log(spark, [5]), wh.raw)
    assert sorted(r.batch_id for r in wh.raw.read().collect()) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_stream_reads_the_log_anew_and_refuses_parts_of_deliveries(spark):
    root = new_work_root(spark, "test-stream-log")
    store = RawBarStore(spark, f"{root}/raw")
    logged = [1]

    def run(ids):
        _bars(spark, ids).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(_bars(spark, [1]).schema).parquet(f"{root}/landing")
        incremental.maintain_raw(stream, lambda: _log(spark, logged), store, f"{root}/_ck").awaitTermination()

    run([1])
    with pytest.raises(Exception, match="not in the log"):
        run([2])
    logged.append(2)
    run([])
    assert store.read().count() == 4
    with pytest.raises(Exception, match="more rows of committed"):
        run([2])
