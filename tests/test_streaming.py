"""Streams over several micro-batches equal the batch results."""

from __future__ import annotations

import datetime as dt

import pytest

from barsmith.operators import dimension, staging
from barsmith.plans import replay
from barsmith.schemas import RAW_COLUMNS, RAW_SCHEMA
from barsmith.session import new_work_root
from barsmith.sources.store import RawBarStore
from barsmith.streaming import incremental
from helpers import STAMP, bars
from test_loads import _deliveries


def _files(spark, root, parts):
    """Write each part as its own landed file, in order."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{root}/landing/part{i:03d}")
    return (spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(f"{root}/landing"))


def _sorted(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((0, 0) if v is None else (1, v) for v in r))


def _made_up(spark):
    d = lambda i: dt.datetime(2024, 1, i)  # noqa
    # Made-up bars: a correction that lands before the bar it replaces, a NULL
    # close, a lower-case ticker and a NULL ticker, spread over three files.
    first = bars(spark, [("A", d(2), 10.5, 500), ("A", d(5), 13.0, 400), (None, d(1), 1.0, 0)])
    second = bars(spark, [("A", d(1), 10.0, 0), ("A", d(2), 10.2, 0), ("a", d(3), 11.0, 0),
                          ("B", d(1), 5.0, 0), ("B", d(2), None, 600)])
    third = bars(spark, [("A", d(4), 12.0, 0), ("B", d(2), 5.5, 0), (None, d(2), 1.1, 0)])
    return [first, second, third]


def test_streaming_incremental_load_equals_replay(spark):
    raw, batches = _deliveries(spark)
    ids = [r["batch_id"] for r in batches.orderBy("ingested_at").collect()]
    parts = [raw.where(raw["batch_id"] == b) for b in ids]
    root = new_work_root(spark, "test-stream-raw")
    store = RawBarStore(spark, f"{root}/raw")
    query = incremental.maintain_raw(_files(spark, root, parts), batches, store, f"{root}/_ck")
    query.awaitTermination()
    assert _sorted(store.read(), RAW_COLUMNS) == _sorted(replay.replayed_rows(raw, batches),
                                                         RAW_COLUMNS)
    # A restart over the same source applies nothing twice.
    again = incremental.maintain_raw(_files(spark, f"{root}/second", parts), batches, store,
                                     f"{root}/_ck2")
    again.awaitTermination()
    assert _sorted(store.read(), RAW_COLUMNS) == _sorted(replay.replayed_rows(raw, batches),
                                                         RAW_COLUMNS)


def test_a_stopped_load_goes_on_after_the_last_committed_delivery(spark):
    raw, batches = _deliveries(spark)
    root = new_work_root(spark, "test-stream-stop")
    store = RawBarStore(spark, f"{root}/raw")
    raw.coalesce(1).write.parquet(f"{root}/landing")
    committed = []

    def run(last):
        def note(seqs):
            if seqs[0] > last:
                raise RuntimeError("stopped by the test")
            committed.extend(seqs)
        stream = spark.readStream.schema(RAW_SCHEMA).parquet(f"{root}/landing")
        incremental.maintain_raw(stream, batches, store, f"{root}/_ck", before_commit=note).awaitTermination()

    for last in (2, 3):
        with pytest.raises(Exception, match="stopped by the test"):
            run(last)
    run(5)
    assert committed == [1, 2, 3, 4, 5]
    assert _sorted(store.read(), RAW_COLUMNS) == _sorted(replay.replayed_rows(raw, batches), RAW_COLUMNS)


def test_deliveries_of_one_micro_batch_share_files(spark):
    # Made-up deliveries, one bar each.
    ids = list(range(1, 61))
    log = spark.createDataFrame([(b, STAMP + dt.timedelta(days=b), b == 1) for b in ids],
                                "batch_id long, ingested_at timestamp, full_refresh boolean")
    raw = bars(spark, [("A", dt.datetime(2024, 1, 1) + dt.timedelta(days=b), 1.0, 0, b) for b in ids])
    root = new_work_root(spark, "test-stream-files")
    store = RawBarStore(spark, f"{root}/raw")
    incremental.maintain_raw(_files(spark, root, [raw]), log, store, f"{root}/_ck").awaitTermination()
    assert [c["batch_id"] for c in store.commits()] == ids
    assert _sorted(store.read(), RAW_COLUMNS) == _sorted(raw, RAW_COLUMNS)
    assert len(store.read().inputFiles()) < 30
