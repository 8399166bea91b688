"""Small input builders for hand-worked cases."""

from __future__ import annotations

import datetime as dt

from barsmith.schemas import RAW_SCHEMA

STAMP = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def day(i: int) -> dt.datetime:
    """Midnight of the i-th day after 2024-01-01."""
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=i)


def bars(spark, rows):
    """Raw rows from (ticker, date, close[, ingest offset seconds[, batch_id[, volume]]])."""
    out = []
    for r in rows:
        ticker, date = r[0], r[1]
        close = None if r[2] is None else float(r[2])
        ingest = STAMP + dt.timedelta(seconds=r[3] if len(r) > 3 else 0)
        batch = r[4] if len(r) > 4 else 1
        volume = r[5] if len(r) > 5 else 1000
        out.append((ticker, date, close, close, close, close, volume, ingest, batch))
    return spark.createDataFrame(out, RAW_SCHEMA)


def staged(spark, series: dict[str, list[float]]):
    """Staged rows: one ticker series of closes on consecutive days."""
    rows = []
    for ticker, closes in series.items():
        for i, c in enumerate(closes):
            c = float(c)
            rows.append((ticker, (dt.date(2024, 1, 1) + dt.timedelta(days=i)), c, c, c, c, 100))
    return spark.createDataFrame(
        rows, "ticker string, trade_date date, open double, high double, low double, "
              "close double, volume bigint")
