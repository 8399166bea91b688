"""Staging: drop invalid closes, normalise tickers and keep the latest version.

A (ticker, day) can arrive several times: repeated rows inside one delivery,
redeliveries, corrections and intraday index snapshots.  The latest-ingested
valid version wins.  The top-1 per key is a ``row_number() = 1`` filter, which
Spark plans as a partial group limit before the shuffle and a final one after
it, so a hot key (the index proxy carries many snapshots per session) is cut to
one row per map task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import ascii_upper, calendar_day, is_valid_close
from barsmith.schemas import STAGED_COLUMNS

# The order that picks the kept version of a (ticker, day): latest ingest first,
# then the remaining bar values, each descending with NULLs last.
VERSION_ORDER = ["ingested_at", "date", "close", "volume", "open", "high", "low"]

_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# DuckDB SQL over the raw table ``price_bars`` stating what staging returns.
STAGED_PRICES_SQL = f"""
SELECT ticker, trade_date, open, high, low, close, volume FROM (
    SELECT translate(ticker, '{_ASCII_LOWER}', '{_ASCII_UPPER}') AS ticker,
           CAST(date AS DATE) AS trade_date,
           open, high, low, close, CAST(volume AS BIGINT) AS volume,
           row_number() OVER (
               PARTITION BY translate(ticker, '{_ASCII_LOWER}', '{_ASCII_UPPER}'), CAST(date AS DATE)
               ORDER BY ingested_at DESC NULLS LAST, date DESC NULLS LAST,
                        close DESC NULLS LAST, volume DESC NULLS LAST,
                        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
           ) AS version_rank
    FROM price_bars
    WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
) WHERE version_rank = 1
"""

# DuckDB SQL over ``price_bars``: the bars conformed to the bar schema.
INGESTED_BARS_SQL = """
SELECT CAST(ticker AS VARCHAR) AS ticker, CAST(date AS TIMESTAMP) AS date,
       CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
       CAST(close AS DOUBLE) AS close, CAST(volume AS BIGINT) AS volume, ingested_at
FROM price_bars
"""

# DuckDB SQL over ``price_bars``: the raw table after replacing it with one batch.
RAW_TABLE_SQL = """
SELECT ticker, date, open, high, low, close, volume, ingested_at, batch_id FROM price_bars
"""

# DuckDB SQL: raw rows staging rejects for an invalid close, with the reason.
REJECTED_BARS_SQL = """
SELECT *, CASE WHEN close IS NULL THEN 'null_close'
               WHEN isnan(close) THEN 'nan_close'
               ELSE 'nonpositive_close' END AS reason
FROM price_bars
WHERE close IS NULL OR isnan(close) OR close <= 0
"""

# DuckDB SQL: valid raw rows that lose to a later version of their (ticker, day).
SUPERSEDED_VERSIONS_SQL = f"""
WITH ranked AS (
    SELECT *,
           row_number() OVER w AS version_rank,
           first_value(batch_id) OVER w AS kept_batch_id
    FROM price_bars
    WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
    WINDOW w AS (
        PARTITION BY translate(ticker, '{_ASCII_LOWER}', '{_ASCII_UPPER}'), CAST(date AS DATE)
        ORDER BY ingested_at DESC NULLS LAST, date DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 batch_id DESC NULLS LAST, ticker DESC NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT ticker, date, open, high, low, close, volume, ingested_at, batch_id, kept_batch_id
FROM ranked WHERE version_rank > 1
"""


def _version_order(columns: list[str]) -> list[Column]:
    order = [F.col(c).desc_nulls_last() for c in VERSION_ORDER]
    # Deterministic among exact ties: the delivery, then the raw spelling.
    return order + [F.col(c).desc_nulls_last() for c in ("batch_id", "ticker") if c in columns]


def _keyed_valid(raw: DataFrame) -> DataFrame:
    return (raw.where(is_valid_close("close"))
            .withColumn("_ticker", ascii_upper("ticker"))
            .withColumn("_day", calendar_day("date")))


def latest_versions(raw: DataFrame) -> DataFrame:
    """The kept raw row of every (upper-cased ticker, day), with ``_ticker`` and ``_day``."""
    return _latest(_keyed_valid(raw))


def _latest(keyed: DataFrame) -> DataFrame:
    w = Window.partitionBy("_ticker", "_day").orderBy(*_version_order(keyed.columns))
    return (keyed.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def stg_prices(raw: DataFrame) -> DataFrame:
    """Cleaned bars, one per (ticker, trade_date).

    Keeps rows whose close is not NULL, not NaN and above zero, before
    de-duplication, so a newer invalid row never displaces an older valid one.
    ``ticker`` is the raw ticker with ASCII letters upper-cased (not trimmed);
    ``trade_date`` is the calendar day of ``date``.
    """
    # Versions that tie on these columns are the same staged row, so no others need to be sorted and moved.
    kept = _latest(_keyed_valid(raw).select("_ticker", "_day", *VERSION_ORDER))
    return kept.select(
        F.col("_ticker").alias("ticker"),
        F.col("_day").alias("trade_date"),
        "open", "high", "low", "close",
        F.col("volume").cast("long").alias("volume"),
    ).select(*STAGED_COLUMNS)


def staged_tickers(raw: DataFrame) -> DataFrame:
    """The distinct tickers of the staged rows, found without staging them."""
    return raw.where(is_valid_close("close")).select(ascii_upper("ticker").alias("ticker")).distinct()


def stg_rejected_bars(raw: DataFrame) -> DataFrame:
    """Raw rows that staging drops for an invalid close, with ``reason``.

    Together with the kept rows and the superseded versions they make up the
    raw table exactly; the jobs write them to a quarantine table.
    """
    c = F.col("close")
    reason = (F.when(c.isNull(), "null_close")
              .when(F.isnan(c), "nan_close")
              .otherwise("nonpositive_close"))
    return raw.where(~is_valid_close("close")).withColumn("reason", reason)


def stg_superseded_versions(raw: DataFrame) -> DataFrame:
    """Valid raw rows that lose to a later-ingested version of their (ticker, day).

    Every valid row except the one kept, with ``kept_batch_id``, the delivery of
    the kept row.  Identical repeats are first counted (a map-side combine), the
    counted rows meet the kept row of their key in one equi-join, and each row
    is emitted as many times as it occurred, less one for the kept copy.
    """
    raw_cols = raw.columns
    keyed = _keyed_valid(raw)
    counted = keyed.groupBy(*raw_cols, "_ticker", "_day").agg(F.count(F.lit(1)).alias("_n"))
    kept = latest_versions(raw).select(
        F.col("_ticker").alias("_kt"), F.col("_day").alias("_kd"),
        F.struct(*[F.col(c) for c in raw_cols]).alias("_kept"))
    # The NULL ticker is one group too, so its key is matched null-safely.
    joined = counted.join(kept, counted["_ticker"].eqNullSafe(kept["_kt"])
                          & (counted["_day"] == kept["_kd"]))
    same = F.lit(True)
    for c in raw_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_kept.{c}"))
    copies = F.col("_n") - F.when(same, 1).otherwise(0)
    out = (joined.where(copies > 0)
           .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
           .select(*raw_cols, F.col("_kept.batch_id").alias("kept_batch_id")))
    return out
