"""What was known of each daily bar, and when, so that a backtest sees only that."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import ascii_upper, calendar_day, is_valid_close
from barsmith.operators.staging import VERSION_ORDER

_VALUES = ["open", "high", "low", "close", "volume"]


def price_versions(raw: DataFrame) -> DataFrame:
    """One row per ticker, day and span of time in which the known bar kept its values.

    The bar known at a time is the one that staging would keep of all bars ingested
    until then.  ``known_from`` and ``known_until`` bound the span; the last one has no
    end.  Bars are first reduced to the best one per ingest time, so a hot ticker's many
    snapshots never meet in one task.
    """
    key = ["ticker", "trade_date"]
    best = (raw.where(is_valid_close("close"))
            .groupBy(ascii_upper("ticker").alias("ticker"), calendar_day("date").alias("trade_date"),
                     F.col("ingested_at").alias("known_from"))
            .agg(F.max(F.struct(*VERSION_ORDER)).alias("bar"))
            .select(*key, "known_from", F.struct(*[f"bar.{c}" for c in _VALUES]).alias("bar")))
    order = Window.partitionBy(*key).orderBy("known_from")
    spans = (best.withColumn("before", F.lag("bar").over(order))
             .where(F.col("before").isNull() | ~F.col("bar").eqNullSafe(F.col("before"))))
    return spans.select(*key, "known_from", F.lead("known_from").over(order).alias("known_until"), "bar.*")


# DuckDB SQL over ``price_bars``: the known bar at each ingest time of its day, with equal neighbours merged.
PRICE_VERSIONS_SQL = """
WITH times AS (SELECT DISTINCT upper(ticker) AS t, date::DATE AS d, ingested_at AS known_from FROM price_bars
               WHERE close > 0 AND NOT isnan(close)),
known AS (SELECT t AS ticker, d AS trade_date, known_from, bar.* FROM times, LATERAL (
    SELECT {'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume} AS bar FROM price_bars
    WHERE upper(ticker) IS NOT DISTINCT FROM t AND date::DATE = d AND ingested_at <= known_from
      AND close > 0 AND NOT isnan(close)
    ORDER BY ingested_at DESC, date DESC, close DESC, volume DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST LIMIT 1)),
numbered AS (SELECT *, (open, high, low, close, volume) IS NOT DISTINCT FROM lag((open, high, low, close, volume)) OVER w AS same,
                    row_number() OVER w AS k
             FROM known WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY known_from))
SELECT ticker, trade_date, known_from, lead(known_from) OVER (PARTITION BY ticker, trade_date ORDER BY known_from) AS known_until,
       open, high, low, close, volume
FROM numbered WHERE k = 1 OR NOT same
"""
