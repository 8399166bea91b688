"""Where staged values come from: extreme returns by delivery, and drift of incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import safe_ratio
from barsmith.operators.indicators import SERIES_SQL
from barsmith.operators.quality import MAX_ABS_RETURN
from barsmith.operators.staging import STAGED_PRICES_SQL, latest_versions

BAR_VALUES = ("open", "high", "low", "close", "volume")


def trace_extreme_returns(raw: DataFrame, batches: DataFrame, limit: float = MAX_ABS_RETURN) -> DataFrame:
    """Daily returns beyond ``limit`` with the deliveries of both closes behind them."""
    kept = latest_versions(raw).select(F.col("_ticker").alias("ticker"), F.col("_day").alias("trade_date"),
                                       "close", "batch_id")
    series = Window.partitionBy("ticker").orderBy("trade_date")
    moves = kept.withColumns({"prev_close": F.lag("close").over(series),
                              "prev_batch_id": F.lag("batch_id").over(series)})
    moves = moves.withColumn("daily_return", safe_ratio(F.col("close"), F.col("prev_close")) - 1)
    files = batches.select("batch_id", "source_uri")
    before = files.select(F.col("batch_id").alias("prev_batch_id"), F.col("source_uri").alias("prev_source_uri"))
    return (moves.where(F.abs("daily_return") > limit)
            .join(files, "batch_id", "left").join(before, "prev_batch_id", "left")
            .select("ticker", "trade_date", "prev_close", "close", "daily_return", "batch_id", "source_uri",
                    "prev_batch_id", "prev_source_uri"))


def staging_drift(incremental: DataFrame, full: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Days of the ``full`` staging that the ``incremental`` one lacks or holds with other values.

    ``also`` names columns of ``full`` to return with them.
    """
    one, two = full.alias("full"), incremental.withColumn("there", F.lit(True)).alias("incremental")
    same_day = (F.col("full.ticker").eqNullSafe(F.col("incremental.ticker"))
                & (F.col("full.trade_date") == F.col("incremental.trade_date")))
    differs = F.lit(False)
    for name in BAR_VALUES:
        differs = differs | ~F.col(f"full.{name}").eqNullSafe(F.col(f"incremental.{name}"))
    missing = F.col("there").isNull()
    return one.join(two, same_day, "left").where(missing | differs).select(
        "full.ticker", "full.trade_date", F.when(missing, "missing").otherwise("outdated").alias("drift"),
        F.col("incremental.close").alias("incremental_close"), F.col("full.close").alias("full_close"),
        F.col("incremental.volume").alias("incremental_volume"), F.col("full.volume").alias("full_volume"),
        *[f"full.{name}" for name in also])


# DuckDB SQL over ``price_bars`` and ``bar_batches``.  The bar that a staged row comes from is
# found by its values, among those of the latest delivery time.
EXTREME_RETURNS_SQL = f"""
WITH moves AS (SELECT ticker, trade_date, prev_close, close, daily_return,
                      lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_date
               FROM ({SERIES_SQL})),
origin AS (SELECT upper(ticker) AS t, date::DATE AS d, close AS c, arg_max(batch_id, (ingested_at, date, volume, batch_id)) AS id
           FROM price_bars GROUP BY 1, 2, 3)
SELECT ticker, trade_date, prev_close, close, daily_return, a.id AS batch_id, x.source_uri,
       b.id AS prev_batch_id, y.source_uri AS prev_source_uri
FROM moves
LEFT JOIN origin a ON a.t IS NOT DISTINCT FROM ticker AND a.d = trade_date AND a.c = close
LEFT JOIN origin b ON b.t IS NOT DISTINCT FROM ticker AND b.d = prev_date AND b.c = prev_close
LEFT JOIN bar_batches x ON x.batch_id = a.id LEFT JOIN bar_batches y ON y.batch_id = b.id
WHERE abs(daily_return) > 0.5
"""


def drift_sql(loaded_sql: str) -> str:
    """DuckDB SQL for the drift of the raw table that ``loaded_sql`` gives."""
    return f"""
WITH full_side AS ({STAGED_PRICES_SQL}),
daily AS (WITH loaded AS ({loaded_sql}) {STAGED_PRICES_SQL.replace("FROM price_bars", "FROM loaded")}),
stale AS (SELECT * FROM full_side EXCEPT SELECT * FROM daily)
SELECT s.ticker, s.trade_date, CASE WHEN d.trade_date IS NULL THEN 'missing' ELSE 'outdated' END AS drift,
       d.close AS incremental_close, s.close AS full_close, d.volume AS incremental_volume, s.volume AS full_volume
FROM stale s LEFT JOIN daily d ON s.ticker IS NOT DISTINCT FROM d.ticker AND s.trade_date = d.trade_date
"""
