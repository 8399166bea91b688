"""Add to the raw table the late and corrected bars that daily loads dropped, and nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.staging import STAGED_PRICES_SQL, latest_versions, stg_prices
from barsmith.operators.tracing import BAR_VALUES, drift_sql, staging_drift
from barsmith.plans.models import build_models
from barsmith.plans.replay import REPLAYED_ROWS_SQL
from barsmith.schemas import RAW_COLUMNS
from barsmith.sources.store import Warehouse

REPAIRS = "raw/repairs"
_BAR = ["open", "high", "low", "close", "volume", "ingested_at"]


def missed_bars(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """The delivered bar of each day that staging the ``stored`` ones lacks or holds outdated, with the drift."""
    # The kept bars have staging's values, so the delivered bars are staged once for both.
    kept = latest_versions(bars).select(
        F.col("_ticker").alias("ticker"), F.col("_day").alias("trade_date"), *BAR_VALUES,
        F.struct("ticker", "date", "ingested_at", "batch_id").alias("origin"))
    missed = staging_drift(stg_prices(stored), kept, [*BAR_VALUES, "origin"])
    return missed.select(F.struct(*[c if c in BAR_VALUES else f"origin.{c}" for c in RAW_COLUMNS]).alias("bar"),
                         "ticker", "trade_date", "drift")


def repair_missed_bars(wh: Warehouse, bars: DataFrame, master: DataFrame) -> DataFrame:
    """Bring the stored raw table to where staging it equals staging all delivered ``bars``.

    For each day that the table lacks or holds outdated, the bar that staging keeps is
    appended unchanged, whatever the ticker's mark.  The models are then rebuilt.
    Returns the appended bars; a second repair finds and appends none.
    """
    # Stored first: what is missing depends on the table that the next step changes.
    repairs = wh.write(REPAIRS, missed_bars(wh.raw.read(), bars))
    if not repairs.isEmpty():
        wh.raw.add(repairs.select("bar.*"))
    build_models(wh, wh.raw.read(), master)
    return repairs.select("ticker", "trade_date", "drift", *[f"bar.{c}" for c in _BAR])


# DuckDB SQL over ``price_bars`` and ``bar_batches``: the bars that a repair appends.
MISSED_BARS_SQL = f"""
WITH drift AS ({drift_sql(REPLAYED_ROWS_SQL)}),
kept AS ({STAGED_PRICES_SQL.replace("close, volume FROM (", "close, volume, ingested_at FROM (")
         .replace("CAST(volume AS BIGINT) AS volume,", "CAST(volume AS BIGINT) AS volume, ingested_at,")})
SELECT d.ticker, d.trade_date, d.drift, k.open, k.high, k.low, k.close, k.volume, k.ingested_at
FROM drift d JOIN kept k ON k.ticker IS NOT DISTINCT FROM d.ticker AND k.trade_date = d.trade_date
"""
