"""The security dimension: one row per staged ticker with a dense surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import dense_index
from barsmith.operators.staging import STAGED_PRICES_SQL
from barsmith.schemas import DIMENSION_COLUMNS

# DuckDB SQL over ``price_bars`` and ``security_master`` stating the dimension.
DIMENSION_SQL = f"""
WITH stg AS ({STAGED_PRICES_SQL}),
tickers AS (SELECT DISTINCT ticker FROM stg)
SELECT CAST(row_number() OVER (ORDER BY t.ticker ASC NULLS LAST) AS BIGINT) AS security_id,
       t.ticker,
       coalesce(m.security_name, t.ticker) AS security_name,
       coalesce(m.sector, 'Unknown') AS sector
FROM tickers t LEFT JOIN security_master m ON t.ticker = m.ticker
"""

# DuckDB SQL: dimension rows that took defaults because no master row matched.
WITHOUT_MASTER_SQL = f"""
WITH dim AS ({DIMENSION_SQL})
SELECT security_id, ticker FROM dim d
WHERE NOT EXISTS (SELECT 1 FROM security_master m WHERE m.ticker = d.ticker)
"""


def dim_security(stg: DataFrame, master: DataFrame) -> DataFrame:
    """One row per distinct staged ticker, the NULL ticker included.

    ``security_name`` and ``sector`` come from the master row with exactly the
    same ticker (case and spaces count), else the ticker itself and
    ``'Unknown'``; matched values are copied unchanged.  ``security_id`` is the
    ticker's 1-based position in ascending binary order with NULL last, so a new
    ticker can shift ids.  The master must be unique on ``ticker``.
    """
    tickers = stg.select("ticker").distinct()
    attrs = master.select("ticker", "security_name", "sector")
    named = tickers.join(attrs, "ticker", "left").select(
        "ticker",
        F.coalesce("security_name", "ticker").alias("security_name"),
        F.coalesce("sector", F.lit("Unknown")).alias("sector"),
    )
    return dense_index(named, [F.col("ticker").asc_nulls_last()], "security_id").select(
        *DIMENSION_COLUMNS)


def securities_without_master(dim: DataFrame, master: DataFrame) -> DataFrame:
    """Dimension rows whose ticker equals no master ticker (the NULL ticker included).

    These are the rows that took the default name and sector; the list is what
    the master needs to be extended with.
    """
    return dim.join(master.select("ticker"), "ticker", "left_anti").select(
        "security_id", "ticker")
