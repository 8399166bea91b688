"""Single-factor market model: returns on complete dates, equal-weight market, beta and alpha.

Everything stays in long form, one row per (date, ticker): a column per ticker
does not scale.  A complete date is one on which every ticker of the universe
has a return; it is found by counting returns per date against the universe
size, a scalar subquery that Spark evaluates once.  The market has one row per
complete date (bounded by the calendar), and each ticker's fit is a grouped
``covar_samp`` / ``var_samp`` / ``avg`` aggregate with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import safe_ratio
from barsmith.operators.facts import FACT_SQL
from barsmith.operators.indicators import series
from barsmith.operators.staging import STAGED_PRICES_SQL
from barsmith.schemas import EXPOSURE_COLUMNS

TRADING_DAYS = 252


def return_panel(fct: DataFrame) -> DataFrame:
    """Non-NULL daily returns of non-NULL tickers: (ticker, trade_date, daily_return)."""
    return (fct.where(F.col("ticker").isNotNull() & F.col("daily_return").isNotNull())
            .select("ticker", "trade_date", "daily_return"))


def _complete_dates(panel: DataFrame) -> DataFrame:
    universe_size = panel.select(F.count_distinct("ticker")).scalar()
    per_date = panel.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("daily_return").alias("market_return"))
    return (per_date.where(F.col("_n") == universe_size)
            .select("trade_date", "market_return", F.col("_n").cast("long").alias("n_tickers")))


def return_matrix_from_panel(panel: DataFrame) -> DataFrame:
    """Returns on complete dates only, in long form (trade_date, ticker, daily_return)."""
    dates = _complete_dates(panel).select("trade_date")
    return panel.join(dates, "trade_date", "left_semi").select(
        "trade_date", "ticker", "daily_return")


def return_matrix(fct: DataFrame) -> DataFrame:
    """Daily returns aligned by date, keeping dates on which every universe ticker has one.

    The universe is every non-NULL ticker with at least one non-NULL return, so
    a single short or gappy history removes dates for every ticker.
    """
    return return_matrix_from_panel(return_panel(fct))


def wide_return_matrix(matrix: DataFrame, tickers: Iterable[str]) -> DataFrame:
    """The same values with one column per ticker, for a known, small ticker list."""
    names = list(tickers)
    return (matrix.groupBy("trade_date").pivot("ticker", names)
            .agg(F.first("daily_return")).orderBy("trade_date"))


def market_return_from_panel(panel: DataFrame) -> DataFrame:
    """Equal-weight mean return and universe size on each complete date."""
    return _complete_dates(panel)


def market_return(fct: DataFrame) -> DataFrame:
    """Equal-weight market return on each complete date, the model's single factor."""
    return market_return_from_panel(return_panel(fct))


def exposures_from_panel(panel: DataFrame, year: int = TRADING_DAYS) -> DataFrame:
    """Beta, daily alpha and annual alpha of every universe ticker against the market.

    Over the complete dates, ``beta = covar_samp(r, m) / var_samp(m)`` and
    ``alpha = avg(r) - beta * avg(m)``; the market includes the ticker itself.
    Rounded last, half to even: beta to 3 places, daily alpha to 5 and annual
    alpha (from the unrounded alpha) to 4.  Fewer than two complete dates or a
    constant market give NULL estimates; every universe ticker keeps a row.
    """
    market = _complete_dates(panel)
    matrix = panel.join(market.select("trade_date", "market_return"), "trade_date")
    fits = matrix.groupBy("ticker").agg(
        F.covar_samp("daily_return", "market_return").alias("_cov"),
        F.var_samp("market_return").alias("_var"),
        F.avg("daily_return").alias("_mean_r"),
        F.avg("market_return").alias("_mean_m"),
    )
    universe = panel.select("ticker").distinct()
    beta = safe_ratio(F.col("_cov"), F.col("_var"))
    alpha = F.col("_mean_r") - beta * F.col("_mean_m")
    out = universe.join(fits, "ticker", "left").select(
        "ticker",
        F.bround(beta, 3).alias("beta"),
        F.bround(alpha, 5).alias("alpha_daily"),
        F.bround(alpha * F.lit(float(year)), 4).alias("ann_alpha"),
    )
    return by_beta(out).select(
        *EXPOSURE_COLUMNS)


def by_beta(exposure: DataFrame) -> DataFrame:
    """Exposures in report order.  Files are not read back in the order they were written."""
    return exposure.orderBy(F.col("beta").desc_nulls_last(), F.col("ticker").asc())


def fct_factor_exposure(fct: DataFrame) -> DataFrame:
    """The exposure mart: single-factor beta and alpha of each ticker, sorted by beta."""
    return exposures_from_panel(return_panel(fct))


def sector_factor_exposure(stg: DataFrame, master: DataFrame, sector: str = "Energy",
                           also: Iterable[str] = ("XMKT",), n_days: int = 60) -> DataFrame:
    """The factor model for one sector's tickers (plus ``also``) over the last sessions.

    Candidates are staged tickers equal to a master ticker of exactly that
    sector, plus the tickers in ``also``.  The window is the ``n_days`` largest
    distinct trade dates among all staged rows.  Returns are recomputed inside
    the window only, so each ticker's first row there has none, and the
    exposure rules then apply to those returns.
    """
    members = master.where(F.col("sector") == F.lit(sector)).select("ticker")
    extra = list(also)
    chosen = stg.join(members, "ticker", "left_semi")
    if extra:
        named = stg.where(F.col("ticker").isin(extra)).join(members, "ticker", "left_anti")
        chosen = chosen.unionByName(named)
    days = (stg.select("trade_date").distinct().orderBy(F.col("trade_date").desc())
            .limit(int(n_days)))
    # At most n_days rows: a proven bound for the broadcast.
    inside = chosen.join(F.broadcast(days), "trade_date", "left_semi")
    prev = F.lag("close").over(series())
    rets = inside.withColumn("daily_return", safe_ratio(F.col("close"), prev) - F.lit(1.0))
    return exposures_from_panel(return_panel(rets))


# DuckDB SQL building blocks for the factor model over ``price_bars`` and ``security_master``.
_PANEL = f"""
fct AS ({FACT_SQL}),
panel AS (SELECT ticker, trade_date, daily_return FROM fct
          WHERE ticker IS NOT NULL AND daily_return IS NOT NULL)"""

_MARKET = """
universe AS (SELECT count(DISTINCT ticker) AS n FROM panel),
market AS (SELECT trade_date, avg(daily_return) AS market_return, CAST(count(*) AS BIGINT) AS n_tickers
           FROM panel GROUP BY trade_date
           HAVING count(*) = (SELECT n FROM universe))"""

# DuckDB SQL: returns on complete dates.
RETURN_MATRIX_SQL = f"""
WITH {_PANEL}, {_MARKET}
SELECT p.trade_date, p.ticker, p.daily_return FROM panel p JOIN market m USING (trade_date)
"""

# DuckDB SQL: the equal-weight market on complete dates.
MARKET_RETURN_SQL = f"WITH {_PANEL}, {_MARKET} SELECT * FROM market"

_EXPOSURE_SELECT = """
fits AS (SELECT p.ticker,
                covar_samp(p.daily_return, m.market_return) AS cov,
                var_samp(m.market_return) AS var,
                avg(p.daily_return) AS mean_r, avg(m.market_return) AS mean_m
         FROM panel p JOIN market m USING (trade_date) GROUP BY p.ticker),
est AS (SELECT u.ticker, f.cov / NULLIF(f.var, 0) AS beta, f.mean_r, f.mean_m
        FROM (SELECT DISTINCT ticker FROM panel) u LEFT JOIN fits f USING (ticker))
SELECT ticker,
       round_even(beta, 3) AS beta,
       round_even(mean_r - beta * mean_m, 5) AS alpha_daily,
       round_even((mean_r - beta * mean_m) * 252, 4) AS ann_alpha
FROM est
"""

# DuckDB SQL: the exposure mart.
FACTOR_EXPOSURE_SQL = f"WITH {_PANEL}, {_MARKET}, {_EXPOSURE_SELECT}"

# DuckDB SQL: the factor model over the Energy sector plus XMKT, last 60 sessions.
SECTOR_FACTOR_EXPOSURE_SQL = f"""
WITH stg AS ({STAGED_PRICES_SQL}),
days AS (SELECT DISTINCT trade_date FROM stg ORDER BY trade_date DESC LIMIT 60),
chosen AS (SELECT s.* FROM stg s
           WHERE (s.ticker IN (SELECT ticker FROM security_master WHERE sector = 'Energy')
                  OR s.ticker = 'XMKT')
             AND s.trade_date IN (SELECT trade_date FROM days)),
rets AS (SELECT ticker, trade_date,
                close / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1
                    AS daily_return
         FROM chosen),
panel AS (SELECT * FROM rets WHERE ticker IS NOT NULL AND daily_return IS NOT NULL),
{_MARKET}, {_EXPOSURE_SELECT}
"""
