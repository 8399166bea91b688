"""Bars against the calendar: missing sessions and monthly bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import safe_ratio
from barsmith.operators.dimension import DIMENSION_SQL
from barsmith.operators.staging import STAGED_PRICES_SQL


def market_days(stg: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every calendar day between the first and last staged one.

    ``is_session`` tells Monday to Friday without a holiday, ``sessions`` counts
    the sessions up to and including the day.
    """
    span = stg.agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    closed = holidays.select(F.col("holiday_date").alias("day"), F.lit(True).alias("closed")).distinct()
    session = (F.weekday("day") < 5) & F.col("closed").isNull()
    # One row per calendar day, so this window is small whatever the number of bars.
    return (days.join(closed, "day", "left").select("day", session.alias("is_session"))
            .withColumn("sessions", F.sum(F.col("is_session").cast("long")).over(
                Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))))


def missing_sessions(stg: DataFrame, holidays: DataFrame) -> DataFrame:
    """Runs of sessions without a staged row, between each ticker's first and last one.

    A run goes on over weekends and holidays, whether or not the ticker has rows
    on them.  The NULL ticker is left out.
    """
    days = market_days(stg, holidays)
    rows = (stg.where("ticker IS NOT NULL").select("ticker", F.col("trade_date").alias("day"))
            .join(F.broadcast(days), "day"))
    series = Window.partitionBy("ticker")
    ends = rows.withColumns({"first": F.min("day").over(series), "last": F.max("day").over(series)})
    # Places in the count of sessions at which the ticker is there.  A first or last day
    # that is no session stands between the sessions around it.
    place = (F.when(F.col("is_session"), F.array("sessions"))
             .otherwise(F.filter(F.array(F.when(F.col("day") == F.col("first"), F.col("sessions")),
                                         F.when(F.col("day") == F.col("last"), F.col("sessions") + 1)),
                                 lambda p: p.isNotNull())))
    places = ends.select("ticker", F.explode(place).alias("place"))
    previous = F.lag("place").over(series.orderBy("place"))
    gaps = (places.withColumn("previous", previous).where("place - previous > 1")
            .select("ticker", (F.col("previous") + 1).alias("from"), (F.col("place") - 1).alias("to")))
    sessions = days.where("is_session")
    return (gaps.join(F.broadcast(sessions.select(F.col("sessions").alias("from"), F.col("day").alias("first_missing"))), "from")
            .join(F.broadcast(sessions.select(F.col("sessions").alias("to"), F.col("day").alias("last_missing"))), "to")
            .select("ticker", "first_missing", "last_missing", (F.col("to") - F.col("from") + 1).alias("n_sessions")))


def monthly_bars(stg: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and return of each ticker and calendar month with rows.

    The return is taken from the close of the ticker's latest earlier month with
    rows; it is NULL in the first one.  Months are not filled.
    """
    def number(name: str):
        return F.when(~F.isnan(name), F.col(name))

    months = stg.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.min_by("open", "trade_date").alias("open"), F.max(number("high")).alias("high"),
        F.min(number("low")).alias("low"), F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_days"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("month"))
    return months.withColumn("monthly_return", safe_ratio(F.col("close"), before) - 1)


def sector_months(monthly: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean monthly return of each sector's tickers, in the months in which one has a return."""
    return (monthly.where("monthly_return IS NOT NULL").join(dim.select("ticker", "sector"), "ticker")
            .groupBy("sector", "month").agg(F.avg("monthly_return").alias("sector_return")))


# DuckDB SQL over ``price_bars`` and ``market_holidays``: gaps as islands of numbered sessions.
MISSING_SESSIONS_SQL = f"""
WITH stg AS MATERIALIZED (SELECT ticker, trade_date FROM ({STAGED_PRICES_SQL}) WHERE ticker IS NOT NULL),
sessions AS (
    SELECT d, row_number() OVER (ORDER BY d) AS k
    FROM (SELECT unnest(range(min(trade_date), max(trade_date) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d FROM stg)
    WHERE isodow(d) < 6 AND d NOT IN (SELECT holiday_date FROM market_holidays)),
missing AS (
    SELECT ticker, d, k - row_number() OVER (PARTITION BY ticker ORDER BY d) AS run
    FROM (SELECT ticker, min(trade_date) AS a, max(trade_date) AS b FROM stg GROUP BY ticker)
    JOIN sessions ON d BETWEEN a AND b
    WHERE (ticker, d) NOT IN (SELECT (ticker, trade_date) FROM stg))
SELECT ticker, min(d) AS first_missing, max(d) AS last_missing, count(*) AS n_sessions
FROM missing GROUP BY ticker, run
"""

# DuckDB SQL over ``price_bars``: months from each ticker's ordered days.
MONTHLY_BARS_SQL = f"""
WITH months AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month, list(open ORDER BY trade_date)[1] AS open,
           max(high) FILTER (NOT isnan(high)) AS high, min(low) FILTER (NOT isnan(low)) AS low,
           list(close ORDER BY trade_date)[-1] AS close, sum(volume)::BIGINT AS volume, count(*) AS n_days
    FROM ({STAGED_PRICES_SQL}) GROUP BY 1, 2)
SELECT *, close / lag(close) OVER (PARTITION BY ticker ORDER BY month) - 1 AS monthly_return FROM months
"""

# DuckDB SQL over ``price_bars`` and ``security_master``: mean monthly return per sector.
SECTOR_MONTHS_SQL = f"""
SELECT sector, month, avg(monthly_return) AS sector_return
FROM ({MONTHLY_BARS_SQL}) JOIN ({DIMENSION_SQL}) USING (ticker)
WHERE monthly_return IS NOT NULL GROUP BY sector, month
"""
