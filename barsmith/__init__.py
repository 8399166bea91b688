"""barsmith: end-of-day equity price ELT and analytics on Apache Spark.

The library lands daily OHLCV bar deliveries, cleans and de-duplicates them,
builds a security dimension and a daily fact of returns, moving averages,
volatility and RSI, gates a run on data-quality checks, estimates single-factor
market betas, and answers the reporting questions (top movers, return
correlations, price history).  Every step is a DataFrame function, so Catalyst
plans, prunes and pushes down the whole chain; the jobs in ``barsmith.plans``
compose them with Parquet storage under a root path.
"""

__version__ = "0.1.0"
