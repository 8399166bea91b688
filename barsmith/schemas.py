"""Declared table schemas and column lists."""

from __future__ import annotations

from pyspark.sql import types as T

# The bar schema every landed batch is conformed to, in order.
BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]

# The stored raw table: the bar schema plus the delivery that carried each row.
RAW_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("full_refresh", T.BooleanType()),
        T.StructField("source_uri", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

STAGED_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume"]
DIMENSION_COLUMNS = ["security_id", "ticker", "security_name", "sector"]
FACT_COLUMNS = [
    "security_id",
    "ticker",
    "trade_date",
    "close",
    "volume",
    "daily_return",
    "log_return",
    "sma_20",
    "sma_50",
    "ann_vol_20",
    "rsi_14",
]
EXPOSURE_COLUMNS = ["ticker", "beta", "alpha_daily", "ann_alpha"]
CHECK_COLUMNS = ["check_name", "passed", "offending"]
MOVER_COLUMNS = ["ticker", "sector", "trade_date", "pct_change", "close", "rsi_14"]

CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("offending", T.LongType()),
    ]
)
