"""Landed bar batches: reading, conforming to the bar schema, and selection."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions import calendar_day
from barsmith.schemas import BAR_SCHEMA, RAW_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ingest_bars(batch: DataFrame, ingested_at: dt.datetime | None = None,
                extra_columns: Iterable[str] = ()) -> DataFrame:
    """Conform a landed batch to the bar schema, keeping every row unchanged.

    Columns are taken by name and cast to the declared types; values are not
    trimmed, re-cased, rounded or filtered, and NULL and NaN pass through.  A
    wall-clock ``date`` without a zone keeps its wall-clock value (the jobs run
    in a UTC session).  ``ingested_at`` is kept where the batch has it; a batch
    without the column is stamped with one instant shared by all its rows.
    Columns outside the schema are dropped unless named in ``extra_columns``.
    A missing bar column raises ``ValueError``: it is never filled with NULL.
    """
    present = set(batch.columns)
    required = [f.name for f in BAR_SCHEMA.fields if f.name != "ingested_at"]
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"batch lacks bar columns: {', '.join(missing)}")
    cols = []
    for field in BAR_SCHEMA.fields:
        if field.name == "ingested_at" and field.name not in present:
            stamp = ingested_at or dt.datetime.now(dt.timezone.utc)
            cols.append(F.lit(stamp).cast(T.TimestampType()).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    extras = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    for name in extra_columns:
        if name in present:
            cols.append(F.col(name).cast(extras.get(name, batch.schema[name].dataType))
                        .alias(name))
    return batch.select(*cols)


def conform_raw(batch: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """A batch in the stored raw-table layout: the bar schema plus ``batch_id``."""
    out = ingest_bars(batch, ingested_at, extra_columns=("batch_id",))
    if "batch_id" not in out.columns:
        out = out.withColumn("batch_id", F.lit(None).cast(T.LongType()))
    return out


def select_bars(batch: DataFrame, tickers: Iterable[str] | DataFrame | None = None,
                n_days: int | None = None) -> DataFrame:
    """Rows of ``batch`` for chosen tickers on its last ``n_days`` session days.

    ``tickers`` is a list of symbols or a DataFrame with a ``ticker`` column;
    matching is exact (case and spaces count).  An empty list or ``None`` keeps
    every ticker.  The session days are the ``n_days`` largest distinct calendar
    days of ``date`` over the whole batch, not only the chosen tickers.
    Repeated and invalid rows are kept.
    """
    out = batch
    if isinstance(tickers, DataFrame):
        chosen = tickers.select(F.col("ticker").cast("string").alias("ticker")).distinct()
        out = out.join(chosen, "ticker", "left_semi")
    elif tickers is not None:
        wanted = list(tickers)
        if wanted:
            out = out.where(F.col("ticker").isin(wanted))
    if n_days is not None:
        days = (batch.select(calendar_day("date").alias("_day")).distinct()
                .orderBy(F.col("_day").desc()).limit(int(n_days)))
        # At most n_days rows: a proven bound for the broadcast.
        out = (out.join(F.broadcast(days), calendar_day(out["date"]) == days["_day"],
                        "left_semi"))
    return out
