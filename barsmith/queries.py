"""Named queries over a data folder of Parquet tables.

Each function takes a Spark session and a folder holding ``price_bars``,
``security_master`` and ``bar_batches`` as ``<name>.parquet`` and returns the
query's DataFrame.  Queries that store tables do so in a fresh folder under the
session's checkpoint root and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import dimension, factors
from barsmith.operators import calendar, history, quality, staging, tracing
from barsmith.plans import jobs, models, repair, replay
from barsmith.session import new_work_root, use_utc
from barsmith.sources.bars import conform_raw, ingest_bars as conform_bars, read_table
from barsmith.sources.bars import select_bars as choose_bars
from barsmith.sources.store import RawBarStore, Warehouse
from barsmith.streaming import incremental as stream_load
from barsmith.streaming import staging as stream_staging

HISTORY_TICKER = "XMKT"
SELECTED_SECTOR = "Energy"
SELECTED_DAYS = 60
TOP_PAIRS = 5
UNIVERSE_DAYS = 600
REBUILD_FROM = "2024-07-01 00:00:00"

# DuckDB SQL over ``price_bars`` and ``security_master``: the Energy tickers and
# XMKT on the last 60 session days of the batch.
SELECTED_BARS_SQL = """
WITH days AS (SELECT DISTINCT CAST(date AS DATE) AS d FROM price_bars ORDER BY d DESC LIMIT 60)
SELECT ticker, date, open, high, low, close, volume, ingested_at, batch_id FROM price_bars
WHERE (ticker IN (SELECT ticker FROM security_master WHERE sector = 'Energy') OR ticker = 'XMKT')
  AND CAST(date AS DATE) IN (SELECT d FROM days)
"""

# DuckDB SQL: row counts of the tables the ELT job writes from a full load.
ELT_COUNTS_SQL = f"""
WITH stg AS ({staging.STAGED_PRICES_SQL}), dim AS ({dimension.DIMENSION_SQL})
SELECT (SELECT count(*) FROM price_bars) AS raw_rows, (SELECT count(*) FROM stg) AS staged_rows,
       (SELECT count(*) FROM dim) AS dim_rows, (SELECT count(*) FROM stg) AS fact_rows
"""

# DuckDB SQL: rows of each exported mart.
EXPORT_COUNTS_SQL = f"""
WITH stg AS ({staging.STAGED_PRICES_SQL}), dim AS ({dimension.DIMENSION_SQL}),
exposure AS ({factors.FACTOR_EXPOSURE_SQL})
SELECT 'dim_security' AS mart, (SELECT count(*) FROM dim) AS n_rows
UNION ALL SELECT 'fct_daily_metrics', (SELECT count(*) FROM stg)
UNION ALL SELECT 'fct_factor_exposure', (SELECT count(*) FROM exposure)
"""


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return conform_raw(read_table(spark, data_dir, "price_bars"))


def _master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "security_master")


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_batches")


def _stg(spark, data_dir):
    return staging.stg_prices(_raw(spark, data_dir))


def _stored_dim_fct(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The dimension and the fact as stored tables, for queries that read them several times."""
    built = models.build_models(_warehouse(spark, "models"), _raw(spark, data_dir), _master(spark, data_dir))
    return built.dimension, built.fact


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_root(spark, label))


# -- load ----------------------------------------------------------------------
def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return conform_bars(read_table(spark, data_dir, "price_bars"))


def select_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    master = _master(spark, data_dir)
    chosen = (master.where(F.col("sector") == SELECTED_SECTOR).select("ticker")
              .unionByName(spark.createDataFrame([(HISTORY_TICKER,)], "ticker string")))
    return choose_bars(raw, chosen, SELECTED_DAYS)


def load_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    store = RawBarStore(spark, new_work_root(spark, "raw"))
    store.replace(_raw(spark, data_dir))
    return store.read()


def replay_batches_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_root(spark, "replay")
    store = RawBarStore(spark, f"{root}/raw")
    replay.replay_deliveries(spark, _raw(spark, data_dir), _batches(spark, data_dir), store, commit_each=True)
    return store.read()


class _Stop(RuntimeError):
    """A stop injected while a delivery is being written."""


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay in chunks, stopping twice while a chunk is written (rows stored, commit
    missing) and resuming each time from the last committed delivery."""
    root = new_work_root(spark, "restart")
    store = RawBarStore(spark, f"{root}/raw")
    bars, batches = _raw(spark, data_dir), _batches(spark, data_dir)
    chunk = max(1, -(-batches.count() // 4))
    for attempt in range(1, 3):
        def stop(seqs, attempt=attempt):
            raise _Stop(f"stopped before committing deliveries {seqs[0]}-{seqs[-1]}")
        try:
            replay.replay_deliveries(spark, bars, batches, store, chunk,
                                     _stop_after_first(stop))
        except _Stop:
            pass
    replay.replay_deliveries(spark, bars, batches, store, chunk)
    return store.read()


def _stop_after_first(stop):
    """A commit hook that lets one chunk commit, then stops the next one mid-write."""
    seen = []

    def hook(seqs):
        seen.append(seqs)
        if len(seen) > 1:
            stop(seqs)
    return hook


def load_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.batch_audit(_raw(spark, data_dir), _batches(spark, data_dir))


# -- models --------------------------------------------------------------------
def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stg(spark, data_dir)


def stg_rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "quarantine")
    return wh.write(models.QUARANTINE, staging.stg_rejected_bars(_raw(spark, data_dir)))


def stg_superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_superseded_versions(_raw(spark, data_dir))


def dim_security(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension.dim_security(_stg(spark, data_dir), _master(spark, data_dir))


def securities_without_master(spark: SparkSession, data_dir: str) -> DataFrame:
    master = _master(spark, data_dir)
    return dimension.securities_without_master(
        dimension.dim_security(_stg(spark, data_dir), master), master)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "models")
    return models.build_models(wh, _raw(spark, data_dir), _master(spark, data_dir)).fact


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    dim, fct = _stored_dim_fct(spark, data_dir)
    return quality.dq_report(fct, dim)


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gate and list the checks for which it stops the run; no rows when it passes."""
    dim, fct = _stored_dim_fct(spark, data_dir)
    try:
        failed = quality.dq_gate(quality.dq_report(fct, dim))
    except quality.DataQualityError as stopped:
        failed = stopped.failed
    rows = [(name, False, offending) for name, offending in failed]
    return spark.createDataFrame(rows, "check_name string, passed boolean, offending long")


def sector_factor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = _warehouse(spark, "sector").write(models.STAGING, _stg(spark, data_dir))
    return factors.sector_factor_exposure(stg, _master(spark, data_dir),
                                          SELECTED_SECTOR, (HISTORY_TICKER,), SELECTED_DAYS)


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.monthly_bars(_stg(spark, data_dir))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = _warehouse(spark, "sessions").write(models.STAGING, _stg(spark, data_dir))
    return calendar.missing_sessions(stg, read_table(spark, data_dir, "market_holidays"))


def trace_extreme_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.trace_extreme_returns(_raw(spark, data_dir), _batches(spark, data_dir))


# -- jobs ----------------------------------------------------------------------
def _gated(spark: SparkSession, run) -> DataFrame:
    try:
        summary = run()
    except jobs.GateFailed as stopped:
        summary = stopped.summary
    return summary.to_frame(spark)


def eod_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run's summary; a failed gate is reported in the row instead of raised."""
    wh = _warehouse(spark, "eod")
    raw, batches, master = _raw(spark, data_dir), _batches(spark, data_dir), _master(spark, data_dir)
    return _gated(spark, lambda: jobs.eod_run(wh, raw, batches, master))


def eod_full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "eod-full")
    raw, master = _raw(spark, data_dir), _master(spark, data_dir)
    return _gated(spark, lambda: jobs.eod_full_refresh_run(wh, raw, master))


def scheduled_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "elt")
    summary = jobs.scheduled_elt(wh, _raw(spark, data_dir), _master(spark, data_dir))
    return summary.to_frame(spark, with_gate=False)


def analytics_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "reports")
    jobs.scheduled_elt(wh, _raw(spark, data_dir), _master(spark, data_dir))
    return jobs.analytics_reports(wh, HISTORY_TICKER).top_movers


def factor_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "factor")
    jobs.scheduled_elt(wh, _raw(spark, data_dir), _master(spark, data_dir))
    return jobs.factor_refresh(wh)


def selected_universe_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run over the securities the master lists and their last 600 session days.

    Sessions missing from the run's staging are a check of its own in the gate.
    """
    wh = _warehouse(spark, "selected")
    master, holidays = _master(spark, data_dir), read_table(spark, data_dir, "market_holidays")

    def no_missing_sessions(written: models.Models) -> DataFrame:
        n = F.coalesce(F.sum("n_sessions"), F.lit(0))
        return calendar.missing_sessions(written.staging, holidays).agg(
            F.lit("no_missing_sessions").alias("check_name"), (n == 0).alias("passed"), n.alias("offending"))

    failed = []
    try:
        summary = jobs.selected_run(wh, _raw(spark, data_dir), master, master.select("ticker"), UNIVERSE_DAYS,
                                    [no_missing_sessions])
    except jobs.GateFailed as stopped:
        summary, failed = stopped.summary, stopped.failed
    counts = F.array(*[F.lit(n) for _, n in failed]).cast("array<long>")
    span = wh.read(models.STAGING).agg(F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day"))
    return span.crossJoin(summary.to_frame(spark)).select(
        "first_day", "last_day", "raw_rows", "staged_rows", "dim_rows", "fact_rows", "gate_passed", "failed_checks",
        counts.alias("offending"), "exposure_rows")


def interrupted_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact after a rebuild that stopped while writing it, and after the next whole one."""
    wh = _warehouse(spark, "rebuild")
    raw, master = _raw(spark, data_dir), _master(spark, data_dir)

    def stop(table: str) -> None:
        if table == models.FACT:
            raise _Stop(f"stopped before {table} was complete")

    models.build_models(wh, raw.where(F.col("ingested_at") < F.lit(REBUILD_FROM).cast("timestamp")), master)
    try:
        models.build_models(wh, raw, master, before_commit=stop)
    except _Stop:
        pass
    stopped = wh.read(models.FACT)
    finished = models.build_models(wh, raw, master).fact
    return (stopped.select(F.lit("stopped").alias("state"), "*")
            .unionByName(finished.select(F.lit("finished").alias("state"), "*")))


def repair_missed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars that a repair adds to the raw table after all daily loads."""
    wh, raw = _warehouse(spark, "repair"), _raw(spark, data_dir)
    replay.replay_deliveries(spark, raw, _batches(spark, data_dir), wh.raw)
    return repair.repair_missed_bars(wh, raw, _master(spark, data_dir))


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_versions(_raw(spark, data_dir))


def own_models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables and checks of the daily run with months per ticker and sector as models of its own.

    Returns one row per stored table with its rows, and one per check with its offending rows.
    """
    # Given in no order: the sectors' months are built from the tickers'.
    own = [models.Model("sector_months", ("monthly_bars", "dim_security"), calendar.sector_months),
           models.Model("monthly_bars", ("stg_prices",), calendar.monthly_bars)]

    def sane_sector_months(written: models.Models) -> DataFrame:
        n = F.count_if(F.abs("sector_return") > quality.MAX_ABS_RETURN)
        return written.tables["sector_months"].agg(
            F.lit("sane_sector_months").alias("check_name"), (n == 0).alias("passed"), n.alias("offending"))

    try:
        summary = jobs.eod_run(_warehouse(spark, "own-models"), _raw(spark, data_dir), _batches(spark, data_dir),
                               _master(spark, data_dir), own, [sane_sector_months])
    except jobs.GateFailed as stopped:
        summary = stopped.summary
    rows = [("table", name, n, None) for name, n in summary.table_rows.items()]
    rows += [("check", name, n, n == 0) for name, n in summary.offending.items()]
    return spark.createDataFrame(rows, "kind string, name string, n long, passed boolean")


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that a full refresh would add to staging or change, after daily incremental loads."""
    return tracing.staging_drift(staging.stg_prices(replay_batches_incremental(spark, data_dir)),
                                 _stg(spark, data_dir))


# -- streams -------------------------------------------------------------------
def _bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``price_bars`` read as a stream of landed files, conformed to the raw layout."""
    use_utc(spark)
    schema = read_table(spark, data_dir, "price_bars").schema
    # A glob finds the table as one file and as a folder of part files.
    stream = spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/price_bars.parque[t]")
    return conform_raw(stream)


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_root(spark, "stream-raw")
    store = RawBarStore(spark, f"{root}/raw")
    query = stream_load.maintain_raw(_bar_stream(spark, data_dir),
                                     lambda: _batches(spark, data_dir), store, f"{root}/_checkpoint")
    query.awaitTermination()
    return store.read()


def stream_stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_root(spark, "stream-stg")
    query = stream_staging.maintain_staging(_bar_stream(spark, data_dir), root,
                                            f"{root}/_checkpoint")
    query.awaitTermination()
    return stream_staging.read_staging(spark, root)
