"""The scheduled jobs: the daily run, the full-refresh run, the ELT job and the reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barsmith.operators.calendar import MONTHLY_BARS_SQL, SECTOR_MONTHS_SQL
from barsmith.operators.correlation import return_correlation, top_correlated_pairs
from barsmith.operators.dimension import DIMENSION_SQL
from barsmith.operators.facts import FACT_SQL
from barsmith.operators.factors import FACTOR_EXPOSURE_SQL
from barsmith.operators.quality import DQ_REPORT_SQL
from barsmith.operators.staging import STAGED_PRICES_SQL
from barsmith.operators.factors import by_beta, fct_factor_exposure
from barsmith.operators.quality import DataQualityError, dq_report
from barsmith.operators.reports import price_history, top_movers
from barsmith.plans.exports import export_csv, export_parquet
from barsmith.plans.models import DIMENSION, EXPOSURE, FACT, Model, Models, build_models
from barsmith.plans.replay import REPLAYED_ROWS_SQL, replay_deliveries
from barsmith.sources.bars import conform_raw, select_bars
from barsmith.sources.store import Warehouse

SUMMARY_SCHEMA = T.StructType([
    T.StructField("raw_rows", T.LongType()),
    T.StructField("staged_rows", T.LongType()),
    T.StructField("dim_rows", T.LongType()),
    T.StructField("fact_rows", T.LongType()),
    T.StructField("gate_passed", T.BooleanType()),
    T.StructField("failed_checks", T.ArrayType(T.StringType())),
    T.StructField("exposure_rows", T.LongType()),
])


@dataclass
class RunSummary:
    raw_rows: int
    staged_rows: int
    dim_rows: int
    fact_rows: int
    gate_passed: bool | None = None
    failed_checks: list[str] = field(default_factory=list)
    exposure_rows: int | None = None
    table_rows: dict[str, int] = field(default_factory=dict)
    offending: dict[str, int] = field(default_factory=dict)

    def to_frame(self, spark: SparkSession, with_gate: bool = True) -> DataFrame:
        row = (self.raw_rows, self.staged_rows, self.dim_rows, self.fact_rows,
               self.gate_passed, self.failed_checks, self.exposure_rows)
        df = spark.createDataFrame([row], SUMMARY_SCHEMA)
        return df if with_gate else df.select("raw_rows", "staged_rows", "dim_rows", "fact_rows")


class GateFailed(DataQualityError):
    """The daily run stopped at the quality gate; ``summary`` describes the run so far."""

    def __init__(self, failed, summary: RunSummary):
        super().__init__(failed)
        self.summary = summary


def _summary(raw: DataFrame, models: Models) -> RunSummary:
    rows = models.rows
    return RunSummary(raw.count(), rows["stg_prices"], rows["dim_security"], rows["fct_daily_metrics"],
                      table_rows=dict(rows))


def _model_gate_publish(wh: Warehouse, raw: DataFrame, master: DataFrame,
                        own_checks: Sequence[Callable[[Models], DataFrame]] = (),
                        own_models: Sequence[Model] = ()) -> RunSummary:
    models = build_models(wh, raw, master, own_models=own_models)
    summary = _summary(raw, models)
    results = dq_report(models.fact, models.dimension).collect()
    for check in own_checks:
        results += check(models).collect()
    summary.offending = {r["check_name"]: r["offending"] for r in results}
    failed = [(r["check_name"], r["offending"]) for r in results if not r["passed"]]
    summary.gate_passed = not failed
    if failed:
        summary.failed_checks = [name for name, _ in failed]
        raise GateFailed(failed, summary)
    exposure = wh.write(EXPOSURE, fct_factor_exposure(models.fact))
    summary.exposure_rows = summary.table_rows["fct_factor_exposure"] = exposure.count()
    export_parquet(wh.spark, {"dim_security": models.dimension,
                              "fct_daily_metrics": models.fact,
                              "fct_factor_exposure": exposure}, wh.path("exports"))
    return summary


def eod_run(wh: Warehouse, bars: DataFrame, batches: DataFrame, master: DataFrame,
            own_models: Sequence[Model] = (),
            own_checks: Sequence[Callable[[Models], DataFrame]] = ()) -> RunSummary:
    """The daily job: incremental load of every pending delivery, models, gate, exposures, export.

    ``own_models`` are built and replaced with the standard tables.  ``own_checks`` take
    the written models and return one row each of ``check_name``, ``passed`` and
    ``offending``; the gate heeds them after the standard checks.

    Raises :class:`GateFailed` after all checks ran when any fails; staging,
    dimension and fact stay replaced, and neither exposures nor exports are
    written.
    """
    replay_deliveries(wh.spark, bars, batches, wh.raw)
    return _model_gate_publish(wh, wh.raw.read(), master, own_checks, own_models)


def _replace_raw(wh: Warehouse, bars: DataFrame) -> None:
    """Replace the raw table and record which deliveries that covered, one row for each."""
    landed = conform_raw(bars)
    ids = landed.select("batch_id").where("batch_id IS NOT NULL").distinct().collect()
    wh.raw.replace(landed, covers=[r["batch_id"] for r in ids])


def eod_full_refresh_run(wh: Warehouse, bars: DataFrame, master: DataFrame) -> RunSummary:
    """The daily job with a full refresh: every delivered bar replaces the raw table."""
    _replace_raw(wh, bars)
    return _model_gate_publish(wh, wh.raw.read(), master)


def selected_run(wh: Warehouse, bars: DataFrame, master: DataFrame,
                 tickers: Iterable[str] | DataFrame | None = None, n_days: int | None = None,
                 own_checks: Sequence[Callable[[Models], DataFrame]] = ()) -> RunSummary:
    """The daily job for chosen tickers and their last ``n_days`` session days only.

    The chosen bars replace the raw table, so every series starts inside the
    selection.  ``own_checks`` are those of :func:`eod_run`.
    """
    wh.raw.replace(select_bars(conform_raw(bars), tickers, n_days))
    return _model_gate_publish(wh, wh.raw.read(), master, own_checks)


def scheduled_elt(wh: Warehouse, bars: DataFrame, master: DataFrame) -> RunSummary:
    """Full load of the raw bars and the three models, with no gate, exposures or export."""
    _replace_raw(wh, bars)
    raw = wh.raw.read()
    return _summary(raw, build_models(wh, raw, master))


@dataclass
class Reports:
    top_movers: DataFrame
    top_pairs: DataFrame
    history: DataFrame


def analytics_reports(wh: Warehouse, ticker: str = "XMKT", k: int = 5) -> Reports:
    """Reports read from the stored marts, which stay unchanged.

    Top movers go to ``reports/top_movers.csv``; the ``k`` most correlated
    pairs and the price history of ``ticker`` are written beside it.
    """
    fct, dim = wh.read(FACT), wh.read(DIMENSION)
    movers = export_csv(top_movers(fct, dim), wh.path("reports/top_movers.csv"))
    pairs = wh.write("reports/top_correlated_pairs",
                     top_correlated_pairs(return_correlation(fct, n_tickers=dim.count(), best=k), k))
    history = wh.write(f"reports/price_history_{ticker}", price_history(fct, ticker))
    return Reports(movers, pairs, history)


def factor_refresh(wh: Warehouse) -> DataFrame:
    """Recompute exposures from the stored fact and replace the exposure mart; no gate."""
    return by_beta(wh.write(EXPOSURE, fct_factor_exposure(wh.read(FACT))))


def _run_summary_sql(raw_sql: str | None) -> str:
    """DuckDB SQL for a gated run's summary over the raw table ``raw_sql`` gives."""
    raw = f"price_bars AS ({raw_sql})," if raw_sql else ""
    return f"""
WITH {raw}
stg AS ({STAGED_PRICES_SQL}), dim AS ({DIMENSION_SQL}),
report AS (SELECT *, row_number() OVER () AS ord FROM ({DQ_REPORT_SQL})),
gate AS (SELECT bool_and(passed) AS ok,
                coalesce(list(check_name ORDER BY CASE check_name
                    WHEN 'no_null_close' THEN 1 WHEN 'positive_close' THEN 2
                    WHEN 'no_duplicate_grain' THEN 3 WHEN 'returns_in_sane_range' THEN 4
                    ELSE 5 END) FILTER (WHERE NOT passed), []) AS failed
         FROM report)
SELECT (SELECT count(*) FROM price_bars) AS raw_rows, (SELECT count(*) FROM stg) AS staged_rows,
       (SELECT count(*) FROM dim) AS dim_rows, (SELECT count(*) FROM stg) AS fact_rows,
       gate.ok AS gate_passed, gate.failed AS failed_checks,
       CASE WHEN gate.ok THEN (SELECT count(*) FROM ({FACTOR_EXPOSURE_SQL})) END AS exposure_rows
FROM gate
"""


# DuckDB SQL over ``price_bars``, ``bar_batches`` and ``security_master``: tables and checks of the
# daily run with months per ticker and per sector as models of one's own.
OWN_MODELS_RUN_SQL = f"""
WITH price_bars AS ({REPLAYED_ROWS_SQL}),
sectors AS ({SECTOR_MONTHS_SQL}),
checks AS (SELECT check_name AS name, offending AS n FROM ({DQ_REPORT_SQL})
           UNION ALL SELECT 'sane_sector_months', count(*) FROM sectors WHERE abs(sector_return) > 0.5)
SELECT 'check' AS kind, name, n, n = 0 AS passed FROM checks
UNION ALL SELECT 'table', 'stg_prices', count(*), NULL FROM ({STAGED_PRICES_SQL})
UNION ALL SELECT 'table', 'dim_security', count(*), NULL FROM ({DIMENSION_SQL})
UNION ALL SELECT 'table', 'fct_daily_metrics', count(*), NULL FROM ({STAGED_PRICES_SQL})
UNION ALL SELECT 'table', 'monthly_bars', count(*), NULL FROM ({MONTHLY_BARS_SQL})
UNION ALL SELECT 'table', 'sector_months', count(*), NULL FROM sectors
UNION ALL SELECT 'table', 'fct_factor_exposure', count(*), NULL FROM ({FACTOR_EXPOSURE_SQL})
WHERE (SELECT sum(n) = 0 FROM checks) HAVING (SELECT sum(n) = 0 FROM checks)
"""

# DuckDB SQL over ``price_bars`` and ``security_master``: the full-refresh run's summary.
FULL_REFRESH_RUN_SQL = _run_summary_sql(None)

# DuckDB SQL over ``price_bars``, ``bar_batches`` and ``security_master``: the daily run's summary.
DAILY_RUN_SQL = _run_summary_sql(REPLAYED_ROWS_SQL)
