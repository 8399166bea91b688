"""Data-quality checks on the fact and dimension, and the gate that stops a run.

A check counts offending rows (or keys) and passes when the count is 0, so
empty tables pass.  The three row-level checks share one scan of the fact in a
single aggregate; the grain and orphan checks are one aggregate and one anti
join.  Only the five-row report ever reaches the Spark driver, in the gate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.operators.facts import FACT_SQL
from barsmith.operators.dimension import DIMENSION_SQL
from barsmith.schemas import CHECK_COLUMNS

MAX_ABS_RETURN = 0.5

CHECK_NAMES = (
    "no_null_close",
    "positive_close",
    "no_duplicate_grain",
    "returns_in_sane_range",
    "every_security_has_rows",
)


class DataQualityError(AssertionError):
    """Raised by the gate; ``failed`` lists ``(check_name, offending)`` of every failed check."""

    def __init__(self, failed: Sequence[tuple[str, int]]):
        self.failed = list(failed)
        listed = ", ".join(f"{name} (offending={count})" for name, count in self.failed)
        super().__init__(f"data-quality checks failed: {listed}")


def _row_predicates(max_abs_return: float) -> list[tuple[str, Column]]:
    close = F.col("close")
    return [
        ("no_null_close", close.isNull()),
        ("positive_close", close <= 0),
        ("returns_in_sane_range", F.abs(F.col("daily_return")) > F.lit(max_abs_return)),
    ]


def _result(name: str, count: Column) -> list[Column]:
    offending = F.coalesce(count, F.lit(0)).cast("long")
    return [F.lit(name).alias("check_name"), (offending == 0).alias("passed"),
            offending.alias("offending")]


def no_null_close(fct: DataFrame) -> DataFrame:
    """Fact rows with a NULL close."""
    return fct.agg(*_result("no_null_close", F.count_if(F.col("close").isNull())))


def positive_close(fct: DataFrame) -> DataFrame:
    """Fact rows with a close at or below 0 (NULL and NaN are not counted here)."""
    return fct.agg(*_result("positive_close", F.count_if(F.col("close") <= 0)))


def no_duplicate_grain(fct: DataFrame) -> DataFrame:
    """(ticker, trade_date) keys held by two or more fact rows; keys, not surplus rows."""
    dup = fct.groupBy("ticker", "trade_date").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return dup.agg(*_result("no_duplicate_grain", F.count(F.lit(1))))


def returns_in_sane_range(fct: DataFrame, max_abs_return: float = MAX_ABS_RETURN) -> DataFrame:
    """Fact rows whose absolute return exceeds ``max_abs_return``; NULL returns pass."""
    return fct.agg(*_result("returns_in_sane_range",
                            F.count_if(F.abs(F.col("daily_return")) > F.lit(max_abs_return))))


def every_security_has_rows(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Dimension rows whose ticker equals no fact ticker; a NULL ticker always counts."""
    orphans = dim.select("ticker").join(fct.select("ticker").distinct(), "ticker", "left_anti")
    return orphans.agg(*_result("every_security_has_rows", F.count(F.lit(1))))


def dq_report(fct: DataFrame, dim: DataFrame, max_abs_return: float = MAX_ABS_RETURN,
              extra_checks: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """Name, outcome and offending count of every check, in report order.

    ``extra_checks`` adds ``(name, predicate)`` row checks on the fact, counted
    in the same scan and reported after the five standard checks.
    """
    row_checks = _row_predicates(max_abs_return) + list(extra_checks)
    counts = fct.agg(*[F.count_if(pred).alias(f"_c{i}") for i, (_, pred) in enumerate(row_checks)])
    order = {name: i for i, name in enumerate(CHECK_NAMES)}
    for i, (name, _) in enumerate(extra_checks):
        order[name] = len(CHECK_NAMES) + i
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(order[name]).alias("_order"), F.lit(name).alias("check_name"),
                 F.col(f"_c{i}").cast("long").alias("_count"))
        for i, (name, _) in enumerate(row_checks)])).alias("_r")).select("_r.*")
    grain = no_duplicate_grain(fct).select(
        F.lit(order["no_duplicate_grain"]).alias("_order"), "check_name",
        F.col("offending").alias("_count"))
    orphans = every_security_has_rows(dim, fct).select(
        F.lit(order["every_security_has_rows"]).alias("_order"), "check_name",
        F.col("offending").alias("_count"))
    report = stacked.unionByName(grain).unionByName(orphans)
    return (report.select("_order", *_result_cols()).orderBy("_order").drop("_order"))


def _result_cols() -> list[Column]:
    offending = F.coalesce(F.col("_count"), F.lit(0)).cast("long")
    return [F.col("check_name"), (offending == 0).alias("passed"), offending.alias("offending")]


def failed_checks(report: DataFrame) -> DataFrame:
    """The failing rows of a report, in report order."""
    return report.where(~F.col("passed")).select(*CHECK_COLUMNS)


def dq_gate(report: DataFrame) -> list[tuple[str, int]]:
    """Stop the run when any check failed.

    All checks have been computed when the report is collected (five rows), and
    ``DataQualityError`` lists every failed check with its count.  Returns the
    (empty) failure list when all pass.
    """
    rows = report.collect()
    failed = [(r["check_name"], int(r["offending"])) for r in rows if not r["passed"]]
    if failed:
        raise DataQualityError(failed)
    return failed


def _check_sql(name: str, count_sql: str) -> str:
    return (f"SELECT '{name}' AS check_name, (n = 0) AS passed, CAST(n AS BIGINT) AS offending "
            f"FROM ({count_sql}) c(n)")


# DuckDB SQL for each check over ``price_bars`` and ``security_master``.
_FCT = f"WITH fct AS ({FACT_SQL}), dim AS ({DIMENSION_SQL}) "
NO_NULL_CLOSE_SQL = _FCT + _check_sql(
    "no_null_close", "SELECT count(*) FILTER (WHERE close IS NULL) FROM fct")
POSITIVE_CLOSE_SQL = _FCT + _check_sql(
    "positive_close", "SELECT count(*) FILTER (WHERE close <= 0) FROM fct")
NO_DUPLICATE_GRAIN_SQL = _FCT + _check_sql(
    "no_duplicate_grain",
    "SELECT count(*) FROM (SELECT ticker, trade_date FROM fct GROUP BY 1, 2 HAVING count(*) > 1)")
RETURNS_IN_SANE_RANGE_SQL = _FCT + _check_sql(
    "returns_in_sane_range", "SELECT count(*) FILTER (WHERE abs(daily_return) > 0.5) FROM fct")
EVERY_SECURITY_HAS_ROWS_SQL = _FCT + _check_sql(
    "every_security_has_rows",
    "SELECT count(*) FROM dim d WHERE NOT EXISTS (SELECT 1 FROM fct f WHERE f.ticker = d.ticker)")

# DuckDB SQL: the five-row report, in report order.
DQ_REPORT_SQL = _FCT + " UNION ALL ".join(
    f"SELECT * FROM ({_check_sql(name, body)})"
    for name, body in [
        ("no_null_close", "SELECT count(*) FILTER (WHERE close IS NULL) FROM fct"),
        ("positive_close", "SELECT count(*) FILTER (WHERE close <= 0) FROM fct"),
        ("no_duplicate_grain", "SELECT count(*) FROM (SELECT ticker, trade_date FROM fct "
                               "GROUP BY 1, 2 HAVING count(*) > 1)"),
        ("returns_in_sane_range",
         "SELECT count(*) FILTER (WHERE abs(daily_return) > 0.5) FROM fct"),
        ("every_security_has_rows", "SELECT count(*) FROM dim d WHERE NOT EXISTS "
                                    "(SELECT 1 FROM fct f WHERE f.ticker = d.ticker)"),
    ])

# DuckDB SQL: the failing rows of the report.
DQ_GATE_SQL = f"SELECT * FROM ({DQ_REPORT_SQL}) WHERE NOT passed"
