"""Loading every delivered batch in order, as successive incremental runs would.

Two forms with the same result:

* :func:`replay_deliveries` is the loader a daily job runs: each delivery is
  applied to the committed raw table (replace on the first delivery and on a
  full refresh, else the incremental rule) and committed on its own, so the
  job can stop at any point and resume without losing or doubling a delivery.
* :func:`replayed_rows` states the same result in one declarative pass.  A
  ticker's mark before delivery k is the largest ``date`` it had in any earlier
  delivery since the last replacement, appended or not (a row at or below the
  mark cannot raise it), so the marks are a running max over the per-ticker,
  per-delivery maxima and no sequential state is needed.  The audit of every
  delivery comes from the same pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import dense_index
from barsmith.schemas import RAW_COLUMNS
from barsmith.sources.bars import conform_raw
from barsmith.sources.store import Delivery, LoadResult, RawBarStore, classify_deliveries


def delivery_order(batches: DataFrame) -> DataFrame:
    """The delivery log with ``load_order``: 1-based in order of ingested_at, then batch_id."""
    log = batches.select("batch_id", "ingested_at", "kind", "full_refresh")
    return dense_index(log, [F.col("ingested_at").asc(), F.col("batch_id").asc()], "load_order")


def pending_deliveries(batches: DataFrame, store: RawBarStore,
                       only: set[int] | None = None) -> list[Delivery]:
    """Logged deliveries that ``store`` does not hold yet, numbered on from its last load.

    A delivery is known by its ``batch_id``, so the log may be whole or hold new
    entries alone, and what a full refresh covered is not loaded again.
    """
    log = batches.select("batch_id", "full_refresh", "ingested_at").orderBy("ingested_at", "batch_id").collect()
    loaded, commits = store.loaded(), store.commits()
    new = [r for r in log if r["batch_id"] not in loaded and (only is None or r["batch_id"] in only)]
    first = commits[-1]["seq"] + 1 if commits else 1
    return [Delivery(first + i, r["batch_id"], bool(r["full_refresh"]) or not commits and i == 0)
            for i, r in enumerate(new)]


def replay_deliveries(spark: SparkSession, bars: DataFrame, batches: DataFrame,
                      store: RawBarStore, chunk_size: int | None = None,
                      before_commit: Callable[[list[int]], None] | None = None,
                      commit_each: bool = False) -> list[LoadResult]:
    """Apply every delivery not yet committed in ``store``, in delivery order.

    The first delivery and any with ``full_refresh`` replace the table with all
    their rows; every other delivery appends the rows the incremental rule
    admits against the table as it stands after the deliveries before it.
    Pending deliveries are applied ``chunk_size`` at a time (all at once by
    default), each chunk in one pass and one commit, or with ``commit_each`` in one
    commit for each delivery.  A rerun skips committed deliveries; what was stopped
    before its commit leaves no rows in the table and is applied again.
    ``before_commit`` is called before each commit with the sequence numbers that
    it covers, after their rows are written.
    """
    pending = pending_deliveries(batches, store)
    if not pending:
        return []
    landed = conform_raw(bars)
    step = chunk_size or len(pending)
    results = []
    for start in range(0, len(pending), step):
        chunk = pending[start:start + step]
        ids = spark.createDataFrame([(d.batch_id, d.seq) for d in chunk],
                                    "batch_id long, _seq long")
        # The id list reaches the scan as a pushed-down IN filter; the join to
        # one row per delivery of the chunk (a proven bound) attaches the order.
        wanted = landed.where(F.col("batch_id").isin([d.batch_id for d in chunk]))
        rows = wanted.join(F.broadcast(ids), "batch_id").select(*RAW_COLUMNS, "_seq")
        results.extend(store.apply(rows, chunk, before_commit, commit_each=commit_each))
    return results


def _classified(bars: DataFrame, batches: DataFrame) -> DataFrame:
    order = delivery_order(batches)
    log = order.select(F.col("load_order").alias("_seq"),
                       ((F.col("load_order") == 1)
                        | F.coalesce(F.col("full_refresh"), F.lit(False))).alias("_replaces"))
    rows = conform_raw(bars).join(order.select("batch_id", F.col("load_order").alias("_seq")),
                                  "batch_id")
    return classify_deliveries(rows, log)


def replayed_rows(bars: DataFrame, batches: DataFrame) -> DataFrame:
    """The raw table after replaying every delivery, in one declarative pass."""
    classified = _classified(bars, batches)
    last = classified.select(F.max("_segment")).scalar()
    return classified.where(F.col("_appended") & (F.col("_segment") == last)).select(*RAW_COLUMNS)


def batch_audit(bars: DataFrame, batches: DataFrame) -> DataFrame:
    """Per delivery: its place in the load order and how many bars arrived, entered and were lost."""
    counts = _classified(bars, batches).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if("_appended").alias("rows_appended"))
    order = delivery_order(batches)
    out = order.join(counts, "batch_id", "left").select(
        "batch_id", "load_order", "kind", "full_refresh",
        F.coalesce("rows_received", F.lit(0)).cast("long").alias("rows_received"),
        F.coalesce("rows_appended", F.lit(0)).cast("long").alias("rows_appended"))
    return out.withColumn("rows_dropped", F.col("rows_received") - F.col("rows_appended"))


# DuckDB SQL over ``price_bars`` and ``bar_batches``: the replayed raw table.
_CLASSIFIED_SQL = f"""
ord AS (SELECT batch_id, kind, full_refresh,
               row_number() OVER (ORDER BY ingested_at, batch_id) AS load_order
        FROM bar_batches),
seg AS (SELECT *, (load_order = 1 OR coalesce(full_refresh, false)) AS replacing,
               max(CASE WHEN load_order = 1 OR coalesce(full_refresh, false) THEN load_order END)
                   OVER (ORDER BY load_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   AS segment
        FROM ord),
rows AS (SELECT p.*, s.load_order, s.segment, s.replacing FROM price_bars p JOIN seg s USING (batch_id)),
per AS (SELECT ticker, segment, load_order, max(date) AS mx FROM rows
        WHERE ticker IS NOT NULL GROUP BY ALL),
marks AS (SELECT ticker, load_order,
                 max(mx) OVER (PARTITION BY ticker, segment ORDER BY load_order
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM per),
classified AS (SELECT r.*, (r.replacing OR r.ticker IS NULL OR m.mark IS NULL OR r.date > m.mark)
                      AS appended
           FROM rows r LEFT JOIN marks m ON r.ticker = m.ticker AND r.load_order = m.load_order)
"""

REPLAYED_ROWS_SQL = f"""
WITH {_CLASSIFIED_SQL}
SELECT {", ".join(RAW_COLUMNS)} FROM classified
WHERE appended AND segment = (SELECT max(segment) FROM classified)
"""

# DuckDB SQL: the per-delivery audit of the replay.
BATCH_AUDIT_SQL = f"""
WITH {_CLASSIFIED_SQL},
c AS (SELECT batch_id, count(*) AS rec, count(*) FILTER (WHERE appended) AS app
      FROM classified GROUP BY batch_id)
SELECT o.batch_id, CAST(o.load_order AS BIGINT) AS load_order, o.kind, o.full_refresh,
       CAST(coalesce(c.rec, 0) AS BIGINT) AS rows_received,
       CAST(coalesce(c.app, 0) AS BIGINT) AS rows_appended,
       CAST(coalesce(c.rec, 0) - coalesce(c.app, 0) AS BIGINT) AS rows_dropped
FROM ord o LEFT JOIN c USING (batch_id)
"""
