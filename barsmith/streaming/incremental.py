"""Streaming incremental load: append arriving deliveries to the committed raw table.

Each micro-batch holds whole deliveries (the source delivers a batch's rows
together).  The delivery log is read anew for each, so deliveries logged after the
start are known.  One pass over the micro-batch finds what each delivery adds, and
each is then committed on its own, in delivery order.  A stopped query thus resumes
at the first delivery that is not in the table, and a delivery costs its own rows
and one commit, however large the table is.  A re-run micro-batch skips what it has
committed.  A delivery that is not in the
log, comes in parts or comes after a later one stops the query instead of losing
rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.plans.replay import pending_deliveries
from barsmith.schemas import RAW_COLUMNS
from barsmith.sources.store import RawBarStore


class UnknownDelivery(RuntimeError):
    """A delivery arrived that the delivery log does not name."""


class SplitDelivery(RuntimeError):
    """More rows of a delivery arrived after it was committed."""


class OutOfOrderDelivery(RuntimeError):
    """A delivery arrived after a later one was committed."""


def maintain_raw(stream: DataFrame, batches: DataFrame | Callable[[], DataFrame], store: RawBarStore,
                 checkpoint: str, available_now: bool = True,
                 before_commit: Callable[[list[int]], None] | None = None) -> StreamingQuery:
    """Start the query that applies each arriving delivery to ``store``.

    ``batches`` is the delivery log, or a function that reads it.  ``before_commit``
    is called before each delivery's commit with its sequence number.
    """
    spark = stream.sparkSession

    def commit(rows: DataFrame, epoch: int) -> None:
        source = f"{checkpoint}#{epoch}"
        log = batches() if callable(batches) else batches
        # One row per delivery in the micro-batch.
        arrived = {r["batch_id"]: r["count"] for r in rows.groupBy("batch_id").count().collect()}
        loaded = store.loaded()

        def is_rest(batch_id: int) -> bool:
            """Whether these rows are more of a committed delivery, not the same ones again."""
            before, received = loaded[batch_id]
            if before == source:
                return False
            return (before or "").startswith(f"{checkpoint}#") or received not in (None, arrived[batch_id])

        split = [b for b in arrived if b in loaded and is_rest(b)]
        if split:
            raise SplitDelivery(f"more rows of committed deliveries {sorted(split)}")
        pending = pending_deliveries(log, store, set(arrived))
        unknown = set(arrived) - set(loaded) - {d.batch_id for d in pending}
        if unknown:
            raise UnknownDelivery(f"deliveries {sorted(unknown, key=str)} are not in the log")
        if pending:
            first = log.where(F.col("batch_id") == pending[0].batch_id).select("ingested_at", "batch_id")
            later = log.where(F.col("batch_id").isin(list(loaded))).join(
                F.broadcast(first.toDF("at", "id")), F.struct("ingested_at", "batch_id") > F.struct("at", "id"))
            if loaded and not later.isEmpty():
                raise OutOfOrderDelivery(f"delivery {pending[0].batch_id} arrived after a later one")
        if pending:
            ids = spark.createDataFrame([(d.batch_id, d.seq) for d in pending], "batch_id long, _seq long")
            store.apply(rows.join(F.broadcast(ids), "batch_id").select(*RAW_COLUMNS, "_seq"), pending,
                        before_commit, source, commit_each=True,
                        received={d.seq: arrived[d.batch_id] for d in pending})

    writer = stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
