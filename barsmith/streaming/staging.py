"""Streaming staging: the latest valid bar per (ticker, day), with no lateness cutoff.

Each micro-batch is merged into the stored table, where the largest version of a key
wins, whatever arrived first.  Nothing is kept between micro-batches, so no state
grows with the history, and one that runs twice changes nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barsmith.plans.refresh import Models, merge_bars, newest_versions


def maintain_staging(stream: DataFrame, root: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps the staged table under ``root`` current."""
    models = Models(stream.sparkSession, root)

    def merge(rows: DataFrame, _epoch: int) -> None:
        merge_bars(models, newest_versions(rows))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """The maintained staged table: equal to batch staging over every arrived row."""
    return Models(spark, root).staging()
