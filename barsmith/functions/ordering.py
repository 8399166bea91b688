"""Dense 1-based positions in a global order, without a one-partition window.

``row_number() OVER (ORDER BY k)`` moves every row into one task.  Here the rows
are range-partitioned and sorted, the sorted result is checkpointed so both
passes see the same partitions, each partition's size is counted, and a row's
position is its partition's offset plus its index inside the partition (the low
33 bits of ``monotonically_increasing_id``).  Only the per-partition counts, one
row per partition, are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def dense_index(df: DataFrame, order: list[Column], name: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` (bigint): the row's 1-based position under ``order``.

    Rows that tie on ``order`` get distinct, arbitrary consecutive positions, so
    callers pass a total order (for example over distinct keys).
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    # A reliable checkpoint fixes the partitioning for the two passes below and
    # survives the loss of an executor.
    ranged = ranged.checkpoint(eager=True)
    located = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         .bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("_row"),
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"),
    )
    # One row per partition: a proven bound for the broadcast.
    return (
        located.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("long"))
        .drop("_part", "_row", "_offset")
    )
