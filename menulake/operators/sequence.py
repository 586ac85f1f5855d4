"""Number rows 1..n in a global order without funnelling them through one task.

Rows are range-partitioned and sorted on the order columns, tagged with their partition
and position, and checkpointed so both passes below see identical rows.  Per-partition
row counts (one row per partition, a proven small table) give each partition its
offset; a row's number is ``start + offset + position``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menulake.workspace import checkpoint_root


def with_sequence(
    df: DataFrame, order: list[Column], name: str = "seq", start: int = 1, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` (BIGINT) numbering the rows ``start, start+1, …`` in ``order``.

    ``order`` should be a total order (ties get distinct numbers in an unspecified order).
    """
    checkpoint_root(df.sparkSession)
    # Without an explicit count adaptive execution may coalesce small range partitions; the
    # partition index and row id below are both taken after that, so offsets stay consistent.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = ranged.join(F.broadcast(offsets), "_part", "inner").withColumn(
        name, (F.lit(start) + F.col("_offset") + local).cast("bigint"))
    return numbered.drop("_part", "_mono", "_offset")
