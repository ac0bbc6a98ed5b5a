"""Sorted output with a 1-based position, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir

_ROW_BITS = 33


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sort ``df`` and number its rows 1..n in that order.

    ``row_number()`` over an unpartitioned window would pull every row into one
    task.  Instead the range-partitioned sort tags each row with its task and place
    (``monotonically_increasing_id``), the sorted rows are checkpointed to the shared
    folder so both uses see the same partitions, and a per-task row count turns the
    tags into positions.  Only one row per task is broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = df.columns
    ordered = (df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    task = F.shiftright(F.col("_rid"), _ROW_BITS)
    counts = ordered.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    place = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (ordered.join(F.broadcast(offsets), task == F.col("_task"))
            .select(*[F.col(f"`{c}`") for c in cols],
                    (F.col("_off") + place + 1).cast("bigint").alias(name)))
