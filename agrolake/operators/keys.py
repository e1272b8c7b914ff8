"""Dense surrogate keys without a one-task window.

``row_number()`` over an unpartitioned window moves every row into a single
task. Instead the members are range-partitioned on the ordering columns and
materialized, each partition is counted (one small row per partition), the
counts become running offsets, and every partition numbers its own rows. The
result is the same 1..n numbering, computed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolake.session import checkpoint_root

_PART = "__key_part"
_OFFSET = "__key_offset"


def assign_dense_keys(members: DataFrame, order_cols: list[str], key_col: str,
                      offset: int = 0, partitions: int | None = None) -> DataFrame:
    """Number ``members`` offset+1, offset+2, ... in ascending order of ``order_cols``.

    The ordering columns must identify a member; strings order by code point.
    """
    spark = members.sparkSession
    checkpoint_root(spark)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges; merged ranges stay contiguous, so the numbering holds.
    ranged = (members.repartitionByRange(partitions, *order) if partitions
              else members.repartitionByRange(*order))
    # Materialized so that the layout the counts describe is the one numbered,
    # even if an executor is lost and a stage recomputed.
    ranged = (ranged
              .withColumn(_PART, F.spark_partition_id())
              .checkpoint(eager=True))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = (ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
               .select(_PART, (F.coalesce(F.sum("n").over(running), F.lit(0))
                               + F.lit(offset)).alias(_OFFSET)))
    within = Window.partitionBy(_PART).orderBy(*order)
    return (ranged.join(F.broadcast(offsets), _PART)
            .withColumn(key_col, (F.col(_OFFSET) + F.row_number().over(within)).cast("bigint"))
            .drop(_PART, _OFFSET))


def max_key(dim: DataFrame, key_col: str) -> int:
    """Current greatest key, 0 for an empty dimension (one value to the driver)."""
    row = dim.agg(F.max(key_col).alias("m")).first()
    return int(row["m"]) if row["m"] is not None else 0
