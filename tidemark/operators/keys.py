"""Surrogate keys that are unique, dense and continue across loads.

``monotonically_increasing_id`` changes with partitioning and a global
``row_number`` window runs in one task, so neither is used alone.  Rows are
range-partitioned and sorted on the order columns, each row gets its
position inside its partition, and a small table of per-partition counts
(one row per partition, so its size is bounded by the partition count, not
the data) turns positions into global numbers.  The numbered rows are
checkpointed so that a recomputation cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.io import materialize


def assign_keys(df: DataFrame, key: str, order_by: list[str | Column],
                start_after: int | Column = 0) -> DataFrame:
    """Add ``key`` = start_after + 1, 2, ... in ``order_by`` order.

    ``start_after`` is usually the largest key already issued, so new keys
    continue after existing ones.  Ties in ``order_by`` are numbered in an
    arbitrary but fixed order.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    pid = F.spark_partition_id()
    tagged = ordered.withColumns({
        "_kpid": pid,
        "_kpos": F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33),
    })
    tagged = materialize(tagged)
    counts = tagged.groupBy("_kpid").agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.orderBy("_kpid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_kpid", F.coalesce(F.sum("_kn").over(before), F.lit(0))
                            .alias("_koff"))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = tagged.join(F.broadcast(offsets), "_kpid").withColumn(
        key, (base.cast("bigint") + F.col("_koff") + F.col("_kpos") + 1).cast("bigint"))
    return numbered.drop("_kpid", "_kpos", "_koff")


def max_key(df: DataFrame, key: str) -> int:
    """Largest key issued so far, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def extend_keys(existing: DataFrame, new: DataFrame, key: str, natural: list[str],
                order_by: list[str | Column] | None = None) -> DataFrame:
    """Existing rows unchanged plus rows of ``new`` whose natural key is unseen.

    New rows get keys after the largest existing key, so keys of earlier
    loads never change.  ``new`` must have the columns of ``existing``
    except ``key``.
    """
    unseen = new.join(existing.select(*natural), natural, "left_anti")
    fresh = assign_keys(unseen, key, order_by or natural, max_key(existing, key))
    return existing.unionByName(fresh.select(*existing.columns))
