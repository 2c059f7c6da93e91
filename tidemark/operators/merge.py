"""Table maintenance as DataFrame operators.

Spark has no MERGE, UPDATE or DELETE for Parquet tables, so each operator
returns the new contents and a sink writes them to a new location (never
over its own input).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keys import assign_keys, max_key


def insert_new(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` whose keys are not yet in ``target`` (insert-only merge)."""
    return source.join(target.select(*keys), keys, "left_anti")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    A single aggregate of ``max(struct(order..., rest...))``, partially
    aggregated map-side, so a hot key is never gathered into one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c)
                                                       for c in [*order, *rest]])


def upsert(target: DataFrame, source: DataFrame, key: str, natural: list[str],
           attributes: list[str], order_by: list[str | Column] | None = None) -> DataFrame:
    """Update matched rows' attributes and insert the rest; surrogate keys survive.

    ``source`` must hold one row per natural key.  Matched rows take the
    source's attribute values, NULLs included; new rows get keys after the
    largest existing key in ``order_by`` order.
    """
    src = source.select(*natural, *attributes)
    matched = target.select(key, *natural).join(src, natural)
    untouched = target.join(src.select(*natural), natural, "left_anti")
    fresh = assign_keys(insert_new(target, source, natural), key, order_by or natural,
                        max_key(target, key))
    cols = [key, *natural, *attributes]
    return untouched.select(*cols).unionByName(matched.select(*cols)) \
        .unionByName(fresh.select(*cols))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """DELETE semantics: rows where ``cond`` is true go; NULL conditions stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))
