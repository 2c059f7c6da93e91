"""Declared-constraint checks turned into a violations report that gates a write.

Spark does not enforce NOT NULL, key or width constraints on Parquet
tables, so a load first counts violating rows per rule in one pass (plus
one aggregate or anti join per key rule) and refuses to write on failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def count_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule, also when zero: rule, n_rows (rows where the rule holds)."""
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                   for name, cond in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, n_rows)")


def duplicate_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs more than once (NULL keys excluded)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > 1).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"))


def union_reports(spark: SparkSession, *reports: DataFrame) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("rule", F.col("n_rows").cast("bigint"))


class ConstraintViolation(RuntimeError):
    """Raised when a gated write finds violating rows."""


def gate(report: DataFrame) -> None:
    """Raise unless every rule of ``report`` has zero rows (one small collect)."""
    bad = [r for r in report.collect() if r["n_rows"]]
    if bad:
        raise ConstraintViolation(", ".join(f"{r['rule']}={r['n_rows']}" for r in bad))
