"""Seeded generator of the sales starter schema at small or big scale.

Rows come from ``spark.range`` and every random value is a hash of the row
id, the column and the seed, so the output is the same however Spark
partitions the work and the generator runs at cluster speed.
Ranges are half-open, as in the original generator:

=================  =====================  =======================
column             small                  big
=================  =====================  =======================
sales rows         about 350,000          about 200,000,000
sales_agent_id     1 to 10,000            1 to 1,000,000
sales_date         as_of minus 0..1,000 days (both scales)
software_sales     1 to 100,000           1 to 10,000
services_sales     1 to 10,000            1 to 1,000
commission         10 to 30 percent (both scales)
agents             10,000                 100,000
territory of agent 1 to 1,000             1 to 10,000
territories        1,000                  10,000
country of terr.   1 to 620 (both scales)
=================  =====================  =======================
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.io import read_table


@dataclass(frozen=True)
class SalesScale:
    sales: int
    agent_ids: int
    software_max: int
    services_max: int
    agents: int
    territories: int
    countries: int = 620
    days: int = 1000


SMALL = SalesScale(350_000, 10_000, 100_000, 10_000, 10_000, 1_000)
BIG = SalesScale(200_000_000, 1_000_000, 10_000, 1_000, 100_000, 10_000)


def uniform(row_id: Column, seed: int, salt: int) -> Column:
    """A value in [0, 1) from the row id, the column salt and the seed."""
    h = F.xxhash64(row_id, F.lit(seed), F.lit(salt))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def between(row_id: Column, seed: int, salt: int, lo: float, hi: float) -> Column:
    return F.lit(lo) + uniform(row_id, seed, salt) * F.lit(hi - lo)


def truncate(c: Column, digits: int = 0) -> Column:
    """Numeric TRUNC towards zero to ``digits`` decimals."""
    scale = 10 ** digits
    scaled = c * scale
    return F.when(scaled < 0, F.ceil(scaled)).otherwise(F.floor(scaled)) / scale


def build_sales(spark: SparkSession, scale: SalesScale, seed: int = 42,
                as_of: dt.date = dt.date(2026, 12, 31)) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(sales, agents, territories) of the starter schema."""
    sid = F.col("id")
    sales = spark.range(scale.sales).select(
        truncate(between(sid, seed, 1, 1, scale.agent_ids)).cast("bigint").alias("sales_agent_id"),
        F.date_sub(F.lit(as_of), truncate(between(sid, seed, 2, 0, scale.days)).cast("int"))
        .alias("sales_date"),
        truncate(between(sid, seed, 3, 1, scale.software_max), 2).cast("decimal(10,2)")
        .alias("software_sales"),
        truncate(between(sid, seed, 4, 1, scale.services_max), 2).cast("decimal(10,2)")
        .alias("services_sales"),
        truncate(between(sid, seed, 5, 10, 30)).cast("int").alias("sales_commission_percent"))
    agents = spark.range(1, scale.agents + 1).select(
        F.col("id").alias("sales_agent_id"), F.lit("Unknown").alias("sales_agent_name"),
        truncate(between(F.col("id"), seed, 6, 1, scale.territories)).cast("bigint")
        .alias("sales_territory_id"))
    territories = spark.range(1, scale.territories + 1).select(
        F.col("id").alias("sales_territory_id"), F.lit("Unknown").alias("sales_territory_name"),
        truncate(between(F.col("id"), seed, 7, 1, scale.countries)).cast("bigint")
        .alias("country_id"))
    return sales, agents, territories


def scale_like(spark: SparkSession, base: str, big: bool = False) -> SalesScale:
    """A scale whose row counts follow the given tables (value ranges of small or big)."""
    template = BIG if big else SMALL
    counts = {t: read_table(spark, base, t).count()
              for t in ("agent_sales", "sales_agents", "sales_territories")}
    return SalesScale(counts["agent_sales"], template.agent_ids, template.software_max,
                      template.services_max, counts["sales_agents"], counts["sales_territories"])


def sales_generate(spark: SparkSession, base: str) -> DataFrame:
    """Generated sales rows, as many as the given sales table holds, small-scale ranges."""
    sales, _, _ = build_sales(spark, scale_like(spark, base))
    return sales
