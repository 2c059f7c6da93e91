"""Sales starter-schema reports.

Inputs: ``agent_sales`` (one row per sale), ``sales_agents``,
``sales_territories`` and the country file delivered in ``landed_lines``.
All money sums are exact decimals.  ``as_of`` fixes "today" so that reports
are repeatable; the trailing windows have no upper bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.io import read_table, work_path, write_table
from tidemark.sources.landed import country_ids, load_countries

AS_OF = dt.date(2026, 12, 31)


def trailing_days(sales: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Sales strictly later than ``as_of`` minus ``days`` days."""
    return sales.filter(F.col("sales_date") > F.date_sub(F.lit(as_of), days))


def trailing_months(sales: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    """Sales strictly later than ``as_of`` minus ``months`` calendar months."""
    return sales.filter(F.col("sales_date") > F.add_months(F.lit(as_of), -months))


def _sales_measures() -> list:
    return [F.sum("software_sales").cast("decimal(20,2)").alias("software_sales"),
            F.count(F.lit(1)).alias("number_of_sales")]


def top_agents(sales: DataFrame, as_of: dt.date = AS_OF, k: int = 10) -> DataFrame:
    """Ten agents with the highest software sales in the last 30 days."""
    recent = trailing_days(sales, as_of, 30)
    agg = recent.groupBy("sales_agent_id").agg(*_sales_measures())
    return agg.orderBy(F.col("software_sales").desc(), "sales_agent_id").limit(k)


def _sales_with_country(sales: DataFrame, agents: DataFrame,
                        territories: DataFrame) -> DataFrame:
    a = agents.select("sales_agent_id", "sales_territory_id")
    t = territories.select("sales_territory_id", "country_id")
    return sales.join(a, "sales_agent_id").join(t, "sales_territory_id")


def worst_country_ids(sales: DataFrame, agents: DataFrame, territories: DataFrame,
                      as_of: dt.date = AS_OF, k: int = 10) -> DataFrame:
    """Ten country ids with the lowest software sales in the last 30 days."""
    joined = _sales_with_country(trailing_days(sales, as_of, 30), agents, territories)
    agg = joined.groupBy("country_id").agg(*_sales_measures())
    return agg.orderBy("software_sales", "country_id").limit(k)


def worst_countries(sales: DataFrame, agents: DataFrame, territories: DataFrame,
                    countries: DataFrame, as_of: dt.date = AS_OF,
                    k: int = 10) -> DataFrame:
    """Ten country names with the lowest software sales in the last 30 days."""
    joined = _sales_with_country(trailing_days(sales, as_of, 30), agents, territories)
    named = joined.join(countries.select("country_id", "country_name"), "country_id")
    agg = named.groupBy("country_name").agg(*_sales_measures())
    return agg.orderBy("software_sales", F.col("country_name").asc_nulls_last()).limit(k)


def idle_agents(sales: DataFrame, agents: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """All columns of the agents with no sale in the last calendar month."""
    recent = trailing_months(sales, as_of, 1).select("sales_agent_id")
    return agents.join(recent, "sales_agent_id", "left_anti")


NEVER_SOLD_DAYS = 9999


def days_since_last_sale(sales: DataFrame, agents: DataFrame, as_of: dt.date = AS_OF,
                         min_days: int = 30) -> DataFrame:
    """Agents idle for more than ``min_days``; agents that never sold count 9,999.

    The latest sale is aggregated per agent before the join, so the join
    carries one row per agent instead of one per sale.
    """
    last = sales.groupBy("sales_agent_id").agg(F.max("sales_date").alias("last_sale"))
    days = F.coalesce(F.datediff(F.lit(as_of), F.col("last_sale")),
                      F.lit(NEVER_SOLD_DAYS)).cast("int")
    out = agents.select("sales_agent_id").join(last, "sales_agent_id", "left") \
        .select("sales_agent_id", days.alias("days_since_last_sale"))
    return out.filter(F.col("days_since_last_sale") > min_days) \
        .orderBy(F.col("days_since_last_sale").desc(), "sales_agent_id")


def agent_commission_month(sales: DataFrame) -> DataFrame:
    """Commission per agent and calendar month, exact to four decimals."""
    total = F.col("software_sales") + F.col("services_sales")
    commission = total * F.col("sales_commission_percent").cast("decimal(3,0)") \
        * F.lit(0.01).cast("decimal(2,2)")
    return sales.groupBy(
        "sales_agent_id", F.trunc("sales_date", "month").alias("sales_month")
    ).agg(F.count(F.lit(1)).alias("number_of_sales"),
          F.sum(total).cast("decimal(22,2)").alias("sales_total"),
          F.sum(commission).cast("decimal(24,4)").alias("commission"))


def territories_without_country(territories: DataFrame, agents: DataFrame,
                                known_country_ids: DataFrame) -> DataFrame:
    """Territories whose country id is not in the country file, with agent counts."""
    orphan = territories.select("sales_territory_id", "country_id") \
        .join(known_country_ids, "country_id", "left_anti")
    counts = agents.groupBy("sales_territory_id").agg(F.count(F.lit(1)).alias("agents"))
    return orphan.join(counts, "sales_territory_id", "left").select(
        "sales_territory_id", "country_id",
        F.coalesce("agents", F.lit(0)).cast("bigint").alias("agents"))


def country_sales_totals(sales: DataFrame, agents: DataFrame, territories: DataFrame,
                         countries: DataFrame) -> DataFrame:
    """Software and services totals per country of the file, zero when none.

    Sales are summed per territory first, so only one row per territory
    meets the country list.
    """
    per_territory = sales.join(agents.select("sales_agent_id", "sales_territory_id"),
                               "sales_agent_id") \
        .groupBy("sales_territory_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("software_sales").alias("sw"),
            F.sum("services_sales").alias("sv"))
    per_country = per_territory.join(
        territories.select("sales_territory_id", "country_id"), "sales_territory_id") \
        .groupBy("country_id").agg(F.sum("n").alias("n"), F.sum("sw").alias("sw"),
                                   F.sum("sv").alias("sv"))
    zero = F.lit(0).cast("decimal(20,2)")
    return countries.select("country_id", "country_name") \
        .join(per_country, "country_id", "left").select(
            "country_id", "country_name",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("sales_rows"),
            F.coalesce(F.col("sw").cast("decimal(20,2)"), zero).alias("software_sales"),
            F.coalesce(F.col("sv").cast("decimal(20,2)"), zero).alias("services_sales"))


# ---- jobs over a folder of tables -------------------------------------------

def _tables(spark: SparkSession, base: str):
    return (read_table(spark, base, "agent_sales"), read_table(spark, base, "sales_agents"),
            read_table(spark, base, "sales_territories"))


def run_top_agents(spark: SparkSession, base: str) -> DataFrame:
    return top_agents(read_table(spark, base, "agent_sales"))


def run_worst_country_ids(spark: SparkSession, base: str) -> DataFrame:
    return worst_country_ids(*_tables(spark, base))


def run_worst_countries(spark: SparkSession, base: str) -> DataFrame:
    countries = load_countries(read_table(spark, base, "landed_lines"))
    return worst_countries(*_tables(spark, base), countries)


def run_idle_agents(spark: SparkSession, base: str) -> DataFrame:
    sales, agents, _ = _tables(spark, base)
    return idle_agents(sales, agents)


def run_days_since_last_sale(spark: SparkSession, base: str) -> DataFrame:
    sales, agents, _ = _tables(spark, base)
    return days_since_last_sale(sales, agents)


def run_agent_commission_month(spark: SparkSession, base: str) -> DataFrame:
    return agent_commission_month(read_table(spark, base, "agent_sales"))


def run_territories_without_country(spark: SparkSession, base: str) -> DataFrame:
    _, agents, territories = _tables(spark, base)
    ids = country_ids(read_table(spark, base, "landed_lines"))
    return territories_without_country(territories, agents, ids)


def run_country_load(spark: SparkSession, base: str) -> DataFrame:
    """Parse the country file and replace the country table with it."""
    countries = load_countries(read_table(spark, base, "landed_lines"))
    return write_table(countries, work_path(spark, "country"))


def run_country_sales_totals(spark: SparkSession, base: str) -> DataFrame:
    countries = load_countries(read_table(spark, base, "landed_lines"))
    return country_sales_totals(*_tables(spark, base), countries)
