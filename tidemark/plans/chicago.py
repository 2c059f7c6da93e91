"""Chicago taxi trips: raw export to a star schema, plus reports.

The raw export (``cab_trips``) arrives in two deliveries (``batch_no`` 1 and
2).  Deliveries merge insert-only: a trip id already in the fact never
changes; within a delivery, of rows sharing a trip id the one with the
greatest ``trip_total`` text wins, then the one with the greatest value in the
first table column that differs (NULL lowest).  Dimensions get stable
surrogate keys, an UNKNOWN member for missing names and a masked member
(-1) for privacy-masked places; tracts seen only in trips get stubs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import parse_money, parse_ts12
from tidemark.io import latest_version, read_if_exists, read_table, work_path, write_table
from tidemark.operators.keys import assign_keys, extend_keys
from tidemark.operators.merge import insert_new, latest_per_key
from tidemark.operators.quality import count_rules, duplicate_key_rows, union_reports

MASKED = "** masked for privacy **"
NOT_FOUND = "** not found in census tracts data from 2010 **"
UNKNOWN = "UNKNOWN"
MONEY = ("fare", "tips", "tolls", "extras", "trip_total")


def _trips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cab_trips")


def month_of(ts_text: Column) -> Column:
    return F.trunc(parse_ts12(ts_text).cast("date"), "month")


# ---- staging ------------------------------------------------------------------------

def stage_trips(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined raw rows): timestamps and money that fail go to quarantine."""
    conv = {
        "trip_start_timestamp": parse_ts12(F.col("trip_start_timestamp")),
        "trip_end_timestamp": parse_ts12(F.col("trip_end_timestamp")),
        **{c: parse_money(F.col(c)) for c in MONEY},
    }
    failed = F.lit(False)
    for c, expr in conv.items():
        failed = failed | (F.col(c).isNotNull() & (F.col(c) != "") & expr.isNull())
    flagged = raw.withColumn("_failed", failed)
    typed = flagged.filter(~F.col("_failed")).select(
        "trip_id", "batch_no", conv["trip_start_timestamp"].alias("trip_start_timestamp"),
        conv["trip_end_timestamp"].alias("trip_end_timestamp"),
        F.col("trip_miles").try_cast("decimal(9,2)").alias("trip_miles"),
        *[conv[c].alias(c) for c in MONEY])
    quarantine = flagged.filter("_failed").drop("_failed")
    return typed, quarantine


def chicago_staging_import(spark: SparkSession, base: str) -> DataFrame:
    typed, quarantine = stage_trips(_trips(spark, base))
    write_table(quarantine, work_path(spark, "chicago_quarantine"))
    return typed


# ---- insert-only winners ------------------------------------------------------------------

def delivery_winners(raw: DataFrame, order: tuple[str, ...] = ("trip_total",)) -> DataFrame:
    """One row per (batch_no, trip_id): the greatest by ``order``, then by all other columns in turn."""
    return latest_per_key(raw, ["batch_no", "trip_id"], [*order])


def fact_trips(raw: DataFrame) -> DataFrame:
    """Rows of the insert-only fact: per trip id, the winner of its earliest delivery.

    Equivalent to merging the deliveries in order, computed as one
    aggregate: the greatest (-batch_no, trip_total, other columns) per trip id.
    """
    r = raw.withColumn("_neg_batch", -F.col("batch_no"))
    best = latest_per_key(r, ["trip_id"], ["_neg_batch", "trip_total"])
    return best.drop("_neg_batch")


def merge_deliveries(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Insert-only merge of each delivery in batch order into ``existing``."""
    winners = delivery_winners(raw)
    fact = existing
    for batch in sorted(r[0] for r in raw.select("batch_no").distinct().collect()):
        rows = winners.filter(F.col("batch_no") == batch)
        fact = rows if fact is None else fact.unionByName(insert_new(fact, rows, ["trip_id"]))
    return fact


# ---- dimensions -----------------------------------------------------------------------------

def _name_dimension(raw: DataFrame, col: str, key: str, null_as: str | None,
                    existing: DataFrame | None) -> DataFrame:
    """Distinct values of ``col``, numbered delivery by delivery after those of ``existing``.

    A later delivery only adds keys, whether it comes alone or with all earlier ones.
    """
    value = F.coalesce(F.col(col), F.lit(null_as)) if null_as else F.col(col)
    vals = raw.select("batch_no", value.alias(col)).filter(F.col(col).isNotNull()) \
        .groupBy(col).agg(F.min("batch_no").alias("first_batch"))
    order = ["first_batch", col]
    if existing is None:
        return assign_keys(vals, key, order).select(key, col)
    return extend_keys(existing, vals, key, [col], order)


def taxi_dimension(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return _name_dimension(raw, "taxi_id", "taxi_sid", None, existing)


def company_dimension(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return _name_dimension(raw, "company", "company_sid", UNKNOWN, existing)


def payment_dimension(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return _name_dimension(raw, "payment_type", "payment_type_sid", UNKNOWN, existing)


def chicago_taxi_dim(spark: SparkSession, base: str) -> DataFrame:
    return taxi_dimension(_trips(spark, base))


def chicago_company_dim(spark: SparkSession, base: str) -> DataFrame:
    return company_dimension(_trips(spark, base))


def chicago_payment_dim(spark: SparkSession, base: str) -> DataFrame:
    return payment_dimension(_trips(spark, base))


def community_dimension(areas: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Community areas plus the masked member; loading again adds nothing."""
    rows = areas.select(F.col("area_numbe").cast("bigint").alias("community_area_id"),
                        F.col("community").alias("community_name")).distinct()
    masked = areas.sparkSession.createDataFrame([(-1, MASKED)],
                                                "community_area_id bigint, community_name string")
    new = rows.unionByName(masked)
    if existing is None:
        return new
    return existing.unionByName(insert_new(existing, new, ["community_area_id"]))


def chicago_community_dim(spark: SparkSession, base: str) -> DataFrame:
    areas = read_table(spark, base, "community_areas")
    once = write_table(community_dimension(areas), work_path(spark, "chicago_community_areas"))
    return community_dimension(areas, once)


def tract_dimension(tracts: DataFrame, raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Official tracts, stubs for tracts seen only in trips, and the masked member.

    Trip tracts come from one scan of the trips: both ends exploded into one
    column, then distinct and anti-joined to the official ids.
    """
    official = tracts.select(F.col("geoid10").alias("census_tract_id"), "tractce10", "name10",
                             "namelsad10", "commarea", "notes").distinct()
    seen = raw.select(F.explode(F.array("pickup_census_tract", "dropoff_census_tract")).alias("t")) \
        .filter(F.col("t").isNotNull()).withColumn("census_tract_id", F.col("t").try_cast("bigint")) \
        .filter(F.col("census_tract_id").isNotNull()) \
        .groupBy("census_tract_id").agg(F.min("t").alias("namelsad10"))
    stubs = seen.join(official.select("census_tract_id"), "census_tract_id", "left_anti").select(
        "census_tract_id", F.lit(None).cast("bigint").alias("tractce10"),
        F.lit(None).cast("bigint").alias("name10"), "namelsad10",
        F.lit(None).cast("bigint").alias("commarea"), F.lit(NOT_FOUND).alias("notes"))
    masked = raw.sparkSession.createDataFrame(
        [(-1, None, None, MASKED, None, MASKED)],
        "census_tract_id bigint, tractce10 bigint, name10 bigint, namelsad10 string, "
        "commarea bigint, notes string")
    rows = official.unionByName(stubs).unionByName(masked)
    if existing is None:
        return rows
    return existing.unionByName(insert_new(existing, rows, ["census_tract_id"]))


def chicago_tract_dim(spark: SparkSession, base: str) -> DataFrame:
    return tract_dimension(read_table(spark, base, "census_tracts"), _trips(spark, base))


# ---- fact -----------------------------------------------------------------------------------

FACT_COLUMNS = ["trip_id", "batch_no", "has_taxi", "trip_start_timestamp", "trip_end_timestamp",
                "trip_seconds", "trip_miles", "pickup_census_tract", "dropoff_census_tract",
                "pickup_community_area", "dropoff_community_area", *MONEY]


CENTROIDS = ("pickup_centroid_latitude", "pickup_centroid_longitude",
             "dropoff_centroid_latitude", "dropoff_centroid_longitude")


def conform_fact(rows: DataFrame) -> DataFrame:
    """Typed fact columns from winning raw rows; masked places become -1."""
    def place(c: str) -> Column:
        return F.coalesce(F.col(c).try_cast("bigint"), F.lit(-1)).cast("bigint").alias(c)
    return rows.select(
        "trip_id", F.col("batch_no").cast("int"), F.col("taxi_id").isNotNull().alias("has_taxi"),
        parse_ts12(F.col("trip_start_timestamp")).alias("trip_start_timestamp"),
        parse_ts12(F.col("trip_end_timestamp")).alias("trip_end_timestamp"),
        F.col("trip_seconds").cast("bigint"),
        F.col("trip_miles").try_cast("decimal(9,2)").alias("trip_miles"),
        place("pickup_census_tract"), place("dropoff_census_tract"),
        place("pickup_community_area"), place("dropoff_community_area"),
        *[parse_money(F.col(c)).alias(c) for c in MONEY],
        *[F.col(c).try_cast("decimal(18,9)").alias(c) for c in CENTROIDS],
        "taxi_id", F.coalesce("company", F.lit(UNKNOWN)).alias("company"),
        F.coalesce("payment_type", F.lit(UNKNOWN)).alias("payment_type"))


def resolve_keys(fact: DataFrame, taxis: DataFrame, companies: DataFrame,
                 payments: DataFrame) -> DataFrame:
    """Swap natural keys for surrogate keys with left joins (dimensions are small)."""
    return fact.join(taxis, "taxi_id", "left").join(companies, "company", "left") \
        .join(payments, "payment_type", "left")


def _grow(spark: SparkSession, path: str, build: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Store what ``build`` makes of the newest version under ``path`` as the next version."""
    version, stored = latest_version(spark, path)
    return write_table(build(stored), f"{path}/version={version + 1}")


def load_star(spark: SparkSession, raw: DataFrame, tracts: DataFrame, areas: DataFrame,
              root: str) -> DataFrame:
    """Extend the five dimensions under ``root``, then merge the deliveries into the fact.

    A later call with newer deliveries keeps all keys and trips stored before.
    """
    taxis = _grow(spark, f"{root}/taxis", lambda stored: taxi_dimension(raw, stored))
    companies = _grow(spark, f"{root}/companies", lambda stored: company_dimension(raw, stored))
    payments = _grow(spark, f"{root}/payment_types", lambda stored: payment_dimension(raw, stored))
    _grow(spark, f"{root}/community_areas", lambda stored: community_dimension(areas, stored))
    _grow(spark, f"{root}/census_tracts", lambda stored: tract_dimension(tracts, raw, stored))
    fact_path = f"{root}/taxi_trips"
    winners = delivery_winners(raw)
    batches = sorted(r[0] for r in raw.select("batch_no").distinct().collect())
    for batch in batches:
        rows = conform_fact(winners.filter(F.col("batch_no") == batch))
        fact = read_if_exists(spark, fact_path)
        if fact is not None:
            rows = insert_new(fact, rows, ["trip_id"])
        keyed = resolve_keys(rows, taxis, companies, payments).drop("taxi_id", "company",
                                                                    "payment_type")
        keyed.write.mode("append").parquet(fact_path)
    return spark.read.parquet(fact_path)


def chicago_trip_fact(spark: SparkSession, base: str) -> DataFrame:
    fact = load_star(spark, _trips(spark, base), read_table(spark, base, "census_tracts"),
                     read_table(spark, base, "community_areas"), work_path(spark, "chicago_star"))
    return fact.select(*FACT_COLUMNS)


def load_deliveries(spark: SparkSession, raw: DataFrame, tracts: DataFrame, areas: DataFrame, root: str) -> None:
    """Load the deliveries of ``raw`` one after another into the star under ``root``.

    Each extends the dimensions before its trips join the fact, so a load that
    stops can run again: stored keys and trips stay, and only the rest is added.
    """
    for batch in sorted(r[0] for r in raw.select("batch_no").distinct().collect()):
        load_star(spark, raw.filter(F.col("batch_no") == batch), tracts, areas, root)


def read_star(spark: SparkSession, root: str) -> DataFrame:
    """Trips of the star under ``root`` with the names that its keys stand for.

    A place that no dimension row describes has no name.
    """
    def members(table: str) -> DataFrame:
        return latest_version(spark, f"{root}/{table}")[1]
    trips = spark.read.parquet(f"{root}/taxi_trips")
    for table, key in (("taxis", "taxi_sid"), ("companies", "company_sid"), ("payment_types", "payment_type_sid")):
        trips = trips.join(members(table), key, "left")
    for table, key, name in (("community_areas", "community_area", "community_name"),
                             ("census_tracts", "census_tract", "namelsad10")):
        for end in ("pickup", "dropoff"):
            named = members(table).select(F.col(f"{key}_id").alias(f"{end}_{key}"),
                                          F.col(name).alias(f"{end}_{key.split('_')[1]}"))
            trips = trips.join(named, f"{end}_{key}", "left")
    return trips.select("trip_id", "batch_no", "taxi_id", "company", "payment_type", "pickup_area", "dropoff_area",
                        "pickup_tract", "dropoff_tract", *CENTROIDS)


def chicago_star_load(spark: SparkSession, base: str) -> DataFrame:
    root = work_path(spark, "chicago_star")
    load_deliveries(spark, _trips(spark, base), read_table(spark, base, "census_tracts"),
                    read_table(spark, base, "community_areas"), root)
    return read_star(spark, root)


def chicago_constraint_report(spark: SparkSession, base: str) -> DataFrame:
    raw = _trips(spark, base)
    bad_money = F.lit(False)
    for c in MONEY:
        ok = F.regexp_like(F.col(c), F.lit(r"^\$[+-]?(\d+\.?\d*|\.\d+)$"))
        bad_money = bad_money | (F.col(c).isNotNull() & (F.col(c) != "") & ~ok)
    base_report = count_rules(raw, {
        "null_trip_id": F.col("trip_id").isNull(),
        "null_taxi_id": F.col("taxi_id").isNull(),
        "width_trip_id": F.length("trip_id") > 40,
        "bad_money": bad_money,
    })
    dup = duplicate_key_rows(raw.filter(F.col("trip_id").isNotNull()), ["trip_id"]) \
        .select(F.lit("duplicate_trip_id").alias("rule"), "n_rows")
    official = read_table(spark, base, "census_tracts").select("geoid10").distinct()

    def known(end: str) -> DataFrame:
        return official.select(F.col("geoid10").alias(f"{end}_id"),
                               F.lit(True).alias(f"{end}_known"))
    ends = raw.select(F.col("pickup_census_tract").alias("pu"), F.col("dropoff_census_tract").alias("do"))
    ends = ends.join(known("pu"), F.col("pu").try_cast("bigint") == F.col("pu_id"), "left") \
        .join(known("do"), F.col("do").try_cast("bigint") == F.col("do_id"), "left")
    unknown_row = (F.col("pu").isNotNull() & F.col("pu_known").isNull()) | \
        (F.col("do").isNotNull() & F.col("do_known").isNull())
    unknown = ends.agg(F.count_if(unknown_row).alias("n_rows")) \
        .select(F.lit("unknown_tract").alias("rule"), "n_rows")
    return union_reports(spark, base_report, dup, unknown)


# ---- reports ---------------------------------------------------------------------------------

def chicago_company_month_revenue(spark: SparkSession, base: str) -> DataFrame:
    f = fact_trips(_trips(spark, base))
    return f.groupBy(F.coalesce("company", F.lit(UNKNOWN)).alias("company"),
                     month_of(F.col("trip_start_timestamp")).alias("trip_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(parse_money(F.col("trip_total"))).cast("decimal(19,2)").alias("trip_total"))


def chicago_community_flows(spark: SparkSession, base: str) -> DataFrame:
    f = fact_trips(_trips(spark, base))
    pu = F.coalesce("pickup_community_area", F.lit(-1)).cast("bigint")
    do = F.coalesce("dropoff_community_area", F.lit(-1)).cast("bigint")
    flows = f.groupBy(pu.alias("pickup_community_area"), do.alias("dropoff_community_area")) \
        .agg(F.count(F.lit(1)).alias("trips"))
    names = community_dimension(read_table(spark, base, "community_areas"))
    p = names.select(F.col("community_area_id").alias("pickup_community_area"),
                     F.col("community_name").alias("pickup_name"))
    d = names.select(F.col("community_area_id").alias("dropoff_community_area"),
                     F.col("community_name").alias("dropoff_name"))
    return flows.join(F.broadcast(p), "pickup_community_area", "left") \
        .join(F.broadcast(d), "dropoff_community_area", "left") \
        .select("pickup_community_area", "dropoff_community_area", "pickup_name",
                "dropoff_name", "trips")


def chicago_taxi_activity(spark: SparkSession, base: str) -> DataFrame:
    f = fact_trips(_trips(spark, base)).filter(F.col("taxi_id").isNotNull())
    start = parse_ts12(F.col("trip_start_timestamp"))
    return f.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_miles").cast("decimal(28,4)").alias("trip_miles"),
        F.sum(parse_money(F.col("trip_total"))).cast("decimal(19,2)").alias("trip_total"),
        F.min(start).alias("first_start"), F.max(start).alias("last_start"))


def chicago_distinct_taxis_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct taxis per company and month (HLL sketches, merged map-side)."""
    t = _trips(spark, base).filter(F.col("taxi_id").isNotNull())
    return t.groupBy(F.coalesce("company", F.lit(UNKNOWN)).alias("company"),
                     month_of(F.col("trip_start_timestamp")).alias("trip_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("taxi_id", 14)).alias("taxis"))


def chicago_fare_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    t = _trips(spark, base).withColumn("fare_v", parse_money(F.col("fare"))) \
        .filter(F.col("fare_v").isNotNull())
    q = F.percentile_approx("fare_v", [0.5, 0.95], 10000)
    return t.groupBy(F.coalesce("pickup_community_area", F.lit(-1)).cast("bigint")
                     .alias("pickup_community_area")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q")).select(
        "pickup_community_area", "trips", F.col("q")[0].cast("decimal(9,2)").alias("fare_p50"),
        F.col("q")[1].cast("decimal(9,2)").alias("fare_p95"))


def chicago_masked_share(spark: SparkSession, base: str) -> DataFrame:
    t = _trips(spark, base)
    pu, do = F.col("pickup_census_tract").isNull(), F.col("dropoff_census_tract").isNull()
    return t.groupBy(month_of(F.col("trip_start_timestamp")).alias("trip_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(pu).alias("masked_pickup"),
        F.count_if(do).alias("masked_dropoff"), F.count_if(pu | do).alias("_either")).select(
        "trip_month", "trips", "masked_pickup", "masked_dropoff",
        (F.col("_either") / F.col("trips")).alias("masked_share"))


def chicago_redelivered_changes(spark: SparkSession, base: str) -> DataFrame:
    w = delivery_winners(_trips(spark, base).select("batch_no", "trip_id", "tips", "trip_total"))
    one = w.filter(F.col("batch_no") == 1).select("trip_id", F.col("tips").alias("t1"),
                                                  F.col("trip_total").alias("s1"))
    two = w.filter(F.col("batch_no") == 2).select("trip_id", F.col("tips").alias("t2"),
                                                  F.col("trip_total").alias("s2"))
    j = one.join(two, "trip_id")
    changed = ~F.col("t1").eqNullSafe(F.col("t2")) | ~F.col("s1").eqNullSafe(F.col("s2"))
    return j.filter(changed).select(
        "trip_id", parse_money(F.col("t1")).alias("tips_1"), parse_money(F.col("t2")).alias("tips_2"),
        parse_money(F.col("s1")).alias("trip_total_1"), parse_money(F.col("s2")).alias("trip_total_2"))


def chicago_hourly_demand(spark: SparkSession, base: str) -> DataFrame:
    f = fact_trips(_trips(spark, base)).withColumn(
        "start", parse_ts12(F.col("trip_start_timestamp"))).filter(F.col("start").isNotNull())
    return f.groupBy(F.coalesce("pickup_community_area", F.lit(-1)).cast("bigint")
                     .alias("pickup_community_area"),
                     F.hour("start").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("trip_miles").cast("double")).alias("avg_miles"))
