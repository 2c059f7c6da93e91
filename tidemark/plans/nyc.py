"""NYC taxi jobs: staging parse, rejects, codes, manifest and trip reports.

Every job starts from the delivered lines (``landed_lines``) and the parse
in ``tidemark.sources.trip_csv``; nothing is collected to the driver except
scalars such as the largest key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.cleaning import payment_category, vendor_id
from tidemark.io import read_table, work_path, write_table
from tidemark.operators.keys import assign_keys, max_key
from tidemark.plans.audit import run_logged
from tidemark.sources.trip_csv import (COORDINATE_LAYOUTS, LAYOUTS, STAGING_TYPES, ZONE_LAYOUTS,
                                       accepted_trips, parse_trip_lines, rejected_lines,
                                       staging_columns, trip_data_lines, trip_files)

REJECT_LIMIT = 10_000

# Names behind the codes of the trip fact, by lookup table.
CODE_NAMES = {
    "vendor": {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 3: "Digital Dispatch Systems"},
    "rate_code": {1: "Standard rate", 2: "JFK", 3: "Newark", 4: "Nassau or Westchester", 5: "Negotiated fare",
                  6: "Group ride"},
    "trip_type": {1: "Street-hail", 2: "Dispatch"},
    "license": {1: "Juno", 2: "Uber", 3: "Via", 4: "Lyft"},
}

# Seed lookups of the trip fact.
CAB_TYPES = {"yellow": 1, "green": 2, "fhvhv": 3}
HVFHS_LICENCES = {"HV0002": 1, "HV0003": 2, "HV0004": 3, "HV0005": 4}


def landed_lines(spark: SparkSession, base: str) -> DataFrame:
    """The delivered lines table of a table folder."""
    return read_table(spark, base, "landed_lines")


# ---- staging parse and rejects ----------------------------------------------

def stage_trips(parsed: DataFrame, path: str, line_key: str = "line_no") -> DataFrame:
    """Write parsed trip lines at ``path`` and read them back, so that jobs parse the text once.

    Holds accepted and rejected lines; the line's own text is kept only where it
    may be quarantined.  ``part`` and ``position`` number the rows of each written
    part, from which :func:`trip_ids` makes ids.
    """
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    quarantined = ~F.col("accepted") | (F.col("vendor_id").isNotNull() & vendor_id(F.col("vendor_id")).isNull())
    return write_table(parsed.select(
        "file_url", line_key, "file_type", "trip_month", "layout", "accepted", "reject_reason",
        F.when(quarantined, F.col("text")).alias("text"), *STAGING_TYPES,
        part.alias("part"), position.alias("position")), path)


def staged_trips(spark: SparkSession, base: str) -> DataFrame:
    """All trip lines of a table folder, parsed once into a staging table of this run."""
    return stage_trips(parse_trip_lines(landed_lines(spark, base)), work_path(spark, "trip_staging"))


def trip_ids(staged: DataFrame, start_after: int = 0) -> DataFrame:
    """Add ``id``, unique and greater than ``start_after``, without sorting the rows.

    Each staged part takes the numbers after those of the parts before it; the
    table of parts has a row per written part.
    """
    sizes = staged.groupBy("part").agg((F.max("position") + 1).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return staged.join(F.broadcast(offsets), "part").withColumn(
        "id", F.col("offset") + F.col("position") + F.lit(start_after + 1)).drop("offset")


def trip_csv_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed staging table of all trip files; rejected lines stay in it with their reason."""
    return staged_trips(spark, base).filter("accepted").select(*staging_columns())


def trip_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the reject table: lines that cannot load, with the reason."""
    rejects = rejected_lines(landed_lines(spark, base))
    return write_table(rejects, work_path(spark, "trip_rejects"))


def reject_budget(lines: DataFrame, limit: int = REJECT_LIMIT) -> DataFrame:
    """Per trip file: data lines, rejects and ok / warn / fail against the limit."""
    counts = parse_trip_lines(lines).groupBy("file_url").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(~F.col("accepted")).alias("rejected"))
    listed = trip_files(lines).filter(F.col("layout").isNotNull()).select("file_url")
    per_file = listed.join(counts, "file_url", "left").na.fill(0)
    status = F.when(F.col("rejected") > limit, "fail") \
        .when(F.col("rejected") >= 1, "warn").otherwise("ok")
    return per_file.withColumn("status", status)


def trip_reject_budget(spark: SparkSession, base: str) -> DataFrame:
    """Judge all files and append the verdicts, with their warnings, to the load log."""
    return run_logged(spark, work_path(spark, "trip_reject_budget"), "TRIPS_CHECK",
                      lambda: reject_budget(landed_lines(spark, base)))


# ---- codes -------------------------------------------------------------------

def _map_literal(mapping: dict[str, int]):
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def resolve_codes(accepted: DataFrame) -> DataFrame:
    """Cab type, vendor, licence, dates and unified payment for accepted lines.

    Adds ``vendor_ok``: false when a non-empty vendor text maps to nothing.
    """
    raw_vendor = F.col("vendor_id")
    vid = vendor_id(raw_vendor)
    return accepted.select(
        "*",
        F.element_at(_map_literal(CAB_TYPES), F.col("file_type")).cast("int").alias("cab_type_id"),
        vid.cast("int").alias("vendor_code_id"),
        F.element_at(_map_literal(HVFHS_LICENCES), F.col("hvfhs_license_num"))
        .cast("int").alias("hvfhs_license_num_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        payment_category(F.col("payment_type")).alias("payment_category"),
        (raw_vendor.isNull() | vid.isNotNull()).alias("vendor_ok"),
    )


def trip_fact_codes(spark: SparkSession, base: str) -> DataFrame:
    """Coded fact columns; lines whose vendor code cannot map are dropped."""
    coded = resolve_codes(staged_trips(spark, base).filter("accepted"))
    unmappable = coded.filter(~F.col("vendor_ok")).select(
        "file_url", "line_no", F.col("text").alias("line"), F.lit("vendor_code").alias("reason"))
    write_table(unmappable, work_path(spark, "trip_vendor_rejects"))
    return coded.filter("vendor_ok").select(
        "file_url", "line_no", "cab_type_id", F.col("vendor_code_id").alias("vendor_id"),
        "hvfhs_license_num_id", "pickup_date", "dropoff_date",
        F.col("payment_category").alias("payment_type"))


def write_lookups(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Write the lookup tables (code, name) under ``root`` and return them; writing again replaces equal rows."""
    return {name: write_table(spark.createDataFrame(list(names.items()), "code int, name string"), f"{root}/{name}")
            for name, names in CODE_NAMES.items()}


def coded_trip_mix(coded: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Trips and revenue by cab type and the names behind the codes; codes without a name form a group.

    Codes are summed first, so the lookups join a few rows.
    """
    codes = {"vendor": "vendor_code_id", "rate_code": "rate_code_id", "trip_type": "trip_type",
             "license": "hvfhs_license_num_id"}
    names = {"vendor": "vendor_name", "rate_code": "rate_code", "trip_type": "trip_type", "license": "license_name"}
    mix = coded.filter("vendor_ok").groupBy("file_type", *[F.col(c).alias(f"{n}_id") for n, c in codes.items()]).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))
    for name, table in lookups.items():
        mix = mix.join(table.select(F.col("code").alias(f"{name}_id"), F.col("name").alias(names[name])),
                       f"{name}_id", "left")
    return mix.groupBy(F.col("file_type").alias("cab_type"), *names.values()).agg(
        F.sum("trips").cast("bigint").alias("trips"), F.sum("total_amount").cast("decimal(19,2)").alias("total_amount"))


def nyc_coded_trip_mix(spark: SparkSession, base: str) -> DataFrame:
    """Trip mix of all files, by readable names."""
    return coded_trip_mix(resolve_codes(accepted_trips(landed_lines(spark, base))),
                          write_lookups(spark, work_path(spark, "trip_lookups")))


def vendor_code_map(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw vendor texts of yellow and green lines and their ids."""
    acc = accepted_trips(landed_lines(spark, base)).filter(F.col("file_type").isin("yellow", "green"))
    raw = acc.select(F.coalesce(F.col("raw_vendor_id"), F.lit("")).alias("vendor_raw")).distinct()
    vid = vendor_id(F.when(F.col("vendor_raw") != "", F.col("vendor_raw")))
    return raw.select("vendor_raw", vid.cast("int").alias("vendor_id"),
                      ((F.col("vendor_raw") == "") | vid.isNotNull()).alias("valid"))


def payment_type_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw payment texts of yellow and green lines and their category."""
    acc = accepted_trips(landed_lines(spark, base)).filter(F.col("file_type").isin("yellow", "green"))
    raw = acc.select(F.coalesce(F.col("raw_payment_type"), F.lit("")).alias("payment_raw")) \
        .distinct()
    return raw.select("payment_raw", payment_category(
        F.when(F.col("payment_raw") != "", F.col("payment_raw"))).alias("payment_type"))


# ---- manifest ----------------------------------------------------------------

def file_manifest(lines: DataFrame) -> DataFrame:
    """One row per trip file URL: type, trip_month, site_url, filename."""
    return trip_files(lines).select(F.col("file_type").alias("type"), "trip_month",
                                    "site_url", "filename")


def trip_file_manifest(spark: SparkSession, base: str) -> DataFrame:
    return file_manifest(landed_lines(spark, base))


def _one_per_month(files: DataFrame) -> DataFrame:
    """One file per type and month: the one with the smallest file name, then site."""
    return files.groupBy("type", "trip_month").agg(
        F.min_by(F.struct("site_url", "filename"), F.struct("filename", "site_url")).alias("f")) \
        .select("type", "trip_month", "f.site_url", "f.filename")


def new_manifest(files: DataFrame, loaded_before: dt.date | None = None,
                 loaded_at: dt.datetime | None = None) -> DataFrame:
    """Manifest with ids 1.. in (trip_month, type) order.

    Files with trip_month before ``loaded_before`` carry ``loaded_at``.
    """
    keyed = assign_keys(_one_per_month(files), "id", ["trip_month", "type"])
    loaded = F.lit(None).cast("timestamp_ntz")
    if loaded_before is not None:
        loaded = F.when(F.col("trip_month") < F.lit(loaded_before),
                        F.lit(loaded_at).cast("timestamp_ntz")).otherwise(loaded)
    return keyed.select("id", "type", "trip_month", "site_url", "filename",
                        loaded.alias("loaded_timestamp"))


def refresh_manifest(manifest: DataFrame, found: DataFrame) -> DataFrame:
    """Add found files whose (type, trip_month) is new; known rows stay as they are."""
    unseen = _one_per_month(found).join(manifest.select("type", "trip_month"), ["type", "trip_month"],
                           "left_anti")
    fresh = assign_keys(unseen, "id", ["trip_month", "type"], max_key(manifest, "id"))
    fresh = fresh.select("id", "type", "trip_month", "site_url", "filename",
                         F.lit(None).cast("timestamp_ntz").alias("loaded_timestamp"))
    return manifest.unionByName(fresh)


def trip_manifest_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh a manifest of pre-2017 files with all listed files; write it anew."""
    found = file_manifest(landed_lines(spark, base))
    existing = new_manifest(found.filter(F.col("trip_month") < F.lit(dt.date(2017, 1, 1))),
                            dt.date(2016, 1, 1), dt.datetime(2020, 1, 1))
    existing = write_table(existing, work_path(spark, "trip_manifest"))
    refreshed = refresh_manifest(existing, found)
    return write_table(refreshed, work_path(spark, "trip_manifest"))


SKIP_TIMESTAMP = dt.datetime(1, 1, 1)


def skip_files(manifest: DataFrame, before: dt.date) -> DataFrame:
    """Mark unloaded files of months before ``before`` with the dummy timestamp."""
    skip = F.col("loaded_timestamp").isNull() & (F.col("trip_month") < F.lit(before))
    return manifest.withColumn("loaded_timestamp", F.when(
        skip, F.lit(SKIP_TIMESTAMP).cast("timestamp_ntz")).otherwise(F.col("loaded_timestamp")))


def pending_files(manifest: DataFrame) -> DataFrame:
    """Unloaded files of known providers, numbered in (trip_month, type) order.

    The manifest holds one row per file, so the numbering window is small.
    """
    pending = manifest.filter(F.col("loaded_timestamp").isNull()
                              & F.col("type").isin(*CAB_TYPES))
    order = Window.orderBy("trip_month", "type")
    return pending.select(F.row_number().over(order).cast("int").alias("load_order"),
                          "type", "trip_month", "filename")


def trip_pending_files(spark: SparkSession, base: str) -> DataFrame:
    files = file_manifest(landed_lines(spark, base)).withColumn(
        "loaded_timestamp", F.lit(None).cast("timestamp_ntz"))
    return pending_files(skip_files(files, dt.date(2015, 1, 1)))


def trip_layout_routing(spark: SparkSession, base: str) -> DataFrame:
    """Layout and fields read for every trip file."""
    files = trip_files(landed_lines(spark, base))
    count = None
    for lay in LAYOUTS:
        count = (F.when(F.col("layout") == lay.name, lay.fields_read) if count is None
                 else count.when(F.col("layout") == lay.name, lay.fields_read))
    return files.select("filename", "layout", count.cast("int").alias("fields_read"))


# ---- ids and points ------------------------------------------------------------

def trip_surrogate_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids for two load runs; run 2 continues after run 1 and leaves it unchanged."""
    accepted = staged_trips(spark, base).filter("accepted")
    first = F.col("trip_month") < F.lit(dt.date(2017, 1, 1))
    run1 = write_table(trip_ids(accepted.filter(first)).select("file_url", "line_no", F.lit(1).alias("run"), "id"),
                       work_path(spark, "trip_ids"))
    run2 = trip_ids(accepted.filter(~first), max_key(run1, "id"))
    return run1.unionByName(run2.select("file_url", "line_no", F.lit(2).alias("run"), "id"))


def with_points(df: DataFrame) -> DataFrame:
    """Pickup and dropoff points, only when both coordinates are present."""
    def both(x: str, y: str):
        ok = F.col(x).isNotNull() & F.col(y).isNotNull()
        return F.when(ok, F.col(x)), F.when(ok, F.col(y))
    px, py = both("pickup_longitude", "pickup_latitude")
    dx, dy = both("dropoff_longitude", "dropoff_latitude")
    return df.withColumns({"pickup_x": px, "pickup_y": py, "dropoff_x": dx, "dropoff_y": dy})


def trip_points(spark: SparkSession, base: str) -> DataFrame:
    acc = accepted_trips(landed_lines(spark, base)).filter(F.col("layout").isin(*COORDINATE_LAYOUTS))
    return with_points(acc).select("file_url", "line_no", "pickup_x", "pickup_y",
                                   "dropoff_x", "dropoff_y")


# ---- reports ---------------------------------------------------------------------

def nyc_monthly_trips_by_type(spark: SparkSession, base: str) -> DataFrame:
    acc = accepted_trips(landed_lines(spark, base))
    return acc.groupBy(F.col("file_type").alias("type"), "trip_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(19,2)").alias("total_amount"))


def nyc_payment_mix(spark: SparkSession, base: str) -> DataFrame:
    acc = accepted_trips(landed_lines(spark, base)).filter(F.col("file_type").isin("yellow", "green"))
    return acc.groupBy(F.col("file_type").alias("type"),
                       F.year("trip_month").cast("int").alias("year"),
                       payment_category(F.col("payment_type")).alias("payment_type")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_amount").cast("decimal(19,2)").alias("tip_amount"))


def nyc_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Data lines delivered more than once in the same file (partial aggregation first)."""
    data = trip_data_lines(landed_lines(spark, base)).filter(F.col("text") != "")
    return data.groupBy("file_url", F.col("text").alias("line")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no")) \
        .filter(F.col("copies") >= 2)


def nyc_late_trips(spark: SparkSession, base: str) -> DataFrame:
    acc = accepted_trips(landed_lines(spark, base)).filter(F.col("pickup_datetime").isNotNull())
    start = F.col("trip_month").cast("timestamp_ntz")
    nxt = F.add_months(F.col("trip_month"), 1).cast("timestamp_ntz")
    late = F.col("pickup_datetime") < start
    early = F.col("pickup_datetime") >= nxt
    agg = acc.groupBy("file_url").agg(
        F.count_if(late).alias("late_trips"), F.count_if(early).alias("early_trips"),
        F.min(F.when(late, F.col("pickup_datetime"))).alias("earliest_pickup"))
    return agg.filter((F.col("late_trips") > 0) | (F.col("early_trips") > 0))


def nyc_trip_anomalies(spark: SparkSession, base: str) -> DataFrame:
    acc = accepted_trips(landed_lines(spark, base))

    def zero(x: str, y: str):
        return (F.col(x) == 0) & (F.col(y) == 0)
    zero_point = zero("pickup_longitude", "pickup_latitude") | \
        zero("dropoff_longitude", "dropoff_latitude")
    unknown_zone = F.col("pickup_locationid").isin(264, 265) | \
        F.col("dropoff_locationid").isin(264, 265)
    return acc.groupBy("file_url").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("fare_amount") < 0).alias("negative_fare"),
        F.count_if(F.col("dropoff_datetime") <= F.col("pickup_datetime")).alias("bad_duration"),
        F.count_if(zero_point).alias("zero_point"),
        F.count_if(unknown_zone).alias("unknown_zone"),
        F.count_if(~F.col("rate_code_id").between(1, 6)).alias("bad_rate_code"))


def nyc_trip_distance_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and p90 of trip distance per file type and month.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), merged map-side, so hot groups are not gathered.
    """
    acc = accepted_trips(landed_lines(spark, base)).filter(F.col("trip_distance").isNotNull())
    q = F.percentile_approx("trip_distance", [0.5, 0.9], 1000)
    return acc.groupBy(F.col("file_type").alias("type"), "trip_month").agg(q.alias("q")) \
        .select("type", "trip_month", F.col("q")[0].cast("decimal(18,3)").alias("median"),
                F.col("q")[1].cast("decimal(18,3)").alias("p90"))


def _zone_line_trips(acc: DataFrame) -> DataFrame:
    return acc.filter(F.col("layout").isin(*ZONE_LAYOUTS))


def nyc_zone_flows(spark: SparkSession, base: str) -> DataFrame:
    """Origin-destination counts for files that carry zone ids."""
    acc = _zone_line_trips(accepted_trips(landed_lines(spark, base))).filter(
        F.col("pickup_locationid").isNotNull() & F.col("dropoff_locationid").isNotNull())
    flows = acc.groupBy(F.col("pickup_locationid").alias("pickup_location_id"),
                        F.col("dropoff_locationid").alias("dropoff_location_id")) \
        .agg(F.count(F.lit(1)).alias("trips"))
    zones = read_table(spark, base, "taxi_zones").select("location_id", "borough")
    pu = zones.select(F.col("location_id").alias("pickup_location_id"),
                      F.col("borough").alias("pickup_borough"))
    do = zones.select(F.col("location_id").alias("dropoff_location_id"),
                      F.col("borough").alias("dropoff_borough"))
    return flows.join(F.broadcast(pu), "pickup_location_id", "left") \
        .join(F.broadcast(do), "dropoff_location_id", "left") \
        .select("pickup_location_id", "dropoff_location_id", "pickup_borough",
                "dropoff_borough", "trips")


def nyc_borough_revenue(spark: SparkSession, base: str) -> DataFrame:
    acc = accepted_trips(landed_lines(spark, base)).filter(
        F.col("layout").isin("yellow_v3", "green_v3") & F.col("pickup_locationid").isNotNull())
    per_zone = acc.groupBy("pickup_locationid",
                           F.trunc("pickup_datetime", "month").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))
    zones = read_table(spark, base, "taxi_zones").select(
        F.col("location_id").alias("pickup_locationid"), "borough")
    return per_zone.join(F.broadcast(zones), "pickup_locationid").groupBy(
        "borough", "pickup_month").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("total_amount").cast("decimal(19,2)").alias("total_amount"))
