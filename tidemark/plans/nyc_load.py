"""Incremental NYC trip load: pending files of all layouts into one 29-column fact.

One run loads every pending file of a known provider at once (the parse is
per line, so a run of many files is one distributed job, not a loop):

1. add newly listed files to the manifest, parse the pending files' lines
   once into a staging table, count rejects per file and write the rejected
   lines to the reject table;
2. files over the reject limit load nothing and stay pending;
3. the other files' accepted lines get zones, codes and ids and are written
   to the fact, partitioned by source file id, with dynamic partition
   overwrite, so rewriting a file replaces exactly its rows;
4. only then is the manifest marked (written to a new version), and the
   run and per-file details are appended to the job logs.

A crash between 3 and 4 leaves the files pending; the rerun overwrites
their partitions, so nothing is loaded twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.io import read_if_exists, read_table, work_path, write_table
from tidemark.operators.keys import max_key
from tidemark.plans.audit import run_logged
from tidemark.plans.nyc import (CAB_TYPES, REJECT_LIMIT, file_manifest, new_manifest, refresh_manifest, resolve_codes,
                                stage_trips, trip_ids)
from tidemark.plans.zones import ZoneIndex, backfill_zones
from tidemark.sources.trip_csv import STAGING_TYPES, parse_trip_lines, route_layout
from tidemark.sources.trip_files import listed_trip_files, read_trip_files, read_url_list

FACT_COLUMNS = [
    "id", "src_file_id", "cab_type_id", "vendorid", "hvfhs_license_num_id", "pickup_date",
    "dropoff_date", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "rate_code_id",
    "pickup_longitude", "pickup_latitude", "pickup_location_id", "dropoff_longitude",
    "dropoff_latitude", "dropoff_location_id", "passenger_count", "trip_distance", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
    "total_amount", "payment_type", "trip_type"]


class TripStore:
    """Locations of the manifest, fact and logs of one NYC trip warehouse.

    The manifest is append-only: each run appends a new version of all its
    rows, and readers take the latest version.
    """

    def __init__(self, root: str):
        self.root = root
        self.fact = f"{root}/trips"
        self.manifest = f"{root}/manifest"
        self.rejects = f"{root}/rejects"

    def latest_manifest(self, spark: SparkSession) -> tuple[int, DataFrame | None]:
        log = read_if_exists(spark, self.manifest)
        if log is None:
            return 0, None
        version = max_key(log, "version")
        return version, log.filter(F.col("version") == version).drop("version")

    def append_manifest(self, manifest: DataFrame, version: int) -> DataFrame:
        manifest.withColumn("version", F.lit(version)).write.mode("append").parquet(self.manifest)
        return manifest.sparkSession.read.parquet(self.manifest) \
            .filter(F.col("version") == version).drop("version")


def file_details(files: DataFrame, parsed: DataFrame, limit: int = REJECT_LIMIT) -> DataFrame:
    """Per file, also without data lines: accepted and rejected line counts and the log level."""
    counts = parsed.groupBy("file_url").agg(
        F.count_if("accepted").alias("accepted_lines"),
        F.count_if(~F.col("accepted")).alias("rows_rejected"))
    per_file = files.select("file_url").join(counts, "file_url", "left").na.fill(0)
    level = F.when(F.col("rows_rejected") > limit, "ERROR") \
        .when(F.col("rows_rejected") > 0, "WARN").otherwise("INFO")
    return per_file.select(
        "file_url", level.alias("log_level"),
        F.when(F.col("rows_rejected") > limit, F.lit(0)).otherwise(F.col("accepted_lines"))
        .cast("bigint").alias("rows_loaded"), "rows_rejected")


def write_rejects(parsed: DataFrame, urls: DataFrame, store: TripStore) -> None:
    """Keep every line of these files that the fact leaves out, with the reason.

    A file that loads again replaces its own rejected lines.
    """
    reason = F.coalesce("reject_reason", F.when(~F.col("vendor_ok"), F.lit("vendor_code")))
    resolve_codes(parsed).withColumn("reason", reason).filter("reason is not null") \
        .join(F.broadcast(urls), "file_url") \
        .select("file_url", "line_no", F.col("text").alias("line"), "reason", "src_file_id") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("src_file_id").parquet(store.rejects)


def build_trip_fact(accepted: DataFrame, index: ZoneIndex) -> DataFrame:
    """29-column fact rows for accepted lines (with ``id`` and ``src_file_id`` already attached)."""
    rows = backfill_zones(resolve_codes(accepted).filter("vendor_ok"), index, ["id"])
    return rows.select(
        "id", "src_file_id", "cab_type_id", F.col("vendor_code_id").cast("string").alias("vendorid"),
        "hvfhs_license_num_id", "pickup_date", "dropoff_date", "pickup_datetime",
        "dropoff_datetime", "store_and_fwd_flag",
        "rate_code_id", "pickup_longitude", "pickup_latitude", "pickup_location_id",
        "dropoff_longitude", "dropoff_latitude", "dropoff_location_id", "passenger_count",
        "trip_distance",
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
        "improvement_surcharge", "total_amount",
        F.col("payment_category").alias("payment_type"),
        F.col("trip_type").cast("string").alias("trip_type"))


def load_pending(spark: SparkSession, lines: DataFrame, zones: DataFrame, store: TripStore,
                 now: dt.datetime | None = None, limit: int = REJECT_LIMIT) -> DataFrame:
    """Load every pending file once; returns the per-file detail rows of this run."""
    version, manifest = store.latest_manifest(spark)
    listed = file_manifest(lines)
    if manifest is None:
        version, manifest = 1, store.append_manifest(new_manifest(listed), 1)
    elif not listed.join(manifest, ["type", "trip_month"], "left_anti").isEmpty():
        version, manifest = version + 1, store.append_manifest(refresh_manifest(manifest, listed), version + 1)
    pending = manifest.filter(F.col("loaded_timestamp").isNull() & F.col("type").isin(*CAB_TYPES))
    if pending.isEmpty():
        return spark.createDataFrame([], "file_url string, log_level string, "
                                         "rows_loaded bigint, rows_rejected bigint")
    urls = pending.select(F.concat_ws("/", "site_url", "filename").alias("file_url"),
                          F.col("id").alias("src_file_id"))
    wanted = lines.join(F.broadcast(urls.select("file_url")), "file_url", "left_semi")
    parsed = stage_trips(parse_trip_lines(wanted), work_path(spark, "trip_staging"))
    details = write_table(file_details(urls, parsed, limit), f"{store.root}/_run/{version:06d}")
    ok_files = details.filter(F.col("log_level") != "ERROR").select("file_url")
    write_rejects(parsed, urls, store)
    fact_so_far = read_if_exists(spark, store.fact)
    start_after = max_key(fact_so_far, "id") if fact_so_far is not None else 0
    accepted = trip_ids(parsed, start_after).filter("accepted") \
        .join(F.broadcast(ok_files), "file_url", "left_semi").join(F.broadcast(urls), "file_url")
    fact = build_trip_fact(accepted, ZoneIndex(spark, zones))
    # Rebalance lets adaptive execution split the hot file and merge small
    # ones, so each file partition gets a few well-sized output files.
    fact.hint("rebalance", "src_file_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("src_file_id").parquet(store.fact)
    stamp = F.lit(now or dt.datetime.now()).cast("timestamp_ntz")
    loaded_ids = ok_files.join(urls, "file_url").select("src_file_id").withColumn("_done", F.lit(True))
    marked = manifest.join(F.broadcast(loaded_ids), F.col("id") == F.col("src_file_id"), "left") \
        .withColumn("loaded_timestamp", F.when(F.col("_done"), stamp)
                    .otherwise(F.col("loaded_timestamp"))).select(*manifest.columns)
    store.append_manifest(marked, version + 1)
    return details


def nyc_trip_load(spark: SparkSession, base: str) -> DataFrame:
    """Load all pending files, then run again to show a resumed run adds nothing."""
    lines, zones = read_table(spark, base, "landed_lines"), read_table(spark, base, "taxi_zones")
    store = TripStore(work_path(spark, "nyc_trips"))
    load_pending(spark, lines, zones, store)
    load_pending(spark, lines, zones, store)
    return spark.read.parquet(store.fact).select(*FACT_COLUMNS)


def trip_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """One logged load run of all trip files; returns its per-file detail rows."""
    lines, zones = read_table(spark, base, "landed_lines"), read_table(spark, base, "taxi_zones")
    store = TripStore(work_path(spark, "nyc_trips"))
    details = run_logged(spark, store.root, "TRIPS_LOAD",
                         lambda: load_pending(spark, lines, zones, store))
    return details.select("file_url", "log_level", "rows_loaded", "rows_rejected")


def import_trip_files(spark: SparkSession, url_list: str, folder: str, root: str) -> DataFrame:
    """Import the files of ``url_list`` that are not loaded yet from ``folder`` into the staging table under ``root``.

    New URLs join the manifest; of several URLs for one type and month the first
    stays.  Rows are written per file id, rejected lines to ``rejects`` with their
    reason, and the files are marked after that.  Returns the whole staging table.
    """
    store = TripStore(root)
    version, manifest = store.latest_manifest(spark)
    listed = listed_trip_files(read_url_list(spark, url_list)).select("type", "trip_month", "site_url", "filename")
    manifest = new_manifest(listed) if manifest is None else refresh_manifest(manifest, listed)
    manifest = store.append_manifest(manifest, version + 1)
    pending = manifest.filter("loaded_timestamp is null").select(
        "id", "filename", F.concat_ws("/", "site_url", "filename").alias("file_url"),
        route_layout(F.col("type"), F.col("trip_month")).alias("layout")).filter("layout is not null")
    parsed = stage_trips(read_trip_files(spark, pending, folder), work_path(spark, "trip_staging"), "src_file_id")
    for part, path in ((parsed.filter("accepted").select("src_file_id", "file_url", *STAGING_TYPES), f"{root}/staging"),
                       (parsed.filter("not accepted").select(
                           "src_file_id", "file_url", F.col("text").alias("line"),
                           F.col("reject_reason").alias("reason")), store.rejects)):
        part.hint("rebalance", "src_file_id").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("src_file_id").parquet(path)
    done = F.broadcast(pending.select("id", F.localtimestamp().alias("now")))
    store.append_manifest(manifest.join(done, "id", "left").withColumn(
        "loaded_timestamp", F.coalesce("loaded_timestamp", "now")).select(*manifest.columns), version + 2)
    return spark.read.parquet(f"{root}/staging")
