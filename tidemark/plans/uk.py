"""UK GP prescribing: link discovery, manifest, dimensions, fact load and reports.

Inputs: fetched catalogue pages (``rx_pages``), monthly chemical files
(``rx_chemicals``), practice address files (``rx_addresses``) and
prescribing rows (``rx_prescribing``).  Text is trimmed, empty text is NULL.

The chemical of a prescription is found by a prefix fallback: the code
equal to the first 9 characters of the BNF code among codes longer than 4,
else the 4-character code equal to its first 4 characters, else the no-data
member.  It is computed on the distinct BNF codes (a small table) with two
equi-joins, then joined back to the rows, never as a prefix (LIKE) join.
"""

from __future__ import annotations

import datetime as dt
import zlib
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.cleaning import (clean_text, month_start_from_yyyymm,
                                         outward_postcode, percent_decode_keep_plus)
from tidemark.io import latest_version, materialize, read_if_exists, read_table, work_path, write_table
from tidemark.operators.keys import assign_keys, max_key
from tidemark.operators.merge import delete_where, insert_new, latest_per_key, upsert
from tidemark.operators.quality import count_rules, duplicate_key_rows, gate, union_reports
from tidemark.operators.quantiles import lower_median
from tidemark.plans.audit import run_logged

NO_DATA = "*NO_DATA*"
NO_DATA_NAME = "*** DATA MISSING IN LOOKUP TBL ***"
DEAD_HOST = "datagov.ic."
KINDS = ("CHEM SUBS", "ADDR BNFT", "PDPI BNFT")

_ANCHOR = r"(?is)<a\s[^>]*>"
_DOWNLOAD = r"(?is)\sdata-ga-event\s*=\s*(['\"])download\1"
_HREF = r"(?is)\shref\s*=\s*(['\"])(.*?)\1"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ---- links and manifest --------------------------------------------------------

def extract_links(pages: DataFrame) -> DataFrame:
    """Download anchors to CSV files: page_id, anchor position, href as written."""
    anchors = pages.select("page_id", F.posexplode(
        F.regexp_extract_all("html", F.lit(_ANCHOR), 0)).alias("pos", "tag"))
    dl = anchors.filter(F.regexp_like(F.col("tag"), F.lit(_DOWNLOAD)))
    href = F.regexp_extract(F.col("tag"), _HREF, 2)
    has_href = F.regexp_like(F.col("tag"), F.lit(_HREF))
    return dl.filter(has_href).select("page_id", "pos", href.alias("href")) \
        .filter(F.lower(F.substring("href", -3, 3)) == "csv")


def uk_link_discovery(spark: SparkSession, base: str) -> DataFrame:
    return extract_links(_t(spark, base, "rx_pages")).orderBy("page_id", "pos") \
        .select("page_id", "href")


def links_to_manifest(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(manifest rows, rejected links) from distinct download links."""
    hrefs = links.select("href").distinct()
    period = F.regexp_extract("href", r"[tT](\d{6})", 1)
    desc = F.regexp_extract("href", r"[tT]\d{6}(.*)\.[cC][sS][vV]$", 1)
    rows = hrefs.select(
        "href", F.when(period != "", period.cast("int")).alias("period"),
        percent_decode_keep_plus(desc).alias("description"),
        F.regexp_extract("href", r"^(http.*/)[^/]*$", 1).alias("site_url"),
        F.substring_index("href", "/", -1).alias("file_name"))
    good = rows.filter(F.col("period").isNotNull())
    rejected = rows.filter(F.col("period").isNull()).select(
        "href", F.lit("no period").alias("reason"))
    one = latest_per_key(good.select("file_name", "site_url", "description", "period"),
                         ["file_name"], ["site_url"])
    return one.select("description", "period", "site_url", "file_name"), rejected


def uk_file_manifest(spark: SparkSession, base: str) -> DataFrame:
    manifest, rejected = links_to_manifest(extract_links(_t(spark, base, "rx_pages")))
    write_table(rejected, work_path(spark, "uk_rejected_links"))
    return manifest


def refresh_uk_manifest(manifest: DataFrame, found: DataFrame) -> DataFrame:
    """Add files with a new file_name, keep known rows, then drop the dead host."""
    fresh = found.join(manifest.select("file_name"), "file_name", "left_anti") \
        .withColumn("loaded_timestamp", F.lit(None).cast("timestamp_ntz"))
    merged = manifest.unionByName(fresh.select(*manifest.columns))
    return delete_where(merged, F.col("site_url").contains(DEAD_HOST))


def uk_manifest_refresh(spark: SparkSession, base: str) -> DataFrame:
    found, _ = links_to_manifest(extract_links(_t(spark, base, "rx_pages")))
    existing = found.filter(F.col("period") < 201801).withColumn(
        "loaded_timestamp", F.lit(dt.datetime(2019, 1, 1)).cast("timestamp_ntz"))
    existing = write_table(existing, work_path(spark, "uk_manifest"))
    return write_table(refresh_uk_manifest(existing, found), work_path(spark, "uk_manifest"))


def file_kind(description):
    k = None
    for kind in KINDS:
        k = (F.when(description.contains(kind), kind) if k is None
             else k.when(description.contains(kind), kind))
    return k


def uk_pending_periods(spark: SparkSession, base: str) -> DataFrame:
    found, _ = links_to_manifest(extract_links(_t(spark, base, "rx_pages")))
    manifest = delete_where(found.withColumn("loaded_timestamp", F.lit(None).cast("timestamp_ntz")),
                            F.col("site_url").contains(DEAD_HOST))
    skip = F.col("loaded_timestamp").isNull() & (F.col("period") < 201810)
    manifest = manifest.withColumn("loaded_timestamp", F.when(
        skip, F.lit(dt.datetime(1, 1, 1)).cast("timestamp_ntz")).otherwise(F.col("loaded_timestamp")))
    pending = manifest.filter(F.col("loaded_timestamp").isNull()) \
        .withColumn("kind", file_kind(F.col("description"))).filter(F.col("kind").isNotNull())
    order = Window.partitionBy("kind").orderBy("period", "file_name")
    return pending.select("kind", "period", "file_name",
                          F.row_number().over(order).cast("int").alias("load_order"))


# ---- chemicals ----------------------------------------------------------------------

def clean_chemicals(chem: DataFrame) -> DataFrame:
    return chem.select("period", F.trim("chem_sub").alias("chem_sub"),
                       F.trim("chemical_name").alias("chemical_name"))


def chemical_codes(chem: DataFrame, min_name_length: int = 1) -> DataFrame:
    """Distinct usable chemical codes: names of min..40 characters after trimming."""
    c = clean_chemicals(chem)
    n = F.length("chemical_name")
    return c.filter(F.col("chemical_name").isNotNull() & (n >= min_name_length) & (n <= 40)) \
        .select("chem_sub").distinct()


def prefix_lookup(bnf_codes: DataFrame, codes: DataFrame) -> DataFrame:
    """bnf_code -> chem_sub, match_length for distinct trimmed BNF codes."""
    long_codes = codes.filter(F.length("chem_sub") > 4).select(F.col("chem_sub").alias("c9"))
    short_codes = codes.filter(F.length("chem_sub") == 4).select(F.col("chem_sub").alias("c4"))
    b = bnf_codes.select("bnf_code").distinct().withColumns({
        "p9": F.substring("bnf_code", 1, 9), "p4": F.substring("bnf_code", 1, 4)})
    j = b.join(long_codes, F.col("p9") == F.col("c9"), "left") \
        .join(short_codes, F.col("p4") == F.col("c4"), "left")
    return j.select("bnf_code",
                    F.coalesce("c9", "c4", F.lit(NO_DATA)).alias("chem_sub"),
                    F.when(F.col("c9").isNotNull(), 9).when(F.col("c4").isNotNull(), 4)
                    .otherwise(0).cast("int").alias("match_length"))


def uk_chemical_lookup(spark: SparkSession, base: str) -> DataFrame:
    rx = _t(spark, base, "rx_prescribing").select(F.trim("bnf_code").alias("bnf_code"))
    return prefix_lookup(rx, chemical_codes(_t(spark, base, "rx_chemicals"), 0))


def clean_prescribing(rx: DataFrame) -> DataFrame:
    """Trimmed text fields (empty is NULL); numbers as delivered."""
    return rx.select(*[clean_text(F.col(c)).alias(c) for c in
                       ("sha", "pct", "practice", "bnf_code", "bnf_name")],
                     "items", "nic", "act_cost", "quantity", "period")


def with_chemical(rx: DataFrame, chem: DataFrame) -> DataFrame:
    """Attach chem_sub by the prefix fallback over the codes of chemical files."""
    return with_chemical_code(rx, chemical_codes(chem, 1))


def with_chemical_code(rx: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach chem_sub by the prefix fallback, through the distinct-code lookup."""
    lookup = prefix_lookup(rx.select("bnf_code").filter(F.col("bnf_code").isNotNull()), codes)
    return rx.join(lookup.select("bnf_code", "chem_sub"), "bnf_code", "left") \
        .withColumn("chem_sub", F.coalesce("chem_sub", F.lit(NO_DATA)))


def chemical_month_spend(rx: DataFrame, chem: DataFrame) -> DataFrame:
    j = with_chemical(clean_prescribing(rx), chem)
    return j.groupBy("chem_sub", "period").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.sum("act_cost").cast("decimal(20,2)").alias("act_cost"))


def uk_chemical_month_spend(spark: SparkSession, base: str) -> DataFrame:
    return chemical_month_spend(_t(spark, base, "rx_prescribing"), _t(spark, base, "rx_chemicals"))


def uk_top_chemicals(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    spend = chemical_month_spend(_t(spark, base, "rx_prescribing"), _t(spark, base, "rx_chemicals"))
    order = Window.partitionBy("period").orderBy(F.col("act_cost").desc_nulls_last(), "chem_sub")
    ranked = spend.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("period", "rank", "chem_sub", "act_cost")


def chemical_dimension(chem: DataFrame, existing: DataFrame | None = None,
                       min_name_length: int = 0) -> tuple[DataFrame, DataFrame]:
    """(dimension, rejected rows): latest accepted name per code, plus the no-data member.

    Each name is stored with its period, ``name_period``, so periods may load in
    any order and in any number of loads: the latest period wins, and within a
    period the greatest name.  Codes of ``existing`` keep their keys.
    """
    c = clean_chemicals(chem)
    size = F.length("chemical_name")
    bad = F.col("chemical_name").isNull() | (size > 40) | (size < min_name_length)
    rejected = c.filter(bad).withColumn("reason", F.when(F.col("chemical_name").isNull(), "null name")
                                        .when(size > 40, "name too long").otherwise("name too short"))
    named = c.filter(~bad).select("chem_sub", F.col("period").alias("name_period"), "chemical_name")
    if existing is not None:
        named = named.unionByName(existing.filter("name_period is not null").select(named.columns))
    latest = latest_per_key(named, ["chem_sub"], ["name_period", "chemical_name"])
    first_seen = c.filter(~bad).groupBy("chem_sub").agg(F.min("period").alias("first_period"))
    if existing is None:
        existing = chem.sparkSession.createDataFrame(
            [(1, NO_DATA, NO_DATA_NAME, None)],
            "sk_chem_sub bigint, chem_sub string, chemical_name string, name_period int")
    source = latest.join(first_seen, "chem_sub").filter(F.col("chem_sub") != NO_DATA)
    dim = upsert(existing, source, "sk_chem_sub", ["chem_sub"], ["chemical_name", "name_period"],
                 order_by=["first_period", "chem_sub"])
    return dim, rejected


def load_chemicals(spark: SparkSession, chem: DataFrame, root: str, min_name_length: int = 0) -> DataFrame:
    """Merge the periods that are new, in any order, into the chemical dimension stored under ``root``.

    Rejected rows stay in ``chemical_rejects`` there.  A period is marked in
    ``chemical_periods`` after its merge, so loading it again changes nothing.
    """
    marks = f"{root}/chemical_periods"
    loaded = read_if_exists(spark, marks)
    if loaded is not None:
        chem = chem.join(loaded.select("period"), "period", "left_anti")
    version, stored = latest_version(spark, f"{root}/chemicals")
    if stored is not None and chem.isEmpty():
        return stored
    dim, rejected = chemical_dimension(chem, stored, min_name_length)
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("period").parquet(f"{root}/chemical_rejects")
    dim = write_table(dim, f"{root}/chemicals/version={version + 1}")
    chem.select("period").distinct().withColumn("loaded_timestamp", F.localtimestamp()) \
        .write.mode("append").parquet(marks)
    return dim


def uk_chemical_upsert(spark: SparkSession, base: str) -> DataFrame:
    return load_chemicals(spark, _t(spark, base, "rx_chemicals"), work_path(spark, "uk_chemicals")) \
        .select("sk_chem_sub", "chem_sub", "chemical_name")


def uk_chemical_renames(spark: SparkSession, base: str) -> DataFrame:
    c = clean_chemicals(_t(spark, base, "rx_chemicals")).filter(F.col("chemical_name").isNotNull())
    per_period = c.groupBy("chem_sub", "period").agg(F.max("chemical_name").alias("name"))
    prev = F.lag("name").over(Window.partitionBy("chem_sub").orderBy("period"))
    return per_period.withColumn("old_name", prev).filter(
        F.col("old_name").isNotNull() & (F.col("old_name") != F.col("name"))).select(
        "chem_sub", "period", "old_name", F.col("name").alias("new_name"))


# ---- addresses --------------------------------------------------------------------------

ADDRESS_TEXT = ("practice", "practice_name", "address_part1", "address_part2",
                "address_part3", "address_part4", "postcode_full")


def address_rows(addr: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, rejected rows) of the address files, trimmed, without N/A postcodes."""
    t = addr.select("period", *[clean_text(F.col(c)).alias(c) for c in ADDRESS_TEXT])
    t = t.filter(~F.col("postcode_full").eqNullSafe("N/A"))
    t = t.withColumn("postcode", outward_postcode(F.col("postcode_full")))
    return t.filter(F.col("postcode").isNotNull()), t.filter(F.col("postcode").isNull()) \
        .withColumn("reason", F.lit("postcode without blank"))


def address_snapshot(addr: DataFrame) -> DataFrame:
    """One row per (period, practice); the greatest postcode_full wins when repeated."""
    rows, _ = address_rows(addr)
    return latest_per_key(rows, ["period", "practice"], ["postcode_full"])


def snapshot_with_keys(snapshot: DataFrame, existing: DataFrame | None = None,
                       last_key: int = 0) -> DataFrame:
    """The stored address table with the periods of ``snapshot`` replaced.

    (period, practice) pairs already keyed keep their key, other rows get new
    ones after ``last_key``, and practices that a reloaded period no longer lists go.
    """
    key = "sk_practice_address"
    cols = ["period", "practice", "practice_name", "address_part1", "address_part2",
            "address_part3", "address_part4", "postcode_full", "postcode"]
    if existing is None:
        return assign_keys(snapshot.select(*cols), key, cols[:2]).select(key, *cols)
    others = existing.join(snapshot.select("period").distinct(), "period", "left_anti")
    known = snapshot.join(existing.select(key, *cols[:2]), cols[:2])
    fresh = assign_keys(insert_new(existing, snapshot, cols[:2]), key, cols[:2],
                        max(last_key, max_key(existing, key)))
    return others.select(key, *cols).unionByName(known.select(key, *cols)).unionByName(fresh.select(key, *cols))


def uk_address_snapshot(spark: SparkSession, base: str) -> DataFrame:
    addr = _t(spark, base, "rx_addresses")
    _, rejected = address_rows(addr)
    write_table(rejected, work_path(spark, "uk_address_rejects"))
    path = work_path(spark, "uk_practice_address")
    keyed = snapshot_with_keys(address_snapshot(addr))
    return write_table(keyed, path, partition_by=["period"]).select(*keyed.columns)


def uk_address_changes(spark: SparkSession, base: str) -> DataFrame:
    snap = address_snapshot(_t(spark, base, "rx_addresses")).select(
        "practice", "period", F.upper("postcode_full").alias("pc"))
    w = Window.partitionBy("practice").orderBy("period")
    return snap.select("practice", "period", F.lag("period").over(w).alias("previous_period"),
                       F.lag("pc").over(w).alias("old_postcode"), F.col("pc").alias("new_postcode")) \
        .filter(F.col("previous_period").isNotNull() & (F.col("old_postcode") != F.col("new_postcode")))


# ---- prescribing fact and reports ---------------------------------------------------------

def snapshot_pairs(addr: DataFrame) -> DataFrame:
    return address_snapshot(addr).select("practice", "period")


def split_by_address(rx: DataFrame, addr: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, dropped) prescribing rows by whether (practice, period) has an address."""
    pairs = snapshot_pairs(addr)
    return rx.join(pairs, ["practice", "period"], "left_semi"), \
        rx.join(pairs, ["practice", "period"], "left_anti")


def uk_practice_month_spend(spark: SparkSession, base: str) -> DataFrame:
    rx = _t(spark, base, "rx_prescribing").withColumn("practice", F.trim("practice"))
    return rx.groupBy("practice", "period").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("items").cast("bigint").alias("items"),
        F.sum("nic").cast("decimal(20,2)").alias("nic"),
        F.sum("act_cost").cast("decimal(20,2)").alias("act_cost"))


def uk_postcode_area_spend(spark: SparkSession, base: str) -> DataFrame:
    snap = address_snapshot(_t(spark, base, "rx_addresses")).select("practice", "period", "postcode")
    rx = _t(spark, base, "rx_prescribing").select(F.trim("practice").alias("practice"),
                                                  "period", "act_cost")
    per_practice = rx.groupBy("practice", "period").agg(F.sum("act_cost").alias("c"))
    j = per_practice.join(snap, ["practice", "period"])
    return j.groupBy("postcode", "period").agg(
        F.count(F.lit(1)).alias("practices"), F.sum("c").cast("decimal(20,2)").alias("act_cost"))


def uk_unmatched_prescriptions(spark: SparkSession, base: str) -> DataFrame:
    rx = _t(spark, base, "rx_prescribing").withColumn("practice", F.trim("practice"))
    _, dropped = split_by_address(rx, _t(spark, base, "rx_addresses"))
    return dropped.groupBy("period").agg(
        F.count(F.lit(1)).alias("dropped_rows"),
        F.sum("act_cost").cast("decimal(20,2)").alias("dropped_act_cost"))


def uk_distinct_practices_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct practices per chemical and period with an HLL sketch.

    Sketches are built map-side and merged, so memory per group is fixed
    whatever the number of practices.
    """
    rx = _t(spark, base, "rx_prescribing").select(
        F.substring(F.trim("bnf_code"), 1, 9).alias("chemical"), "period",
        F.trim("practice").alias("practice"))
    return rx.groupBy("chemical", "period").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("practice", 14)).alias("practices"))


def prescribing_rules(rx: DataFrame, addr: DataFrame) -> DataFrame:
    t = clean_prescribing(rx)
    rules = {f"not_null_{c}": F.col(c).isNull() for c in ("sha", "pct", "practice", "bnf_code")}
    for c, n in (("sha", 3), ("pct", 3), ("practice", 6), ("bnf_code", 15), ("bnf_name", 60)):
        rules[f"width_{c}"] = F.length(c) > n
    base_report = count_rules(t, rules)
    missing = t.join(snapshot_pairs(addr), ["practice", "period"], "left_anti") \
        .agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit("fk_practice_address").alias("rule"), "n_rows")
    return union_reports(rx.sparkSession, base_report, missing)


def uk_constraint_report(spark: SparkSession, base: str) -> DataFrame:
    return prescribing_rules(_t(spark, base, "rx_prescribing"), _t(spark, base, "rx_addresses"))


FACT_COLUMNS = ["sha", "pct", "practice", "bnf_code", "bnf_name", "items", "nic", "act_cost",
                "quantity", "period", "period_first_day_as_date", "chem_sub"]


def build_prescriptions(rx: DataFrame, addr_keyed: DataFrame, chemicals: DataFrame) -> DataFrame:
    """Fact rows with month date and the keys of practice address and chemical."""
    t = clean_prescribing(rx)
    keyed = t.join(addr_keyed.select("practice", "period", "sk_practice_address"),
                   ["practice", "period"])
    return with_chemical_code(keyed, chemicals.select("chem_sub")) \
        .join(chemicals.select("chem_sub", "sk_chem_sub"), "chem_sub") \
        .withColumn("period_first_day_as_date", month_start_from_yyyymm(F.col("period")))


def table_name(path: str) -> str:
    """Catalog name of the bucketed table stored at ``path``."""
    return f"tidemark_{zlib.crc32(path.encode()):08x}"


def _key_report(addresses: DataFrame) -> DataFrame:
    keys = {"unique_practice_period": ["period", "practice"], "unique_address_key": ["sk_practice_address"]}
    return union_reports(addresses.sparkSession, *[
        duplicate_key_rows(addresses, columns).select(F.lit(rule).alias("rule"), "n_rows")
        for rule, columns in keys.items()])


def load_prescriptions(spark: SparkSession, rx: DataFrame, addr: DataFrame, chem: DataFrame,
                       root: str, buckets: int = 16) -> DataFrame:
    """Load the periods of ``rx`` into the fact under ``root`` and mark them loaded.

    The chemical dimension takes in the periods of ``chem`` that are new, and rows
    keep the chemical they matched.  The stored address table is extended, so rows of earlier loads keep their
    addresses; repeated keys in it stop the load before the fact changes.  Both
    tables are bucketed on the address key and join without a shuffle.  The fact
    is partitioned by period, and a rerun replaces exactly the periods it loads,
    also those of which no row is left.
    ``buckets`` suits the largest period and must stay the same for one ``root``.
    """
    addresses = f"{root}/practice_address"
    version, stored = latest_version(spark, addresses)
    last_key = max_key(spark.read.parquet(addresses), "sk_practice_address") if version else 0
    keyed = materialize(snapshot_with_keys(address_snapshot(addr), stored, last_key))
    gate(_key_report(keyed))
    path = f"{addresses}/version={version + 1}"
    (keyed.write.mode("overwrite").bucketBy(buckets, "sk_practice_address")
     .sortBy("sk_practice_address").option("path", path).saveAsTable(table_name(path)))
    fact = build_prescriptions(rx, keyed, load_chemicals(spark, chem, root, 1))
    fact = fact.select(*[c for c in fact.columns if c != "period"], "period")
    path = f"{root}/prescriptions"
    name = table_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fact.schema)
        spark.sql(f"create table {name} ({columns}) using parquet "
                  "options (partitionOverwriteMode 'dynamic') partitioned by (period) "
                  f"clustered by (sk_practice_address) into {buckets} buckets location '{path}'")
        if read_if_exists(spark, path) is not None:
            spark.catalog.recoverPartitions(name)
    # One task per period and bucket, so write tasks grow with the periods and the bucket count.
    bucket = F.pmod(F.hash("sk_practice_address"), F.lit(buckets))
    fact = fact.repartition("period", bucket)
    fact.write.insertInto(name, overwrite=True)
    left = keyed.select("practice", "period").join(rx.select(F.trim("practice").alias("practice"), "period"),
                                                   ["practice", "period"], "left_semi").select("period")
    for row in rx.select("period").distinct().join(left, "period", "left_anti").collect():
        _clear_period(spark, name, row.period)
    # Periods are marked only after their rows are written.
    rx.select("period").distinct().withColumn(
        "loaded_timestamp", F.localtimestamp()).write.mode("append").parquet(f"{root}/loaded_periods")
    return spark.table(name)


def _clear_period(spark: SparkSession, table: str, period: int) -> None:
    """Empty one period of a fact; an overwrite that names no partition leaves periods without rows alone."""
    nulls = ", ".join(f"cast(null as {f.dataType.simpleString()})" for f in spark.table(table).schema
                      if f.name != "period")
    spark.sql(f"insert overwrite table {table} partition (period = {int(period)}) select {nulls} where false")


def read_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    """The fact under ``root`` with each row's address and chemical name, read through its keys."""
    _, chemicals = latest_version(spark, f"{root}/chemicals")
    version, _ = latest_version(spark, f"{root}/practice_address")
    addresses = spark.table(table_name(f"{root}/practice_address/version={version}"))
    return spark.table(table_name(f"{root}/prescriptions")).drop("practice", "chem_sub") \
        .join(addresses.select("sk_practice_address", "practice", "postcode_full"), "sk_practice_address") \
        .join(chemicals.select("sk_chem_sub", "chem_sub", "chemical_name"), "sk_chem_sub")


def uk_star_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the periods up to 2017, then the later ones, into one star schema and read it back."""
    root = work_path(spark, "uk_star")
    for part in ("period < 201801", "period >= 201801"):
        load_prescriptions(spark, *(_t(spark, base, name).filter(part) for name in (
            "rx_prescribing", "rx_addresses", "rx_chemicals")), root)
    return read_prescriptions(spark, root).select(
        "period", "practice", "postcode_full", "bnf_code", "chem_sub", "chemical_name", "items", "act_cost")


def broken_rows() -> Column:
    """True for trimmed prescribing rows that the fact's declared constraints forbid."""
    widths = {"sha": 3, "pct": 3, "practice": 6, "bnf_code": 15, "bnf_name": 60}
    rules = [F.length(name) > width for name, width in widths.items()]
    rules += [F.col(name).isNull() for name in widths if name != "bnf_name"]
    return F.coalesce(reduce(or_, (F.coalesce(rule, F.lit(False)) for rule in rules)), F.lit(False))


def gated_load(spark: SparkSession, rx: DataFrame, root: str, delivery: int) -> DataFrame:
    """Replace the periods of a delivery in the fact under ``root``, but refuse each period with a broken row whole.

    All rows are checked before any is written.  Written periods are marked in
    ``loaded_periods`` after their rows.  Returns, and keeps in ``violations``, the
    number of broken rows per period of this delivery.
    """
    rows = clean_prescribing(rx)
    report = write_table(rows.groupBy("period").agg(F.count_if(broken_rows()).alias("violations")),
                         f"{root}/violations/delivery={delivery}")
    passed = report.filter("violations = 0").select("period")
    (rows.join(F.broadcast(passed), "period", "left_semi").withColumn("delivery", F.lit(delivery))
     .hint("rebalance", "period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(f"{root}/prescriptions"))
    passed.select("period", F.lit(delivery).alias("delivery"), F.localtimestamp().alias("loaded_timestamp")) \
        .write.mode("append").parquet(f"{root}/loaded_periods")
    return report


def excess_cost(rx: DataFrame) -> DataFrame:
    """What each practice spent per period above the median price that practices paid for the same products."""
    product = ["period", "bnf_code"]
    bought = rx.filter("act_cost is not null and quantity > 0") \
        .groupBy("period", F.trim("practice").alias("practice"), F.trim("bnf_code").alias("bnf_code")) \
        .agg(F.sum("act_cost").cast("decimal(20,2)").alias("cost"), F.sum("quantity").alias("quantity"))
    units = F.col("quantity").cast("decimal(16,0)")
    bought = bought.withColumn("price", F.round(F.col("cost") / units, 6).cast("decimal(20,6)"))
    median = lower_median(bought, product, "price").select(*product, "median")
    excess = F.greatest(F.col("cost") - units * F.col("median"), F.lit(0).cast("decimal(28,6)"))
    return bought.join(median, product).groupBy("period", "practice").agg(
        F.sum("cost").cast("decimal(20,2)").alias("act_cost"),
        F.sum(excess.cast("decimal(28,6)")).cast("decimal(28,6)").alias("excess_cost"))


def uk_excess_cost(spark: SparkSession, base: str) -> DataFrame:
    return excess_cost(_t(spark, base, "rx_prescribing"))


def price_index(rx: DataFrame) -> DataFrame:
    """How prices and volumes moved the cost of prescribing, as chained Fisher indices (first period: 100).

    Each period is compared with the one before it over the products bought in
    both at a positive cost, so products that come or go move neither index.
    """
    bought = rx.filter("act_cost is not null and quantity > 0") \
        .groupBy("period", F.trim("bnf_code").alias("bnf_code")) \
        .agg(F.sum("act_cost").cast("double").alias("cost"), F.sum("quantity").alias("quantity"))
    bought = write_table(bought, work_path(rx.sparkSession, "uk_price_index"))
    in_order = Window.orderBy("period")
    periods = bought.select("period").distinct().withColumn("next_period", F.lead("period").over(in_order))
    before = bought.join(F.broadcast(periods), "period").select(
        F.col("next_period").alias("period"), "bnf_code", F.col("cost").alias("old_cost"),
        F.col("quantity").alias("old_quantity"))
    growth = F.col("quantity") / F.col("old_quantity")
    sums = bought.join(before, ["period", "bnf_code"]).filter("cost > 0 and old_cost > 0").groupBy("period").agg(
        F.count(F.lit(1)).alias("products"), F.sum("cost").alias("new"), F.sum("old_cost").alias("old"),
        F.sum(F.col("cost") / growth).alias("old_basket_now"), F.sum(F.col("old_cost") * growth).alias("new_basket_then"))
    price = F.sqrt(F.col("old_basket_now") / F.col("old") * (F.col("new") / F.col("new_basket_then")))
    factors = periods.select("period").join(sums, "period", "left") \
        .withColumn("price", F.coalesce(price, F.lit(1.0))) \
        .withColumn("volume", F.coalesce(F.col("new") / F.col("old") / F.col("price"), F.lit(1.0)))

    def chained(factor: str) -> Column:
        return F.aggregate(F.collect_list(factor).over(in_order), F.lit(100.0), lambda index, f: index * f)
    return factors.select("period", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                          chained("price").alias("price_index"), chained("volume").alias("volume_index"))


def uk_price_index(spark: SparkSession, base: str) -> DataFrame:
    return price_index(_t(spark, base, "rx_prescribing"))


def period_audit(rx: DataFrame, addr: DataFrame) -> DataFrame:
    t = rx.withColumn("practice", F.trim("practice"))
    pairs = snapshot_pairs(addr).withColumn("_has", F.lit(True))
    j = t.join(pairs, ["practice", "period"], "left")
    return j.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("_has").isNull()).alias("rows_dropped")).select(
        "period", "rows_read", (F.col("rows_read") - F.col("rows_dropped")).alias("rows_loaded"),
        "rows_dropped")


def uk_prescription_load(spark: SparkSession, base: str) -> DataFrame:
    rx, addr, chem = (_t(spark, base, n) for n in ("rx_prescribing", "rx_addresses", "rx_chemicals"))
    root = work_path(spark, "uk_load")
    fact = load_prescriptions(spark, rx, addr, chem, root)
    write_table(period_audit(rx, addr), f"{root}/job_details")
    return fact.select(*FACT_COLUMNS)


def uk_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Run the load and return its per-period detail rows (also appended to the log)."""
    rx, addr, chem = (_t(spark, base, n) for n in ("rx_prescribing", "rx_addresses", "rx_chemicals"))
    root = work_path(spark, "uk_load")

    def job():
        load_prescriptions(spark, rx, addr, chem, root)
        return period_audit(rx, addr)
    return run_logged(spark, root, "PRESCRIPTIONS_LOAD", job)


def practice_churn(addresses: DataFrame) -> DataFrame:
    """Practices that appear in or vanish from the address files between consecutive periods.

    Returns period, practice, previous_period and change ("appeared" or
    "vanished"); the first period has nothing to compare with.
    """
    listed = addresses.select("period", F.trim("practice").alias("practice")).distinct()
    periods = addresses.select("period").distinct() \
        .withColumn("next_period", F.lead("period").over(Window.orderBy("period")))
    listed = listed.filter("practice <> ''").join(F.broadcast(periods), "period")
    before = listed.filter("next_period is not null").select(
        F.col("next_period").alias("period"), "practice", F.lit(True).alias("was"))
    now = listed.select("period", "practice", F.lit(True).alias("is"))
    previous = periods.select(F.col("period").alias("previous_period"), F.col("next_period").alias("period"))
    return now.join(before, ["period", "practice"], "full") \
        .filter(F.col("was").isNull() | F.col("is").isNull()) \
        .join(F.broadcast(previous), "period") \
        .select("period", "practice", "previous_period",
                F.when(F.col("is"), "appeared").otherwise("vanished").alias("change"))


def uk_practice_churn(spark: SparkSession, base: str) -> DataFrame:
    return practice_churn(read_table(spark, base, "rx_addresses"))
