"""Trip CSV files read from their paths, driven by a text file that lists their URLs.

The list feeds a manifest; its pending files are read from the folder they were
fetched to, in one scan per layout, and every row carries the id of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.landed import TRIP_FILE_PATTERN, trip_file_name, with_trip_file_fields
from tidemark.sources.trip_csv import LAYOUTS, parse_fields, route_layout, with_fields


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """The URLs of a text file, one per line (LF or CRLF), as ``file_url``; blank lines are skipped."""
    url = F.trim(F.regexp_replace("value", "\r$", ""))
    return spark.read.text(path).select(url.alias("file_url")).filter("file_url <> ''").distinct()


def listed_trip_files(urls: DataFrame) -> DataFrame:
    """file_url with type, trip_month, site_url, filename and layout, for the trip files among ``urls``."""
    trips = urls.filter(F.regexp_like(trip_file_name(F.col("file_url")), F.lit(TRIP_FILE_PATTERN)))
    return with_trip_file_fields(trips).withColumnRenamed("file_type", "type") \
        .withColumn("layout", route_layout(F.col("type"), F.col("trip_month")))


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of CSV files after each file's first, as ``line``, with the file's name as ``filename``.

    Spark's CSV reader splits large files and skips the header in the first part
    only.  A separator that no text holds keeps each line whole.  Blank lines are
    not records and are skipped.
    """
    plain = {"header": True, "sep": "\x01", "quote": "", "escape": "\x02", "lineSep": "\n"}
    return spark.read.schema("line string").options(**plain).csv(paths) \
        .select("line", F.col("_metadata.file_name").alias("filename"))


def read_trip_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Parsed lines of the trip files in ``folder`` that ``files`` lists, with ``src_file_id``.

    ``files`` has a row per file: id, filename, file_url and layout.  Only the
    paths of one layout at a time reach the driver.  Files that are not in
    ``folder`` make the read fail.
    """
    scans = None
    for layout in LAYOUTS:
        wanted = files.filter(F.col("layout") == layout.name)
        paths = [f"{folder.rstrip('/')}/{row.filename}" for row in wanted.select("filename").distinct().collect()]
        if not paths:
            continue
        tagged = read_lines(spark, paths).join(
            F.broadcast(wanted.select("filename", "file_url", F.col("id").alias("src_file_id"))), "filename")
        scans = tagged if scans is None else scans.unionByName(tagged)
    if scans is None:
        scans = files.limit(0).select(F.lit("").alias("line"), "filename", "file_url", F.col("id").alias("src_file_id"))
    lines = scans.select("file_url", F.col("src_file_id").alias("line_no"), "line")
    return parse_fields(with_fields(lines, files)).withColumnRenamed("line_no", "src_file_id")
