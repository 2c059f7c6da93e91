"""Files delivered as one row per line (``landed_lines``: file_url, line_no, line).

A file's bytes are its lines in ``line_no`` order joined by LF, so a file
never has to pass through one task: each line is parsed on its own, and the
file name alone decides how.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cleaning import blank_to_null

COUNTRY_FILE = "file:///uploads/reference/country.csv"

# Columns of the country file, in file order.
COUNTRY_COLUMNS = ["country_id", "country_name", "anthem_name", "capital_city",
                   "continent_name", "country_long_name", "nationality_name",
                   "usa_comparison"]

TRIP_FILE_PATTERN = r"^([A-Za-z0-9]+)_tripdata_(\d{4})-(\d{2})\.csv$"


def file_lines(lines: DataFrame, file_url: str) -> DataFrame:
    """Lines of one delivered file."""
    return lines.filter(F.col("file_url") == file_url)


def parse_quoted_csv(line: Column, n_fields: int, quote: str = "'",
                     sep: str = ",") -> Column:
    """Parse one CSV line into a struct of ``f1..fn`` strings.

    Fields may be quoted; inside quotes the separator is data and a doubled
    quote stands for one.  Empty fields, quoted or not, are NULL.
    """
    schema = T.StructType([T.StructField(f"f{i}", T.StringType())
                           for i in range(1, n_fields + 1)])
    return F.from_csv(line, schema.simpleString(),
                      {"sep": sep, "quote": quote, "escape": quote,
                       "mode": "PERMISSIVE", "nullValue": "", "emptyValue": ""})


def load_countries(lines: DataFrame, file_url: str = COUNTRY_FILE) -> DataFrame:
    """Typed country table from the delivered country file.

    No header; single-quote quoting with doubled quotes; unquoted ``NA`` and
    ``none`` stay text.  Accepts LF or CRLF line ends.
    """
    rows = file_lines(lines, file_url).select(
        F.regexp_replace("line", "\r$", "").alias("line"))
    parsed = rows.select(parse_quoted_csv(F.col("line"), len(COUNTRY_COLUMNS)).alias("r"))
    cols = [blank_to_null(F.col(f"r.f{i + 1}")).alias(name)
            for i, name in enumerate(COUNTRY_COLUMNS)]
    out = parsed.select(*cols)
    return out.withColumn("country_id", F.col("country_id").try_cast("bigint"))


def country_ids(lines: DataFrame, file_url: str = COUNTRY_FILE) -> DataFrame:
    """Distinct country ids: the first field of each line of the country file."""
    return load_countries(lines, file_url).select("country_id") \
        .filter(F.col("country_id").isNotNull()).distinct()


def trip_file_name(url: Column) -> Column:
    """Text after the last slash of a URL."""
    return F.substring_index(url, "/", -1)


def with_trip_file_fields(df: DataFrame, url_col: str = "file_url") -> DataFrame:
    """Add file_type, trip_month, site_url and filename derived from a trip file URL.

    Rows whose file name is not ``<type>_tripdata_YYYY-MM.csv`` get NULLs.
    """
    name = trip_file_name(F.col(url_col))
    is_trip = F.regexp_like(name, F.lit(TRIP_FILE_PATTERN))
    year = F.regexp_extract(name, TRIP_FILE_PATTERN, 2).try_cast("int")
    month = F.regexp_extract(name, TRIP_FILE_PATTERN, 3).try_cast("int")
    return df.withColumns({
        "file_type": F.when(is_trip, F.substring_index(name, "_", 1)),
        "trip_month": F.when(is_trip, F.try_make_timestamp_ntz(
            year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")),
        "site_url": F.when(is_trip, F.regexp_extract(F.col(url_col), r"^(.*)/[^/]*$", 1)),
        "filename": F.when(is_trip, name),
    })
