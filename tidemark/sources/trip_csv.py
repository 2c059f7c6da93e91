"""NYC trip files: seven CSV layouts bound by field position, with rejects.

Trip files arrive as lines (see ``tidemark.sources.landed``).  The file name
``<type>_tripdata_YYYY-MM.csv`` picks the layout; fields bind by ordinal,
headers (line 1) are skipped, surplus fields are ignored and missing
columns are NULL.  Each line is parsed on its own with native expressions,
so the work spreads evenly however skewed the files are.

A line is accepted when it has at least the layout's field count (exactly
that count for the two oldest yellow layouts) and every non-empty field it
reads converts to its type.  Otherwise it is rejected with reason
``field_count`` or ``conversion``; accepted plus rejected lines are all the
data lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cleaning import blank_to_null, parse_double, parse_ts24
from tidemark.sources.landed import TRIP_FILE_PATTERN, with_trip_file_fields

# Target staging columns and their types, in output order.
STAGING_TYPES: dict[str, str] = {
    "vendor_id": "string",
    "hvfhs_license_num": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "decimal(18,3)",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "rate_code_id": "int",
    "store_and_fwd_flag": "string",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "pickup_locationid": "int",
    "dropoff_locationid": "int",
    "payment_type": "string",
    "fare_amount": "decimal(9,2)",
    "extra": "decimal(9,2)",
    "mta_tax": "decimal(9,2)",
    "tip_amount": "decimal(9,2)",
    "tolls_amount": "decimal(9,2)",
    "ehail_fee": "decimal(9,2)",
    "improvement_surcharge": "decimal(9,2)",
    "total_amount": "decimal(9,2)",
    "trip_type": "int",
}

# Columns typed by one generated method.
CONVERTED_AT_ONCE = 6


@dataclass(frozen=True)
class Layout:
    """A CSV layout: target columns in file order, and the field-count rule."""

    name: str
    columns: tuple[str | None, ...]  # None marks a field that is skipped
    exact: bool = False              # field count must equal len(columns)

    @property
    def fields_read(self) -> int:
        return len(self.columns)

    def position(self, column: str) -> int | None:
        """1-based field position of ``column``, or None if the layout lacks it."""
        return self.columns.index(column) + 1 if column in self.columns else None


_TIMES = ("pickup_datetime", "dropoff_datetime")
_PICK = ("pickup_longitude", "pickup_latitude")
_DROP = ("dropoff_longitude", "dropoff_latitude")
_ZONES = ("pickup_locationid", "dropoff_locationid")
_FARES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")

# The seven layouts, with their columns in file order.
YELLOW_V1 = Layout("yellow_v1", ("vendor_id", *_TIMES, "passenger_count", "trip_distance",
                                 *_PICK, "rate_code_id", "store_and_fwd_flag", *_DROP,
                                 "payment_type", *_FARES, "total_amount"), exact=True)
YELLOW_V2 = Layout("yellow_v2", ("vendor_id", *_TIMES, "passenger_count", "trip_distance",
                                 *_PICK, "rate_code_id", "store_and_fwd_flag", *_DROP,
                                 "payment_type", *_FARES, "improvement_surcharge",
                                 "total_amount"), exact=True)
YELLOW_V3 = Layout("yellow_v3", ("vendor_id", *_TIMES, "passenger_count", "trip_distance",
                                 "rate_code_id", "store_and_fwd_flag", *_ZONES,
                                 "payment_type", *_FARES, "improvement_surcharge",
                                 "total_amount"))
GREEN_V1 = Layout("green_v1", ("vendor_id", *_TIMES, "store_and_fwd_flag", "rate_code_id",
                               *_PICK, *_DROP, "passenger_count", "trip_distance", *_FARES,
                               "ehail_fee", "total_amount", "payment_type", "trip_type"))
GREEN_V2 = Layout("green_v2", ("vendor_id", *_TIMES, "store_and_fwd_flag", "rate_code_id",
                               *_PICK, *_DROP, "passenger_count", "trip_distance", *_FARES,
                               "ehail_fee", "improvement_surcharge", "total_amount",
                               "payment_type", "trip_type"))
GREEN_V3 = Layout("green_v3", ("vendor_id", *_TIMES, "store_and_fwd_flag", "rate_code_id",
                               *_ZONES, "passenger_count", "trip_distance", *_FARES,
                               "ehail_fee", "improvement_surcharge", "total_amount",
                               "payment_type", "trip_type"))
FHVHV = Layout("fhvhv", ("hvfhs_license_num", None, *_TIMES, *_ZONES, "store_and_fwd_flag"))

LAYOUTS: tuple[Layout, ...] = (YELLOW_V1, YELLOW_V2, YELLOW_V3, GREEN_V1, GREEN_V2,
                               GREEN_V3, FHVHV)
COORDINATE_LAYOUTS = ("yellow_v1", "yellow_v2", "green_v1", "green_v2")
ZONE_LAYOUTS = ("yellow_v3", "green_v3", "fhvhv")


def route_layout(file_type: Column, trip_month: Column) -> Column:
    """Layout name by provider and half-open month range; NULL for other providers."""
    return (F.when((file_type == "yellow") & (trip_month < F.lit("2015-01-01").cast("date")), "yellow_v1")
            .when((file_type == "yellow") & (trip_month < F.lit("2016-07-01").cast("date")), "yellow_v2")
            .when(file_type == "yellow", "yellow_v3")
            .when((file_type == "green") & (trip_month < F.lit("2015-01-01").cast("date")), "green_v1")
            .when((file_type == "green") & (trip_month < F.lit("2017-01-01").cast("date")), "green_v2")
            .when(file_type == "green", "green_v3")
            .when(file_type == "fhvhv", "fhvhv"))


def _by_layout(layout: Column, value_of) -> Column:
    """CASE over the layouts; ``value_of(Layout)`` gives each branch (or None)."""
    expr = None
    for lay in LAYOUTS:
        v = value_of(lay)
        if v is None:
            continue
        expr = (F.when(layout == lay.name, v) if expr is None
                else expr.when(layout == lay.name, v))
    return expr if expr is not None else F.lit(None)


def fields_read(layout: Column) -> Column:
    return _by_layout(layout, lambda lay: F.lit(lay.fields_read)).cast("int")


def trip_files(lines: DataFrame) -> DataFrame:
    """Distinct trip file URLs with type, month, site, name and layout.

    A one-row generator holds the fields, so that filters on them run per file
    and are not pushed below the distinct to every line.
    """
    files = with_trip_file_fields(lines.select("file_url").distinct())
    files = files.select(F.inline(F.array(F.struct(*files.columns)))).filter("filename is not null")
    return files.withColumn("layout", route_layout(F.col("file_type"), F.col("trip_month")))


def trip_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line 1 is the header) of trip files with a known layout."""
    return with_fields(lines.filter(F.col("line_no") != 1), lines)


def with_fields(lines: DataFrame, urls: DataFrame) -> DataFrame:
    """Lines of trip files without their headers, split into fields; unknown layouts are left out.

    Adds file_type, trip_month, layout and its rules, which are settled once per
    ``file_url`` of ``urls``, ``text`` (line without trailing CR) and ``fields``
    (the comma-split text; trip files have no quoting).
    """
    layout = F.col("layout")
    files = trip_files(urls).filter(layout.isNotNull()).select(
        "file_url", "file_type", "trip_month", "layout", fields_read(layout).alias("fields_read"),
        layout.isin(*[x.name for x in LAYOUTS if x.exact]).alias("exact_count"),
        F.element_at(_positions_map(), layout).alias("pos"))
    trips = lines.join(F.broadcast(files), "file_url")
    text = F.regexp_replace("line", "\r$", "")
    return trips.withColumn("text", text).withColumn("fields", F.split(F.col("text"), ",", -1))


def _positions_map() -> Column:
    """Literal map: layout name to the field position of each staging column (NULL if absent)."""
    entries = []
    for lay in LAYOUTS:
        entries += [F.lit(lay.name),
                    F.array(*[F.lit(lay.position(c)).cast("int") for c in STAGING_TYPES])]
    return F.create_map(*entries)


def _convert(raw: Column, target: str) -> Column:
    value = blank_to_null(raw)
    if target == "string":
        return value
    if target == "timestamp_ntz":
        return parse_ts24(value)
    if target == "double":
        return parse_double(value)
    return value.try_cast(target)


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """All trip data lines, typed, with ``accepted`` and ``reject_reason``."""
    return parse_fields(trip_data_lines(lines))


def parse_fields(data: DataFrame) -> DataFrame:
    """Type the fields of trip data lines and judge each line.

    Keeps file_url, line_no, file_type, trip_month, layout, text, the raw
    text of each read field (``raw_<column>``) and the typed staging columns.
    """
    pos = F.col("pos")
    raw = [F.try_element_at(F.col("fields"), pos[i]).alias(f"raw_{c}") for i, c in enumerate(STAGING_TYPES)]
    data = data.select("file_url", "line_no", "file_type", "trip_month", "layout", "text",
                       F.size("fields").alias("n_fields"), "fields_read", "exact_count", *raw)
    # The typed columns are produced by one-row generators: filters on them (such
    # as ``accepted``) cannot be pushed below a generator, so the optimizer
    # never copies the 24 conversions into a filter of their own.  Each takes a
    # few columns, as the JVM only interprets methods as long as all of them make.
    columns, failed, flags = list(STAGING_TYPES), F.lit(False), []
    for start in range(0, len(columns), CONVERTED_AT_ONCE):
        part = columns[start:start + CONVERTED_AT_ONCE]
        typed = [_convert(F.col(f"raw_{c}"), STAGING_TYPES[c]).alias(c) for c in part]
        flags.append(f"failed_{start}")
        data = data.select(F.inline(F.array(F.struct(*data.columns, *typed, failed.alias(flags[-1])))))
        # Whether one of these columns failed is kept by the next step.
        failed = F.lit(False)
        for c in part:
            failed = failed | F.coalesce((F.col(f"raw_{c}") != "") & F.col(c).isNull(), F.lit(False))
    for flag in flags:
        failed = failed | F.col(flag)
    short = F.when(F.col("exact_count"), F.col("n_fields") != F.col("fields_read")) \
        .otherwise(F.col("n_fields") < F.col("fields_read"))
    reason = F.when(short, "field_count").when(failed, "conversion").alias("reject_reason")
    kept = [c for c in data.columns if c not in flags]
    return data.select(F.inline(F.array(F.struct(*kept, reason)))) \
        .withColumn("accepted", F.col("reject_reason").isNull())


def staging_columns() -> list[str]:
    return ["file_url", "line_no", *STAGING_TYPES]


def accepted_trips(lines: DataFrame) -> DataFrame:
    """Accepted lines with file fields, layout, raw fields and typed columns."""
    return parse_trip_lines(lines).filter("accepted")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows: file_url, line_no, line text without CR and reason."""
    return parse_trip_lines(lines).filter(~F.col("accepted")).select(
        "file_url", "line_no", F.col("text").alias("line"),
        F.col("reject_reason").alias("reason"))
