"""NYC zone jobs: zone table, edges, boxes, grid, tiles, clipped areas and
zone assignment of trip points.

The zone table is small and fixed in size, so the derived spatial tables
(edges, tiles) are written once and read back: Spark then knows their real
size and broadcasts them only when they fit the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import vendor_id, wall_seconds
from tidemark.io import read_table, work_path, write_table
from tidemark.operators import geo
from tidemark.operators.quantiles import lower_median
from tidemark.operators.shapes import shape_pieces
from tidemark.plans.nyc import REJECT_LIMIT, landed_lines, staged_trips, trip_ids, with_points
from tidemark.sources.trip_csv import COORDINATE_LAYOUTS, ZONE_LAYOUTS, accepted_trips

KEY = "location_id"


def _zones(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "taxi_zones")


def build_zone_table(zones: DataFrame) -> DataFrame:
    """Zones whose shape parses, with their part, hole and vertex counts."""
    stats = geo.zone_shape_stats(zones)
    return zones.select(KEY, "borough", "zone_name", "service_zone").join(stats, KEY)


def zone_table_build(spark: SparkSession, base: str) -> DataFrame:
    return write_table(build_zone_table(_zones(spark, base)), work_path(spark, "taxi_zones"))


def zone_edges(spark: SparkSession, base: str) -> DataFrame:
    return geo.zone_edges(_zones(spark, base))


def zone_envelopes(spark: SparkSession, base: str) -> DataFrame:
    return geo.envelopes(geo.clean_rings(_zones(spark, base)))


def zone_grid(spark: SparkSession, base: str) -> DataFrame:
    boxes = geo.envelopes(geo.clean_rings(_zones(spark, base)))
    return geo.grid_cells(boxes).select(KEY, "segment_id", "cell_min_x", "cell_min_y",
                                        "cell_max_x", "cell_max_y")


def _edges_and_boxes(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges and boxes of the valid zones, each written once.

    Parsing WKT is the expensive step and both tables feed several joins,
    so they are materialised instead of being re-derived by every use.
    """
    spark = zones.sparkSession
    rings = write_table(geo.clean_rings(zones), work_path(spark, "zone_rings"))
    edges = write_table(geo.edges_from_rings(rings), work_path(spark, "zone_edges"))
    return edges, write_table(geo.envelopes(rings), work_path(spark, "zone_boxes"))


def zone_tiles(spark: SparkSession, base: str) -> DataFrame:
    edges, boxes = _edges_and_boxes(_zones(spark, base))
    return geo.covering_tiles(edges, boxes)


def zone_tile_clip(spark: SparkSession, base: str) -> DataFrame:
    edges, boxes = _edges_and_boxes(_zones(spark, base))
    return geo.clipped_cell_areas(edges, boxes)


def zone_shape_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Each zone's shape cut along its grid, written as a spatial index."""
    rings = write_table(geo.clean_rings(_zones(spark, base)), work_path(spark, "zone_rings"))
    return write_table(shape_pieces(rings, geo.envelopes(rings)), work_path(spark, "zone_pieces"))


class ZoneIndex:
    """Materialised lookup tables for point-in-zone tests of one zone table.

    Building the index costs a few fixed-size jobs, so build it once per job and
    pass it on.
    """

    def __init__(self, spark: SparkSession, zones: DataFrame):
        edges, boxes = _edges_and_boxes(zones)
        self.size = geo.coarse_cell_size(boxes)
        self.coarse = write_table(geo.coarse_index(boxes, self.size),
                                  work_path(spark, "zone_coarse"))
        self.tiles = write_table(geo.containment_tiles(edges, boxes),
                                 work_path(spark, "zone_tiles"))

    def contains(self, points: DataFrame, px: str, py: str) -> DataFrame:
        return geo.points_in_zones(points, px, py, self.coarse, self.size, self.tiles)


def _coordinate_points(spark: SparkSession, base: str) -> DataFrame:
    acc = accepted_trips(landed_lines(spark, base)).filter(F.col("layout").isin(*COORDINATE_LAYOUTS))
    return with_points(acc)


def point_in_zone(spark: SparkSession, base: str) -> DataFrame:
    """Every zone containing each trip's pickup point (several when zones overlap)."""
    index = ZoneIndex(spark, _zones(spark, base))
    pts = _coordinate_points(spark, base).select("file_url", "line_no", "pickup_x", "pickup_y")
    return index.contains(pts, "pickup_x", "pickup_y").select(
        "file_url", "line_no", F.col(KEY).cast("int"))


def end_zones(trips: DataFrame, keys: list[str], index: ZoneIndex) -> DataFrame:
    """``keys`` plus the lowest zone of each trip's pickup (``pu``) and dropoff (``do``) point.

    Both ends are matched together; trips without a match at either end give no row.
    """
    ends = F.array(*[F.struct(F.lit(end).alias("end"), F.col(f"{end}_x").alias("x"), F.col(f"{end}_y").alias("y"))
                     for end in ("pickup", "dropoff")])
    points = with_points(trips).select(*keys, F.explode(ends).alias("p")).select(*keys, "p.*")
    return index.contains(points, "x", "y").groupBy(*keys).agg(
        *[F.min(F.when(F.col("end") == end, F.col(KEY))).cast("int").alias(name)
          for end, name in (("pickup", "pu"), ("dropoff", "do"))])


def backfill_zones(accepted: DataFrame, index: ZoneIndex, keys: list[str] | None = None,
                   paired: bool = True) -> DataFrame:
    """Accepted lines with pickup_location_id and dropoff_location_id.

    Zone layouts keep their ids.  Coordinate layouts get the lowest zone
    containing each end; with ``paired`` both ids are NULL unless both
    ends found a zone.  ``keys`` identify a line.
    """
    keys = keys or ["file_url", "line_no"]
    given = F.col("layout").isin(*ZONE_LAYOUTS)
    usable = F.col("pu").isNotNull() & F.col("do").isNotNull() if paired else F.lit(True)
    found = end_zones(accepted.filter(~given), keys, index)
    return accepted.join(found, keys, "left").withColumns({
        "pickup_location_id": F.when(given, F.col("pickup_locationid")).when(usable, F.col("pu")),
        "dropoff_location_id": F.when(given, F.col("dropoff_locationid")).when(usable, F.col("do"))}).drop("pu", "do")


def trips_with_zones(spark: SparkSession, base: str, paired: bool = True) -> DataFrame:
    """All accepted trips with back-filled zones, parsed once."""
    staged = trip_ids(staged_trips(spark, base)).filter("accepted")
    return backfill_zones(staged, ZoneIndex(spark, _zones(spark, base)), ["id"], paired)


def trip_zone_backfill(spark: SparkSession, base: str) -> DataFrame:
    return trips_with_zones(spark, base).select("file_url", "line_no", "pickup_location_id", "dropoff_location_id")


def nyc_daily_zone_pickups(spark: SparkSession, base: str) -> DataFrame:
    """Trips per pickup day and pickup zone across all layouts (each end on its own)."""
    return trips_with_zones(spark, base, paired=False) \
        .filter("pickup_datetime is not null and pickup_location_id is not null") \
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"), F.col("pickup_location_id").alias("location_id")) \
        .agg(F.count(F.lit(1)).alias("trips"))


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Trips and exact lower median of the travel time per zone pair and pickup hour."""
    moved = trips.filter("pickup_location_id is not null and dropoff_location_id is not null "
                         "and dropoff_datetime > pickup_datetime")
    keys = ["pickup_location_id", "dropoff_location_id", "hour_of_day"]
    seconds = wall_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return lower_median(moved.select(*keys[:2], F.hour("pickup_datetime").alias(keys[2]), seconds.alias("seconds")),
                        keys, "seconds").select(*keys, F.col("n").alias("trips"), F.col("median").alias("median_seconds"))


def nyc_zone_travel_times(spark: SparkSession, base: str) -> DataFrame:
    """How long trips between two zones typically take, by hour of day."""
    return zone_travel_times(trips_with_zones(spark, base))


def fact_quality(trips: DataFrame, limit: int = REJECT_LIMIT) -> DataFrame:
    """Per loaded file, fact rows and those without a pickup or dropoff zone.

    ``trips`` are staged lines, rejected ones included, with the zone of each end on its own.
    """
    fact = F.col("accepted") & (F.col("vendor_id").isNull() | vendor_id(F.col("vendor_id")).isNotNull())
    no_zone = F.col("pickup_location_id").isNull() | F.col("dropoff_location_id").isNull()
    return trips.groupBy("file_url", F.col("layout").isin(*COORDINATE_LAYOUTS).alias("has_coordinates")).agg(
        F.count_if(fact).alias("fact_rows"), F.count_if(fact & no_zone).alias("null_zone_rows"),
        F.count_if(~F.col("accepted")).alias("rejected")) \
        .filter((F.col("rejected") <= limit) & (F.col("fact_rows") > 0)).drop("rejected")


def nyc_trip_fact_quality(spark: SparkSession, base: str) -> DataFrame:
    """Which coordinate files lose zones in the back-fill."""
    staged = trip_ids(staged_trips(spark, base))
    return fact_quality(backfill_zones(staged, ZoneIndex(spark, _zones(spark, base)), ["id"], paired=False))
