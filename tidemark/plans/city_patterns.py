"""Where New York's taxi pickups crowd together, and which rides could have been shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import epoch_seconds
from tidemark.io import read_table, work_path, write_table
from tidemark.operators.sessions import sessions
from tidemark.plans.nyc import landed_lines, stage_trips, trip_ids, with_points
from tidemark.plans.zones import ZoneIndex, backfill_zones
from tidemark.sources.trip_csv import COORDINATE_LAYOUTS, accepted_trips, parse_trip_lines

# The city's frame in hundredths of a degree: first square and number of squares.
WEST, COLUMNS = -7_430, 70
SOUTH, ROWS = 4_040, 60


def _square(degrees: str) -> Column:
    """Hundredths of a degree, rounded down from the decimal number as written."""
    return F.floor(F.col(degrees).try_cast("decimal(30,20)") * 100).cast("int")


def hot_spots(points: DataFrame) -> DataFrame:
    """Getis-Ord score of every square and day with pickups.

    ``points`` has pickup_datetime, pickup_x and pickup_y.  Squares measure 0.01
    degrees; a cell's neighbourhood reaches one step in each direction and one
    day back and ahead.  Only counts per cell are shuffled, and their number is
    bounded by the city's frame and the days.
    """
    cells = points.select(F.to_date("pickup_datetime").alias("pickup_date"), _square("pickup_x").alias("x"),
                          _square("pickup_y").alias("y")) \
        .filter(F.col("pickup_date").isNotNull() & F.col("x").between(WEST, WEST + COLUMNS - 1)
                & F.col("y").between(SOUTH, SOUTH + ROWS - 1)) \
        .groupBy("pickup_date", "x", "y").agg(F.count(F.lit(1)).alias("trips"))
    cells = write_table(cells, work_path(points.sparkSession, "hot_spot_cells"))

    cube = cells.agg(F.min("pickup_date").alias("first"), F.max("pickup_date").alias("last"),
                     F.sum("trips").alias("total"),
                     F.sum(F.col("trips").cast("double") * F.col("trips")).alias("squares")) \
        .withColumn("n", (F.date_diff("last", "first") + 1) * COLUMNS * ROWS) \
        .withColumn("mean", F.col("total") / F.col("n")) \
        .withColumn("deviation", F.sqrt(F.col("squares") / F.col("n") - F.col("mean") * F.col("mean"))).first()
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = cells.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps)) \
        .withColumn("dt", F.explode(steps)) \
        .groupBy(F.date_add("pickup_date", F.col("dt")).alias("pickup_date"), (F.col("x") + F.col("dx")).alias("x"),
                 (F.col("y") + F.col("dy")).alias("y")).agg(F.sum("trips").alias("near"))

    def reach(at: Column, low: object, high: object) -> Column:
        """Steps in one direction that stay within the cube."""
        return F.lit(1) + (at > F.lit(low)).cast("int") + (at < F.lit(high)).cast("int")
    size = reach(F.col("x"), WEST, WEST + COLUMNS - 1) * reach(F.col("y"), SOUTH, SOUTH + ROWS - 1) \
        * reach(F.col("pickup_date"), cube["first"], cube["last"])
    n, mean, deviation = (F.lit(cube[c]) for c in ("n", "mean", "deviation"))
    spread = deviation * F.sqrt(F.col("size") * (n - F.col("size")) / (n - 1))
    degrees = [(F.col(c) / F.lit(100)).cast("decimal(5,2)").alias(name) for c, name in (("x", "cell_lon"), ("y", "cell_lat"))]
    return cells.join(around, ["pickup_date", "x", "y"]).withColumn("size", size).select(
        "pickup_date", *degrees, "trips",
        F.when(deviation > 0, (F.col("near") - mean * F.col("size")) / spread).alias("z_score"))


def nyc_hot_spots(spark: SparkSession, base: str) -> DataFrame:
    trips = accepted_trips(landed_lines(spark, base)).filter(F.col("layout").isin(*COORDINATE_LAYOUTS))
    return hot_spots(with_points(trips))


def shared_rides(trips: DataFrame, apart: int = 300) -> DataFrame:
    """Rides between two zones that sharing could save, with pickups at most ``apart`` seconds apart.

    ``trips`` has pickup_location_id, dropoff_location_id and pickup_datetime.
    In a run of trips that follow each other closely, pairing neighbours in order
    leaves at most one trip alone, so a run of k trips saves k / 2 rides, rounded down.
    """
    ends = ["pickup_location_id", "dropoff_location_id"]
    at = epoch_seconds(F.col("pickup_datetime"))
    starts = trips.filter("pickup_location_id is not null and dropoff_location_id is not null "
                          "and pickup_datetime is not null") \
        .select(*ends, at.alias("start"), at.alias("end"), F.lit(1).alias("trips"))
    return sessions(starts, ends, apart, ["trips"]).groupBy(*ends).agg(
        F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("saved_rides"))


def nyc_ride_sharing(spark: SparkSession, base: str) -> DataFrame:
    """Shared rides over all trips with zones; a line that its file repeats is one trip."""
    lines = landed_lines(spark, base).groupBy("file_url", F.regexp_replace("line", r"\r$", "").alias("line")) \
        .agg(F.max("line_no").alias("line_no"))
    staged = trip_ids(stage_trips(parse_trip_lines(lines), work_path(spark, "ride_sharing_trips")))
    zones = ZoneIndex(spark, read_table(spark, base, "taxi_zones"))
    return shared_rides(backfill_zones(staged.filter("accepted"), zones, ["id"]))
