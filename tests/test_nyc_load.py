import tempfile

from pyspark.sql import functions as F

from tidemark.plans.nyc_load import TripStore, load_pending

Y = "https://t.example/trip-data/yellow_tripdata_2014-07.csv"
G = "https://t.example/trip-data/green_tripdata_2017-01.csv"
# Made-up trip lines and zones for the test.
YL = "CMT,2014-07-11 04:06:48,2014-07-11 04:39:28,6,2.60,{x},{y},1,N,{x},{y},CRD,17.00,0.00,0.50,2.72,0.00,20.22\r"
LINES = [(Y, 1, "header\r"), (Y, 2, YL.format(x=1.5, y=1.5)), (Y, 3, YL.format(x=9.0, y=9.0)),
         (Y, 4, "XYZ" + YL.format(x=1.5, y=1.5)[3:]),
         (G, 1, "header\r"),
         (G, 2, "2,2017-01-03 16:56:23,2017-01-03 17:11:58,,5,110,132,0,0.449,7.37,1.00,0.50,1.54,0.00,,0.30,10.71,1,1\r"),
         (G, 3, "bad line\r")]
ZONES = [(1, "A", "Zone A", "Yellow Zone", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))")]


def test_load_marks_files_and_resumes(spark):
    lines = spark.createDataFrame(LINES, "file_url string, line_no bigint, line string")
    zones = spark.createDataFrame(ZONES, "location_id int, borough string, zone_name string, "
                                  "service_zone string, polygon_wkt string")
    store = TripStore(tempfile.mkdtemp(prefix="trips-", dir="/tmp"))
    details = {r.file_url: r for r in load_pending(spark, lines, zones, store, limit=0).collect()}
    assert details[Y].log_level == "INFO" and details[Y].rows_loaded == 3
    assert details[G].log_level == "ERROR" and details[G].rows_loaded == 0
    fact = spark.read.parquet(store.fact)
    assert fact.count() == 2                        # unmappable vendor XYZ is not loaded
    zones_of = {(r.pickup_location_id, r.dropoff_location_id) for r in fact.collect()}
    assert zones_of == {(1, 1), (None, None)}
    _, manifest = store.latest_manifest(spark)
    loaded = {r.filename: r.loaded_timestamp is not None for r in manifest.collect()}
    assert loaded == {"yellow_tripdata_2014-07.csv": True, "green_tripdata_2017-01.csv": False}
    # A rerun retries only the failed file and leaves loaded rows alone.
    again = load_pending(spark, lines, zones, store, limit=0).collect()
    assert [r.file_url for r in again] == [G]
    assert spark.read.parquet(store.fact).count() == 2
    ids = [r.id for r in spark.read.parquet(store.fact).select("id").collect()]
    assert len(set(ids)) == len(ids)
    assert spark.read.parquet(store.fact).filter(F.col("src_file_id").isNull()).count() == 0


def test_files_that_arrive_later_load_and_no_line_is_lost(spark):
    header_only = "https://t.example/trip-data/yellow_tripdata_2014-08.csv"
    later = "https://t.example/trip-data/yellow_tripdata_2014-09.csv"
    schema = "file_url string, line_no bigint, line string"
    # Made-up lines: a wide flag and a long distance must survive the load.
    wide = YL.format(x=1.5, y=1.5).replace(",2.60,", ",12345678901.25,").replace(",N,", ",NO,")
    first = [row for row in LINES if row[0] == Y] + [(header_only, 1, "header\r")]
    second = [(later, 1, "header\r"), (later, 2, wide), (later, 3, "cut off\r")]
    zones = spark.createDataFrame(ZONES, "location_id int, borough string, zone_name string, "
                                  "service_zone string, polygon_wkt string")
    store = TripStore(tempfile.mkdtemp(prefix="trips-", dir="/tmp"))
    details = load_pending(spark, spark.createDataFrame(first, schema), zones, store).collect()
    assert {r.file_url: r.rows_loaded for r in details} == {Y: 3, header_only: 0}
    load_pending(spark, spark.createDataFrame(first + second, schema), zones, store)
    fact = spark.read.parquet(store.fact)
    rejects = {(r.file_url, r.line_no): r.reason for r in spark.read.parquet(store.rejects).collect()}
    assert rejects == {(Y, 4): "vendor_code", (later, 3): "field_count"}
    assert fact.count() + len(rejects) == 5
    row = fact.filter("store_and_fwd_flag = 'NO'").first()
    assert float(row.trip_distance) == 12345678901.25
    _, manifest = store.latest_manifest(spark)
    assert manifest.filter("loaded_timestamp is null").count() == 0
