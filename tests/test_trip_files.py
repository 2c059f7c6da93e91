import datetime as dt

import pytest
from tidemark.plans import nyc, zones
from tidemark.plans.nyc_load import TripStore, import_trip_files
from tidemark.sources.trip_csv import parse_trip_lines

# Made-up trip lines for the tests.
SITE = "https://t.example/trip-data"
YELLOW = "CMT,2014-07-11 04:06:48,2014-07-11 04:39:28,6,2.60,{x},{y},1,N,1.5,1.5,CRD,17.00,0.00,0.50,2.72,0.00,20.22"
HIRE = "HV0003,,2019-02-01 00:05:18,2019-02-01 00:{m}:57,245,251,"
LINES = "file_url string, line_no bigint, line string"


def write(folder, name, lines, end):
    (folder / name).write_bytes(end.join(["header", *lines]).encode())


def test_files_import_from_paths_with_either_line_end(spark, tmp_path):
    files = tmp_path / "files"
    files.mkdir()
    yellow, hire = "yellow_tripdata_2014-07.csv", "fhvhv_tripdata_2019-02.csv"
    write(files, yellow, [YELLOW.format(x=1.5, y=1.5)] * 2 + ["cut off", ""], "\r\n")
    write(files, hire, [HIRE.format(m=14)], "\n")
    urls = tmp_path / "urls.txt"
    urls.write_bytes(f"{SITE}/{yellow}\r\n\r\n{SITE}/readme.txt\r\n".encode())
    root = str(tmp_path / "store")

    def load():
        rows = import_trip_files(spark, str(urls), str(files), root).collect()
        return sorted((r.file_url.rsplit("/", 1)[1], r.src_file_id, r.dropoff_datetime) for r in rows)

    first = load()
    assert first == [(yellow, 1, dt.datetime(2014, 7, 11, 4, 39, 28))] * 2
    assert load() == first
    # A new line in the list adds one pending file.
    urls.write_text(f"{SITE}/{yellow}\n{SITE}/{hire}\n")
    assert load() == [(hire, 2, dt.datetime(2019, 2, 1, 0, 14, 57)), *first]
    rejects = spark.read.parquet(TripStore(root).rejects).collect()
    assert [(r.src_file_id, r.line, r.reason) for r in rejects] == [(1, "cut off", "field_count")]


@pytest.mark.parametrize(("text", "accepted"), [("1.5", True), ("-7.4e1", True), ("", True), ("5d", False),
                                                ("NaN", False), ("Infinity", False), ("0x1p3", False)])
def test_coordinates_are_plain_numbers(spark, text, accepted):
    url = f"{SITE}/yellow_tripdata_2014-07.csv"
    lines = spark.createDataFrame([(url, 2, YELLOW.format(x=text, y="1.5"))], LINES)
    assert parse_trip_lines(lines).first().accepted is accepted


def test_manifest_takes_one_file_per_month(spark):
    name = "yellow_tripdata_2014-07.csv"
    lines = spark.createDataFrame([(f"https://{site}.example/{name}", 1, "header") for site in "ba"], LINES)
    manifest = nyc.new_manifest(nyc.file_manifest(lines))
    assert [(r.id, r.site_url) for r in manifest.collect()] == [(1, "https://a.example")]


def test_trips_by_the_names_behind_their_codes(spark, tmp_path):
    yellow, hire = f"{SITE}/yellow_tripdata_2014-07.csv", f"{SITE}/fhvhv_tripdata_2019-02.csv"
    line = YELLOW.format(x=1.5, y=1.5)
    rows = [(yellow, 2, line), (yellow, 3, line), (yellow, 4, "XYZ" + line[3:]), (yellow, 5, "9" + line[3:]),
            (hire, 2, HIRE.format(m=14))]
    coded = nyc.resolve_codes(parse_trip_lines(spark.createDataFrame(rows, LINES)).filter("accepted"))
    for _ in range(2):
        lookups = nyc.write_lookups(spark, str(tmp_path))
    assert {name: table.count() for name, table in lookups.items()} == {
        "vendor": 3, "rate_code": 6, "trip_type": 2, "license": 4}
    found = {tuple(r)[:6]: r.total_amount for r in nyc.coded_trip_mix(coded, lookups).collect()}
    assert {key: value and str(value) for key, value in found.items()} == {
        ("yellow", "Creative Mobile Technologies", "Standard rate", None, None, 2): "40.44",
        ("yellow", None, "Standard rate", None, None, 1): "20.22", ("fhvhv", None, None, None, "Uber", 1): None}


def test_travel_times_and_lost_zones(spark, tmp_path):
    url, given = f"{SITE}/yellow_tripdata_2014-07.csv", f"{SITE}/fhvhv_tripdata_2019-02.csv"
    rows = [(url, 2, YELLOW.format(x=1.5, y=1.5)), (url, 3, YELLOW.format(x=9, y=9)), (url, 4, "cut off"),
            (given, 2, HIRE.format(m=14)), (given, 3, HIRE.format(m=24)), (given, 4, HIRE.format(m="04"))]
    shapes = spark.createDataFrame([(1, "A", "Zone A", "Yellow Zone", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))")],
                                   "location_id int, borough string, zone_name string, service_zone string, "
                                   "polygon_wkt string")
    staged = nyc.trip_ids(nyc.stage_trips(parse_trip_lines(spark.createDataFrame(rows, LINES)), str(tmp_path / "s")))
    index = zones.ZoneIndex(spark, shapes)
    trips = zones.backfill_zones(staged.filter("accepted"), index, ["id"])
    assert sorted(map(tuple, zones.zone_travel_times(trips).collect())) == [(1, 1, 4, 1, 1960), (245, 251, 0, 2, 579)]
    quality = zones.fact_quality(zones.backfill_zones(staged, index, ["id"], paired=False))
    assert sorted(map(tuple, quality.collect())) == [(given, False, 3, 0), (url, True, 2, 1)]
