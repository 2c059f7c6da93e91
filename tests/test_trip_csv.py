import re

from tidemark.sources.trip_csv import parse_trip_lines

Y14 = "https://t.example/trip-data/yellow_tripdata_2014-07.csv"
G14 = "https://t.example/trip-data/green_tripdata_2014-07.csv"
FH = "https://t.example/trip-data/fhvhv_tripdata_2019-02.csv"
Y17 = "https://t.example/trip-data/yellow_tripdata_2017-01.csv"

# Made-up trip lines for the test, one per edge case.
Y_OK = "CMT,2014-07-11 04:06:48,2014-07-11 04:39:28,6,2.60,-74.24,40.79,1,N,-74.09,40.60,CRD,17.00,0.00,0.50,2.72,0.00,20.22\r"
LINES = [
    (Y14, 1, "vendor_id,pickup_datetime,...\r"),
    (Y14, 2, Y_OK),
    (Y14, 3, Y_OK[:-1] + ",9\r"),                         # surplus field: exact layout rejects
    (Y14, 4, ""),                                         # blank line
    (Y14, 5, Y_OK.replace("2014-07-11 04:06:48", "2015-02-30 25:61:00")),
    (Y14, 6, Y_OK.replace(",2.60,", ",abc,")),
    (G14, 2, "2,2014-07-23 19:58:59,2014-07-23 20:11:25,Y,1,-74.16,40.84,-73.84,40.69,3,5.551,19.37,0.50,0.50,0.00,0.00,,20.37,2,,,\r"),
    (FH, 2, "HV0002,B01764,2019-02-12 00:47:20,2019-02-12 01:07:53,252,245,N"),
    (FH, 3, "HV0007,B01764,2019-02-12 00:47:20,2019-02-12 01:07:53,252"),
    (Y17, 2, "2,2017-01-23 22:45:46,2017-01-23 23:04:01,6,1.63,1,N,31,179,1,11.09,0.00,0.50,2.88,0.00,0.30,14.77,7\r"),
]


def test_layouts_and_rejects(spark):
    df = spark.createDataFrame(LINES, "file_url string, line_no bigint, line string")
    rows = {(r.file_url, r.line_no): r for r in parse_trip_lines(df).collect()}
    assert (Y14, 1) not in rows                      # header skipped
    assert rows[(Y14, 2)].accepted and rows[(Y14, 2)].layout == "yellow_v1"
    assert str(rows[(Y14, 2)].trip_distance) == "2.600"
    assert rows[(Y14, 3)].reject_reason == "field_count"
    assert rows[(Y14, 4)].reject_reason == "field_count"
    assert rows[(Y14, 5)].reject_reason == "conversion"
    assert rows[(Y14, 6)].reject_reason == "conversion"
    g = rows[(G14, 2)]
    assert g.accepted and g.layout == "green_v1" and g.ehail_fee is None and g.trip_type is None
    assert rows[(FH, 2)].accepted and rows[(FH, 2)].total_amount is None
    assert rows[(FH, 3)].reject_reason == "field_count"
    y = rows[(Y17, 2)]
    assert y.accepted and y.pickup_locationid == 31 and y.pickup_longitude is None
    assert len(rows) == len(LINES) - 1               # accepted + rejected = data lines


def test_parse_is_compiled(spark, capsys):
    """The JVM compiles no method above 8,000 bytes, and interpreting the parse takes several times as long."""
    df = spark.createDataFrame(LINES, "file_url string, line_no bigint, line string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows its code only after it ran
    try:
        parse_trip_lines(df).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
