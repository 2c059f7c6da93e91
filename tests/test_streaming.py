import tempfile

import pytest

from tidemark.streaming import loads

Y = "https://t.example/trip-data/yellow_tripdata_2017-0{}.csv"
# Made-up trip lines for the test.
LINE = "2,2017-01-23 22:45:46,2017-01-23 23:04:01,6,1.63,1,N,31,179,1,11.09,0.00,0.50,2.88,0.00,0.30,{}\r"


def land(spark, path, month, n):
    rows = [(Y.format(month), 1, "header\r")] + \
           [(Y.format(month), i + 2, LINE.format(f"{10 + i}.00")) for i in range(n)] + \
           [(Y.format(month), n + 2, "junk")]
    spark.createDataFrame(rows, "file_url string, line_no bigint, line string") \
        .coalesce(1).write.mode("append").parquet(path)


def test_trip_stream_restart_reads_only_new_files(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    args = (f"{root}/landing", f"{root}/target", f"{root}/quarantine", f"{root}/checkpoint")
    land(spark, args[0], 1, 5)
    loads.load_trip_stream(spark, *args)
    assert loads.read_trip_target(spark, args[1]).count() == 5
    land(spark, args[0], 2, 3)
    loads.load_trip_stream(spark, *args)
    loads.load_trip_stream(spark, *args)
    got = loads.read_trip_target(spark, args[1])
    assert got.count() == 8 == got.select("file_url", "line_no").distinct().count()
    assert spark.read.parquet(args[2]).count() == 2


def test_chicago_stream_is_insert_only(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    schema = "trip_id string, trip_start_timestamp string, trip_total string, tips string, batch_no int"
    one = [("t1", "01/02/2016 12:15:00 AM", "$10.00", "$1.00", 1),
           ("t1", "01/02/2016 12:15:00 AM", "$11.00", "$1.00", 1)]
    two = [("t1", "01/02/2016 12:15:00 AM", "$20.00", "$9.00", 2),
           ("t2", "01/02/2016 12:30:00 PM", None, None, 2)]
    for rows in (one, two):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        loads.merge_delivery_stream(spark, f"{root}/landing", schema, f"{root}/target",
                                    f"{root}/checkpoint")
    got = {r.trip_id: (r.batch_no, str(r.trip_total)) for r in loads.read_delivery_target(spark, f"{root}/target").collect()}
    assert got == {"t1": (1, "11.00"), "t2": (2, "None")}


@pytest.mark.parametrize("restart", [False, True])
def test_files_may_land_in_parts(spark, restart):
    """A trip file, a period and a delivery in two files each, in one run or across a restart."""
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    lines = [(Y.format(1), i, LINE.format(f"{i}.00")) for i in range(2, 10)]
    rx = [("S", "P", "A", "0101", "n", i, None, None, 1, 201801) for i in range(8)]
    trips = [("t1", "01/02/2016 12:15:00 AM", f"${i}.00", "$1.00", 1) for i in (11, 10)]
    delivery = "trip_id string, trip_start_timestamp string, trip_total string, tips string, batch_no int"
    addresses = spark.createDataFrame(
        [(201801, "A", "A", None, None, None, None, "AB1 2CD")],
        "period int, practice string, practice_name string, address_part1 string, address_part2 string, "
        "address_part3 string, address_part4 string, postcode_full string")
    chemicals = spark.createDataFrame([], "period int, chem_sub string, chemical_name string")

    def run():
        loads.load_trip_stream(spark, f"{root}/lines", f"{root}/trips", f"{root}/bad", f"{root}/c1", 1)
        loads.load_prescribing_stream(spark, f"{root}/rx", addresses, chemicals, f"{root}/fact", f"{root}/dropped",
                                      f"{root}/c2", 1)
        loads.merge_delivery_stream(spark, f"{root}/cab", delivery, f"{root}/merged", f"{root}/c3", 1)

    for part in (0, 1):
        for rows, schema, name in ((lines, loads.LINE_SCHEMA, "lines"), (rx, loads.PRESCRIBING_SCHEMA, "rx"),
                                   (trips, delivery, "cab")):
            spark.createDataFrame(rows[part::2], schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        if restart or part:
            run()
    assert loads.read_trip_target(spark, f"{root}/trips").count() == 8
    assert loads.read_prescribing_target(spark, f"{root}/fact").count() == 8
    merged = loads.read_delivery_target(spark, f"{root}/merged").collect()
    assert [(r.trip_id, str(r.trip_total)) for r in merged] == [("t1", "11.00")]


def test_corrected_versions_replace_and_parts_add_up(spark, tmp_path):
    """Made-up prescribing files that arrive late, twice, and without rows."""
    landing, target = tmp_path / "landing", str(tmp_path / "target")

    def arrive(folder, name, *items):
        rows = [("S", "P", "A", "X", "n", n, None, None, 1, int(name[:6])) for n in items]
        spark.createDataFrame(rows, loads.PRESCRIBING_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "new" / name))
        (landing / folder).mkdir(parents=True, exist_ok=True)
        part = next((tmp_path / "new" / name).glob("part-*"))
        part.rename(landing / folder / f"{name}.parquet")
        return landing / folder / f"{name}.parquet"

    def load():
        loads.load_corrected_stream(spark, f"{landing}/*", target, str(tmp_path / "checkpoint"), 2)
        found = loads.read_corrected_target(spark, target)
        return sorted((r.period, r.version, r["items"]) for r in found.collect())

    first = arrive("a", "201801_v1_p0", 1, 1)
    arrive("a", "201802_v1_p0", 5)
    arrive("a", "201803_v1_p0", 7)
    assert load() == [(201801, 1, 1), (201801, 1, 1), (201802, 1, 5), (201803, 1, 7)]
    arrive("a", "201802_v2_p0", 6)
    arrive("a", "201803_v2_p0")
    arrive("a", "201801_v1_p1", 2)
    arrive("a", "201802_v1_p1", 9)
    (landing / "b").mkdir()
    (landing / "b" / first.name).write_bytes(first.read_bytes())
    expected = [(201801, 1, 1), (201801, 1, 1), (201801, 1, 2), (201802, 2, 6)]
    assert load() == expected
    assert load() == expected
