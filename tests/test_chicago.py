import uuid
from decimal import Decimal

from tidemark.io import checkpoint_root
from tidemark.plans import chicago

COLS = "trip_id string, taxi_id string, trip_total string, tips string, batch_no int, company string"


def test_insert_only_merge(spark):
    rows = [("t1", "x", "$10.00", "$1.00", 1, None), ("t1", "x", "$12.00", "$3.00", 1, "A"),
            ("t1", "x", "$20.00", "$9.00", 2, "A"), ("t2", None, None, None, 2, "A "),
            ("t2", None, "$5.00", None, 2, "a")]
    raw = spark.createDataFrame(rows, COLS)
    fact = {r.trip_id: (r.batch_no, r.trip_total) for r in chicago.fact_trips(raw).collect()}
    assert fact == {"t1": (1, "$12.00"), "t2": (2, "$5.00")}
    merged = {r.trip_id: (r.batch_no, r.trip_total) for r in chicago.merge_deliveries(raw).collect()}
    assert merged == fact


def test_company_dimension_exact_names_and_unknown(spark):
    rows = [("t1", "x", "$1.00", None, 1, None), ("t2", "x", "$1.00", None, 1, "A"),
            ("t3", "x", "$1.00", None, 2, "A "), ("t4", "x", "$1.00", None, 2, "a")]
    dim = chicago.company_dimension(spark.createDataFrame(rows, COLS)).collect()
    names = {r.company: r.company_sid for r in dim}
    assert set(names) == {"UNKNOWN", "A", "A ", "a"}
    assert max(names["A"], names["UNKNOWN"]) < min(names["A "], names["a"])


TRIPS = ", ".join(f"{c} string" for c in (
    "trip_id", "taxi_id", "company", "payment_type", "trip_start_timestamp", "trip_end_timestamp", "trip_miles",
    "pickup_census_tract", "dropoff_census_tract", "pickup_community_area", "dropoff_community_area",
    *chicago.MONEY, *chicago.CENTROIDS)) + ", trip_seconds bigint, batch_no int"


def deliveries(spark, *rows):
    """Trips of (batch_no, trip_id, taxi_id), all else alike."""
    fixed = (None, "Cash", "01/02/2016 12:15:00 AM", None, "1.5", "17031", None, "8", None,
             "$5.00", None, None, None, "$5.00", "41.9", "-87.6", None, None, 60)
    return spark.createDataFrame([(trip, taxi, *fixed, batch) for batch, trip, taxi in rows], TRIPS)


def test_third_delivery_keeps_keys_and_trips(spark):
    tracts = spark.createDataFrame([(1, 1, 1, "t", 1, None)], "geoid10 bigint, tractce10 bigint, name10 bigint, "
                                   "namelsad10 string, commarea bigint, notes string")
    areas = spark.createDataFrame([("8", "NEAR NORTH SIDE")], "area_numbe string, community string")
    root = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    early = [(1, "t1", "m"), (2, "t2", "k"), (2, "t1", "z")]
    late = (3, "t3", "a")

    def load(*rows):
        fact = chicago.load_star(spark, deliveries(spark, *rows), tracts, areas, root)
        return {r.trip_id: (r.taxi_sid, r.batch_no, r.pickup_centroid_latitude) for r in fact.collect()}

    first, second = load(*early), load(late)
    assert first == {"t1": (1, 1, Decimal("41.9")), "t2": (2, 2, Decimal("41.9"))}
    assert second == first | {"t3": (4, 3, Decimal("41.9"))}
    assert load(*early, late) == second
    at_once = {r.taxi_id: r.taxi_sid for r in chicago.taxi_dimension(deliveries(spark, *early, late)).collect()}
    assert at_once == {"m": 1, "k": 2, "z": 3, "a": 4}
    tract_rows = spark.read.parquet(f"{root}/census_tracts/version=3")
    assert tract_rows.count() == 3 == tract_rows.select("census_tract_id").distinct().count()


def test_loading_a_delivery_again_changes_no_trip_or_name(spark):
    tracts = spark.createDataFrame([(17031, 1, 1, "Tract 17031", 1, None)], "geoid10 bigint, tractce10 bigint, "
                                   "name10 bigint, namelsad10 string, commarea bigint, notes string")
    areas = spark.createDataFrame([("7", "LINCOLN PARK")], "area_numbe string, community string")
    root = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"

    def load(*rows):
        chicago.load_deliveries(spark, deliveries(spark, *rows), tracts, areas, root)
        return sorted(chicago.read_star(spark, root).collect())

    both = load((2, "t2", None), (2, "t1", "late"), (1, "t1", "m"))
    assert [(r.trip_id, r.batch_no, r.taxi_id) for r in both] == [("t1", 1, "m"), ("t2", 2, None)]
    assert {(r.company, r.pickup_area, r.dropoff_area, r.pickup_tract, r.dropoff_tract) for r in both} == {
        ("UNKNOWN", None, chicago.MASKED, "Tract 17031", chicago.MASKED)}
    assert load((1, "t1", "m"), (2, "t2", "other")) == both
