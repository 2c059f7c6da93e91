import datetime as dt
import math
import random
from collections import Counter
from itertools import product

import pytest
from tidemark.plans.city_patterns import hot_spots, shared_rides

START = dt.datetime(2015, 3, 7, 22)


def test_hot_spots_equal_the_score_over_the_whole_cube(spark):
    rng = random.Random(5)
    cells = [(rng.randrange(3), rng.choice([0, 1, 2, 69]), rng.choice([0, 1, 59])) for _ in range(80)]
    rows = [(START + dt.timedelta(days=d), -74.3 + x / 100 + 0.004, 40.4 + y / 100 + 0.004) for d, x, y in cells]
    outside = [(START, -73.6, 40.5), (START, -74.0, 41.0), (None, -74.0, 40.5), (START, float("nan"), 40.5)]
    points = spark.createDataFrame(rows + outside, "pickup_datetime timestamp_ntz, pickup_x double, pickup_y double")
    found = {((r.pickup_date - START.date()).days, round(float(r.cell_lon) * 100) + 7430,
              round(float(r.cell_lat) * 100) - 4040): r for r in hot_spots(points).collect()}

    trips = Counter(cells)
    cube = set(product(range(3), range(70), range(60)))
    n, mean = len(cube), len(cells) / len(cube)
    deviation = math.sqrt(sum((trips[cell] - mean) ** 2 for cell in cube) / n)
    assert found.keys() == trips.keys()
    for cell, row in found.items():
        near = {tuple(a + b for a, b in zip(cell, step)) for step in product((-1, 0, 1), repeat=3)} & cube
        w = len(near)
        score = (sum(trips[c] for c in near) - mean * w) / (deviation * math.sqrt(w * (n - w) / (n - 1)))
        assert (row.trips, row.z_score) == (trips[cell], pytest.approx(score))


def test_coordinates_are_rounded_down_as_written(spark):
    points = spark.createDataFrame([(START, -73.99, 40.57), (START, -73.998, 40.579)],
                                   "pickup_datetime timestamp_ntz, pickup_x double, pickup_y double")
    assert {(str(r.cell_lon), str(r.cell_lat)) for r in hot_spots(points).collect()} == {
        ("-73.99", "40.57"), ("-74.00", "40.57")}


def most_pairs(times, apart):
    """Largest number of disjoint pairs, by trying every partner of the first trip."""
    if len(times) < 2:
        return 0
    rest = times[1:]
    return max([most_pairs(rest, apart)] + [1 + most_pairs(rest[:i] + rest[i + 1:], apart)
                                            for i, t in enumerate(rest) if abs(t - times[0]) <= apart])


def test_shared_rides_equal_the_best_pairing(spark):
    rng = random.Random(3)
    times = {(a, b): [rng.randrange(0, 3 * 3_600, 60) for _ in range(rng.randrange(1, 9))]
             for a in range(5) for b in range(4)}
    rows = [(a, b, START + dt.timedelta(seconds=t)) for (a, b), own in times.items() for t in own]
    trips = spark.createDataFrame([*rows, (None, 1, START), (1, None, START), (1, 1, None)],
                                  "pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz")
    assert {(r[0], r[1]): (r.trips, r.saved_rides) for r in shared_rides(trips).collect()} == {
        ends: (len(own), most_pairs(own, 300)) for ends, own in times.items()}
