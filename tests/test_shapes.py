import random

import pytest

from tidemark.operators import geo
from tidemark.operators.shapes import contains, cut, polygons, ring_area, shape_pieces

# Made-up shapes whose vertices and edges often lie on the lines that cut them.
SHAPES = {
    1: [[(0, 0), (10, 0), (10, 10), (0, 10)], [(4, 4), (4, 6), (6, 6), (6, 4)]],
    2: [[(0, 0), (10, 0), (10, 10), (8, 10), (8, 2), (6, 2), (6, 10), (4, 10), (4, 2), (2, 2), (2, 10), (0, 10)]],
    3: [[(0, 0), (10, 0), (10, 10), (0, 10)], [(5, 2), (7, 5), (5, 8), (2, 5)], [(8, 8), (9, 9), (8, 9)]],
    4: [[(0, 0), (4, 0), (4, 4), (0, 4)], [(6, 6), (10, 6), (10, 10), (6, 10)]],
    5: [[(0, 0), (10, 0), (10, 10), (5, 2), (0, 10)]],
}


def inside(rings, point):
    return sum(contains(ring, point) for ring in rings) % 2 == 1


@pytest.mark.parametrize("shape", SHAPES.values(), ids=SHAPES.keys())
def test_pieces_hold_the_points_of_the_shape(shape):
    rng = random.Random(3)
    for lines in ((2, 5), (4, 6), (2.5, 7.25), (0, 10)):
        for axis in (0, 1):
            low, high = lines
            piece = cut(cut(shape, axis, low, 1), axis, high, -1)
            for ring in piece:
                assert len(set(ring)) == len(ring)
            for _ in range(300):
                point = rng.uniform(0, 10), rng.uniform(0, 10)
                assert inside(piece, point) == (low < point[axis] < high and inside(shape, point))


def test_holes_go_to_the_polygon_around_them():
    island = [(4.5, 4.5), (5.5, 4.5), (5.5, 5.5), (4.5, 5.5)]
    found = polygons([SHAPES[1][1], SHAPES[1][0], island])
    assert sorted(map(len, found)) == [1, 2] and [SHAPES[1][0], SHAPES[1][1]] in found


def test_areas_equal_those_summed_over_edges(spark):
    def text(ring):
        return "(" + ", ".join(f"{x} {y}" for x, y in [*ring, ring[0]]) + ")"

    rows = [(key, f"POLYGON ({', '.join(map(text, rings))})") for key, rings in SHAPES.items() if key != 4]
    rows.append((4, f"MULTIPOLYGON ({', '.join(f'({text(ring)})' for ring in SHAPES[4])})"))
    zones = spark.createDataFrame(rows, "location_id int, polygon_wkt string")
    rings = geo.clean_rings(zones)
    boxes, edges = geo.envelopes(rings), geo.edges_from_rings(rings)
    pieces = shape_pieces(rings, boxes)
    found = {(r.location_id, r.segment_id): r.area for r in pieces.collect()}
    expected = {(r.location_id, r.segment_id): r.area for r in geo.clipped_cell_areas(edges, boxes).collect()
                if r.area > 1e-12}
    assert found.keys() == expected.keys()
    assert all(abs(found[cell] - area) < 1e-9 for cell, area in expected.items())
    back = geo.zone_areas(geo.edges_from_rings(geo.clean_rings(
        pieces.selectExpr("location_id * 1000 + segment_id as location_id", "piece_wkt as polygon_wkt")))).collect()
    assert len(back) == len(found)
    assert all(abs(r.area - found[divmod(r.location_id, 1000)]) < 1e-12 for r in back)
    assert abs(sum(ring_area(ring) for ring in SHAPES[4]) - sum(a for (key, _), a in found.items() if key == 4)) < 1e-9
